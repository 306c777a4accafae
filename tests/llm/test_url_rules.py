import xxhash

from strata.llm.queries import URL_RULES
from strata.llm.url_rules import judge_urls

# Invented urls: url, host, path, rule, verdict.
CASES = [
    ("https://WWW.Example.com/en/1?q=/x", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("http://example.com/en/", "example.com", "/en/", "example.com/en/", "block"),
    ("http://a.b.example.com/en/x#y", "a.b.example.com", "/en/x", "example.com/en/", "block"),
    ("http://a.b.example.com/EN/x", "a.b.example.com", "/EN/x", "com/", "allow"),
    ("x://shop.net/es/1", "shop.net", "/es/1", "net/es/", "block"),
    ("x://shopnet/es/1", "shopnet", "/es/1", None, "allow"),
    ("x://a.com?u=http://b.net/fr/", "a.com", "", None, "allow"),
    ("no scheme.com/en/", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ("http:///en/", "", "/en/", None, "allow"),
]


def judged(spark, rows=CASES):
    pages = spark.createDataFrame([(k, c[0], "clash") for k, c in enumerate(rows)], "page_id long, url string, host string")
    return {r.row.page_id: tuple(r)[1:] for r in judge_urls(pages.repartition(2), URL_RULES).collect()}


def test_longest_rule_wins(spark):
    assert judged(spark) == {k: c[1:] for k, c in enumerate(CASES)}
    assert judged(spark, []) == {}


def test_colliding_digests_are_told_apart_by_text(tmp_path, monkeypatch):
    from strata.llm.url_rules import RuleIndex
    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda text: len(text) % 2)
    RuleIndex.write(URL_RULES, str(tmp_path), "r")
    index = RuleIndex(str(tmp_path), "r")
    assert index.find([r.text for r in URL_RULES] + ["org/", "net/xx/"]) == [r.verdict for r in URL_RULES] + [None, None]
