import re

from strata.llm.decontamination import benchmark_hits, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, hits string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, items, size):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        of_item = words(item_text)
        for k in range(max(1, len(of_item) - size + 1) if of_item else 0):
            window = of_item[k: k + size]
            for at in range(len(own) - len(window) + 1):
                if own[at: at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(item)
    return len(own), sorted(hit), sorted(found)


ITEMS = [(1, "the the the cat the the"), (2, "One two, three four"), (3, "Ünd été x"), (4, None), (5, "..."), (1, "the the the cat the the"),
         (6, "two three four five"), (7, "end")]
TEXTS = ["the the the the cat the the the", "one TWO three; four five. six", "", None, "ünd été X Ünd été x", "three four",
         "a b c end", "end", "!?", "one two three", "THE cat"] + ["filler words " * 20_000 + "two three four"]


def test_hits_equal_a_search_of_every_window(spark, monkeypatch):
    for block_words in (2_000_000, 5):
        monkeypatch.setattr("strata.llm.decontamination.BLOCK_WORDS", block_words)
        docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], SCHEMA).repartition(3)
        items = spark.createDataFrame(ITEMS, "item_id long, text string")
        for r in benchmark_hits(docs, items, window=3).collect():
            n, hit, found = expected(TEXTS[r.row.doc_id], ITEMS, 3)
            runs = [w for run in r.hits for w in range(run.start, run.start + run["size"])]
            assert (r.n_words, runs, sorted(r["items"])) == (n, hit, found), r.row.doc_id


def test_clean_documents_stay_as_they_are(spark):
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(TEXTS)], SCHEMA)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = drop_contaminated(docs, items, window=3)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(TEXTS) if not expected(t, ITEMS, 3)[2]}
    assert drop_contaminated(docs, items.limit(0)).count() == len(TEXTS)
    assert drop_contaminated(docs.limit(0), items).count() == 0
