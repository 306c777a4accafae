import pytest

from strata.llm.line_spread import drop_shared_lines
from strata.llm.passages import drop_repeated_passages

PASSAGE = ("Every evening the keeper climbed the stairs. He lit the lamp and wrote the hour down! Ships passed, far out; "
           "none of them ever answered. In winter the sea froze near the rocks.")


def test_a_passage_stays_where_it_came_first(spark):
    texts = {1: f"First é words. {PASSAGE} Own ending here.", 2: f"Second words here.\n{PASSAGE.upper()}\nAnother ending é.",
             3: "Second words here. And a clean rest that is nowhere else.", 4: None, 5: "", 6: f"{PASSAGE}", 7: "No. Yes. No."}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, kept string")
    got = {r.row.doc_id: r for r in drop_repeated_passages(docs.repartition(3)).collect()}
    assert {k: r.text for k, r in got.items()} == {**texts, 2: "Second words here.\nAnother ending é.", 6: ""}
    for k, r in got.items():
        assert "".join(texts[k][s.start: s.start + s.length] for s in r.kept) == (r.text or "")
    assert drop_repeated_passages(docs.limit(0)).collect() == []


def test_repeats_within_a_document_and_rows_without_id(spark):
    docs = spark.createDataFrame([(5, f"{PASSAGE}\n{PASSAGE}"), (None, PASSAGE), (5, f"{PASSAGE}\n{PASSAGE}")], "doc_id long, text string")
    got = sorted((r.row.doc_id or 0, r.text) for r in drop_repeated_passages(docs).collect())
    assert got == [(0, ""), (5, PASSAGE + "\n"), (5, PASSAGE + "\n")]


def test_repeated_lists_of_short_lines_go(spark):
    items = "\n".join(f"{a} {b}!!" for a in ("red", "green", "blue", "grey") for b in ("cup", "hat", "pen"))
    docs = spark.createDataFrame([(1, items), (2, items), (3, f"Prices\n{items}\nCall us")], "doc_id long, text string")
    got = {r.row.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert got == {1: items, 2: "", 3: "Prices\nCall us"}


def test_passages_within_sentences_and_short_copies_go(spark):
    shared = " ".join(f"shared{k}" for k in range(30))
    texts = {1: f"One begins {shared} and ends. Rest.", 2: f"Two starts {shared} then stops.", 3: "A short text.", 4: "A short text!"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.row.doc_id: r.text for r in drop_repeated_passages(docs).collect()}
    assert got == {**texts, 2: "Two starts then stops.", 4: ""}


def test_lines_on_many_sites_go(spark):
    menu, near = "Home | About", "Seen on nine sites"
    rows = [(k, f"own {k}\n {menu} \n\n" + f"word{k} " * 60 + (f"\n{near}" if k < 9 else ""), f"site{k}") for k in range(12)]
    rows += [(20, menu, None), (21, None, "site1"), (22, "", "site1"), (23, near, "site3"), (24, menu, "site1")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, source string, dropped_lines string")
    got = {r.row.doc_id: (r.text, r.dropped_lines) for r in drop_shared_lines(docs.repartition(4), min_sites=10).collect()}
    for k, text, _ in rows:
        kept = [line for line in text.split("\n") if line.strip() != menu] if text is not None else None
        assert got[k] == (None if text is None else "\n".join(kept), int(menu in (text or ""))), k
    assert drop_shared_lines(docs.limit(0)).collect() == []


def test_long_notices_go_but_copied_texts_stay(spark):
    def prose(name, n=80):
        return " ".join(f"{name}{k}" for k in range(n))

    notice, article = prose("notice", 40), prose("article") + "\n" + prose("more")
    rows = [(f"{prose(f'own{k}x')}\n{notice}", f"site{k}") for k in range(12)] + [(f"{article}\nPage {k}", f"site{k}") for k in range(12)]
    got = {r.row.text: r.text for r in drop_shared_lines(spark.createDataFrame(rows, "text string, source string")).collect()}
    assert got == {text: text.removesuffix("\n" + notice) for text, _ in rows}


@pytest.mark.parametrize("chars", [20, 190, 210, 5_000])
def test_lines_of_every_length_fare_alike(spark, chars):
    line = ("shared words " * chars)[:chars - 1] + "."
    own = {k: "".join(f"own{k}x{n} " for n in range(chars // 10 + 1)) for k in range(12)}
    rows = [(f"{own[k]}\n{line}", f"site{k}") for k in range(12)] + [(line, "site1")]
    got = drop_shared_lines(spark.createDataFrame(rows, "text string, source string")).collect()
    assert sorted(r.text for r in got) == sorted([*own.values(), ""])
    mostly = [(f"{k}\n{line}", f"site{k}") for k in range(100, 112)]
    got = drop_shared_lines(spark.createDataFrame(mostly, "text string, source string")).collect()
    assert sorted(r.text for r in got) == [text for text, _ in mostly]


def test_counts_near_the_threshold_are_exact(spark):
    rows = [(f"line {n}\nown text of page {k}", f"site{k}") for n in range(95, 106) for k in range(n)]
    docs = spark.createDataFrame([(t, s) for t, s in rows], "text string, source string")
    own = drop_shared_lines(docs, min_sites=100).where("dropped_lines > 0").collect()
    assert {r.row.text.split("\n")[0] for r in own} == {f"line {n}" for n in range(100, 106)}
