"""Quality rules against plain Python; all texts are made up for the test."""

import re
from collections import Counter

import numpy as np

from strata.llm import queries
from strata.llm.rule_cascade import RULES, Cascade, Texts, best_order, check_rules, failed_rules
from strata.llm.words import AS_IS, NOT_SPACE, split

PLAIN = " ".join(f"word{k % 70} and" for k in range(0, 200))
CLEAN = "\n".join(" ".join(f"{a}{b}" for b in "abcdefghij") for a in ("old", "new", "sea", "sky", "oak", "elm", "ash"))
TEXTS = [None, "", " \n\t ", "One", "a b c a b c", "a b a b a b", "A b c a b c", f"{CLEAN}\n{CLEAN}", CLEAN, CLEAN.upper(), PLAIN,
         "# $ % & | < > * #\n\nline\nline\n line\nline", "é ü 汉字  x\x0by\x0cz\r\nq", "x" * 200_000, "same line here\n" * 30_000,
         CLEAN.replace(" ", " 7 "), CLEAN.replace(" ", "## ")]


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[k: k + 3]) for k in range(len(words) - 2))
    covered = {k + i for k in range(len(words) - 2) if windows[tuple(words[k: k + 3])] > 1 for i in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_and_verdicts_equal_plain_python(spark, tmp_path):
    docs = [(k, text, "clash", True) for k, text in enumerate([*TEXTS, CLEAN])] + [(0, CLEAN, None, None)]
    spark.createDataFrame(docs, "doc_id long, text string, n_words string, kept boolean").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.ruled_documents(spark, str(tmp_path)).collect()
    expected = []
    for doc_id, text, *_ in docs:
        n, chars, symbols, lines, repeats = counts(text)
        failed = n < 50 or 100 * repeats > 50 * n
        expected.append((doc_id, n, chars, symbols, lines, repeats, failed, text == CLEAN))
    assert sorted(map(tuple, got)) == sorted(expected)


def test_every_rule_can_be_the_one_that_fails(spark):
    docs = spark.createDataFrame([(k, text) for k, text in enumerate(TEXTS)], "doc_id long, text string")
    failed = {r.row.doc_id: set(r.failed) for r in failed_rules(docs).collect()}
    kept = {r.row.doc_id for r in check_rules(docs).where("kept").collect()}
    assert kept == {k for k, names in failed.items() if not names} == {TEXTS.index(CLEAN)}
    assert set.union(*failed.values()) == {rule.name for rule in RULES}
    assert failed[TEXTS.index(CLEAN.upper())] == {"capitals"}
    assert check_rules(docs.limit(0)).collect() == []


def test_order_puts_cheap_and_telling_rules_first():
    rules = RULES[:4]
    seconds = {"n_words": 1.0, "word_chars": 1.0, "n_symbols": 0.1, "n_dup_lines": 5.0, "n_lines": 1.0}
    rejected = np.array([[1, 0, 0, 0], [0, 1, 1, 0], [0, 1, 1, 0], [1, 1, 1, 1]], bool)
    # Symbols cost 1.1 for two texts; the rule on word length rejects none after it; lines then reject two for 6.
    assert best_order(rules, seconds, rejected)[0] == 2
    assert best_order(rules, seconds, rejected).index(1) == 3


def test_the_verdict_does_not_depend_on_the_order():
    raw = [(text or "").encode() for text in TEXTS]
    words = split(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), NOT_SPACE, AS_IS)
    verdicts = set()
    for turn in range(len(RULES)):
        cascade = Cascade(RULES)
        cascade.slices, cascade.order = 1, [*range(turn, len(RULES)), *range(turn)]
        verdicts.add(tuple(cascade.passes(Texts(words))))
    assert verdicts == {tuple(text == CLEAN for text in TEXTS)}
