"""Phrases against a plain count; all texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from strata.llm import queries
from strata.llm.phrases import Summary, collocations, pack_keys, unpack_keys


def plain_collocations(docs, times=10, longest=3, most=2000):
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[k: k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= times}
        rows = []
        for phrase, a in frequent.items():
            score, k = min((10**6 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
            inside = any(len(o) > len(phrase) and 100 * b >= 50 * a and any(o[i: i + len(phrase)] == phrase for i in range(len(o)))
                         for o, b in frequent.items())
            if not inside:
                rows.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words_of[lang], -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, tmp_path):
    draw = random.Random(11)
    vocabulary = [f"w{k}" for k in range(40)] + ["É", "é", "汉字", " x", "N#1", "n#1"]
    marks = [" ", " ", "  ", "\t", " ", ", ", ".", "\n", "\r\n", " "]
    docs = [("".join(draw.choice(vocabulary[: draw.choice([5, 46])]) + draw.choice(marks) for _ in range(draw.choice([0, 1, 30, 400]))),
             draw.choice(["en", "en", "de", None, "und"])) for _ in range(150)]
    docs += [(None, "en"), ("", None), ("New York Times! " * 30_000, "en"), *[("the same text as before", "fr")] * 12]
    table = spark.createDataFrame([(k, *r, "clash") for k, r in enumerate(docs)], "doc_id long, text string, lang string, phrase string")
    table.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.phrases_by_language(spark, str(tmp_path))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs)
    longer = collocations(table, times=5, longest=4, most=7)
    assert sorted(map(tuple, longer.collect())) == plain_collocations(docs, 5, 4, 7)
    assert collocations(table.limit(0)).collect() == []


def test_summaries_keep_every_frequent_key_however_they_merge():
    draw = np.random.default_rng(2)
    for times in (5, 20):
        stream = (draw.zipf(1.2, 20_000) % 5_000).astype(np.uint32)
        summary = Summary(len(stream) // times + 1)
        for part in np.array_split(stream, 13):
            summary.merge(*np.unique(part, return_counts=True))
            assert len(summary.keys) <= summary.capacity
        keys, counts = np.unique(stream, return_counts=True)
        assert set(keys[counts >= times]) <= set(summary.frequent(times))
        assert summary.lost < times


def test_packed_keys_come_back():
    for keys in ([], [0], [2**32 - 1], [0, 1, 255, 256, 70_000, 2**31, 2**32 - 1]):
        keys = np.array(keys, np.uint32)
        assert unpack_keys(pack_keys(keys)).tolist() == keys.tolist()
