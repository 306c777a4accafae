import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from strata.llm.packing import pack_documents
from strata.llm.tokens import tokenizer_file


def test_pieces_restore_every_document_without_padding(spark, monkeypatch):
    monkeypatch.setattr("strata.llm.packing.GATHERED_TOKENS", 6_000)
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["apple", "réseau", "9", "\n", " ", "don't", "xyzzyq"], k=rng.choice([0, 3, 60, 400, 4000]))) for _ in range(80)]
    texts += [None, "", "a <|endoftext|> b", "  ", "same", "same", "a" + " " * 1_000_000 + "b"]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, start string")
    rows = pack_documents(docs.repartition(3), tokenizer_file()).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for k, text in enumerate(texts):
        pieces = sorted(documents[k], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in pieces] == [sum(q.length for q in pieces[:n]) for n in range(len(pieces))]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(q.length for q in own[:n]) for n in range(len(own))]
        total = sum(r.length for r in own)
        assert total == own[0].sequence_length <= 1024 and total & (total - 1) == 0
    by_step = defaultdict(set)
    for r in rows:
        by_step[r.step_id].add(r.sequence_length)
    assert all(len(lengths) == 1 for lengths in by_step.values())
    assert len(rows) < len(texts) + 2 * len(sequences)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file()).collect() == []
