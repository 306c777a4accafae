import os

import numpy as np
from pyspark.sql import functions as F

from strata.llm import language_id, quality, queries, toxicity
from strata.llm.tokens import tokenizer_file

ODD = [(1, None), (2, ""), (3, " 12 !?"), (4, "x" * 200_000), (5, "été")]


def folder(data_dir, scale="sf0.01"):
    return os.path.join(data_dir, scale)


def test_held_out_languages(spark, data_dir):
    docs = spark.read.parquet(f"{folder(data_dir)}/documents.parquet")
    got = queries.document_languages(spark, folder(data_dir)).where("held_out AND lang_pred <> 'und'").join(docs, "doc_id")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_languages_of_odd_texts(spark):
    train = spark.createDataFrame([("the house and the garden", "en"), ("das Haus und der Garten", "de"), (None, "en"), ("y", None)], "text string, lang string")
    pieces = language_id.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    odd = spark.createDataFrame(ODD, "language long, text string")
    for docs, known in ((train, {"en", "de"}), (train.limit(0), {"und"})):
        got = {r.row.language: (r.language, r.score) for r in language_id.identify_languages(odd, language_id.train(docs, pieces)).collect()}
        assert got[1] == got[2] == got[3] == ("und", 0.0)
        assert got[4][0] in known and got[5][0] in known
    assert language_id.identify_languages(odd.limit(0), language_id.train(train, pieces)).collect() == []


def test_all_cuts_of_a_word_are_summed():
    cuts = language_id.lattice(["abc", "b?"], language_id.trie({"a": 0, "b": 1, "c": 2, "ab": 3, "bc": 4, "abc": 5}), 6)
    chance = np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.01])[cuts.piece]
    forward, backward = cuts.forward(chance), cuts.forward(chance, backward=True)
    abc = 0.1 * 0.2 * 0.3 + 0.4 * 0.3 + 0.1 * 0.5 + 0.6
    assert np.allclose([forward[0, 3], backward[0, 0], forward[1, 2], backward[1, 0]], [abc, abc, 0.002, 0.002])


def test_held_out_toxicity(spark, data_dir):
    tables = folder(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    got = queries.toxic_documents(spark, tables).where("held_out").join(labels, "doc_id").toPandas()
    assert got[got.toxic == 1].predicted.mean() > 0.9
    assert got[got.toxic == 0].predicted.mean() < 0.02


def test_quality_agrees_with_labels(spark, data_dir):
    labels = spark.read.parquet(f"{folder(data_dir)}/labels.parquet")
    got = queries.good_documents(spark, folder(data_dir)).join(labels, "doc_id").toPandas()
    assert got[got.quality == 1].kept.mean() > 0.98
    assert got[got.quality == 0].kept.mean() < 0.3


def test_scores_of_odd_texts(spark):
    odd = spark.createDataFrame(ODD, "score long, text string")
    texts = spark.createDataFrame([(1, "you fool"), (2, "good day"), (3, "x"), (4, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (4, 1), (9, 0), (None, 1)], "doc_id long, toxic int")
    for some in (labels, labels.limit(0)):
        scores = [r.score for r in toxicity.score_toxicity(odd, toxicity.train(texts, some)).collect()]
        assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    for docs in (odd, odd.limit(0)):
        scores = {r.row.score: r.score for r in quality.score_quality(odd, quality.train(docs)[1]).collect()}
        assert scores[1] == scores[2] == 0 and all(0 <= s <= 1 for s in scores.values())


def test_accuracies_of_voters_are_recovered():
    rng = np.random.default_rng(2)
    good = rng.random(20_000) < 0.7
    accuracy = [0.9, 0.8, 0.7, 0.95]
    votes = np.stack([np.where(rng.random(len(good)) < a, good, ~good) + 1 for a in accuracy], axis=1)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    voters = quality.estimate_voters(patterns, counts)
    assert abs(voters.good - 0.7) < 0.03
    assert np.allclose(voters.chance[1, :, quality.GOOD], accuracy, atol=0.03)
