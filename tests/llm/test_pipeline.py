import os

import pytest

import corpus_pipeline

# Made up for the test: prose of distinct words, long enough to be compared.
PROSE = {name: " ".join(f"{name}{k}" for k in range(60)) for name in ("river", "mountain", "harbour")}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def made_up(spark, rows):
    return spark.createDataFrame([(k, text, "en" if text else None, source, None, "clash") for k, text, source in rows], SCHEMA)


@pytest.mark.parametrize("number", range(5))
def test_every_stage_takes_nulls_repeats_and_empty_tables(spark, tmp_path, number):
    spark.createDataFrame([(1, None), (2, ""), (3, "a benchmark item of its own"), (None, "x")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rows = [(1, PROSE["river"], "a"), (1, PROSE["river"], "a"), (None, PROSE["harbour"], None), (None, None, None), (2, "", "b"), (2, " \n", "b")]
    name, stage = corpus_pipeline.STAGES[number]
    docs = made_up(spark, rows)
    assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    out = stage(spark, docs, str(tmp_path))
    if name == "sequences":
        out = out.where("start = 0")
    left = sorted((r.doc_id or 0) for r in out.collect())
    assert left == {"languages": [0, 1, 1], "near duplicates": [0, 0, 1, 2, 2]}.get(name, [0, 0, 1, 1, 2, 2])


def test_only_copies_go_when_ids_repeat(spark):
    near = PROSE["river"].replace("river30 ", "")
    rows = [(1, PROSE["river"], "a"), (2, near, "b"), (2, PROSE["mountain"], "b"), (None, PROSE["river"], "c"), (None, PROSE["harbour"], "c"),
            (3, PROSE["harbour"], "d"), (3, PROSE["harbour"], "d"), (4, None, "e"), (4, None, "e")]
    kept = [r.text for r in corpus_pipeline.keep_one_near_duplicate(spark, made_up(spark, rows), "").collect()]
    assert sorted(text for text in kept if text and "river" not in text) == [PROSE["harbour"], PROSE["mountain"]]
    assert len([text for text in kept if text and "river" in text]) == 1 and kept.count(None) == 2


def test_stages_keep_the_columns_of_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), stage(spark, docs, folder)
        assert docs.columns == columns and 0 < docs.count() <= before
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
