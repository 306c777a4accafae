"""From raw documents to packed training sequences, in stages that each read what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id
from strata.llm.decontamination import drop_contaminated
from strata.llm.line_spread import drop_shared_lines
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.packing import pack_documents
from strata.llm.scratch import join_stored, store
from strata.llm.tokens import tokenizer_file
from strata.tables import read_table

CERTAIN_FROM = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those whose language stays open; repeated rows fare alike."""
    model = language_id.train(docs, language_id.read_pieces(tokenizer_file("piece_bpe_32k.model")))
    found = language_id.identify_languages(docs, model)
    return found.where((F.col("language") != language_id.UNKNOWN) & (F.col("score") >= CERTAIN_FROM)).select("row.*")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many sites share; every row stays, repeated ones too, with ``n_chars`` of what is left."""
    row, text = F.col("row"), F.col("text")
    out = drop_shared_lines(docs).select(row.withField("text", text).withField("n_chars", F.length(text).cast("long")).alias("row"))
    return out.select("row.*")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies.

    A document is known by its id and text together, so rows that share an id with another text, or have
    none, stand for themselves.  Rows that repeat both count as copies.  Texts without words all stay.
    """
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("id"), "text")
    groups = store(near_duplicate_groups(rows, id_column="id"), "groups")
    left = join_stored(rows, store(groups.where("NOT kept").select("id").distinct(), "dropped"), "id", "left_anti")
    again = store(groups.where("kept AND n_shingles > 0").groupBy("id").count().where("count > 1").select("id"), "again")
    if again.isEmpty():
        return left.select("row.*")
    once = join_stored(left, again, "id", "left_semi").dropDuplicates(["id"])
    return join_stored(left, again, "id", "left_anti").unionByName(once).select("row.*")


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item, or a shorter item whole.

    A document without a text stays; repeated rows fare alike.
    """
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences, repeated rows each."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("languages", keep_known_languages),
    ("shared lines", remove_shared_lines),
    ("near duplicates", keep_one_near_duplicate),
    ("benchmark passages", remove_benchmark_documents),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``; each stage's result is stored and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
