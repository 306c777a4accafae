"""Jobs of (spark, folder of source tables) that apply the text and vector operators to their whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import language_id, quality, toxicity
from strata.llm.decontamination import benchmark_hits
from strata.llm.line_spread import drop_shared_lines
from strata.llm.near_duplicates import near_duplicate_groups
from strata.llm.packing import pack_documents
from strata.llm.passages import drop_repeated_passages
from strata.llm.phrases import collocations
from strata.llm.rule_cascade import check_rules
from strata.llm.scratch import join_stored, store
from strata.llm.tokens import tokenizer_file
from strata.llm.url_rules import Rule, judge_urls
from strata.llm.vector_codes import compress_vectors
from strata.llm.vector_search import exact_top_k
from strata.tables import read_table

URL_RULES = [
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
]
TOXIC_FROM = 0.3
GOOD_FROM = 0.5


def _fold(folds: int) -> Column:
    """A document's fold, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that occurred before it, and where the kept parts were."""
    out = drop_repeated_passages(read_table(spark, folder, "documents"))
    return out.select("row.doc_id", "text", "kept", (F.coalesce(F.length("row.text"), F.lit(0))
                                                     - F.coalesce(F.length("text"), F.lit(0))).alias("removed_chars"))


def _finite() -> Column:
    return F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by the inner product of components in 256ths."""
    vectors = read_table(spark, folder, "embeddings").where(_finite()).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("components"))
    return exact_top_k(vectors, vectors.where("vec_id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of up to 1024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "sequence_length", "step_id")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The rule and verdict for every page's url."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("row.page_id", "host", "path", "rule", "verdict")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the labels is held out of training to measure it."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(4) == 2
    labels = read_table(spark, folder, "labels").where(~held_out & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    model = toxicity.train(docs, labels)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "score").select("doc_id", held_out.alias("held_out"), "score",
                                      (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found in it."""
    found = benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, run: total + run["size"])
    return found.select("row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned without labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    _, scorer = quality.train(docs)
    return quality.score_quality(docs, scorer).select("row.doc_id", "score", (F.col("score") >= GOOD_FROM).alias("kept"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies every document belongs to: three-word shingles that overlap by 85%."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of them is held out of training to measure it."""
    docs, held_out = read_table(spark, folder, "documents"), _fold(3) == 1
    pieces = language_id.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    model = language_id.train(docs.where(~held_out), pieces)
    return language_id.identify_languages(docs.select("doc_id", "text"), model).select("row.doc_id", "language", "score").select(
        "doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")


def without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return drop_shared_lines(read_table(spark, folder, "documents")).select("row.doc_id", "text", "dropped_lines")


def ruled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every document passes the quality rules, and the counts that the basic ones rest on."""
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = check_rules(read_table(spark, folder, "documents").select("doc_id", "text"), report=counts)
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return judged.select("row.doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("kept")).alias("kept"))


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as eight codes of learned codebooks, in 4096ths, with its squared error and that of its label."""
    vectors = read_table(spark, folder, "embeddings").where(_finite()).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(4096 * x.cast("double"))).alias("components"))
    coded = compress_vectors(vectors, id_column="vec_id")
    code = F.array_join(F.transform("codes", lambda x: F.lpad(F.lower(F.hex(x)), 2, "0")), "")
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, x: total + x)
    codes = coded.vectors.select("row.vec_id", F.struct("row.label").alias("label"), code.alias("code"), error.alias("error"))
    labels = store(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "labels")
    entries = F.sha2(F.lit(",".join(map(str, coded.codebooks.ravel().tolist()))), 256)
    return join_stored(codes, labels, "label", "inner").select("vec_id", "code", "error", "label_error", entries.alias("codebooks_sha256"))


def phrases_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, folder, "documents").select("text", "lang")).withColumnRenamed("language", "lang")
