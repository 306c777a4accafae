"""Remove lines that many sites share (menus, notices, licences), found by distinct counts over the whole corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import join_stored, store

SKETCH_BITS = 10
# Relative standard error of a sketch of 2**SKETCH_BITS registers, and the errors within which counts are made exact.
SKETCH_ERROR = 1.04 / 2 ** (SKETCH_BITS / 2)
ERRORS = 5
# A document that consists of spread lines to this part is a copy of others.
COPY_PERCENT = 80


def _line_hashes(text: Column) -> Column:
    """One hash per line of a text, without the spaces around it; NULL for blank lines."""
    return F.transform(F.split(text, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines of (site, line) found on ``min_sites`` distinct sites or more; the result is a stored table.

    Each line's sites are sketched where they are read and the sketches merged.  A line whose estimate is
    clear of the threshold is decided by it; the sites of lines near the threshold are counted exactly.
    """
    margin = ERRORS * SKETCH_ERROR
    sketched = store(lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
                     .where(F.col("sites") >= min_sites * (1 - margin)), "spread")
    near = store(sketched.where(F.col("sites") <= min_sites * (1 + margin)).select("line"), "near")
    exact = (join_stored(lines, near, "line", "left_semi").distinct()
             .groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= min_sites))
    clear = sketched.where(F.col("sites") > min_sites * (1 + margin))
    return store(clear.select("line").unionByName(exact.select("line")), "shared")


def _boilerplate(pages: DataFrame, min_sites: int) -> DataFrame:
    """Lines on ``min_sites`` sites or more, in documents that are no copies of others; a stored table."""
    def lines(of: DataFrame) -> DataFrame:
        return of.where("site IS NOT NULL").select("site", F.explode("lines.line").alias("line")).where("line IS NOT NULL")

    spread = shared_lines(lines(pages), min_sites)
    if spread.isEmpty():
        return spread
    found = pages.dropDuplicates(["key"]).select("key", "chars", F.inline("lines"))
    covered = join_stored(found, spread, "line", "left_semi").groupBy("key", "chars").agg(F.sum("size").alias("covered"))
    copies = store(covered.where(100 * F.col("covered") >= COPY_PERCENT * F.col("chars")).select("key"), "copies")
    return shared_lines(lines(join_stored(pages, copies, "key", "left_anti")), min_sites)


def drop_shared_lines(docs: DataFrame, *, min_sites: int = 10, text_column: str = "text", site_column: str = "source") -> DataFrame:
    """The documents with lines removed that occur on ``min_sites`` distinct sites or more, such as menus and notices.

    A line may also be on many sites because whole texts were copied, which near-duplicate removal keeps
    once.  So a document does not count towards any line's sites if lines on that many sites make up
    ``COPY_PERCENT`` of it.  It still loses the lines that other documents show to be shared.  The rule is
    the same for lines of every length.  Lines are compared without the spaces around them.  The other
    lines, blank ones included, stay as they are and in order.

    Returns one row per input row: ``row`` (a struct of its columns), ``text`` (what is left of it) and
    ``dropped_lines``.  A NULL text stays NULL.  A row without a site loses shared lines, but does not
    count towards any.  A text may be left empty.
    """
    # A text is known by its hash: copies share one entry, and rows need no usable id.
    key = F.xxhash64("text").alias("key")
    texts = docs.select(F.struct("*").alias("row"), F.col(text_column).cast("string").alias("text"))
    sized = F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.when(F.trim(line) != "", F.xxhash64(F.trim(line))).alias("line"), F.length(F.trim(line)).alias("size")))
    pages = store(texts.where("text <> ''").select(key, F.col("row")[site_column].cast("string").alias("site"), sized.alias("lines")), "pages")
    pages = pages.withColumn("chars", F.aggregate("lines.size", F.lit(0), lambda total, size: total + size))
    shared = _boilerplate(pages, min_sites)
    lines = pages.select("key", F.explode(F.array_distinct("lines.line")).alias("line"))
    dropped = store(join_stored(lines.distinct(), shared, "line", "inner").groupBy("key").agg(
        F.collect_list("line").alias("dropped")), "dropped")
    found = join_stored(texts.select("row", "text", key), dropped, "key", "left")
    pieces = F.arrays_zip(F.split("text", "\n").alias("line"), _line_hashes(F.col("text")).alias("hash"))
    kept = F.filter(pieces, lambda p: p["hash"].isNull() | ~F.array_contains("dropped", p["hash"]))
    left = F.when(F.col("dropped").isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda p: p["line"]), "\n"))
    number = F.when(F.col("dropped").isNull(), F.lit(0)).otherwise(F.size(F.split("text", "\n")) - F.size(kept))
    return found.select("row", left.alias("text"), number.alias("dropped_lines"))
