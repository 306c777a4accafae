"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.scratch import store


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a long, b long); a component is named by its smallest node.

    Alternates two rewirings until the links are stable: each node hands its larger neighbours to the
    smallest node it knows, then hands itself and its smaller neighbours there.  A node with very many
    links costs a partial minimum and a join that adaptive execution can split; no group is gathered.
    Rows with a NULL end or a loop are ignored.
    """
    links = store(_oriented(links), "links")
    state = _digest(links)
    while True:
        links = store(_small_star(_large_star(links)), "links")
        now = _digest(links)
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.withColumn("component", F.col("node")))


def _oriented(links: DataFrame) -> DataFrame:
    """Each link once, from the larger node to the smaller."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("least"))
    return _oriented(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _oriented(moved.unionByName(least.withColumnRenamed("least", "b")))
