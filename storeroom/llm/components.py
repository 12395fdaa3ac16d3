"""Connected components of a link table, found with joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.session import materialize_at, remove_run_folder


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours on its smallest neighbour (or itself)."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang every node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (two columns of ids).

    The component is the smallest id reachable.  Links to oneself, links with
    a null end and repeated links change nothing; a node without links to
    others is not returned; an empty table gives an empty result.  Alternating
    star steps shrink all components at once, in about the logarithm of the
    longest path; each round is written to the shared folder, so nothing is
    collected and lost executors only reread files.
    """
    spark = links.sparkSession
    a, b = links.columns
    both_known = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    start = both_known.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    current, folder = materialize_at(start.where("a > b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct()
            )
        seen = state
        following, next_folder = materialize_at(_small_star(_large_star(current)), "links")
        remove_run_folder(spark, folder)
        current, folder = following, next_folder
