"""Connected components of a table of links, by alternating star joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillflow.llm.tables import checkpointed


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(id, component)`` of every linked id but the smallest of each component.

    ``component`` is the smallest id that can be reached.  Each pass hangs the
    neighbours of an id below the smallest of them, so the number of passes
    grows with the logarithm of the longest chain.  Links with a null end and
    links of an id to itself say nothing and are ignored.
    """
    # Each pass reads the links several times, so they are worked out once.
    links = checkpointed(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .distinct()
    )
    seen = None
    while True:
        links = checkpointed(_small_stars(_large_stars(links)))
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == seen:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        seen = now


def _large_stars(links: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest of itself and all neighbours."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return (
        both.join(least, "a").where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    )


def _small_stars(links: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of these neighbours."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    neighbours = links.join(least, "a").select("b", "least").where("b > least")
    return least.union(neighbours).toDF("a", "b").distinct()
