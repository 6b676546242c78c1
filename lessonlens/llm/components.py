"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lessonlens.session import checkpoint_root


def _pairs(*pairs: tuple[str, str]) -> Column:
    """One row ``node``, ``root`` for each of these pairs of columns, from one pass over the table."""
    return F.inline(F.array(*[F.struct(F.col(node).alias("node"), F.col(root).alias("root")) for node, root in pairs]))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it is connected to.

    ``links`` has two columns of one type.  The result (``node``, ``root``)
    lists all nodes but the roots themselves.  Each round points neighbours at
    the smallest node around them, first the larger ones, then the smaller
    ones; the number of rounds grows with the logarithm of the longest chain.
    Rounds are checkpointed, so no executor's loss repeats earlier ones.
    Links with a null end and links of a node to itself are left out.
    """
    checkpoint_root(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    links = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if state == seen:
            return links
        seen = state
        both = links.select(_pairs(("node", "root"), ("root", "node")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (both.join(lowest, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.least("low", "node").alias("root")).distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        pointed = large.join(lowest, "node")
        links = (pointed.select(_pairs(("node", "low"), ("root", "low")))
                 .where(F.col("node") != F.col("root")).distinct().checkpoint())
