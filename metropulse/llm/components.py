"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metropulse.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``edges`` (columns ``a`` and ``b``) but the roots.

    ``root`` is the smallest node of its component. Each round links every
    node to the smallest one near it, first for its larger and then for its
    smaller neighbours, which soon turns every component into a star. Only
    sums and joins over edges are used; no task holds a component.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, last = stored(links, "components"), None
    while True:
        mark = links.agg(F.count("node"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if mark == last:
            return links
        last = mark
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = both.groupBy("node").agg(F.min("root").alias("smallest"))
        larger = (
            both.join(nearest, "node").where("root > node")
            .select(F.col("root").alias("node"), F.least("smallest", "node").alias("root"))
        ).distinct()
        smallest = larger.groupBy("node").agg(F.min("root").alias("smallest"))
        smaller = larger.join(smallest, "node").select(F.col("root").alias("node"), F.col("smallest").alias("root"))
        links = stored(
            smaller.where("node != root").unionByName(smallest.withColumnRenamed("smallest", "root")).distinct(),
            "components",
        )
