"""Connected components of links that are kept as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labledger.llm.frames import keep_in_place


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node of ``links`` (a, b) but the roots.

    In turns, every node hands its larger neighbours, and then its smaller ones,
    to the smallest node it knows, until the links are stars. The number of
    rounds grows with the logarithm of the longest chain, and the links never
    grow in number.
    """
    links = keep_in_place(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    lowest = F.least("a", F.min("b").over(Window.partitionBy("a"))).alias("root")
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.select("a", "b", lowest).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = large.where("a <> b").distinct().select("a", "b", lowest)
        links = keep_in_place(small.select(F.col("b").alias("a"), F.col("root").alias("b"))
                              .unionAll(small.select("a", F.col("root").alias("b"))).where("a <> b").distinct())
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
