"""Dealing documents to shards of near equal size.

Documents are ordered by a hash of their text and then by id, so copies of a text
lie together. Keys drawn with a chance in proportion to size give quantile
boundaries, which cut the order into many more ranges than there are shards.
Ranges that turn out overfull are cut again by a finer draw. With the exact sizes
of all ranges known, each goes to the shard that is emptiest so far, the fullest
ranges first.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labledger.llm.frames import read_documents

RANGES_PER_SHARD = 64
WHOLE_RANGES = 16  # copies of a text that fill less than so many ranges stay together
DRAWS_PER_RANGE = 12
ROW_BYTES = 8
N_SHARDS = 24

Boundary = tuple[int, int]


def range_of(boundaries: list[Boundary]):
    """A function of the columns (key, tie): the number of boundaries at or below them."""
    keys = np.array([k for k, _ in boundaries], np.int64)
    ties = np.array([t for _, t in boundaries], np.int64)

    @F.pandas_udf("int")
    def find(key: pd.Series, tie: pd.Series) -> pd.Series:
        low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
        for row in np.flatnonzero(low < high):
            low[row] += np.searchsorted(ties[low[row]:high[row]], tie.iloc[row], "right")
        return pd.Series(low.astype(np.int32))

    return find


def quantiles(drawn: list[Boundary], parts: int, whole: int) -> set[Boundary]:
    """Keys that cut the drawn ones into ``parts``. A key that holds fewer than ``whole`` cuts is not itself divided."""
    drawn = sorted(drawn)
    cuts = {drawn[len(drawn) * k // parts] for k in range(1, parts)} if drawn else set()
    held = Counter(key for key, _ in cuts)
    return {(key, tie if held[key] >= whole else np.iinfo(np.int64).min) for key, tie in cuts}


def draw(keys: DataFrame, per_byte: float, seed: int) -> list[Boundary]:
    """Keys drawn by a hash, with a chance in proportion to size."""
    chance = F.pmod(F.xxhash64(F.lit(seed), "_key", "_tie"), F.lit(1 << 40)) / float(1 << 40)
    return [(r["_key"], r["_tie"]) for r in keys.where(chance < F.col("size") * per_byte).collect()]


def cut_ranges(keys: DataFrame, n_ranges: int) -> tuple[list[Boundary], dict[int, tuple[int, int]]]:
    """Boundaries of about ``n_ranges`` ranges, and the size and number of rows of each that has any."""
    fair = max(1.0, (keys.agg(F.sum("size")).first()[0] or 0) / n_ranges)
    boundaries = sorted(quantiles(draw(keys, DRAWS_PER_RANGE / fair, 0), n_ranges, WHOLE_RANGES))
    seed = 0
    while True:
        ranged = keys.withColumn("_range", range_of(boundaries)("_key", "_tie"))
        found = ranged.groupBy("_range").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
        sizes = {r["_range"]: (r["size"], r["rows"]) for r in found}
        overfull = {k: int(2 * size / fair) for k, (size, rows) in sizes.items() if size > 2 * fair and rows > 1}
        seed += 1
        drawn: dict[int, list[Boundary]] = {}
        if overfull:
            for key in draw(ranged.where(F.col("_range").isin(list(overfull))), 4 * DRAWS_PER_RANGE / fair, seed):
                drawn.setdefault(bisect_right(boundaries, key), []).append(key)
        more = {b for k, keys_in in drawn.items() for b in quantiles(keys_in, overfull[k], 2 * WHOLE_RANGES)} - set(boundaries)
        if not more:
            return boundaries, sizes
        boundaries = sorted(more.union(boundaries))


def deal_ranges(sizes: dict[int, tuple[int, int]], n_shards: int) -> list[tuple[int, int, int]]:
    """Per range its shard and the rows that lie before it there."""
    held, rows_held, dealt = np.zeros(n_shards, np.int64), np.zeros(n_shards, np.int64), []
    for k, (size, rows) in sorted(sizes.items(), key=lambda item: (-item[1][0], item[0])):
        shard = int(held.argmin())
        dealt.append((k, shard, int(rows_held[shard])))
        held[shard] += size
        rows_held[shard] += rows
    return dealt


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Add ``size`` (bytes of the text plus 8), ``shard`` (from 0) and ``slot`` (0, 1, 2 ... within the shard).

    Copies of a text share a shard unless they fill about a quarter of one. The driver gets
    only the drawn keys and one row per range. A null text has no bytes; equal
    rows are dealt out like others; input columns with the names of added ones
    are replaced; an empty table stays empty.
    """
    docs = docs.drop("size", "shard", "slot")
    rows = (docs.withColumn("size", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long"))
            .withColumn("_key", F.xxhash64(F.coalesce("text", F.lit(""))))
            .withColumn("_tie", F.xxhash64("doc_id")))
    keys = rows.select("_key", "_tie", "size").persist()
    boundaries, sizes = cut_ranges(keys, n_shards * RANGES_PER_SHARD)
    keys.unpersist()
    dealt = docs.sparkSession.createDataFrame(deal_ranges(sizes, n_shards), "_range int, shard int, _before long")
    order = Window.partitionBy("_range").orderBy("_key", "_tie", "size")
    return (rows.withColumn("_range", range_of(boundaries)("_key", "_tie"))
            .withColumn("_row", F.row_number().over(order) - 1)
            .join(F.broadcast(dealt), "_range")
            .withColumn("slot", F.col("_before") + F.col("_row"))
            .select(*docs.columns, "size", "shard", "slot"))


def sharding_report(spark: SparkSession, tables: str) -> DataFrame:
    """Shard and slot of every document."""
    docs = read_documents(spark, tables).select(
        "doc_id", "text", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))


def shard_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents with their shards."""
    return assign_shards(docs)
