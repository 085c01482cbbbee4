"""Mixing sources of documents to target weights.

Every source gets a share of all words by its weight. What a source is to give,
over what it has, is its repetition rate: each of its documents is taken
floor(rate) times, and once more with a probability equal to the fraction. The
draw is a hash of a seed and the document's id, so runs agree.

One draw can miss the target of a source with few documents, or a very long one, by
far. So each source draws with ``SEEDS`` seeds at once, in one pass that only adds up
words, and uses the seed that comes nearest to its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labledger.llm.frames import keep_in_place, read_documents

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEEDS = 32
BROADCAST_SOURCES = 50_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source its size, target and repetition rate.

    ``sizes`` has ``source`` and ``size`` per document. Sources in code point
    order, null last, take the weights in turn. No target exceeds
    ``max_repeats`` times its source's size; what is cut off goes to the others
    by weight. All targets are then min(limit, weight * level) for one level:
    with sources ordered by limit / weight, the level follows from running sums.
    The windows run over one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                                  F.lit(len(weights))) + 1).cast("int"))
    rows = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("_weight", weight)
            .withColumn("_limit", F.col("source_size") * float(max_repeats)))
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
             / F.sum("_weight").over(from_here))
    # The running level rises while sources reach their limit and falls after the last that does.
    rows = rows.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    target = F.least(F.col("_limit"), F.col("_level") * F.col("_weight"))
    return rows.withColumn("target", target).select(
        "source", "source_size", "target",
        F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0)).alias("rate"))


def drawn(seed: Column, rate: Column) -> Column:
    """Whether a document is taken once more than floor(rate) times."""
    return F.pmod(F.xxhash64(seed, F.col("doc_id")), F.lit(1 << 40)) / float(1 << 40) < rate - F.floor(rate)


def nearest_seeds(sizes: DataFrame, targets: DataFrame, seed: int = 0, seeds: int = SEEDS) -> DataFrame:
    """``targets`` with the ``seed`` whose draws bring each source nearest to its target."""
    more = [F.coalesce(F.sum(F.when(drawn(F.lit(seed + k), F.col("rate")), F.col("size"))), F.lit(0)) for k in range(seeds)]
    missed = F.array(*[F.struct(F.abs(F.floor(F.first("rate")) * F.first("source_size") + m - F.first("target")).alias("by"),
                                F.lit(seed + k).alias("seed")) for k, m in enumerate(more)])
    best = (sizes.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .groupBy("source").agg(F.array_min(missed)["seed"].alias("seed")).withColumnRenamed("source", "_source"))
    return targets.join(best, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def with_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seed: int = 0) -> DataFrame:
    """Documents with ``size`` in words, ``source_size``, ``target`` and ``copies``, the times each is taken.

    Null sources form one source; a null text has size 0. Rows that agree in
    doc_id and source get the same draw. Input columns with these names are
    replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies").withColumn("size", count_words(F.col("text")))
    sizes = keep_in_place(docs.select("doc_id", "source", "size"))
    targets = keep_in_place(source_targets(sizes, weights, max_repeats))
    few = targets.count() <= BROADCAST_SOURCES
    targets = keep_in_place(nearest_seeds(sizes, F.broadcast(targets) if few else targets, seed)).select(
        F.col("source").alias("_source"), "source_size", "target", F.col("rate").alias("_rate"), F.col("seed").alias("_seed"))
    copies = F.floor("_rate") + F.when(drawn(F.col("_seed"), F.col("_rate")), 1).otherwise(0)
    return (docs.join(F.broadcast(targets) if few else targets, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("copies", copies.cast("long")).drop("_source", "_rate", "_seed"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, columns unchanged."""
    mixed = with_copies(docs, **options).where("copies > 0")
    return mixed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def mixing_report(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of every document."""
    docs = read_documents(spark, tables).select("doc_id", "source", "text")
    return with_copies(docs).select("doc_id", "source", "size", "source_size", "target",
                                    (F.col("copies") * F.col("size")).alias("taken"))


def mix_stage(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return mix_sources(docs)
