"""Small building blocks shared by operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labledger.functions.text import normalize_header
from labledger.session import checkpoint_root

# Load order of a raw extract: its file, then the 1-based row in the file.
LOAD_ORDER = ("source_file", "row_no")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_header`."""
    return df.toDF(*[normalize_header(c) for c in df.columns])


def load_order(df: DataFrame) -> Column:
    return F.struct(*[F.col(c) for c in LOAD_ORDER])


def keep_last(df: DataFrame, keys: list[str], order: Column, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Runs as one aggregation with a map-side partial ``max_by``, so a hot key
    is reduced before the shuffle.  NULL keys form one group.
    """
    cols = cols or [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def keep_first(df: DataFrame, keys: list[str], order: Column, cols: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the smallest ``order``."""
    cols = cols or [c for c in df.columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def load_order_ids(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Number rows 1, 2, 3 ... in load order (``source_file``, then ``row_no``).

    Each file's offset is the row count of the files before it, computed on
    one row per file; rows are then numbered within their file.  A file is a
    spreadsheet extract, bounded in rows, so no task holds more than one file.
    """
    files = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(
        "source_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    within = F.row_number().over(Window.partitionBy("source_file").orderBy("row_no"))
    numbered = df.withColumn("_pos", within)
    return numbered.join(F.broadcast(offsets), "source_file").withColumn(
        id_col, (F.col("_offset") + F.col("_pos")).cast("bigint")
    ).drop("_offset", "_pos")


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order``, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number rows 1, 2, 3 ... in ``order`` without gathering them in one task.

    The rows are range-partitioned and sorted; a monotonically increasing id
    taken right after the sort carries the partition index in its upper
    bits.  Row counts per partition (one row each) give every partition its
    offset, and a row's position is its offset plus its place in the
    partition.  The sorted, numbered rows are checkpointed to the session's
    checkpoint folder first, so the counts and the rows come from one and the
    same sort even if a task is re-run.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    pid = F.shiftright(F.col("_mid"), 33)
    counts = ordered.groupBy(pid.alias("_pid")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = ordered.withColumn("_pid", pid).join(F.broadcast(offsets), "_pid")
    position = (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("bigint")
    return numbered.withColumn(position_col, position).drop("_mid", "_pid", "_first", "_offset")


def month_groups(df: DataFrame, date_col: str, month_col: str = "placement_month") -> DataFrame:
    """Add the month of ``date_col`` and bring its rows together, for a table written by month.

    Without this, every task would write a file for every month.  Adaptive execution
    joins small months in one task and deals a large one over several.
    """
    return df.withColumn(month_col, F.trunc(F.to_date(date_col), "month")).hint("rebalance", F.col(month_col))


def split_join(left: DataFrame, right: DataFrame, left_keys: list[str], right_keys: list[str], spread: Column,
               how: str = "left", hot: Column | None = None, hot_right: Column | None = None, parts: int = 64) -> DataFrame:
    """Join on equal keys with the rows of a hot key dealt over ``parts`` tasks.

    ``right`` has one row per key.  ``spread`` tells the left rows of a key apart; the right
    row of a hot key is sent to every part.  ``hot`` and ``hot_right`` say which keys are hot
    on either side: leave them out if the right side is small, and all keys count as hot.
    """
    everywhere = F.sequence(F.lit(0), F.lit(parts - 1))
    part = F.pmod(F.xxhash64(spread), F.lit(parts)).cast("int")
    left = left.withColumn("_part", part if hot is None else F.when(hot, part).otherwise(0))
    right = right.withColumn("_right_part", F.explode(
        everywhere if hot_right is None else F.when(hot_right, everywhere).otherwise(F.array(F.lit(0)))))
    same = F.col("_part") == F.col("_right_part")
    for a, b in zip(left_keys, right_keys):
        same = same & (F.col(a) == F.col(b))
    return left.join(right, same, how).drop("_right_part")
