"""Helpers for DataFrames of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from labledger.llm.words import chunks
from labledger.session import checkpoint_root, output_folder


def with_text_columns(docs: DataFrame, fields: str, compute: Callable[[pa.Array], Sequence],
                      text: str = "text") -> DataFrame:
    """Add the columns ``fields`` (DDL) that ``compute`` derives from an array of texts.

    An input column with the name of an added one is replaced. Arrow batches
    are cut into pieces of a few megabytes, so memory stays bounded.
    """
    added = StructType.fromDDL(fields)
    docs = docs.drop(*added.names)
    schema = StructType(docs.schema.fields + added.fields)

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text))
            for begin, end in chunks(texts):
                part = batch.slice(begin, end - begin)
                new = compute(texts.slice(begin, end - begin))
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(x) for x in new)], names=schema.names)
            pa.default_memory_pool().release_unused()  # else a worker keeps it while idle

    return docs.mapInArrow(run, schema)


def keep_in_place(df: DataFrame) -> DataFrame:
    """Write a frame to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def without_shuffles(spark: SparkSession) -> Iterator[None]:
    """Frames made in this block leave no shuffled files once they are computed."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def keep_without_shuffles(df: DataFrame) -> DataFrame:
    """:func:`keep_in_place`, and remove the files shuffled on the way at once.

    Otherwise they stay until the driver collects its garbage, which in a job of many
    steps is after the last one.
    """
    with without_shuffles(df.sparkSession):
        return keep_in_place(df.select("*"))


class TemporaryTables:
    """Compressed copies of frames in a new shared folder, which is removed at the end of the block.

    Only frames that are computed within the block may read them.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.count = spark, output_folder(spark, "tables"), 0

    def keep(self, df: DataFrame) -> DataFrame:
        """Write a frame, remove the files shuffled on the way, and go on from the copy."""
        self.count += 1
        path = f"{self.folder}/{self.count}"
        with without_shuffles(self.spark):
            df.select("*").write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> TemporaryTables:
        return self

    def __exit__(self, *_) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def read_documents(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")
