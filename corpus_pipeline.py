"""From raw documents to the shards of a training corpus.

Every stage works on what the one before it kept, written as Parquet and read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from labledger.llm.decontamination import drop_leaks
from labledger.llm.frames import read_documents
from labledger.llm.mixing import mix_stage
from labledger.llm.near_duplicates import keep_one_of_each
from labledger.llm.quality import keep_good
from labledger.llm.sharding import shard_stage
from labledger.session import checkpoint_root

STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_items", drop_leaks),
    ("source_mix", mix_stage),
    ("shards", shard_stage),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """The documents of a tables folder after all stages, with their shards."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_documents(spark, tables)
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
