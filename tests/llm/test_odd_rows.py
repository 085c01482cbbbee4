"""Every operator on odd rows, on no rows, and with columns that bear the names of its results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from labledger.llm import (
    decontamination, language_model, mixing, near_duplicates, quality, secrets, sharding, toxicity,
)
from tests.llm.helpers import ODD, documents


def _benchmark(docs):
    return docs.select(F.col("doc_id").alias("item_id"), "text")


def _toxicity(docs):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), (F.col("doc_id") % 2).alias("toxic"))
    return toxicity.predict(docs, toxicity.train_chain(docs, labels))


OPERATORS = {
    "quality": quality.judge, "mixing": mixing.with_copies, "sharding": sharding.assign_shards,
    "secrets": secrets.scan_secrets, "toxicity": _toxicity,
    "near_duplicates": near_duplicates.group_near_duplicates,
    "language_model": lambda docs: language_model.score(docs, docs),
    "decontamination": lambda docs: decontamination.without_items(docs, _benchmark(docs.where("doc_id < 0"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_missing_rows(spark, name):
    docs = documents(spark, ODD).unionByName(documents(spark, [None]).withColumn("doc_id", F.lit(None).cast("long")))
    for column in ("size", "shard", "kept", "secrets", "score", "p_toxic", "copies", "n_shingles"):
        docs = docs.withColumn(column, F.lit("given"))
    docs = docs.withColumn("source", F.when(F.col("doc_id") > 3, F.col("source")))
    assert OPERATORS[name](docs).count() == len(ODD) + 1
    assert OPERATORS[name](docs.where("doc_id < 0")).count() == 0
