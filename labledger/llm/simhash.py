"""Grouping documents whose SimHash fingerprints differ in two bits or fewer.

A fingerprint has eight bytes. Two bits spoil two of them at most, so linked
fingerprints share at least six bytes at the same positions. An inverted index lists
fingerprints by position and byte, and pairs count if they meet in six lists or more.
A list of one byte holds a 256th of all fingerprints, and tallying its pairs would
take time with the square of the corpus. So the index keeps the common part of
every six lists in its place: a pair meets there exactly if its tally reaches six.

What six lists have in common differs in two bytes only. It holds 65,536 fingerprints at
most, however many copies a corpus has, and is searched by flipping single bits: two
fingerprints differ in two bits or fewer exactly if they meet after one flip or none each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from labledger.llm.components import connected_components
from labledger.llm.frames import keep_in_place, read_documents
from labledger.llm.words import chunks

SHINGLE = 3
SEED = 42
BITS = np.left_shift(np.uint64(1), np.arange(64, dtype=np.uint64)).view(np.int64)
# For every pair of byte positions, the bits in them: these may differ while the six other bytes agree.
FREE = np.array([np.concatenate([BITS[8 * low:8 * low + 8], BITS[8 * high:8 * high + 8]])
                 for low, high in combinations(range(8), 2)])


def text_fingerprints(texts: pa.Array, shingle: int = SHINGLE) -> np.ndarray:
    """The fingerprint of each text: bits that most of its shingles' hashes have."""
    words = [(x or b"").lower().split() for x in texts.cast(pa.binary()).to_pylist()]
    count = np.array([len(w) for w in words], np.int64)
    length = np.array([len(w) for own in words for w in own], np.int64)
    joined = b" ".join(w for own in words for w in own)
    start = np.cumsum(length + 1) - length - 1
    shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(shingles)])
    owner = np.repeat(np.arange(len(words)), shingles)
    first = np.arange(begin[-1]) - begin[owner] + (np.cumsum(count) - count)[owner]
    last = first + np.minimum(count, shingle)[owner] - 1
    spans = zip(start[first].tolist(), (start[last] + length[last]).tolist())
    hashes = np.fromiter(map(xxh64_intdigest, (joined[a:b] for a, b in spans), repeat(SEED)), ">u8", begin[-1])
    found = np.zeros((len(words), 64), bool)
    if len(hashes):
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        some = shingles > 0
        found[some] = 2 * np.add.reduceat(bits, begin[:-1][some], axis=0, dtype=np.int64) > shingles[some, None]
    return np.packbits(found, axis=1).view(">i8").ravel().astype(np.int64)


def fingerprint_documents(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed number) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in chunks(batch.column(1)):
                found = text_fingerprints(batch.column(1).slice(begin, end - begin), shingle)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, end - begin), pa.array(found)],
                                                 names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def link_lists(lists: np.ndarray, fingerprints: np.ndarray, flips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect the fingerprints of each list which differ in two bits or fewer.

    ``flips`` has the bits in which the fingerprints of a list may differ, each on its own.
    """
    new = np.diff(lists, prepend=-1) != 0
    size = np.diff(np.append(np.flatnonzero(new), len(lists)))
    shared = np.repeat(size > 1, size)
    lists, fingerprints, flips = lists[shared], fingerprints[shared], flips[shared]
    value = np.concatenate([fingerprints[:, None], fingerprints[:, None] ^ flips], axis=1).ravel()
    lists, fingerprints = np.repeat(lists, 17), np.repeat(fingerprints, 17)
    order = np.lexsort((fingerprints, value, lists))
    lists, value, fingerprints = lists[order], value[order], fingerprints[order]
    met = np.ones(len(value), bool)
    met[1:] = (value[1:] != value[:-1]) | (lists[1:] != lists[:-1])
    lowest = fingerprints[met][np.cumsum(met) - 1]
    links = np.unique(np.stack([fingerprints, lowest])[:, fingerprints != lowest], axis=1)
    return links[0], links[1]


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all different fingerprints with two or fewer differing bits, some of them twice."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in chain_end(batches):
            if batch is not None:
                rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            choice, common, fingerprint = rest
            new = np.ones(len(choice), bool)
            new[1:] = (choice[1:] != choice[:-1]) | (common[1:] != common[:-1])
            whole = len(choice) if batch is None else int(np.flatnonzero(new)[-1]) if len(new) else 0
            rest = rest[:, whole:]
            if whole:
                a, b = link_lists(np.cumsum(new)[:whole], fingerprint[:whole], FREE[choice[:whole]])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    choices = F.array(*[F.struct(F.lit(k).cast("long").alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(int(~free.sum())))
                                 .alias("common")) for k, free in enumerate(FREE)])
    index = fingerprints.select("fingerprint").distinct().select(F.inline(choices), "fingerprint")
    return (index.repartition("choice", "common").sortWithinPartitions("choice", "common")
            .mapInArrow(run, "a long, b long"))


def chain_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    """The batches, and None after the last."""
    yield from batches
    yield None


def group_by_fingerprint(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    A document's component is the smallest doc_id among those linked with it, directly or
    through others. Words are lower-cased (A-Z); a text of fewer words than ``shingle``
    has its whole sequence as one shingle. Texts without words, null ones too, have the
    fingerprint 0 and are linked like any other. A row without a doc_id is linked like
    any other but gives no component its name; repeated rows are documents of their own.
    """
    documents = keep_in_place(fingerprint_documents(docs, shingle))
    roots = connected_components(link_fingerprints(documents)).toDF("fingerprint", "root")
    named = documents.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).join(roots, "fingerprint", "left")
    named = keep_in_place(named.select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "doc_id"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = named.join(lowest, "root").select("fingerprint", "component_id")
    return documents.join(components, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return group_by_fingerprint(read_documents(spark, tables))
