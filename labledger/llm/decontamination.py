"""Finding benchmark items inside documents.

Every window of a document that is as long as an item gets a SimHash fingerprint
of its five-word shingles. A fingerprint is looked up by its bytes: if two differ
in at most 26 of 64 bits, one of their eight bytes differs in at most three.
Items found that way are compared exactly, by weighted Jaccard similarity: a
shingle weighs as often as it occurs.

Windows are made only where they can matter. Sliding a window to the right until
its first shingle is one that the item has loses none of the shared shingles, so
the best window for an item starts at such a shingle (or ends with the document).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labledger.llm.frames import read_documents
from labledger.llm.words import chunks, sequences, split_words

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 26
ITEMS_PER_PASS = 4000
_SPAN = 4096
_FILTER_BITS = 20


def fingerprints(signs: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """SimHash of each row range of a matrix of 64 signs a shingle, as eight bytes."""
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
    return np.packbits(sums[end] > sums[start], axis=1)


def signs_of(shingles: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int8) * 2 - 1


class ItemIndex:
    """Items by shingle and by fingerprint byte. Items with fewer than five words have no shingle and match nothing."""

    def __init__(self, ids: list, texts: list[str | None]):
        words = split_words(pa.array(texts, pa.string()), lower=True)
        hashes, self.ids, self.weights, self.n_words, prints = words.hashes(), [], [], [], []
        for item, first, last in zip(ids, words.first, words.first[1:]):
            if last - first >= SHINGLE:
                found = sequences(hashes[first:last], SHINGLE)
                self.ids.append(item)
                self.n_words.append(int(last - first))
                self.weights.append(Counter(found.tolist()))
                prints.append(fingerprints(signs_of(found), np.array([0]), np.array([len(found)]))[0])
        self.prints = np.array(prints, np.uint8).reshape(-1, 8)
        pairs = sorted((shingle, k) for k, weights in enumerate(self.weights) for shingle in weights)
        self.shingles, self.posting = np.unique(np.array([s for s, _ in pairs], np.uint64), return_index=True)
        self.posting = np.append(self.posting, len(pairs))
        self.items = np.array([k for _, k in pairs], np.int64)
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[self.shingles & np.uint64((1 << _FILTER_BITS) - 1)] = True
        values = np.arange(256, dtype=np.uint8)
        self.near = [np.bitwise_count(values[:, None] ^ self.prints[None, :, b]) <= RADIUS // 8 for b in range(8)]

    def shared(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of shingles that items have, each with every such item."""
        if not len(self.shingles):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.flatnonzero(self.maybe[shingles & np.uint64((1 << _FILTER_BITS) - 1)])
        place = np.minimum(np.searchsorted(self.shingles, shingles[at]), len(self.shingles) - 1)
        same = self.shingles[place] == shingles[at]
        at, place = at[same], place[same]
        count = self.posting[place + 1] - self.posting[place]
        first = np.repeat(self.posting[place] - np.cumsum(count) + count, count)
        return np.repeat(at, count), self.items[first + np.arange(count.sum())]

    def within_radius(self, prints: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Which window fingerprints find their item."""
        found = np.zeros(len(items), bool)
        for b in range(8):
            found |= self.near[b][prints[:, b], items]
        found[found] = np.bitwise_count(prints[found] ^ self.prints[items[found]]).sum(axis=1) <= RADIUS
        return found

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of the best window for each item that a text holds."""
        words = split_words(texts, lower=True)
        shingles = sequences(words.hashes(), SHINGLE)
        at, item = self.shared(shingles)
        text = np.searchsorted(words.first, at, side="right") - 1
        inside = at + SHINGLE <= words.first[text + 1]
        at, item, text = at[inside], item[inside], text[inside]
        size = np.array(self.n_words, np.int64)[item]
        start = np.maximum(np.minimum(at, words.first[text + 1] - size), words.first[text])
        end = np.minimum(start + size, words.first[text + 1]) - SHINGLE + 1
        windows = np.unique(np.stack([start, end, item, text], axis=1), axis=0)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        cuts = np.flatnonzero(np.diff(windows[:, 0] // _SPAN, prepend=-1))
        for some in np.split(windows, cuts[1:]) if len(windows) else []:
            start, end, item, text = some.T
            low = start.min()
            prints = fingerprints(signs_of(shingles[low:end.max()]), start - low, end - low)
            for row in np.flatnonzero(self.within_radius(prints, item)):
                key = (int(text[row]), int(item[row]))
                alike = similarity(Counter(shingles[start[row]:end[row]].tolist()), self.weights[key[1]])
                if alike >= SIMILARITY and alike > best.get(key, (0.0, 0))[0]:
                    best[key] = alike, int(start[row] - words.first[text[row]])
        return ((text, item, *found) for (text, item), found in sorted(best.items()))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size, each to be held against all documents."""
    items = benchmark.select("item_id", "text")
    blocks = items.count() // ITEMS_PER_PASS + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it holds.

    Gives ``doc_id``, ``item_id``, ``similarity`` and ``first_word``, where the
    best window begins. Words are compared without regard to the case of A-Z.
    Null and empty texts hold nothing; repeated rows are reported repeatedly.
    """
    docs = docs.select("doc_id", "text")
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"],
                         *StructType.fromDDL("similarity double, first_word long").fields])

    def search(index):
        def run(batches):
            for batch in batches:
                for begin, end in chunks(batch.column(1)):
                    ids = batch.column(0).slice(begin, end - begin)
                    rows = list(index.value.matches(batch.column(1).slice(begin, end - begin)))
                    if rows:
                        text, item, alike, first = zip(*rows)
                        yield pa.RecordBatch.from_arrays(
                            [ids.take(pa.array(text)), pa.array([index.value.ids[k] for k in item]),
                             pa.array(alike), pa.array(first, pa.int64())], names=schema.names)
        return docs.mapInArrow(run, schema)

    found = None
    for index in _indexes(benchmark):
        part = search(docs.sparkSession.sparkContext.broadcast(index))
        found = part if found is None else found.unionAll(part)
    return found


def without_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    text = docs.columns.index("text")

    def drop(docs, index):
        def run(batches):
            for batch in batches:
                for begin, end in chunks(batch.column(text)):
                    part = batch.slice(begin, end - begin)
                    clean = np.ones(len(part), bool)
                    clean[[row for row, *_ in index.value.matches(part.column(text))]] = False
                    yield part.filter(pa.array(clean))
        return docs.mapInArrow(run, docs.schema)

    for index in _indexes(benchmark):
        docs = drop(docs, docs.sparkSession.sparkContext.broadcast(index))
    return docs


def leak_report(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return find_items(read_documents(spark, tables), read_documents(spark, tables, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return without_items(docs, read_documents(spark, tables, "benchmark"))
