"""Joining documents whose sets of five-word shingles are alike.

Two sets A and B with a Jaccard similarity of 0.8 or more differ in at most
(|A| + |B|) / 9 shingles. A parity sketch has a bit for every shingle hash, set if
an odd number of the set's shingles fall on it; a shingle that only one set has
flips one bit, so two sketches never differ in more bits than the sets do in
shingles. Sketches are cut into more blocks than sets of their size may differ in
shingles. Then some blocks must agree, and sets are joined on those. Sketches are
as wide as the hash, so a block is kept as the combined hash of its set bits.

Block widths depend on the size of the sets, so sets are joined within size bands;
a set also takes part in the next band if it may have a partner there.

How many blocks must agree is known for each set, and one with fewer agreeing
blocks has no partner. Those left are gathered in clusters by common blocks, and
compared exactly within them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.components import connected_components
from labledger.llm.frames import keep_in_place, read_documents
from labledger.llm.words import chunks, mix, shingles, split_words

SHINGLE = 5
BAND = 1.6              # upper over lower size of a band
SPARE = 1.3             # blocks over those that may differ
CLUSTER_SHINGLES = 4_000_000
BROADCAST_ROWS = 2_000_000

_LOWEST = [1]           # smallest size of each band
while _LOWEST[-1] < 1 << 40:
    _LOWEST.append(int(_LOWEST[-1] * BAND) + 1)
LOWEST = np.array(_LOWEST, np.int64)


def differing(size: np.ndarray, partner: np.ndarray) -> np.ndarray:
    """In how many shingles linked sets of these sizes differ at most."""
    return (size + partner) // 9


def band_blocks(values: np.ndarray, owner: np.ndarray, size: np.ndarray, band: np.ndarray) -> tuple[np.ndarray, ...]:
    """Blocks of the sketches of some sets in one band each.

    Returns the set and key of every block with a set bit, and for each set how
    many of its blocks agree with those of any linked set of the band. Where that
    is not sure to be one, the set also gives its empty blocks.
    """
    highest = LOWEST[band + 1] - 1
    count = (SPARE * (differing(highest, highest) + 1)).astype(np.int64) + 1
    first = np.concatenate([[0], np.cumsum(count)])
    seed = mix(band)[owner]
    place = first[owner] + (mix(values ^ seed) % count[owner].astype(np.uint64)).astype(np.int64)
    order = np.argsort(place)
    begin = np.flatnonzero(np.diff(place[order], prepend=-1))
    filled = place[order][begin]
    held = np.bitwise_xor.reduceat(mix(values + seed)[order], begin) if len(begin) else np.zeros(0, np.uint64)
    of = np.searchsorted(first, filled, side="right") - 1
    agreeing = np.bincount(of, minlength=len(size)) - differing(size, np.minimum(size * 5 // 4, highest))
    unsure = np.flatnonzero(agreeing < 1)
    if len(unsure):
        empty = np.concatenate([np.setdiff1d(np.arange(first[k], first[k + 1]), filled) for k in unsure])
        filled, held = np.concatenate([filled, empty]), np.concatenate([held, np.zeros(len(empty), np.uint64)])
        of = np.searchsorted(first, filled, side="right") - 1
    key = mix(held ^ mix((filled - first[of]) * 64 + band[of]))
    return of, key, np.maximum(agreeing, 1)


def sketch_rows(texts: pa.Array, seen: set[int]) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Set hash and size of each text, and (key, set, needed) of the blocks of sets that are not in ``seen`` yet.

    Sets of fewer than four shingles are linked with equal ones only, and have no blocks.
    """
    values, owner = shingles(split_words(texts, lower=True), SHINGLE)
    size = np.bincount(owner, minlength=len(texts))
    begin = np.concatenate([[0], np.cumsum(size)])
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values), dtype=np.uint64)])
    ids = mix(sums[begin[1:]] - sums[begin[:-1]] + size.astype(np.uint64)).view(np.int64)
    new = np.array([n > 3 and not (s in seen or seen.add(s)) for s, n in zip(ids.tolist(), size.tolist())], bool)
    band = np.searchsorted(LOWEST, size, side="right") - 1
    rows = []
    for up in (0, 1):
        use = new & (up == 0 or size * 5 // 4 >= LOWEST[band + 1])
        inside, at = use[owner], np.cumsum(use) - 1
        of, key, needed = band_blocks(values[inside], at[owner[inside]], size[use], band[use] + up)
        rows.append((key.view(np.int64), ids[use][of], (needed[of] * 64 + band[use][of] + up)))
    return ids, size, rows


_ROW = "key bigint, set_id bigint, doc_id bigint, number bigint"


def sketch_documents(docs: DataFrame) -> DataFrame:
    """A row with ``doc_id`` for every document (number: its shingles), and one without for every block.

    The number of a block holds how many blocks must agree, and the band.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for begin, end in chunks(batch.column(1)):
                doc = batch.column(0).slice(begin, end - begin).cast(pa.int64())
                ids, size, rows = sketch_rows(batch.column(1).slice(begin, end - begin), seen)
                # A document's own key spreads its row; bands keep the other keys apart from it.
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(np.arange(len(ids)) + ids).view(np.int64)), pa.array(ids),
                     pa.array(doc.fill_null(_NO_ID)), pa.array(size)], names=["key", "set_id", "doc_id", "number"])
                for key, set_id, number in rows:
                    yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(set_id), pa.nulls(len(key), pa.int64()),
                                                      pa.array(number)], names=["key", "set_id", "doc_id", "number"])
            pa.default_memory_pool().release_unused()
    return docs.select("doc_id", "text").mapInArrow(run, _ROW)


_NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id until the end


def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of keys and sets, those of documents, and once each those whose key several sets have."""
    last, lead, shared = None, None, False  # key of the last row, its row, and whether it is known to be shared
    for batch in batches:
        is_doc = batch.column(2).is_valid()
        yield batch.filter(is_doc)
        rows = batch.filter(pc.invert(is_doc))
        key, sets = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        new = np.ones(len(rows), bool)
        new[1:] = (key[1:] != key[:-1]) | (sets[1:] != sets[:-1])
        if len(rows) and key[0] == last:
            new[0] = sets[0] != lead.column(1)[0].as_py()
        rows, key, sets = rows.filter(pa.array(new)), key[new], sets[new]
        if not len(rows):
            continue
        begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        several = np.minimum.reduceat(sets, begin) != np.maximum.reduceat(sets, begin)
        if key[0] == last:
            goes_on = shared or several[0] or sets[0] != lead.column(1)[0].as_py()
            if goes_on and not shared:
                yield lead
            several[0] = goes_on
        yield rows.filter(pa.array(np.repeat(several, np.diff(np.append(begin, len(key))))))
        last, lead, shared = key[-1], rows.slice(len(rows) - 1), bool(several[-1])


def sets_with_partners(blocks: DataFrame) -> DataFrame:
    """(key, set_id) of blocks, without sets that agree with others in too few blocks of a band."""
    for _ in range(2):
        enough = (blocks.groupBy("set_id", "number").agg(F.count("key").alias("n"))
                  .where(F.col("n") >= F.shiftright("number", 6)).select("set_id", "number"))
        blocks = blocks.join(enough, ["set_id", "number"], "left_semi")
        several = blocks.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high"))
        blocks = keep_in_place(blocks.join(several.where("low <> high").select("key", "low"), "key")
                               .select("key", "set_id", "number", "low"))
        links = blocks.select(F.col("low").alias("a"), F.col("set_id").alias("b"))
        blocks = blocks.drop("low")
    return links


def linked_sets(group: pa.Table) -> pa.Table:
    """Links that connect all sets of a group which are linked directly or through others."""
    ids = group.column("set_id").to_numpy()
    values = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("shingles")]
    size = np.array([len(v) for v in values])
    owner = np.repeat(np.arange(len(ids)), size)
    _, shingle = np.unique(np.concatenate(values), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    of = np.split(shingle, np.cumsum(size)[:-1])
    left, links = np.ones(len(ids), bool), []
    for root in range(len(ids)):
        if not left[root]:
            continue
        left[root], todo = False, [root]
        while todo:
            k = todo.pop()
            count = begin[of[k] + 1] - begin[of[k]]
            at = np.repeat(begin[of[k]] - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(holders[at], minlength=len(ids))
            near = np.flatnonzero(left & (100 * shared >= 80 * (size[k] + size - shared)))
            left[near] = False
            links += [(ids[root], ids[other]) for other in near]
            todo += near.tolist()
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def compare_clusters(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Links between sets of a cluster; ``members`` has cluster, set_id, the doc_id of one document and its size.

    A cluster too large for one task is cut into parts, and every two parts are
    compared by a task of their own.
    """
    parts = (F.ceil(F.sum("number") / CLUSTER_SHINGLES)).cast("int")
    members = keep_in_place(members.join(members.groupBy("cluster").agg(parts.alias("parts")), "cluster"))
    small = members.count() <= BROADCAST_ROWS
    texts = docs.select("doc_id", "text").join(F.broadcast(members) if small else members, "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in chunks(batch.column(0)):
                values, owner = shingles(split_words(batch.column(0).slice(begin, end - begin), lower=True), SHINGLE)
                cuts = np.searchsorted(owner, np.arange(1, end - begin))
                held = [v.tobytes() for v in np.split(values, cuts)]
                yield pa.RecordBatch.from_arrays([*(c.slice(begin, end - begin) for c in batch.columns[1:]),
                                                  pa.array(held, pa.binary())], names=["cluster", "set_id", "parts", "shingles"])

    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    sets = (texts.select("text", "cluster", "set_id", "parts")
            .mapInArrow(run, "cluster bigint, set_id bigint, parts int, shingles binary")
            .withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .select("cluster", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                    "set_id", "shingles"))
    return sets.groupBy("cluster", "low", "high").applyInArrow(linked_sets, "a bigint, b bigint")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    A document's component is the smallest doc_id among those linked with it,
    directly or through others. Words are lower-cased (A-Z). A text of fewer than
    five words has its whole sequence as one shingle. Documents without words,
    or with a null text, are linked with nothing. Rows that repeat a doc_id are
    linked by their texts like any others; without a doc_id, a row takes part in
    links, but gives no component its name.
    """
    rows = keep_in_place(sketch_documents(docs).repartition("key").sortWithinPartitions("key", "set_id")
                         .mapInArrow(keep_shared, _ROW))
    documents = rows.where("doc_id is not null").select("doc_id", "set_id", "number")
    sets = documents.where("number > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("number").alias("number"))
    near = connected_components(sets_with_partners(rows.where("doc_id is null").select("key", "set_id", "number")))
    clusters = near.unionAll(near.select("root", "root")).distinct().toDF("set_id", "cluster")
    links = compare_clusters(docs, clusters.join(sets, "set_id"))
    roots = connected_components(links).select(F.col("node").alias("set_id"), "root")
    named = sets.join(roots, "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    lowest = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = keep_in_place(named.join(lowest, "root").select("set_id", "component_id"))
    no_id = F.lit(int(_NO_ID))
    component = F.when(F.col("number") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return documents.join(components, "set_id", "left").select(
        F.nullif("doc_id", no_id).alias("doc_id"), F.col("number").alias("n_shingles"),
        F.nullif(component, no_id).alias("component_id"))


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Shingles and group of every document."""
    return group_near_duplicates(read_documents(spark, tables))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest doc_id, columns unchanged."""
    others = keep_in_place(group_near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))
    if others.count() <= BROADCAST_ROWS:
        others = F.broadcast(others)
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)
