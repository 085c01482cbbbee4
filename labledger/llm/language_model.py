"""A language model over words: a probabilistic suffix tree.

The nodes of the tree are contexts of no, one or two words. A context gets a node
only if the words after it are distributed otherwise than after the shorter
context, by their likelihood ratio. A word is scored by the longest context that
has a node; what that node keeps no probability for goes by the shorter one.

Every word is a symbol of the tree, and every context or continuation that occurs
twice can get into it, so the tree grows with the text. It is a table: for each
sequence of one to three words it has what the last word gains over the shorter
context, and what is left for words that the sequence, as a context, keeps no
probability for. The score of a text is the sum over all its sequences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labledger.llm.frames import TemporaryTables, keep_without_shuffles, read_documents, without_shuffles
from labledger.llm.words import chunks, mix, split_words, unmix

LEAST = 2                     # occurrences of a context and of a continuation
DISCOUNT = 0.5                # taken from each count in a context
GAIN = 3.0                    # log-likelihood that each kept continuation must gain
END = -1                      # the token after the last word, as a word hash
# These two only save shuffling: sequences with this share of all tokens are known to
# every task, and a bit map of this many 64-bit cells tells most of those in no table.
COMMON_SHARE = 1 / 4_000_000
CELLS = 1 << 21
LOOK_UPS = 3                  # in so many steps, other sequences are looked up; the disk holds one at a time
PART_TOKENS = 1_000_000       # of the training texts, for each group of sequences that a task holds
GROUP_BYTES = 1 << 24         # of codes to look up, for each group of texts that is answered together
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of some texts with an end after each, and where each text begins."""
    words = split_words(texts, lower=True)
    hashes = np.insert(words.hashes().view(np.int64), words.first[1:], END)
    return hashes, words.first + np.arange(len(words.first))


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each wanted value in sorted keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Codes of sequences, from those without their last and without their first word."""
    return mix(context.view(np.uint64) * _BASE + shorter.view(np.uint64)).view(np.int64)


def context_of(code: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The context that was joined with ``shorter`` to ``code``."""
    return ((unmix(code.view(np.uint64)) - shorter.view(np.uint64)) * _INVERSE).view(np.int64)


def pairs_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the one before; a text begins after an end."""
    return np.concatenate([[END], tokens[:-1]]).astype(np.int64), tokens


def triples_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of tokens with the pair before; nothing reaches over an end."""
    pairs = joined(*pairs_of(tokens))
    inside = np.flatnonzero(tokens[:-1] != END)
    return pairs[inside], pairs[inside + 1]


def bit_map(codes: DataFrame) -> np.ndarray:
    """A bit for each ``code``, by its hash."""
    cell, bit = F.col("code").bitwiseAND(CELLS - 1), F.expr("shiftleft(1L, cast(shiftrightunsigned(code, 58) as int))")
    with without_shuffles(codes.sparkSession):
        rows = codes.groupBy(cell.alias("cell")).agg(F.bit_or(bit).alias("bits")).toArrow()
    cells = np.zeros(CELLS, np.uint64)
    cells[rows.column("cell").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return cells


def may_have(cells: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """False only for codes that the bit map was not made of."""
    return (cells[codes & (CELLS - 1)] >> (codes.view(np.uint64) >> np.uint64(58))) & np.uint64(1) == 1


def pack(columns: list[np.ndarray]) -> bytes:
    """Parallel columns of 64-bit integers, the first one rising, as bytes that compress well."""
    first = np.diff(columns[0], prepend=0)
    return b"".join(np.ascontiguousarray(c.astype(np.int64)).view(np.uint8).reshape(-1, 8).T.tobytes()
                    for c in (first, *columns[1:]))


def unpack(held: bytes, columns: int) -> np.ndarray:
    """The columns that were packed."""
    values = np.frombuffer(held, np.uint8).reshape(columns, 8, -1).transpose(0, 2, 1).copy().view(np.int64)[:, :, 0]
    values[0] = np.cumsum(values[0])
    return values


def packs(parts: int, code: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part of the range of codes; ``code`` is sorted."""
    part = part_of(code, parts)
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    held = [pack([c[begin:end] for c in (code, *columns)]) for begin, end in zip(cuts[:-1], cuts[1:])]
    return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), pa.array(held, pa.binary())], names=["part", "held"])


def part_of(code, parts: int):
    """Which of so many equal parts of the range of all codes has this one (an array or a column)."""
    if isinstance(code, np.ndarray):
        return ((code >> 32) + (1 << 31)) * parts >> 32
    return F.shiftright((F.shiftright(code, 32) + F.lit(1 << 31)) * F.lit(parts).cast("long"), 32)


def summed(code: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different code is first met, in the order of codes, and the sum of its counts."""
    order = np.argsort(code)
    new = np.flatnonzero(np.diff(code[order], prepend=code[order[:1]] - 1))
    return order[new], np.add.reduceat(n[order], new) if len(new) else n[:0]


def repeated(docs: DataFrame, sequences: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], parts: int) -> DataFrame:
    """``context``, ``shorter``, ``n`` and ``code`` of all sequences that the texts have at least ``LEAST`` times.

    Most sequences occur once. So tasks do not send a row for each, but one for each of
    ``parts`` parts of the range of codes, with all their sequences in it.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for begin, end in chunks(batch.column(0)):
                context, shorter = sequences(tokens_of(batch.column(0).slice(begin, end - begin))[0])
                held.append((joined(context, shorter), shorter))
            if held:
                code, shorter = (np.concatenate(x) for x in zip(*held))
                at, n = summed(code, np.ones(len(code), np.int64))
                yield packs(parts, code[at], shorter[at], n)

    def total(part: pa.Table) -> pa.Table:
        code, shorter, n = np.concatenate([unpack(x.as_buffer(), 3) for x in part.column("held")], axis=1)
        at, n = summed(code, n)
        at, n = at[n >= LEAST], n[n >= LEAST]
        return pa.table({"context": context_of(code[at], shorter[at]), "shorter": shorter[at], "n": n, "code": code[at]})

    return (docs.select("text").mapInArrow(count, "part bigint, held binary").groupBy("part")
            .applyInArrow(total, "context bigint, shorter bigint, n bigint, code bigint"))


def grow(sequences: DataFrame, known: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Contexts that differ enough from their shorter ones, and the sequences with their probabilities.

    ``known`` has ``code``, ``n`` and ``log``, the log probability of the last word,
    for all sequences that are one word shorter. Contexts have ``code`` and ``rest``,
    the log weight of the shorter context for all words not kept; sequences have
    ``code``, ``n``, ``log`` and ``gain``, which is 0 for those not kept. ``keep``
    writes rows that are read more than once.
    """
    own, above = F.log((F.col("n") - DISCOUNT) / F.col("total")), F.col("above")
    rows = keep(
        sequences.join(known.select(F.col("code").alias("context"), F.col("n").alias("total")).hint("shuffle_hash"), "context")
        .join(known.select(F.col("code").alias("shorter"), F.col("log").alias("above")).hint("shuffle_hash"), "shorter")
        .select("context", "code", "n", "total", "above", F.when(F.col("n") * F.abs(own - above) > GAIN, own).alias("own")))
    sums = rows.where("own is not null").groupBy("context").agg(
        F.sum(F.exp("own")).alias("kept"), F.sum(F.exp("above")).alias("before"), F.count("own").alias("size"),
        F.sum(F.col("n") * (F.col("own") - above)).alias("gained"), (F.max("total") - F.sum("n")).alias("others"))
    rest = F.log(F.greatest(1 - F.col("kept"), F.lit(1e-9)) / F.greatest(1 - F.col("before"), F.lit(1e-9)))
    contexts = keep(
        sums.withColumn("rest", rest)
        .where((F.col("gained") + F.col("others") * F.col("rest") > GAIN * F.col("size")) & (F.col("before") < 1 - 1e-6))
        .select("context", "rest"))
    shorter = above + F.coalesce("rest", F.lit(0.0))
    log = F.when(F.col("rest").isNotNull(), F.coalesce("own", shorter)).otherwise(above)
    return (contexts.withColumnRenamed("context", "code"),
            rows.join(contexts.hint("shuffle_hash"), "context", "left").select("code", "n", log.alias("log"), (log - shorter).alias("gain")))


def grow_tree(training: DataFrame, counts: DataFrame, scale: float,
              keep: Callable[[DataFrame], DataFrame] = keep_without_shuffles) -> DataFrame:
    """The tree of the texts of ``training``, whose words are counted in ``counts``.

    ``scale`` is the sum of all smoothed counts. A row has the ``code`` of a sequence,
    ``n``, ``gain``, ``rest``, and ``word``, which is its gain if it is a single word
    and else null. Words gain over one that training does not have. ``keep`` writes
    the tree.
    """
    spark, parts = training.sparkSession, parts_for(scale)
    words = counts.where(F.col("n") >= LEAST).withColumn("log", F.log((F.col("n") + 0.5) / scale))
    with TemporaryTables(spark) as held:
        with TemporaryTables(spark) as passing:
            after_one, pairs = map(held.keep, grow(passing.keep(repeated(training, pairs_of, parts)), words, passing.keep))
        cells = spark.sparkContext.broadcast(bit_map(pairs))

        def frequent_triples(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            context, shorter = triples_of(tokens)
            keep = may_have(cells.value, context) & may_have(cells.value, shorter)
            return context[keep], shorter[keep]

        with TemporaryTables(spark) as passing:
            after_two, triples = grow(passing.keep(repeated(training, frequent_triples, parts)), pairs, passing.keep)
            after_two, triples = held.keep(after_two), held.keep(triples.where("gain != 0"))
        gain, none, no_word = F.log((F.col("n") + 0.5) / 0.5), F.lit(0.0), F.lit(None).cast("double").alias("word")
        words = counts.select("code", "n", gain.alias("gain"), none.alias("rest"), gain.alias("word"))
        pairs, triples = (x.where("gain != 0").select("code", "n", "gain", none.alias("rest"), no_word) for x in (pairs, triples))
        contexts = after_one.unionByName(after_two).select(
            "code", F.lit(0).cast("long").alias("n"), none.alias("gain"), "rest", no_word)
        # Only words and pairs that occur often enough can be contexts too.
        both = words.where(F.col("n") >= LEAST).unionByName(pairs).unionByName(contexts)
        return keep(both.groupBy("code").agg(*[F.sum(c).alias(c) for c in ("n", "gain", "rest", "word")])
                    .unionByName(words.where(F.col("n") < LEAST)).unionByName(triples))


def parts_for(scale: float) -> int:
    return int(scale // PART_TOKENS) + 1


def count_words(training: DataFrame, keep: Callable[[DataFrame], DataFrame] = keep_without_shuffles) -> DataFrame:
    """``code`` and ``n`` of all words, and of the end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.unique(tokens_of(batch.column(0).slice(begin, end - begin))[0], return_counts=True)
                    for begin, end in chunks(batch.column(0))]
            if held:
                code, n = (np.concatenate(x) for x in zip(*held))
                at, n = summed(code, n)
                yield pa.RecordBatch.from_arrays([pa.array(code[at]), pa.array(n)], names=["code", "n"])

    return keep(training.select("text").mapInArrow(run, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")))


def look_up_rare(rows: DataFrame, tree: DataFrame, parts: int, step: int) -> DataFrame:
    """For each ``_row`` the sums over those of its codes (``_rare``) that the tree has.

    Of ``parts`` parts of the range of codes, a step takes every one that leaves it
    when divided by ``LOOK_UPS``. A text has codes in most parts, so a part does not
    answer with a row for each text, but with one for each group of texts.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in chunks(batch.column(1), GROUP_BYTES):
                rows, rare = (c.slice(begin, end - begin) for c in batch.columns)
                code = np.frombuffer(b"".join(rare.to_pylist()), np.int64)
                row = np.repeat(rows.to_numpy(), pc.binary_length(rare).to_numpy() // 8)
                mine = part_of(code, parts) % LOOK_UPS == step
                code, row = code[mine], row[mine]
                order = np.argsort(code)
                sent = packs(parts, code[order], row[order])
                yield sent.append_column("texts", pa.array(np.full(len(sent), rows[0].as_py())))

    def weigh(asked: pa.Table, tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("code")
        own, weight, word = (tree.column(c).to_numpy() for c in ("code", "weight", "word"))
        held = []
        for x in asked.column("held"):
            code, row = unpack(x.as_buffer(), 2)
            place, known = look_up(own, code)
            row, *sums = sums_by(row[known], weight[place[known]], word[place[known]])
            held.append(pack([row, *(x.view(np.int64) for x in sums)]))
        return pa.table({"texts": asked.column("texts"), "held": pa.array(held, pa.binary())})

    def add(answers: pa.Table) -> pa.Table:
        row, *sums = np.concatenate([unpack(x.as_buffer(), 4) for x in answers.column("held")], axis=1)
        row, at = np.unique(row, return_inverse=True)
        words, word, weight = (np.bincount(at, x.view(float), len(row)).astype(float) for x in sums)
        return pa.table({"_row": row, "_words": words.astype(np.int64), "_word": word, "_weight": weight})

    tree = tree.select(part_of(F.col("code"), parts).alias("part"), "code", "weight", "word").where(F.col("part") % LOOK_UPS == step)
    return (rows.mapInArrow(deal, "part bigint, held binary, texts bigint").groupBy("part").cogroup(tree.groupBy("part"))
            .applyInArrow(weigh, "texts bigint, held binary").groupBy("texts")
            .applyInArrow(add, "_row bigint, _words bigint, _word double, _weight double"))


def sums_by(row: np.ndarray, weight: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """Different rows, and for each the number of words, their gains and all weights; ``word`` is NaN for other sequences."""
    row, at = np.unique(row, return_inverse=True)
    is_word = ~np.isnan(word)
    return row, *(np.bincount(at, x, len(row)).astype(float) for x in (is_word, np.where(is_word, word, 0), weight))


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of texts by a model of the texts of ``training``.

    Adds ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``,
    ``base_score`` (by smoothed word counts alone) and ``score``. Words are
    lower-cased (A-Z); every text has an end as its last token, so an empty or
    null one has just that. Equal texts have equal scores; repeated rows stay;
    input columns with these names are replaced.
    """
    added = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    docs = docs.drop(*added)
    with TemporaryTables(docs.sparkSession) as held:
        return keep_without_shuffles(score_with(docs, training, held.keep))


def score_with(docs: DataFrame, training: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """:func:`score`, with tables written by ``keep``, which the result reads."""
    counts = count_words(training, keep)
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    scale = n_tokens + 0.5 * (n_words + 1)
    tree = grow_tree(training, counts, scale, keep).select("code", "n", (F.col("gain") + F.col("rest")).alias("weight"), "word")
    is_common = F.col("n") >= max(1, n_tokens * COMMON_SHARE)
    common = tree.where(is_common).toArrow().sort_by("code")
    model = docs.sparkSession.sparkContext.broadcast((
        *(common.column(c).to_numpy() for c in ("code", "weight", "word")), bit_map(tree)))
    given = [f.name for f in docs.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, weight, word, cells = model.value
        for batch in batches:
            for begin, end in chunks(batch.column(0)):
                tokens, first = tokens_of(batch.column(0).slice(begin, end - begin))
                owner = np.repeat(np.arange(end - begin), np.diff(first))
                inside = np.flatnonzero(tokens[:-1] != END) + 1
                codes = np.concatenate([tokens, joined(*pairs_of(tokens)), joined(*triples_of(tokens))])
                maybe = np.flatnonzero(may_have(cells, codes))
                maybe = maybe[np.argsort(codes[maybe])]  # a sorted search is several times faster
                codes, owner = codes[maybe], np.concatenate([owner, owner, owner[inside]])[maybe]
                place, known = look_up(common, codes)
                rare = np.flatnonzero(~known)
                rare = rare[np.argsort(owner[rare], kind="stable")]
                cuts = np.searchsorted(owner[rare], np.arange(end - begin + 1))
                owner, place = owner[known], place[known]
                is_word = ~np.isnan(word[place])
                sums = [np.bincount(owner, weights=x, minlength=end - begin).astype(kind) for x, kind in (
                    (is_word, np.int64), (np.where(is_word, word[place], 0), float), (weight[place], float))]
                codes, cuts = codes[rare], cuts.tolist()
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(begin, end - begin) for c in batch.columns[1:]), pa.array(np.diff(first)),
                     *map(pa.array, sums), pa.array([codes[i:j].tobytes() for i, j in zip(cuts, cuts[1:])], pa.binary())],
                    names=[*given, "n_tokens", "_known", "_base", "_score", "_rare"])

    schema = StructType([*(docs.schema[c] for c in given), *StructType.fromDDL(
        "n_tokens bigint, _known bigint, _base double, _score double, _rare binary")])
    rows = keep(docs.select("text", *given).mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()))
    # All other sequences get their weights from the table; those not in it weigh nothing.
    found = reduce(DataFrame.unionByName, [
        keep(look_up_rare(rows.select("_row", "_rare"), tree.where(~is_common), LOOK_UPS * parts_for(scale), step))
        for step in range(LOOK_UPS)]).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("_words", "_word", "_weight")])

    def log10(own: str, joined_sum: str):
        least = F.col("n_tokens") * float(np.log(0.5 / scale))
        return (least + F.col(own) + F.coalesce(joined_sum, F.lit(0.0))) / float(np.log(10))

    return rows.join(found, "_row", "left").select(
        *given, "n_tokens", (F.col("_known") + F.coalesce("_words", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        log10("_base", "_word").alias("base_score"), log10("_score", "_weight").alias("score"))


def score_report(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of all documents by a model that has learned from four fifths of them."""
    remainder = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5
    docs = read_documents(spark, tables).select("doc_id", "text", (remainder == 1).alias("held_out"))
    return score(docs, docs.where("not held_out"))
