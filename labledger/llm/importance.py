"""Drawing the documents that read most like a target text.

Every run of up to ``longest`` words in a row is a feature, and features are counted
in hashed buckets. A bucket that the target uses more than the documents do gains
weight, and a document weighs as much as its features gain. Random noise that
depends on the document alone turns the highest scores into a weighted draw
without replacement, so reruns agree.

Texts are read by an automaton of the words met before, each bounded by delimiters
and carrying its CRC-32 and length. The CRC of a run follows from those of its words,
so no run is ever written out. Words that are not in the automaton are hashed one by
one, and the result is the same whatever it holds.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.frames import keep_in_place, read_documents
from labledger.llm.words import chunks
from labledger.operators.common import global_positions

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20        # shorter documents are not drawn
PERCENT = 10            # of the others
SEED = 2024
DICTIONARY_WORDS = 50_000
DICTIONARY_WORD_BYTES = 60

_DELIMITER = ord(" ")
# Letters (A-Z as a-z), digits and all that is not ASCII stay; other bytes end a word.
_FOLD = bytes(ord(chr(c).lower()) if c < 128 and chr(c).isalnum() else c if c > 127 else _DELIMITER for c in range(256))


@cache
def _zero_bytes() -> list[np.ndarray]:
    """For every k, what each of the four bytes of a CRC turns into when 2**k zero bytes follow."""
    one = np.array([zlib.crc32(bytes([b ^ 0xFF])) ^ 0xFF000000 for b in range(256)], np.uint32)
    value = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
    steps = [one[value & np.uint32(255)] ^ (value >> np.uint32(8))]
    for _ in range(30):
        steps.append(_follow(steps[-1], steps[-1]))
    return steps


def _follow(step: np.ndarray, crc: np.ndarray) -> np.ndarray:
    lanes = [step[k][(crc >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)]
    return lanes[0] ^ lanes[1] ^ lanes[2] ^ lanes[3]


def join_crc(left: np.ndarray, right: np.ndarray, right_length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings, from those of their parts."""
    for k, step in enumerate(_zero_bytes()[:int(right_length.max(initial=0)).bit_length()]):
        left = np.where(right_length >> k & 1 == 1, _follow(step, left), left)
    return left ^ right


class Dictionary:
    """An automaton of words between delimiters; it learns up to a fixed number of them from the texts it reads."""

    def __init__(self, size: int = DICTIONARY_WORDS):
        self.size, self.words, self.held = size, {}, 0
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self.payloads = np.zeros((0, 2), np.int64)

    def learn(self) -> None:
        """Rebuild the automaton once there are many new words."""
        if len(self.words) < 1.5 * self.held + 100 and not self.held < len(self.words) == self.size:
            return
        for number, word in enumerate(list(self.words)[self.held:], self.held):
            self.automaton.add_word(f" {word.decode('latin-1')} ", number)
        self.automaton.make_automaton()
        self.held = len(self.words)
        self.payloads = np.array([(crc, len(word)) for word, crc in self.words.items()], np.int64)

    def read(self, folded: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, CRC and length of all words of a text that begins and ends with a delimiter."""
        inside = np.frombuffer(folded, np.uint8) != _DELIMITER
        start, end = np.flatnonzero(inside[1:] > inside[:-1]) + 1, np.flatnonzero(inside[1:] < inside[:-1]) + 1
        crc, length = np.zeros(len(start), np.uint32), np.zeros(len(start), np.int64)
        if self.held:
            found = np.fromiter(chain.from_iterable(self.automaton.iter(folded.decode("latin-1"))), np.int64)
            at = np.searchsorted(end, found[::2])
            crc[at], length[at] = self.payloads[found[1::2]].T
        new = np.flatnonzero(length == 0)
        spelled = [folded[a:b] for a, b in zip(start[new].tolist(), end[new].tolist())]
        crc[new], length[new] = list(map(zlib.crc32, spelled)), end[new] - start[new]
        if len(self.words) < self.size:
            short = ((word, int(c)) for word, c in zip(spelled, crc[new]) if len(word) <= DICTIONARY_WORD_BYTES)
            self.words = dict(islice(chain(self.words.items(), dict(short).items()), self.size))
        self.learn()
        return start, crc, length


def text_features(texts: pa.Array, words: Dictionary, longest: int, buckets: int) -> tuple[np.ndarray, ...]:
    """Number of words of each text, and text and bucket of every feature."""
    raw = [x or b"" for x in texts.cast(pa.binary()).to_pylist()]
    begin = np.cumsum([1] + [len(x) + 1 for x in raw])
    start, crc, length = words.read(b" ".join([b"", *raw, b""]).translate(_FOLD))
    owner = np.searchsorted(begin, start, side="right") - 1
    run, owners, found = crc, [owner], [crc % buckets]
    delimiter = np.uint32(zlib.crc32(b" "))
    for more in range(1, longest):
        run = join_crc(run[:-1], np.broadcast_to(delimiter, len(run[:-1])), np.ones(len(run[:-1]), np.int64))
        run = join_crc(run, crc[more:], length[more:])
        whole = owner[more:] == owner[:len(run)]
        owners.append(owner[more:][whole])
        found.append(run[whole] % buckets)
    return np.bincount(owner, minlength=len(raw)), np.concatenate(owners), np.concatenate(found).astype(np.int64)


def count_buckets(texts: DataFrame, longest: int = LONGEST_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """Features of all texts by bucket; every task sends one row a bucket at most."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = Dictionary(), np.zeros(buckets, np.int64)
        for batch in batches:
            for begin, end in chunks(batch.column(0)):
                part = text_features(batch.column(0).slice(begin, end - begin), words, longest, buckets)
                total += np.bincount(part[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more often the target uses each bucket, rounded down."""
    s, t, buckets = int(source.sum()), int(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, longest: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Dictionary()
        for batch in batches:
            for begin, end in chunks(batch.column(1)):
                n_words, owner, bucket = text_features(
                    batch.column(1).slice(begin, end - begin), words, longest, len(gains))
                weight = np.bincount(owner, gains[bucket], len(n_words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, end - begin), pa.array(n_words),
                     pa.array(np.bincount(owner, minlength=len(n_words))), pa.array(weight)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int = SEED) -> Callable:
    """Gumbel noise in thousandths, from a hash of the seed and the document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(share)))


def rank_documents(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS,
                   longest: int = LONGEST_RUN, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``target`` has a column ``text``. Of the documents with ``least_words`` words or
    more, ``percent`` in a hundred are drawn and ranked from 1 on, ties by
    ``doc_id``; the others have no rank. A null text is empty and weighs 0. Rows
    without a ``doc_id`` share their noise and come last in ties; repeated rows are
    documents of their own. With an empty target, all buckets gain by the documents'
    own counts alone.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    scored = keep_in_place(weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise(seed)))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    ordered = global_positions(scored, [enough.desc(), F.desc("score"), F.asc_nulls_last("doc_id")], "rank")
    return ordered.select("doc_id", "n_features", "weight", "score",
                          F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, **parameters: int) -> DataFrame:
    """The drawn documents, columns unchanged; ``doc_id`` must be their key."""
    drawn = rank_documents(docs, target, **parameters).where("rank is not null").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def importance_report(spark: SparkSession, tables: str) -> DataFrame:
    """Weight, score and rank of all documents against the benchmark texts."""
    return rank_documents(read_documents(spark, tables), read_documents(spark, tables, "benchmark"))
