"""Toxicity by classifier chains.

The categories are predicted one after the other. Each has a linear model over the
words of a text, and the models after the first also get the probabilities of the
categories before theirs. In training these come from models that have not seen
the text, so a later model learns how far to trust the earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.frames import read_documents, with_text_columns
from labledger.llm.words import chunks, split_words

CATEGORIES = ("quality", "toxic")
SAMPLE_ROWS = 10_000
BUCKETS = 1 << 20
MODEL_WORDS = 3000
LEAST_EVIDENCE = 8.0  # chi-square by which a word's share of the category must be off to be used
FOLDS = 3
BEGINNINGS = (4, 5)

_MARK = np.zeros(256, np.int64)
_MARK[list(b""".,;:!?"')""")] = 1


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and word beginnings of each text: (text, bucket).

    Words lose their case and last punctuation marks. Beginnings of four and five
    bytes stand for the forms of a word that training has not seen.
    """
    words = split_words(texts, lower=True)
    end = words.end
    for _ in range(2):
        end = end - _MARK[words.data[end - 1]] * (end - words.start > 1)
    text, spans = words.text, [(words.text, words.hash_spans(words.start, end))]
    for length in BEGINNINGS:
        longer = end - words.start > length
        start = words.start[longer]
        spans.append((text[longer], words.hash_spans(start, start + length) + np.uint64(length)))
    pairs = np.unique(np.concatenate([t * BUCKETS + (h % np.uint64(BUCKETS)).astype(np.int64) for t, h in spans]))
    return pairs // BUCKETS, pairs % BUCKETS


@dataclass
class LinearModel:
    """Weights of words by bucket, of the earlier categories, and a constant."""

    words: np.ndarray
    earlier: np.ndarray
    constant: float

    def probability(self, text: np.ndarray, bucket: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(text, weights=self.words[bucket], minlength=len(earlier))
        return 1 / (1 + np.exp(-np.clip(score + earlier @ self.earlier + self.constant, -30, 30)))


def fit_linear(text: np.ndarray, bucket: np.ndarray, earlier: np.ndarray, label: np.ndarray,
               steps: int = 300, rate: float = 0.5, decay: float = 1e-5) -> LinearModel:
    """Logistic regression over the words that differ most between the classes."""
    n, positive = len(label), label.sum()
    words = np.zeros(BUCKETS)
    if positive in (0, n):
        return LinearModel(words, np.zeros(earlier.shape[1]), float(np.log((positive + 0.5) / (n - positive + 0.5))))
    with_word = np.bincount(bucket, minlength=BUCKETS)
    expected = with_word * positive / n
    surplus = np.bincount(bucket, weights=label[text], minlength=BUCKETS) - expected
    evidence = surplus ** 2 / (expected + 1)
    chosen = np.argsort(-evidence, kind="stable")[:MODEL_WORDS]
    chosen = chosen[evidence[chosen] > LEAST_EVIDENCE]
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    used = column[bucket] >= 0
    text, place = text[used], column[bucket[used]]
    weights = [np.zeros(len(chosen)), np.zeros(earlier.shape[1]), np.array([np.log(positive / (n - positive))])]
    squares = [np.full(w.shape, 1e-8) for w in weights]
    for _ in range(steps):
        score = np.bincount(text, weights=weights[0][place], minlength=n) + earlier @ weights[1] + weights[2]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / n
        slopes = [np.bincount(place, weights=error[text], minlength=len(chosen)) + decay * weights[0],
                  earlier.T @ error + decay * weights[1], np.array([error.sum()])]
        for w, s, slope in zip(weights, squares, slopes):
            s += slope ** 2
            w -= rate * slope / np.sqrt(s)
    words[chosen] = weights[0]
    return LinearModel(words, weights[1], float(weights[2][0]))


def fit_chain(text: np.ndarray, bucket: np.ndarray, labels: np.ndarray) -> list[LinearModel]:
    """A model for each column of ``labels``, in order."""
    n, chain, earlier = len(labels), [], np.zeros((len(labels), 0))
    fold = np.arange(n) % FOLDS
    for label in labels.T:
        chain.append(fit_linear(text, bucket, earlier, label))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            rows, place = np.flatnonzero(fold != k), np.cumsum(fold != k) - 1
            seen = fold[text] != k
            model = fit_linear(place[text[seen]], bucket[seen], earlier[rows], label[rows])
            unseen[fold == k] = model.probability(text, bucket, earlier)[fold == k]
        earlier = np.column_stack([earlier, unseen])
    return chain


def train_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES,
                sample_rows: int = SAMPLE_ROWS) -> list[LinearModel]:
    """A chain fitted on about ``sample_rows`` labelled documents, drawn by a hash of their ids.

    Tasks reduce texts to word buckets; the driver gets those and fits the
    models. Rows without an id or with a null label are left out.
    """
    labels = labels.select("doc_id", *categories).dropna()
    share = min(1.0, sample_rows / max(1, labels.count()))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    drawn = labels.where(chance < share).join(docs.select("doc_id", "text"), "doc_id").select("text", *categories)

    def run(batches):
        for batch in batches:
            for begin, end in chunks(batch.column(0)):
                text, bucket = word_buckets(batch.column(0).slice(begin, end - begin))
                buckets = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(text, np.arange(end - begin + 1)), pa.int32()), pa.array(bucket, pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [buckets, *(c.slice(begin, end - begin).cast(pa.float64()) for c in batch.columns[1:])],
                    names=["buckets", *categories])

    schema = ", ".join(["buckets array<int>", *(f"{c} double" for c in categories)])
    rows = drawn.mapInArrow(run, schema).toArrow()
    held = rows.column("buckets").combine_chunks()
    sizes = held.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return fit_chain(np.repeat(np.arange(len(rows)), sizes), held.flatten().to_numpy(),
                     np.column_stack([rows.column(c).to_numpy() for c in categories]))


def predict(docs: DataFrame, chain: list[LinearModel], categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """Add the probability ``p_<category>`` of every category.

    Null and empty texts get what the models say of a text without words; equal
    texts get equal probabilities; input columns with these names are replaced.
    """
    models = docs.sparkSession.sparkContext.broadcast(chain)

    def compute(texts: pa.Array) -> list[np.ndarray]:
        text, bucket = word_buckets(texts)
        earlier = np.zeros((len(texts), 0))
        for model in models.value:
            earlier = np.column_stack([earlier, model.probability(text, bucket, earlier)])
        return list(earlier.T)

    return with_text_columns(docs, ", ".join(f"p_{c} double" for c in categories), compute)


def toxicity_report(spark: SparkSession, tables: str) -> DataFrame:
    """Probabilities of every document, and whether it is toxic."""
    docs = read_documents(spark, tables).select("doc_id", "text")
    chain = train_chain(docs, read_documents(spark, tables, "labels"))
    return predict(docs, chain).drop("text").withColumn("toxic", F.col("p_toxic") >= 0.5)
