"""Quality rules in a short-circuit cascade.

Cheap rules that reject much should run first, since a document rejected by one
rule is not looked at by the next. The order comes from a sample: each rule runs
on all of it, and rules are sorted by rejected documents per second. The order
changes the work, never the verdict: a document is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from labledger.llm.frames import read_documents, with_text_columns
from labledger.llm.words import mix, sequences, split_words

MIN_WORDS = 20
WINDOW = 8
SAMPLE_ROWS = 1000

_SYMBOL, _UPPER, _LETTER, _INNER = (np.zeros(256, bool) for _ in range(4))
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER[ord("A"):ord("Z") + 1] = True
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1] = True
_LETTER[0xC3:0xF5], _LETTER[0xE2] = True, False  # first bytes of other letters; 0xE2 begins punctuation and symbols
_INNER[0x80:0xC0] = True  # bytes of a character after its first


class Texts:
    """A few megabytes of texts with the figures that rules look at, made when first asked for."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def take(self, rows: np.ndarray) -> Texts:
        return self if len(rows) == len(self.texts) else Texts(self.texts.take(pa.array(rows)))

    @cached_property
    def words(self):
        return split_words(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        return self.words.counts

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.words.bytes_where(_SYMBOL[self.words.data])

    @cached_property
    def word_chars(self) -> np.ndarray:
        words, chars = self.words, np.concatenate([[0], np.cumsum(~_INNER[self.words.data])])
        return _sum_by(chars[words.end] - chars[words.start], words.text, len(self.texts))

    @cached_property
    def n_lines(self) -> np.ndarray:
        """Lines with a word."""
        return np.bincount(self._lines[1], minlength=len(self.texts))

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of their text."""
        hashes, owner = self._lines
        _, first = np.unique(mix(hashes + mix(owner)), return_index=True)
        return self.n_lines - np.bincount(owner[first], minlength=len(self.texts))

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray]:
        words = self.words
        cut = np.flatnonzero(words.data == ord("\n"))
        start = np.unique(np.concatenate([words.offsets[:-1], cut + 1]))
        start = start[start < len(words.data)]
        end = np.minimum(np.append(start[1:], len(words.data)), len(words.data))
        end = end - (words.data[end - 1] == ord("\n")) if len(start) else end
        full = np.searchsorted(words.start, end) > np.searchsorted(words.start, start)
        start, end = start[full], end[full]
        return words.hash_spans(start, end), np.searchsorted(words.offsets, start, side="right") - 1

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside a window of eight words that the text holds twice or more."""
        words, owner = self.words, self.words.text
        windows = sequences(words.hashes(), WINDOW)
        inside = np.flatnonzero(owner[:len(windows)] == owner[WINDOW - 1:]) if len(windows) else np.zeros(0, int)
        _, group, count = np.unique(mix(windows[inside] + mix(owner[inside])), return_inverse=True, return_counts=True)
        again = inside[count[group] > 1]
        edges = np.zeros(len(owner) + 1, np.int64)
        np.add.at(edges, again, 1)
        np.add.at(edges, again + WINDOW, -1)
        return _sum_by(np.cumsum(edges)[:-1] > 0, owner, len(self.texts))


def _sum_by(values: np.ndarray, owner: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(owner, weights=values, minlength=size).astype(np.int64)


def too_short_or_repetitive(texts: Texts) -> np.ndarray:
    """Fewer than 20 words, or over 30% of the words in repeated windows."""
    return (texts.n_words < MIN_WORDS) | (100 * texts.n_repeat_words > 30 * texts.n_words)


def many_symbols(texts: Texts) -> np.ndarray:
    """More than one of ``#*$%&|<>`` for every four words."""
    return 4 * texts.n_symbols > texts.n_words


def many_capitals(texts: Texts) -> np.ndarray:
    """Over half of the letters, of any script, are A to Z."""
    words = texts.words
    return 2 * words.bytes_where(_UPPER[words.data]) > words.bytes_where(_LETTER[words.data])


def many_exclamations(texts: Texts) -> np.ndarray:
    """More than one exclamation mark for every four words."""
    return 4 * texts.words.bytes_where(texts.words.data == ord("!")) > texts.n_words


def repeated_lines(texts: Texts) -> np.ndarray:
    """Over half of the lines equal an earlier one."""
    return 2 * texts.n_dup_lines > texts.n_lines


def repeated_words(texts: Texts) -> np.ndarray:
    """Over 30% of the words equal the word before them."""
    hashes, owner = texts.words.hashes(), texts.words.text
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    return 10 * np.bincount(owner[1:][again], minlength=len(texts.texts)) > 3 * texts.n_words


def odd_word_length(texts: Texts) -> np.ndarray:
    """Words have fewer than 2 or more than 20 characters on average."""
    return (texts.word_chars < 2 * texts.n_words) | (texts.word_chars > 20 * texts.n_words)


Rule = Callable[[Texts], np.ndarray]
BASE_RULE: Rule = too_short_or_repetitive
RULES: tuple[Rule, ...] = (many_symbols, many_capitals, many_exclamations, repeated_lines, repeated_words, odd_word_length)


def order_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS,
                text: str = "text") -> list[Rule]:
    """Rules by documents rejected per second, best first, as measured on ``sample_rows`` documents."""
    sample = Texts(pa.array([row[0] for row in docs.select(text).take(sample_rows)], pa.string()))
    sample.words  # made for every document anyway, so no rule's cost

    def gain(rule: Rule) -> float:
        began = time.perf_counter()
        return rule(sample).sum() / (time.perf_counter() - began)

    return sorted(rules, key=gain, reverse=True)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Documents with their figures and a verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` and ``rejected_by`` (the first
    rule of the cascade that rejected the document; which one it is when several
    would depends on the measured order). The base rule needs only the figures
    that are made for every document and always runs first. A null text counts
    as empty and is rejected; equal rows get equal verdicts; input columns with
    these names are replaced.
    """
    cascade = order_rules(docs, rules, text=text)

    def compute(column: pa.Array) -> list:
        texts = Texts(column)
        failed = BASE_RULE(texts)
        reason = np.where(failed, BASE_RULE.__name__, None)
        left = np.flatnonzero(~failed)
        for rule in cascade:
            if not len(left):
                break
            rejected = rule(texts.take(left))
            reason[left[rejected]] = rule.__name__
            left = left[~rejected]
        kept = np.zeros(len(column), bool)
        kept[left] = True
        return [texts.n_words, texts.word_chars, texts.n_symbols, texts.n_dup_lines, texts.n_repeat_words,
                failed, kept, pa.array(reason, pa.string())]

    return with_text_columns(
        docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "base_failed boolean, kept boolean, rejected_by string", compute, text)


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Figures and verdict of every document."""
    return judge(read_documents(spark, tables).select("doc_id", "text")).drop("text")


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that no rule rejects, columns unchanged."""
    return judge(docs).where("kept").select(*docs.columns)
