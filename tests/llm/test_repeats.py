"""Runs of words against a search by every period, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from labledger.llm import repeats
from tests.llm.helpers import ODD, documents, prose, words


def _runs(own, least):
    """All runs, by comparing the text with itself at every distance; the smallest period comes first."""
    found = {}
    for period in range(1, len(own) // 2 + 1):
        begin = 0
        while begin + period < len(own):
            end = begin
            while end + period < len(own) and own[end] == own[end + period]:
                end += 1
            if end + period - begin >= max(least, 2 * period):
                found.setdefault((begin, end + period - begin), period)
            begin = max(end, begin + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts(count):
    draw = random.Random(3)
    for _ in range(count):
        own = [str(draw.randrange(draw.choice([1, 2, 3, 6]))) for _ in range(draw.randrange(60))]
        if own and draw.random() < 0.5:
            start, period = draw.randrange(len(own)), draw.randrange(1, 15)
            own = own[:start] + [own[start:start + period][(k - start) % len(own[start:start + period])]
                                 for k in range(start, len(own))]
        yield own


@pytest.mark.parametrize("least", [2, 7, 12])
def test_automaton_finds_every_run(least):
    for own in _texts(400):
        assert repeats.find_runs(own, least) == _runs(own, least)


def test_documents_keep_one_period_of_each_run(spark):
    line = prose(4, 15)
    texts = [*ODD, "a " * 500, f"x {line}\n{line} {line} y", f"{line} {prose(5, 40)} {line}", "é\x85è " * 9, "A a " * 6 + "b a " * 7]
    texts += [" ".join(own) for own in _texts(60)]
    found = {r["doc_id"]: r for r in repeats.collapse_runs(documents(spark, texts)).collect()}
    digests = {r["doc_id"]: r for r in repeats.describe_runs(repeats.collapse_runs(documents(spark, texts))).collect()}
    for k, text in enumerate(texts):
        own = words(text, lower=False)
        runs = _runs(own, 12) if len(own) < 5000 else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = " ".join(w for i, w in enumerate(own) if i not in dropped)
        assert ([tuple(r) for r in found[k]["runs"]], found[k]["collapsed"]) == (runs, left)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        lines = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        assert tuple(digests[k])[1:] == (
            len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(left.encode()).hexdigest())
    assert found[len(ODD)]["collapsed"] == "a"
    assert found[len(ODD) + 2]["runs"] == []  # a line that returns after other words is no run


def test_one_word_repeated_in_a_very_long_text_takes_time_in_proportion():
    assert repeats.find_runs([7] * 200_000) == [(0, 200_000, 1)]


def test_missing_rows_and_clashing_columns(spark):
    docs = documents(spark, [None, "a b " * 9]).withColumns({"runs": F.lit(1), "collapsed": F.lit("given")})
    rows = repeats.collapse_runs(docs.withColumn("doc_id", F.lit(None).cast("long"))).collect()
    assert sorted(r["collapsed"] for r in rows) == ["", "a b"]
    assert repeats.describe_runs(repeats.collapse_runs(docs.where("doc_id < 0"))).count() == 0
