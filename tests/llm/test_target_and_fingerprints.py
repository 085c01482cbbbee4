"""Importance resampling and SimHash groups against plain versions, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from labledger.llm import importance, simhash
from tests.llm.helpers import ODD, documents, prose, words

RUN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _features(text, longest):
    own = RUN_WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return len(own), [" ".join(own[i:i + n]) for n in range(1, longest + 1) for i in range(len(own) - n + 1)]


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 500)])
def test_importance_equals_counting_written_out_features(spark, longest, buckets):
    texts = [*ODD, *(prose(k, 15 + 3 * k) for k in range(20)), "Don't STOP-me, 3,5% ÄÖ; naïve\tx_y"]
    target = [prose(90, 80, 60), "w1-w2 w3", None]
    found = {r["doc_id"]: r for r in importance.rank_documents(
        documents(spark, texts), documents(spark, target), longest=longest, buckets=buckets).collect()}

    def count(many):
        return Counter(zlib.crc32(f.encode()) % buckets for text in many for f in _features(text, longest)[1])

    s, t = count(texts), count(target)
    expected = {}
    for k, text in enumerate(texts):
        n, features = _features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
                     for b in (zlib.crc32(f.encode()) % buckets for f in features))
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        expected[k] = [n, len(features), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((k for k, row in expected.items() if row[0] >= 20), key=lambda k: (-expected[k][3], k))
    for rank, k in enumerate(able[:len(able) // 10], 1):
        expected[k][4] = rank
    assert len(able) >= 20
    assert {k: [r["n_features"], r["weight"], r["score"], r["rank"]] for k, r in found.items()} == {
        k: row[1:] for k, row in expected.items()}


def test_a_small_dictionary_gives_the_same_words():
    text = f" {prose(3, 3000)} zürich ".encode()
    small, large = importance.Dictionary(5), importance.Dictionary()
    for _ in range(3):
        for a, b in zip(small.read(text), large.read(text)):
            assert np.array_equal(a, b)
    assert small.held == 5 and large.held > 300


def test_drawn_documents_read_like_the_target(spark):
    docs = documents(spark, [prose(k, 60, 50 if k % 4 == 0 else 5000) for k in range(80)])
    drawn = importance.draw_documents(docs, documents(spark, [prose(500, 2000, 50)]))
    assert drawn.columns == docs.columns
    ids = [r["doc_id"] for r in drawn.collect()]
    assert len(ids) == 8 and all(k % 4 == 0 for k in ids)


def _fingerprint(text):
    own = words(text)
    hashes = [xxhash.xxh64_intdigest(" ".join(own[i:i + 3]).encode(), 42) for i in range(max(1, len(own) - 2))] if own else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _lowest_of_each(values):
    """For every value, the first position of its group, by comparing all pairs."""
    root = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 2 and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    return root


def test_fingerprints_and_groups_equal_all_pairs(spark):
    texts = [t for t in ODD if len(t or "") < 10_000]
    for seed in range(6):
        base = prose(seed, 400, 5000)
        texts += [base, base.upper().replace(" ", " \n")] + [base + f" new{k}" for k in range(4)]
    values = [_fingerprint(t) for t in texts]
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"])
             for r in simhash.group_by_fingerprint(documents(spark, texts)).collect()}
    roots = _lowest_of_each(values)
    assert found == {k: (f"{v:016x}", roots[k]) for k, v in enumerate(values)}
    assert len(set(roots)) < len(set(values))  # some different fingerprints are linked


def test_links_connect_all_fingerprints_near_each_other(spark):
    draw = np.random.default_rng(7)
    values = [int(v) for v in draw.integers(0, 2**64, 12, np.uint64)] + [0, 2**64 - 1, 2**63]
    for _ in range(300):  # chains, stars and far ones
        near = values[draw.integers(len(values))]
        for bit in draw.choice(64, draw.integers(1, 5), replace=False):
            near ^= 1 << int(bit)
        values.append(near)
    values = sorted(set(values))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    at, root = {v: k for k, v in enumerate(signed)}, list(range(len(values)))
    for a, b in links:
        assert (values[at[a]] ^ values[at[b]]).bit_count() <= 2
        low, high = sorted((root[at[a]], root[at[b]]))
        root = [low if r == high else r for r in root]
    assert root == _lowest_of_each(values)


@pytest.mark.parametrize("operator", [lambda docs: importance.rank_documents(docs, docs), simhash.group_by_fingerprint])
def test_odd_and_missing_rows(spark, operator):
    docs = documents(spark, ODD).unionByName(documents(spark, [None, "a b c"]).withColumn("doc_id", F.lit(None).cast("long")))
    docs = docs.withColumns({c: F.lit("given") for c in ("rank", "score", "fingerprint", "component_id", "weight")})
    assert operator(docs).count() == len(ODD) + 2
    assert operator(docs.where("doc_id < 0")).count() == 0
