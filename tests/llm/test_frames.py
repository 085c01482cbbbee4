"""Intermediate frames are kept without the files shuffled to make them."""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa

from labledger.llm import language_model
from labledger.llm.frames import TemporaryTables, keep_without_shuffles
from labledger.session import checkpoint_root


def _shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(k).getName() for k in range(files.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_a_kept_frame_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    kept = keep_without_shuffles(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
    assert sorted(r["count"] for r in kept.collect()) == [142] * 1 + [143] * 6


def _stored_bytes(spark) -> int:
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())


def test_temporary_tables_go_with_their_shuffles(spark):
    shuffled, stored = _shuffle_files(spark), _stored_bytes(spark)
    with TemporaryTables(spark) as held:
        kept = held.keep(spark.range(1000).selectExpr("id % 7 AS k").groupBy("k").count())
        assert sorted(r["count"] for r in kept.collect()) == [142] * 1 + [143] * 6
        assert _stored_bytes(spark) > stored
    until = time.time() + 20
    while _shuffle_files(spark) - shuffled and time.time() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - shuffled
    assert _stored_bytes(spark) <= stored


def test_a_language_model_leaves_only_scores(spark):
    draw = random.Random(0)
    texts = [" ".join(f"w{draw.randrange(5000)}" for _ in range(100)) for _ in range(200)]
    docs, stored = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), _stored_bytes(spark)
    scores = language_model.score(docs, docs)
    assert _stored_bytes(spark) - stored < sum(map(len, texts))
    assert scores.count() == 200


def test_repeated_sequences_have_their_words_and_counts(spark):
    draw = random.Random(1)
    texts = [" ".join(f"w{draw.randrange(30)}" for _ in range(20)) for _ in range(60)]
    tokens = [language_model.tokens_of(pa.array([t]))[0] for t in texts]
    counts = Counter(pair for t in tokens for pair in zip([language_model.END, *t[:-1].tolist()], t.tolist()))
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    rows = language_model.repeated(docs, language_model.pairs_of, 5).collect()
    assert {(r["context"], r["shorter"]): r["n"] for r in rows} == {k: n for k, n in counts.items() if n >= 2}
    codes = language_model.joined(*(np.array([r[c] for r in rows]) for c in ("context", "shorter")))
    assert codes.tolist() == [r["code"] for r in rows]


def _rows_made(df, operator: str) -> int:
    """Rows that the operator made when the frame was collected."""
    nodes, made = [df._jdf.queryExecution().executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == operator:
            made += node.metrics().apply("pythonNumRowsReceived").value()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return made


def test_looking_up_sequences_makes_no_row_for_each_text_and_part(spark):
    draw, parts = np.random.default_rng(2), 40
    codes = draw.integers(-1 << 63, (1 << 63) - 1, 3000)
    tree = {int(c): (float(k), float(k) / 2 if k % 3 == 0 else None) for k, c in enumerate(codes[:2000])}
    texts = [draw.choice(codes, 200) for _ in range(300)] + [codes[:0]]
    rows = spark.createDataFrame([(k, t.tobytes()) for k, t in enumerate(texts)], "_row bigint, _rare binary").coalesce(2)
    table = spark.createDataFrame([(c, *v) for c, v in tree.items()], "code bigint, weight double, word double")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = Counter()
        for step in range(language_model.LOOK_UPS):
            sums = language_model.look_up_rare(rows, table, parts, step)
            for r in sums.collect():
                found.update({(r["_row"], c): r[c] for c in ("_words", "_word", "_weight")})
            assert 0 < _rows_made(sums, "FlatMapCoGroupsInArrow") < len(texts)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    for k, text in enumerate(texts):
        known = [tree[c] for c in text.tolist() if c in tree]
        words = [word for _, word in known if word is not None]
        assert [found[k, c] for c in ("_words", "_word", "_weight")] == [len(words), sum(words), sum(w for w, _ in known)]
