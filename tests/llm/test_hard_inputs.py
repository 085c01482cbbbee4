"""Small sources, repeated headings, deep pages, other scripts and long texts full of keys; all made up."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from labledger.llm import extraction, mixing, quality, secrets
from labledger.llm.tokenizer import load_encoding
from tests.llm.helpers import documents, prose


def test_small_sources_come_near_their_targets(spark):
    docs = documents(spark, [prose(k, 20 + k * 37 % 300) for k in range(800)], source=lambda k: f"s{k % 20:02d}")
    rows = mixing.with_copies(docs).groupBy("source").agg(
        F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(rows) == 20
    assert max(abs(r["taken"] / r["target"] - 1) for r in rows) < 0.1


def _page(k: int) -> str:
    return (f"<html><body><nav><a>Home</a></nav><article><h1>Title {k}</h1><h2>Background</h2><p>{prose(k, 40)}</p>"
            f"<p>Share your view with us</p><h2>Sources</h2><p>{prose(k + 50, 9)}</p><h2>Notes</h2>"
            f"<p>All rights are reserved</p></article></body></html>")


def test_repeated_headings_stay_before_varying_text(spark):
    pages = spark.createDataFrame([(k, f"http://h.example/{k}", _page(k)) for k in range(10)], "page_id long, url string, html string")
    for row in extraction.extract_text(pages).collect():
        k = row["page_id"]
        assert row["text"] == f"Title {k} Background {prose(k, 40)} Sources {prose(k + 50, 9)}"


def test_pages_nested_to_any_depth(spark):
    deep = "<div>" * 5000 + "<article class='menu'>" + "<div>" * 10 + "the text" + "</div>" * 5010
    pages = spark.createDataFrame([(1, "http://a.example", deep), (2, "http://a.example", deep + "<p>more"),
                                   (3, None, None)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extraction.extract_text(pages).collect()} == {
        1: "the text", 2: "the text more", 3: ""}


def test_an_acronym_is_not_many_capitals(spark):
    russian = " ".join(["НАСА (NASA) запустило новый спутник на орбиту вокруг"] * 1 + [f"слово{k}".replace("0", "о") for k in range(30)])
    shouted = prose(7, 60).upper()
    rows = {r["doc_id"]: r["rejected_by"] for r in quality.judge(documents(spark, [russian, shouted])).collect()}
    assert rows == {0: None, 1: "many_capitals"}


def test_keys_in_a_long_text_take_time_in_proportion():
    encoding = load_encoding(secrets.read_ranks(None))
    line = "deadbeefdeadbeefdeadbeef12 Zq8xK2mP0vT7wY4s\n"

    def seconds(lines: int) -> float:
        began = time.perf_counter()
        assert len(secrets.find_spans(line * lines, encoding)) == 2 * lines
        return time.perf_counter() - began

    seconds(500)
    assert seconds(16_000) < 20 * max(seconds(2_000), 0.01)
