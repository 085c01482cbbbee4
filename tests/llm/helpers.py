"""Small documents made up for the tests."""

from __future__ import annotations

import random
import re

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text: str | None, lower: bool = True) -> list[str]:
    text = text or ""
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text) if lower else text)


def prose(seed: int, n: int, vocabulary: int = 400) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts: list[str | None], source=lambda k: f"s{k % 3}"):
    return spark.createDataFrame([(k, t, "en", source(k), len(t or "")) for k, t in enumerate(texts)], DOCUMENTS)


# Null, empty, blank, other scripts, lines only, a very long text, and repeated texts.
ODD = [None, "", " \t\n", "é", "\n\n", "a", "a b c d", prose(1, 60_000), prose(2, 50), prose(2, 50), None, "ÀÉ ÎÕ \x85 x"]
