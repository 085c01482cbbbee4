"""Finding secrets in texts.

Three kinds have a known form: values assigned to a name like ``password``, access
keys and long hex strings. Others only look random, and a vocabulary learned from
language shows it: common letter sequences are single tokens, so words have many
characters a token and random strings have few. Digests and identifiers of known
form are random too, but no secrets.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labledger.llm.frames import read_documents, with_text_columns
from labledger.llm.tokenizer import load_encoding, read_ranks

CHARS_PER_TOKEN = 2.0
NAMED_FORMS = ("assign", "access", "hex")
KINDS = (*NAMED_FORMS, "random")

_ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_RUN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Numbers like dates and phone numbers, and lists of short words, take many tokens too. A random
# string has a letter next to a digit or, if it happens to hold no digit, many letters in a row.
_KEY = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|\A[^0-9]*[A-Za-z]{8}[^0-9]*\Z")
# Hex digests of 128 to 512 bits, universally unique identifiers, and dates with a time.
_KNOWN = re.compile(
    r"[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}"
    r"|[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T_-][0-9-]+Z?")
# What a text has if it has any of the above; searched in linear time over all texts.
_ANY = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=])|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z0-9+/_=-]{16}"""

Span = tuple[int, int, str]


def find_spans(text: str, encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[Span]:
    """(start, end, kind) of all secrets of a text, in code points, by start and kind."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text) if len(m[0]) >= 24]
    taken = [(start, end) for start, end, _ in sorted(spans)]
    reach, at = 0, 0  # both lists run through the text, so each is walked once
    for m in _RUN.finditer(text):
        while at < len(taken) and taken[at][0] < m.end():
            reach, at = max(reach, taken[at][1]), at + 1
        if (reach <= m.start() and _KEY.search(m[0]) and not _KNOWN.fullmatch(m[0])
                and len(m[0]) < chars_per_token * len(encoding.encode_ordinary(m[0]))):
            spans.append((*m.span(), "random"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def scan_secrets(docs: DataFrame, vocabulary: str | None = None,
                 chars_per_token: float = CHARS_PER_TOKEN) -> DataFrame:
    """Add ``secrets``, an array of (start, end, kind) of all secrets in ``text``.

    ``vocabulary`` is the path of a rank file; the driver reads it. A null or
    empty text has no secrets; equal texts get equal spans; an input column
    named ``secrets`` is replaced.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def compute(texts: pa.Array) -> list:
        encoding, found = load_encoding(ranks.value), [[]] * len(texts)
        for row in pc.indices_nonzero(pc.match_substring_regex(texts, _ANY)).to_pylist():
            found[row] = [{"start": a, "end": b, "kind": k}
                          for a, b, k in find_spans(texts[row].as_py(), encoding, chars_per_token)]
        return [pa.array(found, kind)]

    return with_text_columns(docs, "secrets array<struct<start:bigint,end:bigint,kind:string>>", compute)


def secret_report(spark: SparkSession, tables: str) -> DataFrame:
    """Number and places of the secrets of every document."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    named = F.filter("secrets", lambda s: s["kind"].isin(*NAMED_FORMS))
    return scan_secrets(read_documents(spark, tables).select("doc_id", "text")).select(
        "doc_id", *[of_kind(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(joined(named), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
