"""Packing conversations as prefix trees.

Conversations that begin with the same turns share them: a pack holds the tokens
of every distinct turn sequence once, depth first. A node of the tree is one
turn. Its tokens may attend to themselves and to its ancestors, given as
intervals of the pack, and their position ids go on from its parent's.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labledger.llm.tokenizer import load_encoding, read_ranks

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
CONTROLS = (TURN, BODY, END)
MAX_TOKENS = 32_768
LEARNED_ROLE = "assistant"

# Begins of control strings, in this template and others: <|...|>, <s>, </s>, [INST], [/INST].
_CONTROL = r"(?=\||/?s>|/?INST\])"
_ESCAPE, _UNESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL), re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(BODY) + "(.*?)" + re.escape(END), re.S)

PACK_SCHEMA = (
    "tokens array<int>, positions array<int>, "
    "nodes array<struct<start:int,end:int,attends:array<struct<start:int,end:int>>,loss:struct<start:int,end:int>>>, "
    "conversations array<struct<conv_id:bigint,node:int>>")


def escape(text: str) -> str:
    """Break every control string with a backslash; those already broken get one more."""
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


class Pack:
    """A prefix tree that grows by conversations in path order."""

    def __init__(self, encoding):
        self.encoding, self.tokens, self.positions, self.nodes, self.conversations = encoding, [], [], [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the last conversation and their nodes

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for turn in turns[shared:]:
            self.path.append((turn, self._node(*turn)))
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def _node(self, role: str, text: str) -> int:
        control = self.encoding.encode_single_token
        head = [control(TURN), *self.encoding.encode_ordinary(escape(role)), control(BODY)]
        body = self.encoding.encode_ordinary(escape(text))
        start, learned = len(self.tokens), role == LEARNED_ROLE
        attends, position = [], 0
        for _, node in self.path:
            above = self.nodes[node]
            position += above["end"] - above["start"]
            if attends and attends[-1]["end"] == above["start"]:
                attends[-1] = {"start": attends[-1]["start"], "end": above["end"]}
            else:
                attends.append({"start": above["start"], "end": above["end"]})
        self.tokens += [*head, *body, control(END)]
        self.positions += range(position, position + len(self.tokens) - start)
        loss = {"start": start + len(head), "end": start + len(head) + len(body)} if learned else None
        self.nodes.append({"start": start, "end": len(self.tokens), "attends": attends, "loss": loss})
        return len(self.nodes) - 1

    def row(self) -> dict:
        return {"tokens": self.tokens, "positions": self.positions, "nodes": self.nodes,
                "conversations": self.conversations}


def pack_conversations(turns: DataFrame, vocabulary: str | None = None, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """Packs of the conversations in ``turns`` (conv_id, turn, role, text).

    Conversations are range-partitioned by their turns, so those with a common
    beginning meet, and one beginning shared by many is spread over several
    tasks. A pack is closed once it has ``max_tokens``; the next one repeats the
    shared turns. Null roles and texts count as empty; rows with equal turn
    numbers follow each other by role and text; repeated rows are repeated
    turns; rows without a conv_id form one conversation; other columns are
    ignored.
    """
    ranks = turns.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
             .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))))
    schema = "conv_id bigint, role array<string>, text array<string>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pack = load_encoding(ranks.value, CONTROLS), None
        for batch in batches:
            for row in batch.to_pylist():
                pack = pack or Pack(encoding)
                pack.add(row["conv_id"], list(zip(row["role"], row["text"])))
                if len(pack.tokens) >= max_tokens:
                    yield pa.RecordBatch.from_pylist([pack.row()], schema=_PACK_TYPE)
                    pack = None
        if pack:
            yield pa.RecordBatch.from_pylist([pack.row()], schema=_PACK_TYPE)

    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns.role", "turns.text").mapInArrow(run, PACK_SCHEMA)


_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_PACK_TYPE = pa.schema([
    ("tokens", pa.list_(pa.int32())), ("positions", pa.list_(pa.int32())),
    ("nodes", pa.list_(pa.struct([*_SPAN, ("attends", pa.list_(_SPAN)), ("loss", _SPAN)]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))])


def unpack_conversations(packs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations of packs, from their tokens alone.

    Gives ``conv_id``, ``formatted`` (the text as a model sees it), ``turns`` and
    ``learned``, the texts under the loss mask.
    """
    ranks = packs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    schema = "conv_id bigint, formatted string, turns array<struct<role:string,text:string>>, learned array<string>"
    kinds = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                       ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                       ("learned", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(ranks.value, CONTROLS)
        for batch in batches:
            for k in range(len(batch)):
                pack = batch.slice(k, 1).to_pylist()[0]
                losses = sorted((n["loss"]["start"], n["loss"]["end"]) for n in pack["nodes"] if n["loss"])
                rows = []
                for conversation in pack["conversations"]:
                    node = pack["nodes"][conversation["node"]]
                    seen = [(s["start"], s["end"]) for s in [*node["attends"], node]]
                    text = encoding.decode([t for a, b in seen for t in pack["tokens"][a:b]])
                    rows.append({
                        "conv_id": conversation["conv_id"], "formatted": text,
                        "turns": [{"role": unescape(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(text)],
                        "learned": [unescape(encoding.decode(pack["tokens"][a:b])) for a, b in losses
                                    if any(start <= a and b <= end for start, end in seen)]})
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    return packs.select("tokens", "positions", "nodes", "conversations").mapInArrow(run, schema)


def describe_conversations(conversations: DataFrame) -> DataFrame:
    """Sizes and digests of unpacked conversations, to compare them with what was packed."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join("learned", "")
    return conversations.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.char_length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
