"""Formatting conversations for training, with shared beginnings written once.

Conversations that begin with the same turns form a tree. In order of their paths
through it they are packed into texts, depth first: a turn that several of them share
is written once, and each turn carries what a model needs to see it in its own
conversation only: the position it starts at there, and the intervals of the pack that
hold its ancestors and itself. Only assistants' texts are under the loss mask.
``tokenize_packs`` gives the same in tokens, as models read them.

A turn is written as ``<turn ROLE>`` and a line feed, the text, ``</turn>`` and a line
feed. A backslash before each ``<``, ``>`` and backslash of roles and texts keeps them
from being read as marks, and is taken away when reading.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.tables import keep

PACK_CHARS = 1 << 16
END = "</turn>\n"
_SPECIAL, _ESCAPED = re.compile(r"([\\<>])"), re.compile(r"\\([\\<>])")
_TURN = re.compile(r"<turn ((?:[^\\>]|\\.)*+)>\n((?:[^\\<]|\\.)*+)</turn>\n", re.DOTALL)

SPANS = "array<struct<start:int,end:int>>"
SEGMENT = f"struct<start:int,end:int,position:int,loss_start:int,loss_end:int,sees:{SPANS}>"
PACK = f"text string, segments array<{SEGMENT}>, leaves array<struct<path:binary,segment:int>>"

TOKENS = f"token_ids array<int>, position_ids array<int>, loss array<boolean>, sees array<{SPANS}>, leaves array<struct<path:binary,segment:int>>"


def escape(text: str) -> str:
    return _SPECIAL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def conversation_paths(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, path, turns (array of role and text).

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of turn, then
    role and text; repeated rows are turns of their own, and nulls count as empty.
    The path holds a digest for each turn that depends on all turns so far, so paths of
    conversations with a common beginning begin alike. A conversation fits in a row.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return rows.mapInArrow(_paths, "conv_id bigint, path binary, turns array<struct<role:string,text:string>>")


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    current, digest, path, turns, done = None, b"", b"", [], []
    for batch in batches:
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if turns and conv != current:
                done.append((current, path, turns))
                digest, path, turns = b"", b"", []
            current = conv
            digest = hashlib.sha256(b"%s%d:%s%s" % (digest, len(role), role.encode(), text.encode())).digest()[:12]
            path += digest
            turns.append({"role": role, "text": text})
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*done), kinds)], schema=kinds)
            done = []
    if turns:
        yield pa.RecordBatch.from_arrays([pa.array([v], k.type) for v, k in zip((current, path, turns), kinds)], schema=kinds)


def pack_conversations(paths: DataFrame) -> DataFrame:
    """Packs of distinct conversations: text, segments (one a turn) and leaves.

    A pack closes once it holds ``PACK_CHARS`` characters; conversations in the next one
    write their shared turns again. Sorting by path spreads a tree of any size evenly.
    """
    return paths.select("path", "turns").repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_pack, PACK)


class _Pack:
    def __init__(self):
        self.parts, self.size, self.segments, self.leaves, self.branch = [], 0, [], [], []

    def add(self, path: bytes, turns: list[dict]) -> None:
        steps = [path[i : i + 12] for i in range(0, len(path), 12)]
        shared = 0
        while shared < min(len(steps), len(self.branch)) and self.branch[shared][0] == steps[shared]:
            shared += 1
        del self.branch[shared:]
        for step, turn in zip(steps[shared:], turns[shared:]):
            above = self.segments[self.branch[-1][1]] if self.branch else None
            head, text = f"<turn {escape(turn['role'])}>\n", escape(turn["text"])
            start = self.size
            self.parts += [head, text, END]
            self.size += len(head) + len(text) + len(END)
            sees = [dict(s) for s in above["sees"]] if above else []
            if sees and sees[-1]["end"] == start:
                sees[-1]["end"] = self.size
            else:
                sees.append({"start": start, "end": self.size})
            masked = turn["role"] == "assistant"
            self.segments.append(
                {
                    "start": start,
                    "end": self.size,
                    "position": above["position"] + above["end"] - above["start"] if above else 0,
                    "loss_start": start + len(head) if masked else None,
                    "loss_end": start + len(head) + len(text) if masked else None,
                    "sees": sees,
                }
            )
            self.branch.append((step, len(self.segments) - 1))
        self.leaves.append({"path": path, "segment": self.branch[-1][1]})

    def batch(self) -> pa.RecordBatch:
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        numbers = [(n, pa.int32()) for n in ("start", "end", "position", "loss_start", "loss_end")]
        kinds = [pa.string(), pa.list_(pa.struct([*numbers, ("sees", spans)])), pa.list_(pa.struct([("path", pa.binary()), ("segment", pa.int32())]))]
        columns = ("".join(self.parts), self.segments, self.leaves)
        return pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(columns, kinds)], names=["text", "segments", "leaves"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = _Pack()
    for batch in batches:
        for path, turns in zip(batch.column("path").to_pylist(), batch.column("turns")):
            pack.add(path, turns.as_py())
            if pack.size >= PACK_CHARS:
                yield pack.batch()
                pack = _Pack()
    if pack.leaves:
        yield pack.batch()


def tokenize_packs(packs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Packs as tokens of a ``tokenizers`` file, one row a pack.

    ``position_ids`` count each token's place in its own conversation, ``loss`` marks the
    tokens of assistants' texts, and ``sees`` holds, for each turn, the intervals of tokens
    that its tokens may attend to: those of its ancestors and its own up to themselves.
    ``leaves`` name the last turn of each conversation. Turns and texts are encoded apart,
    so shared turns have the same tokens in all their conversations; special strings in
    texts are encoded as plain text.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = packs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker for each core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        for batch in batches:
            for row in range(batch.num_rows):
                text, segments = batch.column("text")[row].as_py(), batch.column("segments")[row].as_py()
                yield _token_batch(tokenizer, text, segments, batch.column("leaves").slice(row, 1))

    return packs.select("text", "segments", "leaves").mapInArrow(run, TOKENS)


def _token_batch(tokenizer, text: str, segments: list[dict], leaves: pa.Array) -> pa.RecordBatch:
    cuts = sorted({0, len(text)}.union(*[{s["start"], s["end"]} for s in segments], *[{s["loss_start"], s["loss_end"]} for s in segments if s["loss_start"] is not None]))
    parts = [e.ids for e in tokenizer.encode_batch_fast([text[a:b] for a, b in zip(cuts, cuts[1:])], add_special_tokens=False)]
    at = dict(zip(cuts, np.cumsum([0, *map(len, parts)]).tolist()))  # the token that begins at a character
    positions, loss = np.zeros(at[len(text)], dtype=np.int32), np.zeros(at[len(text)], dtype=bool)
    sees = [[{"start": at[s["start"]], "end": at[s["end"]]} for s in segment["sees"]] for segment in segments]
    for segment, seen in zip(segments, sees):
        start, end = at[segment["start"]], at[segment["end"]]
        after = sum(s["end"] - s["start"] for s in seen)
        positions[start:end] = np.arange(after - (end - start), after)
        if segment["loss_start"] is not None:
            loss[at[segment["loss_start"]] : at[segment["loss_end"]]] = True
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    columns = [pa.array([[i for part in parts for i in part]], pa.list_(pa.int32())), pa.array([positions], pa.list_(pa.int32())), pa.array([loss], pa.list_(pa.bool_())), pa.array([sees], pa.list_(spans))]
    return pa.RecordBatch.from_arrays([*columns, leaves], names=["token_ids", "position_ids", "loss", "sees", "leaves"])


def unpack_conversations(packs: DataFrame) -> DataFrame:
    """Read packs back: path, turns, loss_text, formatted_chars, one row per conversation.

    A conversation is what its last turn sees; loss_text is all that is under the loss
    mask there, as it was before escaping.
    """
    return packs.mapInArrow(_unpack, "path binary, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars bigint")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = pa.schema([("path", pa.binary()), ("turns", pa.list_(turn)), ("loss_text", pa.string()), ("formatted_chars", pa.int64())])
    for batch in batches:
        for text, segments, leaves in zip(batch.column("text").to_pylist(), batch.column("segments"), batch.column("leaves")):
            segments, rows = segments.as_py(), []
            masks = [(s["loss_start"], s["loss_end"]) for s in segments if s["loss_start"] is not None]
            for leaf in leaves.as_py():
                sees = segments[leaf["segment"]]["sees"]
                whole = "".join(text[s["start"] : s["end"]] for s in sees)
                turns = [{"role": unescape(m[1]), "text": unescape(m[2])} for m in _TURN.finditer(whole)]
                loss = [unescape(text[a:b]) for s in sees for a, b in _within(masks, s)]
                rows.append((leaf["path"], turns, "".join(loss), len(whole)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)


def _within(masks: list[tuple[int, int]], span: dict) -> Iterator[tuple[int, int]]:
    for k in range(bisect_left(masks, (span["start"], 0)), len(masks)):
        if masks[k][0] >= span["end"]:
            break
        yield masks[k]


def conversation_report(turns: DataFrame, tokenizer_path: str) -> DataFrame:
    """Format all conversations and report, for each, what reading the packs gives back.

    ``n_tokens`` and ``loss_tokens`` are read from the packs' tokens.
    """
    paths = keep(conversation_paths(turns).withColumn("key", F.sha2("path", 256)), "conversation-paths")
    first = paths.groupBy("key").agg(F.min(F.coalesce("conv_id", F.lit(-(2**63)))).alias("conv_id"))
    once = paths.join(first.select("key", F.col("conv_id").alias("first")), "key").where(F.coalesce("conv_id", F.lit(-(2**63))) == F.col("first"))
    packs = keep(pack_conversations(once), "conversation-packs")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = unpack_conversations(packs).select(
        F.sha2("path", 256).alias("key"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss_text").cast("bigint").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    tokens = tokenize_packs(packs, tokenizer_path).select("loss", "sees", F.explode("leaves").alias("leaf"))
    seen = F.get("sees", F.col("leaf.segment"))
    under = F.flatten(F.transform(seen, lambda s: F.slice("loss", s["start"] + 1, s["end"] - s["start"])))
    tokens = tokens.select(F.sha2("leaf.path", 256).alias("key"), under.alias("under"))
    tokens = tokens.select("key", F.size("under").cast("bigint").alias("n_tokens"), F.size(F.filter("under", lambda u: u)).cast("bigint").alias("loss_tokens"))
    return paths.select("conv_id", "key").join(read, "key").join(tokens, "key").drop("key")
