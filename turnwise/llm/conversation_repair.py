"""Repairing the structure of conversations with the cheapest edits.

A sound conversation starts with at most one system turn; then user and assistant
take turns, and the assistant has the last word. Blank turns, repeated turns and turns
out of order break this. Each conversation is streamed twice through one task, sorted:

1. From its last turn to its first, with short keys instead of texts. The state of the
   dynamic program is the cost of repairing all later turns from each of four points in
   the pattern. For each turn, one byte holds the best edit at each point.
2. From the first turn to the last, with texts, following those bytes.

The bytes leave the first stream in chunks as rows of a written table, so however long
a conversation is, a task holds little of it at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.tables import keep

WHITE = " \t\n\x0b\x0c\r"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# Points in the pattern: nothing yet, after the system turn, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
# The turn that comes next from each point, where no system turn is wanted.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
AT_END = (0, 2 * INSERT_COST, INSERT_COST, 0)

CHUNK_TURNS = 1 << 16
_KEY = ["conv_id", "dated", "turn", "role", "h1", "h2"]
_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_STEPS = (
    "conv_id bigint, dated boolean, turn bigint, role string, h1 bigint, h2 bigint, steps binary, copies array<bigint>, "
    "last boolean, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint"
)
_EDITS = "conv_id bigint, step bigint, edit string, turn bigint, role string, text string"


@lru_cache(maxsize=1 << 14)
def _best_edits(later: tuple[int, ...], initial: str, truncated: bool) -> tuple[tuple[int, ...], int, int]:
    """Costs from each point with one more turn in front, less their least, which follows, and the edits' byte.

    Of equally cheap edits the first in alphabetical order is taken.
    """
    extra = TRUNCATED_COST * truncated
    options = []
    for point in range(4):
        costs = {DELETE: DELETE_COST + later[point], REROLE: REROLE_COST + extra + later[NEXT[point]]}
        arrives = INITIALS.get(initial)
        if arrives == NEXT[point] or (point == START and arrives == SYSTEM):
            costs[KEEP] = extra + later[arrives]
        options.append(costs)
    best = [min(costs.values()) for costs in options]
    for _ in range(2):  # more than two inserted turns in a row never pay
        best = [min(cost, INSERT_COST + best[NEXT[point]]) for point, cost in enumerate(best)]
    step = 0
    for point, costs in enumerate(options):
        costs[INSERT] = INSERT_COST + best[NEXT[point]]
        step |= "DIKR".index(min(edit for edit, cost in costs.items() if cost == best[point])) << 2 * point
    least = min(best)
    return tuple(cost - least for cost in best), least, step


class _Backwards:
    """What is known of a conversation after reading its turns from the last one on."""

    def __init__(self, conv_id: int):
        self.conv_id, self.later, self.cost, self.initial = conv_id, AT_END, 0, None
        self.steps, self.copies, self.key, self.first = bytearray(), [], None, None
        self.counts = dict.fromkeys(_COUNTS, 0)
        self.turns, self.newest, self.oldest = 0, None, None

    def read(self, key: tuple, copies: int, fault: str | None) -> None:
        counts, initial, step = self.counts, key[2][:1], 0
        fresh, self.first = self.first == key, None
        if fault == "blank":
            counts["blank"] += copies
            removed = copies
        else:
            removed = copies - fresh
            counts["duplicate"] += removed
            if fresh:
                counts["truncated"] += fault == "truncated"
                self.later, least, step = _best_edits(self.later, initial if initial in INITIALS else "", fault == "truncated")
                self.cost += least
        self.cost += DELETE_COST * removed
        counts["illegal"] += copies - 1 + (self.initial is not None and initial + self.initial not in ("su", "ua", "au"))
        self.initial = initial
        if key[0] and key[1] != self.oldest:
            self.turns, self.oldest = self.turns + 1, key[1]
            self.newest = key[1] if self.newest is None else self.newest
        self.steps.append(step)
        self.copies.append(copies)
        self.key = key

    def chunk(self, last: bool) -> tuple:
        counts = dict.fromkeys(_COUNTS, 0)
        if last:
            gaps = self.newest - self.oldest + 1 - self.turns if self.turns else 0
            counts = self.counts | {"gaps": gaps, "cost": self.cost + self.later[START]}
        row = (self.conv_id, *self.key, bytes(self.steps[::-1]), self.copies[::-1], last, *counts.values())
        self.steps, self.copies = bytearray(), []
        return row


def _plan(batches: Iterator[pd.DataFrame], chunk_turns: int) -> Iterator[pd.DataFrame]:
    """Best edits of conversations whose turns come from the last to the first."""
    names = [part.split()[0] for part in _STEPS.split(", ")]
    now = None
    for batch in batches:
        done = []
        for conv_id, dated, turn, role, h1, h2, copies, fault in batch.itertuples(index=False, name=None):
            if now is None or conv_id != now.conv_id:
                done += [now.chunk(True)] if now else []
                now = _Backwards(conv_id)
            if not copies:  # tells that the turn that follows holds its text for the first time
                now.first = (dated, turn, role, h1, h2)
                continue
            if len(now.steps) == chunk_turns:
                done.append(now.chunk(False))
            now.read((dated, turn, role, h1, h2), copies, fault)
        yield pd.DataFrame(done, columns=names)
    if now:
        yield pd.DataFrame([now.chunk(True)], columns=names)


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edited turns, in order, of sorted conversations with the chunks of their best edits."""
    conv_id, point, step, ahead, edits, removed = None, START, 0, [], 0, 0
    for batch in batches:
        out = []

        def write(edit, turn, role, text):
            nonlocal step
            out.append((conv_id, step, edit, turn, role, text))
            step += 1

        def insert():
            nonlocal point
            point = NEXT[point]
            write(INSERT, None, ROLES[point], "")

        for conv, dated, turn, role, text, steps, copies in batch.itertuples(index=False, name=None):
            if conv != conv_id:
                while conv_id is not None and AT_END[point]:
                    insert()
                conv_id, point, step, ahead, removed = conv, START, 0, [], 0
            if steps is not None:
                ahead.append(zip(steps, copies))
                continue
            turn = turn if dated else None
            if removed:
                removed -= 1
                write(DELETE, turn, role, text)
                continue
            while (found := next(ahead[0], None)) is None:
                ahead.pop(0)
            edits, removed = found[0], found[1] - 1
            while (edit := "DIKR"[edits >> 2 * point & 3]) == INSERT:
                insert()
            if edit == KEEP:
                point = INITIALS[role[:1]]
            elif edit == REROLE:
                point = NEXT[point]
                role = ROLES[point]
            write(edit, turn, role, text)
        yield _frame(out)
    out = []
    while conv_id is not None and AT_END[point]:
        point = NEXT[point]
        out.append((conv_id, step, INSERT, None, ROLES[point], ""))
        step += 1
    yield _frame(out)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "step", "edit", "turn", "role", "text"], dtype=object)
    return frame.astype({"conv_id": "int64", "step": "int64", "turn": "Int64"})


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits and a digest of the repaired turns of each conversation."""
    conv_id, audit, digest, empty = None, [], None, True
    for batch in batches:
        done = []
        for conv, edit, role, text in batch[["conv_id", "edit", "role", "text"]].itertuples(index=False, name=None):
            if conv != conv_id:
                done += [(conv_id, "".join(audit), digest.hexdigest())] if digest else []
                conv_id, audit, digest, empty = conv, [], hashlib.sha256(), True
            audit.append(edit)
            if edit != DELETE:
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield pd.DataFrame(done, columns=["conv_id", "audit", "repaired_sha256"])
    if digest:
        yield pd.DataFrame([(conv_id, "".join(audit), digest.hexdigest())], columns=["conv_id", "audit", "repaired_sha256"])


def _keyed(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    known = turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), text.alias("text"))
    return known.select(
        "conv_id", F.col("turn").isNotNull().alias("dated"), F.coalesce("turn", F.lit(0)).cast("bigint").alias("turn"), "role",
        F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "text", "role").alias("h2"), "text",
    )


def repair_steps(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """Best edits of each conversation, in chunks, with counts of its faults on the chunk marked ``last``."""
    seen = F.rtrim("text", F.lit(WHITE))
    fault = F.when(seen == "", "blank").when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "truncated")
    rows = _keyed(turns).withColumn("fault", fault).groupBy(_KEY).agg(F.count("*").alias("copies"), F.any_value("fault").alias("fault"))
    # A text counts where it comes first. A row without copies, sorted next to that turn, tells it.
    first = rows.groupBy("conv_id", "role", "h1", "h2").agg(F.min(F.struct("dated", "turn")).alias("at"))
    first = first.select("conv_id", "at.dated", "at.turn", "role", "h1", "h2", F.lit(0).cast("bigint").alias("copies"), F.lit(None).cast("string").alias("fault"))
    order = [F.col(c).desc() for c in _KEY] + [F.col("copies")]
    events = rows.unionByName(first).repartition("conv_id").sortWithinPartitions(order)
    return keep(events.mapInPandas(lambda batches: _plan(batches, chunk_turns), _STEPS), "repair-steps")


def _sorted_with_steps(turns: DataFrame, steps: DataFrame) -> DataFrame:
    chunks = steps.select(*_KEY, F.lit(None).cast("string").alias("text"), "steps", "copies")
    rows = _keyed(turns).withColumns({"steps": F.lit(None).cast("binary"), "copies": F.lit(None).cast("array<bigint>")})
    # A chunk comes before the turns that it is about.
    together = chunks.unionByName(rows).repartition("conv_id").sortWithinPartitions(*_KEY, F.col("steps").isNull())
    return together.select("conv_id", "dated", "turn", "role", "text", "steps", "copies")


def repair_conversations(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The edited turns: conv_id, step (from 0, in order), edit, turn, role, text.

    ``turns`` needs conv_id, turn, role and text; other columns are ignored. Turns are taken
    by number, those without one first, and equal numbers by role. Edits are K (kept),
    R (role changed), D (deleted; the row shows what was) and I (an empty turn put in).
    Turns that are blank or repeat an earlier one of the conversation are always deleted.
    Of all ways to reach the pattern the cheapest is taken (deleting costs 4, the other
    edits 3, leaving a text without end punctuation 3), and of equally cheap ones the first
    in alphabetical order of its edits. Null roles and texts count as empty ones; rows
    without conv_id are left out.
    """
    return _sorted_with_steps(turns, repair_steps(turns, chunk_turns)).mapInPandas(_edit, _EDITS)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and a digest of the result.

    Columns: conv_id; gaps (turn numbers missing between the first and the last); blank,
    duplicate and truncated turns, each turn counted for its first fault only; illegal
    (neighbouring turns whose roles may not follow each other); cost; audit (the edits in
    order) and repaired_sha256 (of the lines ``role:text``). ``conversations`` may name
    conversations (conv_id) that are reported even where they have no turns.
    """
    steps = repair_steps(turns)
    digests = _sorted_with_steps(turns, steps).mapInPandas(lambda rows: _digest(_edit(rows)), "conv_id bigint, audit string, repaired_sha256 string")
    report = steps.where("last").select("conv_id", *_COUNTS).join(digests, "conv_id")
    if conversations is None:
        return report
    nothing = {name: 0 for name in _COUNTS} | {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return conversations.select("conv_id").where("conv_id is not null").distinct().join(report, "conv_id", "left").fillna(nothing)
