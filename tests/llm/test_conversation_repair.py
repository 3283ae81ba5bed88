"""Repaired conversations against a search over all edits, on made-up broken turns."""

import hashlib
import random
import re
from functools import lru_cache

from turnwise.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
WHITE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """(cost, edits) by trying every edit of every turn; ``turns`` are (role, must go, truncated)."""

    @lru_cache(None)
    def search(i, made, inserts):
        found = []
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", made):
            found.append((0, ""))
        wanted = "a" if made[-1:] == "u" else "u"
        steps = []
        if inserts < 2:
            steps.append((3, "I", i, made + wanted, inserts + 1))
        if i < len(turns):
            role, gone, truncated = turns[i]
            steps.append((4, "D", i + 1, made, 0))
            if not gone:
                steps.append((3 + 3 * truncated, "R", i + 1, made + wanted, 0))
                if role[:1] == wanted or (role[:1] == "s" and not made):
                    steps.append((3 * truncated, "K", i + 1, made + role[:1], 0))
        for cost, edit, *rest in steps:
            for more, edits in search(*rest):
                found.append((cost + more, edit + edits))
        return [min(found)] if found else []

    return search(0, "", 0)[0]


def expected(rows):
    """The report of one conversation, by reading its turns in order."""
    rows = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows))
    seen, turns = set(), []
    counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for _, _, role, text in rows:
        shown = text.strip(WHITE)
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role, fault in ("blank", "duplicate"), fault == "truncated"))
    cost, audit = cheapest(tuple(turns))
    lines, i = [], 0
    for edit in audit:
        wanted = "assistant" if lines and lines[-1][0] == "u" else "user"
        if edit == "I":
            lines.append(f"{wanted}:")
            continue
        if edit != "D":
            lines.append(f"{rows[i][2] if edit == 'K' else wanted}:{rows[i][3]}")
        i += 1
    numbers = {n for dated, n, _, _ in rows if dated}
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **counts,
        "illegal": sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    }


def broken(seed, conversations=150):
    rng = random.Random(seed)
    rows = []
    for conv in range(conversations):
        for turn in range(rng.randrange(1, 9)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "cut of", " ", None, "", "Was?\n", "done \t", f"Nr {rng.random()}."])
            number = rng.choice([turn, turn, turn, turn + 2, None])
            # Equal numbers are told apart by role alone, so such rows must not differ in text only.
            rows += [(conv, number, role, text)] * rng.choice([1, 1, 1, 2, 3])
    unique = {}
    return [r for r in rows if unique.setdefault((r[0], r[1], r[2] or ""), r[3] or "") == (r[3] or "")]


def test_report_equals_search_over_all_edits(spark):
    rows = broken(1)
    got = {r["conv_id"]: r.asDict() for r in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [r for r in rows if r[0] == conv]
        assert got[conv] == {"conv_id": conv, **expected(turns)}, turns


def test_long_conversation_in_many_chunks(spark):
    rng = random.Random(2)
    rows = [(5, t, rng.choice(["user", "assistant"]), rng.choice(["Ok.", f"Turn {t}.", f"Turn {t}", ""])) for t in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    report = repair_report(df).first()
    edits = repair_conversations(df, chunk_turns=7).orderBy("step").collect()
    assert "".join(e["edit"] for e in edits) == report["audit"]
    made = [e for e in edits if e["edit"] != "D"]
    assert re.fullmatch("(ua)+", "".join(e["role"][0] for e in made))
    assert report["repaired_sha256"] == hashlib.sha256("\n".join(f"{e['role']}:{e['text']}" for e in made).encode()).hexdigest()
    assert [(e["turn"], e["text"]) for e in edits if e["edit"] != "I"] == [(r[1], r[3]) for r in rows]


def test_empty_tables_missing_conversations_and_other_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair_report(empty).count() == 0 and repair_conversations(empty).count() == 0
    rows = spark.createDataFrame([(None, 1, "user", "Hi.", "x"), (3, 0, "user", "Hi.", "y")], SCHEMA + ", steps string")
    named = spark.createDataFrame([(3,), (4,), (4,)], "conv_id bigint")
    got = {r["conv_id"]: r for r in repair_report(rows, named).collect()}
    assert set(got) == {3, 4} and got[3]["audit"] == "KI" and got[3]["cost"] == 3
    assert (got[4]["audit"], got[4]["cost"], got[4]["repaired_sha256"]) == ("", 0, hashlib.sha256().hexdigest())


def test_very_long_text(spark):
    text = "word " * 1_000_000 + "end."
    rows = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", "Ok.")], SCHEMA)
    assert repair_report(rows).first()["audit"] == "KK"
