"""SSE chunk extraction, answer assembly and line audits."""

import brute
from turnwise.plans import reply_jobs


def test_extract_and_assemble(spark, base):
    replies = brute.rows(base, "agent_replies")
    got_chunks = sorted((r["reply_id"], r["pos"], r["text"]) for r in reply_jobs.extract_reply_chunks(spark, base).collect())
    want_chunks = sorted(
        (r["reply_id"], pos, t) for r in replies if r["body"] is not None for pos, t in brute.scan_body(r["body"])[0]
    )
    assert got_chunks == want_chunks
    got = {r["reply_id"]: (r["answer"], r["chunks"]) for r in reply_jobs.assemble_answers(spark, base).collect()}
    want = {
        r["reply_id"]: (brute.answer_of(r["body"]), len(brute.scan_body(r["body"])[0]) if r["body"] is not None else 0)
        for r in replies
    }
    assert got == want


def test_line_audits(spark, base):
    replies = [r for r in brute.rows(base, "agent_replies") if r["body"] is not None]
    got = {r["reply_id"]: (r["data_lines"], r["usable"], r["skipped"]) for r in reply_jobs.skipped_sse_lines(spark, base).collect()}
    want = {}
    for r in replies:
        chunks, data, _, _ = brute.scan_body(r["body"])
        want[r["reply_id"]] = (data, len(chunks), data - len(chunks))
    assert got == want
    got_t = {r["reply_id"]: (r["long_line"], r["kept_chunks"], r["lost_data_lines"]) for r in reply_jobs.truncated_replies(spark, base).collect()}
    want_t = {}
    for r in replies:
        chunks, _, long_line, lost = brute.scan_body(r["body"])
        if long_line:
            want_t[r["reply_id"]] = (long_line, len(chunks), lost)
    assert got_t == want_t


def test_redundant_agent_calls(spark, base):
    import datetime as dt
    from collections import defaultdict

    ok = [r for r in brute.rows(base, "agent_replies") if r["error"] is None]
    by = defaultdict(list)
    for r in ok:
        by[brute.key_of(brute.strip(r["question"]))].append(r)
    want = defaultdict(lambda: [0, 0])
    for rs in by.values():
        rs.sort(key=lambda r: (r["requested_at"], r["reply_id"]))
        for i, r in enumerate(rs):
            day = r["requested_at"].date()
            want[day][0] += 1
            if i > 0 and r["requested_at"] - rs[i - 1]["requested_at"] < dt.timedelta(hours=24):
                want[day][1] += 1
    got = {r["day"]: [r["calls"], r["redundant"]] for r in reply_jobs.redundant_agent_calls(spark, base).collect()}
    assert got == dict(want)


def test_sse_edge_cases_small_rows(spark):
    """Hand-built reply bodies covering each reading rule."""
    from turnwise.operators import answers

    def chunk(text):
        return 'data: {"text": "' + text + '"}\n'

    filler = "x" * 70_000
    bodies = {
        1: 'data: {"text":"Hel"}\n\ndata: {"text":"lo"}\n',
        2: 'data: {"text":" a  b "}\r\ndata:  {"text":"c"}',
        3: 'data:{"text":"a"}\n data: {"text":"b"}\nevent: x\n',
        4: chunk("a") + "data: [DONE]\n" + chunk("b"),
        5: chunk("a") + ": " + filler[: 65_535 - 2] + "\n" + chunk("b"),
        6: chunk("a") + ": " + filler[: 65_536 - 2] + "\n" + chunk("b"),
        7: 'data: {"text":"a","text":"b"}\n',
        8: 'data: {"text":5}\ndata: {"text":null}\ndata: {"text":{"a":1}}\ndata: {"Text":"a"}\n',
        9: "data: {'text':'a'}\ndata: {\"text\":\"a\"} x\ndata: [{\"text\":\"a\"}]\ndata: null\n",
        10: None,
        11: "<html>error</html>",
        12: 'data: {"text":"hi","x":"\\u0000"}\ndata: {"text":"a"},"\\u0000"],[\n',
    }
    df = spark.createDataFrame(list(bodies.items()), "reply_id long, body string")
    got = {r["reply_id"]: (r["answer"], r["chunks"]) for r in answers.assemble_answers(df, ["reply_id"]).collect()}
    assert got == {
        1: ("Hel lo", 2), 2: ("a  b c", 2), 3: ("", 0), 4: ("a b", 2), 5: ("a b", 2), 6: ("a", 1),
        7: ("b", 1), 8: ("", 0), 9: ("", 0), 10: ("", 0), 11: ("", 0), 12: ("hi", 1),
    }
    pos = {(r["reply_id"], r["pos"]) for r in answers.extract_chunks(df, ["reply_id"]).collect()}
    assert {(1, 1), (1, 3), (4, 1), (4, 3), (6, 1)} <= pos
