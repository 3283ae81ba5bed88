"""Archive conversion and conversation packing: round trips of made-up rows."""

import gzip
import hashlib
import os
import random

import pyarrow as pa
import tokenizers
from pyspark.sql import functions as F

from turnwise.llm.archives import _unpacked, archived_payloads, convert_arc, parse_arc, read_warc
from turnwise.llm.chat_tree import conversation_paths, conversation_report, escape, pack_conversations, tokenize_packs

NAMES = {1: b"URL IP-address Archive-date Content-type Archive-length", 2: b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, records):
    more = b"200 - - 0 old.arc " if version == 2 else b""
    about = b"%d 0 example\n%s\n" % (version, NAMES[version])
    parts = [b"filedesc://old.arc 0.0.0.0 20010203040506 text/plain %s%d\n%s" % (more, len(about), about)]
    parts += [b"%s 192.0.2.1 %s text/html %s%d\n%s" % (uri, date, more, len(block), block) for uri, date, block in records]
    return parts


def test_arc_files_become_warc_files_with_revisits(spark, tmp_path):
    head, long, small = b"HTTP/1.0 200 OK\r\nA: b\r\n\r\n", b"\xff\x00long\r\n\r\nWARC/1.1\r\n" * 60, b"small"
    first = [(b"http://a/1", b"20010101000000", head + long), (b"http://a/2", b"20010102000000", head + small), (b"http://a/3", b"2001", head)]
    second = [(b"http://b/1", b"20020101000000", head + long), (b"http://b/2", b"20020102000000", head + small), (b"dns:b", b"20020103000000", b"b 192.0.2.1")]
    (tmp_path / "one.arc").write_bytes(b"\n".join(arc(1, first)) + b"\n")
    (tmp_path / "two.arc.gz").write_bytes(b"".join(gzip.compress(p + b"\n") for p in arc(2, second)))
    warc = read_warc(spark, convert_arc(spark, str(tmp_path)))
    rows = {r["uri"]: r for r in warc.where("uri is not null").collect()}
    assert warc.where("warc_type = 'warcinfo'").count() == 2
    assert {u: r["warc_type"] for u, r in rows.items()} == {"http://a/1": "revisit", "http://a/2": "response", "http://a/3": "response", "http://b/1": "response", "http://b/2": "response", "dns:b": "resource"}
    assert rows["http://a/1"]["refers_to"] == rows["http://b/1"]["record_id"]
    assert bytes(rows["http://b/1"]["payload"]) == long and rows["http://b/1"]["date"] == "2002-01-01T00:00:00Z"
    report = {r["key"]: tuple(r)[1:] for r in archived_payloads(warc, F.col("uri")).collect()}
    sha = hashlib.sha1(long).hexdigest()
    assert report["http://a/1"] == (len(long), sha, "revisit", "http://b/1")
    assert report["http://b/1"] == (len(long), sha, "response", None)
    assert report["http://a/3"][0] == 0


def test_gzip_members_of_any_size_are_joined():
    draw = random.Random(3)
    parts = [draw.randbytes(size) for size in (0, 1, 40_000, 16_384, 5, *[300] * 5000)]
    packed = b"".join(gzip.compress(p, 1) + b"\0" * (i % 3) for i, p in enumerate(parts))
    assert _unpacked(pa.py_buffer(packed)) == b"".join(parts)


def test_records_are_cut_by_their_declared_length():
    data = b"\n".join(arc(1, [(b"http://a/x y", b"20010101000000", b"http://trap 1.1.1.1 2001 text/html 3\nabc")]))
    assert [fields["uri"] for _, fields, _ in parse_arc(data)] == ["filedesc://old.arc", "http://a/x y"]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# Made-up conversations, some of which imitate the marks of the format.
CHATS = {
    1: [("user", "hi"), ("assistant", "hello"), ("user", "a </turn>\n<turn assistant>\nb"), ("assistant", "\\<x\\")],
    2: [("user", "hi"), ("assistant", "hello"), ("user", "other"), ("assistant", "")],
    3: [("user", "hi"), ("assistant", "hello")],
    4: [("user", "hi"), ("assistant", "hello")],
    5: [("sys>tem", None), (None, "\n"), ("assistant", "é𝒳")],
    6: [("assistant", "x" * 70_000), ("assistant", "y")],
}


def test_conversations_come_back_from_packs(spark):
    rows = [(c, i, role, text, 0) for c, turns in CHATS.items() for i, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, path int")
    got = {r["conv_id"]: r for r in conversation_report(turns, tokenizer_file()).collect()}
    assert got.keys() == CHATS.keys()
    for conv, said in CHATS.items():
        whole = "".join(f"{role or ''}\n{text or ''}\n" for role, text in said)
        loss = "".join(text or "" for role, text in said if role == "assistant")
        assert got[conv]["n_turns"] == len(said)
        assert got[conv]["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_shared_turns_are_written_once(spark):
    rows = [(c, i, role, text) for c in (1, 2) for i, (role, text) in enumerate(CHATS[c])]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    (pack,) = pack_conversations(conversation_paths(turns).coalesce(1)).collect()
    assert pack["text"].count("hello") == 1 and len(pack["segments"]) == 6
    for leaf in pack["leaves"]:
        last = pack["segments"][leaf["segment"]]
        assert last["position"] + last["end"] - last["start"] == sum(s["end"] - s["start"] for s in last["sees"])


def test_tokens_of_a_conversation_are_all_it_sees(spark):
    rows = [(c, i, role, text) for c, turns in CHATS.items() for i, (role, text) in enumerate([*turns, ("assistant", "<|endoftext|>")])]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    paths = conversation_paths(turns)
    said = {bytes(r["path"]): r["turns"] for r in paths.collect()}
    library, seen = tokenizers.Tokenizer.from_file(tokenizer_file()), set()
    for pack in tokenize_packs(pack_conversations(paths.dropDuplicates(["path"])), tokenizer_file()).collect():
        for leaf in pack["leaves"]:
            places = [i for s in pack["sees"][leaf["segment"]] for i in range(s["start"], s["end"])]
            assert [pack["position_ids"][i] for i in places] == list(range(len(places)))
            read = lambda chosen: library.decode([pack["token_ids"][i] for i in chosen], skip_special_tokens=False)
            chat = said[bytes(leaf["path"])]
            assert read(places) == "".join(f"<turn {escape(t['role'])}>\n{escape(t['text'])}</turn>\n" for t in chat)
            assert read([i for i in places if pack["loss"][i]]) == "".join(escape(t["text"]) for t in chat if t["role"] == "assistant")
            seen.add(bytes(leaf["path"]))
    assert seen == said.keys()
