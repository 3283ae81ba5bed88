"""Converting legacy ARC web archives to WARC, with repeated payloads as revisits."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.llm.tables import keep
from turnwise.session import run_dir

# Fields of an ARC record's header line, by the version that the file's first record names.
ARC_FIELDS = {
    b"1": ("uri", "ip", "date", "type", "length"),
    b"2": ("uri", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
RECORD = "record_id string, warc_type string, uri string, ip string, date string, head binary, payload binary, payload_bytes bigint, digest string"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 1 << 22
PIECE_BYTES = 1 << 14


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Records of ARC files (plain or gzip) with what a WARC record says of them.

    Identifiers derive from the file name and the record's offset, so that each reading
    gives the same. The file description becomes a warcinfo record, answers over HTTP
    response records and anything else resource records. ``head`` is the HTTP header,
    ``payload`` what follows it, ``digest`` the SHA-1 of the payload in base 32.
    """
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(_arc_records, RECORD)


def _arc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            name = path.rsplit("/", 1)[-1]
            yield from _batched((_describe(name, *record) for record in parse_arc(_unpacked(content.as_buffer()))), RECORD)


def parse_arc(data: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of each record, cut by the declared lengths."""
    at, fields = 0, ARC_FIELDS[b"1"]
    while at < len(data):
        if data[at : at + 1] in b"\r\n":  # records are set apart by line ends
            at += 1
            continue
        end = data.index(b"\n", at)
        line = data[at:end].rstrip(b"\r")
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS[data[end + 1 : end + 2]]
            values = line.split(b" ")
            values = values[:4] + [b"-"] * (len(fields) - 5) + values[-1:]
        else:
            values = line.rsplit(b" ", len(fields) - 1)
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"no ARC record at byte {at}")
        length = int(values[-1])
        yield at, {k: v.decode("utf-8", "replace") for k, v in zip(fields, values)}, data[end + 1 : end + 1 + length]
        at = end + 1 + length


def _describe(name: str, offset: int, fields: dict[str, str], block: bytes) -> tuple:
    uri, head, payload = fields["uri"], b"", block
    if uri.startswith("filedesc:"):
        kind = "warcinfo"
    elif block.startswith(b"HTTP/"):
        kind, (head, mark, payload) = "response", block.partition(b"\r\n\r\n")
        head += mark
    else:
        kind = "resource"
    date = fields["date"].ljust(14, "0")
    date = f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z"
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return record_id, kind, uri, fields["ip"], date, head, payload, len(payload), digest


def convert_arc(spark: SparkSession, source: str, rank: Column | None = None, least_bytes: int = 1000) -> str:
    """Write the records of ARC files as gzipped WARC files to a new folder; return its path.

    Of responses with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest ``rank`` (by default the date) stays a response; the others become revisits
    that name it and keep only their HTTP header. Payloads are read a second time rather
    than shuffled, and meet only the short list of revisits.
    """
    records = read_arc(spark, source)
    order = F.struct((F.col("date") if rank is None else rank).alias("rank"), "record_id", "uri", "date")
    large = records.where((F.col("warc_type") == "response") & (F.col("payload_bytes") >= least_bytes)).select("digest", order.alias("r"))
    large = keep(large, "payload-digests")
    first = large.groupBy("digest").agg(F.max("r").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    revisits = large.join(first, "digest").where("r.record_id != first.record_id").select("r.record_id", F.struct("first.record_id", "first.uri", "first.date").alias("first"))
    target = run_dir(spark, "warc")
    rows = records.join(keep(revisits, "revisits"), "record_id", "left").select(_warc_record().cast("string").alias("value"))
    # A record ends in two line ends, the last byte of which the writer adds.
    rows.write.option("compression", "gzip").option("lineSep", "\n").text(target)
    return target


def _warc_record() -> Column:
    again = F.col("first").isNotNull()
    kind = F.when(again, "revisit").otherwise(F.col("warc_type"))
    block = F.when(again, F.col("head")).otherwise(F.concat("head", "payload"))
    media = F.when(kind == "warcinfo", "text/plain").when(kind == "resource", "application/octet-stream").otherwise("application/http; msgtype=response")

    def field(name: str, value: Column | str) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        field("WARC-Type", kind),
        field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.col("date")),
        field("WARC-Target-URI", F.when(kind != "warcinfo", F.col("uri"))),
        field("WARC-IP-Address", F.when(kind != "warcinfo", F.col("ip"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        field("WARC-Refers-To", F.col("first.record_id")),
        field("WARC-Refers-To-Target-URI", F.col("first.uri")),
        field("WARC-Refers-To-Date", F.col("first.date")),
        field("Content-Type", media),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
    )
    return F.concat(header.cast("binary"), block, F.lit("\r\n\r").cast("binary"))


WARC_RECORD = "record_id string, warc_type string, uri string, date string, head string, payload binary, payload_bytes bigint, digest string, refers_to string"


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of WARC files (plain or gzip). ``digest`` is the payload's SHA-1 in lower-case hex."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_warc_records, WARC_RECORD)


def _warc_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            yield from _batched(parse_warc(_unpacked(content.as_buffer())), WARC_RECORD)


def parse_warc(data: bytes) -> Iterator[tuple]:
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start, length = end + 4, int(fields["content-length"])
        head, payload = b"", data[start : start + length]
        if fields.get("content-type", "").startswith("application/http"):
            head, mark, payload = payload.partition(b"\r\n\r\n")
            head += mark
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield (
            fields["warc-record-id"],
            fields["warc-type"],
            fields.get("warc-target-uri"),
            fields["warc-date"],
            head.decode("utf-8", "replace"),
            payload,
            len(payload),
            base64.b32decode(digest).hex() if digest else None,
            fields.get("warc-refers-to"),
        )
        at = data.find(b"WARC/", start + length)


def _unpacked(content: pa.Buffer) -> bytes:
    """The bytes of a plain file, or those of all members of a gzip file."""
    data = content.to_pybytes()
    if data[:2] != b"\x1f\x8b":
        return data
    parts, at = [], 0
    while at < len(data):
        member = zlib.decompressobj(wbits=31)
        # In pieces, as what follows a member's end is copied each time.
        while at < len(data) and not member.eof:
            piece = data[at : at + PIECE_BYTES]
            parts.append(member.decompress(piece))
            at += len(piece) - len(member.unused_data)
        while data[at : at + 1] == b"\0":  # padding between members
            at += 1
    return b"".join(parts)


def _batched(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    fields = [f.split(" ") for f in schema.split(", ")]
    kinds = pa.schema([(n, {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64()}[k]) for n, k in fields])
    payload = kinds.get_field_index("payload")
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[payload])
        if size >= BATCH_BYTES:
            yield _batch(held, kinds)
            held, size = [], 0
    if held:
        yield _batch(held, kinds)


def _batch(rows: list[tuple], kinds: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, kind.type) for column, kind in zip(zip(*rows), kinds)], schema=kinds)


def archived_payloads(warc: DataFrame, key: Column) -> DataFrame:
    """Each archived answer by its key, with revisits resolved to the response they name.

    Columns key, payload_bytes, payload_digest, record_type and refers_to, the key of the
    response for a revisit, else null.
    """
    rows = warc.where(F.col("warc_type").isin("response", "revisit"))
    rows = rows.select(key.alias("key"), "record_id", "warc_type", "payload_bytes", "digest", "refers_to")
    rows = keep(rows, "archived")
    named = rows.where("warc_type = 'response'").select(F.col("record_id").alias("refers_to"), F.col("key").alias("first"), F.col("payload_bytes").alias("first_bytes"))
    first = rows.where("warc_type = 'revisit'").join(named, "refers_to", "left")
    again = first.select("key", F.col("first_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("warc_type").alias("record_type"), F.col("first").alias("refers_to"))
    new = rows.where("warc_type = 'response'").select("key", "payload_bytes", "digest", "warc_type", F.lit(None).cast(again.schema["refers_to"].dataType))
    return new.toDF(*again.columns).unionAll(again)
