"""Server-sent-event reply bodies: lines, data lines and usable text chunks.

Rules, as the answering service reads an agent reply:

1. Split on '\\n' and drop one trailing '\\r' per line; an unterminated last line
   counts, an empty remainder after a final '\\n' does not.
2. Reading stops before the first line of 65,536 bytes or more (with its '\\r').
3. A data line starts with exactly ``data: ``. Its payload, trimmed of Unicode
   white space, must be one JSON value and nothing else, an object whose
   case-sensitive top-level ``text`` member is a JSON string (a repeated key keeps
   its last value). The chunk is that string, trimmed; blank chunks are skipped.
   ``[DONE]`` is not JSON, so it is skipped and does not end the reply.
4. The answer is the chunks in line order, joined with one space.

All of it runs per row inside the JVM with array functions: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.functions.text import WHITE_SPACE

# Lines of this many bytes or more end the scan of a reply body.
MAX_LINE_BYTES = 65536
DATA_PREFIX = "data: "


def _parsed_chunks(data: Column) -> Column:
    """Usable chunks of data lines, each payload parsed once, in stages.

    Inside lambdas Spark does not share repeated subexpressions, so each stage
    keeps its results in a struct that the next stage reads.

    A payload is put into a JSON array before its own hash. If the hash is the second
    element, the payload was one complete JSON value with nothing after it.
    """
    wrapped = F.transform(
        data,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            F.xxhash64(x["payload"]).alias("hash"),
            F.try_parse_json(F.concat(F.lit("["), x["payload"], F.lit(","), F.xxhash64(x["payload"]).cast("string"), F.lit("]"))).alias("w"),
        ),
    )
    valued = F.transform(
        wrapped,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            (F.try_variant_get(x["w"], "$[1]", "bigint") == x["hash"]).alias("complete"),
            F.try_variant_get(x["w"], "$[0]", "variant").alias("value"),
        ),
    )
    # A member path finds nothing in a non-object, so no separate object check.
    texts = F.transform(
        valued,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            F.when(x["complete"], F.try_variant_get(x["value"], "$.text", "variant")).alias("tv"),
        ),
    )
    chunks = F.transform(
        texts,
        lambda x: F.struct(
            x["pos"].alias("pos"),
            F.when(
                F.schema_of_variant(x["tv"]) == F.lit("STRING"),
                F.btrim(F.try_variant_get(x["tv"], "$", "string"), F.lit(WHITE_SPACE)),
            ).alias("text"),
        ),
    )
    return F.filter(chunks, lambda x: F.coalesce(x["text"] != F.lit(""), F.lit(False)))


def with_reply_lines(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add the columns every reply reader needs, each computed once per row.

    ``_sse_lines`` (split lines), ``_sse_cut`` (first oversized line, 0 if none),
    ``_sse_data`` (scanned data lines: pos, payload) and ``sse_chunks``
    (array<struct<pos int, text string>>, the usable chunks in order).
    """
    body = F.col(body_col)
    parts = F.split(body, "\n", -1)
    df = df.withColumn(
        "_sse_lines", F.when(body.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    )
    df = df.withColumn(
        "_sse_cut",
        F.array_position(F.transform("_sse_lines", lambda l: F.octet_length(l) >= MAX_LINE_BYTES), True).cast("int"),
    )
    kept = F.when(F.col("_sse_cut") == 0, F.col("_sse_lines")).otherwise(F.slice("_sse_lines", 1, F.col("_sse_cut") - 1))
    numbered = F.transform(
        kept,
        lambda l, i: F.struct(
            (i + 1).cast("int").alias("pos"),
            F.when(l.endswith("\r"), l.substr(F.lit(1), F.length(l) - 1)).otherwise(l).alias("line"),
        ),
    )
    data = F.transform(
        F.filter(numbered, lambda x: x["line"].startswith(DATA_PREFIX)),
        lambda x: F.struct(
            x["pos"].alias("pos"),
            F.btrim(x["line"].substr(len(DATA_PREFIX) + 1, 1 << 30), F.lit(WHITE_SPACE)).alias("payload"),
        ),
    )
    df = df.withColumn("_sse_data", data)
    chunks = F.coalesce(_parsed_chunks(F.col("_sse_data")), F.array().cast("array<struct<pos:int,text:string>>"))
    return df.withColumn("sse_chunks", chunks)


SSE_WORK_COLUMNS = ["_sse_lines", "_sse_cut", "_sse_data", "sse_chunks"]


def answer_of(chunks: Column) -> Column:
    """The chunks' texts joined with one space; '' when there are none."""
    return F.array_join(F.transform(chunks, lambda x: x["text"]), " ")
