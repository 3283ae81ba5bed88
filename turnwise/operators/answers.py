"""Agent replies: usable chunks of each SSE body and the assembled answer.

The chunks are parsed and joined inside each row, so neither extraction nor
assembly needs a shuffle or a grouping, however long or skewed the replies are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.functions import sse


def extract_chunks(replies: DataFrame, id_cols: list[str], body_col: str = "body") -> DataFrame:
    """One row per usable text chunk: the id columns, pos (line number) and text."""
    parsed = sse.with_reply_lines(replies.select(*id_cols, body_col), body_col)
    return parsed.select(*id_cols, F.inline("sse_chunks"))


def assemble_answers(replies: DataFrame, id_cols: list[str], body_col: str = "body") -> DataFrame:
    """One row per reply: ``answer`` (chunks joined by one space) and ``chunks``."""
    keep = list(dict.fromkeys([*id_cols, body_col]))
    parsed = sse.with_reply_lines(replies.select(*keep), body_col)
    return parsed.select(
        *id_cols,
        F.coalesce(sse.answer_of(F.col("sse_chunks")), F.lit("")).alias("answer"),
        F.coalesce(F.size("sse_chunks"), F.lit(0)).cast("int").alias("chunks"),
    )


def line_audit(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Per reply: data lines read, usable chunks, and the first oversized line.

    Adds data_lines, usable, skipped, long_line (0 if none) and
    lost_data_lines (data lines after the oversized line).
    """
    parsed = sse.with_reply_lines(replies, body_col)
    cut = F.col("_sse_cut")
    lines = F.col("_sse_lines")
    after = F.when(cut > 0, F.slice(lines, cut + 1, F.greatest(F.size(lines) - cut, F.lit(0)))).otherwise(
        F.array().cast("array<string>")
    )
    data = F.size("_sse_data")
    usable = F.size("sse_chunks")
    audited = parsed.withColumns(
        {
            "data_lines": data.cast("int"),
            "usable": usable.cast("int"),
            "skipped": (data - usable).cast("int"),
            "long_line": cut,
            "lost_data_lines": F.size(F.filter(after, lambda l: l.startswith(sse.DATA_PREFIX))).cast("int"),
        }
    )
    return audited.drop(*sse.SSE_WORK_COLUMNS)
