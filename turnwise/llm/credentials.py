"""Finding secrets, and linking the parts of credentials that lie close together.

Assignments to secret names, access keys and long hexadecimal strings are reported by
their form alone. Long random-looking strings and addresses of services are weak
evidence. They are reported only when a part that completes a credential (identifier,
secret or endpoint) lies within the same scope of ``SCOPE`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.llm.spans import SPAN, find_spans, spans_if
from turnwise.llm.tables import keep

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}+"
HEX = "[0-9a-f]{24,}+"
STRING = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{32,}+"
ENDPOINT = r"(?i)https?://[^\s\"'<>]++"
SCOPE = 200
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "string": "secret", "endpoint": "endpoint"}


def secret_spans(text: Column) -> Column:
    """Spans of secrets by their form: assign, access and hex."""

    def is_long(value: Column) -> Column:
        return F.length(F.regexp_extract(value, ASSIGN, 2)) >= 6

    return F.concat(
        spans_if(text.rlike("(?i)passw|secret|token|api_?key"), find_spans(text, ASSIGN, "assign", 0, is_long)),
        spans_if(text.contains("AKIA"), find_spans(text, ACCESS, "access", 1)),
        spans_if(text.rlike("[0-9a-f]{24}"), find_spans(text, HEX, "hex", 2)),
    )


def _cells(margin: int) -> Column:
    """Numbers of the stretches of text that a span s reaches, widened by ``margin`` characters."""
    return F.explode(F.sequence(F.floor((F.col("s.start") - margin) / SCOPE), F.floor((F.col("s.end") + margin) / SCOPE)))


def credential_spans(docs: DataFrame) -> DataFrame:
    """Secrets of every document: doc_id, secrets, linked.

    Both are arrays of spans: ``secrets`` by form alone, ``linked`` the weak candidates
    that other parts complete; parts that overlap do not complete each other. ``docs``
    needs doc_id and text; null counts as empty, and rows that repeat a doc_id count as one
    document when parts are linked. Candidates are joined by document and stretch of text, so a document full of
    them is no more than many small groups.
    """
    text = F.coalesce("text", F.lit(""))
    weak = F.concat(
        spans_if(text.rlike("[A-Za-z0-9+/_-]{32}"), find_spans(text, STRING, "string", 3)),
        spans_if(text.contains("://"), find_spans(text, ENDPOINT, "endpoint", 4)),
    )
    found = keep(docs.select("doc_id", secret_spans(text).alias("secrets"), weak.alias("weak")), "secret-spans")
    role = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("s.kind")]
    parts = found.select("doc_id", F.explode(F.concat("secrets", "weak")).alias("s")).select("doc_id", "s.start", "s.end", role.alias("role"), _cells(0).alias("cell"))
    asking = found.select("doc_id", F.explode("weak").alias("s")).select("doc_id", "s", role.alias("role"), _cells(SCOPE).alias("cell")).alias("a")
    parts = parts.alias("p")
    close = (F.col("p.start") <= F.col("a.s.end") + SCOPE) & (F.col("a.s.start") <= F.col("p.end") + SCOPE)
    # A long id inside a link is a part of that link and doesn't complete it.
    apart = (F.col("p.end") <= F.col("a.s.start")) | (F.col("a.s.end") <= F.col("p.start"))
    same = (F.col("a.doc_id") == F.col("p.doc_id")) & (F.col("a.cell") == F.col("p.cell"))
    linked = asking.join(parts, same & (F.col("a.role") != F.col("p.role")) & close & apart, "left_semi")
    linked = linked.groupBy("doc_id").agg(F.collect_set("s").alias("linked"))
    return found.join(linked, "doc_id", "left").select("doc_id", "secrets", F.coalesce("linked", F.array().cast(f"array<{SPAN}>")).alias("linked"))
