"""URL-encoded form and query-string decoding.

A form is split on '&' and each pair at its first '='. Names and values decode
'+' as a space and %XX as a byte; invalid UTF-8 becomes U+FFFD. A pair holding a
raw ';' or a '%' not followed by two hex digits is malformed. The first value of a
name wins; a missing name reads as ''.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pair is malformed if it has a raw ';' or a '%' without two hex digits after it.
MALFORMED_PAIR = r"%(?![0-9A-Fa-f]{2})|;"


def _pairs(c: Column) -> Column:
    return F.split(F.coalesce(c, F.lit("")), "&")


def has_malformed_pair(form) -> Column:
    """True if any pair of the form is malformed (a NULL form counts as '')."""
    form = F.col(form) if isinstance(form, str) else form
    return F.exists(_pairs(form), lambda p: p.rlike(MALFORMED_PAIR))


def decoded_pairs(form, skip_malformed: bool = False, names: list[str] | None = None) -> Column:
    """array<struct<name, value>> of the decoded pairs, in order.

    With ``names``, pairs whose raw name cannot decode to one of them are
    dropped before decoding: a raw name without '%' or '+' decodes to itself.
    """
    form = F.col(form) if isinstance(form, str) else form
    pairs = _pairs(form)
    if skip_malformed:
        pairs = F.filter(pairs, lambda p: ~p.rlike(MALFORMED_PAIR))
    if names:
        wanted = F.array(*[F.lit(n) for n in names])

        def maybe(p: Column) -> Column:
            raw = F.substring_index(p, "=", 1)
            return F.array_contains(wanted, raw) | raw.contains("%") | raw.contains("+")

        pairs = F.filter(pairs, maybe)

    def decode(p: Column) -> Column:
        eq = F.instr(p, "=")
        name = F.when(eq > 0, F.substring_index(p, "=", 1)).otherwise(p)
        value = F.when(eq > 0, p.substr(eq + 1, F.length(p))).otherwise(F.lit(""))
        return F.struct(
            F.try_url_decode(name).alias("name"), F.try_url_decode(value).alias("value")
        )

    return F.transform(pairs, decode)


def first_value(pairs: Column, name: str, default: str | None = "") -> Column:
    """Value of the first pair called ``name``; ``default`` when there is none."""
    hit = F.get(F.filter(pairs, lambda kv: kv["name"] == F.lit(name)), 0)["value"]
    return hit if default is None else F.coalesce(hit, F.lit(default))


def query_string(url) -> Column:
    """The part of a URL after the first '?' up to any '#'; '' if there is none."""
    url = F.col(url) if isinstance(url, str) else url
    q = F.when(F.instr(url, "?") > 0, url.substr(F.instr(url, "?") + 1, F.length(url)))
    q = F.coalesce(q, F.lit(""))
    return F.substring_index(q, "#", 1)
