"""Trimming, lower-casing, store keys and URL escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 Unicode White_Space code points, in code point order:
# U+0009..U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as the body of a Java regex character class.
WHITE_SPACE_CLASS = "".join(f"\\x{{{ord(ch):04x}}}" for ch in WHITE_SPACE)

# Prefix of every response-store key.
KEY_PREFIX = "airesp:"

# Spark's lower() maps these two code points differently from a per-code-point
# simple lower-casing (dotted capital I expands, capital sigma becomes final sigma
# at word ends); they are mapped first.
_LOWER_FIX_FROM = "İΣ"
_LOWER_FIX_TO = "iσ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Strip Unicode white space at both ends; inner white space stays."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def simple_lower(c) -> Column:
    """Lower-case code point by code point with simple mappings."""
    return F.lower(F.translate(_col(c), _LOWER_FIX_FROM, _LOWER_FIX_TO))


def store_key(question) -> Column:
    """Response-store key of an already trimmed question."""
    return F.concat(F.lit(KEY_PREFIX), simple_lower(question))


def key_of_raw(text) -> Column:
    """Store key of untrimmed text: trim, lower-case, prefix."""
    return store_key(strip_ws(text))


def is_blank(c) -> Column:
    """True for NULL or text that is only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def query_escape(c) -> Column:
    """Percent-encode every UTF-8 byte except A-Z a-z 0-9 - _ . ~ (space is %20)."""
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def count_words(c) -> Column:
    """Number of maximal runs of non-white-space code points."""
    return F.regexp_count(_col(c), F.lit(f"[^{WHITE_SPACE_CLASS}]+")).cast("int")


def words(c) -> Column:
    """Maximal runs of letters, marks and numbers, in order."""
    return F.regexp_extract_all(_col(c), F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))
