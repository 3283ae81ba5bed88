"""Hiding personal data, and the words that give it away.

E-mail and IP addresses, payment cards and phone numbers are found by their form. Each
such value that several different texts mention is an entity to protect. A word that
is seen with the entity far more often than chance reveals it: with N texts, the word
discloses the share log(N * n(both) / (n(entity) * n(word))) / log(N / n(entity)) of what
there is to know. Words above a threshold are hidden in the texts that name the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.llm.spans import SPAN, bind, find_spans, running, spans_if
from turnwise.llm.tables import keep

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
WORD = r"\p{L}{3,}+"
_BYTE = "0*+(?:[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])?"

# Texts that must name an entity, and hold a word with it, before the word can be judged.
LEAST_TEXTS = 3
GENERALISE_AT, REMOVE_AT = 0.9, 0.98


def personal_spans(text: Column) -> Column:
    """Spans of personal data by their form: email, ip, card and phone."""

    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    def is_card(value: Column) -> Column:
        return F.length(digits(value)).between(12, 19) & _passes_luhn(digits(value))

    def is_ip(value: Column) -> Column:
        return value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")

    email, ip, card, phone = _hints(text)
    return F.concat(
        spans_if(email, find_spans(text, EMAIL, "email", 0)),
        spans_if(ip, find_spans(text, IP, "ip", 1, is_ip)),
        spans_if(card, find_spans(text, CARD, "card", 2, is_card)),
        spans_if(phone, find_spans(text, PHONE, "phone", 3, lambda v: F.length(digits(v)).between(9, 15))),
    )


def _hints(text: Column) -> list[Column]:
    """Quick tests, one for each kind, that every text with personal data of the kind passes."""
    return [text.rlike(r"@[A-Za-z0-9-]++\."), text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"), text.rlike(r"[0-9](?:[ -]?[0-9]){11}"), text.rlike(r"\+[0-9]")]


def _split(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Documents that may hold personal data, and those that surely hold none."""
    email, ip, card, phone = _hints(F.coalesce("text", F.lit("")))
    return docs.where(email | ip | card | phone), docs.where(~(email | ip | card | phone))


def _passes_luhn(digits: Column) -> Column:
    """From the right, every second digit counts double, less 9 above 9; the sum ends in 0."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at + 1, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.least(F.length(digits), F.lit(19))), F.lit(0), add) % 10 == 0


def disclosing_spans(docs: DataFrame) -> DataFrame:
    """Personal data and revealing words of every document: doc_id, personal, revealing.

    Both are arrays of spans. Revealing words have kind "term" (to be generalised) or
    "identifier" (to be removed) and never overlap personal data. ``docs`` needs doc_id
    and text; null texts count as empty, and repeated rows are returned each. Copies of a
    text name an entity only once, so repetition alone makes no word revealing.
    """
    some, none = _split(docs.select("doc_id", "text"))
    found = some.select("doc_id", "text", personal_spans(F.col("text")).alias("personal"))
    found = found.join(revealing_words(docs), "doc_id", "left").select("doc_id", "personal", _revealing().alias("revealing"))
    nothing = F.array().cast(f"array<{SPAN}>")
    return found.unionAll(none.select("doc_id", nothing, nothing))


def revealing_words(docs: DataFrame) -> DataFrame:
    """Words to hide, with their share of disclosure, in documents that name an entity.

    Columns doc_id (unique) and words (map of word to share). Everything is counted over
    distinct texts, so each text is shuffled once; only those that name an entity are written.
    """
    entities = F.array_distinct(F.transform(personal_spans(F.col("text")), lambda s: F.lower(s["value"])))
    named = _split(docs)[0].select("doc_id", "text", F.xxhash64("text").alias("copy"), entities.alias("entities"))
    named = keep(named.where(F.size("entities") > 0), "entity-texts")
    texts = keep(named.select("copy", "text", "entities").dropDuplicates(["copy"]), "distinct-entity-texts")
    entity = F.explode("entities").alias("entity")
    known = texts.select(entity).groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= LEAST_TEXTS)
    known = keep(known, "entities")
    judged = texts.select("copy", entity).join(known, "entity").groupBy("copy").agg(F.collect_list("entity").alias("known"))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))
    seen = texts.select("copy", "text").join(judged, "copy").select(F.explode("known").alias("entity"), words.alias("words"))
    both = seen.select("entity", F.explode("words").alias("word")).groupBy("entity", "word").agg(F.count("*").alias("n_both"))
    both = both.where(F.col("n_both") >= LEAST_TEXTS).join(known, "entity")
    # Counted before the join, so that words are added up where they are read.
    spread = docs.select("text").distinct().select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n_word"))
    total = docs.select(F.greatest(F.count_distinct(F.xxhash64("text")), F.lit(2))).scalar()
    gain = F.log(F.col("texts") * F.col("n_both") / (F.col("n_entity") * F.greatest("n_word", "n_both")))
    shares = both.join(spread, "word").withColumn("texts", total).where("texts > n_entity")
    shares = shares.withColumn("share", gain / F.log(F.col("texts") / F.col("n_entity"))).where(F.col("share") >= GENERALISE_AT)
    return (
        named.select("doc_id", entity)
        .join(shares.groupBy("entity").agg(F.collect_list(F.struct("word", "share")).alias("words")), "entity")
        .select("doc_id", F.explode("words").alias("w"))
        .groupBy("doc_id", "w.word")
        .agg(F.max("w.share").alias("share"))
        .groupBy("doc_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("word", "share"))).alias("words"))
    )


def _revealing() -> Column:
    words = F.col("words")
    spans = find_spans(F.col("text"), WORD, "term", 4, lambda value: F.map_contains_key(words, F.lower(value)))
    free = F.filter(spans, lambda s: ~F.exists("personal", lambda p: (p["start"] < s["end"]) & (s["start"] < p["end"])))
    graded = F.transform(free, lambda s: s.withField("kind", F.when(words[F.lower(s["value"])] >= REMOVE_AT, "identifier").otherwise("term")))
    return spans_if(words.isNotNull() & F.col("text").isNotNull(), graded)


def hide_disclosures(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and terms replaced by their kind, as in [EMAIL], and
    identifiers removed. Texts without any stay as they are, null included; other columns
    stay, and n_chars, if there, follows the text."""
    names, others = docs.columns, [F.col(c).alias(f"_{c}") for c in docs.columns if c not in ("doc_id", "text")]
    some, none = _split(docs)
    found = some.select("doc_id", "text", *others, personal_spans(F.col("text")).alias("personal")).join(revealing_words(docs), "doc_id", "left")
    found = found.withColumn("spans", _apart(F.concat("personal", _revealing())))

    def piece(span: Column, after: Column) -> Column:
        before = F.substring(F.col("text"), after + 1, span["start"] - after)
        return F.concat(before, F.when(span["kind"] == "identifier", "").otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))

    ends = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["end"]))
    pieces = F.zip_with("spans", F.slice(ends, F.lit(1), F.size("spans")), piece)
    hidden = F.concat(F.array_join(pieces, ""), F.substring(F.col("text"), F.element_at(ends, -1) + 1, F.length("text")))
    changed = found.withColumn("hidden", F.when(F.size("spans") > 0, hidden).otherwise(F.col("text")))
    values = {c: F.col(f"_{c}") for c in names} | {"doc_id": F.col("doc_id"), "text": F.col("hidden")}
    if "n_chars" in names:
        length = F.length("hidden").cast(docs.schema["n_chars"].dataType)
        values["n_chars"] = F.when(F.size("spans") > 0, length).otherwise(F.col("_n_chars"))
    return changed.select(*[values[c].alias(c) for c in names]).unionAll(none)


def _apart(spans: Column) -> Column:
    """Spans in order, with overlapping ones joined under the first one's kind."""

    def join(spans: Column) -> Column:
        return bind(running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b)), lambda reached: heads(spans, reached))

    def heads(spans: Column, reached: Column) -> Column:
        before = F.slice(F.concat(F.array(F.lit(0)), reached), F.lit(1), F.size(spans))
        pairs = F.zip_with(spans, before, lambda span, end: F.struct(span.alias("span"), end.alias("before")))
        return bind(F.filter(pairs, lambda p: p["span"]["start"] >= p["before"]), lambda firsts: whole(firsts, F.array_max(reached)))

    def whole(firsts: Column, end: Column) -> Column:
        # A joined span reaches as far as anything before the next one.
        ends = F.concat(F.transform(F.slice(firsts, F.lit(2), F.size(firsts)), lambda p: p["before"]), F.array(end))
        return F.zip_with(firsts, ends, lambda first, end: first["span"].withField("end", end))

    return bind(F.array_sort(spans), lambda spans: spans_if(F.size(spans) > 0, join(spans)))
