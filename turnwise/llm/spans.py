"""Places in a text that match a pattern, as column expressions.

A span is a struct of start, rank, end, kind and value. Offsets count characters from
0, ends are exclusive; rank orders kinds that start at one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements that are added up one after the other before a new run begins.
RUN = 256
SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` reads it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """For each value, ``add`` over it and all before it; ``add`` may group them in any way.

    Spark copies an array to append to it, so values are added up in short runs, and the
    runs' totals then. Time so grows with the number of values rather than its square.
    """

    def steps(first: Column, run: Column) -> Column:
        return F.aggregate(run, F.array(first), lambda done, value: F.concat(done, F.array(add(F.element_at(done, -1), value))))

    def join(runs: Column) -> Column:
        before = F.slice(steps(zero, F.transform(runs, lambda run: F.aggregate(run, zero, add))), F.lit(1), F.size(runs))
        return F.flatten(F.zip_with(runs, before, lambda run, first: F.slice(steps(first, run), 2, RUN)))

    def cut(values: Column) -> Column:
        last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * RUN + 1, F.lit(RUN)))

    return bind(bind(values, cut), join)


def find_spans(text: Column, pattern: str, kind: str, rank: int, valid: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Spans of the pattern's matches, from left to right, that also pass ``valid``.

    Matches do not overlap, and one that fails ``valid`` is passed over as a whole.
    """
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(between, matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def span(step: Column, end: Column) -> Column:
        start = end - F.length(step["value"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), step["value"].alias("value"))

    def place(steps: Column) -> Column:
        sizes = F.transform(steps, lambda s: s["gap"] + F.coalesce(F.length(s["value"]), F.lit(0)))
        spans = F.zip_with(steps, running(sizes, F.lit(0), lambda a, b: a + b), span)
        return F.filter(spans, lambda s: s["value"].isNotNull() & valid(s["value"]))

    return bind(steps, place)


def spans_if(condition: Column, spans: Column) -> Column:
    """The spans where a cheap test says that there may be any, else none."""
    return F.when(condition, spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas in order of start, then rank."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
