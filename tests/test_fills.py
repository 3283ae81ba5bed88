"""Fills of busy and quiet chains, with batches much smaller than a chain."""

import random

import pytest
from pyspark.sql import functions as F

from turnwise.operators.fills import fill_counts, with_fills


def _expected(rows, ttl):
    latest, out = {}, {}
    for chain, t, i, can, size in sorted(rows, key=lambda r: r[:3]):
        fill = latest.get(chain)
        if fill and t >= fill[0] + ttl:
            fill = None
        if not fill and can:
            fill = latest[chain] = (t, i, size)
        out[i] = fill
    return out


@pytest.mark.parametrize("slots", [1, 10, 1000])
def test_fills_match_a_scan(spark, slots):
    draw = random.Random(slots)
    rows = [("busy", draw.randrange(60_000), i, draw.random() < 0.7, i % 5) for i in range(4000)]
    rows += [(f"quiet {i % 40}", draw.randrange(60_000), 5000 + i, draw.random() < 0.5, 1) for i in range(300)]
    rows += [("never", t, 6000 + t, False, None) for t in range(20)]
    frame = spark.createDataFrame(rows, "chain string, t long, id long, can boolean, size int")
    was = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {r["id"]: r["fill"] and tuple(r["fill"]) for r in with_fills(frame, 1000, slots).collect()}
        counts = {r["ttl_us"]: (r["fills"], r["hits"]) for r in fill_counts(frame, [1000, 3000], slots).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", was)
    assert got == _expected(rows, 1000)
    for ttl in (1000, 3000):
        fills = sum(bool(f) and f[1] == i for i, f in _expected(rows, ttl).items())
        assert counts[ttl] == (fills, len(rows) - fills)


def test_no_rows(spark):
    frame = spark.createDataFrame([], "chain string, t long, id long, can boolean, size int")
    assert with_fills(frame, 1000).count() == 0
    assert fill_counts(frame, [1000]).agg(F.sum("fills")).first()[0] in (0, None)
