"""Finding which requests fill the store, with no key's requests in one task.

The rows of a chain (a key, or a key between two store writes) are taken in order of
time and id. The first that can fill does; each later one that can and comes at least a
time-to-live after the latest fill fills again. This is a recurrence over fills, so it
must run in order, but it needs few of the rows:

1. Time is cut into slots much narrower than the time-to-live, each summed up by its
   first and last row that can fill.
2. A scan over these summaries follows the earliest and the latest time at which each
   fill can be. Where they agree, the fill is the first row of its slot. The other slots
   that may hold a fill are opened.
3. A scan over the first rows of all slots and all rows of the opened ones gives the
   fills, as these rows include every fill.
4. A slot is too short for two fills, so the fill coming in and the one going out decide
   all its rows.

All keys take this path. A busy key has many rows in a slot, which are added up before
the shuffle; a quiet key has few rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.session import written_once

SLOTS = 1440  # slots in one time-to-live
NEVER = np.iinfo(np.int64).min


def with_fills(rows: DataFrame, ttl_us: int, slots: int = SLOTS) -> DataFrame:
    """Add ``fill``, the live fill at or before each row (struct t, id, size), or null.

    ``rows`` needs chain (string), t (microseconds), id, can (whether the row may fill)
    and size (handed on to the fill's struct), none of them null but size. Other columns
    stay. A row that fills has its own id in ``fill``.
    """
    rows = written_once(_slotted(rows, ttl_us, slots), "fills")
    scanned = _in_order(_deciding_rows(rows, [ttl_us])).mapInPandas(
        lambda batches: _latest_fills(batches, ttl_us), "chain string, slot long, fill_t long, fill_id long, fill_size long"
    )
    fill = F.struct(F.col("fill_t").alias("t"), F.col("fill_id").alias("id"), F.col("fill_size").alias("size"))
    by_slot = scanned.where("fill_t is not null").groupBy("chain", "slot").agg(F.min(fill).alias("fill_in"), F.max(fill).alias("fill_out"))

    def reached(name: str):
        return (F.col(f"{name}.t") < F.col("t")) | ((F.col(f"{name}.t") == F.col("t")) & (F.col(f"{name}.id") <= F.col("id")))

    latest = F.when(reached("fill_out"), F.col("fill_out")).when(reached("fill_in"), F.col("fill_in"))
    joined = rows.join(by_slot, ["chain", "slot"], "left").withColumn("fill", latest)
    live = F.col("fill.t") + F.lit(ttl_us) > F.col("t")
    return joined.withColumn("fill", F.when(live, F.col("fill"))).drop("slot", "fill_in", "fill_out")


def fill_counts(rows: DataFrame, ttls_us: list[int], slots: int = SLOTS) -> DataFrame:
    """Number of ``fills`` and of ``hits`` (all other rows) under each time-to-live, ``ttl_us``."""
    few = _in_order(_deciding_rows(written_once(_slotted(rows, min(ttls_us), slots), "fills"), ttls_us))
    counted = few.mapInPandas(lambda batches: _count_fills(batches, ttls_us), "ttl_us long, fills long, n long")
    return counted.groupBy("ttl_us").agg(F.sum("fills").alias("fills"), (F.sum("n") - F.sum("fills")).alias("hits"))


def _slotted(rows: DataFrame, ttl_us: int, slots: int) -> DataFrame:
    width = max(1, ttl_us // slots)
    return rows.withColumn("slot", F.floor(F.col("t") / F.lit(width)).cast("long"))


def _in_order(rows: DataFrame) -> DataFrame:
    return rows.repartition("chain").sortWithinPartitions("chain", "t", "id")


def _deciding_rows(rows: DataFrame, ttls_us: list[int]) -> DataFrame:
    """Rows that include every fill and at least one row of each slot.

    ``n`` adds up to the number of all rows.
    """
    row = F.struct("t", "id", "can", "size")
    summed = rows.groupBy("chain", "slot").agg(
        F.min(row).alias("any"), F.min(F.when(F.col("can"), row)).alias("first"), F.max(F.when(F.col("can"), F.col("t"))).alias("last"), F.count("*").alias("n")
    )
    firsts = summed.select("chain", "slot", "n", F.posexplode(F.array_distinct(F.array_compact(F.array("any", "first")))).alias("nth", "row"))
    firsts = firsts.select("chain", "slot", "row.*", F.when(F.col("nth") == 0, F.col("n")).otherwise(0).alias("n"))
    bounds = summed.where("last is not null").select("chain", "slot", F.col("first.t").alias("first"), "last")
    opened = bounds.repartition("chain").sortWithinPartitions("chain", "slot").mapInPandas(
        lambda batches: _opened_slots(batches, ttls_us), "chain string, slot long"
    )
    inside = rows.join(opened, ["chain", "slot"], "left_semi").where("can")
    return firsts.unionByName(inside.select("chain", "slot", "t", "id", "can", "size", F.lit(0).cast("long").alias("n")))


def _runs(chains: np.ndarray, first: np.ndarray, last: np.ndarray, ttl: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of one chain, and which of them must be scanned.

    A chain that is over within a time-to-live has one fill at most, so only longer ones are
    scanned, and the first and last run, which other batches may share.
    """
    edges = np.flatnonzero(chains[1:] != chains[:-1]) + 1
    starts, ends = np.append(0, edges)[: len(chains)], np.append(edges, len(chains))[: len(chains)]
    scan = last[ends - 1] - first[starts] >= ttl
    scan[:1] = scan[-1:] = True
    return starts, ends, scan


def _only_fills(starts: np.ndarray, ends: np.ndarray, scan: np.ndarray, can: np.ndarray) -> np.ndarray:
    """Places of the fills of all runs that need no scan: their first rows that can fill."""
    run = np.repeat(np.arange(len(starts)), ends - starts)
    able = np.flatnonzero(can & ~scan[run])
    return able[np.unique(run[able], return_index=True)[1]]


def _opened_slots(batches: Iterator[pd.DataFrame], ttls_us: list[int]) -> Iterator[pd.DataFrame]:
    chain, states = None, {}
    for batch in batches:
        chains, first, last = batch["chain"].to_numpy(), batch["first"].to_numpy(), batch["last"].to_numpy()
        opened = np.zeros(len(batch), dtype=bool)
        starts, ends, scan = _runs(chains, first, last, min(ttls_us))
        for start, end in zip(starts[scan].tolist(), ends[scan].tolist()):
            if chains[start] != chain:
                chain, states = chains[start], {ttl: (NEVER, NEVER, None) for ttl in ttls_us}
            for ttl in ttls_us:
                states[ttl] = _open(first[start:end], last[start:end], opened[start:end], ttl, *states[ttl])
        yield batch.loc[opened, ["chain", "slot"]]


def _open(first: np.ndarray, last: np.ndarray, opened: np.ndarray, ttl: int, after: int, until: int, low: int | None) -> tuple[int, int, int | None]:
    """Mark slots whose rows are needed to tell where the fills are.

    The next fill is the first row at or after a time between ``after`` and ``until``.
    ``low`` is the earliest time it can have, once a slot that may hold it is passed.
    """
    i = 0
    while True:
        if low is None:
            i = int(np.searchsorted(last, after))
            if i == len(last):
                return after, until, None
            low = max(after, int(first[i]))
        j = int(np.searchsorted(last, until))
        if j == len(last):
            opened[i:] = True
            return after, until, low
        high = int(first[j]) if first[j] >= until else int(last[j])
        if not low == high == first[j]:
            opened[i : j + 1] = True
        after, until, low = low + ttl, high + ttl, None


def _fill_places(t: np.ndarray, can: np.ndarray, live_until: int, ttl: int) -> np.ndarray:
    """Places of the fills among rows in order, after a fill that lives until a given time."""
    able = np.flatnonzero(can)
    times, places = t[able], []
    i = int(np.searchsorted(times, live_until))
    while i < len(times):
        places.append(able[i])
        i = int(np.searchsorted(times, times[i] + ttl))
    return np.array(places, dtype=np.int64)


def _latest_fills(batches: Iterator[pd.DataFrame], ttl: int) -> Iterator[pd.DataFrame]:
    chain, held = None, None  # held: time, id and size of the chain's latest fill
    for batch in batches:
        chains, t, can = batch["chain"].to_numpy(), batch["t"].to_numpy(), batch["can"].to_numpy(dtype=bool)
        rows = pd.DataFrame({"fill_t": batch["t"].astype("Int64"), "fill_id": batch["id"].astype("Int64"), "fill_size": batch["size"].astype("Int64")})
        starts, ends, scan = _runs(chains, t, t, ttl)
        latest = np.full(len(batch), -1, dtype=np.int64)
        only = _only_fills(starts, ends, scan, can)
        latest[only] = only
        carried = []
        for start, end in zip(starts[scan].tolist(), ends[scan].tolist()):
            if chains[start] != chain:
                chain, held = chains[start], None
            places = start + _fill_places(t[start:end], can[start:end], NEVER if held is None else held[0] + ttl, ttl)
            latest[places] = places
            if held is not None:
                carried.append((start, int(places[0]) if len(places) else end, held))
            if len(places) and end == len(batch):
                held = tuple(rows.iloc[int(places[-1])])
        latest = np.maximum.accumulate(latest)
        latest[latest < np.repeat(starts, ends - starts)] = -1
        out = rows.take(np.maximum(latest, 0)).reset_index(drop=True)
        out.loc[latest < 0, :] = pd.NA
        for start, end, fill in carried:  # at most one, as only a batch's first chain goes on
            for name, value in zip(out.columns, fill):
                out.loc[start : end - 1, name] = value
        yield pd.concat([batch[["chain", "slot"]].reset_index(drop=True), out], axis=1)


def _count_fills(batches: Iterator[pd.DataFrame], ttls_us: list[int]) -> Iterator[pd.DataFrame]:
    chain, live_until, fills, n = None, {}, dict.fromkeys(ttls_us, 0), 0
    for batch in batches:
        chains, t, can = batch["chain"].to_numpy(), batch["t"].to_numpy(), batch["can"].to_numpy(dtype=bool)
        n += int(batch["n"].sum())
        starts, ends, scan = _runs(chains, t, t, min(ttls_us))
        only = len(_only_fills(starts, ends, scan, can))
        fills = {ttl: count + only for ttl, count in fills.items()}
        for start, end in zip(starts[scan].tolist(), ends[scan].tolist()):
            if chains[start] != chain:
                chain, live_until = chains[start], dict.fromkeys(ttls_us, NEVER)
            for ttl in ttls_us:
                places = _fill_places(t[start:end], can[start:end], live_until[ttl], ttl)
                fills[ttl] += len(places)
                if len(places):
                    live_until[ttl] = int(t[start + places[-1]]) + ttl
    yield pd.DataFrame({"ttl_us": ttls_us, "fills": [fills[ttl] for ttl in ttls_us], "n": n})
