"""Near-duplicate documents by sketches of their word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Candidates come from sketches; every link is confirmed
on the full sets.

Sketching throws all shingles of a document into ``COORDINATES`` bins, round after
round with new hash functions, and keeps each bin's smallest (round, hash) pair. It
stops once no bin is empty; later rounds aim at one bin each, so that after twice as
many rounds as bins none can be. A long document thus needs a few passes over its
shingles instead of one per coordinate, and the share of equal coordinates still
concentrates around the similarity. ``ROWS`` coordinates form a band. A pair at the
threshold shares none of the ``BANDS`` bands with a probability of 5 in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from turnwise.llm.components import connected_components
from turnwise.llm.tables import keep, passing_tables, slices
from turnwise.llm.words import mix, shingle_sets

COORDINATES, ROWS, BANDS = 256, 4, 32
SIMILARITY_PERCENT = 75
# Share of equal coordinates below which a pair is not worth confirming: four and a
# half standard deviations under the threshold.
LEAST_ESTIMATE = 0.63
SLICE_BYTES = 1 << 20
# Nodes, and bytes of all their texts, in a block of a band's members.
BLOCK, BLOCK_BYTES = 512, 4_000_000
UNIT = ("band", "row", "col")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``docs`` needs doc_id (unique, not null) and text; other columns are ignored.
    component_id is the smallest doc_id reachable by links; the document that has it
    is kept. Null, empty and blank texts have no shingles and are linked with nothing.
    Texts with equal shingle sets form one class that is compared once, through its
    smallest doc_id, so a text repeated a million times costs no more than one.
    Should rows share a doc_id, each is returned, and they count as linked.
    """
    with passing_tables(docs.sparkSession) as hold:
        sketches = hold(docs.select("doc_id", "text").mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
        documents = keep(sketches.select("doc_id", "n_shingles", "set_a", "set_b"), "shingle-sets")
        classes = documents.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
        classes = keep(classes, "shingle-classes")
        shared = hold(_shared_bands(sketches, classes, hold), "shared-bands")
        # Written first, so that Spark knows its size when it plans the joins with it. The
        # condition holds for all; given one, Spark filters rows before it shuffles them.
        wanted = hold(shared.groupBy("node").agg(F.count("*").alias("shared")), "band-nodes").where("shared > 0").select("node")
        nodes = hold(sketches.select(F.col("doc_id").alias("node"), "sketch").join(wanted, "node", "left_semi"), "nodes")
        texts = hold(docs.select(F.col("doc_id").alias("node"), "text").join(wanted, "node", "left_semi"), "texts")
        links = hold(_confirm(hold(_star_pairs(shared, nodes), "pairs"), texts), "links")
        units = hold(_units(shared, connected_components(links)), "band-blocks")
        groups = connected_components(links.unionAll(_cross_links(units, nodes, texts)))
    classes = classes.join(groups, "node", "left").select("set_a", "set_b", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    return documents.join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, n_bytes bigint, set_a bigint, set_b bigint, sketch binary"

SKETCH_COLUMNS = ["doc_id", "n_shingles", "n_bytes", "set_a", "set_b", "sketch"]


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            shingles, offsets = shingle_sets(part.column("text"))
            sizes = np.diff(offsets)
            # With a zero of their own type: mixed with signed integers, sums would turn into floats.
            zero = np.zeros(1, dtype=np.uint64)
            sums = np.concatenate((zero, np.cumsum(shingles, dtype=np.uint64)))
            twice = np.concatenate((zero, np.cumsum(mix(shingles + np.uint64(1)), dtype=np.uint64)))
            sketches = similarity_sketches(shingles, offsets)
            full = pa.array(sizes == 0)
            # Sets differ in their sums; a row without shingles has no set.
            a, b = ((x[offsets[1:]] - x[offsets[:-1]]).view(np.int64) for x in (sums, twice))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes.astype(np.int64)),
                    pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
                    pa.array(a, mask=np.asarray(full)),
                    pa.array(b, mask=np.asarray(full)),
                    pa.array([s.tobytes() for s in sketches], pa.binary()),
                ],
                names=SKETCH_COLUMNS,
            )


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """A row of ``BANDS`` keys for each sketch, each of ``ROWS`` coordinates."""
    bands = sketches.view(np.uint64)[:, :BANDS] + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return mix(bands).view(np.int64)


def similarity_sketches(elements: np.ndarray, offsets: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """A row of ``size`` 16-bit coordinates for each set elements[offsets[i]:offsets[i + 1]].

    The rows of empty sets are all alike and mean nothing.
    """
    count = len(offsets) - 1
    empty = np.iinfo(np.uint64).max
    cells = np.full(count * size, empty, dtype=np.uint64)
    owner = np.repeat(np.arange(count), np.diff(offsets))
    for k in range(2 * size):
        if not len(elements):
            break
        hashed = mix(elements + np.uint64((k + 1) * 0xA24BAED4963EE407 % (1 << 64)))
        value = (hashed >> np.uint64(16)) | np.uint64(k << 48)
        bins = (hashed % np.uint64(size)).astype(np.int64) if k < size else k - size
        np.minimum.at(cells, owner * size + bins, value)
        if k < 8 or k % 8 == 0 or k >= size:
            waiting = (cells.reshape(count, size) == empty).any(axis=1)[owner]
            elements, owner = elements[waiting], owner[waiting]
    return (mix(cells) & np.uint64(0xFFFF)).astype(np.uint16).reshape(count, size)


@F.arrow_udf(ArrayType(LongType()))
def _bands(sketches: pa.Array) -> pa.Array:
    keys = band_keys(_stacked(sketches))
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32), keys.ravel())


def _stacked(sketches: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint16).reshape(-1, COORDINATES)


def _shared_bands(sketches: DataFrame, classes: DataFrame, hold: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Bands that several nodes have: band, node, members, and bytes of all their texts.

    Bands that only copies of one set have are left out before anything is joined.
    """
    filled = sketches.where("n_shingles > 0")
    rows = filled.select(F.col("doc_id").alias("node"), "n_bytes", "set_a", F.explode(_bands("sketch")).alias("band"))
    common = rows.groupBy("band").agg(F.min("set_a").alias("low"), F.max("set_a").alias("high")).where("low != high")
    common = hold(common, "common-bands").where("low != high").select("band")
    several = rows.drop("set_a").join(common, "band", "left_semi").join(classes.select("node"), "node", "left_semi")
    several = hold(several, "band-members")
    members = several.groupBy("band").agg(F.count("*").alias("members"), F.sum("n_bytes").alias("bytes"))
    return several.drop("n_bytes").join(members, "band")


def _star_pairs(shared: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each band's members paired with the most central of them: a, b.

    Central is the node that meets the most others over all bands. Among many altered
    copies of a text that is one close to the original, which most of them resemble.
    """
    weight = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    centre = shared.join(weight, "node").groupBy("band").agg(F.max(F.struct("weight", F.negative("node").alias("node"))).alias("top"))
    pairs = (
        shared.join(centre.select("band", F.negative("top.node").alias("centre")), "band")
        .where("node != centre")
        .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
        .distinct()
    )
    sketch = nodes.select("node", "sketch")
    both = pairs.join(sketch.toDF("a", "sketch_a"), "a").join(sketch.toDF("b", "sketch_b"), "b")
    return both.where(_estimate("sketch_a", "sketch_b") >= LEAST_ESTIMATE).select("a", "b")


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series) -> pd.Series:
    left, right = (np.frombuffer(b"".join(x), dtype=np.uint16).reshape(-1, COORDINATES) for x in (a, b))
    return pd.Series((left == right).mean(axis=1))


def _units(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of bands that still hold several components, dealt out to units of work.

    A band with many members or long texts is cut into blocks, and each pair of blocks
    is a unit: band, row, col. ``own`` is the block of the node.
    """
    placed = shared.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    blocks = F.ceil(F.greatest(F.col("members") / BLOCK, F.least("members", F.col("bytes") / BLOCK_BYTES))).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), blocks - 1),
        lambda other: F.struct(F.least("own", other).alias("row"), F.greatest("own", other).alias("col")),
    )
    rows = placed.join(split.select("band"), "band").withColumn("own", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    return rows.withColumn("cell", F.explode(cells)).select("band", "cell.row", "cell.col", "own", "node", "component")


def _cross_links(units: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links that connect components within the units: a, b.

    Sketches alone tell which nodes of a unit have a likely partner there. Only those
    come together again with their texts, whose full sets decide. Pairs never leave a task
    unless they are links, and then no more of them than connect the unit's nodes.
    """
    likely = _by_unit(units.join(nodes.select("node", "sketch"), "node"))
    likely = likely.mapInArrow(_each_unit(_likely), "band bigint, row int, col int, own int, node bigint, component bigint")
    full = _by_unit(likely.join(nodes.select("node", "sketch"), "node").join(texts, "node"))
    return full.mapInArrow(_each_unit(_linked), "a bigint, b bigint")


def _by_unit(rows: DataFrame) -> DataFrame:
    return rows.repartition(*UNIT).sortWithinPartitions(*UNIT)


def _each_unit(work: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Calls ``work`` with the rows of one unit after the other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table.column(c).to_numpy().astype(np.int64) for c in UNIT])
            starts = [0, *np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1]
            for start, end in zip(starts, starts[1:]):
                yield from work(table.slice(start, end - start)).to_batches()
            rest = table.slice(starts[-1])
        if rest is not None and rest.num_rows:
            yield from work(rest).to_batches()

    return run


def _candidates(unit: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the later ones that it may be linked with: those of other components
    and similar sketches, if no earlier band brings the two together."""
    own, component = (unit.column(c).to_numpy() for c in ("own", "component"))
    sketches = _stacked(unit.column("sketch"))
    bands, band = band_keys(sketches), unit.column("band")[0].as_py()
    apart = unit.column("row")[0] != unit.column("col")[0]
    for i in range(unit.num_rows - 1):
        others = np.flatnonzero(component[i + 1 :] != component[i]) + i + 1
        if apart:
            others = others[own[others] != own[i]]
        others = others[(sketches[others] == sketches[i]).mean(axis=1) >= LEAST_ESTIMATE]
        if len(others):
            first = (bands[others] == bands[i]).argmax(axis=1)
            yield i, others[bands[i][first] == band]


def _likely(unit: pa.Table) -> pa.Table:
    wanted = np.zeros(unit.num_rows, dtype=bool)
    for i, others in _candidates(unit):
        wanted[others] = True
        wanted[i] |= len(others) > 0
    return unit.filter(pa.array(wanted)).select([*UNIT, "own", "node", "component"])


def _linked(unit: pa.Table) -> pa.Table:
    nodes, groups = unit.column("node").to_numpy(), unit.column("component").to_numpy().copy()
    sets = _sets(unit.column("text"))
    pairs = []
    for i, others in _candidates(unit):
        for j in others:
            if groups[i] != groups[j] and _similar(sets[i], sets[j]):
                pairs.append((nodes[i], nodes[j]))
                groups[groups == groups[j]] = groups[i]
    return pa.table({k: pa.array(v, pa.int64()) for k, v in zip("ab", np.array(pairs, dtype=np.int64).reshape(-1, 2).T)})


def _similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough."""
    if 100 * min(len(a), len(b)) < SIMILARITY_PERCENT * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate((a, b)))
    shared = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * shared >= SIMILARITY_PERCENT * (len(both) - shared)


def _confirm(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough.

    Texts travel rather than their sets, which take about twice the room.
    """
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(_similar_pairs, "a bigint, b bigint")


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slices(batch, "text_a", SLICE_BYTES):
            for part in slices(rows, "text_b", SLICE_BYTES):
                alike = [_similar(a, b) for a, b in zip(_sets(part.column("text_a")), _sets(part.column("text_b")))]
                yield part.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _sets(texts: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The sorted shingle set of each text."""
    sets = []
    for batch in pa.table({"text": texts}).to_batches():
        for part in slices(batch, "text", SLICE_BYTES):
            shingles, offsets = shingle_sets(part.column("text"))
            sets += [shingles[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
    return sets
