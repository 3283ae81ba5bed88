"""Near-duplicate vectors: cells of spherical k-means, compared block by block.

Each vector is at home in the cell of its nearest centre. It also visits every other
cell whose border it is close to: if two unit vectors lie within an angle t, and the
second is at home beyond a border, the first is at most sin(t) from that border. So all
neighbours of a vector meet it in its own cell, and no link across cells is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnwise.llm.components import connected_components
from turnwise.llm.tables import keep

COSINE = 0.95
CELL_ROWS, MAX_CELLS, TRAINING_ROWS = 8_192, 4_096, 50_000
BLOCK = 8_192


def embedding_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    ``vectors`` needs vec_id (unique, not null) and embedding; other columns are ignored.
    n_links counts the other vectors with at least the given cosine, in double precision.
    component_id is the smallest vec_id reachable by links, whose vector is kept.
    Vectors that are null, empty, zero or have null or non-finite components are linked
    with nothing, as are vectors of different lengths. Equal vectors are compared once.
    The centres are learnt from at most 50,000 vectors; they affect speed, not results.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", "embedding", F.when(usable, F.xxhash64("embedding")).alias("key"), F.hash("embedding").alias("key2"))
    classes = keep(
        keyed.where("key is not null")
        .groupBy("key", "key2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")),
        "vector-classes",
    )
    placed = keep(_place(classes, cosine), "vector-cells")
    found = keep(_compare(placed, cosine), "vector-links")
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg((F.sum("links") - 1).alias("n_links"))
    groups = connected_components(found.where("b is not null").select("a", "b"))
    classes = classes.select("key", "key2", "node").join(counts, "node", "left").join(groups, "node", "left")
    classes = classes.select("key", "key2", "n_links", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "vec_id")
    return keyed.select("vec_id", "key", "key2").join(classes, ["key", "key2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def spherical_centres(units: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of unit vectors by k-means on the sphere; the start is an even pick of rows."""
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return np.unique(centres, axis=0)


def _units(column: pa.Array) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares of tiny numbers above zero
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _place(classes: DataFrame, cosine: float) -> DataFrame:
    """Rows of (size, cell, home, node, copies, embedding): a vector's own cell and those it visits."""
    centres = {}
    for size, rows in classes.groupBy(F.size("embedding")).count().collect():
        share = min(1.0, TRAINING_ROWS / rows)
        chosen = F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < max(1, int(share * (1 << 20)))
        sample = classes.where((F.size("embedding") == size) & chosen).select("embedding").limit(TRAINING_ROWS).toArrow()
        if sample.num_rows:
            count = min(max(1, rows // CELL_ROWS), MAX_CELLS, sample.num_rows)
            centres[size] = spherical_centres(_units(sample.column(0).combine_chunks()), count)
    reach = np.sqrt(1 - cosine**2) + 1e-9
    shared = classes.sparkSession.sparkContext.broadcast(centres)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("embedding")).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                own = shared.value.get(int(size), np.eye(1, int(size)))
                gaps = np.linalg.norm(own[:, None] - own[None], axis=2) if len(own) <= 256 else None
                near = _units(part.column("embedding")) @ own.T
                home = near.argmax(axis=1)
                apart = gaps[home] if gaps is not None else np.sqrt(np.maximum(0, 2 - 2 * own[home] @ own.T))
                lead = near[np.arange(len(home)), home][:, None] - near
                rows, cells = np.nonzero(lead <= reach * apart + 1e-9)
                out = part.take(pa.array(rows))
                columns = [pa.array(np.full(len(rows), size, np.int32)), pa.array(cells.astype(np.int32)), pa.array(cells == home[rows])]
                yield pa.RecordBatch.from_arrays([*columns, *out.columns], names=["size", "cell", "home", *out.schema.names])

    schema = "size int, cell int, home boolean, node bigint, copies bigint, embedding array<float>"
    return classes.select("node", "copies", "embedding").mapInArrow(run, schema)


def _compare(placed: DataFrame, cosine: float) -> DataFrame:
    """Links of each vector (a, links) and enough pairs (a, b) to connect what is linked.

    The vectors at home in a cell are cut into rows of a grid and all vectors in it into
    columns, so a crowded cell becomes many units of work of bounded size. A vector is
    copied once for each row or column that it has to meet.
    """
    counts = {"rows": F.count_if("home"), "cols": F.count("*")}
    grid = placed.groupBy("size", "cell").agg(*[F.ceil(F.greatest(count, F.lit(1)) / BLOCK).cast("int").alias(name) for name, count in counts.items()])
    rows = placed.join(F.broadcast(grid), ["size", "cell"])  # at most MAX_CELLS rows for each vector length
    own = {name: F.pmod(F.xxhash64("node"), name).cast("int") for name in counts}
    every = {name: F.explode(F.sequence(F.lit(0), F.col(name) - 1)) for name in counts}
    columns = ["size", "cell", "row", "col", "asks", "node", "copies", "embedding"]
    asking = rows.where("home").withColumns({"row": own["rows"], "asks": F.lit(True)}).withColumn("col", every["cols"]).select(columns)
    asked = rows.withColumns({"col": own["cols"], "asks": F.lit(False)}).withColumn("row", every["rows"]).select(columns)

    def links(table: pa.Table) -> pa.Table:
        asks = table.column("asks").combine_chunks()
        left, right = table.filter(asks), table.filter(pc.invert(asks))
        if not left.num_rows or not right.num_rows:
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        x, y = (_units(side.column("embedding").combine_chunks()) for side in (left, right))
        a, b, copies = left.column("node").to_numpy(), right.column("node").to_numpy(), right.column("copies").to_numpy()
        close = np.concatenate([x[start : start + 256] @ y.T >= cosine for start in range(0, len(x), 256)])
        counts = np.array([copies[row].sum() for row in close])
        pairs = np.array(_spanning_pairs(close, a, b), dtype=np.int64).reshape(-1, 2)
        return pa.table(
            {
                "a": np.concatenate((a, pairs[:, 0])),
                "b": pa.concat_arrays([pa.nulls(len(a), pa.int64()), pa.array(pairs[:, 1])]),
                "links": np.concatenate((counts, np.zeros(len(pairs), np.int64))),
            }
        )

    return asking.unionAll(asked).groupBy("size", "cell", "row", "col").applyInArrow(links, "a bigint, b bigint, links bigint")


def _spanning_pairs(close: np.ndarray, a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Linked pairs that connect all that ``close`` connects, fewer than there are nodes."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = a[close.argmax(axis=0)]  # the first asking vector that each asked one is linked with
    pairs = [(int(x), int(y)) for x, y in zip(first[close.any(axis=0)], b[close.any(axis=0)]) if x != y]
    for x, y in pairs:
        parent[root(x)] = root(y)
    for i in np.flatnonzero(close.any(axis=1)):
        for other in np.unique(first[close[i]]):
            x, y = root(int(a[i])), root(int(other))
            if x != y:
                parent[x] = y
                pairs.append((int(a[i]), int(other)))
    return pairs
