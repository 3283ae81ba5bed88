"""Nearest neighbours of many vectors through learned partitions.

A sample of the vectors is joined into a graph of near neighbours, which is cut into
partitions of about equal size so that few neighbours are parted. A small network learns
to tell a vector's partition. It places all vectors, and sends each query to its most
probable partitions, whose vectors are then compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnwise.llm.tables import keep

NEAREST, RECALL = 5, 0.97
PARTITION_ROWS, MAX_PARTITIONS = 2_000, 1_024
SAMPLE_ROWS, MAX_SAMPLE_ROWS = 8_192, 65_536
GRAPH_NEIGHBOURS, HIDDEN = 10, 128
BLOCK, QUERY_BLOCK = 16_384, 8_192


@dataclass
class Router:
    """A network that gives the probability of each partition for unit vectors.

    A query visits partitions by falling probability until those before hold more than ``reach``.
    """

    layers: list[np.ndarray]
    reach: float = 1.0

    def probabilities(self, units: np.ndarray) -> np.ndarray:
        into, bias, out, shift = self.layers
        scores = np.maximum(units @ into + bias, 0) @ out + shift
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def visits(self, units: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
        """Which partitions each query visits; they hold ``least`` vectors at least if there are so many."""
        chances = self.probabilities(units)
        order = np.argsort(-chances, axis=1, kind="stable")
        ranked = np.take_along_axis(chances, order, axis=1)
        before = np.cumsum(ranked, axis=1) - ranked
        held = np.cumsum(sizes[order], axis=1) - sizes[order]
        visited = np.zeros(chances.shape, dtype=bool)
        np.put_along_axis(visited, order, (before <= self.reach) | (held < least), axis=1)
        return visited & (sizes > 0)


def near_graph(units: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest other rows of each row, nearest first."""
    found = np.empty((len(units), count), dtype=np.int64)
    for start in range(0, len(units), 256):
        near = units[start : start + 256] @ units.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        some = np.argpartition(-near, count - 1, axis=1)[:, :count]
        found[start : start + 256] = np.take_along_axis(some, np.argsort(-np.take_along_axis(near, some, 1), axis=1), 1)
    return found


def cut_graph(graph: np.ndarray, parts: int, rounds: int = 15, slack: float = 1.1) -> np.ndarray:
    """Partition of each node: none holds over ``slack`` times the mean, and few links are cut.

    It starts from runs of nodes in order of their distance from a far end of the graph.
    In each round nodes move to the partition of most of their neighbours; those with the
    clearest choice go first, and the others take the best partition that has room.
    """
    size = len(graph)
    ends = np.concatenate((np.repeat(np.arange(size), graph.shape[1]), graph.ravel()))
    others = np.concatenate((graph.ravel(), np.repeat(np.arange(size), graph.shape[1])))
    spread = np.random.default_rng(0).standard_normal(size)
    degree = np.bincount(ends, minlength=size)
    for _ in range(50):  # smoothing along links brings near nodes to near values
        spread = (spread + np.bincount(ends, spread[others], size) / degree) / 2
        spread = spread - spread.mean()
        spread = spread / np.abs(spread).max()
    part = np.empty(size, dtype=np.int64)
    part[np.argsort(spread, kind="stable")] = np.arange(size) * parts // size
    most = int(np.ceil(slack * size / parts))
    for _ in range(rounds):
        links = np.bincount(ends * parts + part[others], minlength=size * parts).reshape(size, parts) + 0.5 * (part[:, None] == np.arange(parts))
        choices = np.argsort(-links, axis=1, kind="stable")
        top = np.take_along_axis(links, choices[:, :2], axis=1)
        room, moved = np.full(parts, most), part.copy()
        for node in np.argsort(top[:, -1] - top[:, 0], kind="stable"):
            moved[node] = next(p for p in choices[node] if room[p])
            room[moved[node]] -= 1
        if (moved == part).all():
            break
        part = moved
    return part


def train_router(units: np.ndarray, parts: int, recall: float = RECALL, epochs: int = 30) -> Router:
    """Learn partitions from a sample of unit vectors.

    The network learns the partitions of each vector's neighbours, not just its own. A
    tenth of the sample is held out; how far queries reach is set so that they find the
    share ``recall`` of the neighbours of those vectors.
    """
    graph = near_graph(units, min(GRAPH_NEIGHBOURS, len(units) - 1))
    part = cut_graph(graph, parts)
    wanted = np.zeros((len(units), parts))
    for column in (np.arange(len(units)), *graph.T):
        wanted[np.arange(len(units)), part[column]] += 1 / (1 + graph.shape[1])
    rng = np.random.default_rng(0)
    held = rng.permutation(len(units)) < len(units) // 10
    wide = rng.standard_normal((units.shape[1], HIDDEN)) * np.sqrt(2 / units.shape[1])
    router = Router([wide, np.zeros(HIDDEN), rng.standard_normal((HIDDEN, parts)) * np.sqrt(1 / HIDDEN), np.zeros(parts)])
    means, squares, step = [0 * w for w in router.layers], [0 * w for w in router.layers], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(np.flatnonzero(~held)), max(1, len(units) // 256)):
            x, (into, bias, out, _) = units[rows], router.layers
            inner = np.maximum(x @ into + bias, 0)
            wrong = (router.probabilities(x) - wanted[rows]) / len(rows)
            back = (wrong @ out.T) * (inner > 0)
            step += 1
            for i, slope in enumerate((x.T @ back, back.sum(axis=0), inner.T @ wrong, wrong.sum(axis=0))):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.999 * squares[i] + 0.001 * slope**2
                router.layers[i] = router.layers[i] - 0.003 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.999**step)) + 1e-8)
    chances = router.probabilities(units)
    home = chances.argmax(axis=1)
    near = chances[held][:, None, :] > np.take_along_axis(chances[held], home[graph[held][:, :NEAREST]], axis=1)[:, :, None]
    before = (near * chances[held][:, None, :]).sum(axis=2)
    router.reach = float(np.quantile(before, recall)) if before.size else 1.0
    return router


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, recall: float = RECALL, partition_rows: int = PARTITION_ROWS) -> DataFrame:
    """The nearest vectors found for each query: query_id, rank (from 1), vec_id, score.

    ``vectors`` needs vec_id (unique) and embedding; other columns are ignored. Rows where
    ``is_query`` holds are compared with all others by cosine, in double precision; of equal
    scores the smaller vec_id comes first. Where there are few vectors, all are listed.
    Vectors that are null, empty, zero or hold null or non-finite entries take no part, and
    only vectors of one length are compared. Equal vectors are compared once.

    The partitions are learnt from at most 65,536 distinct vectors of the commonest length,
    and aim at finding the share ``recall`` of the true neighbours; all vectors are searched.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(~bad & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.where(usable).select("vec_id", "embedding", F.xxhash64("embedding").alias("key"), F.hash("embedding").alias("key2"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    order = Window.partitionBy("key", "key2")
    # Of very many equal vectors, only those with the smallest ids can be among the nearest.
    smallest = rows.withColumn("place", F.row_number().over(order.orderBy("vec_id"))).where(F.col("place") <= nearest + 1)
    classes = smallest.groupBy("key", "key2").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"), F.any_value("embedding").alias("embedding"))
    asked = rows.where("asks").select("key", "key2").distinct().withColumn("asks", F.lit(True))
    classes = classes.join(asked, ["key", "key2"], "left").select("key", "key2", "ids", "embedding", F.coalesce("asks", F.lit(False)).alias("asks"))
    classes = keep(classes.withColumn("node", F.col("ids")[0]), "search-vectors")
    found = _search(classes, nearest + 1, recall, partition_rows)
    best = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))).where(F.col("place") <= nearest + 1)
    listed = best.join(classes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    listed = listed.groupBy("query").agg(F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, nearest + 1).alias("near"))
    listed = classes.select("key", "key2", F.col("node").alias("query")).join(listed, "query").select("key", "key2", "near")
    answers = rows.where("asks").select(F.col("vec_id").alias("query_id"), "key", "key2").join(listed, ["key", "key2"])
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, nearest)
    return answers.select("query_id", F.posexplode(others).alias("rank", "n")).select("query_id", (F.col("rank") + 1).alias("rank"), "n.vec_id", (-F.col("n.s")).alias("score"))


def _units(column: pa.Array) -> np.ndarray:
    values = pc.list_flatten(column).to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values = values / np.abs(values).max(axis=1, keepdims=True)  # keeps squares of tiny numbers above zero
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def _learn(classes: DataFrame, recall: float, partition_rows: int) -> tuple[int, Router | None]:
    """The commonest vector length and its router, if there are enough vectors for several partitions."""
    most = classes.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not most or most["count"] < 2 * partition_rows:
        return 0, None
    parts = min(most["count"] // partition_rows, MAX_PARTITIONS)
    wanted = min(max(SAMPLE_ROWS, 64 * parts), MAX_SAMPLE_ROWS)
    chosen = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) <= int(min(1, wanted / most["count"]) * (1 << 30))
    sample = classes.where((F.size("embedding") == most["length"]) & chosen).select("embedding").limit(wanted).toArrow()
    return most["length"], train_router(_units(sample.column(0).combine_chunks()), parts, recall)


def _search(classes: DataFrame, count: int, recall: float, partition_rows: int) -> DataFrame:
    """The ``count`` nearest classes in each block that a query visits: query, node, score."""
    length, router = _learn(classes, recall, partition_rows)
    # Vectors of other lengths than the commonest form a partition for each length.
    alone = (-F.size("embedding")).alias("partition")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                home = router.probabilities(_units(batch.column("embedding"))).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(home.astype(np.int32)), *batch.columns], names=["partition", *batch.schema.names])

    columns = classes.select("node", "asks", "embedding")
    known = F.size("embedding") == length
    placed = columns.where(~known).select(alone, "*")
    if router:
        placed = placed.unionAll(columns.where(known).mapInArrow(place, "partition int, node bigint, asks boolean, embedding array<float>"))
    placed = keep(placed, "search-partitions")
    sizes = np.zeros(len(router.layers[3]) if router else 0, dtype=np.int64)
    for row in placed.where("partition >= 0").groupBy("partition").count().collect():  # at most MAX_PARTITIONS rows
        sizes[row["partition"]] = row["count"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                visited, goals = np.nonzero(router.visits(_units(batch.column("embedding")), sizes, count))
                yield pa.RecordBatch.from_arrays([pa.array(goals.astype(np.int32)), *batch.take(pa.array(visited)).columns], names=["partition", *batch.schema.names])

    queries = placed.where("asks").select("partition", "node", "embedding")
    if router:
        routed = queries.where("partition >= 0").select("node", "embedding").mapInArrow(route, "partition int, node bigint, embedding array<float>")
        queries = queries.where("partition < 0").unionAll(routed)
    queries = keep(queries, "search-queries")

    # Partitions are cut into blocks, so a crowded one becomes many units of work of bounded size.
    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy("partition").agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    # At most MAX_PARTITIONS rows and one for each other vector length.
    cuts = F.broadcast(blocks(placed, BLOCK, "blocks").join(blocks(queries, QUERY_BLOCK, "query_blocks"), "partition"))
    own = {name: F.pmod(F.xxhash64("node"), name).cast("int") for name in ("blocks", "query_blocks")}
    every = {name: F.explode(F.sequence(F.lit(0), F.col(name) - 1)) for name in own}
    there = placed.join(cuts, "partition").withColumn("block", own["blocks"]).withColumn("query_block", every["query_blocks"])
    asking = queries.join(cuts, "partition").withColumn("query_block", own["query_blocks"]).withColumn("block", every["blocks"])
    unit = ["partition", "block", "query_block"]
    pairs = there.select(*unit, "node", "embedding", F.lit(False).alias("asks")).unionAll(asking.select(*unit, "node", "embedding", F.lit(True).alias("asks")))

    def compare(table: pa.Table) -> pa.Table:
        asks = table.column("asks").combine_chunks()
        left, right = table.filter(asks), table.filter(pc.invert(asks))
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if left.num_rows and right.num_rows:
            a, b = (_units(t.column("embedding").combine_chunks()) for t in (left, right))
            nodes, some = right.column("node").to_numpy(), min(count, right.num_rows)
            near = []
            for start in range(0, len(a), 256):
                close = a[start : start + 256] @ b.T
                near.append(np.argpartition(-close, some - 1, axis=1)[:, :some])
            near, asker = np.concatenate(near).ravel(), np.repeat(np.arange(len(a)), some)
            found = [left.column("node").to_numpy()[asker], nodes[near], (a[asker] * b[near]).sum(axis=1)]
        return pa.table(dict(zip(("query", "node", "score"), map(pa.array, found))))

    return pairs.groupBy(unit).applyInArrow(compare, "query bigint, node bigint, score double")
