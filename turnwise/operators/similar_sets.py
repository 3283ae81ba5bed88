"""Groups of sets that share most of their members, found without comparing all pairs.

Two sets are alike if the members they share are at least a given share of those found in
either. With the members of all sets in one order, alike sets share several of their first
ones. Sets therefore meet through combinations of their rarest members: up to four at once,
so that sets which have just a common phrase in common hardly ever meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnwise.operators.components import connected_components

ALIKE = (4, 5)
BLOCK = 4_096
# How many members are combined in sets that may lack up to so many of an alike one's. This
# keeps the combinations of a set to about twice its members.
COMBINED = ((2, 4), (4, 3), (16, 2))
SKETCH = ("s0", "s1", "s2", "s3")


def group_alike(sets: DataFrame, alike: tuple[int, int] = ALIKE) -> DataFrame:
    """The smallest node that each set reaches through alike sets: node, component.

    ``sets`` has node (unique and orderable) and members (an array without repeats). Sets
    must differ from each other. A set that is like no other gives no row. ``alike`` is the
    least share, as a fraction below one.
    """
    sets = sets.select("node", "members", F.size("members").alias("n"), *_sketch(F.transform("members", lambda m: F.xxhash64(m)))).checkpoint()
    meetings = _meetings(sets, alike).join(sets.drop("members"), "node").checkpoint()
    # Sets that are like the smallest one they meet are grouped first: no pairs among them are needed.
    hubs = _end(meetings.where("node != hub"), "a", F.col("hub").alias("b")).distinct().join(_end(sets, "b"), "b")
    near = connected_components(_confirmed(hubs.where(_possible(alike)).select("a", "b"), sets, alike)).checkpoint()
    far = _confirmed(_pairs_between(meetings, near, alike), sets, alike)
    return connected_components(near.toDF("a", "b").unionAll(far))


def _meetings(sets: DataFrame, alike: tuple[int, int]) -> DataFrame:
    """Where sets meet: node, key (of a combination), larger (as the larger of two), hub (smallest node there)."""
    part, whole = alike
    members = sets.where(F.floor(F.col("n") * whole / part) > F.ceil(F.col("n") * part / whole)).select("node", "n", F.explode("members").alias("member"))
    members = members.select("node", "n", F.xxhash64("member").alias("member"))
    counts = members.groupBy("member").count()
    rare = members.join(counts, "member").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("count", "member")))["member"].alias("members"))
    # A set lacks the most members of an alike one if that is as small as can be, or, for the smaller of two, as large as itself.
    n = F.col("n")
    lacks = n - _up(n * part, whole)
    as_smaller = F.array_distinct(F.transform(F.sequence(n, F.floor(n * whole / part).cast("int")), lambda m: _combined(m, alike)))
    roles = F.concat(
        F.array(F.struct(F.lit(True).alias("larger"), _combined(n, alike).alias("c"), lacks.alias("lacks"))),
        F.transform(as_smaller, lambda c: F.struct(F.lit(False).alias("larger"), c.alias("c"), (n - _up(n * 2 * part, part + whole)).alias("lacks"))),
    )
    rare = rare.select("node", F.slice("members", 1, lacks + COMBINED[0][1]).alias("members"), F.explode(roles).alias("role"))
    rare = rare.select("node", "members", "role.*").where("lacks > 0 or not larger").checkpoint()
    keys = rare.select("node", "larger", F.explode(_combinations(F.slice("members", 1, F.col("lacks") + F.col("c")), F.col("c"))).alias("key"))
    hubs = keys.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last"), F.bool_or("larger").alias("l"), F.bool_and("larger").alias("all"))
    return keys.join(hubs.where("hub != last and l and not all").select("key", "hub"), "key")


def _up(value: Column, by: int) -> Column:
    return F.ceil(value / by).cast("int")


def _combined(n: Column, alike: tuple[int, int]) -> Column:
    """How many members are combined where the larger of two sets has n."""
    least = _up(n * alike[0], alike[1])
    count = F.lit(1)
    for lacks, combined in reversed(COMBINED):
        count = F.when(n - least <= lacks, combined).otherwise(count)
    return F.least(count, least)


def _combinations(members: Column, count: Column) -> Column:
    """A hash of each choice of ``count`` members, which keep their order."""
    none = F.array().cast("array<bigint>")
    start = F.transform(F.sequence(F.lit(0), count), lambda i: F.when(i == 0, F.array(count.cast("bigint"))).otherwise(none))

    def with_member(chosen: Column, member: Column) -> Column:
        return F.transform(chosen, lambda these, i: F.when(i == 0, these).otherwise(F.concat(these, F.transform(F.get(chosen, i - 1), lambda h: F.xxhash64(h, member)))))

    return F.element_at(F.aggregate(members, start, with_member), -1)


def _sketch(hashes: Column) -> list[Column]:
    """256 bits, each saying whether an odd number of members falls on it: two sets differ by as many members at least as bits."""

    def word(k: int) -> Column:
        def turned(bits: Column, h: Column) -> Column:
            return bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(h, 2), F.lit(64)).cast("int")))

        return F.aggregate(F.filter(hashes, lambda h: F.pmod(h, F.lit(4)) == k), F.lit(0).cast("bigint"), turned)

    return [word(k).alias(name) for k, name in enumerate(SKETCH)]


def _end(sets: DataFrame, end: str, *more: Column) -> DataFrame:
    """Nodes, sizes and sketches as those of one end of a pair."""
    return sets.select(F.col("node").alias(end), *[F.col(c).alias(f"{c}_{end}") for c in ("n", *SKETCH)], *more)


def _possible(alike: tuple[int, int]) -> Column:
    """Whether sizes and sketches of a and b leave it open that they are alike."""
    part, whole = alike
    differ = sum((F.bit_count(F.col(f"{s}_a").bitwiseXOR(F.col(f"{s}_b"))) for s in SKETCH), F.lit(0))
    differ = F.greatest(differ, F.abs(F.col("n_a") - F.col("n_b")))
    return differ * (part + whole) <= (F.col("n_a") + F.col("n_b")) * (whole - part)


def _pairs_between(meetings: DataFrame, near: DataFrame, alike: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) of sets that meet, may be alike and are of different groups in ``near``."""
    met = meetings.drop("hub").join(near, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    # Where very many sets meet, they are cut into a grid of blocks, each compared by itself.
    blocks = met.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("group").alias("first"), F.max("group").alias("last"))
    met = met.join(blocks.where("first != last").select("key", "blocks"), "key").withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    left = _end(met.where("larger"), "a", F.col("group").alias("group_a"), "key", F.col("own").alias("row"), F.col("other").alias("col"))
    right = _end(met.where("not larger"), "b", F.col("group").alias("group_b"), "key", F.col("other").alias("row"), F.col("own").alias("col"))
    pairs = left.join(right, ["key", "row", "col"]).where((F.col("n_a") >= F.col("n_b")) & (F.col("group_a") != F.col("group_b")) & _possible(alike))
    return pairs.select("a", "b").distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, alike: tuple[int, int]) -> DataFrame:
    """The pairs (a, b) whose sets are alike."""
    part, whole = alike
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("node").alias(end), F.col("members").alias(f"members_{end}")), end)
    shared = F.size(F.array_intersect("members_a", "members_b"))
    either = F.size("members_a") + F.size("members_b") - shared
    return pairs.where(shared * whole >= either * part).select("a", "b")
