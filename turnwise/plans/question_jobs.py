"""Question jobs: which questions are asked in nearly the same words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnwise.functions import text
from turnwise.operators.similar_sets import group_alike
from turnwise.plans.common import Inputs


def group_similar_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store keys whose questions differ only slightly in wording, in groups.

    Questions are compared by their pairs of neighbouring words (a single word by itself),
    whatever stands between words. Two are alike if they share at least 4/5 of the pairs
    found in either, and groups join all that is linked so. Audio stored for ``group_key``,
    the most requested key of a group, could serve the whole group.

    Columns: cache_key, group_key, group_size (keys), requests.
    """
    keys = Inputs(spark, base_dir).keyed_requests().groupBy("cache_key").agg(F.count("*").alias("requests"))
    words = text.words(F.substring("cache_key", len(text.KEY_PREFIX) + 1, 2**31 - 1))
    pairs = F.transform(F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda word, i: F.concat(F.col("words")[i], F.lit(" "), word))
    members = F.array_sort(F.array_distinct(F.when(F.size("words") == 1, F.col("words")).otherwise(pairs)))
    keys = keys.withColumn("words", words).select("cache_key", "requests", members.alias("members"))
    # Questions with the same pairs are compared once, those without words not at all.
    same = F.when(F.size("members") > 0, F.unhex(F.sha2(F.array_join("members", "\n"), 256))).otherwise(F.col("cache_key").cast("binary"))
    keys = keys.withColumn("same", same).checkpoint()
    # Short numbers stand for the questions while these are compared.
    sets = keys.groupBy("same").agg(F.any_value("members").alias("members")).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    groups = group_alike(sets.where(F.size("members") > 0).select("node", "members"))
    sets = sets.select("same", "node").join(groups, "node", "left").select("same", F.coalesce("component", "node").alias("group"))
    grouped = keys.join(sets, "same").select("cache_key", "requests", "group")
    leaders = grouped.groupBy("group").agg(F.min(F.struct((-F.col("requests")).alias("r"), "cache_key")).alias("first"), F.count("*").alias("group_size"))
    return grouped.join(leaders, "group").select("cache_key", F.col("first.cache_key").alias("group_key"), "group_size", "requests")
