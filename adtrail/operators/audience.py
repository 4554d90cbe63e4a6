"""Audiences: how many people a tag or an advertiser reaches, which users resemble buyers, which apps share users."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .clicks import is_click, is_impression
from .profiles import identified_records
from .sizing import broadcast_if_small

# Apps of one user that are paired at once, and pairs that one task forms on average.
_BLOCK_APPS = 500
_TASK_PAIRS = 500_000


def audience_reach(profiles: DataFrame) -> DataFrame:
    """``tag, persons, weight``: persons per tag and their summed weight, from ``component, tag, weight``.

    Tags of weight 0 name a person's device ids and are left out.
    """
    return profiles.where(F.col("weight") > 0).groupBy("tag").agg(
        F.count(F.lit(1)).alias("persons"), F.sum("weight").alias("weight"))


def lookalikes(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id, score``: how closely the tags of users who never clicked match those of users who did.

    ``profiles`` is ``user_id, tag, weight``, one row per user and tag. The score is the cosine similarity of a user's weights
    and the summed weights of all users with a click. Both vectors are sparse, so the products come from one
    join by tag and grouped sums.
    """
    ensure_checkpoint_dir(log.sparkSession)
    seeds = identified_records(log.where(is_click())).select("user_id").distinct().withColumn("is_seed", F.lit(True))
    # Stored, as the seed profile and the scores both read it.
    known = profiles.join(seeds, "user_id", "left").select(
        "user_id", "tag", F.col("weight").cast("double").alias("weight"), F.coalesce("is_seed", F.lit(False)).alias("is_seed")).checkpoint()
    seed_profile = known.where("is_seed").groupBy("tag").agg(F.sum("weight").alias("seed_weight")).checkpoint()
    length = seed_profile.agg(F.sqrt(F.sum(F.col("seed_weight") ** 2))).first()[0] or 0.0
    side, _ = broadcast_if_small(seed_profile)
    sums = known.where(~F.col("is_seed")).join(side, "tag", "left").groupBy("user_id").agg(
        F.sum(F.col("weight") * F.coalesce("seed_weight", F.lit(0.0))).alias("product"), F.sqrt(F.sum(F.col("weight") ** 2)).alias("own"))
    lengths = F.col("own") * F.lit(length)
    # Rounding may take the score of equal profiles just above 1.
    return sums.select("user_id", F.when(lengths > 0, F.least(F.lit(1.0), F.col("product") / lengths)).otherwise(F.lit(0.0)).alias("score"))


def campaign_reach(log: DataFrame, components: DataFrame) -> DataFrame:
    """``advertisersid, frequency, persons``: how many persons saw an advertiser's ads exactly ``frequency`` times.

    ``components`` is ``id, component``. Impressions are summed per device id first, so a shared id costs one row per advertiser.
    """
    per_id = identified_records(log).where(is_impression()).groupBy("user_id", "advertisersid").agg(F.count(F.lit(1)).alias("n"))
    persons = per_id.join(components.select(F.col("id").alias("user_id"), "component"), "user_id").groupBy(
        "component", "advertisersid").agg(F.sum("n").alias("frequency"))
    return persons.groupBy("advertisersid", "frequency").agg(F.count(F.lit(1)).alias("persons"))


def media_overlap(log: DataFrame) -> DataFrame:
    """``appid_a, appid_b, users_a, users_b, shared``: the users that each two apps share.

    Repeated impressions are dropped before users are joined to themselves. A few rows can make very many pairs, as
    a user id that many devices share has nearly every app. Such a user's apps are therefore dealt to blocks, each two blocks are
    paired on their own, and the number of tasks follows the number of pairs, not the size of what is joined.
    """
    ensure_checkpoint_dir(log.sparkSession)
    apps = F.count(F.lit(1)).over(Window.partitionBy("user_id"))
    seen = identified_records(log).where(is_impression()).select("user_id", "appid").distinct().withColumn("apps", apps).checkpoint()
    sizes, _ = broadcast_if_small(seen.groupBy("appid").agg(F.count(F.lit(1)).alias("users")).checkpoint())
    tasks = 1 + int((seen.agg(F.sum("apps")).first()[0] or 0) // (2 * _TASK_PAIRS))
    blocks = F.ceil(F.col("apps") / F.lit(_BLOCK_APPS))

    def side(app: str, own: str, other: str) -> DataFrame:
        """Each user's apps in their block, once for every block that they are paired with."""
        return seen.select("user_id", F.col("appid").alias(app), F.pmod(F.xxhash64("appid"), blocks).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias(other)).withColumn(
            "task", F.pmod(F.xxhash64("user_id", "block_a", "block_b"), F.lit(tasks)).cast("int")).repartitionById(tasks, "task")

    # Pairs are summed within a task first, then over all.
    pairs = side("appid_a", "block_a", "block_b").join(side("appid_b", "block_b", "block_a"), ["task", "user_id", "block_a", "block_b"]).where(
        F.col("appid_a") < F.col("appid_b")).groupBy("task", "appid_a", "appid_b").agg(F.count(F.lit(1)).alias("shared")).repartition(
        tasks, "appid_a", "appid_b").groupBy("appid_a", "appid_b").agg(F.sum("shared").alias("shared"))
    for x in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("appid").alias(f"appid_{x}"), F.col("users").alias(f"users_{x}")), f"appid_{x}")
    return pairs.select("appid_a", "appid_b", "users_a", "users_b", "shared")
