"""User profiles: weighted tags per device id, their text form and their daily store.

A profile is kept in long form, one ``user_id, tag, weight`` row per tag, until
the weights are summed; only then is it turned into one text cell per user.
The daily store is a Parquet table partitioned by ``day``: a run for one day
rewrites only that day's partition, keeping users the run did not produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.device_ids import all_user_ids, is_identified, primary_user_id
from ..functions.text import log_with_defaults
from ..session import ensure_checkpoint_dir, path_exists, remove_own_folder, work_path
from .tags import tagged_records

# Stored profile history: one text cell of ``tag,n,tag,n`` per user and day.
PROFILE_STORE_SCHEMA = "user_id string, tags string, day string"


def identified_records(log: DataFrame) -> DataFrame:
    """Records holding at least one non-blank device id, with ``user_id`` and ``user_ids``.

    Null log strings read as '' and null numbers as 0. ``user_id`` is the
    first id in priority order and ``user_ids`` every id of the record, in the
    same order, each with its type prefix.
    """
    log = log_with_defaults(log).where(is_identified())
    return log.withColumn("user_id", primary_user_id()).withColumn("user_ids", all_user_ids())


def record_tags(log: DataFrame, app_dict: DataFrame, stop_words: DataFrame,
                cache: DataFrame | None = None) -> DataFrame:
    """``user_id, tag, weight`` for every tag of every identified record, before aggregation.

    ``cache`` is an already refreshed area cache; without it no business-area
    tags are produced.
    """
    return tagged_records(identified_records(log), app_dict, stop_words, ["user_id"], cache)


def sum_weights(tags: DataFrame, keys: tuple[str, ...] = ("user_id", "tag")) -> DataFrame:
    """Sum ``weight`` per key; partial sums on each task keep hot keys cheap."""
    return tags.groupBy(*keys).agg(F.sum("weight").cast("bigint").alias("weight"))


def user_profiles(log: DataFrame, app_dict: DataFrame, stop_words: DataFrame,
                  cache: DataFrame | None = None) -> DataFrame:
    """``user_id, tag, weight``: each identified user's tag weights summed over the log."""
    return sum_weights(record_tags(log, app_dict, stop_words, cache))


def profile_serialize(profiles: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per user: ``key, tags`` with ``tag,weight`` pairs in ascending tag order.

    Tags are written exactly, trailing spaces included.
    """
    pairs = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    text = F.array_join(F.transform(pairs, lambda p: F.concat(p["tag"], F.lit(","), p["weight"].cast("string"))),
                        ",")
    return profiles.groupBy(key).agg(text.alias("tags"))


def read_profile_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the store with ``day`` kept as text (no partition type inference)."""
    return spark.read.schema(PROFILE_STORE_SCHEMA).option("basePath", path).parquet(path)


def profile_store_init(spark: SparkSession, history: DataFrame, path: str) -> None:
    """Create a profile store from an exported history table ``user_id, day, tags``."""
    (history.select("user_id", "tags", "day")
     .write.mode("errorifexists").partitionBy("day").parquet(path))


def profile_store(spark: SparkSession, serialized: DataFrame, path: str, day: str) -> None:
    """Upsert one day's serialized profiles (``user_id, tags``) by ``(user_id, day)``.

    Rows of other days, and of other users on this day, stay. The merged day is
    first written to a staging folder and read back from there, so the
    partition being replaced is never read while it is overwritten; then only
    that day's partition is replaced. Running it twice with the same input
    gives the same store. Assumes a single writer per store.
    """
    ensure_checkpoint_dir(spark)
    # Stored, as both the upsert and the list of users it replaces read the rows.
    new_rows = serialized.select("user_id", "tags", F.lit(day).alias("day")).checkpoint()
    merged = new_rows
    if path_exists(spark, path):
        current = read_profile_store(spark, path).where(F.col("day") == F.lit(day))
        kept = current.join(new_rows.select("user_id"), "user_id", "left_anti")
        merged = kept.select("user_id", "tags", "day").unionByName(new_rows)
    staging = work_path(spark, "profile-staging")
    merged.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    (staged.select("user_id", "tags", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))
    remove_own_folder(spark, staging)


def profile_preview(profiles: DataFrame, n: int = 20, key: str = "component") -> DataFrame:
    """Every row of the ``n`` profiles with the smallest keys.

    Only the ``n`` chosen keys are broadcast back, so the preview costs one
    top-n over distinct keys and a map-side join.
    """
    chosen = profiles.select(key).distinct().orderBy(key).limit(n)
    return profiles.join(F.broadcast(chosen), key, "left_semi")


def merge_profiles(profiles: DataFrame, id_map: DataFrame) -> DataFrame:
    """Re-key per-id tag counts by person and sum: ``component, tag, weight``.

    ``profiles`` is ``user_id, tag, weight``; ``id_map`` is ``id, component``.
    Ids missing from the map drop out.
    """
    keyed = profiles.join(id_map.select(F.col("id").alias("user_id"), "component"), "user_id", "inner")
    return sum_weights(keyed, ("component", "tag"))


def profile_text_lines(profiles: DataFrame, key: str = "component") -> DataFrame:
    """``value`` lines ``key (tag,n) (tag,n) ...`` in tag order, the form earlier counts are stored in."""
    pairs = F.array_sort(F.collect_list(F.struct("tag", "weight")))
    tokens = F.transform(pairs, lambda p: F.concat(F.lit("("), p["tag"], F.lit(","), p["weight"].cast("string"),
                                                   F.lit(")")))
    line = F.concat_ws(" ", F.col(key).cast("string"), F.array_join(tokens, " "))
    return profiles.groupBy(key).agg(line.alias("value")).select("value")
