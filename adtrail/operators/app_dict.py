"""App dictionary operators: one name per id, lookups and publishing updates.

The published dictionary maps ``appid`` to ``appname`` and may hold several
rows per id. Two lookups exist:

* :func:`app_dict_join` attaches every dictionary name of the record's app id,
  so a record whose id has two names appears twice, and unknown apps drop out.
* :func:`app_name_fallback` keeps the logged name and consults the dictionary
  only for the placeholder name 其他, using one name per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.buckets import OTHER
from .sizing import broadcast_if_small

# Logged app name that means "unknown; look it up by id".
PLACEHOLDER_APP_NAME = OTHER


def app_dict_dedup(app_dict: DataFrame) -> DataFrame:
    """One row per ``appid``: the greatest non-null name by code point.

    The name is null only when every name of the id is null. Ids compare exactly.
    """
    return app_dict.groupBy("appid").agg(F.max("appname").alias("appname"))


def app_dict_join(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Records with their dictionary names: ``sessionid, appid, appname, adappname``.

    An inner join on ``appid`` with every dictionary row whose name is not null;
    the logged name plays no part. A null logged name reads as ''.
    """
    names = app_dict.where(F.col("appname").isNotNull()).select(
        "appid", F.col("appname").alias("adappname"))
    names, _ = broadcast_if_small(names)
    return (log.select("sessionid", "appid", F.coalesce(F.col("appname"), F.lit("")).alias("appname"))
            .join(names, "appid", "inner")
            .select("sessionid", "appid", "appname", "adappname"))


def with_resolved_app_name(log: DataFrame, app_dict: DataFrame, name_col: str = "resolved_name") -> DataFrame:
    """Add the resolved app name to every record of the log.

    The logged name is kept unless it is exactly the placeholder; then it is the
    dictionary name of the id, or null when the id is unknown or has no name.
    Only placeholder records take part in the lookup.
    """
    names = app_dict_dedup(app_dict).select(
        F.col("appid").alias("__dict_appid"), F.col("appname").alias("__dict_name"))
    names, small = broadcast_if_small(names)
    if not small:  # stored, so that the join can split the records of a very frequent app
        names = names.checkpoint()
    placeholder = F.col("appname") == F.lit(PLACEHOLDER_APP_NAME)
    joined = log.join(names, placeholder & (F.col("appid") == F.col("__dict_appid")), "left")
    resolved = F.when(placeholder, F.col("__dict_name")).otherwise(F.col("appname"))
    return joined.withColumn(name_col, resolved).drop("__dict_appid", "__dict_name")


def app_name_fallback(log: DataFrame, app_dict: DataFrame) -> DataFrame:
    """``sessionid, appid, appname, resolved_name`` for every record, repeats kept."""
    base = log.select("sessionid", "appid", F.coalesce(F.col("appname"), F.lit("")).alias("appname"))
    return with_resolved_app_name(base, app_dict).select("sessionid", "appid", "appname", "resolved_name")


def app_dict_upsert(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge dictionary updates into the current dictionary.

    ``current`` has at most one row per id (see :func:`app_dict_dedup`);
    ``updates`` may repeat ids and is reduced to the greatest name per id first.
    Ids present in the updates take the new name; other ids keep theirs.
    Applying the same updates twice gives the same result.
    """
    latest = updates.groupBy("appid").agg(F.max("appname").alias("appname"))
    kept = current.join(latest.select("appid"), "appid", "left_anti")
    return kept.select("appid", "appname").unionByName(latest.select("appid", "appname"))
