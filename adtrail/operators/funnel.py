"""Funnel reports: the nine measures summed per report dimension.

Each report is one scan of the log, a partial aggregate on every task and a
single exchange on the report key. The media reports first reduce the log to
one row per app (id and logged name), join that small result to the dictionary
and merge again, so the log itself is never shuffled for the dictionary join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import buckets
from ..functions.measures import (
    PARTIAL_SUMS, finish_measure_columns, merge_measure_aggs, partial_measure_aggs, record_measure_columns,
)
from ..functions.text import log_with_defaults
from .app_dict import PLACEHOLDER_APP_NAME, app_dict_dedup
from .sizing import broadcast_if_small


def record_measures(log: DataFrame, rules: str) -> DataFrame:
    """``sessionid`` and the nine per-record values, one row per log record."""
    log = log_with_defaults(log)
    return log.select("sessionid", *record_measure_columns(rules))


def report_dimensions(log: DataFrame) -> DataFrame:
    """``sessionid`` and the carrier, network, device-type and OS report categories."""
    log = log_with_defaults(log)
    return log.select(
        "sessionid",
        buckets.carrier_bucket().alias("pname"),
        buckets.network_bucket().alias("net_type"),
        buckets.device_type_bucket().alias("devicetypes"),
        buckets.os_bucket().alias("clientname"),
    )


def funnel(log: DataFrame, dims: Sequence[Column | str], rules: str) -> DataFrame:
    """Sum the nine measures per key of ``dims``; all-zero groups are kept.

    Null log strings read as '' and null numbers as 0 before grouping.
    """
    log = log_with_defaults(log)
    grouped = log.groupBy(*dims).agg(*partial_measure_aggs(rules))
    keys = [c for c in grouped.columns if c not in PARTIAL_SUMS]
    return grouped.select(*keys, *finish_measure_columns(rules))


def report_location(log: DataFrame, rules: str) -> DataFrame:
    """Measures per ``provincename, cityname``; '' and 未知 are ordinary values."""
    return funnel(log, ["provincename", "cityname"], rules)


def report_carrier(log: DataFrame, rules: str) -> DataFrame:
    """Measures per carrier category ``pname``."""
    return funnel(log, [buckets.carrier_bucket().alias("pname")], rules)


def report_network(log: DataFrame, rules: str) -> DataFrame:
    """Measures per network category ``net_type``."""
    return funnel(log, [buckets.network_bucket().alias("net_type")], rules)


def report_device_type(log: DataFrame, rules: str) -> DataFrame:
    """Measures per device-type category ``devicetypes``."""
    return funnel(log, [buckets.device_type_bucket().alias("devicetypes")], rules)


def report_os(log: DataFrame, rules: str) -> DataFrame:
    """Measures per operating-system category ``clientname``."""
    return funnel(log, [buckets.os_bucket().alias("clientname")], rules)


def _per_app_partials(log: DataFrame, rules: str, keys: Sequence[str]) -> DataFrame:
    return log_with_defaults(log).groupBy(*keys).agg(*partial_measure_aggs(rules))


def report_media(log: DataFrame, app_dict: DataFrame, rules: str) -> DataFrame:
    """Measures per dictionary name ``adappname``, joining the dictionary by app id.

    Apps without a named dictionary row drop out; an id with two names counts
    under both.
    """
    per_app = _per_app_partials(log, rules, ["appid"])
    names = app_dict.where(F.col("appname").isNotNull()).select(
        "appid", F.col("appname").alias("adappname"))
    merged = (per_app.join(names, "appid", "inner")
              .groupBy("adappname").agg(*merge_measure_aggs()))
    return merged.select("adappname", *finish_measure_columns(rules))


def resolve_app_partials(per_app: DataFrame, app_dict: DataFrame) -> DataFrame:
    """Give per-(appid, appname) partial sums their resolved app name.

    Only the placeholder name looks up the dictionary; unresolved rows get null.
    """
    names = app_dict_dedup(app_dict).select(
        F.col("appid").alias("__dict_appid"), F.col("appname").alias("__dict_name"))
    placeholder = F.col("appname") == F.lit(PLACEHOLDER_APP_NAME)
    joined = per_app.join(names, placeholder & (F.col("appid") == F.col("__dict_appid")), "left")
    resolved = F.when(placeholder, F.col("__dict_name")).otherwise(F.col("appname"))
    return joined.withColumn("resolved_name", resolved).drop("__dict_appid", "__dict_name")


def report_media_core(log: DataFrame, app_dict: DataFrame, rules: str) -> DataFrame:
    """Measures per resolved app name, output as ``appname``.

    The logged name is used unless it is the placeholder 其他; then the
    dictionary name of the id is used. Records left unresolved drop out; an
    empty logged name forms the group ''.
    """
    per_app = _per_app_partials(log, rules, ["appid", "appname"])
    merged = (resolve_app_partials(per_app, app_dict)
              .where(F.col("resolved_name").isNotNull())
              .groupBy(F.col("resolved_name").alias("appname"))
              .agg(*merge_measure_aggs()))
    return merged.select("appname", *finish_measure_columns(rules))


# Dimension blocks of the combined report and the key columns of each.
DIMENSION_BLOCKS = ("location", "carrier", "network", "device_type", "os", "media")


def funnel_all_dimensions(log: DataFrame, app_dict: DataFrame, rules: str = "core") -> DataFrame:
    """All six reports in one result: ``dimension, key1, key2`` and the measures.

    The plan is a single line with no branches, so the log is scanned once:
    one grouping-sets aggregation gives the partial sums of the five
    dictionary-free blocks and of each ``(appid, appname)``; every row is then
    labelled with its block and keys; the dictionary joins only the media rows
    whose logged name is the placeholder; and a last aggregation merges the
    media rows by resolved name (the other blocks already have one row per
    key). Single-key blocks use '' as key2.
    """
    log = log_with_defaults(log).select(
        "provincename", "cityname", "appid", "appname",
        buckets.carrier_bucket().alias("pname"),
        buckets.network_bucket().alias("net_type"),
        buckets.device_type_bucket().alias("devicetypes"),
        buckets.os_bucket().alias("clientname"),
        *[F.col(c) for c in ("requestmode", "processnode", "iseffective", "isbilling", "isbid",
                             "iswin", "adorderid", "winprice", "adpayment")],
    )
    order = ["provincename", "cityname", "pname", "net_type", "devicetypes", "clientname", "appid", "appname"]
    # Key columns of each block; the media keys are resolved to a name below.
    blocks = {
        "location": ["provincename", "cityname"],
        "carrier": ["pname"],
        "network": ["net_type"],
        "device_type": ["devicetypes"],
        "os": ["clientname"],
        "media": ["appid", "appname"],
    }
    grouped = (log.groupingSets(list(blocks.values()), *order)
               .agg(F.grouping_id().alias("gid"), *partial_measure_aggs(rules)))

    def gid_of(present: list[str]) -> int:
        return sum(1 << (len(order) - 1 - i) for i, c in enumerate(order) if c not in present)

    dimension = key1 = key2 = None
    for name, keys in blocks.items():
        cond = F.col("gid") == F.lit(gid_of(keys))
        first = F.col(keys[0]) if name != "media" else F.col("appname")
        second = F.col(keys[1]) if name == "location" else F.lit("")
        dimension = F.when(cond, F.lit(name)) if dimension is None else dimension.when(cond, F.lit(name))
        key1 = F.when(cond, first) if key1 is None else key1.when(cond, first)
        key2 = F.when(cond, second) if key2 is None else key2.when(cond, second)
    labelled = grouped.select(dimension.alias("dimension"), key1.alias("key1"), key2.alias("key2"),
                              "appid", *PARTIAL_SUMS)

    names = app_dict_dedup(app_dict).select(
        F.col("appid").alias("__dict_appid"), F.col("appname").alias("__dict_name"))
    names, _ = broadcast_if_small(names)
    is_media = F.col("dimension") == F.lit("media")
    placeholder = is_media & (F.col("key1") == F.lit(PLACEHOLDER_APP_NAME))
    joined = labelled.join(names, placeholder & (F.col("appid") == F.col("__dict_appid")), "left")
    resolved = F.when(placeholder, F.col("__dict_name")).otherwise(F.col("key1"))
    merged = (joined.select("dimension", resolved.alias("key1"), "key2", *PARTIAL_SUMS)
              .where(F.col("key1").isNotNull())
              .groupBy("dimension", "key1", "key2").agg(*merge_measure_aggs()))
    return merged.select("dimension", "key1", "key2", *finish_measure_columns(rules))
