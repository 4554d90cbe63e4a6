"""Funnel report jobs over a folder of tables.

Each function takes the session and the folder holding the Parquet tables
(``ad_log``, ``app_dict``) and returns the report as a DataFrame. The location
report job also appends its rows to the location report table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import funnel as fn
from ..session import ensure_checkpoint_dir, read_table, work_path
from ..sources import sinks


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ad_log")


def record_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-record funnel values under the core rules."""
    return fn.record_measures(_log(spark, tables_dir), "core")


def report_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-record carrier, network, device-type and OS report categories."""
    return fn.report_dimensions(_log(spark, tables_dir))


def report_location_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_location(_log(spark, tables_dir), "core")


def report_location_sql_bid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_location(_log(spark, tables_dir), "sql_bid")


def report_carrier_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_carrier(_log(spark, tables_dir), "sql")


def report_carrier_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_carrier(_log(spark, tables_dir), "core")


def report_network_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_network(_log(spark, tables_dir), "sql")


def report_network_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_network(_log(spark, tables_dir), "core")


def report_device_type_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_device_type(_log(spark, tables_dir), "sql")


def report_device_type_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_device_type(_log(spark, tables_dir), "core")


def report_os_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_os(_log(spark, tables_dir), "sql")


def report_os_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_os(_log(spark, tables_dir), "core")


def report_media_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_media(_log(spark, tables_dir), read_table(spark, tables_dir, "app_dict"), "sql")


def report_media_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.report_media_core(_log(spark, tables_dir), read_table(spark, tables_dir, "app_dict"), "core")


def funnel_all_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fn.funnel_all_dimensions(_log(spark, tables_dir), read_table(spark, tables_dir, "app_dict"), "core")


def run_location_report(spark: SparkSession, log: DataFrame, target: sinks.TableTarget,
                        rules: str = "core") -> DataFrame:
    """Compute the location report and append it to ``target``.

    The stored table names the province column ``province``. Appending never
    replaces earlier rows, so a rerun inserts the rows again. Returns the
    computed report (with ``provincename``), not the stored table.
    """
    ensure_checkpoint_dir(spark)
    report = fn.report_location(log, rules).checkpoint()  # computed once, for the table and the caller
    sinks.append_table(report.withColumnRenamed("provincename", "province"), target)
    return report


def location_report_job(spark: SparkSession, tables_dir: str, target: sinks.TableTarget | None = None) -> DataFrame:
    """Location report under the core rules, appended to the report table.

    Without a target the table is a Parquet folder under the session's shared
    work folder. Returns this run's rows only.
    """
    target = target or sinks.TableTarget(path=work_path(spark, "locationrpt"))
    return run_location_report(spark, _log(spark, tables_dir), target)
