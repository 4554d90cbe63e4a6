"""Ingest and count jobs: raw log lines, JSON log lines and province/city counts.

Jobs that store results take their output locations as arguments; without
them they write to fresh folders under the session's work area and return
what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import counts
from ..session import read_table, table_path, work_path
from ..sources import ingest, sinks


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw comma-delimited log lines as the typed 85-column log."""
    return ingest.log_parse(read_table(spark, tables_dir, "ad_log_lines"))


ADVERTISER_SESSIONS = """
SELECT advertisersid, count(DISTINCT sessionid) AS sessions, count(*) AS records
FROM log WHERE iseffective = 1 GROUP BY advertisersid
"""


def log_sql(spark: SparkSession, tables_dir: str, query: str = ADVERTISER_SESSIONS) -> DataFrame:
    """A caller's SQL question over the stored log, by default each advertiser's sessions and records."""
    return ingest.log_sql(spark, table_path(tables_dir, "ad_log"), query)


def log_to_parquet(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Parse raw log text files and write them as Snappy Parquet to a new folder."""
    log = ingest.log_parse(ingest.read_lines(spark, lines_path))
    sinks.write_parquet_new(log, out_path)
    return spark.read.parquet(out_path)


def log_store_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Parse the raw log lines, store them as Parquet in a new folder and return the stored log."""
    out_path = out_path or work_path(spark, "log")
    sinks.write_parquet_new(log_ingest(spark, tables_dir), out_path)
    return spark.read.parquet(out_path)


def json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Province and city fields of each JSON log line as text, every line kept."""
    return ingest.json_fields(read_table(spark, tables_dir, "json_log_lines"))


def geo_counts_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of JSON log lines per province and city, bad lines under (null, null)."""
    return counts.geo_counts_json(read_table(spark, tables_dir, "json_log_lines"))


def geo_counts_job(spark: SparkSession, tables_dir: str, target: sinks.TableTarget | None = None,
                   export_path: str | None = None) -> DataFrame:
    """Count records per province and city into the counts table; export the log as JSON lines.

    The counts table (``ct, provincename, cityname``) is replaced; the whole log
    is appended as JSON lines to ``export_path``. Returns the stored counts.
    """
    target = target or sinks.TableTarget(path=work_path(spark, "province_ct"))
    export_path = export_path or work_path(spark, "log-json")
    log = read_table(spark, tables_dir, "ad_log")
    sinks.overwrite_table(counts.geo_counts(log), target)
    sinks.append_json_lines(log, export_path)
    return sinks.read_table_target(spark, target)


# Types of the partitioned counts when read back: folder names stay text.
PARTITIONED_COUNTS_SCHEMA = "ct bigint, provincename string, cityname string"


def geo_counts_partitioned(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Append the province/city counts as JSON, one folder per province and city; read them back.

    An empty province or city is stored as the default partition and reads
    back as null.
    """
    out_path = out_path or work_path(spark, "province-ct-json")
    rows = counts.geo_counts(read_table(spark, tables_dir, "ad_log"))
    sinks.append_json_lines(rows, out_path, partition_by=("provincename", "cityname"))
    return (spark.read.schema(PARTITIONED_COUNTS_SCHEMA).option("basePath", out_path).json(out_path)
            .select("ct", "provincename", "cityname"))


def geo_counts_text(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the JSON-log counts as ``(province,city,ct)`` text lines; read them back."""
    out_path = out_path or work_path(spark, "province-ct-text")
    lines = counts.counts_as_text(counts.geo_counts_json(read_table(spark, tables_dir, "json_log_lines")))
    sinks.write_text_lines(lines, out_path)
    return spark.read.text(out_path)


def profile_lines_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier tag counts written as ``id (tag,n) ...`` lines, as ``user_id, tag, weight`` rows."""
    return ingest.profile_lines_parse(read_table(spark, tables_dir, "profile_lines"))
