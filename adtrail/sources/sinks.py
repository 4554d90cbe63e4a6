"""Table sinks and sources: Parquet, JSON lines, text lines and JDBC.

A :class:`TableTarget` names a stored table either as a folder (Parquet) or as
a JDBC table. Jobs write through these helpers so that the same job can publish
to a relational database in production and to a folder in tests.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableTarget:
    """A stored table: a Parquet folder (``path``) or a JDBC table (``url`` + ``table``).

    ``column_types`` is passed to JDBC as ``createTableColumnTypes`` when the
    table is created by an overwrite, e.g. ``"appid VARCHAR(256), appname VARCHAR(256)"``.
    """

    path: str | None = None
    url: str | None = None
    table: str | None = None
    properties: dict[str, str] = field(default_factory=dict)
    column_types: str | None = None

    def __post_init__(self) -> None:
        if (self.path is None) == (self.url is None):
            raise ValueError("give either a path or a JDBC url and table")
        if self.url is not None and not self.table:
            raise ValueError("a JDBC target needs a table name")


def _jdbc_writer(df: DataFrame, target: TableTarget, mode: str):
    writer = df.write.mode(mode).format("jdbc").option("url", target.url).option("dbtable", target.table)
    # Inserts go out in batches of parameterised statements.
    writer = writer.option("batchsize", "1000")
    if target.column_types:
        writer = writer.option("createTableColumnTypes", target.column_types)
    for key, value in target.properties.items():
        writer = writer.option(key, value)
    return writer


def append_table(df: DataFrame, target: TableTarget) -> None:
    """Append rows to the table; existing rows stay."""
    if target.url:
        _jdbc_writer(df, target, "append").save()
    else:
        df.write.mode("append").parquet(target.path)


def overwrite_table(df: DataFrame, target: TableTarget) -> None:
    """Replace the table's contents with ``df``."""
    if target.url:
        _jdbc_writer(df, target, "overwrite").option("truncate", "true").save()
    else:
        df.write.mode("overwrite").parquet(target.path)


def read_table_target(spark: SparkSession, target: TableTarget) -> DataFrame:
    """Read a stored table back."""
    if target.url:
        reader = spark.read.format("jdbc").option("url", target.url).option("dbtable", target.table)
        for key, value in target.properties.items():
            reader = reader.option(key, value)
        return reader.load()
    return spark.read.parquet(target.path)


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Write Snappy Parquet to a folder that must not exist yet."""
    df.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def append_json_lines(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows as JSON lines, optionally in one subfolder per partition value."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_text_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as text lines to a new folder."""
    df.select(column).write.mode("errorifexists").text(path)
