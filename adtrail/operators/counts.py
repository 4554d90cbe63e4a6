"""Record counts per province and city, from the typed log or from JSON log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.ingest import json_fields


def geo_counts(log: DataFrame) -> DataFrame:
    """``ct, provincename, cityname``: records per exact province and city (null read as '')."""
    keys = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("provincename", "cityname")]
    counts = log.groupBy(*keys).agg(F.count(F.lit(1)).alias("ct"))
    return counts.select("ct", "provincename", "cityname")


def geo_counts_json(lines: DataFrame) -> DataFrame:
    """``provincename, cityname, ct`` over JSON log lines; bad lines count under (null, null)."""
    return (json_fields(lines).groupBy("provincename", "cityname")
            .agg(F.count(F.lit(1)).alias("ct")))


def counts_as_text(counts: DataFrame) -> DataFrame:
    """``value`` lines ``(province,city,ct)``, strings untrimmed and null printed as ``null``."""
    def text(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    line = F.concat(F.lit("("), text("provincename"), F.lit(","), text("cityname"), F.lit(","),
                    text("ct"), F.lit(")"))
    return counts.select(line.alias("value"))
