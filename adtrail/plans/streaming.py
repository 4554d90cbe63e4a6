"""The running location report and campaign totals as streaming jobs.

Both run with an available-now trigger: every record present is processed, the
current totals are published, and the query stops. Called again with the same checkpoint and
publish folders a job resumes from its progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..session import is_folder, table_path, work_path
from ..streaming.campaign_clicks import published_clicks, start_campaign_stream
from ..streaming.funnel_stream import published_report, start_funnel_stream


def _process_log(spark: SparkSession, tables_dir: str, start: Callable[..., StreamingQuery], publish_path: str, checkpoint: str) -> None:
    """Run a stream over the ``ad_log`` files that are there, to its end."""
    log_path = table_path(tables_dir, "ad_log")
    if is_folder(spark, log_path):
        query = start(spark, log_path, publish_path, checkpoint, available_now=True)
    else:
        # A single-file table: watch its folder for files of that name only.
        query = start(spark, tables_dir, publish_path, checkpoint, available_now=True, file_pattern=log_path.rsplit("/", 1)[-1])
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def funnel_stream(spark: SparkSession, tables_dir: str, publish_path: str | None = None,
                  checkpoint: str | None = None) -> DataFrame:
    """Stream the ``ad_log`` files through the running report and return the published totals."""
    publish_path = publish_path or work_path(spark, "funnel-stream-out")
    _process_log(spark, tables_dir, start_funnel_stream, publish_path, checkpoint or work_path(spark, "funnel-stream-state"))
    return published_report(spark, publish_path)


def campaign_click_stream(spark: SparkSession, tables_dir: str, publish_path: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Stream the ``ad_log`` files through the campaign totals: each advertiser's impressions and the clicks they earned."""
    publish_path = publish_path or work_path(spark, "campaign-stream-out")
    _process_log(spark, tables_dir, start_campaign_stream, publish_path, checkpoint or work_path(spark, "campaign-stream-state"))
    return published_clicks(spark, publish_path)
