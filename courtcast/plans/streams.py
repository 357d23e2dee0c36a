"""Streaming and incremental jobs for team season statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtcast.plans.profiles import SEASON_STATS_SQL
from courtcast.session import fresh_path
from courtcast.sources import open_tables
from courtcast.streaming import season_stats as stream_ops

INCREMENTAL_CUTOFF = "2020-01-01T00:00:00Z"


def season_stats_stream(
    spark: SparkSession,
    data_dir: str,
    result_path: str | None = None,
    checkpoint_path: str | None = None,
    file_glob: str = "games.parquet",
    **options: int,
) -> DataFrame:
    """Run the streaming job over the game reports in ``data_dir`` until all are
    processed, then return the result table as season statistics.

    Passing the same ``checkpoint_path`` and ``result_path`` again resumes
    from the saved progress and picks up only files that arrived since.
    ``options`` go to :func:`~courtcast.streaming.season_stats.start_stream`.
    """
    base = fresh_path(spark, "season_stats_stream")
    query = stream_ops.start_stream(
        spark,
        data_dir,
        result_path or f"{base}/result",
        checkpoint_path or f"{base}/checkpoint",
        file_glob=file_glob,
        **options,
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stream_ops.read_result(spark, result_path or f"{base}/result")


def season_stats_incremental(
    spark: SparkSession, data_dir: str, cutoff_utc: str = INCREMENTAL_CUTOFF, work_dir: str | None = None
) -> DataFrame:
    """Build the state from reports before ``cutoff_utc``, merge the later ones, return the merged stats."""
    games = open_tables(spark, data_dir).games
    base = work_dir or fresh_path(spark, "season_stats_incremental")
    before = stream_ops.reported_before(cutoff_utc)
    stream_ops.write_state(games.where(before), f"{base}/state-0")
    merged = stream_ops.merge_reports(spark, f"{base}/state-0", games.where(~before), f"{base}/state-1")
    return stream_ops.finalize_season_stats(merged)


SEASON_STATS_STREAM_SQL = SEASON_STATS_SQL
SEASON_STATS_INCREMENTAL_SQL = SEASON_STATS_SQL
