"""Season statistics kept current as game reports arrive.

Both paths keep the exact, mergeable state of :mod:`courtcast.operators.results`
(row and win counts, sums and non-null counts per figure), never the averages,
so late and repeated reports fold in exactly and the final table equals a full
rebuild.

* :func:`start_stream` is a Structured Streaming job: a file-stream source
  with a declared schema, a stateful aggregation by (season, team) with no
  watermark (so no report is ever too late), and a ``foreachBatch`` sink that
  writes the state of the team-seasons that a micro-batch changed. After every
  ``MERGE_EVERY`` batches these changes are merged into a new base table, so
  reading costs the same however long the job has run. Nothing is ever deleted
  or overwritten: folders older than the latest base may be removed by hand.
  The checkpoint holds the source offsets and the aggregation state, so a
  stopped job restarts where it left off, counting no row twice; a replayed
  batch writes the same rows again.
* :func:`merge_reports` is the batch counterpart: it merges a set of later
  reports into a written state table by (season, team_id).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtcast.operators.results import finalize_season_stats, merge_season_sums, season_sums, team_games
from courtcast.sources.tables import SCHEMAS, select_declared


FILES_PER_BATCH = 100
MERGE_EVERY = 100
STATE_KEY = ["season", "team_id"]


def games_stream(
    spark: SparkSession, source_dir: str, file_glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Game reports from Parquet files landing in ``source_dir``, with the declared schema.

    ``file_glob`` may match files or folders of part files.
    """
    raw = (
        spark.readStream.schema(SCHEMAS["games"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{source_dir.rstrip('/')}/{{{file_glob}}}")  # braces, as a plain name may only be a folder's
    )
    return select_declared(raw, "games")


def start_stream(
    spark: SparkSession,
    source_dir: str,
    result_path: str,
    checkpoint_path: str,
    file_glob: str = "*.parquet",
    files_per_batch: int = FILES_PER_BATCH,
    available_now: bool = True,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Start the streaming job; the result table at ``result_path`` holds the state sums.

    Read it with :func:`read_result`. With ``available_now`` the job processes
    everything present and stops; otherwise it keeps polling the folder.
    """
    sums = season_sums(team_games(games_stream(spark, source_dir, file_glob, files_per_batch)))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Rows in the lists of folders are written last, so a folder that a failure cut short is never read.
        era, position = divmod(batch_id, merge_every)
        folders = [f"changes/{batch_id}-{uuid.uuid4().hex}"]
        if era and not position:
            folders.append(f"base/{era}-{uuid.uuid4().hex}")
            _latest_changes(spark, result_path).write.parquet(f"{result_path}/{folders[1]}")
        batch.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(f"{result_path}/{folders[0]}")
        done = spark.createDataFrame([(folder,) for folder in folders], "folder string")
        done.coalesce(1).write.mode("append").parquet(f"{result_path}/done/{era}")
        if not position:
            spark.createDataFrame([(era,)], "era long").coalesce(1).write.mode("append").parquet(f"{result_path}/eras")

    writer = (
        sums.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_changes(spark: SparkSession, result_path: str) -> DataFrame:
    """The latest state of every team-season, with the batch that it comes from.

    Reads the last base table and the changes since. A batch replayed after a failure leaves the same
    rows twice, which changes nothing.
    """
    era = spark.read.parquet(f"{result_path}/eras").agg(F.max("era")).first()[0]
    folders = [row.folder for row in spark.read.parquet(f"{result_path}/done/{era}").collect()]
    changes = spark.read.parquet(*[f"{result_path}/{folder}" for folder in folders])
    values = [c for c in changes.columns if c not in STATE_KEY]
    latest = changes.groupBy(*STATE_KEY).agg(F.max_by(F.struct(*values), "batch").alias("_latest"))
    return latest.select(*STATE_KEY, "_latest.*").select(changes.columns)


def current_sums(spark: SparkSession, result_path: str) -> DataFrame:
    """The state sums of every team-season after the last complete batch."""
    return _latest_changes(spark, result_path).drop("batch")


def read_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The current season statistics from a streaming job's result folder."""
    return finalize_season_stats(current_sums(spark, result_path))


def write_state(games: DataFrame, state_path: str) -> None:
    """Write the exact state (sums and counts) of ``games`` as a table."""
    season_sums(team_games(games)).write.mode("errorifexists").parquet(state_path)


def merge_reports(spark: SparkSession, state_path: str, later: DataFrame, merged_path: str) -> DataFrame:
    """Merge later reports into a state table by (season, team_id).

    Existing team-seasons are updated and new ones inserted; counts and sums
    add, so the merge is exact. The merged state is written as a new table
    (the old one stays intact until the new one is complete).
    """
    merged = merge_season_sums(spark.read.parquet(state_path), season_sums(team_games(later)))
    merged.write.mode("errorifexists").parquet(merged_path)
    return spark.read.parquet(merged_path)


def reported_before(cutoff_utc: str) -> F.Column:
    """``ReportedAt`` earlier than an ISO-8601 UTC instant, e.g. '2020-01-01T00:00:00Z'."""
    return F.col("ReportedAt") < F.to_timestamp(F.lit(cutoff_utc))
