from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from courtcast.operators.cleaning import BOX_COLUMNS, checked_games
from courtcast.plans import ingest, streams
from courtcast.plans.profiles import SEASON_STATS_SQL
from courtcast.sources import RELATIONS, open_tables
from courtcast.sources.tables import SCHEMAS
from tests.conftest import assert_frames_match, duck, spark_rows

STATS_KEY = ["season", "team_id"]


def _odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_csv_round_trip_keeps_every_value(spark):
    """Nulls, padded and accented names and microsecond timestamps survive CSV."""
    odd = _odd_dir()
    out = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    csv_tables = ingest.copy_as_csv(spark, odd, f"{out}/tables")
    parquet = open_tables(spark, odd)
    for relation in RELATIONS:
        a, b = csv_tables[relation], parquet[relation]
        assert a.schema == b.schema, relation
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, relation


def test_csv_counts_match_sql(spark, sf001):
    actual = spark_rows(ingest.csv_sources(spark, sf001))
    assert_frames_match(actual, duck(sf001, ingest.CSV_SOURCES_SQL), ["relation"])


def test_csv_reader_takes_columns_by_name(spark):
    from courtcast.sources import read_csv

    path = tempfile.mkdtemp(prefix="csvcols-", dir="/tmp") + "/seeds"
    # Made-up rows: columns reordered and one extra column.
    spark.createDataFrame(
        [("W01", "x", 2026, 7, 1), ("", "y", 2026, 8, 1)], "Seed STRING, Extra STRING, Season INT, TeamID BIGINT, LeagueID BIGINT"
    ).write.option("header", True).csv(path)
    rows = sorted(read_csv(spark, path, "seeds").collect(), key=lambda r: r.TeamID)
    assert rows[0].asDict() == {"Season": 2026, "LeagueID": 1, "Seed": "W01", "TeamID": 7}
    assert rows[1].Seed is None


def test_incremental_equals_full_rebuild(spark):
    odd = _odd_dir()
    actual = spark_rows(streams.season_stats_incremental(spark, odd))
    assert_frames_match(actual, duck(odd, SEASON_STATS_SQL), STATS_KEY)


def test_stream_in_batches_with_restart(spark):
    odd = _odd_dir()
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{work}/incoming"
    games = spark.read.parquet(f"{odd}/games.parquet")
    # Split the reports into files by delivery month, delivered out of order.
    months = sorted(r[0] for r in games.select(F.date_format("ReportedAt", "yyyyMM")).distinct().collect())
    order = months[1::2] + months[0::2]
    first, second = order[: len(order) // 2], order[len(order) // 2 :]

    def deliver(batch):
        for m in batch:
            part = games.where(F.date_format("ReportedAt", "yyyyMM") == m)
            part.coalesce(1).write.parquet(f"{work}/staging/{m}")
            staged = [f for f in os.listdir(f"{work}/staging/{m}") if f.endswith(".parquet")][0]
            os.makedirs(source, exist_ok=True)
            os.rename(f"{work}/staging/{m}/{staged}", f"{source}/games-{m}.parquet")

    deliver(first)
    result, checkpoint = f"{work}/result", f"{work}/checkpoint"
    partial = streams.season_stats_stream(spark, source, result, checkpoint, file_glob="*.parquet")
    assert partial.agg(F.sum("total_games")).first()[0] < 2 * games.count()
    deliver(second)
    full = streams.season_stats_stream(spark, source, result, checkpoint, file_glob="*.parquet")
    assert_frames_match(spark_rows(full), duck(odd, SEASON_STATS_SQL), STATS_KEY)


def test_jobs_run_on_csv_copies(spark):
    from courtcast.plans.profiles import build_profiles

    odd = _odd_dir()
    out = tempfile.mkdtemp(prefix="csvjobs-", dir="/tmp")
    csv_tables = ingest.copy_as_csv(spark, odd, f"{out}/tables")
    from_csv = spark_rows(build_profiles(csv_tables))
    from_parquet = spark_rows(build_profiles(open_tables(spark, odd)))
    assert_frames_match(from_csv, from_parquet, STATS_KEY, tol=1e-12)


def test_stream_reads_a_folder_of_part_files(spark):
    odd = _odd_dir()
    work = tempfile.mkdtemp(prefix="streamparts-", dir="/tmp")
    spark.read.parquet(f"{odd}/games.parquet").repartition(3).write.parquet(f"{work}/games.parquet")
    assert_frames_match(spark_rows(streams.season_stats_stream(spark, work)), duck(odd, SEASON_STATS_SQL), STATS_KEY)


def test_stream_result_leaves_out_a_batch_cut_short(spark):
    odd, result = _odd_dir(), tempfile.mkdtemp(prefix="streamcut-", dir="/tmp") + "/result"
    streams.season_stats_stream(spark, odd, result)
    # Made up: part of a later batch, as a failure in its middle would leave it.
    folder = spark.read.parquet(f"{result}/done/0").first().folder
    spark.read.parquet(f"{result}/{folder}").limit(10).write.parquet(f"{result}/changes/9-cut")
    from courtcast.streaming.season_stats import read_result

    assert_frames_match(spark_rows(read_result(spark, result)), duck(odd, SEASON_STATS_SQL), STATS_KEY)


def test_stream_merges_changes_into_a_base(spark):
    odd, work = _odd_dir(), tempfile.mkdtemp(prefix="streammerge-", dir="/tmp")
    spark.read.parquet(f"{odd}/games.parquet").repartition(7).write.parquet(f"{work}/in")
    result = f"{work}/result"
    stats = streams.season_stats_stream(spark, f"{work}/in", result, f"{work}/checkpoint", "*.parquet", files_per_batch=1, merge_every=3)
    assert_frames_match(spark_rows(stats), duck(odd, SEASON_STATS_SQL), STATS_KEY)
    last = [r.folder.split("/")[0] for r in spark.read.parquet(f"{result}/done/2").collect()]
    assert sorted(last) == ["base", "changes"]  # batch 6 alone, upon all before it


def test_clean_games_match_sql_and_stay_clean(spark, sf001, tmp_path):
    for folder in (sf001, _odd_dir()):
        out = str(tmp_path / os.path.basename(folder))
        clean = ingest.clean_games(spark, folder, out)
        assert_frames_match(spark_rows(clean), duck(folder, ingest.CLEAN_GAMES_SQL), None)
        aside = spark.read.parquet(f"{out}/set_aside")
        counted = clean.select("Deliveries").unionByName(aside.select("Deliveries")).agg(F.sum("Deliveries")).first()[0]
        assert counted == open_tables(spark, folder).games.count()
        assert aside.where("reason IS NULL").isEmpty()
        again = checked_games(clean.drop("Deliveries"))
        assert again.where("reason IS NOT NULL OR Deliveries != 1").isEmpty()
        assert again.drop("Deliveries", "reason").exceptAll(clean.drop("Deliveries")).isEmpty()


def test_impossible_games_are_set_aside(spark):
    # Made-up reports of one game, each wrong in its own way but for the first two, which are the same.
    box = {c: 0 for c in BOX_COLUMNS}
    right = {"Season": 2025, "DayNum": 9, "WTeamID": 1, "WScore": 5, "LTeamID": 2, "LScore": 2, "WLoc": None, "NumOT": 0, **box}
    rows = [
        right,
        {**right, **{c: None for c in box}},
        {**right, "LScore": 5},
        {**right, "LTeamID": 1},
        {**right, "WFGM": 2, "WFGM3": 1, "WFTM": 1, "LFGM": 1},
        {**right, "WFGM": 2, "WFGM3": 1, "WFTM": None, "LFGM": 1},
    ]
    schema = SCHEMAS["games"]
    games = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema)
    found = checked_games(games).select("Deliveries", "reason").collect()
    assert sorted((r.Deliveries, (r.reason or "")[:5]) for r in found) == [(1, ""), (1, "a tea"), (1, "the b"), (1, "the w"), (2, "")]
