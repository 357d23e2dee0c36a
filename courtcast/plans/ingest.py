"""Source jobs: the six relations as header CSV files, read back by name, and sound games from delivered reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators.cleaning import BOX_COLUMNS, checked_games
from courtcast.session import fresh_path, materialize
from courtcast.sources import RELATIONS, Tables, open_tables, write_csv


def copy_as_csv(spark: SparkSession, data_dir: str, out_dir: str) -> Tables:
    """Write every relation under ``out_dir/<relation>`` as header CSV and
    return the CSV-backed tables, read by column name with declared types."""
    parquet = open_tables(spark, data_dir)
    for relation in RELATIONS:
        write_csv(parquet[relation], f"{out_dir.rstrip('/')}/{relation}")
    return open_tables(spark, out_dir, fmt="csv")


def csv_sources(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: round-trip the six relations through CSV and count the rows read back."""
    tables = copy_as_csv(spark, data_dir, out_dir or fresh_path(spark, "csv_sources"))
    counts = [tables[r].agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(r).alias("relation"), "n_rows") for r in RELATIONS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def clean_games(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: one sound row per game from the delivered reports, and impossible games set aside.

    Writes ``games`` and ``set_aside``, the latter with the reason, under ``out_dir``; returns the former.
    """
    path = (out_dir or fresh_path(spark, "clean_games")).rstrip("/")
    checked = materialize(checked_games(open_tables(spark, data_dir).games))
    checked.where("reason IS NOT NULL").write.parquet(f"{path}/set_aside")
    checked.where("reason IS NULL").drop("reason").write.parquet(f"{path}/games")
    return spark.read.parquet(f"{path}/games")


CSV_SOURCES_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS relation, COUNT(*)::BIGINT AS n_rows FROM {r}" for r in RELATIONS
)

_REPORT_COLUMNS = ["Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc", "NumOT"]

CLEAN_GAMES_SQL = f"""
WITH reports AS (
  SELECT {", ".join(_REPORT_COLUMNS)}, ReportedAt,
         {", ".join(f"CASE WHEN greatest({', '.join(BOX_COLUMNS)}) > 0 THEN {c} END AS {c}" for c in BOX_COLUMNS)}
  FROM games
)
SELECT {", ".join(_REPORT_COLUMNS + BOX_COLUMNS)}, MIN(ReportedAt) AT TIME ZONE 'UTC' AS ReportedAt, COUNT(*)::BIGINT AS Deliveries
FROM reports
WHERE WScore > LScore AND WTeamID <> LTeamID
  AND COALESCE(2 * WFGM + WFGM3 + WFTM = WScore, TRUE) AND COALESCE(2 * LFGM + LFGM3 + LFTM = LScore, TRUE)
GROUP BY {", ".join(_REPORT_COLUMNS + BOX_COLUMNS)}
"""
