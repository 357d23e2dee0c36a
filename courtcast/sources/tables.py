"""The six input relations: declared schemas and by-name readers.

Files may hold more columns than the jobs use, in any order, so every reader
selects the declared columns by name and casts them to the declared types.
Over Parquet the casts are no-ops that Catalyst removes, and column pruning
still reaches the scan.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT = T.IntegerType()
LONG = T.LongType()
STR = T.StringType()
TS = T.TimestampType()

# Box-score columns, each present once per side with a W or L prefix.
BOX_SCORE = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]


def _results_schema() -> T.StructType:
    fields = [
        ("Season", INT),
        ("DayNum", INT),
        ("WTeamID", LONG),
        ("WScore", INT),
        ("LTeamID", LONG),
        ("LScore", INT),
        ("WLoc", STR),
        ("NumOT", INT),
    ]
    fields += [(side + stat, INT) for side in ("W", "L") for stat in BOX_SCORE]
    fields += [("ReportedAt", TS)]
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "games": _results_schema(),
    "tourney_games": _results_schema(),
    "rankings": T.StructType(
        [
            T.StructField("Season", INT),
            T.StructField("RankingDayNum", INT),
            T.StructField("SystemName", STR),
            T.StructField("TeamID", LONG),
            T.StructField("OrdinalRank", INT),
        ]
    ),
    "conferences": T.StructType(
        [T.StructField("Season", INT), T.StructField("TeamID", LONG), T.StructField("ConfAbbrev", STR)]
    ),
    "seeds": T.StructType(
        [
            T.StructField("Season", INT),
            T.StructField("LeagueID", LONG),
            T.StructField("Seed", STR),
            T.StructField("TeamID", LONG),
        ]
    ),
    "teams": T.StructType(
        [
            T.StructField("TeamID", LONG),
            T.StructField("TeamName", STR),
            T.StructField("LeagueID", LONG),
            T.StructField("FirstSeason", INT),
            T.StructField("LastSeason", INT),
        ]
    ),
}

RELATIONS = list(SCHEMAS)

# The files that such results are usually published as, with the columns that training and forecasts use.
PUBLISHED_FILES: dict[str, tuple[str, str]] = {
    "games": (
        "MRegularSeasonDetailedResults.csv",
        "Season DayNum WTeamID WScore LTeamID LScore WFGM WFGA WTO LFGM LFGA LTO",
    ),
    "tourney_games": ("MNCAATourneyDetailedResults.csv", "Season WTeamID LTeamID"),
    "rankings": ("MMasseyOrdinals.csv", "Season RankingDayNum SystemName TeamID OrdinalRank"),
    "conferences": ("MTeamConferences.csv", "Season TeamID ConfAbbrev"),
    "seeds": ("MNCAATourneySeeds.csv", "Season LeagueID Seed TeamID"),
    "teams": ("MTeams.csv", "TeamID TeamName"),
}

# Timestamp text with microseconds and offset, so CSV copies keep full precision.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def select_declared(df: DataFrame, relation: str, columns: list[str] | None = None) -> DataFrame:
    """Keep the relation's declared columns, or some of them, by name, cast to the declared types."""
    fields = [f for f in SCHEMAS[relation].fields if columns is None or f.name in columns]
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in fields])


def read_parquet(spark: SparkSession, path: str, relation: str) -> DataFrame:
    return select_declared(spark.read.parquet(path), relation)


# Text that would end a line, or read as null, is written with a backslash. Every row thus stays on
# one line, and Spark can split files of any size.
_ESCAPES = {"\\": "\\\\", "\n": "\\n", "\r": "\\r"}
_EMPTY = "\\e"


def _escaped(text: Column) -> Column:
    for plain, written in _ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(written))
    return F.when(text == "", _EMPTY).otherwise(text)


def _unescaped(text: Column) -> Column:
    mark = F.lit("\0")  # stands for a backslash while the others are read
    plain = F.replace(text, F.lit("\\\\"), mark)
    plain = F.replace(F.replace(plain, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    plain = F.replace(plain, mark, F.lit("\\"))
    return F.when(text == _EMPTY, "").when(F.contains(text, F.lit("\\")), plain).otherwise(text)


def read_csv(spark: SparkSession, path: str, relation: str, columns: list[str] | None = None) -> DataFrame:
    """Read header CSV files by column name.

    Every field is read as text and cast by name, so column order is free,
    extra columns are ignored and malformed numbers fail the job (ANSI casts).
    Empty fields read as null; surrounding spaces are kept. In text, ``\\n``, ``\\r`` and ``\\\\`` stand for
    line breaks and a backslash, and a field of ``\\e`` for empty text, as :func:`write_csv` writes them.
    """
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    declared = select_declared(raw, relation, columns)
    texts = {f.name for f in declared.schema if f.dataType == STR}
    return declared.select([_unescaped(F.col(c)).alias(c) if c in texts else F.col(c) for c in declared.columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV files that :func:`read_csv` reads back unchanged."""
    texts = {f.name for f in df.schema if f.dataType == STR}
    (
        df.select([_escaped(F.col(c)).alias(c) if c in texts else F.col(c) for c in df.columns])
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .csv(path)
    )


@dataclass
class Tables:
    """Lazily opened relations under one folder.

    ``fmt`` says how they are stored: ``parquet`` (``<relation>.parquet``), ``csv`` (``<relation>``), or
    ``published``: CSV under the names and with the columns of PUBLISHED_FILES.
    """

    spark: SparkSession
    data_dir: str
    fmt: str = "parquet"
    seasons: tuple[int, ...] | None = None
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def for_seasons(self, *seasons: int) -> Tables:
        """The same relations restricted to ``seasons`` at the scan (teams stay whole)."""
        return Tables(self.spark, self.data_dir, self.fmt, tuple(seasons))

    def path(self, relation: str) -> str:
        names = {"parquet": f"{relation}.parquet", "csv": relation, "published": PUBLISHED_FILES[relation][0]}
        return f"{self.data_dir.rstrip('/')}/{names[self.fmt]}"

    def __getitem__(self, relation: str) -> DataFrame:
        if relation not in self._cache:
            if self.fmt == "parquet":
                df = read_parquet(self.spark, self.path(relation), relation)
            else:
                columns = PUBLISHED_FILES[relation][1].split() if self.fmt == "published" else None
                df = read_csv(self.spark, self.path(relation), relation, columns)
            if self.seasons is not None and "Season" in df.columns:
                df = df.where(F.col("Season").isin(*self.seasons))
            self._cache[relation] = df
        return self._cache[relation]

    @property
    def games(self) -> DataFrame:
        return self["games"]

    @property
    def tourney_games(self) -> DataFrame:
        return self["tourney_games"]

    @property
    def rankings(self) -> DataFrame:
        return self["rankings"]

    @property
    def conferences(self) -> DataFrame:
        return self["conferences"]

    @property
    def seeds(self) -> DataFrame:
        return self["seeds"]

    @property
    def teams(self) -> DataFrame:
        return self["teams"]


def open_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> Tables:
    return Tables(spark, data_dir, fmt)
