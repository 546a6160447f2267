"""Football results: typed load with quarantine, page plans, paged copy and mapped sums."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import parse_day_first
from sluice.operators import paging
from sluice.operators import relational as rel
from sluice.session import fresh_folder
from sluice.sources.tables import COLUMNS, SCHEMAS, column_names, ddl, read_table

MATCH_COLUMNS = column_names("match_scores")
TYPED_SCHEMA = ddl([("match_date", "TIMESTAMP_NTZ") if name == "Date" else (name, kind)
                    for name, kind in COLUMNS["match_scores"]])


def matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "match_scores")


def match_reject_reason(df: DataFrame):
    """``bad_date`` for a date that is not ``dd/MM/yyyy`` or no calendar date, else
    ``result_mismatch`` when the result letter contradicts the goals."""
    expected = (F.when(F.col("FTHG") > F.col("FTAG"), "H")
                .when(F.col("FTHG") == F.col("FTAG"), "D")
                .when(F.col("FTHG") < F.col("FTAG"), "A"))
    return (F.when(parse_day_first("Date").isNull(), "bad_date")
            .when(~F.coalesce(F.col("FTR") == expected, F.lit(False)), "result_mismatch"))


def match_scores_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Typed match table with day-first dates; rejected rows go to ``quarantine``."""
    target = target or fresh_folder(spark, "match_scores_typed")
    raw = matches(spark, tables_dir)
    reason = match_reject_reason(raw)
    raw.where(reason.isNotNull()).withColumn("reason", reason).write.mode("overwrite").parquet(f"{target}/quarantine")
    typed = raw.where(reason.isNull()).select(
        *[parse_day_first("Date").alias("match_date") if c == "Date" else F.col(f"`{c}`") for c in MATCH_COLUMNS])
    typed.write.mode("overwrite").parquet(f"{target}/matches")
    return spark.read.schema(TYPED_SCHEMA).parquet(f"{target}/matches")


def match_page_plan(spark: SparkSession, tables_dir: str, size: int = 80) -> DataFrame:
    """Page ranges of ``size`` rows from the table's row count."""
    counts = rel.row_count(matches(spark, tables_dir), "row_count")
    return paging.plan_pages(counts, size).select("page", "batch_start", "batch_end", "row_count")


def match_scores_paged_copy(spark: SparkSession, tables_dir: str, size: int = 80,
                            target: str | None = None) -> DataFrame:
    """Count, cut into pages of ``size`` in ``match_id`` order, copy every page in
    parallel and read back the union with each row's page fields.

    Every page is copied whole by one task.  A folder per 80-row page would turn
    a large table into millions of tiny files, so the page stays a column.
    """
    target = target or fresh_folder(spark, "match_scores_copy")
    df = matches(spark, tables_dir)
    n = df.count()
    positioned = paging.assign_positions(df, "match_id")
    pages = positioned.withColumn("page", F.expr(f"position div {int(size)}")).drop("position")
    pages.repartition("page").write.mode("overwrite").parquet(target)
    copied = spark.read.schema(f"{SCHEMAS['match_scores']}, page BIGINT").parquet(target)
    return copied.select(
        "page", (F.col("page") * F.lit(size)).alias("batch_start"),
        (F.col("page") * F.lit(size) + F.lit(size)).alias("batch_end"),
        F.lit(n).cast("bigint").alias("row_count"),
        *[F.col(f"`{c}`") for c in MATCH_COLUMNS if c != "Date"], "Date")


def mapped_sum_plus_constant(spark: SparkSession, tables_dir: str, field: str = "FTHG", c: int = 42) -> DataFrame:
    """Sum over all rows of ``field + c``; rows with NULL field are skipped; 0 for none."""
    return rel.map_sum(matches(spark, tables_dir), F.col(f"`{field}`") + F.lit(c), "total")


def goal_line(batch: pd.DataFrame, bonus: int, scale: int) -> pd.DataFrame:
    """User function with fixed arguments: a weighted goal figure per match."""
    total = (batch["FTHG"].astype("Int64") + batch["FTAG"].astype("Int64")) * scale + bonus
    return pd.DataFrame({"match_id": batch["match_id"], "value": total})


def map_rows_fixed_args(spark: SparkSession, tables_dir: str, bonus: int = 42, scale: int = 1) -> DataFrame:
    """Apply a user function with fixed extra arguments to every match."""
    from sluice.operators.mapping import map_rows

    return map_rows(matches(spark, tables_dir).select("match_id", "FTHG", "FTAG"), goal_line,
                    "match_id BIGINT, value BIGINT", bonus=bonus, scale=scale)


def match_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final table of every division and season: games, goals, points and place of each team.

    Counts the results that the typed load accepts, each match once.  A season
    is named for the year it begins in; it runs from July to June.  Teams level
    on points, goal difference and goals share a place.
    """
    raw = matches(spark, tables_dir)
    day = parse_day_first("Date")
    played = (raw.where(match_reject_reason(raw).isNull())
              .select("match_id", "Div", (F.year(day) - (F.month(day) < 7).cast("int")).alias("season"),
                      "HomeTeam", "AwayTeam", "FTHG", "FTAG")
              .dropDuplicates(["match_id"]))
    sides = played.selectExpr("Div", "season", "inline(array(struct(HomeTeam as team, FTHG as scored, FTAG as conceded), "
                                               "struct(AwayTeam as team, FTAG as scored, FTHG as conceded)))")
    won, drawn = F.count_if(F.col("scored") > F.col("conceded")), F.count_if(F.col("scored") == F.col("conceded"))
    totals = sides.groupBy("Div", "season", "team").agg(
        F.count("*").alias("played"), won.alias("won"), drawn.alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"), (won * 3 + drawn).alias("points"))
    best_first = [F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(), F.desc("goals_for")]
    return totals.withColumn("place", F.rank().over(Window.partitionBy("Div", "season").orderBy(*best_first)))


# --- expected results as DuckDB SQL (tables registered as views under their names) ---

MATCHES_TYPED_SQL = """
SELECT * EXCLUDE ("Date"), CAST(strptime("Date", '%d/%m/%Y') AS TIMESTAMP) AS match_date
FROM match_scores
WHERE regexp_full_match("Date", '[0-9]{2}/[0-9]{2}/[0-9]{4}')
  AND try_strptime("Date", '%d/%m/%Y') IS NOT NULL
  AND FTR = CASE WHEN FTHG > FTAG THEN 'H' WHEN FTHG = FTAG THEN 'D' ELSE 'A' END
"""

STANDINGS_SQL = f"""
WITH played AS (
  SELECT DISTINCT match_id, Div, year(match_date) - CASE WHEN month(match_date) < 7 THEN 1 ELSE 0 END AS season,
         HomeTeam, AwayTeam, FTHG, FTAG
  FROM ({MATCHES_TYPED_SQL})),
sides AS (
  SELECT Div, season, HomeTeam AS team, FTHG AS own, FTAG AS other FROM played
  UNION ALL SELECT Div, season, AwayTeam, FTAG, FTHG FROM played),
totals AS (
  SELECT Div, season::INT AS season, team, count(*) AS played, count(*) FILTER (WHERE own > other) AS won,
         count(*) FILTER (WHERE own = other) AS drawn, count(*) FILTER (WHERE own < other) AS lost,
         sum(own)::BIGINT AS goals_for, sum(other)::BIGINT AS goals_against
  FROM sides GROUP BY ALL)
SELECT *, 3 * won + drawn AS points,
       rank() OVER (PARTITION BY Div, season
                    ORDER BY 3 * won + drawn DESC, goals_for - goals_against DESC, goals_for DESC)::INT AS place
FROM totals
"""

MATCH_PAGE_PLAN_SQL = """
SELECT i AS page, i * 80 AS batch_start, i * 80 + 80 AS batch_end, n AS row_count
FROM (SELECT count(*) AS n FROM match_scores), range(0, (n + 79) // 80) t(i)
"""

MATCH_PAGED_COPY_SQL = """
SELECT (row_number() OVER (ORDER BY match_id) - 1) // 80 AS page,
       (row_number() OVER (ORDER BY match_id) - 1) // 80 * 80 AS batch_start,
       (row_number() OVER (ORDER BY match_id) - 1) // 80 * 80 + 80 AS batch_end,
       count(*) OVER () AS row_count, *
FROM match_scores
"""

MAPPED_SUM_SQL = "SELECT coalesce(sum(FTHG + 42), 0)::BIGINT AS total FROM match_scores"

GOAL_LINE_SQL = "SELECT match_id, (FTHG + FTAG) * 1 + 42 AS value FROM match_scores"
