"""Backtests: what was known before each race, held against how it ended.

``driver_form_rolling`` is a feature of recent results only, and
``leaderboard_backtest`` measures how well the boards would have ranked the
later winner.  Neither looks at results of the race's own day or later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pitlane.config import DEFAULTS, Settings
from pitlane.operators import leaderboard as L
from pitlane.operators.entries import race_dates, race_winners
from pitlane.operators.history import history_for_targets, recent_form, team_record
from pitlane.plans.results import DATE_SQL, ENTRIES_SQL, RACE_WINNERS_SQL
from pitlane.plans.scoring import _history_sql
from pitlane.sources.tables import RaceTables


def driver_form_rolling(spark: SparkSession, tables_dir: str,
                        settings: Settings = DEFAULTS) -> DataFrame:
    """Each driver's mean finish over their last five races of earlier days."""
    t = RaceTables(spark, tables_dir)
    return recent_form(t.races, t.results, settings.form_races, settings.missing_finish)


DRIVER_FORM_ROLLING_SQL = f"""
WITH rd AS (SELECT race_id, {DATE_SQL} AS d FROM races),
e AS (SELECT e.race_id, e.driver_id, e.pos, rd.d FROM ({ENTRIES_SQL}) e JOIN rd USING (race_id)
      WHERE e.driver_id IS NOT NULL AND rd.d IS NOT NULL),
r AS (SELECT DISTINCT race_id, driver_id, d FROM e),
p AS (SELECT r.race_id, r.driver_id, q.race_id AS prior
      FROM r JOIN r q ON q.driver_id = r.driver_id AND q.d < r.d
      QUALIFY row_number() OVER (PARTITION BY r.race_id, r.driver_id
                                 ORDER BY q.d DESC, q.race_id DESC) <= 5)
SELECT r.race_id, r.driver_id, coalesce(avg(e.pos), 99.0) AS form_finish,
       count(DISTINCT p.prior)::BIGINT AS form_races, count(e.pos)::BIGINT AS form_finishes
FROM r LEFT JOIN p USING (race_id, driver_id)
LEFT JOIN e ON e.driver_id = r.driver_id AND e.race_id = p.prior
GROUP BY r.race_id, r.driver_id"""


def leaderboard_backtest(spark: SparkSession, tables_dir: str,
                         settings: Settings = DEFAULTS) -> DataFrame:
    """Where the no-model board, and past finishes alone, ranked each race's winner."""
    t = RaceTables(spark, tables_dir)
    winners = race_winners(t.results).select("race_id", "winner_driver_id")
    targets = (L.race_fields(t.results).join(winners, "race_id")
               .join(race_dates(t.races).withColumnRenamed("race_date", "target_date"), "race_id"))
    known = history_for_targets(t.races, t.results, targets, settings.missing_finish).withColumn(
        "active_year_min", F.lit(settings.active_year_min))
    field = Window.partitionBy("race_id")  # one race's drivers
    won = F.col("driver_id") == F.col("winner_driver_id")
    upto = F.col("driver_id") <= F.col("winner_driver_id")
    ranked = (L.mark_active(known, "race_id")
              .withColumn("finish", F.round("mean_finish", 9))
              .withColumn("winner_finish", F.max(F.when(won, F.col("finish"))).over(field)))
    board = ranked.groupBy("race_id", "winner_driver_id").agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count_if("kept").alias("kept"),
        F.bool_or(won & F.col("kept")).alias("_on"),
        F.count_if(F.col("kept") & upto).alias("_rank"),
        F.count_if((F.col("finish") < F.col("winner_finish"))
                   | ((F.col("finish") == F.col("winner_finish")) & upto)).alias("history_rank"))
    return board.select(
        "race_id", "winner_driver_id", "entrants", "kept",
        F.when(F.col("_on"), F.col("_rank")).alias("board_rank"),
        (F.col("_on") & (F.col("_rank") <= settings.top_n)).alias("on_board"), "history_rank")


LEADERBOARD_BACKTEST_SQL = f"""
WITH h AS ({_history_sql(f'''SELECT f.race_id, f.driver_id, rd.d AS td
        FROM (SELECT DISTINCT race_id, driver_id FROM results
              WHERE race_id IS NOT NULL AND driver_id IS NOT NULL) f
        JOIN (SELECT race_id, {DATE_SQL} AS d FROM races) rd USING (race_id)''',
                         "race_id, driver_id")}),
a AS (SELECT *, (last_year IS NULL OR last_year >= 2018) AS act FROM h),
g AS (SELECT *, act OR NOT bool_or(act) OVER (PARTITION BY race_id) AS in_board FROM a),
r AS (SELECT *, count(*) OVER (PARTITION BY race_id) AS entrants,
             count_if(in_board) OVER (PARTITION BY race_id) AS kept,
             row_number() OVER (PARTITION BY race_id, in_board ORDER BY driver_id) AS board_rank,
             row_number() OVER (PARTITION BY race_id ORDER BY round(mean_finish, 9), driver_id)
               AS history_rank FROM g)
SELECT r.race_id, w.winner_driver_id, r.entrants::BIGINT AS entrants, r.kept::BIGINT AS kept,
       CASE WHEN in_board THEN board_rank END::BIGINT AS board_rank,
       in_board AND board_rank <= 20 AS on_board, r.history_rank::BIGINT AS history_rank
FROM r JOIN ({RACE_WINNERS_SQL}) w ON w.race_id = r.race_id AND w.winner_driver_id = r.driver_id"""


def team_history_all_races(spark: SparkSession, tables_dir: str,
                           settings: Settings = DEFAULTS) -> DataFrame:
    """Each team's record before every race it entered."""
    t = RaceTables(spark, tables_dir)
    return team_record(t.races, t.results, settings.missing_finish)


TEAM_HISTORY_ALL_RACES_SQL = f"""
WITH rd AS (SELECT race_id, {DATE_SQL} AS d FROM races),
e AS (SELECT e.race_id, e.constructor_id, e.result_id, e.pos, rd.d
      FROM ({ENTRIES_SQL}) e JOIN rd USING (race_id)
      WHERE e.constructor_id IS NOT NULL AND rd.d IS NOT NULL)
SELECT t.race_id, t.constructor_id, coalesce(avg(e.pos), 99.0) AS mean_finish,
       count(e.result_id)::BIGINT AS entries,
       count(DISTINCT CASE WHEN e.pos = 1 THEN e.race_id END)::BIGINT AS wins
FROM (SELECT DISTINCT race_id, constructor_id, d FROM e) t
LEFT JOIN e ON e.constructor_id = t.constructor_id AND e.d < t.d
GROUP BY t.race_id, t.constructor_id"""
