"""Leaderboard jobs: from typed race names to ranked entrants.

The single-race web request of a leaderboard service is re-aimed here as a
table of requests: every step keeps ``request_id`` as a key, so thousands of
requests are scored by one plan and nothing is collected between steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.config import DEFAULTS, Settings
from pitlane.functions.format import round_half_even
from pitlane.operators import leaderboard as L
from pitlane.operators.entries import race_dates
from pitlane.operators.history import history_for_targets
from pitlane.operators.resolve import match_tier_counts, resolve_requests
from pitlane.plans.results import DATE_SQL, ENTRIES_SQL
from pitlane.session import staged
from pitlane.sources.tables import RaceTables


def resolve_race_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's race: exact name, substring, word, else the latest race."""
    t = RaceTables(spark, tables_dir)
    return resolve_requests(t.race_requests, t.races)


RESOLVE_RACE_REQUESTS_SQL = r"""
WITH req AS (SELECT request_id, lower(regexp_replace(query, '^\s+|\s+$', '', 'g')) AS q
             FROM race_requests),
names AS (SELECT lower(name) AS lname, max(race_id) AS race_id FROM races
          WHERE name IS NOT NULL GROUP BY 1),
exact AS (SELECT request_id, 0 AS rk, n.race_id FROM req JOIN names n ON n.lname = req.q
          WHERE length(q) > 0),
sub AS (SELECT request_id, 1 AS rk, max(n.race_id) AS race_id FROM req
        JOIN names n ON contains(n.lname, req.q) WHERE length(q) > 0 GROUP BY request_id),
toks AS (SELECT request_id, unnest(string_split_regex(q, '\s+')) AS tok,
                generate_subscripts(string_split_regex(q, '\s+'), 1) AS i
         FROM req WHERE length(q) > 0),
tok AS (SELECT request_id, 1 + i AS rk, max(n.race_id) AS race_id FROM toks
        JOIN names n ON contains(n.lname, toks.tok) GROUP BY request_id, i),
hits AS (SELECT * FROM exact UNION ALL SELECT * FROM sub UNION ALL SELECT * FROM tok),
best AS (SELECT request_id, arg_min(race_id, rk) AS race_id, min(rk) AS rk
         FROM hits GROUP BY request_id)
SELECT r.request_id, coalesce(b.race_id, (SELECT max(race_id) FROM races)) AS race_id,
       CASE WHEN b.rk = 0 THEN 'exact' WHEN b.rk = 1 THEN 'substring'
            WHEN b.rk >= 2 THEN 'token' ELSE 'latest' END AS match_tier
FROM race_requests r LEFT JOIN best b USING (request_id)"""


def match_tier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per match tier, to watch names that silently resolve."""
    return match_tier_counts(resolve_race_requests(spark, tables_dir))


MATCH_TIER_REPORT_SQL = f"""
WITH r AS ({RESOLVE_RACE_REQUESTS_SQL}),
t AS (SELECT * FROM (VALUES ('exact'), ('substring'), ('token'), ('latest')) v(match_tier))
SELECT t.match_tier, count(r.request_id)::BIGINT AS requests
FROM t LEFT JOIN r USING (match_tier) GROUP BY t.match_tier"""


def _entrants(t: RaceTables) -> DataFrame:
    resolved = resolve_requests(t.race_requests, t.races).select("request_id", "race_id")
    return L.race_entrants(resolved, t.results)


def race_entrants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drivers to rank per request, borrowing the latest field when needed."""
    return _entrants(RaceTables(spark, tables_dir)).select(
        "request_id", "race_id", "driver_id", "borrowed")


RACE_ENTRANTS_SQL = f"""
WITH res AS ({RESOLVE_RACE_REQUESTS_SQL}),
f AS (SELECT DISTINCT race_id, driver_id FROM results
      WHERE race_id IS NOT NULL AND driver_id IS NOT NULL),
t AS (SELECT request_id, race_id,
             race_id NOT IN (SELECT race_id FROM f) AS borrowed
      FROM res WHERE race_id IS NOT NULL)
SELECT t.request_id, t.race_id, f.driver_id, t.borrowed FROM t JOIN f
  ON f.race_id = CASE WHEN t.borrowed THEN (SELECT max(race_id) FROM results)
                      ELSE t.race_id END"""


def _dated_entrants(t: RaceTables, races: DataFrame) -> DataFrame:
    """The drivers of each race of ``races``, with the race's date as ``target_date``."""
    return L.race_entrants(races, t.results).join(
        race_dates(t.races).withColumnRenamed("race_date", "target_date"), "race_id", "left")


def _request_history(t: RaceTables, settings: Settings) -> DataFrame:
    """History of every request's entrants, worked out once per distinct race.

    The resolved requests and the drivers of their races are written once, as several later
    steps read them.
    """
    resolved = staged(resolve_requests(t.race_requests, t.races).select("request_id", "race_id"),
                      "resolved-requests")
    targets = staged(_dated_entrants(t, resolved.select("race_id").distinct()), "entrants")
    history = history_for_targets(t.races, t.results, targets, settings.missing_finish,
                                  settings.fallback_lap_sec, settings.missing_grid)
    return resolved.join(history, "race_id")


def driver_history_for_requests(spark: SparkSession, tables_dir: str,
                                settings: Settings = DEFAULTS) -> DataFrame:
    """Each request entrant's record in earlier-dated races, with defaults."""
    return _request_history(RaceTables(spark, tables_dir), settings).select(
        "request_id", "race_id", "driver_id", "mean_finish", "mean_lap_sec", "mean_grid",
        "appearances", "last_year")


def _history_sql(targets_sql: str, keys: str) -> str:
    """History of targets (with driver_id and td, the target date) before td."""
    qkeys = ", ".join("tg." + k.strip() for k in keys.split(","))
    return f"""
WITH tg AS ({targets_sql}),
rd AS (SELECT race_id, year, {DATE_SQL} AS d FROM races),
ed AS (SELECT e.race_id, e.driver_id, e.pos, e.milliseconds, e.grid, rd.d
       FROM ({ENTRIES_SQL}) e JOIN rd USING (race_id)
       WHERE e.driver_id IS NOT NULL AND rd.d IS NOT NULL),
h AS (SELECT {qkeys}, avg(ed.pos) AS mf, avg(ed.milliseconds) AS ms, avg(ed.grid) AS mg,
             count(ed.pos) AS ap, max(ed.race_id) AS mr
      FROM (SELECT DISTINCT {keys}, td FROM tg) tg
      JOIN ed ON ed.driver_id = tg.driver_id AND ed.d < tg.td GROUP BY {qkeys})
SELECT tg.*, coalesce(h.mf, 99.0) AS mean_finish, coalesce(h.ms / 1000.0, 95.0) AS mean_lap_sec,
       coalesce(h.mg, 99.0) AS mean_grid, coalesce(h.ap, 0)::BIGINT AS appearances,
       y.year AS last_year
FROM tg LEFT JOIN h USING ({keys}) LEFT JOIN races y ON y.race_id = h.mr"""


_REQUEST_TARGETS_SQL = f"""
SELECT ent.*, rd.d AS td FROM ({RACE_ENTRANTS_SQL}) ent
LEFT JOIN (SELECT race_id, {DATE_SQL} AS d FROM races) rd USING (race_id)"""
_REQUEST_HISTORY_SQL = _history_sql(_REQUEST_TARGETS_SQL, "request_id, driver_id")

DRIVER_HISTORY_FOR_REQUESTS_SQL = f"""
SELECT request_id, race_id, driver_id, mean_finish, mean_lap_sec, mean_grid, appearances,
       last_year FROM ({_REQUEST_HISTORY_SQL})"""


def _active(t: RaceTables, settings: Settings) -> DataFrame:
    hist = _request_history(t, settings)
    req = t.race_requests.select("request_id", "top_n", "active_year_min")
    return L.keep_active(hist.join(req, "request_id"), "request_id", "active_year_min",
                         settings.active_year_min)


def active_entrants(spark: SparkSession, tables_dir: str,
                    settings: Settings = DEFAULTS) -> DataFrame:
    """Entrants active since the request's threshold year, else all of them."""
    return _active(RaceTables(spark, tables_dir), settings).select(
        "request_id", "driver_id", "last_year")


_ACTIVE_SQL = f"""
WITH h AS (SELECT h.*, r.top_n, coalesce(r.active_year_min, 2018) AS a
           FROM ({_REQUEST_HISTORY_SQL}) h JOIN race_requests r USING (request_id)),
f AS (SELECT *, (a <= 0 OR last_year IS NULL OR last_year >= a) AS act FROM h),
g AS (SELECT *, bool_or(act) OVER (PARTITION BY request_id) AS any_act FROM f)
SELECT * EXCLUDE (any_act) FROM g WHERE act OR NOT any_act"""

ACTIVE_ENTRANTS_SQL = f"SELECT request_id, driver_id, last_year FROM ({_ACTIVE_SQL})"


def uniform_probability(spark: SparkSession, tables_dir: str,
                        settings: Settings = DEFAULTS) -> DataFrame:
    """The same win chance for every kept entrant of a request."""
    return L.uniform_probability(_active(RaceTables(spark, tables_dir), settings)).select(
        "request_id", "driver_id", "prob")


_UNIFORM_SQL = f"""
SELECT *, 1.0 / count(*) OVER (PARTITION BY request_id) AS prob FROM ({_ACTIVE_SQL})"""
UNIFORM_PROBABILITY_SQL = f"SELECT request_id, driver_id, prob FROM ({_UNIFORM_SQL})"


def _uniform_board(t: RaceTables, settings: Settings) -> DataFrame:
    kept = L.uniform_probability(_active(t, settings))
    laps = L.lap_estimates(t.results, t.lap_times, settings.fallback_lap_sec,
                           settings.fallback_laps)
    ranked = L.rank_and_cut(kept.join(laps, "driver_id", "left"), "request_id", "top_n",
                            settings.top_n, by_prob=False)
    named = L.attach_names(ranked, t.results, t.drivers, t.constructors)
    return named.select("request_id", "rank", "race_id", "driver_id", "driver", "team",
                        "prob", "pred_lap", "pred_laps",
                        F.lit("None").alias("model"))


def score_leaderboards_uniform(spark: SparkSession, tables_dir: str,
                               settings: Settings = DEFAULTS) -> DataFrame:
    """Ranked leaderboards per request without a trained model."""
    return _uniform_board(RaceTables(spark, tables_dir), settings)


_NAMES_SQL = """
dn AS (SELECT driver_id, coalesce(
  nullif(regexp_replace(coalesce(forename, '') || ' ' || coalesce(surname, ''),
                        '^\\s+|\\s+$', '', 'g'), ''),
  nullif(driver_ref, ''), 'Driver ' || driver_id) AS driver FROM drivers),
tn AS (SELECT constructor_id, coalesce(nullif(name, ''), nullif(constructor_ref, ''),
                                       'Team ' || constructor_id) AS team FROM constructors),
lc AS (SELECT driver_id,
         arg_max(constructor_id, (coalesce(race_id, -9223372036854775808), result_id)) AS cid
       FROM (SELECT DISTINCT * FROM results)
       WHERE driver_id IS NOT NULL AND constructor_id IS NOT NULL GROUP BY driver_id),
lm AS (SELECT driver_id, avg(milliseconds) / 1000.0 AS s
       FROM (SELECT DISTINCT * FROM lap_times) WHERE milliseconds IS NOT NULL
       GROUP BY driver_id)"""

_UNIFORM_BOARD_SQL = f"""
WITH u AS ({_UNIFORM_SQL}),
{_NAMES_SQL},
rk AS (SELECT u.*, row_number() OVER (PARTITION BY request_id ORDER BY driver_id) AS rank
       FROM u)
SELECT request_id, rank::BIGINT AS rank, race_id, rk.driver_id,
       coalesce(dn.driver, 'Driver ' || rk.driver_id) AS driver,
       CASE WHEN lc.cid IS NULL THEN 'Unknown' ELSE coalesce(tn.team, 'Team ' || lc.cid) END
         AS team,
       prob, coalesce(lm.s, 95.0) AS pred_lap, 50::BIGINT AS pred_laps, 'None' AS model
FROM rk LEFT JOIN dn USING (driver_id) LEFT JOIN lc USING (driver_id)
LEFT JOIN tn ON tn.constructor_id = lc.cid LEFT JOIN lm USING (driver_id)
WHERE rank <= coalesce(top_n, 20)"""

SCORE_LEADERBOARDS_UNIFORM_SQL = _UNIFORM_BOARD_SQL


def formatted_leaderboard(spark: SparkSession, tables_dir: str,
                          settings: Settings = DEFAULTS) -> DataFrame:
    """Display figures of the uniform leaderboards."""
    board = score_leaderboards_uniform(spark, tables_dir, settings)
    return format_board(board)


def format_board(board: DataFrame) -> DataFrame:
    """Lap time to 3 places, win chance in percent to 1 and 0 places, model upper-cased."""
    return board.select(
        "request_id", "rank",
        round_half_even("pred_lap", 3).alias("pred_lap_3"),
        round_half_even(F.col("prob") * 100.0, 1).alias("pct_1"),
        round_half_even(F.col("prob") * 100.0, 0).alias("pct_0"),
        F.upper("model").alias("model_upper"))


FORMATTED_LEADERBOARD_SQL = f"""
SELECT request_id, rank, round_even(pred_lap, 3) AS pred_lap_3,
       round_even(prob * 100.0, 1) AS pct_1, round_even(prob * 100.0, 0) AS pct_0,
       upper(model) AS model_upper
FROM ({_UNIFORM_BOARD_SQL})"""


def driver_history_all_races(spark: SparkSession, tables_dir: str,
                             settings: Settings = DEFAULTS) -> DataFrame:
    """Every driver's prior record before every dated race they entered."""
    t = RaceTables(spark, tables_dir)
    dates = race_dates(t.races).filter(F.col("race_date").isNotNull())
    targets = (L.race_fields(t.results).join(dates, "race_id")
               .withColumnRenamed("race_date", "target_date"))
    return history_for_targets(t.races, t.results, targets, settings.missing_finish,
                               settings.fallback_lap_sec, settings.missing_grid).select(
        "race_id", "driver_id", "mean_finish", "mean_lap_sec", "mean_grid", "appearances",
        "last_year")


DRIVER_HISTORY_ALL_RACES_SQL = "SELECT race_id, driver_id, mean_finish, mean_lap_sec, " \
    "mean_grid, appearances, last_year FROM (" + _history_sql(f"""
SELECT f.race_id, f.driver_id, rd.d AS td
FROM (SELECT DISTINCT race_id, driver_id FROM results
      WHERE race_id IS NOT NULL AND driver_id IS NOT NULL) f
JOIN (SELECT race_id, {DATE_SQL} AS d FROM races) rd USING (race_id)
WHERE rd.d IS NOT NULL""", "race_id, driver_id") + ")"


def leaderboards_all_races(spark: SparkSession, tables_dir: str,
                           settings: Settings = DEFAULTS) -> DataFrame:
    """The no-model leaderboard of every race at once, from prior results only."""
    t = RaceTables(spark, tables_dir)
    targets = t.races.select("race_id", F.col("race_id").alias("target_race_id"))
    hist = history_for_targets(t.races, t.results, staged(_dated_entrants(t, targets), "entrants"))
    kept = L.keep_active(hist.withColumn("active_year_min",
                                         F.lit(settings.active_year_min)), "race_id")
    prob = L.uniform_probability(kept, "race_id")
    laps = L.lap_estimates(t.results, t.lap_times, settings.fallback_lap_sec,
                           settings.fallback_laps)
    ranked = L.rank_and_cut(prob.join(laps, "driver_id", "left")
                            .withColumn("top_n", F.lit(settings.top_n)), "race_id")
    return ranked.select("race_id", "rank", "driver_id", "prob", "pred_lap", "pred_laps")


LEADERBOARDS_ALL_RACES_SQL = f"""
WITH f AS (SELECT DISTINCT race_id, driver_id FROM results
           WHERE race_id IS NOT NULL AND driver_id IS NOT NULL),
t AS (SELECT race_id, race_id NOT IN (SELECT race_id FROM f) AS borrowed FROM races),
ent AS (SELECT t.race_id, f.driver_id FROM t JOIN f
        ON f.race_id = CASE WHEN t.borrowed THEN (SELECT max(race_id) FROM results)
                            ELSE t.race_id END),
h AS ({_history_sql(f'''SELECT ent.*, rd.d AS td FROM ent
        LEFT JOIN (SELECT race_id, {DATE_SQL} AS d FROM races) rd USING (race_id)''',
                    "race_id, driver_id")}),
a AS (SELECT *, (last_year IS NULL OR last_year >= 2018) AS act FROM h),
g AS (SELECT *, bool_or(act) OVER (PARTITION BY race_id) AS any_act FROM a),
k AS (SELECT * FROM g WHERE act OR NOT any_act),
lm AS (SELECT driver_id, avg(milliseconds) / 1000.0 AS s
       FROM (SELECT DISTINCT * FROM lap_times) WHERE milliseconds IS NOT NULL
       GROUP BY driver_id),
r AS (SELECT race_id, driver_id,
             row_number() OVER (PARTITION BY race_id ORDER BY driver_id) AS rank,
             1.0 / count(*) OVER (PARTITION BY race_id) AS prob FROM k)
SELECT race_id, rank::BIGINT AS rank, driver_id, prob, coalesce(lm.s, 95.0) AS pred_lap,
       50::BIGINT AS pred_laps
FROM r LEFT JOIN lm USING (driver_id) WHERE rank <= 20"""


def model_choice_resolution(spark: SparkSession, tables_dir: str,
                            present=L.MODEL_KEYS) -> DataFrame:
    """Which saved model answers each request, given the models present."""
    return L.resolve_model_choice(RaceTables(spark, tables_dir).race_requests, present)


MODEL_CHOICE_RESOLUTION_SQL = """
SELECT request_id,
       CASE WHEN coalesce(model_choice, 'best') IN ('best', 'xgb', 'rf', 'knn')
            THEN coalesce(model_choice, 'best') ELSE 'best' END AS model_key,
       CASE CASE WHEN coalesce(model_choice, 'best') IN ('best', 'xgb', 'rf', 'knn')
                 THEN coalesce(model_choice, 'best') ELSE 'best' END
            WHEN 'best' THEN 'Best' WHEN 'xgb' THEN 'GradientBoosting'
            WHEN 'rf' THEN 'RandomForest' ELSE 'KNN' END AS model
FROM race_requests"""
