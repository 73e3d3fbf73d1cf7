"""Careers behind the classes: how long players last, what young classes will still produce, which
teams got a class's value, and which player a snap record belongs to.

All functions start from the current season rows. Tables with one row per class or per career length
are small (franchises times draft years), so windows and single-row lookups only run over those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.functions.grades import canonical_drafted_by, rename_franchise
from draftlens.operators.joins import left_join_null_safe
from draftlens.plans.classes import CLASS_KEY
from draftlens.plans.grades import LOADED_GRADES_SQL, league_teams
from draftlens.plans.seasons import CAREER_VALUE_ROWS_SQL, CURRENT_SEASONS_SQL, study_draftees, team_names
from draftlens.plans.snaps import SNAP_TEAM_TOTALS_SQL, UNITS, count_col

PROJECTED_SEASONS = 8
SNAP_RECORD = ["season", "player", "team", "position"]


def _covered_years(current: DataFrame) -> tuple[int | None, int | None]:
    """The first and the last season of the table."""
    return tuple(current.agg(F.min("year"), F.max("year")).first())


def career_survival(current: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of career length by draft round.

    A player's career runs from the draft year to the last season played, gaps included. Careers seen
    in the table's last season still go on, so they count as at risk up to there but never as ended.
    Players drafted before the table begins are left out, as short careers among them are not seen.
    Undrafted players form the group without a round.
    """
    first, last = _covered_years(current)
    players = current.where(F.col("yr") >= F.lit(first)).groupBy("fo_master_id", "yr").agg(
        F.min("draft_round").alias("draft_round"), F.max("year").alias("last_year")
    )
    lengths = (
        players.withColumn("seasons", F.col("last_year") - F.col("yr") + F.lit(1))
        .where(F.col("seasons") >= 1)
        .groupBy("draft_round", "seasons")
        .agg(F.count(F.lit(1)).alias("players"), F.count_if(F.col("last_year") < F.lit(last)).alias("ended"))
    )
    rounds = Window.partitionBy("draft_round")
    at_risk = F.sum("players").over(rounds.orderBy(F.col("seasons").desc()))
    stayed = F.lit(1.0) - F.col("ended") / F.col("at_risk")
    return lengths.withColumn("at_risk", at_risk).select(
        "draft_round", "seasons", "at_risk", "ended", F.product(stayed).over(rounds.orderBy("seasons")).alias("survival")
    )


def project_class_value(current: DataFrame, loaded_grades: DataFrame) -> DataFrame:
    """Each class's value after eight seasons, projected from how older classes grew.

    Growth from one season to the next is the value of all classes seen that long after it, divided by
    their value before it. A class's value to date is carried forward by the growth of the seasons it
    still lacks. ``number`` is the median of the class's published grades.
    """
    first, last = _covered_years(current)
    season = F.col("year") - F.col("yr") + F.lit(1)
    numbers = range(1, PROJECTED_SEASONS + 1)
    value_until = [F.coalesce(F.sum(F.when(F.col("season") <= k, F.col("av"))), F.lit(0.0)) for k in numbers]
    classes = (
        current.withColumns({"drafted_by": canonical_drafted_by(F.col("drafted_by")), "season": season})
        .where(F.col("drafted_by").isNotNull() & (F.col("yr") >= F.lit(first)) & F.col("season").between(1, PROJECTED_SEASONS))
        .groupBy(*CLASS_KEY)
        .agg(F.array(*value_until).alias("value"))
        .withColumn("n_seasons", F.least(F.lit(PROJECTED_SEASONS), F.lit(last) - F.col("yr") + F.lit(1)).cast("bigint"))
    )

    def grown(k: int) -> Column:
        older = F.col("n_seasons") > k
        after, before = (F.sum(F.when(older, F.col("value")[i])) for i in (k, k - 1))
        return F.try_divide(after, before)

    growth = classes.agg(*[grown(k) for k in numbers[:-1]]).first()
    projected = to_date = F.element_at("value", F.col("n_seasons").cast("int"))
    for k, factor in zip(numbers, growth):
        projected = F.when(F.col("n_seasons") <= k, projected * F.lit(factor).cast("double")).otherwise(projected)
    medians = loaded_grades.groupBy(F.col("year").alias("yr"), rename_franchise(F.col("team")).alias("drafted_by")).agg(
        F.median("number").alias("number")
    )
    valued = classes.select(*CLASS_KEY, "n_seasons", to_date.alias("av_to_date"), projected.alias("av_projected"))
    return valued.join(medians, CLASS_KEY, "left")


def class_value_by_team(current: DataFrame, snap_counts: DataFrame, team_codes: DataFrame, teams: DataFrame) -> DataFrame:
    """How much of each class's value every team of the league got.

    A season's value goes to the team it was played for. Seasons with several or unknown teams are
    split in proportion to the plays that the snap records give each team; without plays, their value
    has no ``employer``.
    """
    league = F.broadcast(league_teams(teams).select(F.col("name").alias("employer")).distinct())
    valued = team_names(study_draftees(current), team_codes).select(
        canonical_drafted_by(F.col("drafted_by")).alias("drafted_by"), "yr", "year", "pbp_id", "pos2", "team_name",
        F.coalesce("av", F.lit(0.0)).alias("av"),
    ).where(F.col("drafted_by").isNotNull())
    seasons = valued.join(league, F.col("team_name") == F.col("employer"), "left")
    settled = seasons.where(F.col("employer").isNotNull()).select(*CLASS_KEY, "employer", "av")

    counts = [count_col(u) for u in UNITS]
    played = team_names(snap_counts.select(*SNAP_RECORD, *counts).distinct(), team_codes)
    player_season = ["pbp_id", "pos2", "year"]
    plays = (
        played.join(league, F.col("team_name") == F.col("employer"))
        .groupBy(
            F.col("player").alias("pbp_id"), F.col("position").alias("pos2"),
            F.col("season").try_cast("bigint").alias("year"), "employer",
        )
        .agg(F.sum(sum((F.coalesce(c, F.lit(0)) for c in counts), F.lit(0))).alias("plays"))
        .where(F.col("plays") > 0)
    )
    all_plays = plays.groupBy(*player_season).agg(F.sum("plays").alias("all_plays"))
    parts = plays.join(all_plays, player_season).select(*player_season, "employer", (F.col("plays") / F.col("all_plays")).alias("part"))
    split = (
        seasons.where(F.col("employer").isNull())
        .drop("employer")
        .join(parts, player_season, "left")
        .select(*CLASS_KEY, "employer", (F.col("av") * F.coalesce("part", F.lit(1.0))).alias("av"))
    )
    per_team = settled.unionByName(split).groupBy(*CLASS_KEY, "employer").agg(F.sum("av").alias("av"))
    totals = valued.groupBy(*CLASS_KEY).agg(F.sum("av").alias("total"))
    return per_team.join(totals, CLASS_KEY).select(*CLASS_KEY, "employer", "av", F.try_divide("av", "total").alias("share"))


def link_snap_players(current: DataFrame, snap_counts: DataFrame, team_codes: DataFrame) -> DataFrame:
    """The player of each snap record, which only names a jersey, an initial and a surname.

    Candidates share the record's short name, position group and season. Of several, the one whose
    team bears the same name as the record's is taken, so former team codes fit current ones. ``link``
    says how the player was found: ``single``, ``team``, ``ambiguous`` or ``none``.

    A short name, position and season has at most one record per team code, so even a name that very
    many players share is joined to a bounded number of records.
    """
    records = team_names(snap_counts.select(*SNAP_RECORD).distinct(), team_codes)
    records = records.withColumn("year", F.col("season").try_cast("bigint"))
    seasons = team_names(current, team_codes).where(F.col("fo_master_id").isNotNull()).select(
        F.col("pbp_id").alias("player"), F.col("pos2").alias("position"), "year", "fo_master_id",
        F.col("team_name").alias("season_team"),
    ).distinct()
    fits = F.coalesce(F.col("team_name") == F.col("season_team"), F.lit(False))
    candidates = (
        records.join(seasons, ["player", "position", "year"])
        .groupBy(*SNAP_RECORD, "fo_master_id")
        .agg(F.bool_or(fits).alias("fits"))
        .groupBy(*SNAP_RECORD)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("fits").alias("n_fit"),
            F.max("fo_master_id").alias("any_id"),
            F.max(F.when(F.col("fits"), F.col("fo_master_id"))).alias("fit_id"),
        )
    )
    n = F.coalesce("n", F.lit(0))
    link = (
        F.when(n == 0, F.lit("none")).when(n == 1, F.lit("single")).when(F.col("n_fit") == 1, F.lit("team"))
        .otherwise(F.lit("ambiguous"))
    )
    player = F.when(n == 1, F.col("any_id")).when(F.col("n_fit") == 1, F.col("fit_id"))
    return left_join_null_safe(records, candidates, SNAP_RECORD).select(
        *SNAP_RECORD, player.alias("fo_master_id"), link.alias("link"), n.alias("n_candidates")
    )


# Reference SQL (DuckDB) over the raw tables, stating what the queries return.
CAREER_SURVIVAL_SQL = f"""
WITH c AS ({CURRENT_SEASONS_SQL}),
p AS (SELECT min(draft_round) AS draft_round, max(year) - yr + 1 AS seasons, max(year) < (SELECT max(year) FROM c) AS gone
      FROM c WHERE yr >= (SELECT min(year) FROM c) GROUP BY fo_master_id, yr HAVING max(year) >= yr),
k AS (SELECT k.draft_round, k.seasons, count(*) AS at_risk, count(*) FILTER (p.gone AND p.seasons = k.seasons) AS ended
      FROM (SELECT DISTINCT draft_round, seasons FROM p) k
      JOIN p ON p.draft_round IS NOT DISTINCT FROM k.draft_round AND p.seasons >= k.seasons
      GROUP BY k.draft_round, k.seasons)
SELECT a.draft_round, a.seasons, a.at_risk, a.ended, product(1 - b.ended / b.at_risk) AS survival
FROM k a JOIN k b ON a.draft_round IS NOT DISTINCT FROM b.draft_round AND b.seasons <= a.seasons
GROUP BY a.draft_round, a.seasons, a.at_risk, a.ended
"""

_DRAFTED_BY_SQL = """CASE WHEN drafted_by LIKE '%Ravens%' THEN 'Redwater Ravens'
       WHEN drafted_by LIKE '%Lowfield%' THEN 'Riverton Badgers' ELSE drafted_by END"""

PROJECT_CLASS_VALUE_SQL = f"""
WITH c AS ({CURRENT_SEASONS_SQL}),
y AS (SELECT min(year) AS first, max(year) AS last FROM c),
r AS (SELECT {_DRAFTED_BY_SQL} AS drafted_by, yr, year - yr + 1 AS season, av, least(8, last - yr + 1) AS n_seasons
      FROM c, y WHERE drafted_by IS NOT NULL AND yr >= first AND year - yr + 1 BETWEEN 1 AND 8),
v AS (SELECT drafted_by, yr, n_seasons, k, coalesce(sum(av) FILTER (season <= k), 0) AS value
      FROM r, range(1, 9) t(k) GROUP BY drafted_by, yr, n_seasons, k),
f AS (SELECT a.k, sum(b.value) / nullif(sum(a.value), 0) AS growth
      FROM v a JOIN v b ON a.drafted_by = b.drafted_by AND a.yr = b.yr AND b.k = a.k + 1
      WHERE a.n_seasons > a.k GROUP BY a.k),
g AS (SELECT year, CASE team WHEN 'Old Harbor Ravens' THEN 'Redwater Ravens' WHEN 'Lowfield Titans'
             THEN 'Riverton Badgers' ELSE team END AS team, median(number) AS number
      FROM ({LOADED_GRADES_SQL}) l GROUP BY ALL)
SELECT v.drafted_by, v.yr, v.n_seasons, v.value AS av_to_date, g.number,
       CASE WHEN v.n_seasons = 8 THEN v.value
            WHEN (SELECT count(growth) FROM f WHERE f.k >= v.n_seasons) = 8 - v.n_seasons
            THEN v.value * (SELECT product(growth) FROM f WHERE f.k >= v.n_seasons) END AS av_projected
FROM v LEFT JOIN g ON g.year = v.yr AND g.team = v.drafted_by WHERE v.k = v.n_seasons
"""

CLASS_VALUE_BY_TEAM_SQL = f"""
WITH s AS (
  SELECT row_number() OVER () AS id, {_DRAFTED_BY_SQL} AS drafted_by, yr, year, pbp_id, pos2, coalesce(av, 0) AS av, t.name
  FROM ({CAREER_VALUE_ROWS_SQL}) v LEFT JOIN team_codes k ON v.team IS NOT DISTINCT FROM k.team
  LEFT JOIN teams t ON t.name = k.team_name AND t.league = 'PFL' WHERE drafted_by IS NOT NULL),
p AS (SELECT s.id, t.name, sum(off_snaps + def_snaps + st_snaps) AS plays
      FROM s JOIN ({SNAP_TEAM_TOTALS_SQL}) n
        ON n.pbp_name = s.pbp_id AND n.position = s.pos2 AND try_cast(n.season AS BIGINT) = s.year
      JOIN team_codes k ON k.team = n.team JOIN teams t ON t.name = k.team_name AND t.league = 'PFL'
      WHERE s.name IS NULL GROUP BY s.id, t.name HAVING plays > 0),
e AS (SELECT s.drafted_by, s.yr, coalesce(s.name, p.name) AS employer,
             s.av * coalesce(p.plays / sum(p.plays) OVER (PARTITION BY s.id), 1) AS av
      FROM s LEFT JOIN p ON s.id = p.id),
a AS (SELECT drafted_by, yr, employer, sum(av) AS av FROM e GROUP BY ALL)
SELECT *, av / nullif((SELECT sum(av) FROM s WHERE s.drafted_by = a.drafted_by AND s.yr = a.yr), 0) AS share FROM a
"""

LINK_SNAP_PLAYERS_SQL = f"""
WITH r AS (SELECT DISTINCT season, player, n.team, position, team_name
           FROM snap_counts n LEFT JOIN team_codes k ON k.team IS NOT DISTINCT FROM n.team),
c AS (SELECT v.*, k.team_name FROM ({CURRENT_SEASONS_SQL}) v LEFT JOIN team_codes k ON k.team IS NOT DISTINCT FROM v.team),
m AS (SELECT r.season, r.player, r.team, r.position, count(DISTINCT c.fo_master_id) AS n, min(c.fo_master_id) AS one,
             count(DISTINCT c.fo_master_id) FILTER (c.team_name = r.team_name) AS n_fit,
             min(c.fo_master_id) FILTER (c.team_name = r.team_name) AS fit
      FROM r LEFT JOIN c ON c.pbp_id = r.player AND c.pos2 = r.position AND c.year = try_cast(r.season AS BIGINT)
      GROUP BY r.season, r.player, r.team, r.position)
SELECT season, player, team, position, n AS n_candidates,
       CASE WHEN n = 1 THEN one WHEN n_fit = 1 THEN fit END AS fo_master_id,
       CASE WHEN n = 0 THEN 'none' WHEN n = 1 THEN 'single' WHEN n_fit = 1 THEN 'team' ELSE 'ambiguous' END AS link
FROM m
"""
