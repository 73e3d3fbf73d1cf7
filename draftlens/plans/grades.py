"""Published grades of draft classes: loading, validation, normalization and consensus.

``loaded_grades`` repairs the text and places letters on the fixed scale. ``prepare_grades`` adds a
normalized score, the graded league's team attributes and per-team medians, then applies franchise
renames (in that order, so the medians use the names as published). ``consensus_grades`` adds one
``Median`` grader row per class.

Team attributes come from a fixed dimension table (one row per team of a few leagues), so it is
broadcast. Per-team and per-class statistics are aggregations joined back, never windows, because
grades of one team or class can be arbitrarily many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from draftlens.functions.grades import (
    FRANCHISE_RENAMES,
    GRADED_LEAGUE,
    band_letter,
    brightness,
    display_color,
    letter_position,
    rename_franchise,
    scale_letter,
)
from draftlens.functions.text import repair_apostrophe
from draftlens.operators import normalize as N
from draftlens.operators.joins import left_join_null_safe
from draftlens.operators.ranking import key_ranks

LOADED_COLUMNS = ["year", "team", "site", "author", "url", "text", "letter", "letter_pos", "number"]
PREPARED_COLUMNS = [
    "year", "team", "site", "author", "url", "text", "letter", "number", "norm",
    "primary", "secondary", "location", "mascot", "division", "med", "med_norm",
]
TEAM_ATTRIBUTES = ["primary", "secondary", "location", "mascot", "division", "med", "med_norm"]
CONSENSUS_GRADER = "Median"
CONSENSUS_SITE = "Grader"

# Normalizing transform used for the ``norm`` column unless another is asked for.
DEFAULT_NORM_METHOD = "order_quantile"


def loaded_grades(raw: DataFrame, keep_published: bool = False) -> DataFrame:
    """Grade rows with the garbled apostrophe repaired and letters on the 15-level scale.

    A letter off the scale (case and spaces count) becomes null, with its position. Every row is
    kept, repeats included.
    """
    cols = [
        "year",
        "team",
        "site",
        "author",
        "url",
        repair_apostrophe(F.col("text")).alias("text"),
        scale_letter(F.col("letter")).alias("letter"),
        letter_position(F.col("letter")).alias("letter_pos"),
        "number",
    ]
    if keep_published:
        cols.append("published_at")
    return raw.select(*cols)


def league_teams(teams: DataFrame) -> DataFrame:
    return teams.where(F.col("league") == F.lit(GRADED_LEAGUE))


def team_display_colors(teams: DataFrame) -> DataFrame:
    """Per team of the graded league: brightness of its primary colour and its display colour."""
    return league_teams(teams).select(
        "name",
        brightness(F.col("primary")).alias("brightness"),
        display_color(F.col("primary"), F.col("secondary")).alias("color"),
    )


def team_attributes(teams: DataFrame) -> DataFrame:
    """Graded-league teams with both colours replaced by the display colour."""
    color = display_color(F.col("primary"), F.col("secondary"))
    return league_teams(teams).select(
        F.col("name").alias("team"),
        color.alias("primary"),
        color.alias("secondary"),
        "location",
        "mascot",
        "division",
    )


def with_norm(grades: DataFrame, method: str = DEFAULT_NORM_METHOD) -> DataFrame:
    """Add ``norm``, a normalizing transform of ``number`` fitted on all grades together."""
    if method == "order_quantile":
        table = N.order_quantile_table(grades, "number").select(
            F.col("number").alias("__v"), F.col("z").alias("norm")
        )
        joined = grades.join(table, grades["number"] == F.col("__v"), "left")
        return joined.drop("__v")
    return N.apply_method(grades, "number", "norm", method)


def normalize_best(loaded: DataFrame, folds: int = 10, repeats: int = 5, seed: int = 0) -> DataFrame:
    """Grade rows with ``norm``: the candidate transform with the lowest cross-validated normality
    score, fitted on all grades together, and its name in ``method``."""
    from draftlens.operators.normalize_cv import best_method, cross_validated_scores

    method = best_method(cross_validated_scores(loaded, "number", folds, repeats, seed))
    return with_norm(loaded, method).withColumn("method", F.lit(method))


def prepare_grades(loaded: DataFrame, teams: DataFrame, method: str = DEFAULT_NORM_METHOD) -> DataFrame:
    """Normalized grades with team attributes and per-team medians, then franchise renames."""
    normed = with_norm(loaded, method)
    attrs = F.broadcast(team_attributes(teams))
    enriched = left_join_null_safe(normed, attrs, ["team"])
    medians = enriched.groupBy("team").agg(
        F.median("number").alias("med"), F.median("norm").alias("med_norm")
    )
    # One small row per team name; broadcast, so that rows with their review texts aren't shuffled for it.
    with_med = left_join_null_safe(enriched, F.broadcast(medians), ["team"])
    return with_med.withColumn("team", rename_franchise(F.col("team"))).select(*PREPARED_COLUMNS)


def consensus_rows(prepared: DataFrame) -> DataFrame:
    """One ``Median`` grader row per (year, team): medians of number and norm, banded letter."""
    grouped = prepared.groupBy("year", "team").agg(
        F.median("number").alias("number"),
        F.median("norm").alias("norm"),
        *[F.max(a).alias(a) for a in TEAM_ATTRIBUTES],
    )
    return grouped.select(
        "year",
        "team",
        F.lit(CONSENSUS_SITE).alias("site"),
        F.lit(CONSENSUS_GRADER).alias("author"),
        F.lit("").alias("url"),
        F.lit(None).cast("string").alias("text"),
        band_letter(F.col("number")).alias("letter"),
        "number",
        "norm",
        *TEAM_ATTRIBUTES,
    )


def consensus_grades(prepared: DataFrame) -> DataFrame:
    """Prepared grades plus one consensus row per class."""
    return prepared.unionByName(consensus_rows(prepared).select(*PREPARED_COLUMNS))


def grader_agreement_by_year(raw: DataFrame) -> DataFrame:
    """Krippendorff's alpha for interval data per draft year: do graders agree beyond chance?

    ``observed`` is the mean squared difference between ratings of the same class, ``expected`` that
    between any two ratings of the year, and ``alpha`` = 1 - observed / expected. Classes with one
    rating say nothing about agreement and are left out. Sums of squared differences over pairs come
    from variances, so no pairs are built.
    """
    rated = raw.distinct().where(F.col("number").isNotNull() & ~F.isnan("number")).select(
        "year", F.trim("team").alias("team"), "number"
    )
    key = ["year", "team"]
    classes = rated.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), F.var_pop("number").alias("variance")
    ).where(F.col("n") > 1)
    n = F.col("n")
    within = classes.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_classes"),
        F.sum("n").alias("n_ratings"),
        (F.sum(F.lit(2.0) * n * n * F.col("variance") / (n - F.lit(1))) / F.sum("n")).alias("observed"),
    )
    compared = left_join_null_safe(rated, classes.select(*key), key, how="left_semi")
    overall = compared.groupBy("year").agg(
        (F.lit(2.0) * F.var_pop("number") * F.count(F.lit(1)) / (F.count(F.lit(1)) - F.lit(1))).alias("expected")
    )
    alpha = F.when(
        (F.col("expected") > 0) & (F.col("n_classes") > 1), F.lit(1.0) - F.try_divide("observed", "expected")
    )
    return left_join_null_safe(within, overall, ["year"]).select(
        "year", "n_classes", "n_ratings", "observed", "expected", alpha.alias("alpha")
    )


def invalid_grade_rows(raw: DataFrame, teams: DataFrame) -> DataFrame:
    """Grade rows that cannot be used, with a flag per problem; rows without a problem are absent."""
    known = league_teams(teams).select(F.col("name").alias("__name"))
    former = raw.sparkSession.createDataFrame([(n,) for n in FRANCHISE_RENAMES], "__name string")
    names = F.broadcast(known.unionByName(former).distinct().withColumn("__known", F.lit(True)))
    joined = raw.join(names, raw["team"] == F.col("__name"), "left")
    flagged = joined.select(
        "year",
        "team",
        "author",
        "letter",
        "number",
        letter_position(F.col("letter")).isNull().alias("bad_letter"),
        (F.col("number").isNull() | F.isnan(F.col("number"))).alias("no_number"),
        F.col("author").isNull().alias("no_author"),
        F.col("__known").isNull().alias("unknown_team"),
    )
    return flagged.where(F.col("bad_letter") | F.col("no_number") | F.col("no_author") | F.col("unknown_team"))


def team_order(prepared: DataFrame) -> DataFrame:
    """Distinct grade teams numbered by division, team median, then name (nulls last).

    A team whose rows disagree on division or median (a renamed franchise) takes its first row in
    that order, as sorting all rows and keeping each team's first appearance would.
    """
    first = F.min(
        F.struct(
            F.col("division").isNull().alias("dn"),
            F.col("division").alias("division"),
            F.col("med").isNull().alias("mn"),
            F.col("med").alias("med"),
        )
    )
    teams = prepared.groupBy("team").agg(first.alias("__k")).select(
        "team", "__k.dn", "__k.division", "__k.mn", "__k.med"
    )
    order = ["dn", "division", "mn", "med", "team"]
    ranks = key_ranks(teams, order).select(*order, (F.col("rows_before") + F.lit(1)).alias("position"))
    return left_join_null_safe(teams, ranks, order).select("team", "division", "med", "position")


def letter_counts(loaded: DataFrame) -> DataFrame:
    """Rows per letter on the scale, with the letter's position."""
    return (
        loaded.where(F.col("letter").isNotNull())
        .groupBy("letter", "letter_pos")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("letter", F.col("letter_pos").cast("bigint").alias("letter_pos"), "n")
    )


def grade_year_summary(loaded: DataFrame) -> DataFrame:
    """Per draft year and letter: rows and mean numeric grade."""
    return loaded.groupBy("year", "letter").agg(
        F.count(F.lit(1)).alias("n"), F.avg("number").alias("mean_number")
    )


def consensus_spread(loaded: DataFrame) -> DataFrame:
    """Per class: grades with a number, distinct graders, and the spread of the numbers."""
    return (
        loaded.distinct()
        .groupBy("year", "team")
        .agg(
            F.count("number").alias("n_grades"),
            F.count_distinct("author").alias("n_authors"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.avg("number").alias("mean_number"),
            F.stddev_samp("number").alias("sd_number"),
        )
    )


def grader_bias(consensus: DataFrame) -> DataFrame:
    """Per grader: mean and mean absolute difference from the class consensus, share above it."""
    is_median = F.col("author").eqNullSafe(F.lit(CONSENSUS_GRADER))
    medians = consensus.where(is_median).select("year", "team", F.col("number").alias("__consensus"))
    graded = consensus.where(~is_median & F.col("number").isNotNull())
    pairs = left_join_null_safe(graded, medians, ["year", "team"], how="inner").where(
        F.col("__consensus").isNotNull()
    )
    diff = F.col("number") - F.col("__consensus")
    return pairs.groupBy("author").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(diff).alias("mean_diff"),
        F.avg(F.abs(diff)).alias("mean_abs_diff"),
        F.avg(F.when(diff > 0, 1.0).otherwise(0.0)).alias("share_above"),
    )


def grader_count_by_year(raw: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct graders per draft year from mergeable HLL sketches (exact when small).

    Sketches ignore empty text, so every name gets a prefix.
    """
    return raw.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), "author"), lg_config_k)).alias("n_authors")
    )


def grade_quantiles(loaded: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles per team; the rank error is at most n / accuracy."""
    present = loaded.where(F.col("number").isNotNull() & ~F.isnan(F.col("number")))
    q = F.percentile_approx("number", [0.25, 0.5, 0.75], accuracy)
    return present.groupBy("team").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "team", "n", F.col("__q")[0].alias("q25"), F.col("__q")[1].alias("q50"), F.col("__q")[2].alias("q75")
    )


# Reference SQL (DuckDB) over the raw tables, stating what the grade queries return.
LOADED_GRADES_SQL = """
SELECT year, team, site, author, url,
       replace(text, 'â€™', '''') AS text,
       CASE WHEN letter IN ('F-','F','F+','D-','D','D+','C-','C','C+','B-','B','B+','A-','A','A+')
            THEN letter END AS letter,
       CAST(CASE letter WHEN 'F-' THEN 1 WHEN 'F' THEN 2 WHEN 'F+' THEN 3 WHEN 'D-' THEN 4
            WHEN 'D' THEN 5 WHEN 'D+' THEN 6 WHEN 'C-' THEN 7 WHEN 'C' THEN 8 WHEN 'C+' THEN 9
            WHEN 'B-' THEN 10 WHEN 'B' THEN 11 WHEN 'B+' THEN 12 WHEN 'A-' THEN 13 WHEN 'A' THEN 14
            WHEN 'A+' THEN 15 END AS BIGINT) AS letter_pos,
       number
FROM draft_grades
"""

LETTER_COUNTS_SQL = f"""
SELECT letter, letter_pos, CAST(count(*) AS BIGINT) AS n
FROM ({LOADED_GRADES_SQL}) g
WHERE letter IS NOT NULL
GROUP BY letter, letter_pos
"""

GRADE_YEAR_SUMMARY_SQL = f"""
SELECT year, letter, CAST(count(*) AS BIGINT) AS n, avg(number) AS mean_number
FROM ({LOADED_GRADES_SQL}) g
GROUP BY year, letter
"""

CONSENSUS_SPREAD_SQL = f"""
SELECT year, team,
       CAST(count(number) AS BIGINT) AS n_grades,
       CAST(count(DISTINCT author) AS BIGINT) AS n_authors,
       min(number) AS min_number, max(number) AS max_number,
       avg(number) AS mean_number, stddev_samp(number) AS sd_number
FROM (SELECT DISTINCT * FROM ({LOADED_GRADES_SQL}) g) d
GROUP BY year, team
"""

INVALID_GRADE_ROWS_SQL = """
SELECT * FROM (
  SELECT g.year, g.team, g.author, g.letter, g.number,
         (g.letter IS NULL OR g.letter NOT IN
            ('F-','F','F+','D-','D','D+','C-','C','C+','B-','B','B+','A-','A','A+')) AS bad_letter,
         (g.number IS NULL OR isnan(g.number)) AS no_number,
         (g.author IS NULL) AS no_author,
         (g.team IS NULL OR (g.team NOT IN (SELECT name FROM teams WHERE league = 'PFL')
                             AND g.team NOT IN ('Old Harbor Ravens', 'Lowfield Titans'))) AS unknown_team
  FROM draft_grades g) f
WHERE bad_letter OR no_number OR no_author OR unknown_team
"""

_HEX_DIGIT_SQL = "coalesce(greatest(strpos('0123456789abcdef', lower(substr(c, {i}, 1))) - 1, 0), 0)"
_BRIGHTNESS_SQL = " + ".join(
    f"{16 if i % 2 == 0 else 1} * " + _HEX_DIGIT_SQL.format(i=i) for i in range(2, 8)
)

TEAM_DISPLAY_COLORS_SQL = f"""
SELECT name, CAST(coalesce(b, 0) AS BIGINT) AS brightness,
       CASE WHEN coalesce(b, 0) > 140 THEN "primary" ELSE secondary END AS color
FROM (SELECT name, "primary", secondary,
             (SELECT {_BRIGHTNESS_SQL} FROM (SELECT "primary" AS c)) AS b
      FROM teams WHERE league = 'PFL') t
"""

TEAM_ORDER_SQL = """
WITH g AS (
  SELECT d.team, t.division, d.number
  FROM draft_grades d LEFT JOIN teams t ON t.league = 'PFL' AND t.name = d.team),
m AS (SELECT team, median(number) AS med FROM g GROUP BY team),
p AS (
  SELECT CASE g.team WHEN 'Old Harbor Ravens' THEN 'Redwater Ravens'
                     WHEN 'Lowfield Titans' THEN 'Riverton Badgers' ELSE g.team END AS team,
         g.division, m.med
  FROM g LEFT JOIN m ON g.team IS NOT DISTINCT FROM m.team),
f AS (
  SELECT team, division, med,
         row_number() OVER (PARTITION BY team ORDER BY division NULLS LAST, med NULLS LAST) AS k
  FROM p)
SELECT team, division, med,
       CAST(row_number() OVER (ORDER BY division NULLS LAST, med NULLS LAST, team NULLS LAST) AS BIGINT)
         AS position
FROM f WHERE k = 1
"""

GRADER_COUNT_BY_YEAR_SQL = """
SELECT year, CAST(count(DISTINCT author) AS BIGINT) AS n_authors FROM draft_grades GROUP BY year
"""
