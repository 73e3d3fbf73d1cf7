"""The class value model and the trend lines drawn from graded classes.

Model rows are the graded classes plus one average-team row per draft year, without consensus
rows. Class value ``av`` is regressed on the normalized grade, the drafting team, the chart value
of the picks, the seasons played and the grader. The baseline team and the baseline grader occur on
exactly the same rows, so the last grader indicator is a combination of earlier columns; it is
reported as aliased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.functions.normal import t_quantile
from draftlens.operators.aggregates import correlation
from draftlens.operators.joins import left_join_null_safe
from draftlens.operators.ranking import average_rank_table, key_ranks
from draftlens.operators.regression import OlsFit, Term, complete_rows, design_long, fit_ols, require_baselines
from draftlens.plans.classes import BASELINE_GRADER, BASELINE_TEAM
from draftlens.plans.grades import CONSENSUS_GRADER

RESPONSE = "av"
MODEL_TERMS = [
    Term.intercept(),
    Term.numeric("norm"),
    Term.factor("drafted_by", BASELINE_TEAM),
    Term.numeric("pick_val"),
    Term.numeric("n_year"),
    Term.factor("author", BASELINE_GRADER),
]
MODEL_KEYS = ["drafted_by", "yr", "author", "site"]

# Readable labels of model terms for the coefficient chart.
TERM_LABELS = {
    "norm": "Normalized Draft Grades",
    "pick_val": "Fitzgerald-Spielberger Draft Chart Value",
    "n_year": "Number of Years Played Since Drafted",
    "intercept": "(Intercept)",
}
TEAM_TERM_PREFIX = "drafted_by"
TEAM_LABEL_PREFIX = "Drafted By: "

TREND_POINTS = 80
TREND_MIN_ROWS = 3
PREDICTIVE_MIN_ROWS = 5
FITTED_RANGE = (0.0, 250.0)


def not_consensus(col: str = "author") -> F.Column:
    return ~F.col(col).eqNullSafe(F.lit(CONSENSUS_GRADER))


def model_rows(graded: DataFrame, baseline: DataFrame) -> DataFrame:
    """Graded classes and yearly baseline rows, without consensus rows, complete in every term."""
    stacked = graded.unionByName(baseline, allowMissingColumns=True)
    rows = stacked.where(not_consensus()).select(
        *MODEL_KEYS, RESPONSE, "norm", "pick_val", F.col("n_year").cast("double").alias("n_year")
    )
    return complete_rows(rows, RESPONSE, MODEL_TERMS)


@dataclass
class OutcomeModel:
    fit: OlsFit
    rows: DataFrame

    def coefficients(self, spark: SparkSession) -> DataFrame:
        return self.fit.coefficients(spark)

    def summary(self, spark: SparkSession) -> DataFrame:
        return self.fit.summary(spark)

    def scores(self) -> DataFrame:
        scored = self.fit.augment(self.rows)
        return scored.select(
            "drafted_by", "yr", "author", "av", "fitted", "resid", "hat", "sigma_loo", "cooksd", "std_resid"
        )


def fit_outcome_model(rows: DataFrame) -> OutcomeModel:
    """Fit the class value model on prepared model rows (write them first)."""
    return OutcomeModel(fit_ols(rows, RESPONSE, MODEL_TERMS), rows)


def design_matrix(rows: DataFrame) -> DataFrame:
    """The model's design in long form: one row per (model row, non-zero column)."""
    require_baselines(rows, MODEL_TERMS)
    return design_long(rows, MODEL_TERMS, ["drafted_by", "yr", "author"])


def effect_ranking(coefficients: DataFrame) -> DataFrame:
    """Non-grader terms with readable labels, numbered by estimate, largest first.

    The coefficient table has one row per model term, so the numbering is a small window.
    """
    term = F.col("term")
    label = F.when(term == F.lit("norm"), F.lit(TERM_LABELS["norm"]))
    for key in ["pick_val", "n_year", "intercept"]:
        label = label.when(term == F.lit(key), F.lit(TERM_LABELS[key]))
    label = label.when(
        term.startswith(TEAM_TERM_PREFIX),
        F.concat(F.lit(TEAM_LABEL_PREFIX), F.expr(f"substring(term, {len(TEAM_TERM_PREFIX) + 1})")),
    ).otherwise(term)
    labelled = coefficients.where(F.col("estimate").isNotNull()).withColumn("label", label)
    kept = labelled.where(~F.col("label").contains("author"))
    order = Window.orderBy(F.col("estimate").desc(), F.col("label"))
    return kept.select(
        "term", "label", "estimate", "conf_low", "conf_high", F.row_number().over(order).cast("bigint").alias("position")
    )


def _line(df: DataFrame, y: str, x: str, by: list[str] | None = None) -> DataFrame:
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.when(F.var_pop(x) > 0, F.regr_slope(y, x)).alias("slope"),
        F.when(F.var_pop(x) > 0, F.regr_intercept(y, x)).alias("intercept"),
    ]
    return df.groupBy(*(by or [])).agg(*aggs, correlation(y, x).alias("r"))


def trend_line(graded: DataFrame) -> DataFrame:
    """Least-squares line of value per season per pick on the normalized grade."""
    rows = graded.where(F.col("norm").isNotNull() & F.col("av_per_year_pick").isNotNull())
    return _line(rows, "av_per_year_pick", "norm")


def trend_by_grader(graded: DataFrame, points: int = TREND_POINTS) -> DataFrame:
    """Per grader, the fitted line with a 95% confidence band at evenly spaced grades."""
    rows = graded.where(F.col("norm").isNotNull() & F.col("av_per_year_pick").isNotNull() & not_consensus())
    x, y = F.col("norm"), F.col("av_per_year_pick")
    stats = rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
        F.min(x).alias("lo"),
        F.max(x).alias("hi"),
    ).where((F.col("n") >= TREND_MIN_ROWS) & (F.col("vx") > 0))
    sizes = [r["n"] for r in stats.select("n").distinct().collect()]
    tq = {n: t_quantile(0.975, n - 2) for n in sizes}
    tmap = F.create_map(*[v for n, q in tq.items() for v in (F.lit(n), F.lit(q))]) if tq else None
    slope = F.col("cxy") / F.col("vx")
    fitted = stats.select(
        "author",
        "n",
        "mx",
        "lo",
        "hi",
        slope.alias("b"),
        (F.col("my") - slope * F.col("mx")).alias("a"),
        (F.col("n") * F.col("vx")).alias("sxx"),
        F.sqrt(F.greatest(F.col("n") * (F.col("vy") - slope * F.col("cxy")), F.lit(0.0)) / (F.col("n") - F.lit(2))).alias("s"),
        (tmap[F.col("n")] if tmap is not None else F.lit(None).cast("double")).alias("tq"),
    )
    grid = fitted.select("*", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
    xg = F.col("lo") + (F.col("point") - F.lit(1)) * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    with_x = grid.withColumn("x", xg)
    fit = F.col("a") + F.col("b") * F.col("x")
    half = F.col("tq") * F.col("s") * F.sqrt(F.lit(1.0) / F.col("n") + F.pow(F.col("x") - F.col("mx"), 2) / F.col("sxx"))
    return with_x.select(
        "author", F.col("point").cast("bigint").alias("point"), "x", fit.alias("fit"),
        (fit - half).alias("lower"), (fit + half).alias("upper"),
    )


def fitted_vs_actual_trend(scores: DataFrame) -> DataFrame:
    """Line of actual on fitted class value, leaving out fitted values outside 0 to 250."""
    lo, hi = FITTED_RANGE
    rows = scores.where(F.col("fitted").between(lo, hi) & F.col("av").isNotNull())
    line = _line(rows, "av", "fitted")
    return line.select("n", "slope", "intercept", F.pow(F.col("r"), 2).alias("r_squared"))


def default_cohorts(model_input: DataFrame) -> dict[str, list[tuple[str, int]]]:
    """Best class by value, and the two costliest classes by chart value among those below the
    median class value. Only the few chosen keys reach the driver."""
    classes = (
        model_input.where(F.col("drafted_by") != F.lit(BASELINE_TEAM))
        .groupBy("drafted_by", "yr")
        .agg(F.max("av").alias("av"), F.max("pick_val").alias("pick_val"))
    )
    best = classes.orderBy(F.col("av").desc(), "drafted_by", "yr").limit(1).collect()
    median = classes.agg(F.median("av")).first()[0]
    low = []
    if median is not None:
        low = (
            classes.where(F.col("av") < F.lit(median))
            .orderBy(F.col("pick_val").desc(), "drafted_by", "yr")
            .limit(2)
            .collect()
        )
    return {
        "best_class": [(r["drafted_by"], r["yr"]) for r in best],
        "low_return": [(r["drafted_by"], r["yr"]) for r in low],
    }


def cohort_extent(scores: DataFrame, cohorts: dict[str, list[tuple[str, int]]]) -> DataFrame:
    """Per named cohort of classes: rows, and the range of fitted and actual value."""
    spark = scores.sparkSession
    members = [(name, team, int(yr)) for name, pairs in cohorts.items() for team, yr in pairs]
    if not members:
        return spark.createDataFrame(
            [], "cohort string, n bigint, min_fitted double, max_fitted double, min_av double, max_av double"
        )
    table = F.broadcast(spark.createDataFrame(members, "cohort string, drafted_by string, yr bigint"))
    joined = left_join_null_safe(scores, table, ["drafted_by", "yr"], how="inner")
    return joined.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("fitted").alias("min_fitted"),
        F.max("fitted").alias("max_fitted"),
        F.min("av").alias("min_av"),
        F.max("av").alias("max_av"),
    )


def _graded_rows(graded: DataFrame) -> DataFrame:
    """Graded class rows with a number and a value per pick, consensus rows left out."""
    return graded.where(F.col("number").isNotNull() & F.col("av_per_year_pick").isNotNull() & not_consensus())


def _rank_correlations(rows: DataFrame, by: list[str], min_rows: int) -> DataFrame:
    """Per group with at least ``min_rows`` rows: ``n``, the Pearson correlation of number with
    value per pick, and ``spearman``, the correlation of their average ranks within the group.

    Both are null where a group's grades or values are all the same. Ranks come from the distributed
    rank helper, so a grader with very many rows is no single task.
    """
    sizes = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_rows)
    used = left_join_null_safe(rows.select(*by, "number", "av_per_year_pick"), sizes, by, how="left_semi")
    r_num = average_rank_table(used, "number", by=by).select(*by, "number", F.col("avg_rank").alias("r_x"))
    r_val = average_rank_table(used, "av_per_year_pick", by=by).select(
        *by, "av_per_year_pick", F.col("avg_rank").alias("r_y")
    )
    ranked = left_join_null_safe(left_join_null_safe(used, r_num, [*by, "number"]), r_val, [*by, "av_per_year_pick"])
    return ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        correlation("number", "av_per_year_pick").alias("pearson"),
        correlation("r_x", "r_y").alias("spearman"),
    )


def grader_predictive_power(graded: DataFrame, min_rows: int = PREDICTIVE_MIN_ROWS) -> DataFrame:
    """Graders ranked by the rank correlation of their grades with later value per pick."""
    per_author = _rank_correlations(_graded_rows(graded), ["author"], min_rows)
    order = key_ranks(per_author, ["spearman", "author"], [True, False]).select(
        "author", (F.col("rows_before") + F.lit(1)).alias("rank")
    )
    return left_join_null_safe(per_author, order, ["author"]).select(
        "author", "n", "pearson", "spearman", "rank"
    )


def grader_calibration_by_year(graded: DataFrame, min_rows: int = PREDICTIVE_MIN_ROWS) -> DataFrame:
    """Per grader and draft year: how well that year's grades track later value per pick.

    Columns: ``author``, ``yr``, ``n``, ``pearson``, ``spearman`` (as in ``grader_predictive_power``,
    within the year), ``prior_yr`` and ``spearman_change``, the change from the grader's previous
    scored year, so that a rising series shows a grader who improved. Years with fewer than
    ``min_rows`` rows are not scored: they have ``n`` and nulls. The year-over-year window holds one
    grader's scored years only.
    """
    rows = _graded_rows(graded)
    per_year = _rank_correlations(rows, ["author", "yr"], min_rows)
    small = rows.groupBy("author", "yr").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < min_rows)
    previous = Window.partitionBy("author").orderBy("yr")
    scored = per_year.select(
        "author", "yr", "n", "pearson", "spearman",
        F.lag("yr").over(previous).alias("prior_yr"),
        (F.col("spearman") - F.lag("spearman").over(previous)).alias("spearman_change"),
    )
    return scored.unionByName(small, allowMissingColumns=True)
