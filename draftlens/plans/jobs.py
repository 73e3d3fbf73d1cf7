"""One runner per published table: ``run_<name>(spark, root)`` reads the inputs under ``root``,
computes the table, writes it where the job's output is meant to be kept, and returns it.

Written tables go to a new folder under the session's shared work root (see ``storage``), and the
returned DataFrame reads them back, so nothing downstream recomputes the inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators import distributions as D
from draftlens.operators import normalize as N
from draftlens.plans import careers as CA
from draftlens.plans import classes as C
from draftlens.plans import grades as G
from draftlens.plans import model as M
from draftlens.plans import pages as P
from draftlens.plans import reports as R
from draftlens.plans import reviews as RV
from draftlens.plans import seasons as S
from draftlens.plans import snaps as SN
from draftlens.plans.run import run_study
from draftlens.plans.study import StudyInputs
from draftlens.storage import job_output_path, write_table


def _write(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    return write_table(df, job_output_path(df.sparkSession, name), partition_by)


# Grades -------------------------------------------------------------------------------------------

def run_load_draft_grades(spark: SparkSession, root: str) -> DataFrame:
    return _write(StudyInputs(spark, root).loaded_grades().select(*G.LOADED_COLUMNS), "grades_loaded")


def run_invalid_grade_rows(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    return _write(G.invalid_grade_rows(s.draft_grades, s.teams), "grades_quarantine")


def run_prepare_grades(spark: SparkSession, root: str) -> DataFrame:
    return _write(StudyInputs(spark, root).prepared_grades(), "grades_prepared")


CONSENSUS_COLUMNS = ["year", "team", "site", "author", "url", "letter", "number", "norm", "division", "med"]


def run_consensus_grades(spark: SparkSession, root: str) -> DataFrame:
    written = _write(StudyInputs(spark, root).consensus_grades(), "grades_with_consensus")
    return written.select(*CONSENSUS_COLUMNS)


def run_team_display_colors(spark: SparkSession, root: str) -> DataFrame:
    return G.team_display_colors(StudyInputs(spark, root).teams)


def run_chart_color_map(spark: SparkSession, root: str) -> DataFrame:
    return R.chart_color_map(StudyInputs(spark, root).prepared_grades())


def run_team_order(spark: SparkSession, root: str) -> DataFrame:
    return G.team_order(StudyInputs(spark, root).prepared_grades())


def run_letter_counts(spark: SparkSession, root: str) -> DataFrame:
    return G.letter_counts(StudyInputs(spark, root).loaded_grades())


def run_grade_year_summary(spark: SparkSession, root: str) -> DataFrame:
    return G.grade_year_summary(StudyInputs(spark, root).loaded_grades())


def run_grader_consensus_spread(spark: SparkSession, root: str) -> DataFrame:
    return G.consensus_spread(StudyInputs(spark, root).loaded_grades())


def run_grader_bias(spark: SparkSession, root: str) -> DataFrame:
    return G.grader_bias(StudyInputs(spark, root).consensus_grades())


def run_approx_grader_count_by_year(spark: SparkSession, root: str) -> DataFrame:
    return G.grader_count_by_year(StudyInputs(spark, root).draft_grades)


def run_grader_agreement_by_year(spark: SparkSession, root: str) -> DataFrame:
    return G.grader_agreement_by_year(StudyInputs(spark, root).draft_grades)


def run_approx_grade_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return G.grade_quantiles(StudyInputs(spark, root).loaded_grades())


def run_grade_histogram(spark: SparkSession, root: str) -> DataFrame:
    return D.histogram(StudyInputs(spark, root).prepared_grades(), "norm", "author")


def run_grade_density(spark: SparkSession, root: str) -> DataFrame:
    return D.density(StudyInputs(spark, root).prepared_grades(), "norm")


def run_team_grade_density(spark: SparkSession, root: str) -> DataFrame:
    return D.density_by_group(StudyInputs(spark, root).prepared_grades(), "number", "team", "division")


def run_normal_overlay(spark: SparkSession, root: str) -> DataFrame:
    return D.normal_curve(StudyInputs(spark, root).prepared_grades(), "norm")


# Normalization ------------------------------------------------------------------------------------

def run_rank_normalized_grades(spark: SparkSession, root: str) -> DataFrame:
    loaded = StudyInputs(spark, root).loaded_grades()
    table = N.order_quantile_table(loaded, "number")
    missing = (
        loaded.where(F.col("number").isNull() | F.isnan(F.col("number")))
        .groupBy("number")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("number", "n_rows", F.lit(None).cast("double").alias("avg_rank"), F.lit(None).cast("double").alias("z"))
    )
    return table.unionByName(missing)


def run_normalize_fixed_candidates(spark: SparkSession, root: str) -> DataFrame:
    fixed = N.fixed_candidates(StudyInputs(spark, root).loaded_grades(), "number")
    return fixed.select("method", F.col("v").alias("number"), "value")


def run_box_cox_fit(spark: SparkSession, root: str) -> DataFrame:
    return N.box_cox_values(StudyInputs(spark, root).loaded_grades(), "number")


def run_yeo_johnson_fit(spark: SparkSession, root: str) -> DataFrame:
    return N.yeo_johnson_values(StudyInputs(spark, root).loaded_grades(), "number")


def run_normalize_best(spark: SparkSession, root: str) -> DataFrame:
    best = G.normalize_best(StudyInputs(spark, root).loaded_grades())
    return best.select("year", "team", "author", "letter", "number", "method", "norm")


def run_normality_scores_cross_validated(spark: SparkSession, root: str) -> DataFrame:
    from draftlens.operators.normalize_cv import cross_validated_scores

    return cross_validated_scores(StudyInputs(spark, root).loaded_grades(), "number")


def run_normality_scores_in_sample(spark: SparkSession, root: str) -> DataFrame:
    return N.in_sample_scores(StudyInputs(spark, root).loaded_grades(), "number")


# Seasons ------------------------------------------------------------------------------------------

def run_load_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    return _write(StudyInputs(spark, root).typed_seasons(), "seasons_typed", ("year",))


CURRENT_COLUMNS = ["fo_master_id", "year", "team", "av", "g", "gs", "updated_at"]


def run_latest_season_rows(spark: SparkSession, root: str) -> DataFrame:
    written = _write(StudyInputs(spark, root).current_seasons(), "seasons_current")
    return written.select(*CURRENT_COLUMNS)


LATER_EXPORT_FROM = "2020-01-01 00:00:00"


def run_merge_season_export(spark: SparkSession, root: str, cutoff: str = LATER_EXPORT_FROM) -> DataFrame:
    """Store the current table of the exports before ``cutoff``, merge the later export into it, and
    return the rows that the merge adds, corrects or removes."""
    typed = StudyInputs(spark, root).typed_seasons()
    earlier = F.coalesce(F.col("updated_at") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    stored = _write(S.current_seasons(typed.where(earlier)), "seasons_stored")
    merged = _write(S.merge_current(stored, typed.where(~earlier)), "seasons_merged")
    return S.merged_changes(stored, merged).select("change", *CURRENT_COLUMNS)


def run_player_value_over_pick(spark: SparkSession, root: str) -> DataFrame:
    return R.value_over_pick(StudyInputs(spark, root).current_seasons())


def run_season_field_completeness(spark: SparkSession, root: str) -> DataFrame:
    return S.field_completeness(StudyInputs(spark, root).typed_seasons())


def run_team_code_lookup(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    return S.team_names(s.current_seasons(), s.team_codes).select("fo_master_id", "year", "team", "team_name")


def run_player_career_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.player_career_summary(StudyInputs(spark, root).current_seasons())


CAREER_COLUMNS = ["fo_master_id", "year", "yr", "av", "av_rank", "av_weight", "car_av"]


def run_career_value(spark: SparkSession, root: str) -> DataFrame:
    return S.career_value(StudyInputs(spark, root).current_seasons()).select(*CAREER_COLUMNS)


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def run_approx_career_value_deciles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    valued = S.career_value(StudyInputs(spark, root).current_seasons())
    players = valued.where(F.col("car_av").isNotNull()).groupBy("fo_master_id").agg(F.max("car_av").alias("v"))
    q = players.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("v", DECILES, accuracy).alias("q"))
    exploded = q.select("n", F.posexplode("q").alias("i", "value"))
    ps = F.array(*[F.lit(p) for p in DECILES])
    return exploded.select(F.element_at(ps, F.col("i") + 1).alias("p"), "value", "n")


# Snaps --------------------------------------------------------------------------------------------

def run_snap_team_totals(spark: SparkSession, root: str) -> DataFrame:
    return StudyInputs(spark, root).snap_totals()


def run_snap_shares(spark: SparkSession, root: str) -> DataFrame:
    return _write(StudyInputs(spark, root).snap_shares(), "snaps", ("season",))


def run_snap_unit_long(spark: SparkSession, root: str) -> DataFrame:
    return SN.unit_long(StudyInputs(spark, root).snap_totals())


def run_snap_share_leaders(spark: SparkSession, root: str) -> DataFrame:
    return SN.share_leaders(StudyInputs(spark, root).snap_shares())


def run_league_snaps_by_position(spark: SparkSession, root: str) -> DataFrame:
    return SN.league_by_position(StudyInputs(spark, root).snap_shares())


def run_traded_player_seasons(spark: SparkSession, root: str) -> DataFrame:
    return SN.traded_players(StudyInputs(spark, root).snap_shares())


def run_snap_share_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return SN.share_conflicts(StudyInputs(spark, root).snap_counts)


def run_player_snap_career(spark: SparkSession, root: str) -> DataFrame:
    return SN.player_snap_career(StudyInputs(spark, root).snap_shares())


def run_approx_team_player_count(spark: SparkSession, root: str) -> DataFrame:
    return SN.team_player_count(StudyInputs(spark, root).snap_counts)


def run_snap_share_repairs(spark: SparkSession, root: str) -> DataFrame:
    return SN.share_repairs(StudyInputs(spark, root).prepared_snaps())


# Pages --------------------------------------------------------------------------------------------

def run_extract_snap_pages(spark: SparkSession, root: str) -> DataFrame:
    rows = P.snap_page_rows(StudyInputs(spark, root).web_pages)
    return _write(rows.select(*P.SNAP_PAGE_COLUMNS), "snap_pages", ("season",))


def run_extract_value_chart(spark: SparkSession, root: str) -> DataFrame:
    return StudyInputs(spark, root).value_chart()


def run_dedupe_fetched_pages(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_fetches(StudyInputs(spark, root).web_pages)


# Classes ------------------------------------------------------------------------------------------

def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return _write(StudyInputs(spark, root).enriched_seasons(), "seasons_enriched")


def run_enrich_seasons(spark: SparkSession, root: str) -> DataFrame:
    return _enriched(spark, root)


def run_class_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _write(C.class_outcomes(_enriched(spark, root)), "classes")


def run_class_outcomes_once_per_player(spark: SparkSession, root: str) -> DataFrame:
    return _write(C.class_outcomes_once_per_player(_enriched(spark, root)), "classes_once_per_player")


def run_class_draft_capital(spark: SparkSession, root: str) -> DataFrame:
    return C.class_draft_capital(StudyInputs(spark, root).priced_seasons())


def run_pick_value_vs_av(spark: SparkSession, root: str) -> DataFrame:
    return C.pick_value_vs_av(_write(StudyInputs(spark, root).priced_seasons(), "seasons_priced"))


def run_team_draft_ranking(spark: SparkSession, root: str) -> DataFrame:
    return C.team_draft_ranking(C.class_outcomes(_enriched(spark, root)))


def graded_classes(inputs: StudyInputs) -> DataFrame:
    """Write the graded classes of a study, from whichever files its inputs come."""
    enriched = _write(inputs.enriched_seasons(), "seasons_enriched")
    return _write(inputs.graded_classes(enriched), "graded_classes").select(*C.GRADED_COLUMNS)


def _graded(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    return _write(s.graded_classes(_enriched(spark, root)), "graded_classes")


def run_grades_vs_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return _graded(spark, root).select(*C.GRADED_COLUMNS)


def run_class_descriptions(spark: SparkSession, root: str) -> DataFrame:
    return R.class_descriptions(_graded(spark, root))


def run_grade_forecast_holdout(spark: SparkSession, root: str) -> DataFrame:
    return R.forecast_holdout(_graded(spark, root))


def run_study_join_audit(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    current = _write(s.class_seasons(), "class_seasons")
    shares, chart = s.snap_shares(), s.value_chart()
    classes = C.class_outcomes(C.enrich_seasons(current, shares, chart, s.team_codes))
    return R.join_audit(
        s.loaded_grades(), s.teams, current, s.team_codes, shares, chart, classes, s.consensus_grades()
    )


def run_review_word_signals(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    classes = C.class_outcomes(_enriched(spark, root))
    return RV.word_signals(_write(RV.valued_reviews(s.draft_grades, classes), "valued_reviews"), s.teams)


BASELINE_COLUMNS = ["yr", "drafted_by", "author", "site", "n_picks", "av", "car_av", "snaps", "norm", "number", "pick_val", "n_year"]


def run_yearly_baseline_rows(spark: SparkSession, root: str) -> DataFrame:
    return C.yearly_baseline_rows(_graded(spark, root)).select(*BASELINE_COLUMNS)


def run_trend_line(spark: SparkSession, root: str) -> DataFrame:
    return M.trend_line(_graded(spark, root))


def run_trend_by_grader(spark: SparkSession, root: str) -> DataFrame:
    return M.trend_by_grader(_graded(spark, root))


def run_grader_predictive_power(spark: SparkSession, root: str) -> DataFrame:
    return M.grader_predictive_power(_graded(spark, root))


def run_grader_calibration_by_year(spark: SparkSession, root: str) -> DataFrame:
    return M.grader_calibration_by_year(_graded(spark, root))


# Careers ------------------------------------------------------------------------------------------

def _current(s: StudyInputs) -> DataFrame:
    return _write(s.current_seasons(), "seasons_current")


def run_career_survival(spark: SparkSession, root: str) -> DataFrame:
    return CA.career_survival(_current(StudyInputs(spark, root)))


def run_project_class_value(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    return CA.project_class_value(_current(s), s.loaded_grades())


def run_class_value_by_team(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    return CA.class_value_by_team(_current(s), s.snap_counts, s.team_codes, s.teams)


def run_link_snap_players(spark: SparkSession, root: str) -> DataFrame:
    s = StudyInputs(spark, root)
    return CA.link_snap_players(s.current_seasons(), s.snap_counts, s.team_codes)


# Model --------------------------------------------------------------------------------------------

def _model(spark: SparkSession, root: str) -> M.OutcomeModel:
    graded = _graded(spark, root)
    rows = _write(M.model_rows(graded, C.yearly_baseline_rows(graded)), "model_input")
    return M.fit_outcome_model(rows)


def run_outcome_model_coefficients(spark: SparkSession, root: str) -> DataFrame:
    return _write(_model(spark, root).coefficients(spark), "model_coefficients")


def run_outcome_model_summary(spark: SparkSession, root: str) -> DataFrame:
    return _model(spark, root).summary(spark)


def run_outcome_model_scores(spark: SparkSession, root: str) -> DataFrame:
    return _write(_model(spark, root).scores(), "model_scores")


def run_effect_ranking(spark: SparkSession, root: str) -> DataFrame:
    return M.effect_ranking(_model(spark, root).coefficients(spark))


def run_design_matrix(spark: SparkSession, root: str) -> DataFrame:
    graded = _graded(spark, root)
    rows = _write(M.model_rows(graded, C.yearly_baseline_rows(graded)), "model_input")
    return M.design_matrix(rows)


def run_fitted_vs_actual_trend(spark: SparkSession, root: str) -> DataFrame:
    return M.fitted_vs_actual_trend(_model(spark, root).scores())


def run_cohort_extent(spark: SparkSession, root: str) -> DataFrame:
    model = _model(spark, root)
    return M.cohort_extent(model.scores(), M.default_cohorts(model.rows))


# Whole study --------------------------------------------------------------------------------------

def run_draft_study_entry(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole study into a new folder; returns the stage manifest."""
    return run_study(spark, root, job_output_path(spark, "study"))


def run_study_resume_after_stop(spark: SparkSession, root: str, stop_after: str = "graded_classes") -> DataFrame:
    """Run the study up to ``stop_after``, then run it again on the same folder: the second run
    finds the committed stages, builds only the rest, and returns its manifest."""
    out = job_output_path(spark, "study")
    run_study(spark, root, out, until=stop_after)
    return run_study(spark, root, out)
