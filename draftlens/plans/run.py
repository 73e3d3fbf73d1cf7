"""The whole study as one resumable run, from the raw tables to the model's outputs.

Every stage writes its table under ``<out>/<stage>/`` and is committed by Spark's ``_SUCCESS``
marker. Stages read their inputs back from the committed tables of earlier stages, so each stage
starts from a short lineage and a lost executor only repeats tasks of the running stage. Running the
study again on the same folder skips every committed stage and redoes only the unfinished ones, so a
run stopped at any point (``until`` stops it on purpose) finishes with the same tables as a clean run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.plans import classes as C
from draftlens.plans import seasons as S
from draftlens.plans import snaps as SN
from draftlens.plans.model import fit_outcome_model, model_rows
from draftlens.plans.study import StudyInputs
from draftlens.storage import stage_table

# Stages in run order; each names the table it writes.
STAGES = [
    "seasons_current",
    "snap_totals",
    "snaps",
    "value_chart",
    "seasons_enriched",
    "classes",
    "grades_with_consensus",
    "graded_classes",
    "model_input",
    "model_coefficients",
    "model_summary",
    "model_scores",
]

MANIFEST_SCHEMA = "stage string, position int, path string, ran_now boolean, n_rows bigint"


def run_study(spark: SparkSession, root: str, out: str, until: str | None = None) -> DataFrame:
    """Run (or resume) the study on the tables under ``root``, writing stage tables under ``out``.

    Returns a manifest with one row per stage reached: its folder, whether it ran now or was already
    committed, and its row count. ``until`` names the last stage to run.
    """
    if until is not None and until not in STAGES:
        raise ValueError(f"unknown stage {until!r}; stages are {STAGES}")
    inputs = StudyInputs(spark, root)
    tables: dict[str, DataFrame] = {}
    manifest: list[tuple] = []
    model = None

    def fitted():
        nonlocal model
        if model is None:
            model = fit_outcome_model(tables["model_input"])
        return model

    # Later stages read every table whole, so none is split into folders, for which all its rows would be sorted.
    builders: dict[str, Callable[[], DataFrame]] = {
        "seasons_current": inputs.current_seasons,
        "snap_totals": inputs.team_totals,
        "snaps": lambda: SN.usage_shares(tables["snap_totals"]),
        "value_chart": inputs.value_chart,
        "seasons_enriched": lambda: C.enrich_seasons(
            tables["seasons_current"].select(*S.CLASS_SEASON_COLUMNS), tables["snaps"], tables["value_chart"], inputs.team_codes
        ),
        "classes": lambda: C.class_outcomes(tables["seasons_enriched"]),
        "grades_with_consensus": inputs.consensus_grades,
        "graded_classes": lambda: C.graded_classes(
            tables["classes"], tables["grades_with_consensus"], C.class_draft_capital(tables["seasons_enriched"])
        ),
        "model_input": lambda: model_rows(tables["graded_classes"], C.yearly_baseline_rows(tables["graded_classes"])),
        "model_coefficients": lambda: fitted().coefficients(spark),
        "model_summary": lambda: fitted().summary(spark),
        "model_scores": lambda: fitted().scores(),
    }
    base = out.rstrip("/")
    for position, stage in enumerate(STAGES, start=1):
        table, ran = stage_table(spark, f"{base}/{stage}", builders[stage])
        tables[stage] = table
        manifest.append((stage, position, f"{base}/{stage}", ran, table.count()))
        if stage == until:
            break
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)


def committed_stages(manifest: DataFrame) -> DataFrame:
    """Stages of a manifest that were already committed before this run."""
    return manifest.where(~F.col("ran_now"))
