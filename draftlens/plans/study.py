"""The study composed end to end, from the raw tables to the model.

``StudyInputs`` reads the six input tables of a folder, and ``ExportedInputs`` takes three of them from
exported text files instead. The ``*_table`` functions build each
intermediate table lazily from them; the job runners and the resumable study run reuse them, so a
single definition of every step serves both.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from draftlens.plans import classes as C
from draftlens.plans import grades as G
from draftlens.plans import pages as P
from draftlens.plans import seasons as S
from draftlens.plans import snaps as SN
from draftlens.plans.model import model_rows
from draftlens.sources.files import read_sheet, read_tabs
from draftlens.sources.tables import DRAFT_GRADES, PLAYER_SEASONS, SNAP_COUNTS, read_table
from draftlens.storage import job_output_path, write_table


@dataclass
class StudyInputs:
    spark: SparkSession
    root: str
    _snap_totals: DataFrame | None = field(default=None, init=False, repr=False)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def player_seasons(self) -> DataFrame:
        return self.table("player_seasons")

    @cached_property
    def snap_counts(self) -> DataFrame:
        return self.table("snap_counts")

    @cached_property
    def web_pages(self) -> DataFrame:
        return self.table("web_pages")

    @cached_property
    def draft_grades(self) -> DataFrame:
        return self.table("draft_grades")

    @cached_property
    def teams(self) -> DataFrame:
        return self.table("teams")

    @cached_property
    def team_codes(self) -> DataFrame:
        return self.table("team_codes")

    # Seasons
    def typed_seasons(self) -> DataFrame:
        return S.typed_seasons([self.player_seasons])

    def current_seasons(self) -> DataFrame:
        return S.current_seasons(self.typed_seasons())

    def class_seasons(self) -> DataFrame:
        """Current seasons with the columns that draft classes need."""
        return S.current_seasons(self.typed_seasons(), S.CLASS_SEASON_COLUMNS)

    # Snaps
    def prepared_snaps(self) -> DataFrame:
        return SN.prepared_snaps(self.snap_counts)

    def team_totals(self) -> DataFrame:
        """Team totals, from prepared snaps that are written once, as statistics are joined back to the rows."""
        return SN.team_totals(write_table(self.prepared_snaps(), job_output_path(self.spark, "snaps_prepared")))

    def snap_totals(self) -> DataFrame:
        """Team totals, written once per instance and read back, as several steps may read them."""
        if self._snap_totals is None:
            self._snap_totals = write_table(self.team_totals(), job_output_path(self.spark, "snap_totals"))
        return self._snap_totals

    def snap_shares(self) -> DataFrame:
        return SN.usage_shares(self.snap_totals())

    # Pages
    def value_chart(self) -> DataFrame:
        return P.value_chart(self.web_pages)

    # Grades
    def loaded_grades(self) -> DataFrame:
        return G.loaded_grades(self.draft_grades)

    def prepared_grades(self) -> DataFrame:
        return G.prepare_grades(self.loaded_grades(), self.teams)

    def consensus_grades(self) -> DataFrame:
        """Grades and consensus, from prepared grades that are written once, as both parts read them."""
        return G.consensus_grades(write_table(self.prepared_grades(), job_output_path(self.spark, "grades_prepared")))

    # Classes
    def priced_seasons(self) -> DataFrame:
        return C.priced_seasons(self.current_seasons(), self.value_chart())

    def enriched_seasons(self) -> DataFrame:
        return C.enrich_seasons(self.class_seasons(), self.snap_shares(), self.value_chart(), self.team_codes)

    def graded_classes(self, enriched: DataFrame | None = None, consensus: DataFrame | None = None) -> DataFrame:
        enriched = enriched if enriched is not None else self.enriched_seasons()
        consensus = consensus if consensus is not None else self.consensus_grades()
        return C.graded_classes(C.class_outcomes(enriched), consensus, C.class_draft_capital(enriched))

    def model_input(self, graded: DataFrame | None = None) -> DataFrame:
        graded = graded if graded is not None else self.graded_classes()
        return model_rows(graded, C.yearly_baseline_rows(graded))


@dataclass
class ExportedInputs(StudyInputs):
    """Inputs of a study whose grades, player seasons and snap counts are exported text files.

    ``grade_sheet`` is one sheet, ``player_tabs`` has one sheet for each tab, and ``snap_seasons`` holds one
    folder per season. ``seasons`` limits which of these are read. The other tables come from ``root``. Each
    export is parsed once and kept as a typed table.
    """

    grade_sheet: str = ""
    player_tabs: Sequence[str] = ()
    snap_seasons: str = ""
    seasons: Sequence[str] | None = None

    def _loaded(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, job_output_path(self.spark, name))

    @cached_property
    def draft_grades(self) -> DataFrame:
        return self._loaded(read_sheet(self.spark, self.grade_sheet, DRAFT_GRADES), "exported_grades")

    @cached_property
    def player_seasons(self) -> DataFrame:
        return self._loaded(read_tabs(self.spark, self.player_tabs, PLAYER_SEASONS), "exported_player_seasons")

    @cached_property
    def snap_counts(self) -> DataFrame:
        return self._loaded(read_sheet(self.spark, self.snap_seasons, SNAP_COUNTS, "season", self.seasons), "exported_snap_counts")
