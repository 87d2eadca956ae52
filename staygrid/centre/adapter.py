"""Adapter connecting the centre's tables to its cohort, reading and treatment transformations."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from staygrid.centre import cohort, readings, treatments
from staygrid.centre.diagnoses import explode_diagnoses
from staygrid.functions.categories import recode
from staygrid.operators.aggregates import to_tallies
from staygrid.operators.sets import apply_cumulative_filters
from staygrid.sources.adapter import Adapter, stage
from staygrid.sources.rules import RuleBook
from staygrid.sources.schemas import CLINICAL_TABLES

GENDERS = {"M": "M", "F": "F"}

_CHART_TIME_KEYS = ("stay_id", "icu_intime", "charttime")


class CentreAdapter(Adapter):
    name = "centre"
    source_stages = ("chart_tallies", "lab_results", "intervals", "static")
    other_ids = ("subject_id", "hadm_id")
    diagnosed_id = "hadm_id"

    @property
    def uses_cultures(self) -> bool:
        return self.config.centre_cultures

    @stage
    def stays(self) -> DataFrame:
        icustays, admissions = map(self.sources.table, ("icustay_detail", "admissions"))
        return self._requested(cohort.filter_cohort(icustays, admissions, self.config))

    def screening(self) -> dict[str, DataFrame]:
        icustays, admissions = map(self.sources.table, ("icustay_detail", "admissions"))
        admitted = icustays.join(admissions, "hadm_id", "left_semi")
        filter_steps = apply_cumulative_filters(
            admitted, cohort.cohort_criteria(self.config)
        )
        return {"all": icustays, "admitted": admitted, **filter_steps}

    def demographics(self) -> DataFrame:
        gender = recode(col("gender"), GENDERS, "Other").alias("gender")
        return self.stays().select("stay_id", "max_bin", "age", gender, "mort_hosp")

    @stage
    def static(self) -> DataFrame:
        return cohort.build_static_table(
            self.stays(), self.sources.table("icustay_detail")
        )

    def disease_groups(self) -> DataFrame:
        tables = map(self.sources.table, CLINICAL_TABLES["centre"])
        return cohort.disease_groups(*tables, self.rules)

    def diagnoses(self) -> DataFrame:
        return explode_diagnoses(self.sources.table("admissions"))

    def vital_signs(self) -> DataFrame:
        return readings.vital_signs(*self._inputs("chartevents"))

    def lab_panels(self) -> DataFrame:
        return readings.lab_panels(*self._inputs("labevents"))

    def lab_readings(self) -> DataFrame:
        return readings.lab_readings(*self._inputs("labevents"))

    def chart_readings(self) -> DataFrame:
        return readings.chart_readings(*self._inputs("chartevents"))

    @stage
    def chart_tallies(self) -> DataFrame:
        """Compute `vital_signs` and `chart_readings` together to scan the largest table once."""
        aggregates = readings.chart_tallies(*self._inputs("chartevents"))
        return aggregates.select(
            *_CHART_TIME_KEYS, "averaged", "variable", "total", "n"
        )

    @stage
    def lab_results(self) -> DataFrame:
        """Compute `lab_panels` and `lab_readings` together to scan labevents once."""
        results = readings.lab_results(*self._inputs("labevents"))
        return results.select(
            *_CHART_TIME_KEYS, "specimen_id", "kind", "variable", "value"
        )

    @stage
    def bins(self) -> DataFrame:
        aggregates = self._routes(
            (["vital", "chart_single", "chart_extra"], self.chart_tallies),
            (["panel", "lab_extra"], lambda: to_tallies(self.lab_results())),
        )
        return self._binned(
            aggregates.withColumn("bin", readings.chart_bin(self.config.bin_hours))
        )

    @stage
    def culture_bins(self) -> DataFrame:
        return readings.culture_bins(*self._inputs("labevents"), self.config.bin_hours)

    def fluid_boluses(self) -> DataFrame:
        return treatments.fluid_boluses(*self._inputs("treatment_events"))

    def antibiotic_bins(self) -> DataFrame:
        return treatments.antibiotic_bins(
            *self._inputs("treatment_events"), self.config.bin_hours
        )

    @stage
    def intervals(self) -> DataFrame:
        inputs = self._inputs("treatment_events")
        return treatments.build_treatment_intervals(*inputs, self.config.bin_hours)

    def _rules_behind(self, variables: Collection[str]) -> RuleBook:
        # A specimen's timestamp depends on all its valid results, so any panel variable requires
        # every panel rule.
        needs_panels = bool(self.rules.of_kind("panel").for_targets(variables))
        return RuleBook(
            r
            for r in self.rules
            if r.target in variables or (needs_panels and r.kind == "panel")
        )
