"""Source adapter connecting the network's tables to its cohort, reading and treatment logic."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from staygrid.functions.times import offset_bin
from staygrid.network import cohort, readings, treatments
from staygrid.network.diagnoses import explode_diagnoses
from staygrid.operators.aggregates import (
    to_tallies,
    duplicate_aliased_readings,
    unpivot_readings,
)
from staygrid.operators.joins import restrict_to_cohort, screen
from staygrid.operators.sets import apply_cumulative_filters, union_by_name
from staygrid.sources.adapter import Adapter, stage
from staygrid.sources.rules import RuleBook


class NetworkAdapter(Adapter):
    name = "network"
    source_stages = (
        "lab_results",
        "vital_signs",
        "bedside_readings",
        "culture_bins",
        "vent_intervals",
        "drug_intervals",
        "fluid_spans",
        "comorbidities",
    )

    @stage
    def stays(self) -> DataFrame:
        patients_df = self.sources.table("unit_patient")
        return self._requested(cohort.filter_cohort(patients_df, self.config))

    def screening(self) -> dict[str, DataFrame]:
        patients_df = self.sources.table("unit_patient")
        return {
            "all": patients_df,
            **apply_cumulative_filters(
                patients_df, cohort.build_cohort_criteria(self.config)
            ),
        }

    def demographics(self) -> DataFrame:
        return self.stays().select(
            "stay_id",
            "max_bin",
            cohort.parse_age().alias("age"),
            cohort.encode_gender().alias("gender"),
            col("hosp_mort").alias("mort_hosp"),
        )

    @stage
    def comorbidities(self) -> DataFrame:
        return cohort.comorbidities(self.sources.table("unit_patient"), self.rules)

    def static(self) -> DataFrame:
        return cohort.build_static_table(self.stays(), self.comorbidities())

    def disease_groups(self) -> DataFrame:
        tables = map(
            self.sources.table, ("unit_patient", "unit_lab", "unit_treatments")
        )
        return cohort.disease_groups(*tables, self.rules)

    def diagnoses(self) -> DataFrame:
        return explode_diagnoses(self.sources.table("unit_patient"))

    @stage
    def lab_results(self) -> DataFrame:
        labs_df = treatments.rename_stay_key(self.sources.table("unit_lab"))
        return restrict_to_cohort(labs_df, self.stays(), self._current_results)

    @stage
    def vital_signs(self) -> DataFrame:
        return readings.vital_signs(*self._inputs("nursecharting"))

    @stage
    def bedside_readings(self) -> DataFrame:
        return readings.bedside_readings(*self._inputs("nursecharting"))

    @stage
    def bins(self) -> DataFrame:
        if self._has_saved("vital_signs", "bedside_readings", "lab_results"):
            vitals_df = unpivot_readings(
                self.vital_signs(), readings.SAMPLE_KEYS, readings.VITAL_SIGNS
            )
            tallies_df = to_tallies(
                union_by_name([vitals_df, self.bedside_readings(), self.lab_results()])
            )
        else:
            tallies_df = self._routes(
                (["nurse_vital", "nurse_single"], self._chart_tallies),
                (
                    ["lab"],
                    lambda: to_tallies(
                        self._current_results(self._screened("unit_lab"))
                    ),
                ),
            )
        readings_df = duplicate_aliased_readings(
            tallies_df, readings.CUFF_PRESSURES
        ).withColumn("bin", offset_bin("chartoffset", self.config.bin_hours))
        return readings.filter_to_stay_bins(self._binned(readings_df), self.stays())

    @stage
    def culture_bins(self) -> DataFrame:
        return readings.culture_bins(*self._inputs("microlab"), self.config.bin_hours)

    @stage
    def drug_intervals(self) -> DataFrame:
        return treatments.drug_intervals(
            *self._inputs("unit_treatments"), self.config.bin_hours
        )

    @stage
    def fluid_spans(self) -> DataFrame:
        treatments_df = self.sources.table("unit_treatments")
        return treatments.fluid_spans(
            treatments_df, self.stays(), self.config.bin_hours
        )

    @stage
    def vent_intervals(self) -> DataFrame:
        treatments_df = self.sources.table("unit_treatments")
        return treatments.vent_intervals(
            treatments_df, self.stays(), self.config.bin_hours
        )

    @stage
    def intervals(self) -> DataFrame:
        ventilation_df = self.vent_intervals().withColumn("treatment", lit("vent"))
        intervals_df = union_by_name(
            [self.drug_intervals(), self.fluid_spans(), ventilation_df]
        )
        return intervals_df.select("stay_id", "treatment", "start_bin", "end_bin")

    def _screened(self, table_name: str) -> DataFrame:
        return screen(
            treatments.rename_stay_key(self.sources.table(table_name)), self.stays()
        )

    def _chart_tallies(self) -> DataFrame:
        return readings.chart_tallies(self._screened("nursecharting"), self.rules)

    def _current_results(self, labs_df: DataFrame) -> DataFrame:
        return readings.get_latest_valid_results(
            readings.aggregate_lab_revisions(labs_df, self.rules), self.rules
        )

    def _rules_behind(self, variables: Collection[str]) -> RuleBook:
        # Keep all of a lab test's rules: a revision valid under any of them supersedes older ones.
        lab_codes = self.rules.of_kind("lab").for_targets(variables).values("code")
        return RuleBook(
            r for r in self.rules if r.target in variables or r.code in lab_codes
        )
