"""The network's latest lab results, updated incrementally as revisions arrive."""

from pyspark.sql import DataFrame

from staygrid.network.adapter import NetworkAdapter
from staygrid.network.readings import (
    REVISION_KEYS,
    SAMPLE_KEYS,
    get_latest_valid_results,
    aggregate_lab_revisions,
)
from staygrid.network.treatments import rename_stay_key
from staygrid.operators.joins import screen
from staygrid.operators.rules import match_rules
from staygrid.storage.location import Location
from staygrid.streaming.live_table import LiveTable


class LabResults(LiveTable):
    """Retains all revisions, so a result can fall back if its revision gets conflicting values."""

    key = (*SAMPLE_KEYS, "variable")
    summary_key = REVISION_KEYS
    scope = SAMPLE_KEYS

    def __init__(self, folder: Location, network: NetworkAdapter):
        super().__init__(folder)
        self.network = network

    def cohort(self) -> DataFrame:
        # The network source only records dates at year granularity.
        return self.network.stays().selectExpr(
            "stay_id", "hospitaldischargeyear AS period"
        )

    def summarise(self, stream: DataFrame) -> DataFrame:
        return aggregate_lab_revisions(
            screen(rename_stay_key(stream), self.stays), self.network.rules
        )

    def derive(self, summaries: DataFrame) -> DataFrame:
        return get_latest_valid_results(summaries, self.network.rules)

    def withdrawable(self, summaries: DataFrame) -> DataFrame:
        matched_df = match_rules(summaries, self.network.rules.of_kind("lab"), "code")
        return matched_df.selectExpr(*SAMPLE_KEYS, "target AS variable").distinct()
