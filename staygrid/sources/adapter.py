"""What the extraction needs from a source, and how a source's stages are saved and reused."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import asdict
from functools import cached_property, wraps
from typing import ClassVar

from pyspark.sql import DataFrame

from staygrid.config import ExtractConfig
from staygrid.functions.constants import isin_literals
from staygrid.operators.aggregates import bin_mean_count
from staygrid.operators.cleaning import Bounds
from staygrid.operators.code_index import RANGE_COLUMNS, CodeIndex, strip_code_dots
from staygrid.operators.merges import PAIR_COLUMNS, aggregate_merged_variables
from staygrid.operators.sampling import split_stays
from staygrid.operators.sets import union_by_name
from staygrid.session import run_concurrently
from staygrid.sources.csv_files import read_id_list
from staygrid.sources.rule_files import RuleFiles
from staygrid.sources.rules import RuleBook
from staygrid.sources.tables import SourceTables
from staygrid.sources.user_tables import read_user_table
from staygrid.storage.location import Location
from staygrid.storage.sizes import repartition_by_input_size
from staygrid.storage.tables import StageStore, settings_key


def stage(build: Callable) -> Callable:
    """Make an adapter method return its saved table if there is one, and its plan otherwise."""

    @wraps(build)
    def saved_or_planned(adapter: "Adapter") -> DataFrame:
        name = build.__name__
        saved = adapter.store.find(name) if adapter.store else None
        if saved is not None:
            return saved
        if name not in adapter.planned:
            adapter.planned[name] = build(adapter)
        return adapter.planned[name]

    return saved_or_planned


class Adapter(ABC):
    """Presents one source's tables in the shapes that both sources share.

    Every method returns a lazy DataFrame; no stage is written until `save` is called.
    """

    name: ClassVar[str]
    # The stages that read raw tables, given the saved stays.
    source_stages: ClassVar[tuple[str, ...]]
    # Ids besides stay_id that the vital table carries.
    other_ids: ClassVar[tuple[str, ...]] = ()
    # The id that diagnoses are recorded under.
    diagnosed_id: ClassVar[str] = "stay_id"

    def __init__(
        self,
        sources: SourceTables,
        config: ExtractConfig | None = None,
        store: StageStore | None = None,
        rules: RuleBook | None = None,
    ):
        self.sources = sources
        self.config = config or ExtractConfig(source=self.name)
        self.store = store
        self.planned: dict[str, DataFrame] = {}
        self._rules = rules

    @cached_property
    def rule_files(self) -> RuleFiles | None:
        """The user's edited rules, read once so that all steps of a run see the same."""
        if not self.config.rules_dir:
            return None
        return RuleFiles.read(
            Location(self.sources.spark, self.config.rules_dir), self.name
        )

    @cached_property
    def user_tables(self) -> dict[str, DataFrame]:
        """The tables that the configuration names, by setting."""
        layouts = {"diagnosis_ranges": RANGE_COLUMNS, "variable_merges": PAIR_COLUMNS}
        return {
            setting: read_user_table(self.sources.spark, reference, columns)
            for setting, columns in layouts.items()
            if (reference := getattr(self.config, setting))
        }

    @property
    def rules(self) -> RuleBook:
        if self._rules is None:
            given = self.sources.rules
            self._rules = (
                self.rule_files.applied_to(given) if self.rule_files else given
            )
        return self._rules

    @property
    def settings(self) -> dict:
        """All that results depend on: the stages' inputs, the configuration and the rule files."""
        edits = self.rule_files and settings_key(asdict(self.rule_files))
        return self.store.settings | asdict(self.config) | {"rule_files": edits}

    @property
    def bounds(self) -> Bounds:
        """The outlier bounds in force: none if outlier removal is off."""
        if not self.config.remove_outliers:
            return {}
        return self.rules.of_kind(f"{self.name}_bound").bounds_by_target()

    @property
    def uses_cultures(self) -> bool:
        """Whether the vital table's culture columns are filled."""
        return True

    def save(self, *stages: str) -> None:
        """Save the named stages side by side, skipping those that are already finished."""
        missing = [
            name for name in dict.fromkeys(stages) if self.store.find(name) is None
        ]
        run_concurrently(
            self.sources.spark,
            lambda n: self.store.save(n, getattr(self, n)()),
            missing,
        )

    @stage
    def split(self) -> DataFrame:
        """(stay_id, split, n_stays): the one train, dev and test split that every job uses."""
        return split_stays(self.stays())

    def bins_of(self, variables: Collection[str]) -> DataFrame:
        """`bins` for a few variables. Unless saved or merged, only their own items are read."""
        if self.config.variable_merges:
            return self.bins().filter(isin_literals("variable", variables))
        narrowed = type(self)(
            self.sources, self.config, self.store, self._rules_behind(variables)
        )
        narrowed.planned["stays"] = self.stays()
        return narrowed.bins().filter(isin_literals("variable", variables))

    @abstractmethod
    def stays(self) -> DataFrame:
        """One row per cohort stay, with at least stay_id and max_bin."""

    @abstractmethod
    def screening(self) -> dict[str, DataFrame]:
        """The stays left after each criterion of the generic cohort, from 'all' to 'cohort'."""

    @abstractmethod
    def demographics(self) -> DataFrame:
        """stay_id, max_bin, numeric age, gender as M, F or Other, and mort_hosp."""

    @abstractmethod
    def static(self) -> DataFrame:
        """The source's own per-stay facts, outcomes and comorbidities."""

    @abstractmethod
    def disease_groups(self) -> DataFrame:
        """(stay_id, patient_group) for all stays, in the cohort or not."""

    @abstractmethod
    def diagnoses(self) -> DataFrame:
        """The `diagnosed_id`, icd_code and icd_version of every recorded diagnosis."""

    @abstractmethod
    def bins(self) -> DataFrame:
        """(stay_id, bin, variable, mean, n) for the bins that have readings.

        They come from the saved stages of readings, or else from one scan of each event table.
        """

    @abstractmethod
    def culture_bins(self) -> DataFrame:
        """(stay_id, bin, site and the culture findings) for the bins that have cultures."""

    @abstractmethod
    def intervals(self) -> DataFrame:
        """Treatment intervals with at least stay_id, treatment, start_bin and end_bin."""

    def _has_saved(self, *stages: str) -> bool:
        return bool(self.store) and all(
            self.store.find(name) is not None for name in stages
        )

    def _binned(self, tallies: DataFrame) -> DataFrame:
        if self.config.variable_merges:
            return aggregate_merged_variables(
                tallies, self.user_tables["variable_merges"]
            )
        return bin_mean_count(repartition_by_input_size(tallies, "stay_id", "bin"))

    def _routes(self, *routes: tuple[list[str], Callable[[], DataFrame]]) -> DataFrame:
        """Stack the readings of (kinds of rule, reader) routes, leaving out those without rules."""
        used = [(kinds, read) for kinds, read in routes if self.rules.of_kind(*kinds)]
        return union_by_name(read() for _, read in used or routes)

    @abstractmethod
    def _rules_behind(self, variables: Collection[str]) -> RuleBook:
        """All rules that have a bearing on the readings of these variables."""

    def _inputs(self, table: str) -> tuple[DataFrame, DataFrame, RuleBook]:
        """What most extractors take: a source table, the cohort's stays and the rules."""
        return self.sources.table(table), self.stays(), self.rules

    def _requested(self, cohort: DataFrame) -> DataFrame:
        """Narrow a cohort to the configured patient group, id list and diagnoses."""
        if self.config.patient_group != "generic":
            groups = self.disease_groups()
            members = groups.filter(
                groups["patient_group"] == self.config.patient_group
            )
            cohort = cohort.join(members, "stay_id", "left_semi")
        if self.config.id_list:
            listed = read_id_list(self.sources.spark, self.config.id_list).distinct()
            cohort = cohort.join(listed, "stay_id", "left_semi")
        if self.config.diagnosis_ranges:
            ranges = strip_code_dots(
                self.user_tables["diagnosis_ranges"], "first_code", "last_code"
            )
            index = CodeIndex.of_table(ranges, on=["icd_version"])
            codes = strip_code_dots(self.diagnoses(), "icd_code")
            diagnosed = index.match_codes(codes, "icd_code").select(self.diagnosed_id)
            members = cohort.join(diagnosed.distinct(), self.diagnosed_id, "left_semi")
            cohort = members.select(cohort.columns)
        return cohort
