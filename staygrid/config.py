"""Extraction settings and prediction task definitions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from staygrid.layout import SOURCES

PATIENT_GROUPS = ("generic", "sepsis_3", "arf", "shock", "copd", "chf")
EXIT_POINTS = ("raw", "outlier_removal", "impute", "all")
OUTCOMES = ("hosp_mort", "arf", "shock")

EXTRACT_CHOICES = {
    "source": SOURCES,
    "patient_group": PATIENT_GROUPS,
    "exit_point": EXIT_POINTS,
    "normalise_by": ("centre", "own"),
    "fit_on": ("cohort", "train"),
    "leading_gaps": ("stay_mean", "zero"),
}


def _validate_choice(setting: str, value: str, choices: Sequence[str]) -> str:
    if value.lower() not in choices:
        raise ValueError(
            f"Unknown {setting} {value!r}; choose one of {', '.join(choices)}"
        )
    return value.lower()


@dataclass(frozen=True)
class ExtractConfig:
    """Cohort selection and preprocessing settings. Choice values are case-insensitive.

    Attributes:
        source: 'centre' (one hospital, timestamps) or 'network' (many hospitals, minute offsets).
        age_min: Minimum age for inclusion in the cohort, in years.
        los_min: Minimum length of stay, in hours.
        los_max: Maximum length of stay, in hours. Also limits the number of bins per stay.
        first_only: Whether to include only each patient's first ICU stay for the centre. The
            network does not link a patient's stays, so all of them are included.
        patient_group: 'generic' for all patients, or a disease group.
        id_list: Path to a CSV file whose stay_id column further filters the cohort.
        diagnosis_ranges: A table (icd_version, first_code, last_code) that filters the cohort to
            stays with a diagnosis in any range: a CSV path, a JSON file or a catalog name.
        bin_hours: Width of a time bin, in hours.
        variable_merges: A table (variable, merged_into) of variables to merge. Accepts the same
            formats as `diagnosis_ranges`.
        rules_dir: A directory of JSON files that override the outlier bounds, the culture sites
            and the vital table's column order.
        centre_cultures: Whether to populate the centre's culture columns from microbiology rows.
        exit_point: Last step to run: 'raw', 'outlier_removal', 'impute' or 'all' (the split).
        remove_outliers: Whether to treat implausible bin means as missing.
        normalise_by: Which statistics normalise the network: those of the 'centre', or its 'own'.
        statistics_dir: A directory of saved statistics to use instead, e.g. from an earlier study.
        fit_on: Whether to fit statistics on the whole 'cohort' or on 'train' stays only.
        leading_gaps: How to impute bins before a variable's first value: 'stay_mean', which uses
            future values, or 'zero' (the population mean), which does not.
    """

    source: str = "centre"
    age_min: int = 18
    los_min: int = 24
    los_max: int = 240
    first_only: bool = True
    patient_group: str = "generic"
    id_list: str | None = None
    diagnosis_ranges: str | None = None
    bin_hours: int = 1
    variable_merges: str | None = None
    rules_dir: str | None = None
    centre_cultures: bool = False
    exit_point: str = "all"
    remove_outliers: bool = True
    normalise_by: str = "centre"
    statistics_dir: str | None = None
    fit_on: str = "cohort"
    leading_gaps: str = "stay_mean"

    def __post_init__(self):
        for setting, choices in EXTRACT_CHOICES.items():
            object.__setattr__(
                self,
                setting,
                _validate_choice(setting, getattr(self, setting), choices),
            )
        if not isinstance(self.bin_hours, int) or self.bin_hours < 1:
            raise ValueError("bin_hours must be a whole number of hours, at least 1")
        if not 0 <= self.los_min <= self.los_max:
            raise ValueError("The stay limits must satisfy 0 <= los_min <= los_max")

    @property
    def fits_statistics(self) -> bool:
        """Whether the run fits its own normalisation statistics instead of loading saved ones."""
        return self.statistics_dir is None and self.normalise_by in (self.source, "own")

    def reaches(self, step: str) -> bool:
        """Return whether the run includes the given step."""
        return EXIT_POINTS.index(self.exit_point) >= EXIT_POINTS.index(step)

    def stage_settings(self) -> dict:
        """Return the settings that determine the output of the source stages."""
        return {
            "source": self.source,
            "patient_group": self.patient_group,
            "age_min": self.age_min,
            "los_min": self.los_min,
            "los_max": self.los_max,
            "bin_hours": self.bin_hours,
            "first_only": self.first_only,
            "id_list": self.id_list,
            "diagnosis_ranges": self.diagnosis_ranges,
            "variable_merges": self.variable_merges,
        }

    def statistics_settings(self) -> dict:
        """Return the settings that determine the normalisation statistics."""
        return {
            **self.stage_settings(),
            "remove_outliers": self.remove_outliers,
            "rules_dir": self.rules_dir,
            "fit_on": self.fit_on,
        }


@dataclass(frozen=True)
class TaskSpec:
    """A task that predicts `outcome` from the first `observed` bins, after a gap of `gap` bins."""

    outcome: str
    observed: int
    gap: int

    def __post_init__(self):
        object.__setattr__(
            self, "outcome", _validate_choice("outcome", self.outcome, OUTCOMES)
        )
        if self.observed < 1 or self.gap < 0:
            raise ValueError(
                "A task observes at least one bin, and its gap is not negative"
            )

    @classmethod
    def named(cls, name: str) -> "TaskSpec":
        """Parse a task name such as 'shock_12h_gap6h'."""
        match = re.fullmatch(r"(\w+)_(\d+)h_gap(\d+)h", name)
        if match is None:
            raise ValueError(f"{name!r} is not a task name such as 'shock_12h_gap6h'")
        return cls(match[1], int(match[2]), int(match[3]))

    @property
    def name(self) -> str:
        return f"{self.outcome}_{self.observed}h_gap{self.gap}h"

    @property
    def horizon(self) -> int:
        """The earliest allowed onset bin for the outcome."""
        return self.observed + self.gap


DEFAULT_CONFIG = ExtractConfig()

# Avoids data leakage: features never depend on later bins or on statistics from test stays.
LEAK_FREE_CONFIG = ExtractConfig(
    exit_point="impute", fit_on="train", leading_gaps="zero"
)

MORTALITY_24H = TaskSpec("hosp_mort", 24, 4)
MORTALITY_48H = TaskSpec("hosp_mort", 48, 6)
ARF_2H = TaskSpec("arf", 2, 4)
ARF_6H = TaskSpec("arf", 6, 4)
SHOCK_2H = TaskSpec("shock", 2, 4)
SHOCK_6H = TaskSpec("shock", 6, 4)

BENCHMARK_TASKS = (MORTALITY_24H, ARF_2H, ARF_6H, SHOCK_2H, SHOCK_6H)
BASELINES = ("lr", "rf")
