"""Spark ML transformers that build feature vectors from raw hourly rows and extract scores.

All state is held in params, which Spark ML saves as JSON. The transformers only build column
expressions, the same ones used by the extraction, so their pipelines run no Python on executors.
"""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode_outer, when

from staygrid.functions.constants import (
    constant,
    literal_struct_array,
    create_lookup_table,
    isin_literals,
)
from staygrid.functions.series import densify, flatten_window, forward_fill, impute
from staygrid.operators.cleaning import mask_outliers, zscore
from staygrid.operators.grid import collect_cells_by_slot
from staygrid.sources.tables import require_columns

# Every hourly row emits a marker cell with this name, used to derive the length of the stay.
ROW_MARKER = "bin"

# Maps each value column suffix to the suffix of its presence indicator column.
_PRESENCE_SUFFIXES = {"mean": "count", "last": "mask"}


def _make_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc)


def _parse_feature_names(features: Sequence[str]) -> list[tuple[str, str]]:
    """Split each feature name into (variable, suffix). Binary flags have an empty suffix."""
    suffixes = {*_PRESENCE_SUFFIXES, *_PRESENCE_SUFFIXES.values()}
    parts = ((name, *name.rpartition("_")) for name in features)
    return [
        (stem, suffix) if suffix in suffixes else (name, "")
        for name, stem, _, suffix in parts
    ]


class BaseTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Base class for transformers that are fully defined by their params."""

    def __init__(self, **settings):
        super().__init__()
        self._set(**settings)

    @property
    def settings(self) -> dict:
        return {param.name: value for param, value in self.extractParamMap().items()}


class SparseCellEncoder(BaseTransformer):
    """Unpivots wide hourly rows into (stay_id, bin, variable, mean, n), dropping empty cells.

    Bin width and variable merges cannot be inferred from the input, so the params record the
    expected values.
    """

    features = _make_param("features", "the columns that the rows must have")
    bin_hours = _make_param("bin_hours", "the width of the rows' bins")
    merges = _make_param(
        "merges", "the (variable, merged_into) pairs that the rows are pooled by"
    )

    def _transform(self, hourly_df: DataFrame) -> DataFrame:
        features = self.settings["features"]
        require_columns(hourly_df, ["stay_id", "bin", *features], "The model's input")
        value_exprs = {ROW_MARKER: "0"}
        for variable, suffix in _parse_feature_names(features):
            if suffix in _PRESENCE_SUFFIXES:
                is_present = f"{variable}_{_PRESENCE_SUFFIXES[suffix]} > 0"
                value_exprs[variable] = f"if({is_present}, {variable}_{suffix}, NULL)"
            elif not suffix:
                value_exprs[variable] = f"nullif({variable}, 0)"
        cells_sql = ", ".join(f"double({expr})" for expr in value_exprs.values())
        variable = constant(list(value_exprs), "array<string>")[col("slot")].alias(
            "variable"
        )
        return (
            hourly_df.selectExpr(
                "stay_id", "int(bin) AS bin", f"array({cells_sql}) AS cells"
            )
            .select("stay_id", "bin", posexplode_outer("cells").alias("slot", "mean"))
            .dropna(subset=["mean"])
            .select("stay_id", "bin", variable, "mean", lit(1).alias("n"))
        )


class OutlierFilter(BaseTransformer):
    """Drops cells that fall outside their source's outlier bounds."""

    bounds = _make_param(
        "bounds", "per source, the low and high of each bounded variable"
    )
    source = _make_param("source", "the source of the rows")

    def _transform(self, cells_df: DataFrame) -> DataFrame:
        bounds = self.settings["bounds"]
        source = self.settings["source"]
        if source not in bounds:
            raise ValueError(
                f"The model has bounds for {', '.join(bounds)}, but not for {source}"
            )
        return mask_outliers(cells_df, bounds[source])


class Standardiser(BaseTransformer):
    """Z-scores measured variables using training statistics. Findings and flags are unchanged."""

    statistics = _make_param(
        "statistics", "the mean and deviation of each measured variable"
    )

    def _transform(self, cells_df: DataFrame) -> DataFrame:
        statistics = self.settings["statistics"]
        rows = ((name, *moments) for name, moments in statistics.items())
        schema = {"variable": "string", "mean": "double", "std": "double"}
        statistics_df = create_lookup_table(cells_df.sparkSession, rows, **schema)
        scaled_df = zscore(cells_df.withColumn("given", col("mean")), statistics_df)
        mean = when(isin_literals("variable", statistics), col("mean")).otherwise(
            col("given")
        )
        return scaled_df.withColumn("mean", mean).drop("given")


class WindowAssembler(BaseTransformer):
    """Imputes missing bins and flattens each stay's observation window into (stay_id, features)."""

    features = _make_param(
        "features", "the order of the features, each of which has all its bins"
    )
    observed = _make_param("observed", "how many bins the classifier sees")
    leading_gaps = _make_param(
        "leading_gaps", "'stay_mean' or 'zero', for bins before a first value"
    )

    def _transform(self, cells_df: DataFrame) -> DataFrame:
        features = _parse_feature_names(self.settings["features"])
        n_observed_bins = self.settings["observed"]
        variables = list(
            dict.fromkeys([ROW_MARKER, *(variable for variable, _ in features)])
        )
        slots = ((variables.index(variable), suffix) for variable, suffix in features)
        fill_fn = (
            impute if self.settings["leading_gaps"] == "stay_mean" else forward_fill
        )
        series_args = ("own", "n_bins")
        series_sql = f"""CASE suffix
            WHEN 'mean' THEN {fill_fn(*series_args)}
            WHEN 'last' THEN {densify(*series_args, "cell.mean", blank="0")}
            ELSE {densify(*series_args, "1", blank="0")} END"""
        cells_sql = "transform(layout.slot, slot -> cells[slot])"
        matrix = F.expr(
            f"zip_with({cells_sql}, layout.suffix, (own, suffix) -> {series_sql})"
        )
        vector = array_to_vector(flatten_window(matrix, lit(n_observed_bins)))
        return (
            collect_cells_by_slot(cells_df, variables)
            .withColumn(
                "n_bins",
                F.expr(f"least(array_max(cells[0].bin) + 1, {n_observed_bins})"),
            )
            .withColumn(
                "layout", literal_struct_array(slots, slot="int", suffix="string")
            )
            .select("stay_id", vector.alias("features"))
        )


class PositiveProbabilityExtractor(BaseTransformer):
    """Adds a `score` column with the predicted probability of the positive class."""

    def _transform(self, predictions_df: DataFrame) -> DataFrame:
        return predictions_df.withColumn("score", vector_to_array("probability")[1])
