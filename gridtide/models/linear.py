"""Linear models stored as a DataFrame with one row per group, which can be saved, loaded and joined like any table.

Each row has an `intercept` and a `coef_<input>` per numeric input. Each categorical input has a `coef_<input>`
array indexed by level and a `levels_<input>` array of the levels seen in training. Unseen levels contribute zero.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, find_in_set, get, lit, when, zeroifnull
from pyspark.sql.types import ArrayType

from gridtide.columns import quote_column_names, require_columns
from gridtide.models import least_squares
from gridtide.models.moments import Moments, solve_groups
from gridtide.operators.layout import Layout
from gridtide.sources.filesystem import exists

_COEFFICIENT_PREFIX = "coef_"


@dataclass(frozen=True)
class Design:
    """Model specification: unscaled numeric inputs, and zero-indexed categorical inputs with their cardinalities."""

    numeric: tuple[str, ...]
    categorical: Mapping[str, int] = field(default_factory=dict)
    target: str = "actual"

    @property
    def inputs(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def columns(self) -> list[str]:
        return [*self.inputs, self.target]

    @property
    def model_schema(self) -> str:
        numeric_fields = [
            f"`{_COEFFICIENT_PREFIX}{name}` double" for name in self.numeric
        ]
        categorical_fields = [
            f"`{_COEFFICIENT_PREFIX}{name}` array<double>, `levels_{name}` array<int>"
            for name in self.categorical
        ]
        return ", ".join(
            ["n_train long", "intercept double", *numeric_fields, *categorical_fields]
        )

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        """Build a matrix of the numeric inputs, the one-hot encoded categorical inputs, and the target."""
        matrix = np.zeros(
            (batch.num_rows, len(self.numeric) + sum(self.categorical.values()) + 1)
        )
        for index, name in [*enumerate(self.numeric), (-1, self.target)]:
            matrix[:, index] = batch[name].to_numpy()
        for name, block in self._blocks().items():
            matrix[:, block][np.arange(batch.num_rows), batch[name].to_numpy()] = 1
        return matrix

    def model_row(self, moments: Moments, penalty: float | np.ndarray = 0.0) -> dict:
        """Fit a model from the moments of `matrix` and return it as a row."""
        intercept, coefficients = least_squares.fit(moments, penalty)
        row = {"n_train": moments.n, "intercept": intercept}
        row |= {
            f"{_COEFFICIENT_PREFIX}{name}": value
            for name, value in zip(self.numeric, coefficients)
        }
        for name, block in self._blocks().items():
            row[f"{_COEFFICIENT_PREFIX}{name}"] = coefficients[block]
            row[f"levels_{name}"] = np.flatnonzero(moments.mean[block]).tolist()
        return row

    def _blocks(self) -> dict[str, slice]:
        """Map each categorical input to its slice of one-hot columns in `matrix`."""
        bounds = pairwise(
            accumulate(self.categorical.values(), initial=len(self.numeric))
        )
        return {name: slice(*bound) for name, bound in zip(self.categorical, bounds)}


def fit_models(
    train: DataFrame, group_keys: Sequence[str], design: Design, n_rows: int = 0
) -> DataFrame:
    """Fit one least-squares model per group. Rows must have no missing values. Parallelism scales with `n_rows`."""

    def solve(moments: Moments) -> list[dict]:
        return [design.model_row(moments)]

    df = train.select(*group_keys, *design.columns)
    return solve_groups(
        df, group_keys, design.matrix, solve, design.model_schema, n_rows
    )


def fit_ridge_models(
    train: DataFrame,
    group_keys: Sequence[str],
    design: Design,
    penalties: Sequence[float],
    n_rows: int = 0,
) -> DataFrame:
    """Fit one ridge model per group and `penalty` in a single pass over the data."""

    def solve(moments: Moments) -> list[dict]:
        return [
            {"penalty": f"{penalty:g}", **design.model_row(moments, penalty)}
            for penalty in penalties
        ]

    df = train.select(*group_keys, *design.columns)
    return solve_groups(
        df,
        group_keys,
        design.matrix,
        solve,
        f"penalty string, {design.model_schema}",
        n_rows,
    )


def model_inputs(models: DataFrame) -> list[str]:
    return [
        name.removeprefix(_COEFFICIENT_PREFIX)
        for name in models.columns
        if name.startswith(_COEFFICIENT_PREFIX)
    ]


def prediction(models: DataFrame) -> Column:
    """Build the prediction expression for rows that have been joined to `models`.

    If a model has a comma-separated `features` list, only the listed inputs need values.
    """
    total = col("intercept")
    for name in model_inputs(models):
        coef_column = f"{_COEFFICIENT_PREFIX}{name}"
        if isinstance(models.schema[coef_column].dataType, ArrayType):
            total += zeroifnull(get(coef_column, col(name).cast("int")))
        elif "features" in models.columns:
            is_used = find_in_set(lit(name), "features") > 0
            total += when(is_used, col(coef_column) * col(name)).otherwise(0.0)
        else:
            total += col(coef_column) * col(name)
    return total


def load_models(spark: SparkSession, path: str) -> DataFrame:
    if not exists(spark, path):
        raise FileNotFoundError(f"No models have been saved at {path}")
    models = spark.read.parquet(path)
    require_columns(models, ["intercept"], path)
    return models


def score(
    df: DataFrame,
    stored_models: DataFrame,
    layout: Layout,
    output_column: str,
    group_keys: Sequence[str] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Add predictions from the stored models as `output_column`. Models are per series unless `group_keys` is given.

    A `left` join keeps rows that have no matching model, with a null prediction.
    """
    require_columns(df, model_inputs(stored_models), "The table to score")
    joined = layout.attach_stored(df, stored_models, group_keys, how)
    return joined.select(
        *quote_column_names(df.columns), prediction(stored_models).alias(output_column)
    )
