"""Imputation of missing numeric values by chained regressions of each column on all the others."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    arrow_udf,
    col,
    explode,
    expr,
    get,
    map_from_arrays,
    when,
    zip_with,
)

from staylens.functions.core import typed_literal, quoted
from staylens.functions.numbers import magnitude
from staylens.models.sparse import to_arrays, to_matrix
from staylens.schema import MEASURES
from staylens.sources.store import Store

NUM_ITERATIONS = 10
# Minimal regularisation to keep the system solvable when columns are constant or duplicated.
RIDGE_PENALTY = 1e-9
# There can be 2**columns missingness patterns, and the driver collects a small matrix for each.
MAX_COLUMNS = len(MEASURES)


@dataclass
class ChainedImputer:
    """Iterative imputer holding each iteration's regressions on standardised columns.

    ``columns`` are in imputation order. ``steps[iteration, j]`` holds the coefficients that
    predict column ``j``, followed by the intercept.
    """

    columns: list[str]
    means: list[float]
    scales: list[float]
    steps: list

    @classmethod
    def fit(
        cls, rows: DataFrame, columns: Sequence[str] = MEASURES
    ) -> "ChainedImputer":
        """Fit on absolute, finite values, skipping columns that have none.

        Within a missingness pattern, every estimate is the same linear function of the observed
        values. The cross-product sums per pattern are therefore sufficient statistics, and ten
        iterations over 17 columns take two table scans instead of 170.
        """
        if len(columns) > MAX_COLUMNS:
            raise ValueError(f"At most {MAX_COLUMNS} columns can be imputed together")
        values_df = rows.select(*map(magnitude, columns)).toDF(*columns)
        stats = values_df.selectExpr(
            *[
                f"array(count({c}), avg({c}), stddev_pop({c}))"
                for c in map(quoted, columns)
            ]
        ).first()
        stats_by_completeness = sorted(
            (-count, name, mean, stddev or 1.0)
            for name, (count, mean, stddev) in zip(columns, stats, strict=True)
            if count
        )
        if not stats_by_completeness:
            return cls([], [], [], [])
        _, names, means, scales = map(list, zip(*stats_by_completeness, strict=True))
        return cls(
            names,
            means,
            scales,
            _fit_chained_regressions(
                *_compute_moments(values_df, names, means, scales)
            ).tolist(),
        )

    def transform(self, rows: DataFrame) -> DataFrame:
        """Convert the fitted columns to absolute doubles and impute only the missing values."""
        if not self.columns:
            return rows
        means, scales, steps = map(np.array, (self.means, self.scales, self.steps))

        @arrow_udf("array<double>")
        def impute(batch: pa.Array) -> pa.Array:
            values = to_matrix(batch, len(means))
            estimates = _impute_batch((values - means) / scales, steps) * scales + means
            return to_arrays(np.where(np.isnan(values), estimates, values))

        inputs = array(*map(magnitude, self.columns)).cast("array<double>")
        imputed = {name: get("_filled", i) for i, name in enumerate(self.columns)}
        return (
            rows.withColumn("_filled", impute(inputs))
            .withColumns(imputed)
            .drop("_filled")
        )

    def filled_cells(self, imputed_df: DataFrame, row_key: str) -> DataFrame:
        """Return one row per imputed value. ``gaps`` must have been added before imputation."""
        names = typed_literal(self.columns, "array<string>")
        values = map_from_arrays(names, array(*self.columns).cast("array<double>"))
        cells_df = imputed_df.withColumn(
            "column_name", explode(array_intersect("gaps", names))
        )
        return cells_df.select(
            row_key, "column_name", values[col("column_name")].alias("filled_value")
        )

    def save(self, store: Store) -> None:
        """Save the fitted imputer to the store."""
        store.write_record("imputer", asdict(self))

    @classmethod
    def load(cls, store: Store) -> "ChainedImputer":
        """Load a fitted imputer from the store."""
        return cls(**store.read_record("imputer"))


def impute_measures(bookings: DataFrame, imputer: ChainedImputer) -> DataFrame:
    """Convert all measures to absolute doubles and impute those the imputer was fitted on."""
    unfitted_names = [name for name in MEASURES if name not in imputer.columns]
    unfitted_exprs = {name: magnitude(name).cast("double") for name in unfitted_names}
    return imputer.transform(bookings).withColumns(unfitted_exprs)


def with_missing_column_names(
    rows: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Add ``gaps``: the names of the columns in which the row is null or not finite."""
    names = typed_literal(columns, "array<string>")
    values = array(*map(magnitude, columns))
    missing_names = zip_with(
        names, values, lambda name, value: when(value.isNull(), name)
    )
    return rows.withColumn("gaps", array_compact(missing_names))


def _compute_moments(
    values_df: DataFrame, names: list[str], means: list[float], scales: list[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's missing-column mask and cross-product sums after mean imputation."""
    size = len(names) + 1
    scaled_exprs = [
        f"coalesce(({quoted(name)} - {mean!r}D) / {scale!r}D, 0D) AS z{j}"
        for j, (name, mean, scale) in enumerate(zip(names, means, scales, strict=True))
    ]
    pattern_expr = " + ".join(
        f"if({quoted(n)} IS NULL, {2**j}, 0)" for j, n in enumerate(names)
    )
    upper = np.triu_indices(size)
    sum_exprs = ", ".join(f"sum(products[{i}])" for i in range(len(upper[0])))
    pattern_sums = (
        values_df.selectExpr(
            *scaled_exprs, f"1D AS z{size - 1}", f"{pattern_expr} AS pattern"
        )
        .mapInArrow(_batch_moments, "pattern int, products array<double>")
        .groupBy("pattern")
        .agg(expr(f"array({sum_exprs}) AS sums"))
        .toArrow()
        .sort_by("pattern")
    )
    sums = to_matrix(pattern_sums["sums"].combine_chunks(), len(upper[0]))
    moments = np.zeros((len(pattern_sums), size, size))
    moments[:, upper[0], upper[1]] = moments[:, upper[1], upper[0]] = sums
    missing_mask = (
        pattern_sums["pattern"].to_numpy()[:, None] >> np.arange(size - 1) & 1
    )
    return missing_mask.astype(bool), moments


def _batch_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the cross-product sums of the value columns per batch and ``pattern``.

    Spark skips codegen for an aggregate with this many sums, so it should not process every row.
    """
    for batch in filter(len, batches):
        *columns, patterns = (
            column.to_numpy() for column in batch.sort_by("pattern").columns
        )
        patterns, offsets = np.unique(patterns, return_index=True)
        upper = np.triu_indices(len(columns))
        sums = [
            (rows.T @ rows)[upper]
            for rows in np.split(np.column_stack(columns), offsets[1:])
        ]
        yield pa.record_batch(
            [patterns, to_arrays(np.array(sums))], ["pattern", "products"]
        )


def _fit_chained_regressions(
    missing_mask: np.ndarray, moments: np.ndarray
) -> np.ndarray:
    """Fit the chained regressions, updating ``moments`` in place as the estimates change."""
    num_cols = missing_mask.shape[1]
    steps = np.zeros((NUM_ITERATIONS, num_cols, num_cols + 1))
    for iteration, j in np.ndindex(NUM_ITERATIONS, num_cols):
        missing = missing_mask[:, j]
        predictors = np.arange(num_cols + 1) != j
        observed = moments[~missing].sum(axis=0)
        gram = observed[np.ix_(predictors, predictors)] + RIDGE_PENALTY * observed[
            -1, -1
        ] * np.eye(num_cols)
        coefficients = steps[iteration, j]
        coefficients[predictors] = np.linalg.solve(gram, observed[predictors, j])
        products = moments[missing] @ coefficients
        products[:, j] = products @ coefficients
        moments[missing, j, :] = moments[missing, :, j] = products
    return steps


def _impute_batch(scaled: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Impute the NaNs in a batch of standardised rows using the fitted regressions."""
    missing = [np.flatnonzero(np.isnan(column)) for column in scaled.T]
    imputed = np.column_stack([np.nan_to_num(scaled), np.ones(len(scaled))])
    for regressions in steps:
        for j, coefficients in enumerate(regressions):
            imputed[missing[j], j] = (imputed[missing[j]] * coefficients).sum(axis=1)
    return imputed[:, :-1]
