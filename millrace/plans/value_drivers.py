"""Inputs of the customer-value models: one row per customer with a value.

Customer value comes from the bet table; the drivers come from the customer
table. Both are keyed by customer id, so the join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.rules import case_map
from millrace.operators.stats import OlsResult, corr_with_levels, fit_ols, level_moments

# Customer type codes used as a numeric driver; any other type is 0.
TYPE_CODES = {"type1": 1, "type2": 2}

BASE_MEASURES = [
    "customer_age",
    "customer_type_numeric",
    "customer_income",
    "customer_since_years",
    "household_size",
]

COLOR_MEASURES = ["customer_age", "customer_since", "customer_income"]


def value_driver_data(customers: DataFrame, values: DataFrame) -> DataFrame:
    """Customers joined to their value, with the numeric type code and tenure year."""
    return customers.join(values, "customer_id").select(
        "customer_id",
        F.col("customer_age").cast("double"),
        case_map("customer_type", TYPE_CODES, 0).cast("double").alias("customer_type_numeric"),
        F.col("customer_income").cast("double"),
        F.col("customer_since").cast("double").alias("customer_since_years"),
        F.col("customer_since").cast("double"),
        F.col("household_size").cast("double"),
        F.col("mode_color"),
        F.col("customer_value").cast("double"),
    )


def indicator_levels(df: DataFrame, column: str) -> list[str]:
    """Distinct non-null values in code point order, less the first: those that get an indicator."""
    found = df.select(column).dropna().distinct().collect()
    return sorted((r[0] for r in found), key=lambda s: s.encode("utf-8"))[1:]


def one_hot(df: DataFrame, column: str):
    """A 0/1 indicator column for each of :func:`indicator_levels`. Null gives all zeros.

    Spark column names ignore case, so ``Blue`` and ``blue`` get positional column
    names; the returned labels map each column to its display name ``<column>_<value>``.
    Returns the frame, the indicator columns and the labels. Models of many levels use
    :func:`by_color_fit` and :func:`by_color_correlation`, which build no columns.
    """
    levels = indicator_levels(df, column)
    names = [f"_{column}_level_{i}" for i in range(len(levels))]
    labels = {n: f"{column}_{v}" for n, v in zip(names, levels)}
    out = df.withColumns(
        {n: F.coalesce((F.col(column) == F.lit(v)).cast("double"), F.lit(0.0)) for n, v in zip(names, levels)}
    )
    return out, names, labels


def by_color_fit(data: DataFrame) -> OlsResult:
    """Regression of the value on age, tenure year, income and colour indicators."""
    levels = indicator_levels(data, "mode_color")
    labels = [f"mode_color_{v}" for v in levels]
    found = level_moments(data, [*COLOR_MEASURES, "customer_value"], "mode_color", levels, labels)
    return fit_ols(found, "customer_value", [*COLOR_MEASURES, *labels])


def by_color_correlation(data: DataFrame) -> DataFrame:
    """Correlations among age, tenure year, income, the value and the colour indicators."""
    levels = indicator_levels(data, "mode_color")
    return corr_with_levels(
        data, [*COLOR_MEASURES, "customer_value"], "mode_color", levels, [f"mode_color_{v}" for v in levels]
    )
