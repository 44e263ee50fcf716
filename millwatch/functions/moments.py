"""Mergeable summary statistics, stored as a struct of count, mean, m2, min and max.

``m2`` is the sum of squared deviations from the mean. Summaries are only merged, never subtracted
(Chan, Golub and LeVeque, 1979), so outliers leave no residual rounding error and constant inputs
have an exact mean and zero variance. The summary of an empty input is null.

The formulas are SQL templates, so arguments are column names or other SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr

TYPE = "STRUCT<count: BIGINT, mean: DOUBLE, m2: DOUBLE, min: DOUBLE, max: DOUBLE>"
FIELDS = ("count", "mean", "m2", "min", "max")

# Rounding error can give constant inputs a mean outside [min, max] and a nonzero variance.
_SUMMARY_SQL = """IF({count} > 0, struct(
    {count} AS count,
    least(greatest({sum} / {count}, {min}), {max}) AS mean,
    IF({min} = {max}, 0D, {m2}) AS m2,
    {min} AS min,
    {max} AS max
), NULL)"""

_MERGE_SQL = """CASE WHEN {a} IS NULL THEN {b} WHEN {b} IS NULL THEN {a} ELSE struct(
    {a}.count + {b}.count AS count,
    {a}.mean + ({b}.mean - {a}.mean) * ({b}.count / ({a}.count + {b}.count)) AS mean,
    {a}.m2 + {b}.m2 + ({b}.mean - {a}.mean) * ({b}.mean - {a}.mean)
        * {a}.count * ({b}.count / ({a}.count + {b}.count)) AS m2,
    least({a}.min, {b}.min) AS min,
    greatest({a}.max, {b}.max) AS max
) END"""


@dataclass(frozen=True)
class _Aggregation:
    """SQL templates for built-in aggregates over an input ``x`` and for deriving m2 from them."""

    terms: dict[str, str]
    m2: str

    def per_group(self, x: str) -> Column:
        return self._summary(
            {name: term.format(x=x) for name, term in self.terms.items()}
        )

    def per_frame(
        self, df: DataFrame, name: str, x: str, window: WindowSpec
    ) -> DataFrame:
        window_cols = {
            f"{name}_{key}": expr(term.format(x=x)).over(window)
            for key, term in self.terms.items()
        }
        summary = self._summary(dict(zip(self.terms, window_cols)))
        return df.withColumns(window_cols).withColumn(name, summary).drop(*window_cols)

    def _summary(self, terms: dict[str, str]) -> Column:
        return expr(_SUMMARY_SQL.format(m2=self.m2.format(**terms), **terms))


_VALUE_AGGREGATION = _Aggregation(
    {
        "count": "count({x})",
        "sum": "sum({x})",
        "variance": "var_pop({x})",
        "min": "min({x})",
        "max": "max({x})",
    },
    m2="{variance} * {count}",
)

# Spark has no weighted variance, but its covariance is numerically stable, and for k summaries
# sum(w * (x - mean)^2) = k * (cov(w * x, x) - mean * cov(w, x)).
_SUMMARY_AGGREGATION = _Aggregation(
    {
        "parts": "count({x}.mean)",
        "count": "sum({x}.count)",
        "sum": "sum({x}.count * {x}.mean)",
        "within": "sum({x}.m2)",
        "cov_total": "covar_pop({x}.count * {x}.mean, {x}.mean)",
        "cov_weight": "covar_pop({x}.count, {x}.mean)",
        "min": "min({x}.min)",
        "max": "max({x}.max)",
    },
    m2="{within} + greatest({parts} * ({cov_total} - {sum} / {count} * {cov_weight}), 0D)",
)


def summarize(value: str) -> Column:
    """Aggregate a group's values into a summary. Nulls are skipped."""
    return _VALUE_AGGREGATION.per_group(value)


def merge_summaries(summary: str) -> Column:
    """Aggregate a group's summaries into one. Nulls are skipped."""
    return _SUMMARY_AGGREGATION.per_group(summary)


def with_window_summary(
    df: DataFrame, name: str, value: str, window: WindowSpec
) -> DataFrame:
    """Add a column that computes `summarize` over a window frame."""
    return _VALUE_AGGREGATION.per_frame(df, name, value, window)


def with_merged_summaries(
    df: DataFrame, name: str, summary: str, window: WindowSpec
) -> DataFrame:
    """Add a column that computes `merge_summaries` over a window frame."""
    return _SUMMARY_AGGREGATION.per_frame(df, name, summary, window)


def merge(left: str, right: str) -> Column:
    """Merge two summaries, either of which may be null."""
    return expr(_MERGE_SQL.format(a=left, b=right))


def std_dev(summary: str) -> Column:
    """Return the population standard deviation of a summary."""
    return expr(f"sqrt({summary}.m2 / {summary}.count)")


def statistics(summary: str) -> dict[str, Column]:
    """Expand a summary into count, mean, min, max and std_dev columns."""
    columns = {
        name: expr(f"{summary}.{name}") for name in ("count", "mean", "min", "max")
    }
    return {**columns, "std_dev": std_dev(summary)}
