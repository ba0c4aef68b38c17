"""Choose the fill values used to impute missing lags."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.percentiles import ValueCounts
from shelfcast.session import create_small_df
from shelfcast.settings import FILL_RULES, PRODUCTION_FILL_RULES, FillRules

_REPORT_SCHEMA = """column_name string, value_count bigint, null_count bigint, mean_value double, median_value double,
    fill_value double, production_fill_value double"""


def get_columns_for_method(
    method: str, columns: Sequence[str], rules: FillRules
) -> list[str]:
    """Return the columns whose first matching rule uses the given imputation method."""
    return [
        name
        for name in columns
        if next(
            (rule_method for substring, rule_method in rules if substring in name), None
        )
        == method
    ]


def resolve_fill_values(
    columns: Sequence[str], rules: FillRules, medians: Mapping[str, float]
) -> dict[str, float]:
    """Return the fill value for each column that matches a rule. A missing median defaults to 0."""
    median_fills = {
        name: medians.get(name, 0.0)
        for name in get_columns_for_method("median", columns, rules)
    }
    return (
        dict.fromkeys(get_columns_for_method("zero", columns, rules), 0.0)
        | median_fills
    )


def build_imputation_report(
    value_counts: ValueCounts, columns: Sequence[str], row_count: int
) -> DataFrame:
    """Report each column's statistics, nulls out of `row_count` rows, and default and production fill values."""
    stats_by_column = {
        name: stats for name, *stats in value_counts.summary({"median": 0.5}).collect()
    }
    medians = {name: median for name, (_, _, median) in stats_by_column.items()}
    default_fills, production_fills = (
        resolve_fill_values(columns, rules, medians)
        for rules in (FILL_RULES, PRODUCTION_FILL_RULES)
    )
    report_rows = []
    for name in columns:
        non_null_count, mean, median = stats_by_column.get(name, (0, None, None))
        report_rows.append(
            (
                name,
                non_null_count,
                row_count - non_null_count,
                mean,
                median,
                default_fills.get(name),
                production_fills.get(name),
            )
        )
    return create_small_df(value_counts.rows.sparkSession, report_rows, _REPORT_SCHEMA)
