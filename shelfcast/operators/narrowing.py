"""Downcast the panel to smaller data types for tools that load it into memory.

Rounding changes values, so downcasting is opt-in for every job. Values never silently overflow.
"""

from collections.abc import Sequence
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import DataFrame

from shelfcast.functions.expressions import split_codegen_methods

_INTEGER_MAX_VALUES = {
    "tinyint": 2**7 - 1,
    "smallint": 2**15 - 1,
    "int": 2**31 - 1,
    "bigint": 2**63 - 1,
}
# Upper bound on the relative error from summing the same quantities in a different order.
_SUMMATION_TOLERANCE = 1e-12


class DowncastRule(NamedTuple):
    """Cast columns matching the glob `pattern` to `data_type`. If `rounded` is set, round half to even first."""

    pattern: str
    data_type: str
    rounded: bool = True


# Target types for the panel's columns, encodings and lags. The first matching rule applies.
PANEL_DOWNCAST_RULES = (
    DowncastRule("date_block_num", "smallint", rounded=False),
    DowncastRule("*_id", "smallint", rounded=False),
    DowncastRule("item_price", "float", rounded=False),
    DowncastRule("item_cnt_day*", "smallint"),
    DowncastRule("*_sum_item_cnt_day*", "int"),
    DowncastRule("*_avg_item_cnt_day*", "float"),
    DowncastRule("warehouse_id_avg_item_price*", "float"),
    DowncastRule("item_category_id_avg_item_price*", "float"),
)


def downcast_columns(
    df: DataFrame, rules: Sequence[DowncastRule] = PANEL_DOWNCAST_RULES
) -> DataFrame:
    """Downcast every column that matches a rule. A value that does not fit its target type raises an error."""

    def build_cast_expr(name: str) -> str:
        rule = _find_matching_rule(name, rules)
        if rule is None:
            return name
        cast_expr = f"try_cast({_round_half_even(name) if rule.rounded else name} AS {rule.data_type})"
        # Wrapping the error message changes codegen for the projection and adds no cost for values that fit.
        error_message = split_codegen_methods(
            f"concat('{name} does not fit {rule.data_type}: ', {name})"
        )
        return f"coalesce({cast_expr}, if({name} IS NULL, NULL, raise_error({error_message}))) AS {name}"

    return df.selectExpr(*map(build_cast_expr, df.columns))


def downcast_to_fit(
    df: DataFrame, rules: Sequence[DowncastRule] = PANEL_DOWNCAST_RULES
) -> DataFrame:
    """Produce the same values as `downcast_columns`, but widen an overflowing integer type to the next that fits."""
    integer_rules = {
        name: rule
        for name in df.columns
        if (rule := _find_matching_rule(name, rules))
        and rule.data_type in _INTEGER_MAX_VALUES
    }
    _, *ranges = df.selectExpr(
        "count(*)", *[f"array(min({name}), max({name}))" for name in integer_rules]
    ).first()
    widened_rules = []
    for (name, rule), bounds in zip(integer_rules.items(), ranges, strict=True):
        required_max = max(
            _INTEGER_MAX_VALUES[rule.data_type], *(abs(bound or 0) for bound in bounds)
        )
        data_type = next(
            (
                data_type
                for data_type, type_max in _INTEGER_MAX_VALUES.items()
                if required_max <= type_max
            ),
            "double",
        )
        widened_rules.append(DowncastRule(name, data_type, rule.rounded))
    return downcast_columns(df, [*widened_rules, *rules])


def _round_half_even(expr: str) -> str:
    """Return SQL that rounds half to even, treating values within summation error of a half as exactly that half."""
    nearest_half = f"rint(2D * {expr}) / 2"
    return f"rint(if(abs({expr} - {nearest_half}) <= {_SUMMATION_TOLERANCE} * least(abs({expr}), 1e6), {nearest_half}, {expr}))"


def _find_matching_rule(
    name: str, rules: Sequence[DowncastRule]
) -> DowncastRule | None:
    return next((rule for rule in rules if fnmatchcase(name, rule.pattern)), None)
