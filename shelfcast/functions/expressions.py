"""Helpers for building SQL expression strings.

Projections over roughly sixty feature columns are written as SQL strings, because building them
from `Column` objects takes several JVM calls per expression node.
"""

from collections.abc import Mapping, Sequence
from math import isfinite


def double(value: float | None) -> str:
    """Return a SQL expression that represents this double exactly."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return f"{float(value)!r}D" if isfinite(value) else f"CAST('{value}' AS DOUBLE)"


def struct_sql(fields: Mapping[str, str]) -> str:
    return (
        f"struct({', '.join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def stack_sql(entries: Sequence[str], *columns: str) -> str:
    """Build a `stack` expression that unpivots to one row per entry. An entry has one comma-separated value per column."""
    return f"stack({len(entries)}, {', '.join(entries)}) AS ({', '.join(columns)})"


def split_codegen_methods(value: str) -> str:
    """Wrap a SQL expression in a no-op so that Spark compiles the enclosing projection as many small methods.

    Whole-stage codegen puts a projection of sixty computed columns into a single method, which the
    JVM takes tens of seconds to compile, or never compiles. Projections that contain a lambda are
    excluded from whole-stage codegen.
    """
    return f"transform(array({value}), same -> same)[0]"
