"""Shared test helpers."""

from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.queries import sql
from shelfcast.sources.files import HadoopFileSystem
from shelfcast.sources.schemas import TABLES


class Stopped(Exception):
    """Raised to simulate a process crash."""


class ReferenceRidge:
    """Ridge regression on standardised features, solved as one least-squares problem over all rows."""

    def __init__(
        self,
        train_pdf: pd.DataFrame,
        features: list[str],
        label: str = "item_cnt_day",
        penalty: float = 1.0,
    ):
        values = train_pdf[features].to_numpy(float)
        self.features, self.label = features, label
        self.means = values.mean(axis=0)
        self.intercept = train_pdf[label].mean()
        self.scales = np.where(
            values.std(axis=0) > 1e-9 * abs(self.means), values.std(axis=0), np.inf
        )
        design_matrix = np.vstack(
            [self._scaled(train_pdf), np.sqrt(penalty) * np.eye(len(features))]
        )
        self.weights = np.linalg.lstsq(
            design_matrix,
            np.append(train_pdf[label] - self.intercept, np.zeros(len(features))),
        )[0]

    def predict(self, pdf: pd.DataFrame) -> np.ndarray:
        return self.intercept + self._scaled(pdf) @ self.weights

    def rmse(self, pdf: pd.DataFrame) -> float:
        return rmse(self.predict(pdf) - pdf[self.label])

    def _scaled(self, pdf: pd.DataFrame) -> np.ndarray:
        return (pdf[self.features].to_numpy(float) - self.means) / self.scales


def rmse(errors: pd.Series) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def fail_before_publish(table_path: str, version: int) -> AbstractContextManager:
    """Simulate a crash after the data files of this table version are written but before they are published."""
    original_create_json = HadoopFileSystem.create_json

    def create_json_or_fail(fs: HadoopFileSystem, path: str, content: object) -> None:
        if path == f"{table_path}/_versions/{version:08}.json":
            raise Stopped
        original_create_json(fs, path, content)

    return patch.object(HadoopFileSystem, "create_json", create_json_or_fail)


def run_sql(query_name: str, folder: str) -> pa.Table:
    """Run one of the library's SQL queries in DuckDB against the tables in `folder`."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(folder, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(sql.build_statement(query_name)).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared within `tolerance`."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(
        expected.select(actual.column_names)
    )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            left, right = pc.list_flatten(left), pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        elif not left.equals(right):
            mismatches = [
                pair
                for pair in zip(left.to_pylist(), right.to_pylist())
                if pair[0] != pair[1]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
            )


def to_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _get_column_types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            f"list of {field.type.value_type}"
            if pa.types.is_list(field.type)
            else str(field.type)
        )
        for field in table.schema
    }


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    exact_cols = {
        field.name: table[field.name]
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    }
    float_cols = {
        field.name: table[field.name]
        for field in scalar_fields
        if field.name not in exact_cols
    }
    sort_keys = pa.table(
        exact_cols
        | {
            name: values.cast(pa.float32(), safe=False)
            for name, values in float_cols.items()
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
