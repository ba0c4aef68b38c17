"""Handing numeric columns to NumPy inside a task, and back."""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's code along with the tasks that use it, so that executors need no copy of this package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def array_sql(columns: Sequence[str], element: str = "DOUBLE") -> str:
    """Numeric columns as one SQL array, which reaches Python faster than they would one by one."""
    return f"array({', '.join(f'CAST({name} AS {element})' for name in columns)})"


def to_matrix(arrays: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The values of an `as_array` column, with a row for each of its rows."""
    return pc.list_flatten(arrays).to_numpy(zero_copy_only=False).reshape(-1, width)


register_pickle_by_value(__name__)
