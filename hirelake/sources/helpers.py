"""Apply a Python function row by row on the executors using an Arrow UDF."""

import inspect
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Limits the results held as Python objects, which use several times more memory than Arrow arrays.
ROWS_PER_BATCH = 32


def per_row(func: Callable, result_type: pa.DataType, column: Column) -> Column:
    """Apply ``func`` to each value of ``column``, which must not contain nulls.

    The function's module is pickled by value, so executors do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(inspect.getmodule(func))

    def apply(values: pa.Array) -> pa.Array:
        slices = (
            values.slice(start, ROWS_PER_BATCH)
            for start in range(0, len(values), ROWS_PER_BATCH)
        )
        results = [
            pa.array([func(row.as_py()) for row in rows], result_type)
            for rows in slices
        ]
        return pa.chunked_array(results, result_type).combine_chunks()

    apply.__name__ = func.__name__
    # Marked non-deterministic only to stop the optimizer from duplicating the UDF call in a filter.
    return F.arrow_udf(apply, from_arrow_type(result_type)).asNondeterministic()(column)
