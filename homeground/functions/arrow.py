"""Turn a function on Arrow arrays into a column function."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from homeground.functions import ColumnOrName
from homeground.kernels.batches import slices
from homeground.session import limit_arrow_batches, ship_package

# An executor runs a worker per core and Python step, and each keeps the memory that its largest batch took.
BYTES_PER_BATCH = 1 << 20
# Arithmetic on shapes takes twenty times the size of its input, or more.
BYTES_PER_CALL = 384 << 10


def arrow_function(
    return_type: str, bytes_per_call: int = BYTES_PER_CALL
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Decorator: positional arguments become columns and keyword arguments stay plain values.

    The function gets a batch in slices of `bytes_per_call`, so it must treat each row on its own.

    The UDF is declared nondeterministic although it is not. Otherwise Spark copies the call into
    every filter on its result, and runs it once for each copy.
    """

    def decorate(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        @wraps(function)
        def column_function(*columns: ColumnOrName, **options: object) -> Column:
            def run(*arrays: pa.Array) -> pa.Array:
                results = (
                    function(*part, **options)
                    for part in slices(arrays, bytes_per_call)
                )
                return pa.concat_arrays([result.cast(arrow_type) for result in results])

            run.__name__ = function.__name__.lstrip("_")
            spark = SparkSession.active()
            arrow_type = to_arrow_type(DataType.fromDDL(return_type))
            ship_package(spark)
            limit_arrow_batches(spark, max(BYTES_PER_BATCH, bytes_per_call))
            return F.arrow_udf(run, return_type).asNondeterministic()(*columns)

        return column_function

    return decorate
