"""Apply a numeric kernel to rows that each hold one series as arrays."""

from collections.abc import Callable, Generator, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType


def pack_days_sql(*columns: str) -> str:
    """Build the SQL that collects a series' daily ``columns`` into the array ``days``, sorted by day."""
    return f"sort_array(collect_list(struct(t, {', '.join(columns)}))) AS days"


def _to_python_value(cell: pa.Scalar) -> object:
    if isinstance(cell, pa.ListScalar) and cell.is_valid:
        return cell.values.to_numpy(zero_copy_only=False)
    return cell.as_py()


def _error_result(error: Exception) -> dict:
    if isinstance(error, MemoryError):
        raise error
    return {"message": str(error) or type(error).__name__}


def apply_kernel(
    series: DataFrame,
    kernel: Callable[..., dict | Generator],
    arg_exprs: Sequence[str],
    result_ddl: str,
    batch_runner: Callable[[Iterable[Generator]], list[dict]] | None = None,
) -> DataFrame:
    """Call ``kernel`` on the SQL expressions ``arg_exprs`` and replace ``days`` with its output columns.

    Series are processed in Arrow batches, and their partitioning is preserved. If the kernel fails
    on a series, its output columns are null and ``message`` holds the error; other series are
    unaffected. A generator kernel requires ``batch_runner``, which runs a batch's generators to
    completion.
    """
    schema = DataType.fromDDL(f"{result_ddl}, message string")
    arrow_type = to_arrow_type(schema)

    def try_kernel(*scalars: pa.Scalar) -> dict:
        try:
            return kernel(*map(_to_python_value, scalars))
        except Exception as error:
            return _error_result(error)

    def try_generator_kernel(*scalars: pa.Scalar) -> Generator:
        try:
            return (yield from kernel(*map(_to_python_value, scalars)))
        except Exception as error:
            return _error_result(error)

    @F.arrow_udf(schema)
    def series_kernel(*columns: pa.Array) -> pa.Array:
        with np.errstate(all="ignore"):
            rows = (
                batch_runner(map(try_generator_kernel, *columns))
                if batch_runner
                else list(map(try_kernel, *columns))
            )
        return pa.array(rows, arrow_type)

    # Spark never inlines or reorders generator output or a call marked nondeterministic,
    # so the arguments are evaluated once and each series is fitted once.
    arg_names = [f"_argument_{index}" for index in range(len(arg_exprs))]
    fields = ", ".join(f"{expr} AS {name}" for expr, name in zip(arg_exprs, arg_names))
    return (
        series.selectExpr("*", f"inline(array(struct({fields})))")
        .withColumn("_result", series_kernel.asNondeterministic()(*arg_names))
        .selectExpr(f"* EXCEPT (days, {', '.join(arg_names)}, _result)", "_result.*")
    )
