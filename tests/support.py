"""Test helpers for building input tables and comparing results."""

import csv
import datetime
import json
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tillwire.sources.schemas import TABLE_SCHEMAS

START_DATE = datetime.date(2017, 1, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "array<double>": pa.list_(pa.float64()),
}


def day(offset: int) -> datetime.date:
    return START_DATE + datetime.timedelta(days=offset)


def build_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables as Parquet, filling omitted trailing columns with nulls."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def add_row_ids(rows: Iterable[Sequence]) -> list[tuple]:
    return [(row_id, *row) for row_id, row in enumerate(rows, 1)]


def read_table_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(folder, f"{name}.parquet")).exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_daily_series(
    folder: str, table: str, keys: Sequence[str]
) -> dict[tuple, list[tuple]]:
    """Return each series' (date, sales, promotions) in date order, aggregated in plain Python."""
    rows_by_key = defaultdict(list)
    for row in read_table_rows(folder, table):
        group_key = tuple(row[column] for column in (*keys, "date"))
        if None not in group_key:
            rows_by_key[group_key].append(row)
    series = defaultdict(list)
    for group_key, group in sorted(rows_by_key.items()):
        amounts = [row.get("sales") or 0.0 for row in group]
        sales = round(sum(amount for amount in amounts if not math.isnan(amount)), 9)
        promotions = sum(row["onpromotion"] or 0 for row in group)
        series[group_key[:-1]].append((group_key[-1], sales, promotions))
    return dict(series)


def read_csv_records(folder: Path, encoding: str = "utf-8") -> list[dict]:
    """Read a folder's CSV part files in file order, using a parser independent of Spark."""
    records = []
    for path in sorted(folder.rglob("part-*.csv")):
        with path.open(encoding=encoding, newline="") as file:
            records += csv.DictReader(file)
    return records


def read_json_records(folder: Path) -> list[dict]:
    def reject_non_finite(constant: str) -> None:
        raise ValueError(f"{constant} is not valid JSON")

    lines = (
        line
        for path in sorted(folder.glob("*.json"))
        for line in path.read_text().splitlines()
    )
    return [json.loads(line, parse_constant=reject_non_finite) for line in lines]


def macro_f1(pairs: Sequence[tuple]) -> float:
    """Compute the macro F1 score of (actual, predicted) pairs."""
    classes = {label for pair in pairs for label in pair}
    scores = [
        2 * pairs.count((label, label)) / sum(pair.count(label) for pair in pairs)
        for label in classes
    ]
    return sum(scores) / len(scores)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert rows match in any order, within float tolerance. Non-float values must identify each row."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        return sorted(
            map(tuple, rows),
            key=lambda row: [
                repr(value) for value in row if not isinstance(value, float | list)
            ],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r:.600} is not {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def split_eligible_series(
    folder: str,
    keys: Sequence[str],
    min_days: int = 1,
    holdout: int = 14,
    keep_zero_days: bool = False,
) -> dict[tuple, tuple[list[tuple], list[tuple]]]:
    """Return the training and holdout days of each series eligible for modelling."""
    splits = {}
    for key, days in read_daily_series(folder, "sales_history", keys).items():
        days = [record for record in days if keep_zero_days or record[1] != 0]
        n_train = len(days) - holdout
        if n_train >= min_days and all(sales > -1 for _, sales, _ in days[:n_train]):
            splits[key] = days[:n_train], days[n_train:]
    return splits


def get_sales_values(days: Sequence[tuple]) -> list[float]:
    return [sales for _, sales, _ in days]


def assert_near_quantile(
    estimate: float | None, values: Sequence[float], q: float
) -> None:
    """Assert that the estimate is an observed value with a rank error of at most 1%."""
    if not values:
        assert estimate is None
        return
    assert estimate in values
    assert sum(value < estimate for value in values) <= (q + 0.01) * len(values) + 1
    assert sum(value <= estimate for value in values) >= (q - 0.01) * len(values) - 1
