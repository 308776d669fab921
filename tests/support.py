"""Test helpers for building input datasets and comparing DataFrames with expected rows."""

import json
import math
import re
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passata.sources.schemas import TABLES


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=UTC)


class Dataset:
    """A directory of Parquet input tables. ``dataset["table"]`` returns a table's rows as dicts."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._rows = cache(
            lambda table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
        )

    def __getitem__(self, table: str) -> list[dict]:
        return self._rows(table)

    def land(self, **tables: Iterable[dict]) -> "Dataset":
        """Append one Parquet file to each named table. Columns missing from a row are written as null."""
        for table, rows in tables.items():
            folder = Path(self.folder, f"{table}.parquet")
            folder.mkdir(parents=True, exist_ok=True)
            schema = to_arrow_schema(StructType.fromDDL(TABLES[table]))
            # Write to a temporary name, then rename, so a running stream never reads a partial file.
            pq.write_table(
                pa.Table.from_pylist(list(rows), schema), folder / "_unfinished"
            )
            (folder / "_unfinished").rename(folder / f"{uuid.uuid4().hex}.parquet")
        self._rows.cache_clear()
        return self

    def query(self, sql: str) -> list[dict]:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for table in Path(self.folder).glob("*.parquet"):
                connection.register(table.stem, pq.read_table(table))
            return pa.table(connection.sql(sql)).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def count_scans(folder: str, plans: Iterable[str]) -> int:
    """Count the file scans in the query plans whose path contains ``folder``."""
    return len(re.findall(rf"Location: .*/{folder}", "".join(plans)))


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[dict], as_json: Iterable[str] = ()
) -> None:
    """Assert that the rows match on the DataFrame's columns, ignoring row order.

    Double columns are compared with a tolerance, and ``as_json`` columns are compared as parsed JSON.
    """
    columns = actual.columns
    float_columns = {name for name, dtype in actual.dtypes if dtype == "double"}

    def normalize_value(name, value):
        if isinstance(value, datetime):
            return value.astimezone(UTC).isoformat()
        if name in as_json and value is not None:
            return json.dumps(json.loads(value, parse_int=float), sort_keys=True)
        return repr(value)

    def normalize_rows(rows):
        return sorted(
            (
                [
                    (name, normalize_value(name, row[name]))
                    for name in columns
                    if name not in float_columns
                ],
                [
                    (name, -math.inf if row[name] is None else float(row[name]))
                    for name in columns
                    if name in float_columns
                ],
            )
            for row in rows
        )

    actual_rows = normalize_rows(collect_rows(actual))
    expected_rows = normalize_rows(expected)
    for (actual_exact, actual_floats), (expected_exact, expected_floats) in zip(
        actual_rows, expected_rows, strict=False
    ):
        assert (
            actual_exact == expected_exact
        ), f"of {len(actual_rows)} rows, expected {len(expected_rows)}"
        for (name, a), (_, b) in zip(actual_floats, expected_floats, strict=True):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (
                name,
                a,
                b,
                actual_exact,
            )
    assert len(actual_rows) == len(expected_rows)
