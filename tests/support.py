"""Test helpers for building small input tables, querying them with DuckDB and comparing results."""

from __future__ import annotations

import csv
import io
import itertools
import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lyricmill.sources.outputs import Output
from lyricmill.sources.tables import SCHEMAS


def at(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2024-03-01 00:00 UTC."""
    return datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def create_arrow_table(rows: Iterable[Sequence | dict], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def apply_column_function(
    spark: SparkSession, function, values: Iterable, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = create_dataframe(spark, enumerate(values), f"place int, value {data_type}")
    results = df.select("place", function(F.col("value")).alias("result")).toArrow()
    return results.sort_by("place")["result"].to_pylist()


def collect_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row!r} != {expected_row!r}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_shuffle_row_counts(df: DataFrame) -> list[float]:
    """Return the row count of each shuffle stage. `df` must already have been collected."""
    counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", get_physical_plan(df, "formatted")
    )
    return [float(count) for count in counts]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_at(name: str, after: int = 0, published: bool = False) -> Iterator[None]:
    """Inject a failure into a write to the named output and assert that the job raises it.

    The first `after` writes succeed. The next fails after its files are written but before they
    are committed as the current version, or just after the commit if `published` is true.
    """
    original_publish = Output.publish
    write_counter = itertools.count()

    def publish_with_failure(output: Output, write, tag: str = "") -> str:
        if Path(output.path).name != name or next(write_counter) < after:
            return original_publish(output, write, tag)

        def write_and_fail(path: str) -> None:
            write(path)
            raise InterruptedError("stopped by the test")

        original_publish(output, write if published else write_and_fail, tag)
        raise InterruptedError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the"
    ):
        patch.setattr(Output, "publish", publish_with_failure)
        yield


def get_current_version_dir(spark: SparkSession, output_dir: Path) -> Path:
    """Return the directory of an output's current version."""
    return Path(Output(spark, str(output_dir)).current())


def read_parquet_output(spark: SparkSession, output_dir: Path) -> pa.Table:
    """Read the current version of a Parquet output with PyArrow rather than Spark."""
    return pq.read_table(get_current_version_dir(spark, output_dir))


def read_csv_output(
    spark: SparkSession, output_dir: Path
) -> tuple[list[str], list[list[str]]]:
    """Return the header and records of a CSV output, parsed with Python's `csv` module."""
    header, records = [], []
    csv.field_size_limit(2**30)
    for part_file in get_current_version_dir(spark, output_dir).glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            header, *rows = csv.reader(file, strict=True)
            records += rows
    return header, records


class Warehouse:
    """A directory of Parquet input tables."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.path = str(folder)

    @classmethod
    def create(cls, folder: Path, **tables: Iterable[Sequence | dict]) -> Warehouse:
        """Create a warehouse with the given tables. All other tables are created empty."""
        warehouse = cls(folder)
        for name in SCHEMAS:
            warehouse.add(name, tables.get(name, []))
        return warehouse

    def add(self, name: str, rows: Iterable[Sequence | dict]) -> None:
        """Append rows to a table as a new Parquet file."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, SCHEMAS[name]),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )

    def records(self, name: str) -> list[dict]:
        """Return a table's rows as dicts."""
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def query(self, sql: str, **extra_tables: pa.Table) -> pa.Table:
        """Run a DuckDB query over the warehouse tables and any `extra_tables`."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(
                    name, pq.read_table(self.folder / f"{name}.parquet")
                )
            for name, table in extra_tables.items():
                connection.register(name, table)
            return pa.table(connection.sql(sql))

    def assert_matches(
        self, actual: DataFrame, sql: str, **extra_tables: pa.Table
    ) -> None:
        """Assert that `actual` has the same columns, types and rows as the query result."""
        actual_table = actual.toArrow()
        expected_table = self.query(sql, **extra_tables)
        assert actual_table.schema.names == expected_table.schema.names
        assert actual_table.schema.types == expected_table.schema.types
        assert_rows_equal(actual_table, collect_sorted_tuples(expected_table))


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6f}" for value in row if isinstance(value, float)]
