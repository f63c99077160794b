"""Test helpers for sample data, DuckDB connections and row comparison."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dugout.layouts import ARCHIVED_SCHEMAS, LANDED_PAGES_SCHEMA, STORED_SCHEMAS
from dugout.operators.rows import create_local_dataframe
from dugout.session import build_session

LAYOUTS = {**STORED_SCHEMAS, **ARCHIVED_SCHEMAS, "landed_pages": LANDED_PAGES_SCHEMA}

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}


def local_session() -> SparkSession:
    spark = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def sample_rows(scale: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table_name}.parquet").to_pylist()


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a Parquet file using the table's schema. Missing columns are filled with nulls."""
    rows = list(rows)
    assert all(row.keys() <= LAYOUTS[table_name].keys() for row in rows)
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in LAYOUTS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_data_dir(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Create a data directory with one Parquet file per table. Omitted tables are written empty."""
    assert tables.keys() <= LAYOUTS.keys()
    for table_name in LAYOUTS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def write_file(path: Path, content: str | bytes) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(path)


def corrupt_file(path: Path) -> None:
    """Corrupt a file while preserving its size and timestamps, so tests can detect whether a run reads it."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def page(
    page_id: int,
    table: str,
    text: str | None,
    day: int = 16,
    minute: int = 0,
    division: str = "east",
) -> dict:
    """Build a ``landed_pages`` row for the given day in June 2018."""
    return {
        "page_id": page_id,
        "table_name": table,
        "division": division,
        "run_date": date(2018, 6, day),
        "fetched_at": datetime(2018, 6, day, 9, minute),
        "body": None if text is None else text.encode("latin-1"),
    }


@cache
def _connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return _connect(data_dir).cursor().sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def _sort_key(value: object) -> tuple:
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    return (
        (0, 0)
        if value is None
        else (1, round(value + 1e-8, 6) if isinstance(value, float) else value)
    )


def _is_close(found: object, expected: object) -> bool:
    if isinstance(found, list | tuple) and isinstance(expected, list | tuple):
        return len(found) == len(expected) and all(map(_is_close, found, expected))
    if isinstance(found, float) and isinstance(expected, float | int):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(found: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    found = sorted(to_tuples(found), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for row, expected_row in zip(found, expected, strict=False):
        assert row == expected_row or _is_close(
            row, expected_row
        ), f"found {row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query result, and return the row count."""
    found = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert found.column_names == expected.column_names
    assert [dtype.id for dtype in found.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(found, to_tuples(expected))
    return len(found)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, schema)


def plan_of(df: DataFrame) -> str:
    """Return the current physical plan, which adaptive query execution may not have finalized yet."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override the shared Spark session's configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
