"""Helpers for writing small test datasets and comparing results regardless of row order."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pagelake.sources.tables import SCHEMAS, table_path
from tests.support.pages import BASE

START_TIME = datetime(2025, 3, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

_SPARK_TYPES = {
    "bigint": "long",
    "integer": "integer",
    "double": "double",
    "boolean": "boolean",
    "varchar": "string",
    "timestamp with time zone": "timestamp",
    "list": "array",
}


def timestamp_at(**offset):
    return START_TIME + timedelta(**offset)


def stored_course(
    code, name_mk="", name_en="", professors=None, prerequisites="", content=""
):
    """Build a stored_courses row whose URL ends with the course code."""
    return {
        "row_id": 1,
        "run_id": 1,
        "course_code": code,
        "course_name_mk": name_mk,
        "course_name_en": name_en,
        "course_url": f"{BASE}/f/subject/{code}",
        "course_professors": professors,
        "course_prerequisites": prerequisites,
        "course_competence": "",
        "course_content": content,
    }


def write_parquet_file(path, table, rows):
    """Write tuples or dicts as one Parquet file with the schema of an input table."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    row_type = pa.struct([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_struct_array(pa.array(rows, row_type)), path)


def write_tables(data_dir, **rows):
    """Write all input tables to ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_parquet_file(table_path(data_dir, table), table, rows.get(table, []))
    return str(data_dir)


def read_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def to_multiset(rows):
    """Count the normalized rows of a DataFrame or iterable for order-insensitive comparison."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert not extra and not missing, f"unexpected {extra[:3]}, missing {missing[:3]}"


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.read_parquet(table_path(data_dir, table)).create_view(table)
    return connection.sql(sql)


def assert_matches_sql(schema, rows, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert schema.names == expected.columns
    assert [field.dataType.typeName() for field in schema] == [
        _SPARK_TYPES[dtype.id] for dtype in expected.types
    ]
    assert_same_rows(rows, expected.fetchall())


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime):
        return value.astimezone(UTC)
    return value
