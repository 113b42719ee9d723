"""Each report and stored-table job against its DuckDB statement over the same tables."""

import duckdb
import pytest
from compare import assert_same_rows, normalise

from thermostream.plans import batch, pipeline, sql

TABLES = ["messages", "devices", "sensor_types", "locations"]


def _normal(value):
    if getattr(value, "tzinfo", None) is not None:
        value = value.replace(tzinfo=None)
    if isinstance(value, str):
        # DuckDB shows undecodable bytes as "?", Spark as U+FFFD.
        return value.replace("\ufffd", "?")
    return normalise(value)


def _rows(rows):
    return [tuple(_normal(v) for v in row) for row in rows]


@pytest.mark.parametrize("name", sql.available())
def test_report_matches_statement(spark, data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    expected = _rows(con.execute(sql.statement(name)).fetchall())
    job = getattr(batch, name, None) or getattr(pipeline, name)
    actual = _rows(job(spark, data_dir).collect())
    assert_same_rows(actual, expected)
