"""Test helpers for building small tables and comparing results."""

import math
import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime, timezone
from pathlib import Path
from zoneinfo import ZoneInfo

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from radiotrace import Study
from radiotrace.schemas import TABLE_SCHEMAS

STUDY = Study()


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def local(text):
    """Parse an ISO timestamp in the study's time zone and convert it to UTC."""
    local_time = datetime.fromisoformat(text).replace(tzinfo=ZoneInfo(STUDY.zone))
    return local_time.astimezone(timezone.utc)


def arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling omitted fields with nulls.

    ``schema`` is a DDL string or a table name from ``TABLE_SCHEMAS``.
    """
    struct = StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark, schema, rows):
    return spark.createDataFrame(
        arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def roster_rows(*entries):
    """Build roster rows from dicts of overrides. The default is a tag deployed on 1 June with no end date."""
    defaults = {"station_id": 1, "deploy_date": date(2023, 6, 1), "deploy_time": "6:00"}
    return [
        {"roster_row": i, **defaults, **entry} for i, entry in enumerate(entries, 1)
    ]


def roster_of(spark, *entries):
    return table(spark, "tag_roster", roster_rows(*entries))


def collect_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with timestamps normalized to UTC."""
    arrow = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow.columns)))


def sort_rows(rows):
    def sort_key(row):
        exact_values = [
            (v is not None, v)
            for v in row
            if not isinstance(v, float) and v is not None
        ]
        return (
            repr(exact_values),
            [round(v, 6) for v in row if isinstance(v, float)],
            repr(row),
        )

    normalized = [
        tuple(
            v.astimezone(timezone.utc) if getattr(v, "tzinfo", None) else v for v in row
        )
        for row in rows
    ]
    return sorted(normalized, key=sort_key)


def assert_rows(result, expected):
    """Assert that the rows match in any order, comparing floats with a tolerance."""
    actual = collect_rows(result)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, sql, data_dir):
    """Assert that column names, types and rows match a DuckDB query over the same tables."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_rows(actual, collect_rows(expected))


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                conn.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
        return conn.sql(sql).to_arrow_table()


def explain_plan(df):
    """Return the output of ``explain("formatted")`` as a string."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def assert_scalable(df):
    """Assert that the plan has no cross or nested-loop join, row-at-a-time Python UDF or unpartitioned window."""
    plan = explain_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\w+#\w+ (ASC|DESC))", plan
    )


def read_records(data_dir, name):
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def files_in(directory):
    """Map each file under ``directory``, recursively, to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), Path(data_dir, f"{name}.parquet"))
    return str(data_dir)


def run_checks_concurrently(request, check):
    """Run ``check(query)`` for each selected test that uses the fixture, and return futures by query.

    A small query leaves most cores idle, so this is several times faster than running serially.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(check, query) for query in queries}


@contextmanager
def every_step_scalable(spark):
    """Run ``assert_scalable`` on every DataFrame written or checkpointed, and yield their plans."""
    dataframe_cls, plans = type(spark.range(0)), []

    def with_plan_check(action):
        def wrapper(df, *args):
            assert_scalable(df)
            plans.append(explain_plan(df))
            return action(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            dataframe_cls, "write", property(with_plan_check(dataframe_cls.write.fget))
        )
        patch.setattr(
            dataframe_cls, "checkpoint", with_plan_check(dataframe_cls.checkpoint)
        )
        yield plans


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-7)
    return a == b
