"""Shared test helpers for building small tables and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane import schemas
from heliovane.plans import load_equivalent_sql

TABLES = {
    "sites": schemas.SITES,
    "archive_responses": schemas.RESPONSES,
    "raw_readings": schemas.OFFERS,
    "locations": schemas.LOCATIONS,
    "weather_hourly": schemas.READINGS,
}


def sample_folder(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def read_with_plain_spark(spark: SparkSession, path: Path | str) -> DataFrame:
    """Read a table with Spark's Parquet reader, as a consumer without this library would."""
    return spark.read.parquet(str(path))


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def started_ahead(request: pytest.FixtureRequest, work: Callable) -> Iterator[Callable]:
    """Run `work` in a thread pool with the parameters of each selected test that uses the calling module fixture.

    A single small Spark job leaves most cores idle. Yields a function that returns the result for given parameters.
    """
    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        test.callspec.params
        for test in module_tests
        if request.fixturename in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {frozenset(case.items()): pool.submit(work, **case) for case in cases}
    yield lambda **case: futures[frozenset(case.items())].result()
    pool.shutdown(cancel_futures=True)


def hour(offset: float, start: datetime = datetime(2024, 1, 1)) -> str:
    """Return the ISO timestamp string for `offset` hours after `start`."""
    return (start + timedelta(hours=offset)).isoformat(timespec="minutes")


def payload(times: Sequence[str | None], wind_speeds: Sequence[float | None]) -> str:
    """Build a synthetic archive response body with the given timestamps and wind speeds."""
    other_measures = dict.fromkeys(
        ["temperature_2m", "shortwave_radiation"], [1.0] * len(times)
    )
    return json.dumps(
        {"hourly": {"time": times, "wind_speed_10m": wind_speeds, **other_measures}}
    )


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_readings_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a readings DataFrame from (location_id, time, temperature, wind, solar) rows, with sequential IDs."""
    return make_df(
        spark,
        ((reading_id, *row) for reading_id, row in enumerate(rows, start=1)),
        schemas.READINGS,
    )


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to `folder`; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def query(sql: str, folder: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.sql(
                f"FROM read_parquet('{folder}/{name}.parquet', can_have_nan = true)"
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(plan: str, folder: str) -> pa.Table:
    return query(load_equivalent_sql(plan), folder)


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        list(zip(*table.to_pydict().values()))
        if isinstance(table, pa.Table)
        else [tuple(row) for row in table]
    )


def _sort_key(row: tuple) -> tuple:
    exact_keys = [repr(value) for value in row if not isinstance(value, float)]
    return exact_keys, [
        math.inf if math.isnan(value) else round(value, 5)
        for value in row
        if isinstance(value, float)
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order, comparing doubles with a 1e-9 tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by the non-double columns, then by the rounded double columns."""
    exact_keys = [column for column in table.columns if column.type != pa.float64()]
    keys = exact_keys + [
        pc.round(column, 5) for column in table.columns if column.type == pa.float64()
    ]
    keys = pa.table({str(index): key for index, key in enumerate(keys)})
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, plan: str, folder: str
) -> None:
    """Assert that column names, types and rows match the plan's reference SQL, with a 1e-9 tolerance for doubles."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
    ), run_reference_sql(plan, folder)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for actual_col, expected_col in zip(actual.columns, expected.columns):
        if actual_col.type == pa.float64():
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                equal_nan=True,
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~matches
            | (actual_col.is_null().to_numpy() != expected_col.is_null().to_numpy())
        )[:3]
        assert not len(
            mismatch_indices
        ), f"{collect_rows(actual.take(mismatch_indices))} is not {collect_rows(expected.take(mismatch_indices))}"
