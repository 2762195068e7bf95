"""Helpers for building small test tables and comparing results."""

import json
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storepulse.queries.statements import load_statement
from storepulse.sources.datasets import SCHEMAS, Datasets


def to_epoch_millis(text: str) -> int:
    """Convert an ISO timestamp string, interpreted as UTC, to epoch milliseconds."""
    return int(datetime.fromisoformat(text).replace(tzinfo=UTC).timestamp() * 1000)


def from_epoch_millis(ms: int, micros: int = 0) -> datetime:
    """Convert epoch milliseconds, plus optional microseconds, to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=ms, microseconds=micros
    )


def format_timestamp(ms: int) -> str:
    """Format epoch milliseconds in the source database's timestamp format."""
    return f"{from_epoch_millis(ms):%Y-%m-%d %H:%M:%S}"


def cells(**values: str | None) -> list[dict]:
    """Build a CDC row image from column values."""
    return [{"col_name": name, "col_value": value} for name, value in values.items()]


def change(
    entry_id: int, table: str, event_type: str, ms: int, *row_images: list[dict] | None
) -> dict:
    """Build a CDC entry for the shop database's change feed."""
    metadata = {
        "db_name": "shop",
        "table_name": table,
        "entry_type": "ROWDATA",
        "event_type": event_type,
    }
    return {
        "entry_id": entry_id,
        **metadata,
        "change_ts": from_epoch_millis(ms),
        "row_data": list(row_images),
    }


@cache
def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts; omitted columns are null. ``schema`` is DDL or a raw table name."""
    arrow_schema = _arrow_schema(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Append one Parquet file to each of the given raw tables."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        temp_path = table_dir / f"_{time.time_ns()}.parquet"
        pq.write_table(
            pa.Table.from_pylist(rows, _arrow_schema(SCHEMAS[name])), temp_path
        )
        temp_path.rename(table_dir / f"part{temp_path.name}")
    return str(folder)


class LandingZone(Datasets):
    """Raw tables that a test populates incrementally, one file at a time."""

    def deliver(self, **tables: list[dict]) -> None:
        """Append the given rows to each named table as a new file."""
        write_tables(Path(self.folder), tables)


def message(message_id: int, topic: str, broker_ts_ms: int, **fields: object) -> dict:
    """Build a topic message with ``fields`` as its JSON payload."""
    return {
        "message_id": message_id,
        "topic": topic,
        "broker_ts": from_epoch_millis(broker_ts_ms),
        "payload": json.dumps(fields),
    }


def read_table(folder: Path | str, name: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def sql(folder: Path | str, query: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB over the raw tables in a folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection.sql(query)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset, normalizing values for comparison across engines."""
    return Counter(
        _normalize_value(row)
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return float(f"{value:.11g}")
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return value


def assert_matches_sql(
    actual_df: DataFrame, folder: Path | str, query_name: str
) -> None:
    """Assert that the DataFrame has the same rows as the reference SQL, comparing only the columns the SQL returns."""
    expected = sql(folder, load_statement(query_name))
    assert_same_rows(
        to_multiset(actual_df.select(expected.columns)),
        to_multiset(expected.fetchall()),
    )


def assert_same_rows(actual: Counter, expected: Counter) -> None:
    """Assert that two multisets are equal, reporting up to five missing and five unexpected rows."""
    missing = list(expected - actual)
    unexpected = list(actual - expected)
    assert (
        not missing and not unexpected
    ), f"missing {missing[:5]}, unexpected {unexpected[:5]}"


def list_data_files(folder: Path | str) -> set[Path]:
    """Recursively list the Parquet files under a folder."""
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def run_selected_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[..., object]
) -> Iterator[dict[tuple, Future]]:
    """Call ``run_case`` concurrently with the parameters of each selected test that uses the calling module fixture.

    Jobs on tiny tables are dominated by stage scheduling overhead, so concurrency greatly reduces suite runtime.
    """
    cases = {
        tuple(item.callspec.params.values()): item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    spark = request.getfixturevalue("spark")

    def run_in_session(parameters: dict) -> object:
        spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
        return run_case(**parameters)

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            case: pool.submit(run_in_session, parameters)
            for case, parameters in cases.items()
        }
        pool.shutdown(cancel_futures=True)
