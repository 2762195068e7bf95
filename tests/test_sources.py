"""Tests for output tables, the user source and the shared folder for intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from storepulse.functions.times import HOUR
from storepulse.operators.calendar import Period, Periods
from storepulse.operators.graph import find_nearest_sources
from storepulse.session import materialize, get_shared_folder
from storepulse.sources.tables import HistoryTable, JournalTable, TableScope
from storepulse.sources.users import make_user_source
from tests.support import to_multiset, list_data_files, create_df

SCHEMA = "day STRING, id STRING, value INT"


@pytest.fixture
def rows(spark):
    return lambda *tuples: create_df(spark, SCHEMA, tuples)


@pytest.fixture
def table(warehouse):
    return warehouse.table("numbers", SCHEMA, ["id"], "day")


def test_table_is_empty_before_any_rows_are_written(table, rows):
    assert table.read().isEmpty()
    table.sync(rows())
    assert table.read().isEmpty()
    assert table.read().columns == ["day", "id", "value"]


def test_sync_updates_deletes_and_reinserts_only_within_scope(table, rows):
    table.sync(rows(("d1", "a", 1), ("d1", None, 2), ("d1", "c", 3), ("d2", "a", 4)))
    table.sync(rows(("d1", None, 20), ("d1", "c", 3)), TableScope(["d1"]))
    assert to_multiset(table.read()) == to_multiset(
        [("d1", None, 20), ("d1", "c", 3), ("d2", "a", 4)]
    )
    table.sync(rows(("d1", "a", None)), TableScope(["d1"]))
    assert to_multiset(table.read()) == to_multiset([("d1", "a", None), ("d2", "a", 4)])


def test_upsert_and_insert(table, rows):
    table.upsert(rows(("d1", "a", 5), ("d1", "b", 5)))
    table.upsert(
        rows(("d1", "a", 4), ("d1", "b", 6), ("d1", "c", 9)),
        lambda new, old: new["value"] < old["value"],
    )
    table.insert(rows(("d1", "c", 0), ("d2", "c", 0)))
    assert to_multiset(table.read()) == to_multiset(
        [("d1", "a", 4), ("d1", "b", 5), ("d1", "c", 9), ("d2", "c", 0)]
    )


def test_repeated_write_adds_no_files(table, rows):
    table.sync(rows(("d1", "a", 1), ("d1", "b", 1)))
    table.sync(rows(("d1", "a", 2)))
    files_before = list_data_files(table.path)
    table.sync(rows(("d1", "a", 2)))
    table.upsert(rows(("d1", "a", 2)))
    assert list_data_files(table.path) == files_before


def test_orphaned_files_from_aborted_write_are_not_committed(table, rows):
    table.sync(rows(("d1", "a", 1)))
    (data_file,) = list_data_files(table.path)
    orphaned_file = Path(
        table.path, "_temporary/0/task_0_m_000000/layer=base/day=d1/leftover.parquet"
    )
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.write_bytes(data_file.read_bytes())
    table.insert(rows(("d1", "b", 2)))
    assert to_multiset(table.read()) == to_multiset([("d1", "a", 1), ("d1", "b", 2)])


def test_read_prunes_partitions_and_avoids_shuffle_without_patches(table, rows):
    table.sync(rows(("d1", "a", 1), ("d2", "a", 1)))
    partition_df = table.read(TableScope(["d1"]))
    assert (
        "Exchange" not in partition_df._jdf.queryExecution().executedPlan().toString()
    )
    assert [Path(name).parent.name for name in partition_df.inputFiles()] == ["day=d1"]


def test_compacted_copy_is_plain_parquet(spark, table, rows, tmp_path):
    table.sync(rows(("d1", "a", 1), ("d1", "b", 1)))
    table.sync(rows(("d1", "a", 2), ("d1", "c", 3)))
    table.compact_into(str(tmp_path / "copy"))
    assert len(list_data_files(tmp_path / "copy")) == 1
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "copy")).select(table.columns)
    ) == to_multiset(table.read())


def test_history_scan_prunes_hour_partitions(spark, tmp_path):
    history = HistoryTable(spark, str(tmp_path / "history"), "ts BIGINT")
    history.append(
        create_df(spark, "ts BIGINT", zip(range(-HOUR, 30 * HOUR, HOUR // 2)))
    )
    result = history.scan(
        Periods([Period(-HOUR, -HOUR), Period(5 * HOUR + 1, 6 * HOUR)])
    )
    assert sorted(row.ts / HOUR for row in result.collect()) == [-1, 5.5, 6]
    assert {Path(name).parent.name for name in result.inputFiles()} == {
        f"epoch_hour={hour}" for hour in (-1, 5, 6)
    }


def test_graph_search_cleans_up_intermediate_results(spark):
    folder = Path(get_shared_folder(spark).removeprefix("file:"))
    paths_before = set(folder.iterdir())
    result = find_nearest_sources(
        spark.range(8).selectExpr("id AS a", "id + 1 AS b"), spark.range(1).toDF("node")
    )
    assert result.count() == 9 and len(set(folder.iterdir()) - paths_before) == 1


def test_journal_keeps_first_row_per_key_regardless_of_write_order(
    spark, rows, tmp_path
):
    journal = JournalTable(
        spark, str(tmp_path / "journal"), SCHEMA, ["id"], "day", order=["value"]
    )
    for batch in (
        [("d2", "a", 2), ("d2", "b", 1)],
        [("d1", "a", 1)],
        [("d1", "a", 1), ("d3", "b", 5)],
    ):
        journal.append(rows(*batch))
    assert to_multiset(journal.read()) == to_multiset([("d1", "a", 1), ("d2", "b", 1)])


@pytest.mark.parametrize("kind", ["parquet", "catalog", "database"])
def test_user_source_reloads_on_every_call(spark, tmp_path, kind):
    # The database is embedded in Spark's own process; no server is started.
    url = "jdbc:derby:memory:shop;create=true"
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    partition_options = {
        "partitionColumn": "id",
        "lowerBound": "0",
        "upperBound": "4",
        "numPartitions": "2",
    }
    read_users, write_users = {
        "parquet": (
            make_user_source(spark, str(tmp_path / "users")),
            lambda writer: writer.parquet(str(tmp_path / "users")),
        ),
        "catalog": (
            make_user_source(spark, "table:shop_users"),
            lambda writer: writer.saveAsTable("shop_users"),
        ),
        "database": (
            make_user_source(spark, url, partition_options),
            lambda writer: writer.jdbc(url, "user_info"),
        ),
    }[kind]
    for user_id in (1, 3):
        user_df = spark.sql(
            f"SELECT {user_id} AS id, 2 AS user_level, DATE'1990-01-02' AS birthday, 'F' AS gender"
        )
        write_users(user_df.write.mode("append"))
        assert to_multiset(read_users()) == to_multiset(
            (str(n), "2", "1990-01-02", "F") for n in {1, user_id}
        )


def test_materialize_writes_to_shared_folder(spark):
    (data_file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_shared_folder(spark).removeprefix("file:") in data_file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
