"""Tests that a larger backlog uses more state partitions without changing the output tables."""

from unittest.mock import patch

import pytest

from storepulse.queries import activity, behaviour
from storepulse.sources import datasets, files
from storepulse.sources.tables import Snapshots
from storepulse.streaming.events import start_trending_items
from storepulse.streaming.runner import Stage
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [
        behaviour.stream_trending_items,
        behaviour.stream_device_sessions,
        activity.dau_job,
    ],
)
def test_state_partition_count_scales_with_backlog_size(
    spark, awkward_folder, monkeypatch, query
):
    table = "topic_messages" if query is activity.dau_job else "event_logs"
    target_partitions = spark.sparkContext.defaultParallelism + 1
    _, size_bytes = files.get_file_count_and_size(
        spark, f"{awkward_folder}/{table}.parquet"
    )
    monkeypatch.setattr(
        datasets, "PARTITION_BYTES", size_bytes // target_partitions, raising=False
    )
    with patch.object(
        Stage, "start", autospec=True, side_effect=Stage.start
    ) as start_spy:
        assert_matches_sql(query(spark, awkward_folder), awkward_folder, query.__name__)
    stage = start_spy.call_args.args[0]
    assert (
        sum(map(str.isdigit, files.list_names(spark, stage.state("progress/state/0"))))
        >= target_partitions
    )


def test_only_top_items_per_batch_are_merged_into_stored_ranking(
    landing, warehouse, drain
):
    merged_row_counts = []
    original_update = Snapshots.update

    def update_spy(table, changes, merge):
        merged_row_counts.append(changes.count())
        return original_update(table, changes, merge)

    for device, items in enumerate([range(10, 40), range(18, 40)]):
        click = {"ts": 1_700_000_000_000, "mid": str(device), "event_id": "clickItem"}
        landing.deliver(
            event_logs=[
                click | {"log_id": 100 * device + item, "item_id": str(item)}
                for item in items
            ]
        )
        with patch.object(Snapshots, "update", update_spy):
            start_trending_items(landing.stream("event_logs"), warehouse, drain)
    ranking = (
        warehouse.trending_items.read()
        .select("item_rank", "item_id", "devices", "click_count")
        .collect()
    )
    assert sorted(map(tuple, ranking)) == sorted(
        [(rank, str(17 + rank), 2, 2) for rank in range(1, 11)] * 6
    )
    assert merged_row_counts == [60, 60]
