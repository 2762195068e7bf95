"""Tests that sliding window parallelism scales with input size without changing the results."""

from storepulse.queries.fraud import sliding_event_window
from storepulse.sources import datasets, files
from tests.support import to_multiset, write_tables


def test_sliding_window_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    devices = range(3000)
    target_partitions = 2 * spark.sparkContext.defaultParallelism + 8
    clicks = [
        {"log_id": n, "ts": 6000 * n, "mid": str(n), "event_id": "clickItem"}
        for n in devices
    ]
    folder = write_tables(tmp_path, {"event_logs": clicks * 2})
    _, size_bytes = files.get_file_count_and_size(spark, f"{folder}/event_logs.parquet")
    monkeypatch.setattr(
        datasets, "PARTITION_BYTES", size_bytes // target_partitions, raising=False
    )
    partitions_before = spark.conf.get("spark.sql.shuffle.partitions")
    window_ranges = sliding_event_window(spark, folder)
    assert to_multiset(window_ranges) == to_multiset(
        (str(n), 6000 * (n + 1), 6000 * (n + 50), 0, 0, 1, 1) for n in devices
    )
    assert len(window_ranges.inputFiles()) >= target_partitions
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions_before
