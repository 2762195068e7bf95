"""Tests for the corpus query CLI."""

from storepulse.llm.__main__ import main
from tests.llm.test_urls import ENTRIES_SCHEMA
from tests.support import create_df, from_epoch_millis, read_table


def test_query_writes_one_row_per_document(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    main(
        ["benchmark-contamination", "--input", input_dir, "--output", output_dir], spark
    )
    assert spark.read.parquet(output_dir).count() == len(
        read_table(input_dir, "documents")
    )


def test_transcripts_include_all_turns(spark, data_root, tmp_path):
    input_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    main(
        ["conversation-transcripts", "--input", input_dir, "--output", output_dir],
        spark,
    )
    turns = read_table(input_dir, "conversations")
    transcripts = spark.read.parquet(output_dir).collect()
    assert sorted(row.conv_id for row in transcripts) == sorted(
        {turn["conv_id"] for turn in turns}
    )
    assert sum(row.n_turns for row in transcripts) == len(turns)


def test_capture_decisions_use_url_lists_from_input_dir(spark, tmp_path):
    # The host and its blocklist are synthetic test data.
    captures = [(ms, "http://a.test/", from_epoch_millis(ms)) for ms in (5, 15, 25)]
    entry = ("spam", "a.test", "block", from_epoch_millis(10), from_epoch_millis(20))
    schema = "page_id BIGINT, url STRING, fetched_at TIMESTAMP"
    create_df(spark, schema, captures).write.parquet(f"{tmp_path}/captures.parquet")
    create_df(spark, ENTRIES_SCHEMA, [entry]).write.parquet(
        f"{tmp_path}/url_lists.parquet"
    )
    main(
        [
            "capture-decisions",
            "--input",
            str(tmp_path),
            "--output",
            f"{tmp_path}/result",
        ],
        spark,
    )
    decisions_df = spark.read.parquet(f"{tmp_path}/result").select("page_id", "kept")
    assert dict(decisions_df.collect()) == {5: True, 15: False, 25: True}
