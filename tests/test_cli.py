"""End-to-end CLI tests, from landing data to dashboard output."""

import json

import pytest

from storepulse.cli import COMMAND_GROUPS, main
from storepulse.plans import dashboard
from storepulse.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, list_data_files, run_selected_concurrently

COMMANDS = {
    f"{group.name} {name}": options
    for group in COMMAND_GROUPS
    for name, (_, options) in group.commands.items()
}

# Maps each dependent command to the upstream command that produces its input.
PRODUCERS = {
    **dict.fromkeys(
        [
            "stream daily-actives",
            "stream new-devices",
            "stream activity-counts",
            "stream coupon-alerts",
            "stream instant-alerts",
            "stream event-load",
        ],
        "stream ingest-logs",
    ),
    **dict.fromkeys(
        ["stream sales", "stream province-revenue"], "stream ingest-changes"
    ),
    **dict.fromkeys(
        ["backfill sales-grid", "maintain compact", "report relevance"],
        "backfill sales",
    ),
    "maintain activity-counts": "backfill daily-actives",
}


def run(spark, command, input_dir, work_dir, *extra_args):
    """Run a command with all of its required options, and return the files that it wrote."""
    option_values = {
        "--input": input_dir,
        "--users": f"{input_dir}/user_info.parquet",
        **{
            f"--{name}": str(work_dir / name)
            for name in ("warehouse", "topics", "checkpoint", "into")
        },
        **dict.fromkeys(["--date", "--week", "--test-from", "--before"], "2024-03-10"),
    }
    required_args = [
        arg
        for option in COMMANDS[command]
        if option.settings.get("required")
        for arg in (option.flag, option_values[option.flag])
    ]
    positional_args = {
        "maintain compact": ["sales"],
        "report query": ["dau_total", "--output", str(work_dir / "result")],
    }
    existing_files = list_data_files(work_dir)
    main(
        [
            *command.split(),
            *positional_args.get(command, []),
            *required_args,
            *extra_args,
        ],
        spark,
    )
    return list_data_files(work_dir) - existing_files


def test_raw_logs_to_hourly_report_end_to_end(spark, awkward_folder, tmp_path, capsys):
    run(
        spark,
        "stream logs-to-daily-actives",
        awkward_folder,
        tmp_path,
        "--drain",
        "--files-per-batch",
        "8",
    )
    chart_df = dashboard.build_hourly_chart(
        Warehouse(spark, str(tmp_path / "warehouse")).daily_actives.read()
    )
    assert_matches_sql(chart_df, awkward_folder, "raw_logs_to_dau_chart")

    run(spark, "report hourly", awkward_folder, tmp_path, "--date", "2024-03-10")
    hourly_df = chart_df.filter("report_date = '2024-03-10' AND today > 0").select(
        "log_hour", "today"
    )
    assert json.loads(capsys.readouterr().out)["today"] == dict(hourly_df.collect())
    run(spark, "report hourly", awkward_folder, tmp_path, "--id", "unknown")
    assert capsys.readouterr().out == ""


def test_day_report_prints_stored_counts_without_writing_files(
    spark, awkward_folder, tmp_path, capsys
):
    for command in ("backfill daily-actives", "maintain activity-counts"):
        run(spark, command, awkward_folder, tmp_path)
    assert not run(
        spark, "report day", awkward_folder, tmp_path, "--date", "2024-03-10"
    )
    response = json.loads(capsys.readouterr().out)
    assert (
        response["dau"] == sum(response["today_hours"]) > 0
        and response["previous_date"] == "2024-03-09"
    )


def test_backfill_writes_only_partitions_in_date_range(spark, awkward_folder, tmp_path):
    written_files = run(
        spark,
        "backfill sales",
        awkward_folder,
        tmp_path,
        "--from",
        "2024-03-09",
        "--to",
        "2024-03-10",
    )
    assert {
        path.parent.name for path in written_files if "quarantine" not in path.parts
    } == {"dt=2024-03-09", "dt=2024-03-10"}


def test_dictionary_file_changes_keyword_tokenization(spark, awkward_folder, tmp_path):
    run(spark, "backfill sales", awkward_folder, tmp_path)
    (tmp_path / "words.txt").write_text("手机\n", encoding="utf-8")
    run(
        spark,
        "report relevance",
        awkward_folder,
        tmp_path,
        "--dictionary",
        str(tmp_path / "words.txt"),
    )
    searches_df = spark.read.parquet(
        f"{awkward_folder}/search_requests.parquet"
    ).filter("keyword = '红色手机'")
    rankings_df = spark.read.parquet(
        str(tmp_path / "warehouse" / "search_rankings")
    ).join(searches_df, "search_id")
    assert max(row.matched_words for row in rankings_df.collect()) == 2


@pytest.fixture(scope="module")
def outputs(request, spark, awkward_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("commands")

    def run_after_producer(command):
        work_dir = root / command.replace(" ", "-")
        for step in filter(None, (PRODUCERS.get(command), command)):
            written_files = run(
                spark,
                step,
                awkward_folder,
                work_dir,
                *(["--drain"] if step.startswith("stream") else []),
            )
        return written_files

    yield from run_selected_concurrently(request, run_after_producer)


@pytest.mark.parametrize(
    "command", [command for command in COMMANDS if command != "report day"]
)
def test_every_command_writes_its_output(outputs, command):
    assert outputs[(command,)].result()
