"""End-to-end CLI tests that chain jobs as an operator would."""

import json

import pytest

from clickspark.cli import COMMANDS, main
from clickspark.jobs.incremental import CustomerActivity, DailyUserCounts
from clickspark.sources.captures import SCHEMA_COLUMNS
from clickspark.sources.lake import Lake
from clickspark.streaming.archive import read_event_archive
from clickspark.streaming.unique_users import CurrentDailyCounts
from tests.support import CATALOG, SCHEMA_ROWS, create_df, raw_event, rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


@pytest.fixture
def count(spark, tmp_path):
    # Use an explicit schema: a table whose loads were all empty has no files to infer one from.
    return (
        lambda name: spark.read.schema("any int")
        .parquet(f"{tmp_path}/{name}", recursiveFileLookup=True)
        .count()
    )


@pytest.fixture
def inbox(tmp_path):
    """Write a request with two valid events and one with a quoted ID, and return the CLI options to read it."""
    (tmp_path / "inbox").mkdir()
    valid_events = [
        raw_event(1, customer_id=1),
        raw_event(2, "add_to_cart", customer_id=2, product=7),
    ]
    body = [*valid_events, raw_event("3", customer_id=3)]
    (tmp_path / "inbox" / "request.json").write_text(json.dumps(body))
    return "--requests @inbox --request-format text"


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"clickspark {name}" in capsys.readouterr().out


def test_named_query_is_listed_and_writes_output(run, count, data_root, capsys):
    run("queries")
    assert "\ndaily_unique_users: " in capsys.readouterr().out
    run(f"query --name daily_unique_users --data {data_root}/sf0.001 --output @result")
    assert count("result") > 0


def test_flow_and_downstream_jobs(spark, tmp_path, run, count, inbox):
    run(f"flow {inbox} --topics @topics --lakes @lakes --checkpoint @flow --drain")
    run(
        "current-counts --source @topics/clickstream.unique.users --table @counts --checkpoint @follow --drain"
    )
    run("compact --lake @lakes/raw --target @daily --days 2024-12-30,2024-12-31")
    run("compact --lake @lakes/raw --target @all-days")
    run("fold-late --lake @lakes/raw --target @folded")
    run(
        "expiry-report --lake @lakes/raw --compacted @folded --limit 2025-01-01 --output @expiry"
    )
    run(
        "extract --lake @lakes/raw --start 2024-12-30T13:00+01:00 --end 2024-12-31 --output @range"
    )
    counts_df = CurrentDailyCounts(spark, f"{tmp_path}/counts").read()
    assert rows(counts_df, "day_key", "unique_users") == [("2024-12-30", 2)]
    assert count("daily") == count("all-days") == count("folded") == count("range") == 2
    assert rows(spark.read.parquet(f"{tmp_path}/expiry"), "records", "outcome") == [
        (2, "safe")
    ]


def test_flow_uses_latest_schema_and_lake_options(spark, tmp_path, run, inbox):
    billing_schema = {
        "type": "record",
        "name": "Bill",
        "fields": [{"name": "n", "type": "int"}],
    }
    unrelated_schema_row = (9, "billing", 1, json.dumps(billing_schema))
    create_df(
        spark, SCHEMA_COLUMNS, [*SCHEMA_ROWS, unrelated_schema_row]
    ).write.parquet(f"{tmp_path}/schemas")
    (tmp_path / "inbox" / "request.json").write_text(
        json.dumps([raw_event(channel="app")] * 3)
    )
    lake_options = "--folder-hours 24 --records-per-file 2"
    run(
        f"flow {inbox} --schemas @schemas --topics @topics --lakes @lakes {lake_options} --checkpoint @flow --drain"
    )
    archived_df = read_event_archive(Lake(spark, f"{tmp_path}/lakes/raw"), CATALOG[3])
    assert rows(archived_df, "event.channel", "hour") == [("app", "00")] * 3
    assert len(archived_df.inputFiles()) == 2


def test_streaming_stages_run_individually(run, count, inbox):
    commands = [
        f"collect {inbox} --raw @raw --invalid @invalid --answers @answers",
        "enrich --source @raw --target @enriched --failed @failed",
        "dedupe --source @enriched --target @distinct",
        "count-users --source @distinct --target @counts --approximate",
        "trending --source @enriched --table @trending",
        "reject-rate --raw @raw --invalid @invalid --table @rates",
        "archive-events --source @enriched --schema-id 2 --lake @lake --file-format parquet --unreadable @unreadable",
        "archive-dead-letters --source @invalid --lake @letters",
        "archive-counts --source @counts --lake @updates --unusable @unusable",
        "mirror --source @counts --target @copy",
    ]
    for i, command in enumerate(commands):
        run(f"{command} --checkpoint @checkpoint-{i} --drain")
    assert [
        count(name)
        for name in ("answers", "distinct", "copy", "trending", "rates", "lake")
    ] == [1, 2, 1, 4, 1, 2]


def test_batch_jobs_run_individually(spark, tmp_path, run, count, inbox, capsys):
    run(f"ingest {inbox} --raw @raw --invalid @invalid --load monday")
    run(
        "replay --source @invalid --raw @raw --still-invalid @hopeless --ledger @ledger"
    )
    run(
        "upgrade --source @raw --target @upgraded --unreadable @unreadable --load monday"
    )
    run("quarantine --source @upgraded --target @quarantine --load monday")
    run("backfill --source @upgraded --table @events --failures @failures")
    run("republish --events @events --target @enriched --load monday")
    run("merge --events @events --table @merged")
    run("update-daily-users --events @events --table @daily --load monday")
    run("update-customers --events @events --table @customers --load monday")
    for name, extra_args in [
        ("sessions", ""),
        ("abandoned-carts", ""),
        ("hourly-users", "--late @late"),
    ]:
        run(
            f"{name} --events @events --table @{name} {extra_args} --checkpoint @{name}-checkpoint --drain"
        )
    run("ingest-files --files @inbox --raw @raw --invalid @invalid --load files")

    tables = (
        "quarantine",
        "enriched",
        "merged",
        "sessions",
        "abandoned-carts/open",
        "hourly-users",
    )
    assert [count(name) for name in tables] == [0, 3, 3, 3, 1, 1]
    assert rows(DailyUserCounts(spark, f"{tmp_path}/daily").counts.read()) == [
        ("2024-12-30", 3)
    ]
    assert CustomerActivity(spark, f"{tmp_path}/customers").read().count() == 3
    assert "LineCounts(accepted=0, rejected=1, skipped=0)" in capsys.readouterr().out
