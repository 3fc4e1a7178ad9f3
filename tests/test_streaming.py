"""Tests for how streaming jobs handle restarts, micro-batch replays and late data."""

import json
import os
import uuid
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from clickspark.functions.times import DAY
from clickspark.jobs.lake import merge_events, read_daily_table
from clickspark.operators.unique_users import changes_by_day
from clickspark.schemas import ENRICHED_EVENT
from clickspark.sources.captures import REQUEST_COLUMNS
from clickspark.sources.inputs import read_event_files
from clickspark.sources.lake import Lake
from clickspark.sources.tables import AppendTable
from clickspark.sources.topics import FolderTopic
from clickspark.streaming import archive, enrichment, monitors, unique_users
from clickspark.streaming.collector import start_collector, start_file_collector
from clickspark.streaming.flow import Lakes, Topics, start_flow
from clickspark.streaming.runtime import StreamOptions
from clickspark.streaming.typed import typed_stream
from clickspark.streaming.visits import AbandonedCarts, LiveSessions
from tests.support import (
    CATALOG,
    UnavailableTopic,
    at,
    event,
    create_events_df,
    encode_confluent_avro,
    decode_headers,
    message,
    create_messages_df,
    raw_event,
    create_requests_df,
    rows,
)

ONE_MILLISECOND = timedelta(milliseconds=1)


@pytest.fixture
def options(tmp_path):
    return StreamOptions(f"{tmp_path}/checkpoint", drain=True)


@pytest.fixture
def source(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/the source")


@pytest.fixture
def target(spark, tmp_path):
    return FolderTopic(spark, f"{tmp_path}/target")


@pytest.fixture
def events(spark, tmp_path):
    return AppendTable(spark, f"{tmp_path}/events", ENRICHED_EVENT.spark_type)


def publish_messages(topic, *messages):
    """Write messages directly to a topic, preserving their partitions and offsets."""
    create_messages_df(topic.spark, messages).coalesce(1).write.mode("append").parquet(
        topic.path
    )


def append_events(table, *records):
    table.append(create_events_df(table.spark, records), uuid.uuid4().hex)


def enriched(*records, **message_kwargs):
    return [
        message(offset, encode_confluent_avro(record, 2), **message_kwargs)
        for offset, record in enumerate(records)
    ]


def remove_last_checkpoint_commit(options):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(options.checkpoint).rglob("commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for filename in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / filename).unlink(missing_ok=True)


def test_collector_recovers_from_partial_batch_failure(
    spark, tmp_path, options, source, target
):
    requests = AppendTable(spark, f"{tmp_path}/requests", REQUEST_COLUMNS)
    requests.append(create_requests_df(spark, [json.dumps([raw_event(), 5])]), "only")
    with pytest.raises(StreamingQueryException, match="the topic is down"):
        start_collector(
            requests.stream(),
            source,
            UnavailableTopic(spark, target.path),
            CATALOG[1],
            options,
        ).wait()
    start_collector(requests.stream(), source, target, CATALOG[1], options).wait()
    (accepted,), (rejected,) = source.read().collect(), target.read().collect()
    assert decode_headers(accepted)[0] == decode_headers(rejected)[0]


def test_enrichment_publishes_exactly_once_without_keys_or_headers(
    spark, tmp_path, options, source, target
):
    dead_letter_topic = FolderTopic(spark, f"{tmp_path}/failed")
    publish_messages(
        source,
        message(
            1,
            encode_confluent_avro(raw_event(), 1),
            [("X-Correlation-ID", "request")],
            key="key",
        ),
        message(2, b""),
    )
    for _ in range(2):
        enrichment.start_enrichment(
            source, target, dead_letter_topic, CATALOG.versions(1), CATALOG[2], options
        ).wait()
        remove_last_checkpoint_commit(options)
    assert rows(target.read(), "msg_key", "msg_value", "headers") == [
        (None, encode_confluent_avro(event(), 2), None)
    ]
    assert [decode_headers(row) for row in dead_letter_topic.read().collect()] == [
        [("X-Error-Message", "short_frame")]
    ]


@pytest.mark.parametrize("approximate", [False, True])
def test_late_events_update_daily_counts_after_crash(
    options, source, target, approximate
):
    def run_daily_counts():
        unique_users.start_daily_counts(
            source, target, [CATALOG[2]], options, approximate
        ).wait()

    publish_messages(
        source,
        *enriched(
            event(customer_id=1),
            event(customer_id=1, time=at(days=900)),
            event(time=at(days=1)),
        ),
    )
    run_daily_counts()
    remove_last_checkpoint_commit(options)
    publish_messages(source, *enriched(event(customer_id=1), event(customer_id=2)))
    run_daily_counts()
    updates = rows(
        changes_by_day(target.read()), "day_key", "msg_offset", "unique_users"
    )
    assert [(day, count) for day, _, count in updates] == [
        ("2024-12-30", 1),
        ("2024-12-30", 2),
        ("2027-06-18", 1),
    ]


def test_job_with_new_checkpoint_is_not_treated_as_replay(options, source, target):
    publish_messages(source, message(1, b"value"))
    for checkpoint_name in ("one", "other"):
        enrichment.start_mirror(source, target, options.child(checkpoint_name)).wait()
    assert target.read().count() == 2


@pytest.mark.parametrize("backlog", [[], [1]])
def test_from_latest_skips_backlog_only_on_first_start(
    options, source, target, backlog
):
    for offsets in (backlog, [2], [], [3]):
        for offset in offsets:
            publish_messages(source, message(offset, None))
        enrichment.start_mirror(
            source, target, replace(options, from_latest=True)
        ).wait()
    assert rows(target.read_at_origin(), "msg_offset") == [(2,), (3,)]


def test_deduplicates_across_restarts(options, source, target):
    unique_events = [event(page="a"), event(query="a"), event(page="a", query="")]
    for records in (
        unique_events[:2] * 2,
        [event(page="a", request="resent", arrived=at(days=400)), unique_events[2]],
    ):
        publish_messages(source, *enriched(*records))
        enrichment.start_deduplication(source, target, [CATALOG[2]], options).wait()
    assert rows(target.read(), "msg_value") == sorted(
        (encode_confluent_avro(record, 2),) for record in unique_events
    )


def test_stale_update_does_not_overwrite_newer_count_or_tombstone(
    spark, tmp_path, options, source
):
    def make_update(offset, day, count):
        return message(
            offset,
            count and json.dumps({"TIMESTAMP": day, "UNIQUE_USERS": count}).encode(),
            key=day,
        )

    table = unique_users.CurrentDailyCounts(spark, f"{tmp_path}/table")
    first_batch = [
        make_update(5, "kept", 3),
        make_update(6, "deleted", None),
        make_update(7, "revived", None),
    ]
    second_batch = [
        make_update(1, "kept", 9),
        make_update(2, "deleted", 9),
        make_update(8, "revived", 1),
        make_update(9, "kept", "many"),
    ]
    for messages in (first_batch, second_batch, first_batch):
        publish_messages(source, *messages)
        table.follow(source, options).wait()
    assert rows(table.read(), "day_key", "unique_users", "msg_offset") == [
        ("kept", 3, 5),
        ("revived", 1, 8),
    ]


def test_lateness_is_based_on_per_event_arrival_time(spark, tmp_path, options, events):
    counts_table = unique_users.get_hourly_count_table(spark, f"{tmp_path}/counts")
    late_table = AppendTable(spark, f"{tmp_path}/late", events.columns)
    future_event = event(1, customer_id=1, time=at(days=4000))
    boundary_event, late_event = (
        event(2 + n, customer_id=2 + n, arrived=at(hours=25, microseconds=n))
        for n in (0, 1)
    )
    for records in (
        [future_event, event(customer_id=1)],
        [boundary_event, late_event, late_event, event(customer_id=1)],
    ):
        append_events(events, *records)
        unique_users.start_hourly_counts(
            events.stream(), counts_table, late_table, options
        ).wait()
    assert rows(counts_table.read()) == [(at(), 2, 2), (at(days=4000), 1, 0)]
    assert rows(late_table.read(), "id") == [(3,), (3,)]


def test_late_events_merge_and_extend_stored_sessions(spark, tmp_path, options, events):
    sessions = LiveSessions(spark, f"{tmp_path}/sessions")

    def process_batch(*minutes):
        append_events(
            events, *(event(customer_id=1, time=at(minutes=n)) for n in minutes)
        )
        sessions.follow(events.stream(), options).wait()
        remove_last_checkpoint_commit(options)
        return rows(sessions.read(), "session_start", "session_end", "events")

    assert process_batch(0, 60) == [
        (at(), at(), 1),
        (at(minutes=60), at(minutes=60), 1),
    ]
    assert process_batch(30, 0) == [(at(), at(minutes=60), 4)]
    assert process_batch(-30, 10, 91) == [
        (at(minutes=-30), at(minutes=60), 6),
        (at(minutes=91), at(minutes=91), 1),
    ]


def test_orders_match_cart_additions_regardless_of_arrival_order(
    spark, tmp_path, options, events
):
    carts = AbandonedCarts(spark, f"{tmp_path}/carts")

    def process_batch(event_type, *timestamps):
        append_events(
            events,
            *(
                event(1, event_type, timestamp, customer_id=1, product=9)
                for timestamp in timestamps
            ),
        )
        carts.follow(events.stream(), options).wait()
        return [added_at for (added_at,) in rows(carts.read(), "added_at")]

    assert process_batch("add_to_cart", at(minutes=10), at(minutes=10)) == [
        at(minutes=10)
    ]
    assert process_batch("placed_order", at(minutes=70)) == []
    outside_window = [at(minutes=10, microseconds=-1), at(minutes=70, microseconds=1)]
    assert (
        process_batch("add_to_cart", at(minutes=10), at(minutes=70), *outside_window)
        == outside_window
    )


def test_pruning_keeps_matching_rows_across_day_boundary(
    spark, tmp_path, options, events
):
    sessions = LiveSessions(spark, f"{tmp_path}/sessions")
    carts = AbandonedCarts(spark, f"{tmp_path}/carts")
    before_midnight = at(hours=11, minutes=45)
    after_midnight = at(hours=12, minutes=15)
    steps = [("add_to_cart", before_midnight), ("placed_order", after_midnight)]
    for batch in (steps, steps[::-1]):
        append_events(
            events,
            *(
                event(1, *step, customer_id=customer_id, product=9)
                for customer_id, step in enumerate(batch)
            ),
        )
        sessions.follow(events.stream(), options.child("sessions")).wait()
        carts.follow(events.stream(), options.child("carts")).wait()
    assert rows(sessions.read()) == [
        (customer_id, before_midnight, after_midnight, 2, 1) for customer_id in (0, 1)
    ]
    assert rows(carts.read()) == []


def test_trending_products_retains_counts_outside_top_n(
    spark, tmp_path, options, source
):
    rankings = monitors.get_trending_table(spark, f"{tmp_path}/rankings")
    for products in ([1, 1, 1, 2, 2, 3, 3, 3, 3], [2, 2, 4]):
        publish_messages(
            source, *enriched(*(event(product=product) for product in products))
        )
        monitors.start_trending_products(
            source, rankings, [CATALOG[2]], options, places=2
        ).wait()
    window_starts = [at(minutes=n) for n in (-45, -30, -15, 0)]
    assert rows(rankings.read()) == [
        (start, *entry) for start in window_starts for entry in [(1, 2, 4), (2, 3, 4)]
    ]


def test_archive_handles_crash_recovery_and_schema_evolution(
    spark, tmp_path, options, source, target
):
    lake = Lake(spark, f"{tmp_path}/lake")
    headers = [("b", "1"), ("a", None), ("b", "é")]
    publish_messages(
        source,
        message(1, encode_confluent_avro(raw_event(1), 1), headers),
        message(2, b"\1junk"),
    )
    archive.start_event_archive(source, lake, [CATALOG[1]], options, target).wait()
    remove_last_checkpoint_commit(options)
    publish_messages(
        source,
        message(3, encode_confluent_avro(raw_event(2, channel="app"), 3), headers),
    )
    archive.start_event_archive(
        source, lake, CATALOG.versions(1), options, target
    ).wait()

    archived_df = archive.read_event_archive(lake, CATALOG[3])
    assert rows(archived_df, "id", "event.channel", "headers") == [
        (1, "web", headers),
        (2, "app", headers),
    ]
    assert [decode_headers(row) for row in target.read().collect()] == [
        [("X-Error-Message", "bad_magic")]
    ]
    with pytest.raises(ValueError, match="a stream writes"):
        lake.write(archived_df, archived_df["record_ts"])


def test_archive_uses_two_minute_trigger_interval(spark, tmp_path, options, source):
    lake = Lake(spark, f"{tmp_path}/lake", "json")
    job = archive.start_dead_letter_archive(source, lake, replace(options, drain=False))
    (query,) = job.queries
    interval_ms = query._jsq.streamingQuery().trigger().intervalMs()
    job.request_stop()
    job.wait()
    assert (interval_ms, query.isActive) == (120_000, False)


def test_typed_stream_exposes_declared_columns_and_drops_view_on_exit(
    spark, options, source
):
    publish_messages(source, *enriched(event()))
    with typed_stream(
        "visits",
        options.subscribe(source),
        CATALOG,
        2,
        ["event.timestamp", "event.customer_id"],
    ):
        selected_df = spark.sql("SELECT event.* FROM visits")
        assert (selected_df.isStreaming, selected_df.columns) == (
            True,
            ["customer_id", "timestamp"],
        )
    assert not spark.catalog.tableExists("visits")
    assert source.read().count() == 1


def test_streaming_pipeline_processes_requests_end_to_end(spark, tmp_path, options):
    requests = AppendTable(spark, f"{tmp_path}/requests", REQUEST_COLUMNS)
    lakes = Lakes.under(spark, f"{tmp_path}/lakes")
    live_options = replace(options, drain=False, interval=timedelta(milliseconds=200))
    job = start_flow(
        requests.stream(),
        Topics.under(spark, f"{tmp_path}/topics"),
        lakes,
        CATALOG,
        live_options,
    )
    try:
        body = json.dumps([raw_event(customer_id=1), raw_event(customer_id=2), 5])
        requests.append(create_requests_df(spark, [body]), "one")
        for query in job.queries:
            query.processAllAvailable()
        assert all(query.isActive for query in job.queries)
    finally:
        job.stop()
    assert rows(
        archive.read_event_archive(lakes.raw, CATALOG[1]), "event.customer_id"
    ) == [(1,), (2,)]
    assert rows(archive.read_dead_letter_archive(lakes.invalid), "payload") == [("5",)]
    counts_df = archive.read_changelog_archive(lakes.unique_users)
    assert rows(counts_df, "folder", "unique_users") == [
        ("year=2024/month=12/day=30/hour=00", 2)
    ]


def test_deduplication_state_expires_after_retention(options, source, target):
    for event_ids in ([1, 1], [2], [3], [1]):
        publish_messages(source, *enriched(*map(event, event_ids)))
        enrichment.start_deduplication(
            source, target, [CATALOG[2]], replace(options, retention=ONE_MILLISECOND)
        ).wait()
    assert rows(target.read(), "msg_value") == sorted(
        (encode_confluent_avro(event(event_id), 2),) for event_id in (1, 2, 3, 1)
    )


def test_retention_does_not_drop_late_messages(options, source, target):
    for days, event_ids in [(50, [1]), (60, [2]), (0, [1, 3])]:
        publish_messages(source, *enriched(*map(event, event_ids), time=at(days=days)))
        enrichment.start_deduplication(
            source, target, [CATALOG[2]], replace(options, retention=DAY)
        ).wait()
    assert rows(target.read(), "record_ts") == [(at(),), (at(days=50),), (at(days=60),)]


def test_retention_bounds_state_and_preserves_published_results(
    spark, tmp_path, options, source, target, events
):
    counts_table = unique_users.get_hourly_count_table(spark, f"{tmp_path}/hours")
    late_table = AppendTable(spark, f"{tmp_path}/late", events.columns)
    make_options = replace(options, retention=ONE_MILLISECOND).child
    for timestamp, num_customers in [(at(), 50), (at(days=5), 1)]:
        records = [
            event(time=timestamp, arrived=timestamp, customer_id=n)
            for n in range(num_customers)
        ]
        publish_messages(source, *enriched(*records, time=timestamp))
        append_events(events, *records)
        jobs = [
            unique_users.start_daily_counts(
                source, target, [CATALOG[2]], make_options("days")
            ),
            unique_users.start_hourly_counts(
                events.stream(), counts_table, late_table, make_options("hours")
            ),
        ]
        for job in jobs:
            job.wait()
    state_row_counts = [
        sum(state.numRowsTotal for state in job.queries[0].lastProgress.stateOperators)
        for job in jobs
    ]
    assert state_row_counts == [3, 3]
    assert (
        rows(changes_by_day(target.read()), "unique_users")
        == rows(counts_table.read(), "unique_users")
        == [(1,), (50,)]
    )


def test_backdated_and_new_files_in_existing_folders_are_consumed_once(
    options, source, target
):
    subfolder_topic = FolderTopic(source.spark, f"{source.path}/today")
    for offset, age_days in [(1, 0), (2, 0), (3, 30), (4, 0)]:
        publish_messages(
            subfolder_topic,
            message(offset, None),
            message(9 - offset, None, partition=offset),
        )
        latest_file = max(
            Path(subfolder_topic.path).glob("*.parquet"), key=os.path.getmtime
        )
        os.utime(
            latest_file,
            (0, latest_file.stat().st_mtime - age_days * DAY.total_seconds()),
        )
        enrichment.start_mirror(
            source, target, replace(options, from_latest=True)
        ).wait()
    consumed = rows(target.read_at_origin(), "msg_partition", "msg_offset")
    assert consumed == [(0, 2), (0, 3), (0, 4), (2, 7), (3, 6), (4, 5)]


def test_file_collector_ingests_each_file_once_regardless_of_age(
    spark, tmp_path, options, source, target
):
    (tmp_path / "files").mkdir()
    for index in range(2):
        file = tmp_path / "files" / f"{index}.jsonl"
        file.write_text(f"{json.dumps(raw_event(index))}\n{index}\nnot JSON\n")
        os.utime(file, (0, at(days=-30 * index).timestamp()))
        lines_df = read_event_files(spark, f"{tmp_path}/files", streaming=True)
        start_file_collector(lines_df, source, target, CATALOG[1], options).wait()
    assert rows(source.read(), "msg_value") == [
        (encode_confluent_avro(raw_event(index), 1),) for index in range(2)
    ]
    assert rows(target.read(), "msg_value") == [(b"0",), (b"1",)]


def test_jobs_handle_extreme_timestamps(spark, tmp_path, options, events):
    extreme_timestamps = ("0001-01-01T00:00:00+01:00", "9999-12-31T23:59:59-05:00")
    tables = [
        LiveSessions(spark, f"{tmp_path}/sessions"),
        AbandonedCarts(spark, f"{tmp_path}/carts"),
    ]
    for _ in range(2):
        append_events(
            events,
            *(
                event(1, "add_to_cart", ts, customer_id=1, product=1)
                for ts in extreme_timestamps
            ),
        )
        merge_events(events.read(), f"{tmp_path}/merged")
        for index, table in enumerate(tables):
            table.follow(events.stream(), options.child(str(index))).wait()
    assert [table.read().count() for table in tables] == [2, 2]
    assert read_daily_table(spark, f"{tmp_path}/merged").count() == 2
