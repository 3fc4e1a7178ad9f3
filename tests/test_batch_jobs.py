"""Tests for batch job output and idempotency."""

import json

import pytest

from clickspark.analytics.topics import audit_delivery
from clickspark.functions.times import timestamp_literal
from clickspark.jobs import lake as lake_jobs
from clickspark.jobs import messages as jobs
from clickspark.jobs.incremental import CustomerActivity, DailyUserCounts
from clickspark.operators.events import event_time
from clickspark.schemas import ENRICHED_EVENT
from clickspark.sources.files import Location
from clickspark.sources.lake import Lake
from clickspark.sources.topics import FolderTopic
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
    rows,
)

CORRELATION_HEADERS = [("X-Correlation-ID", "request")]


def test_backfill_inserts_only_new_messages(spark, tmp_path):
    events = jobs.enriched_table(spark, f"{tmp_path}/events", CATALOG[2])
    failures = jobs.failure_table(spark, f"{tmp_path}/failures")
    malformed = message(0, b"\1broken", CORRELATION_HEADERS)
    for offsets in ([5, 6], [5, 6], [1, 6]):
        messages_df = create_messages_df(
            spark,
            [
                malformed,
                *(
                    message(
                        n, encode_confluent_avro(raw_event(), 1), CORRELATION_HEADERS
                    )
                    for n in offsets
                ),
            ],
        )
        jobs.backfill_enriched(
            messages_df, CATALOG.versions(1), CATALOG[2], events, failures
        )
    assert rows(events.read(), "msg_offset", "metadata.correlation_id") == [
        (n, "request") for n in (1, 5, 6)
    ]
    assert rows(failures.read(), "msg_offset", "msg_value", "error") == [
        (0, b"\1broken", "bad_magic")
    ]


def test_schema_upgrade_preserves_envelope_and_is_idempotent(spark, tmp_path):
    upgraded_once, upgraded_twice, dead_letter_topic = (
        FolderTopic(spark, f"{tmp_path}/{name}") for name in "abc"
    )
    v1_message = message(
        1,
        encode_confluent_avro(raw_event(), 1),
        CORRELATION_HEADERS * 2,
        time=at(hours=1),
    )
    source_df = create_messages_df(spark, [v1_message, message(2, None)])
    jobs.upgrade_messages(
        source_df, CATALOG.versions(1), upgraded_once, dead_letter_topic, "first"
    )
    jobs.upgrade_messages(
        upgraded_once.read(),
        CATALOG.versions(1),
        upgraded_twice,
        dead_letter_topic,
        "second",
    )
    for topic in (upgraded_once, upgraded_twice):
        (row,) = topic.read().collect()
        assert (row.msg_value, row.record_ts, decode_headers(row)) == (
            encode_confluent_avro(raw_event(), 3),
            at(hours=1),
            CORRELATION_HEADERS * 2,
        )
    assert [decode_headers(row) for row in dead_letter_topic.read().collect()] == [
        [("X-Error-Message", "null_value")]
    ]


def test_replay_publishes_each_dead_letter_exactly_once_after_failure(spark, tmp_path):
    raw_topic = FolderTopic(spark, f"{tmp_path}/raw")
    invalid_topic = FolderTopic(spark, f"{tmp_path}/remaining")
    ledger = jobs.replay_ledger(spark, f"{tmp_path}/ledger")
    # Synthetic client errors: hyphenated keys and quoted numbers.
    quoted_json = json.dumps(raw_event("-007", customer_id="12"))
    repairable_json = quoted_json.replace("user_agent", "user-agent").replace(
        "customer_id", "customer-id"
    )
    dead_letters_df = create_messages_df(
        spark,
        [
            message(1, repairable_json.encode(), CORRELATION_HEADERS),
            message(2, b"{cut", CORRELATION_HEADERS),
        ],
    )

    with pytest.raises(ConnectionError):
        jobs.replay_dead_letters(
            dead_letters_df,
            CATALOG[1],
            raw_topic,
            UnavailableTopic(spark, invalid_topic.path),
            ledger,
        )
    jobs.replay_dead_letters(
        dead_letters_df, CATALOG[1], raw_topic, invalid_topic, ledger
    )
    jobs.replay_dead_letters(
        dead_letters_df,
        CATALOG[1],
        UnavailableTopic(spark, raw_topic.path),
        invalid_topic,
        ledger,
    )

    (recovered,), (still_invalid,) = (
        raw_topic.read().collect(),
        invalid_topic.read().collect(),
    )
    assert (recovered.msg_value, decode_headers(recovered)) == (
        encode_confluent_avro(raw_event(-7, customer_id=12), 1),
        CORRELATION_HEADERS,
    )
    assert (still_invalid.msg_value, decode_headers(still_invalid)) == (
        b"{cut",
        [*CORRELATION_HEADERS, ("X-Error-Message", "not_json")],
    )


def test_merge_preserves_existing_files_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    undated_event = event(3, time="junk")
    lake_jobs.create_event_table(
        create_events_df(spark, [event(1), event(2, time=at(days=-1)), undated_event]),
        path,
    )
    files_before = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}

    source_df = create_events_df(
        spark,
        [
            event(1, request="resent"),
            event(1, page=""),
            event(1, page=""),
            undated_event,
        ],
    )
    assert rows(lake_jobs.merge_events(source_df, path)) == [
        (None, 0, 1),
        (at().date(), 1, 2),
    ]
    assert rows(lake_jobs.merge_events(source_df, path)) == [
        (None, 0, 1),
        (at().date(), 0, 3),
    ]

    files_after = {file: file.read_bytes() for file in tmp_path.rglob("*.parquet")}
    assert files_before.items() <= files_after.items()
    assert [file.parent.name for file in files_after.keys() - files_before.keys()] == [
        "event_date=2024-12-30"
    ]


@pytest.fixture
def hourly_lake(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/hourly", records_per_file=7)
    events = [event(n % 50, time=at(minutes=n % 200)) for n in range(300)] + [
        event(n, time="junk") for n in range(101)
    ]
    lake.write(create_events_df(spark, [*events, event(time=at(days=1))]), event_time())
    return lake


def test_compaction_minimizes_file_count_and_preserves_records(
    spark, tmp_path, hourly_lake
):
    report = lake_jobs.compact_lake(
        hourly_lake,
        ENRICHED_EVENT.spark_type,
        f"{tmp_path}/daily",
        records_per_file=100,
    )
    compacted_df = lake_jobs.read_daily_table(spark, f"{tmp_path}/daily")
    today, tomorrow = at().date(), at(days=1).date()
    rows_per_file_df = compacted_df.groupBy("event_date", "_metadata.file_path").count()
    assert rows(rows_per_file_df, "event_date", "count") == [
        (None, 1),
        (None, 100),
        *[(today, 100)] * 3,
        (tomorrow, 1),
    ]
    assert rows(report.drop("source_files")) == [
        (None, 101, 1),
        (today, 300, 4),
        (tomorrow, 1, 1),
    ]
    columns = ("id", "event.*", "metadata.*")
    assert rows(compacted_df, *columns) == rows(
        hourly_lake.read(ENRICHED_EVENT.spark_type), *columns
    )
    with pytest.raises(FileExistsError):
        lake_jobs.compact_lake(
            hourly_lake, ENRICHED_EVENT.spark_type, f"{tmp_path}/daily"
        )


def test_compaction_minimizes_file_count_when_source_file_is_split_across_tasks(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20k")
    lake = Lake(session, f"{tmp_path}/hourly", records_per_file=10**6)
    df = session.range(90_000)
    lake.write(df.selectExpr("xxhash64(id) AS id").coalesce(1), timestamp_literal(at()))
    report = lake_jobs.compact_lake(
        lake, df.schema, f"{tmp_path}/daily", records_per_file=30_000
    )
    assert rows(report, "records", "source_files") == [(90_000, 1)]
    assert len(list(tmp_path.glob("daily/*/*.parquet"))) == 3


def test_compaction_rejects_empty_day_list(tmp_path, hourly_lake):
    with pytest.raises(ValueError, match="no day was chosen"):
        lake_jobs.compact_lake(
            hourly_lake, ENRICHED_EVENT.spark_type, f"{tmp_path}/daily", days=[]
        )


def test_late_records_are_merged_once_after_interrupted_partition_swap(
    spark, tmp_path, hourly_lake, monkeypatch
):
    schema = ENRICHED_EVENT.spark_type
    path = f"{tmp_path}/daily"
    original_move_to = Location.move_to
    lake_jobs.compact_lake(hourly_lake, schema, path, records_per_file=100)
    unaffected_files = set(tmp_path.glob("daily/event_date=2024-12-31/*.parquet"))
    hourly_lake.write(
        create_events_df(
            spark, [event(), event(time="junk"), event(time=at(days=-400))]
        ),
        event_time(),
    )

    def fail_between_renames(source, target):
        if "_staging" in source.path and source.path.endswith("2024-12-30"):
            raise OSError("the store is down")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="the store is down"
    ):
        patch.setattr(Location, "move_to", fail_between_renames)
        lake_jobs.merge_late_records(hourly_lake, schema, path, 100)
    assert rows(lake_jobs.merge_late_records(hourly_lake, schema, path, 100)) == [
        (None, 1),
        (at().date(), 1),
    ]
    assert rows(lake_jobs.merge_late_records(hourly_lake, schema, path, 100)) == []

    daily_df = lake_jobs.read_daily_table(spark, path)
    assert rows(daily_df, "id", "event.*") == rows(
        hourly_lake.read(schema), "id", "event.*"
    )
    assert len(daily_df.inputFiles()) == 2 + 1 + 4 + 1
    assert (
        set(tmp_path.glob("daily/event_date=2024-12-31/*.parquet")) == unaffected_files
    )


def test_merge_evaluates_source_once(spark, tmp_path):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    source_df = create_events_df(spark, [event(n) for n in range(5)])
    lake_jobs.merge_events(
        source_df.mapInArrow(count_rows, source_df.schema), str(tmp_path)
    )
    assert rows_evaluated.value == 5


def test_compaction_reads_only_selected_day_partitions(tmp_path, hourly_lake):
    # Corrupt the files that should be pruned so that reading them would fail.
    for file in tmp_path.glob("hourly/*/*/day=30/*/*.avro"):
        file.write_text("not Avro")
    day = at(days=1).date()
    report = lake_jobs.compact_lake(
        hourly_lake, ENRICHED_EVENT.spark_type, f"{tmp_path}/daily", days=[day]
    )
    assert rows(report) == [(day, 1, 1, 1)]


def test_compaction_is_not_published_on_data_loss(tmp_path, hourly_lake, monkeypatch):
    assign_to_files = lake_jobs._deal_to_files
    monkeypatch.setattr(
        lake_jobs,
        "_deal_to_files",
        lambda *args: assign_to_files(*args).filter("id <> 77"),
    )
    with pytest.raises(lake_jobs.CompactionError):
        lake_jobs.compact_lake(
            hourly_lake, ENRICHED_EVENT.spark_type, f"{tmp_path}/daily"
        )
    assert [entry.name for entry in tmp_path.iterdir()] == ["hourly"]


def test_late_data_updates_past_days_and_interrupted_load_resumes(
    spark, tmp_path, monkeypatch
):
    daily_users = DailyUserCounts(spark, str(tmp_path))
    initial_df = create_events_df(
        spark, [event(customer_id=1), event(customer_id=2), event()]
    )
    late_df = create_events_df(
        spark, [event(customer_id=n, arrived=at(days=3)) for n in (2, 3)]
    )
    daily_users.apply(initial_df, "first")
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(daily_users.counts, "apply", None)
        daily_users.apply(late_df, "late")
    for events_df, load_id in [
        (late_df, "late"),
        (initial_df, "first"),
        (late_df, "late-under-another-name"),
    ]:
        daily_users.apply(events_df, load_id)
    assert rows(daily_users.counts.read()) == [("2024-12-30", 3)]
    assert rows(daily_users.history.read()) == [
        ("2024-12-30", at().date(), 2, 2),
        ("2024-12-30", at(days=3).date(), 1, 3),
    ]


def test_customer_activity_is_idempotent_and_independent_of_load_order(spark, tmp_path):
    activity = CustomerActivity(spark, str(tmp_path))
    newer_df = create_events_df(
        spark, [event(customer_id=1, page="/new?x", time=at(hours=1))]
    )
    older_df = create_events_df(
        spark,
        [
            event(customer_id=1, page="/old"),
            event(1, "placed_order", "junk", customer_id=2),
        ],
    )
    for events_df, load_id in [
        (newer_df, "newer"),
        (older_df, "older"),
        (newer_df, "newer"),
    ]:
        activity.apply(events_df, load_id)
    assert rows(activity.read()) == [
        (1, 2, 0, at(), at(hours=1), "/new"),
        (2, 1, 1, None, None, None),
    ]


def test_audit_detects_missing_and_duplicate_messages(spark):
    topic_df, archived_df, quarantined_df = (
        create_messages_df(spark, [message(n, None) for n in offsets])
        for offsets in ([1, 2, 3, 4], [1, 2], [2, 3])
    )
    assert rows(
        audit_delivery(topic_df, archived=archived_df, set_aside=quarantined_df)
    ) == [(0, 4, 2, 2, 1, 1)]
