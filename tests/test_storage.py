"""Tests for tables, topics, data lake storage and the shared scratch folder."""

import random
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from clickspark.operators.events import event_time
from clickspark.schemas import ENRICHED_EVENT
from clickspark.sources import topics
from clickspark.sources.files import Location, ScratchFolder
from clickspark.sources.lake import Lake
from clickspark.sources.tables import AppendTable, KeyedTable
from clickspark.streaming.runtime import StreamOptions, start_batches
from clickspark.workspace import materialize, release_materialized, get_shared_folder
from tests.support import (
    at,
    event,
    create_events_df,
    create_df,
    message,
    create_messages_df,
    rows,
)

COLUMNS = ENRICHED_EVENT.spark_type


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id long")
    assert rows(table.read()) == []
    with pytest.raises(Exception, match="broken row"):
        table.append(
            spark.range(100).filter(
                F.assert_true(F.col("id") < 99, "broken row").isNull()
            ),
            "b",
        )
    appended = [
        table.append(spark.range(n, n + 1), load_id)
        for n, load_id in enumerate(["b", "a-b", "b"])
    ]
    assert appended == [True, True, False]
    assert list(table.recent_loads()) == ["a-b", "b"]
    assert (rows(table.read()), rows(table.read("a-b"))) == ([(0,), (1,)], [(1,)])


def test_reads_ignore_orphaned_staging_files(spark, tmp_path):
    spark.range(5, 9).write.parquet(f"{tmp_path}/table/_staging/load-abandoned")
    table = AppendTable(spark, f"{tmp_path}/table", "id long")
    streamed_rows = []
    table.append(spark.range(1), "whole")
    options = StreamOptions(f"{tmp_path}/checkpoint", drain=True)
    start_batches(
        table.stream(),
        lambda batch_df, _: streamed_rows.extend(rows(batch_df)),
        options,
    ).wait()
    assert rows(table.read()) == streamed_rows == [(0,)]


def test_append_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="may hold only"):
        AppendTable(spark, str(tmp_path), "id long").append(
            spark.range(1), "../elsewhere"
        )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key long, value long", ["key"], snapshot_every=3
    )
    expected = {}
    rng = random.Random(0)
    for load_id in range(8):
        changes = [
            (key, load_id, rng.random() < 0.3) for key in rng.sample(range(8), 4)
        ]
        assert table.apply(
            create_df(spark, "key long, value long, deleted boolean", changes),
            str(load_id),
        )
        for key, value, deleted in changes:
            expected.pop(key, None) if deleted else expected.update({key: value})
        assert rows(table.read()) == sorted(expected.items())
    assert not table.apply(create_df(spark, "key long, value long", [(99, 0)]), "1")
    assert dict(rows(table.read(matching=spark.range(3).toDF("key")))) == {
        key: expected[key] for key in expected if key < 3
    }


def test_folder_topic_offsets_increase_across_loads(spark, tmp_path):
    topic = topics.open_topic(spark, f"{tmp_path}/events")
    for load_id in ("b", "a"):
        topic.publish(
            create_messages_df(
                spark, [message(n, load_id.encode()) for n in range(20)]
            ),
            load_id,
        )
    published = rows(topic.read(), "msg_offset", "msg_partition", "msg_value", "topic")
    assert len({row[:2] for row in published}) == 40
    assert [row[2:] for row in published] == [(b"b", "events")] * 20 + [
        (b"a", "events")
    ] * 20
    assert set(rows(topic.read_at_origin(), "msg_offset")) == {(n,) for n in range(20)}


def test_kafka_uri_is_parsed_into_connector_options(spark):
    topic = topics.open_topic(
        spark, "kafka://one:9092,two:9092/raw.events?kafka.security.protocol=SSL"
    )
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }
    read_options = {
        "subscribe": "raw.events",
        "includeHeaders": "true",
        "startingOffsets": "latest",
    }
    assert topic.read_options(from_latest=True) == common_options | read_options
    assert topic.write_options() == common_options | {
        "topic": "raw.events",
        "kafka.compression.type": "snappy",
    }


def test_kafka_columns_map_to_and_from_message_columns(spark):
    messages_df = create_messages_df(
        spark, [message(5, b"value", [("name", "text")], key="key")]
    )
    kafka_df = messages_df.toDF(
        "offset", "partition", "topic", "timestamp", "key", "value", "headers"
    )
    assert (
        topics.from_kafka_columns(kafka_df).first().asDict()
        == messages_df.first().asDict()
    )
    assert (
        topics.to_kafka_columns(messages_df).first().asDict()
        == kafka_df["key", "value", "headers"].first().asDict()
    )


@pytest.mark.parametrize("file_format", ["avro", "json", "parquet"])
def test_lake_partitions_by_utc_hour_and_limits_records_per_file(
    spark, tmp_path, file_format
):
    lake = Lake(spark, str(tmp_path), file_format)
    events = [event(n, time="2024-12-30T05:00:00") for n in range(2500)]
    events += [event(time="2024-12-31T23:30:00-02:00"), event(time="junk")]
    lake.write(create_events_df(spark, events), event_time())
    rows_per_file_df = (
        lake.read(COLUMNS).groupBy("folder", "_metadata.file_path").count()
    )
    assert rows(rows_per_file_df, "folder", "count") == [
        (None, 1),
        *(
            ("year=2024/month=12/day=30/hour=05", row_count)
            for row_count in (500, 1000, 1000)
        ),
        ("year=2025/month=01/day=01/hour=01", 1),
    ]
    assert (
        len(list(tmp_path.glob(f"year=2024/month=12/day=30/hour=05/*.{file_format}")))
        == 3
    )


@pytest.mark.parametrize("hours", [1, 6])
def test_read_range_prunes_partitions_outside_range(spark, tmp_path, hours):
    lake = Lake(spark, str(tmp_path), folder_width=timedelta(hours=hours))
    minutes = [-1, 89, 90, 359, 360]
    lake.write(
        create_events_df(spark, [event(n, time=at(minutes=n)) for n in minutes]),
        event_time(),
    )
    # Corrupt the files in out-of-range partitions so the read fails if it opens them.
    for path in tmp_path.glob("*/*/*/*/*.avro"):
        if not "hour=12" <= path.parent.name <= "hour=17":
            path.write_text("not Avro")
    assert rows(
        lake.read_range(COLUMNS, event_time(), at(minutes=90), at(minutes=360)), "id"
    ) == [(90,), (359,)]


def test_lake_lists_files_only_for_requested_days(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.write(
        create_events_df(spark, [event(time=at(days=n)) for n in range(3)]),
        event_time(),
    )
    assert (
        len(lake.read(COLUMNS, [at(days=2).date(), at(days=9).date()]).inputFiles())
        == 1
    )
    for start, end in [(at(days=8), at(days=9)), (at(days=2), at())]:
        assert rows(lake.read_range(COLUMNS, event_time(), start, end)) == []


def test_materialize_writes_to_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        get_shared_folder(spark).path.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_cleanup_removes_only_owned_scratch_folders(spark, tmp_path):
    with Location(spark, str(tmp_path)).new_scratch_folder(
        "own"
    ) as owned_folder, ScratchFolder(spark, str(tmp_path)):
        assert Path(owned_folder.path).is_dir()
    assert tmp_path.is_dir() and not Path(owned_folder.path).exists()


def test_moved_load_keeps_sequence_number_and_is_not_appended_again(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/table", "id long")
    table.append(spark.range(1), "old")
    (tmp_path / "table" / "load-old").rename(tmp_path / "consumed")
    assert [
        table.append(spark.range(1, 2), load_id) for load_id in ("old", "next")
    ] == [False, True]
    assert (list(table.recent_loads()), table.load_count(), rows(table.read())) == (
        ["next", "old"],
        2,
        [(1,)],
    )


def test_empty_load_is_committed_without_data_folder(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert [table.append(spark.range(row_count), "load") for row_count in (0, 1)] == [
        True,
        False,
    ]
    assert table.folder.names() == rows(table.read("load")) == []


def test_publish_to_topic_with_many_loads_avoids_directory_listing(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "_order").mkdir()
    for sequence_number in range(5000):
        (tmp_path / "_order" / str(sequence_number)).write_text(
            f"batch-{sequence_number}"
        )
    original_exists = Location.exists
    exists_calls = []
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "_glob")
    topic = topics.FolderTopic(spark, str(tmp_path))
    topic.publish(create_messages_df(spark, [message(1, None)]), "batch-5000")
    assert len(exists_calls) < 70
    assert rows(topic.read(), "msg_offset") == [(5000 << 33,)]


def test_release_materialized_deletes_backing_files(spark):
    materialized_df = materialize(spark.range(3))
    files = [Path(uri.removeprefix("file://")) for uri in materialized_df.inputFiles()]
    release_materialized(materialized_df.select("id"))
    assert files and all(file.exists() for file in files)
    release_materialized(materialized_df)
    assert not any(file.exists() for file in files)
