"""Tests for topics and the feed-related batch jobs."""

import json
import os
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tapeworks.jobs import topics
from tapeworks.jobs.subscribe import subscribe
from tapeworks.operators import envelopes, frames, records
from tapeworks.operators.queries import load_watchlist_and_lookups
from tapeworks.schemas import TRADE_COLUMNS
from tapeworks.sources.landed import FEED_FRAMES, TOPIC_RECORDS
from tapeworks.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    open_topic,
    to_kafka_columns,
)
from tests.support import brute_force
from tests.support.odd_data import make_frame_with_replacement
from tests.support.rows import assert_same_rows, create_dataframe, to_tuples


def test_open_topic_resolves_folder_and_kafka_uris():
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    assert open_topic("kafka://one:9092,two:9092/ticks") == KafkaTopic(
        "one:9092,two:9092", "ticks"
    )


def test_kafka_options_tolerate_data_loss_and_support_starting_offsets():
    topic = KafkaTopic("host:9092", "ticks", {"maxOffsetsPerTrigger": "5"})
    expected = {
        "subscribe": "ticks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }
    assert expected.items() <= topic.read_options("latest").items()
    assert json.loads(topic.read_options({3: 70})["startingOffsets"]) == {
        "ticks": {"3": 70}
    }
    assert topic.write_options()["topic"] == "ticks"


def test_records_round_trip_through_kafka_columns(spark):
    sent_at = datetime(2025, 3, 9, 2, 30)
    sent_df = envelopes.encode_records(
        frames.parse_valid_frames(
            create_dataframe(
                spark, FEED_FRAMES, [(7, 1, sent_at, make_frame_with_replacement())]
            )
        )
    )
    sent_at_utc = sent_at.replace(tzinfo=UTC)
    broker_metadata = {
        "offset": 7,
        "partition": 0,
        "topic": "ticks",
        "timestamp": sent_at_utc,
        "timestampType": 0,
    }
    kafka_df = to_kafka_columns(sent_df).withColumns(
        {name: F.lit(value) for name, value in broker_metadata.items()}
    )
    assert_same_rows(from_kafka_columns(kafka_df).select(*sent_df.columns), sent_df)


def test_batch_publish_rejects_streaming_sink_directory(spark, tmp_path, built_dir):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="written by a stream"):
        FolderTopic(str(tmp_path)).publish(TOPIC_RECORDS.load(spark, built_dir))


def test_rekeyed_topic_is_well_formed_and_builds_same_table(
    spark, workspace, built_dir
):
    target_topic = FolderTopic(workspace.path("by_symbol"))
    topics.rekey_by_symbol(
        TOPIC_RECORDS.load(spark, built_dir), target_topic, partitions=3
    )
    record_metadata = to_tuples(
        target_topic.read(spark).select("msg_partition", "msg_offset", "msg_key")
    )
    for offsets in brute_force.group_by_key(
        (partition, offset) for partition, offset, _ in record_metadata
    ).values():
        assert sorted(offsets) == list(range(len(offsets)))
    assert len({(partition, key) for partition, _, key in record_metadata}) == len(
        {key for _, _, key in record_metadata}
    )

    rebuilt_df = records.last_writes(
        records.decode_trades(target_topic.read(spark), "msg_timestamp")
    )
    assert_same_rows(
        rebuilt_df.select(*TRADE_COLUMNS), brute_force.stream_topic_to_table(built_dir)
    )


def test_quarantine_preserves_raw_bytes(spark, table, built_dir):
    topics.quarantine_undecodable(
        TOPIC_RECORDS.load(spark, built_dir), table.quarantine
    )
    undecodable = [row for row in brute_force.records(built_dir) if row["type"] is None]
    assert_same_rows(
        table.quarantine.read(),
        [[row[name] for name in table.quarantine.columns] for row in undecodable],
    )


def test_subscribe_partitions_output_by_outcome(spark, workspace, built_dir):
    output_path = workspace.path("subscriptions")
    status_df = subscribe(*load_watchlist_and_lookups(spark, built_dir), output_path)
    for outcome, condition in (
        ("subscribed", "is_valid"),
        ("not_validated", "is_valid IS NOT TRUE"),
    ):
        assert_same_rows(
            spark.read.parquet(os.path.join(output_path, f"outcome={outcome}")),
            status_df.filter(condition),
        )
