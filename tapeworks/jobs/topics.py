"""Batch jobs that populate, validate and rebuild topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks import schemas
from tapeworks.functions.times import from_millis, now_millis
from tapeworks.monitoring.topic import find_blocking_records
from tapeworks.operators import envelopes, records
from tapeworks.plans.sliced import SlicedOrder, running_count, with_range_slices
from tapeworks.schemas import RECORD_KEY
from tapeworks.sources.keyed_table import KeyedTable
from tapeworks.sources.topics import Topic
from tapeworks.sources.workspace import materialize, save


def publish_envelopes(parsed: DataFrame, topic: Topic, rejected_path: str) -> DataFrame:
    """Publish the parsed envelopes that conform to the wire format. Save and return the rest with rejection reasons."""
    validated = envelopes.validate_envelopes(parsed)
    valid_envelopes = validated.filter(F.col("reason").isNull()).withColumns(
        {
            "session_id": F.lit(None).cast("bigint"),
            "received_at": from_millis(F.lit(now_millis())),
        }
    )
    rejected = save(validated.filter(F.col("reason").isNotNull()), rejected_path)
    topic.publish(envelopes.encode_records(valid_envelopes))
    return rejected


def quarantine_undecodable(
    topic_records: DataFrame, quarantine: KeyedTable
) -> DataFrame:
    """Copy undecodable records to the quarantine table and return them with the number of records each blocks."""
    decoded = records.decode(
        records.deduplicate_payloads(topic_records, "msg_timestamp", "msg_key")
    )
    decode_status = materialize(
        records.nullify_decodable_payloads(decoded).drop("msg_type", "msg_data")
    )
    undecodable = decode_status.filter(~F.col("is_decodable")).drop("is_decodable")
    quarantine.create().upsert(undecodable)
    return undecodable.join(find_blocking_records(decode_status), list(RECORD_KEY))


def rekey_by_symbol(
    topic_records: DataFrame, target: Topic, partitions: int = 6
) -> DataFrame:
    """Split records by symbol and republish them keyed by symbol. Return the payloads with their source records.

    All records for a symbol go to one partition. Offsets follow the trade table's write precedence, so
    replaying the new topic produces the same table as replaying the original.
    """
    symbol_records = materialize(
        records.split_by_symbol(
            records.deduplicate_payloads(topic_records, "msg_timestamp")
        )
    )
    order_cols = ["msg_timestamp", *RECORD_KEY, "part"]
    publish_order = SlicedOrder(["target"], order_cols, F.col("slice"))
    routed = with_range_slices(
        symbol_records.withColumn(
            "target", F.pmod(F.xxhash64("msg_key"), F.lit(partitions))
        ),
        order_cols,
    )
    target.publish(
        publish_order.running(routed, inclusive=False, place=running_count()).select(
            F.col("place").alias("msg_offset"),
            F.col("target").alias("msg_partition"),
            "msg_key",
            "msg_value",
            "msg_timestamp",
            F.lit(None).cast(schemas.ORIGIN).alias("origin"),
        )
    )
    return symbol_records
