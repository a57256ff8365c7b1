"""Tests for Kafka and Cassandra connector options and row conversion. Hosts are fake and never contacted."""

import time
from datetime import UTC, date
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import add_capture_file, time_at, to_epoch_ms, record
from tickloom.functions.times import DAY
from tickloom.sources.market_tables import raw_store
from tickloom.sources.topics import (
    FolderTopic,
    from_kafka_rows,
    to_kafka_rows,
    open_topic,
)
from tickloom.streaming.market import start_raw_stream
from tickloom.streaming.runner import Run


def test_kafka_url_is_parsed_into_connector_options():
    topic = open_topic(
        "kafka://one.example:9092,two.example:9092/trades?minPartitions=64"
    )
    options = topic.source_options(from_latest=True)
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (
        options["subscribe"],
        options["startingOffsets"],
        options["minPartitions"],
    ) == ("trades", "latest", "64")
    assert topic.sink_options()["topic"] == "trades"
    assert open_topic("s3a://bucket/trades") == FolderTopic("s3a://bucket/trades")


def test_kafka_round_trip_preserves_write_order(spark):
    records = [("Ö", [7, 2], b"sequenced"), (None, None, b"foreign")]
    sent = to_kafka_rows(
        spark.createDataFrame(
            records, "record_key string, sequence array<bigint>, payload binary"
        )
    )
    appended_at = F.timestamp_millis(F.lit(to_epoch_ms(time_at(1))))
    kafka_metadata = {
        "partition": F.lit(2),
        "offset": F.lit(40).cast("bigint"),
        "timestamp": appended_at,
    }
    started_us = time.time_ns() // 1_000
    received = from_kafka_rows(sent.withColumns(kafka_metadata)).select(
        "record_key", "write_order", "appended_at", "payload"
    )
    rows = collect_rows(received)
    assert started_us <= (published_us := rows[0][1][0]) <= time.time_ns() // 1_000
    assert_rows_equal(
        rows,
        [
            ("Ö", [published_us, 7, 2], time_at(1), b"sequenced"),
            (None, [to_epoch_ms(time_at(1)) * 1_000, 2, 40], time_at(1), b"foreign"),
        ],
    )


def test_cassandra_sink_deduplicates_by_key_and_maps_columns(
    spark, tmp_path, monkeypatch
):
    # Stub the connector with Parquet reads and writes.
    storage_path = str(tmp_path / "stored")
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: writer.parquet(storage_path)
    )
    monkeypatch.setattr(
        DataFrameReader, "load", lambda reader: reader.parquet(storage_path)
    )
    store = raw_store(spark, "cassandra://db.example:9042/market/trades")
    assert store.options["spark.cassandra.connection.host"] == "db.example:9042"
    assert (store.options["keyspace"], store.options["table"]) == ("market", "trades")

    trades = [
        ("A", 1.0, 1, 0),
        ("A", 0.1, 2, 0),
        (None, 1.0, 1, 0),
        ("", 1.0, 1, 0),
        ("A", 3.0, 3, DAY),
    ]
    add_capture_file(
        tmp_path / "topic",
        "trade_records",
        [(n, 0, time_at(n), record(*trade)) for n, trade in enumerate(trades)],
    )
    run = Run(str(tmp_path / "progress"), until_done=True)
    start_raw_stream(
        FolderTopic(str(tmp_path / "topic")), store, run
    ).awaitTermination()

    written_rows = (
        spark.read.parquet(storage_path).orderBy("timestamp").toArrow().to_pylist()
    )
    assert len(written_rows) == 2
    assert written_rows[0] == {
        "symbol": "A",
        "timestamp": time_at(0).replace(tzinfo=UTC),
        "price": Decimal("0.1"),
        "volume": 2,
    }
    assert_rows_equal(
        store.read(since=date(2024, 3, 7)), [("A", time_at(DAY), Decimal(3), 3)]
    )


def test_cassandra_url_requires_keyspace_and_table(spark):
    with pytest.raises(ValueError, match="keyspace"):
        raw_store(spark, "cassandra://db.example/market")
