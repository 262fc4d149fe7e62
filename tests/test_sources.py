"""Tests for tables, topics and the shared directory."""

from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error

from rainfare import Lake
from rainfare.catalog import TRIP_FEED, TableSpec
from rainfare.schemas import MESSAGE_COLUMNS
from rainfare.session import get_shared_dir
from rainfare.sources.tables import Table
from tests.builders import add_file, append, make_df, utc
from tests.support import Stopped, list_data_files, collect_sorted_rows

ITEMS_SPEC = TableSpec("items", {"value": "int", "day": "date"}, "day")
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
MESSAGE_SCHEMA = {"msg_key": "string", "msg_value": "string"}


@pytest.fixture
def items(spark):
    return lambda *rows: make_df(spark, ITEMS_SPEC.columns, rows)


@pytest.fixture
def table(lake, items):
    table = lake.table(ITEMS_SPEC)
    assert table.replace(items((1, MONDAY), (2, TUESDAY))) == 2
    return table


def test_replace_partition_leaves_other_partitions_untouched(table, items):
    tuesday_files = list_data_files(table, TUESDAY)
    assert table.replace(items((3, MONDAY), (4, MONDAY)), [MONDAY]) == 2
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY), (3, MONDAY), (4, MONDAY)]
    assert list_data_files(table, TUESDAY) == tuesday_files


def test_replace_with_empty_input_clears_partition(table, items):
    assert table.replace(items(), [MONDAY]) == 0
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY)]


def test_full_replace_drops_partitions_missing_from_input(table, items):
    table.replace(items((3, TUESDAY)))
    assert collect_sorted_rows(table.read()) == [(3, TUESDAY)]


def test_replace_fails_on_rows_outside_target_partitions(table, items):
    with pytest.raises(PySparkException, match="outside the dates"):
        table.replace(items((3, MONDAY), (4, TUESDAY)).repartition(2), [MONDAY])
    assert collect_sorted_rows(table.read()) == [(1, MONDAY), (2, TUESDAY)]


def test_failed_replace_preserves_existing_rows(table, items):
    failing_df = (
        items((3, MONDAY))
        .repartition(2)
        .withColumn("value", raise_error(lit("lost")).cast("int"))
    )
    with pytest.raises(PySparkException, match="lost"):
        table.replace(failing_df, clustered=True)
    assert collect_sorted_rows(table.read()) == [(1, MONDAY), (2, TUESDAY)]


def test_failed_replace_preserves_unpartitioned_table(lake, items):
    table = lake.table(TableSpec("flat", ITEMS_SPEC.columns))
    table.replace(items((1, MONDAY)))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            items((3, MONDAY))
            .repartition(2)
            .withColumn("value", raise_error(lit("lost")).cast("int"))
        )
    assert collect_sorted_rows(table.read()) == [(1, MONDAY)]


def test_rewrite_can_read_target_table_and_cleans_up_staging(table):
    table.rewrite(table.read().withColumn("value", col("value") * 10))
    assert collect_sorted_rows(table.read()) == [(10, MONDAY), (20, TUESDAY)]
    assert table.side_folder("staged").names() == []


def test_rewrite_interrupted_after_deleting_old_files_is_recovered_once(
    table, items, monkeypatch
):
    def delete_old_files_and_fail(*_, **__):
        for path in list_data_files(table, MONDAY):
            Path(path).unlink()
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Table, "_write", delete_old_files_and_fail)
        table.rewrite(
            table.read().filter("value = 1").withColumn("value", lit(10)), [MONDAY]
        )
    table.recover()
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY), (10, MONDAY)]

    table.replace(items((7, MONDAY)), [MONDAY])
    table.recover()
    assert collect_sorted_rows(table.read()) == [(2, TUESDAY), (7, MONDAY)]


def test_add_batch_is_idempotent_per_batch_id(lake, items):
    table = lake.table(ITEMS_SPEC)
    for batch_id, value in ((0, 1), (1, 2), (1, 2)):
        table.add_batch(items((value, MONDAY)), batch_id)
    assert collect_sorted_rows(table.read()) == [(1, MONDAY), (2, MONDAY)]


def test_sandbox_append_does_not_modify_base_table(spark, lake, items):
    add_file(lake.root, ITEMS_SPEC, [{"value": 1, "day": MONDAY}])
    sandbox = Lake.sandbox(spark, lake.root, ITEMS_SPEC)
    append(sandbox, ITEMS_SPEC, [(2, TUESDAY)])

    assert collect_sorted_rows(sandbox.read(ITEMS_SPEC)) == [(1, MONDAY), (2, TUESDAY)]
    assert collect_sorted_rows(lake.read(ITEMS_SPEC)) == [(1, MONDAY)]
    with pytest.raises(ValueError, match="only be appended"):
        sandbox.table(ITEMS_SPEC).replace(items())


def test_file_backed_topic_assigns_contiguous_offsets_across_sends(spark, lake):
    topic = lake.topic(TRIP_FEED)
    messages = make_df(
        spark, MESSAGE_SCHEMA, [(str(number), "{}") for number in range(12)]
    )
    assert [topic.send(messages.repartition(num_tasks)) for num_tasks in (2, 3)] == [
        12,
        12,
    ]

    partition_offsets = collect_sorted_rows(topic.read(), "msg_partition", "msg_offset")
    assert len(set(partition_offsets)) == 24
    assert all(
        offset == 0 or (partition, offset - 1) in partition_offsets
        for partition, offset in partition_offsets
    )


def test_per_key_partition_and_order_are_independent_of_task_count(spark, lake):
    topic = lake.topic(TRIP_FEED)
    for start_id, num_tasks in ((0, 1), (100, 4), (200, 3)):
        ids_df = spark.range(start_id, start_id + 100, numPartitions=num_tasks)
        topic.send(
            ids_df.selectExpr(
                "string(nullif(id % 10, 0)) AS msg_key", "string(id) AS msg_value"
            )
        )

    records_by_key = {}
    for key, partition, _, value in collect_sorted_rows(
        topic.read(), "msg_key", "msg_partition", "msg_offset", "msg_value"
    ):
        records_by_key.setdefault(key, []).append((partition, int(value)))
    assert len({partition for partition, _ in records_by_key.pop(None)}) > 1
    for key, records in records_by_key.items():
        assert records == [
            (records[0][0], number) for number in range(int(key), 300, 10)
        ]


def test_kafka_topic_uses_connector_columns_and_options(spark, tmp_path, monkeypatch):
    """The Kafka connector is mocked, and the broker address is a placeholder."""
    record = (b"key", b"{}", "trips_raw", 1, 2, utc("2026-03-05"))
    kafka_df = make_df(spark, MESSAGE_COLUMNS, [record]).toDF(
        "key", "value", "topic", "partition", "offset", "timestamp"
    )
    mock_load = MagicMock(return_value=kafka_df)
    original_save = DataFrameWriter.save
    captured_write = {}

    def fake_save(writer, **options):
        captured_write.update(options, columns=writer._df.columns)
        original_save(writer, format="noop", mode="append")

    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    topic = Lake(spark, str(tmp_path), kafka_servers="broker.invalid:9092").topic(
        TRIP_FEED
    )

    assert collect_sorted_rows(topic.read(), *MESSAGE_COLUMNS) == [record]
    assert topic.send(topic.read()) == 1
    connection_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
    read_options = {
        "subscribe": "trips_raw",
        "startingOffsets": "earliest",
        "maxRecordsPerPartition": "1000000",
    }
    assert mock_load.call_args.kwargs == connection_options | read_options
    assert (
        captured_write.items()
        >= (
            connection_options | {"topic": "trips_raw", "columns": ["key", "value"]}
        ).items()
    )


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = MagicMock(conf={})
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
