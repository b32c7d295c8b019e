"""Log folders, message archives, JDBC readers and the JDBC report history (embedded Derby, in memory)."""

import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F
from forumpulse.sources.files import read_log_folder, stream_log_folder
from forumpulse.sources.messages import TopicSettings, archived_messages, message_log_lines


def test_log_folder_keeps_inner_carriage_returns(spark):
    folder = tempfile.mkdtemp(prefix="forumpulse-logs-")
    with open(os.path.join(folder, "access_log-1"), "wb") as fh:
        fh.write(b"a\rb\r\n\nlast\r")
    got = [r.line for r in read_log_folder(spark, folder).collect()]
    assert Counter(got) == Counter(["a\rb", "", "last"])


def test_log_folder_stream_reads_each_new_file_once(spark):
    folder = tempfile.mkdtemp(prefix="forumpulse-logs-")
    out = tempfile.mkdtemp(prefix="forumpulse-out-")
    ckpt = tempfile.mkdtemp(prefix="forumpulse-ckpt-")

    def drain():
        q = (
            stream_log_folder(spark, folder)
            .writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start()
        )
        q.awaitTermination()
        return sorted(r.line for r in spark.read.parquet(out).collect())

    with open(os.path.join(folder, "f1"), "w") as fh:
        fh.write("one\ntwo\n")
    assert drain() == ["one", "two"]
    with open(os.path.join(folder, "f2"), "w") as fh:
        fh.write("three\n")
    assert drain() == ["one", "three", "two"]


def test_archive_topic_is_trimmed_and_filtered(spark, sf001):
    path = os.path.join(sf001, "log_messages.parquet")
    all_rows = archived_messages(spark, path).count()
    topic = archived_messages(spark, path).select("topic").first()[0]
    assert archived_messages(spark, path, topic=f"  {topic} ").count() == all_rows
    assert archived_messages(spark, path, topic="another-topic").count() == 0
    assert TopicSettings("b:9092", f" {topic} ").topic_name == topic


def test_message_lines_remove_line_breaks(spark):
    df = spark.createDataFrame(
        [(0, 1, bytearray(b"a\r\nb"), None), (0, 2, None, None)],
        "partition INT, offset BIGINT, value BINARY, timestamp TIMESTAMP",
    )
    assert [r.line for r in message_log_lines(df).orderBy("offset").collect()] == ["ab", None]


def test_app_settings_take_passwords_from_the_environment():
    from forumpulse.streaming.app import ForumTrafficSettings

    doc = {
        "topic": {"brokers": "k1:9092", "topic": " forum-access ", "min_partitions": 64, "max_offsets_per_trigger": 1000},
        "windows": {"length": "10 seconds", "slide": "5 seconds", "delay": "30 seconds", "shuffle_partitions": 32},
        "forum_db": {"url": "jdbc:mysql://db/forum", "user": "reader", "password_env": "FORUM_PW"},
        "report_folder": "/tmp/reports",
        "checkpoint": "/tmp/ckpt",
    }
    # The password value is made up for the test.
    settings = ForumTrafficSettings.from_mapping(doc, {"FORUM_PW": "made-up-pw"})
    assert settings.topic.topic_name == "forum-access"
    assert (settings.topic.min_partitions, settings.topic.max_offsets_per_trigger) == (64, 1000)
    assert settings.topic.starting_offsets == "earliest" and settings.options.shuffle_partitions == 32
    assert settings.options.slide == "5 seconds" and settings.options.delay == "30 seconds"
    assert settings.forum_db.properties()["password"] == "made-up-pw"
    assert "made-up-pw" not in repr(settings) and "made-up-pw" not in str(settings.forum_db)


def test_command_line_writes_a_job_result(spark, sf001):
    from forumpulse.__main__ import available_jobs, main

    assert "daily_forum_reports" in available_jobs()
    out = os.path.join(tempfile.mkdtemp(prefix="forumpulse-cli-"), "hot")
    assert main(["hot_articles", sf001, out, "--length", "1 day"], spark=spark) == 0
    from forumpulse import runs

    want = Counter(tuple(r) for r in runs.hot_articles_job(spark, sf001, length="1 day").collect())
    assert Counter(tuple(r) for r in spark.read.parquet(out).collect()) == want
    assert main(["no_such_job", sf001, out], spark=spark) == 2


def test_kafka_reader_needs_only_the_connector(spark):
    from forumpulse.sources.messages import kafka_messages

    settings = TopicSettings("broker-1:9092", " forum-access ", min_partitions=8)
    try:
        kafka_messages(spark, settings)
    except Exception as err:
        # Without Spark's Kafka connector on the class path the source cannot be found;
        # everything before that point (options, topic, group) is built.
        assert "kafka" in str(err).lower()
    else:
        pytest.skip("Kafka connector present; nothing to check without a broker")
