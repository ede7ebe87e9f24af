"""Tests for the streaming jobs: a worked example, crash recovery, and continuously running queries.

All log lines and messages, including the malformed ones, are synthetic test data.
"""

import os
from datetime import UTC, datetime, timedelta
from itertools import count
from math import log10

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shelfwise.settings import RATING_MARKER
from shelfwise.sources import tables
from shelfwise.sources.store import Store
from shelfwise.sources.streams import (
    OFFSETS_PER_BATCH,
    RECORDS,
    FolderStream,
    KafkaTopic,
    decode_records,
    assign_offsets,
    open_stream,
)
from shelfwise.streaming import intake, recommender
from shelfwise.streaming.running import StreamRun, await_queries
from tests.support import assert_same_rows, make_df, collect_sorted_rows, spark_settings

NOW = datetime(2024, 2, 1, tzinfo=UTC)
USER = 77
SIMILARITIES = [
    (1, 2, 0.95),
    (1, 10, 0.9),
    (1, 11, 0.8),
    (1, 12, 0.7),
    (2, 10, 0.7),
    (3, 10, 0.65),
    (3, 11, 0.75),
    (4, 11, 0.7),
    (4, 12, 0.6),
]

# Each incoming rating and the recommendations expected after it. The user has already rated products 1 to 4.
WORKED_EXAMPLE = [
    ((4, 2.0), [(11, 1.4)]),
    ((3, 3.0), [(10, 1.95), (11, (0.75 * 3 + 0.7 * 2) / 2 - log10(2))]),
    ((2, 4.0), [(10, 2.375)]),
    (
        (1, 5.0),
        [
            (12, 3.5),
            (10, (4.5 + 2.8 + 1.95) / 3 + log10(2)),
            (11, (4 + 2.25 + 1.4) / 3 - log10(2)),
        ],
    ),
    ((99, 5.0), []),
]


@pytest.fixture
def shop(spark, store):
    edges = SIMILARITIES + [(dst, src, sim) for src, dst, sim in SIMILARITIES]
    product_recs = [
        (src, [edge[1:] for edge in edges if edge[0] == src])
        for src in {edge[0] for edge in edges}
    ]
    store.replace(
        tables.PRODUCT_RECS, make_df(spark, tables.PRODUCT_RECS, product_recs)
    )
    store.append(
        tables.RATINGS,
        make_df(
            spark, tables.RATINGS, [(USER, item, None, None) for item in (1, 2, 3, 4)]
        ),
    )
    return store


@pytest.fixture
def messages(tmp_path):
    return FolderStream(tables.RATING_MESSAGES, str(tmp_path / "messages"))


@pytest.fixture
def logs(tmp_path):
    return FolderStream(tables.APP_LOGS, str(tmp_path / "logs"))


@pytest.fixture
def send(spark):
    offsets = count()

    def append_messages(stream, *payloads):
        key = ["key"] if stream.table is tables.RATING_MESSAGES else []
        df = make_df(
            spark,
            stream.table,
            [(next(offsets), NOW, *key, payload) for payload in payloads],
        )
        df.coalesce(1).write.mode("append").parquet(stream.path)

    return append_messages


@pytest.fixture
def catch_up(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), interval=None)


@pytest.fixture
def live(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"), interval="100 milliseconds")


def current_list(store):
    (row,) = store.read(tables.STREAM_RECS).filter(f"user_id = {USER}").collect()
    return [tuple(entry) for entry in row.recs]


def test_each_rating_replaces_recs_regardless_of_event_time(
    shop, messages, send, catch_up
):
    for age, ((item, score), expected) in enumerate(WORKED_EXAMPLE):
        send(messages, f"{USER}|{item}|{score}|{1000 - age}")
        recommender.start_recommender(messages, shop, catch_up).awaitTermination()
        assert_same_rows(current_list(shop), expected)


def test_disabling_codegen_preserves_recs_and_caller_session_config(
    spark, shop, messages, send, catch_up, monkeypatch
):
    monkeypatch.setattr(recommender, "keeps_compiled_code", lambda _: False)
    send(
        messages,
        *(f"{USER}|{item}|{score}|0" for (item, score), _ in WORKED_EXAMPLE[:4]),
    )
    recommender.start_recommender(messages, shop, catch_up).awaitTermination()
    assert_same_rows(current_list(shop), WORKED_EXAMPLE[3][1])
    assert all(
        spark.conf.get(name) != value
        for name, value in recommender.NO_CODEGEN_SETTINGS.items()
    )


def test_micro_batches_disable_parquet_dictionary_filter(
    spark, shop, messages, send, catch_up, monkeypatch
):
    conf_key = "parquet.filter.dictionary.enabled"
    conf_values = []

    def capture_conf(store, recs_df, *_):
        conf_values.append(recs_df.sparkSession.conf.get(conf_key, None))

    monkeypatch.setattr(recommender, "save_lists", capture_conf)
    send(messages, f"{USER}|4|2.0|0")
    recommender.start_recommender(messages, shop, catch_up).awaitTermination()
    assert conf_values == ["false"] and spark.conf.get(conf_key, None) is None


def test_running_stream_reloads_ratings_but_not_similarities(
    spark, shop, logs, messages, send, live
):
    def log_and_wait(*lines):
        send(logs, *lines)
        for query in queries:
            query.processAllAvailable()

    send(logs, "INFO started")
    with recommender.serving_from_logs(logs, messages, shop, live) as queries:
        log_and_wait(
            f"PRODUCT_RATING_PREFIX:{USER}|1|5|0",
            "PRODUCT_RATING_PREFIX: ",
            "PRODUCT_RATING_PREFIX:1|x|5|0",
        )
        assert [item for item, _ in current_list(shop)] == [10, 11, 12]
        shop.append(
            tables.RATINGS, make_df(spark, tables.RATINGS, [(USER, 11, 1.0, 0)])
        )
        shop.replace(tables.PRODUCT_RECS, make_df(spark, tables.PRODUCT_RECS, []))
        log_and_wait(f"PRODUCT_RATING_PREFIX:{USER}|1|5|1")
        assert [item for item, _ in current_list(shop)] == [10, 12]
    assert not any(query.isActive for query in queries)
    assert await_queries(*queries) == {"empty_payloads": 1, "malformed_messages": 1}


def test_text_logs_preserve_order_across_files_and_splits(
    spark, shop, messages, catch_up, tmp_path
):
    (tmp_path / "rotated").mkdir()
    for name, mtime, items in (
        ("z.log", 1_000, range(100, 160)),
        ("a.log", 2_000, range(160, 170)),
    ):
        lines = "".join(
            f"INFO PRODUCT_RATING_PREFIX:{USER}|{item}|4|0\r\nDEBUG other\n"
            for item in items
        )
        (tmp_path / "rotated" / name).write_text(lines)
        os.utime(tmp_path / "rotated" / name, (mtime, mtime))
    logs = open_stream(tables.APP_LOGS, f"text:{tmp_path}/rotated")
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with spark_settings(spark, split_conf):
        recommender.serve_from_logs(logs, messages, shop, catch_up)
    assert [
        entry.product_id for entry in shop.read(tables.HISTORIES).first().history
    ] == list(range(169, 148, -1))

    text_sink = open_stream(tables.RATING_MESSAGES, f"text:{tmp_path}/payloads")
    await_queries(
        intake.start_log_filter(spark, logs, text_sink, catch_up.stage("as_text"))
    )
    assert collect_sorted_rows(spark.read.text(text_sink.path)) == [
        (f"{USER}|{item}|4|0",) for item in range(100, 170)
    ]
    with pytest.raises(ValueError, match="order"):
        recommender.serve_from_logs(logs, text_sink, shop, catch_up)


def test_late_message_does_not_overwrite_newer_score(store, messages, send, catch_up):
    send(messages, "1|1|5|200", "1|2|5|200")
    intake.start_score_merge(messages, store, catch_up).awaitTermination()
    send(messages, "1|1|1|199", "1|2|2|200", "1|3|4|-1", None)
    dropped_counts = await_queries(intake.start_score_merge(messages, store, catch_up))
    assert collect_sorted_rows(store.read(tables.CURRENT_SCORES)) == [
        (1, 1, 5.0, 200, 0),
        (1, 2, 2.0, 200, 3),
    ]
    assert dropped_counts == {"malformed_messages": 1, "invalid_times": 1}


def test_upserts_handle_duplicate_and_out_of_order_updates(
    spark, store, tmp_path, catch_up
):
    updates = FolderStream(tables.STREAM_RECS, str(tmp_path / "saves"))
    for batch in (
        [(5, NOW, USER, [])],
        [(4, NOW, USER, [(1, 1.0)]), (3, NOW, 8, [(2, 1.0)])],
        [(5, NOW, USER, [])],
    ):
        make_df(spark, tables.STREAM_RECS, batch).write.mode("append").parquet(
            updates.path
        )
        recommender.start_list_upserts(updates, store, catch_up).awaitTermination()
        assert current_list(store) == []
    assert store.read(tables.STREAM_RECS).count() == 2


@pytest.fixture
def crashes(monkeypatch):
    """Inject a failure after each streaming commit and restart the query until it completes."""
    committed_batches = set()
    original_commit = Store._commit
    original_start = StreamRun.start

    def commit_then_crash(store, table, df, kind, label):
        result = original_commit(store, table, df, kind, label)
        if label:
            assert (
                table.name,
                label,
            ) not in committed_batches, "a batch was written twice"
            committed_batches.add((table.name, label))
            raise ConnectionError("power cut")
        return result

    def start_with_retries(run, writer):
        while True:
            query = original_start(run, writer)
            try:
                query.awaitTermination()
                return query
            except StreamingQueryException as exc:
                assert "ConnectionError: power cut" in str(exc)

    monkeypatch.setattr(Store, "_commit", commit_then_crash)
    monkeypatch.setattr(StreamRun, "start", start_with_retries)
    return committed_batches


def test_logs_with_same_mtime_get_unique_deterministic_offsets(
    spark, shop, messages, catch_up, tmp_path
):
    (tmp_path / "rotated").mkdir()
    for name, mtime, first_item in (
        ("b.log", 1_000.5, 200),
        ("a.log", 1_000.5, 100),
        ("c.log", 1_000.25, 300),
    ):
        lines = "".join(
            f"PRODUCT_RATING_PREFIX:{USER}|{first_item + i}|4|0\n" for i in range(3)
        )
        (tmp_path / "rotated" / name).write_text(lines)
        os.utime(tmp_path / "rotated" / name, (mtime, mtime))
    recommender.serve_from_logs(
        open_stream(tables.APP_LOGS, f"text:{tmp_path}/rotated"),
        messages,
        shop,
        catch_up,
    )
    history = shop.read(tables.HISTORIES).first().history
    assert [entry.product_id for entry in history] == [
        202,
        201,
        200,
        102,
        101,
        100,
        302,
        301,
        300,
    ]
    assert len({entry.event_seq for entry in history}) == 9


def test_multi_partition_records_are_sent_in_timestamp_order_keyed_by_user(spark):
    topic = open_stream(
        tables.RATING_MESSAGES,
        "kafka://broker.example:9092/ratings",
        {"startingOffsets": "earliest"},
    )
    assert topic == KafkaTopic(
        topic.table, "broker.example:9092", "ratings", {"startingOffsets": "earliest"}
    )
    records = [
        (1, 5, NOW, None, b"+7|3|5|0", None),
        (0, 5, NOW, None, b"7|2|5|0", None),
        (2, 900, NOW - timedelta(hours=1), b"key", b" 007|1|5|0", None),
        (1, 6, NOW, None, "茶".encode(), None),
    ]
    messages_df = assign_offsets(
        decode_records(make_df(spark, RECORDS, records).repartition(4), topic.table),
        batch_id=2,
    )
    payloads = [" 007|1|5|0", "7|2|5|0", "+7|3|5|0", "茶"]
    assert collect_sorted_rows(messages_df.select("msg_offset", "msg_value")) == list(
        enumerate(payloads, 2 * OFFSETS_PER_BATCH + 1)
    )

    records = topic.in_sending_order(messages_df)
    sent_rows = records.selectExpr(
        "string(key)", "string(value)", "spark_partition_id() AS task"
    ).collect()
    assert [row.value for row in sent_rows if row.key == "7"] == payloads[:3]
    assert len({row.task for row in sent_rows if row.key == "7"}) == 1
    assert [row.value for row in sent_rows if row.key is None] == payloads[3:]


def test_topic_preserves_per_user_order_across_partitions_and_crashes(
    spark, store, catch_up, crashes, tmp_path
):
    logs = open_stream(tables.APP_LOGS, f"topic:{tmp_path}/logs")
    ratings = open_stream(tables.RATING_MESSAGES, f"topic:{tmp_path}/ratings")
    payloads = [f"{'0' * (i % 2)}{i % 12}|{i}|4|0" for i in range(58)] + ["broken", ""]
    records = [
        (
            i % 5,
            1_000 * (i % 5) + i,
            NOW + timedelta(seconds=i),
            None,
            (RATING_MARKER + payload).encode(),
            [],
        )
        for i, payload in enumerate(payloads)
    ]
    for batch in (records[:30], records[30:]):
        make_df(spark, RECORDS, batch[::-1]).write.mode("append").parquet(logs.path)
        intake.start_log_filter(spark, logs, ratings, catch_up.stage("filter"))
        intake.start_message_journal(ratings, store, catch_up.stage("journal"))

    journal = sorted(
        store.read(tables.MESSAGE_JOURNAL).collect(), key=lambda row: row.msg_offset
    )
    expected = [(*records[i][:2], payloads[i], i % 12, 1 + i // 12) for i in range(58)]
    assert sorted(row[:5] for row in journal) == sorted(
        [*expected, (*records[58][:2], "broken", None, None)]
    )
    assert (
        len({(row.user_id, row.msg_partition) for row in journal}) == 13
        and len(crashes) == 6
    )
    for partition, user in {(row.msg_partition, row.user_id) for row in journal}:
        offsets = [row.msg_offset for row in journal if row.msg_partition == partition]
        positions = [row.user_pos for row in journal if row.user_id == user]
        assert offsets == list(range(len(offsets))) and positions == sorted(positions)


def test_backlog_is_rate_limited_and_batches_are_logged_across_restarts(
    spark, store, messages, send, catch_up
):
    rate_limited_stream = open_stream(
        tables.RATING_MESSAGES, messages.path, {"maxBytesPerTrigger": "1"}
    )
    assert catch_up.batch_log(spark).collect() == []
    for backlog in ([("1|1|5|0", "junk"), ("junk", None)], [("1|1|5|0", "1|2|5|0")]):
        for payloads in backlog:
            send(messages, *payloads)
        query = intake.start_deduplication(rate_limited_stream, store, catch_up)
        query.awaitTermination()
    assert collect_sorted_rows(store.read(tables.UNIQUE_RATINGS)) == [
        (0, 1, 1, 5.0, 0),
        (5, 1, 2, 5.0, 0),
    ]
    malformed_counts_df = catch_up.batch_log(spark).select(
        "batch_id", "counts.malformed_messages"
    )
    assert collect_sorted_rows(malformed_counts_df) == [(0, 1), (1, 2), (2, 0)]
    assert catch_up.batch_times(spark, target_seconds=0).first().slow_batches == 3
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
