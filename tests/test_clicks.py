"""Click message validation and the restartable click-total streams."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from tally.operators import clicks as C
from tally.plans import clicks
from tally.streaming import clicks as SC
from tally.streaming import store as S
from tally.streaming.sources import topic_records_stream
from tests.conftest import assert_same_rows

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)

# Messages made up for the test: dirty shapes a topic can deliver.
MESSAGES = [
    ('{"uid":"A","click_count":3,"event_time":"1709251286521","os_type":"iOS"}', ("A", 3, 1709251286521, "iOS")),
    ('{"uid":"A","click_count":"3.7"}', ("A", 3, None, None)),
    ('{"uid":"A","click_count":2.9,"event_time":1709251286000}', ("A", 2, 1709251286000, None)),
    ('{"uid":"A","click_count":1e1}', ("A", 10, None, None)),
    ('{"click_count":"4","uid":"a","os_type":null,"app_ver":"1"}', ("a", 4, None, None)),
    ('{ "uid" : "B" , "click_count" : "0" , "event_time" : 1.7e12 }', ("B", 0, None, None)),
    ('{"uid":"A","click_count":"1e1"}', None),
    ('{"uid":"A","click_count":-1}', None),
    ('{"uid":"A","click_count":"NaN"}', None),
    ('{"uid":"A","click_count":""}', None),
    ('{"uid":"A","click_count":null}', None),
    ('{"uid":"A"}', None),
    ('{"uid":"","click_count":1}', None),
    ('{"uid":5,"click_count":1}', None),
    ('[]', None),
    ('{}', None),
    ('null', None),
    ('', None),
    (None, None),
    ('{"uid":"A","click', None),
]


def _records(spark, rows):
    return spark.createDataFrame(rows, C.TOPIC_RECORD_SCHEMA)


def test_message_validation(spark):
    rows = [(i, 0, "user_events", None, m, T0) for i, (m, _) in enumerate(MESSAGES)]
    parsed = {r.offset: r for r in C.parse_records(_records(spark, rows)).collect()}
    for i, (_, expected) in enumerate(MESSAGES):
        r = parsed[i]
        if expected is None:
            assert r.reason is not None, MESSAGES[i]
        else:
            assert r.reason is None, (MESSAGES[i], r.reason)
            assert (r.uid, r.click_count, r.event_time, r.os_type) == expected, MESSAGES[i]


def test_copies_count_once_and_uid_is_case_sensitive(spark):
    m = '{"uid":"A","click_count":2}'
    rows = [(0, 0, "t", None, m, T0), (0, 0, "t", None, m, T0), (0, 1, "t", None, m, T0),
            (1, 0, "t", None, '{"uid":"a","click_count":5}', T0)]
    got = {r.uid: (r.click_count, r.row_count) for r in C.click_totals(C.valid_clicks(_records(spark, rows))).collect()}
    assert got == {"A": (4, 2), "a": (5, 1)}


def _append_batch(spark, folder, rows):
    _records(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_totals_stream_survives_restart_and_replay(spark):
    base = tempfile.mkdtemp(prefix="tally-test-")
    src, store, ckpt = f"{base}/src", f"{base}/store", f"{base}/ckpt"
    _append_batch(spark, src, [(0, 0, "t", None, '{"uid":"u","click_count":3}', T0),
                               (1, 0, "t", None, '{"uid":"u","click_count":4}', T0)])
    S.run_to_completion(SC.start_totals(topic_records_stream(spark, src, max_files_per_trigger=1), store, ckpt))
    first = {r.uid: (r.click_count, r.row_count) for r in SC.read_totals(spark, store).collect()}
    assert first == {"u": (7, 2)}
    # Second batch, with a copy of an earlier record, after a restart.
    _append_batch(spark, src, [(2, 0, "t", None, '{"uid":"u","click_count":0}', T0),
                               (1, 0, "t", None, '{"uid":"u","click_count":4}', T0)])
    S.run_to_completion(SC.start_totals(topic_records_stream(spark, src, max_files_per_trigger=1), store, ckpt))
    assert {r.uid: (r.click_count, r.row_count) for r in SC.read_totals(spark, store).collect()} == {"u": (7, 3)}
    per_batch = {r.batch_id: (r.click_count, r.row_count)
                 for r in S.read_batches(spark, store, SC.TOTALS_SCHEMA).collect()}
    assert per_batch == {0: (7, 2), 1: (7, 3)}
    # Forget that the last batch committed: the restart replays it.
    last_commit = max(glob.glob(f"{ckpt}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last_commit)
    crc = os.path.join(os.path.dirname(last_commit), "." + os.path.basename(last_commit) + ".crc")
    if os.path.exists(crc):
        os.remove(crc)
    S.run_to_completion(SC.start_totals(topic_records_stream(spark, src, max_files_per_trigger=1), store, ckpt))
    assert {r.uid: (r.click_count, r.row_count) for r in SC.read_totals(spark, store).collect()} == {"u": (7, 3)}


def test_upsert_adds_to_stored_counters(spark):
    base = tempfile.mkdtemp(prefix="tally-test-")
    src = f"{base}/src"
    _append_batch(spark, src, [(0, 0, "t", None, '{"uid":"u","click_count":3}', T0),
                               (1, 0, "t", None, '{"uid":"new","click_count":1}', T0)])
    state = spark.createDataFrame([("u", "10", None), ("old", None, "5")],
                                  "uid string, click_count string, row_count string")
    S.run_to_completion(SC.start_upsert(topic_records_stream(spark, src), state, f"{base}/store", f"{base}/ck"))
    got = {r.uid: (r.click_count, r.row_count) for r in SC.read_upserted(spark, f"{base}/store", state).collect()}
    assert got == {"u": ("13", "1"), "new": ("1", "1"), "old": (None, "5")}


def test_lookup_marks_absent_users(spark):
    events = spark.createDataFrame([("u",), ("u",), ("U",)], "uid string")
    state = spark.createDataFrame([("u", "1", "2")], "uid string, click_count string, row_count string")
    got = {r.uid: (r.click_count, r.found) for r in C.lookup_state(events, state).collect()}
    assert got == {"u": ("1", True), "U": (None, False)}


def test_hours_between_per_user_day(spark):
    base = 1709251200000  # 2024-03-01 00:00:00 UTC
    ev = spark.createDataFrame([("u", base + 9 * 3600000), ("u", base + 17 * 3600000 + 1800000),
                                ("v", base + 54000), ("v", base)], "uid string, event_time bigint")
    got = {r.uid: (r.first_time, r.last_time, r.seconds, r.hours) for r in C.hours_between(ev).collect()}
    assert got == {"u": ("09:00:00", "17:30:00", 30600, "8.50"), "v": ("00:00:00", "00:00:54", 54, ".01")}


def test_encoded_messages_parse_back(spark):
    ev = spark.createDataFrame([("A", 1709251286521, "iOS", 3), ("b", None, None, 0)],
                               "uid string, event_time bigint, os_type string, click_count bigint")
    values = [r.value for r in C.encode_events(ev).collect()]
    assert '{"uid":"A","event_time":"1709251286521","os_type":"iOS","click_count":3}' in values
    assert '{"uid":"b","click_count":0}' in values


def test_published_messages_round_trip(spark, tables_dir):
    from tally.plans import clicks as PC

    events = PC.valid_events(spark, tables_dir).select("uid", "event_time", "os_type", "click_count")
    msgs = PC.publish_table_to_topic(spark, tables_dir)
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    back = msgs.select(F.from_json("value", "uid string, event_time string, os_type string, click_count bigint")
                       .alias("m")).select("m.uid", F.col("m.event_time").cast("bigint").alias("event_time"),
                                           "m.os_type", "m.click_count")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, events.collect()), key=repr)


def test_console_sink_runs(spark):
    from tally.streaming.sinks import start_console

    q = start_console(spark.readStream.format("rate").option("rowsPerSecond", 1).load(), "append",
                      processing_time=None)
    q.processAllAvailable()
    q.stop()


def test_watermarked_dedup_in_a_stream(spark):
    base = tempfile.mkdtemp(prefix="tally-test-")
    src = f"{base}/src"
    m = '{"uid":"w","click_count":1}'
    _append_batch(spark, src, [(0, 0, "t", None, m, T0), (0, 0, "t", None, m, T0)])
    _append_batch(spark, src, [(0, 0, "t", None, m, T0), (1, 0, "t", None, m, T0 + dt.timedelta(seconds=1))])
    q = SC.start_totals(topic_records_stream(spark, src, max_files_per_trigger=1), f"{base}/store",
                        f"{base}/ck", watermark="1 hour")
    S.run_to_completion(q)
    assert {r.uid: (r.click_count, r.row_count) for r in SC.read_totals(spark, f"{base}/store").collect()} == {
        "w": (2, 2)}


def test_clicks_summed_per_micro_batch(spark):
    base = tempfile.mkdtemp(prefix="tally-test-")
    src = f"{base}/src"
    _append_batch(spark, src, [(0, 0, "t", None, '{"uid":"u","click_count":3}', T0),
                               (1, 0, "t", None, '{"uid":"u","click_count":4}', T0)])
    _append_batch(spark, src, [(2, 0, "t", None, '{"uid":"u","click_count":0}', T0),
                               (1, 0, "t", None, '{"uid":"u","click_count":4}', T0)])
    S.run_to_completion(SC.start_clicks_per_batch(topic_records_stream(spark, src, max_files_per_trigger=1),
                                                  f"{base}/store", f"{base}/ck"))
    got = {r.batch_id: (r.uid, r.click_sum, r.event_count) for r in S.read_batches(
        spark, f"{base}/store", "uid string, click_sum bigint, event_count bigint").collect()}
    assert got == {0: ("u", 7, 2), 1: ("u", 0, 1)}


def test_store_snapshot_then_more_batches(spark):
    base = tempfile.mkdtemp(prefix="tally-test-")
    src, store, ckpt = f"{base}/src", f"{base}/store", f"{base}/ck"

    def run():
        S.run_to_completion(SC.start_totals(topic_records_stream(spark, src, max_files_per_trigger=1), store, ckpt))

    _append_batch(spark, src, [(0, 0, "t", None, '{"uid":"a","click_count":1}', T0),
                               (1, 0, "t", None, '{"uid":"b","click_count":2}', T0)])
    run()
    assert SC.compact_totals(spark, store) == 0
    assert SC.compact_totals(spark, store) == 0
    _append_batch(spark, src, [(2, 0, "t", None, '{"uid":"a","click_count":5}', T0)])
    run()
    got = {r.uid: (r.click_count, r.row_count) for r in SC.read_totals(spark, store).collect()}
    assert got == {"a": (6, 2), "b": (2, 1)}
    assert SC.compact_totals(spark, store) == 1
    assert {r.uid: (r.click_count, r.row_count) for r in SC.read_totals(spark, store).collect()} == got


def test_scan_json_infers_message_fields(spark, tables_dir):
    from tally.plans import clicks as PC

    df = PC.scan_json(spark, tables_dir)
    assert {"uid", "event_time", "os_type", "click_count", "_corrupt_record"} <= set(df.columns)
    assert df.where(F.col("uid").isNotNull()).count() > 0


def test_totals_resume_with_input_left(spark, tables_dir):
    root = tempfile.mkdtemp(prefix="tally-test-")
    clicks.read_records(spark, tables_dir).repartition(4).write.parquet(f"{root}/user_events.parquet")
    assert_same_rows(clicks.stream_resume(spark, root), C.click_totals(clicks.valid_events(spark, tables_dir)).collect())
