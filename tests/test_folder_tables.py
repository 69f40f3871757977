"""Streams over tables stored as folders of files, and messages, names and
times at the edge of what is valid. All rows are made up."""

import pytest
from pyspark.sql import functions as F

from tally.functions import clicks as C
from tally.operators import clicks as O
from tally.plans import clicks, words


@pytest.fixture(scope="module")
def folder_tables(spark, tables_dir, tmp_path_factory):
    """The tables of the stream jobs, each as a folder of several files."""
    target = str(tmp_path_factory.mktemp("folders"))
    for name, order in (("user_events", "offset"), ("text_lines", "seq"), ("click_state", "uid")):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartitionByRange(3, order).write.parquet(f"{target}/{name}.parquet")
    return target


@pytest.mark.parametrize("job", [clicks.click_analytics, clicks.stream_keyed_upsert, clicks.stream_keyed_sum,
                                 words.stream_word_count_running, words.stream_window_count])
def test_folder_and_file_give_the_same_rows(spark, tables_dir, folder_tables, job):
    rows = [sorted(map(repr, job(spark, d).collect())) for d in (tables_dir, folder_tables)]
    assert rows[0] == rows[1] and rows[0]


def test_a_message_is_valid_as_a_whole_only(spark):
    good = ['{"uid":"a","click_count":1}', ' {"uid":"a"} \n']
    bad = ['{"uid":"a"} trailing', '{"uid":"a"}{"uid":"b"}', '{"uid":"a"}],["b"', '{"uid":"a"},1', "", "{"]
    got = spark.createDataFrame([(v,) for v in good + bad], "value string").select(C.parsed_message(F.col("value")).isNotNull()).collect()
    assert [r[0] for r in got] == [True] * len(good) + [False] * len(bad)


def test_times_outside_the_calendar_have_no_date(spark):
    events = spark.createDataFrame([(0, 1, "a", 999999999999999999, "iOS", 1), (0, 2, "a", 1709251200000, "iOS", 1)],
                                   "topic_partition int, offset long, uid string, event_time long, os_type string, click_count long")
    assert [r.offset for r in O.local_date_time(events).collect()] == [2]
    assert O.hours_between(events).count() == 1
