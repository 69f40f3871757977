"""Physical plans: filters and columns reach the Parquet scan, aggregations
combine before the shuffle, and ranking spreads over tasks."""

from __future__ import annotations

from tally.operators import words as W
from tally.plans import calendar, courses, words


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarter_filter_is_pushed_to_the_scan(spark, tables_dir):
    plan = _plan(calendar.dates_in_quarter(spark, tables_dir, 2))
    assert "PushedFilters: [IsNotNull(quarter), EqualTo(quarter,2)]" in plan


def test_course_report_reads_only_path_and_content(spark, tables_dir):
    plan = _plan(courses.course_groups(spark, tables_dir))
    assert "ReadSchema: struct<path:string,content:string>" in plan


def test_word_counts_combine_before_the_shuffle(spark, tables_dir):
    plan = _plan(words.word_count_ascii_words(spark, tables_dir))
    assert "partial_count" in plan and "Exchange hashpartitioning(word" in plan


def test_group_ranking_uses_no_single_partition_window(spark, tables_dir):
    df = courses.course_groups_sorted(spark, tables_dir)
    lines = _plan(df).splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # Only the table of partition sizes (one row per partition) is gathered.
    assert singles and all("keys=[_pid" in lines[i + 1] for i in singles)
    ranks = sorted(r["rank"] for r in df.collect())
    assert ranks == list(range(1, len(ranks) + 1))


def test_running_counts_window_partitions_by_word_and_range(spark, tables_dir):
    occ = W.occurrences(W.distinct_lines(words.read_lines(spark, tables_dir)), "lower_space")
    plan = _plan(W.running_counts(occ, bucket_lines=100))
    assert "Exchange hashpartitioning(word#" in plan and "_bucket" in plan


def test_quarter_read_prunes_partitions(spark, tables_dir):
    import tempfile
    out = tempfile.mkdtemp(prefix="tally-test-") + "/q"
    calendar.csv_to_partitioned_parquet(spark, tables_dir, output_dir=out)
    df = calendar.read_quarter(spark, out, 3)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(quarter" in plan and "(quarter#" in plan
    assert {r.quarter for r in df.collect()} == {3}


def test_click_json_fields_are_looked_up_once(spark, tables_dir):
    import re

    from tally.plans import clicks

    plan = _plan(clicks.daily_clicks_by_os(spark, tables_dir))
    assert len(re.findall("schemaOfVariant", plan)) == 4


def test_course_lines_are_split_once(spark, tables_dir):
    import re

    plan = _plan(courses.course_groups(spark, tables_dir))
    # One split of file content into lines, one of each line into fields.
    assert len(re.findall(r"split\(", plan)) == 2


def test_level_totals_are_broadcast_once_measured(spark, tables_dir):
    from tally.operators import courses as C

    groups = courses.course_groups(spark, tables_dir)
    df = C.report(groups, C.level_totals(groups))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final


def test_raw_messages_of_valid_clicks_are_not_shuffled(spark, tables_dir):
    from tally.plans import clicks

    above, below = _plan(clicks.valid_events(spark, tables_dir)).split("Exchange hashpartitioning(topic_partition", 1)
    partial = below.splitlines()[1]
    assert "partial_first" in partial and "value#" not in above + partial
