"""Click analytics over topic records.

A topic record has topic_partition, offset, topic, key, value (the JSON
message) and ts (broker append time). A record delivered twice has the same
(topic_partition, offset) and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import dates as D
from tally.functions.clicks import (click_count_of_parts, click_fields, click_parts, click_types, encode_click,
                                   parsed_message)
from tally.operators.relational import counters_as_map, keep_rows

RECORD_KEY = ["topic_partition", "offset"]
#: Successive offsets of a topic partition that are kept in one task to find copies.
RUN_OFFSETS = 4096
TOPIC_RECORD_SCHEMA = ("offset bigint, topic_partition int, topic string, key string, value string, "
                       "ts timestamp_ntz")


RAW_COLUMNS = ["topic_partition", "offset", "ts", "value"]


def parse_records(records: DataFrame) -> DataFrame:
    """Parsed fields of every record (valid or not), with ``value`` kept.

    Staged projections: the JSON is parsed into a variant, each field is
    looked up once, the count is derived, and then validity is decided.
    The optimizer keeps the stages apart because each stage's results are
    used several times by the next.
    """
    parsed = records.select(*RAW_COLUMNS, parsed_message(F.col("value")).alias("_v"))
    typed = parsed.select(*RAW_COLUMNS, "_v", *click_types(F.col("_v")))
    parts = typed.select(*RAW_COLUMNS, *click_parts(F.col("_v")))
    counted = parts.select("*", click_count_of_parts().alias("_count"))
    return counted.select(*RAW_COLUMNS, *click_fields())


def distinct_records(df: DataFrame, watermark: str | None = None, run: str | None = None) -> DataFrame:
    """One row per (topic_partition, offset).

    ``run`` names a column that follows from the offset. A table that is partitioned
    by topic_partition and this column is not shuffled again.

    In a stream, ``watermark`` (a delay on ``ts``) bounds the remembered
    keys; without it every key is kept in state, which is exact whatever
    the order of arrival.
    """
    if watermark and df.isStreaming:
        # Watermarks need a zone-aware timestamp; ts has no zone.
        marked = df.withColumn("_event", F.col("ts").cast("timestamp")).withWatermark("_event", watermark)
        return marked.dropDuplicatesWithinWatermark(RECORD_KEY).drop("_event")
    return df.dropDuplicates(RECORD_KEY + [run] if run else RECORD_KEY)


EVENT_COLUMNS = ["topic_partition", "offset", "uid", "event_time", "os_type", "click_count", "ts"]


def parsed_distinct(records: DataFrame, watermark: str | None = None) -> DataFrame:
    """Each record once, parsed, with ``reason`` set for invalid ones. Only
    these keep their raw ``value``, so the messages of valid records are never
    shuffled to find copies."""
    parsed = parse_records(records)
    raw = F.when(F.col("reason").isNotNull(), F.col("value"))
    return distinct_records(parsed.withColumn("value", raw), watermark)


def valid_clicks(records: DataFrame, watermark: str | None = None, in_runs: bool = False) -> DataFrame:
    """Distinct valid events: topic_partition, offset, uid, event_time,
    os_type, click_count, ts.

    With ``in_runs``, those of a table also have ``offset_run`` and are partitioned
    by topic_partition and offset_run. Records that were appended one after the
    other are then together and can be added up without another shuffle.
    """
    valid = keep_rows(parse_records(records), EVENT_COLUMNS + ["reason"], lambda r: r["reason"].isNull())
    valid = valid.select(*EVENT_COLUMNS)
    if not in_runs:
        return distinct_records(valid, watermark)
    runs = valid.withColumn("offset_run", F.expr(f"offset div {RUN_OFFSETS}"))
    return distinct_records(runs.repartition("topic_partition", "offset_run"), run="offset_run")


def invalid_records(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Records that fail validation, with the raw value and reason.

    ``distinct=False`` skips de-duplication, which keeps a streaming
    quarantine stateless; a redelivered invalid record then appears twice.
    """
    parsed = (parsed_distinct(records) if distinct else parse_records(records.select(*RAW_COLUMNS)))
    return keep_rows(parsed, ["topic_partition", "offset", "ts", "value", "reason"],
                     lambda r: r["reason"].isNotNull())


def click_totals(events: DataFrame) -> DataFrame:
    """All-time click_count and row_count per uid.

    The partial aggregation before the shuffle turns a hot user into one
    row per task.
    """
    return events.groupBy("uid").agg(F.sum("click_count").cast("bigint").alias("click_count"),
                                     F.count(F.lit(1)).alias("row_count"))


def clicks_per_batch(events: DataFrame, seconds: int = 5) -> DataFrame:
    """Clicks and events per user within each ``seconds``-long batch,
    batch_start being ts floored to a multiple of ``seconds``."""
    w = F.window("ts", f"{seconds} seconds")
    return events.groupBy(w.start.alias("batch_start"), "uid").agg(
        F.sum("click_count").cast("bigint").alias("click_sum"), F.count(F.lit(1)).alias("event_count"))


def daily_clicks_by_os(events: DataFrame) -> DataFrame:
    """Clicks, events and distinct users per UTC day and os_type."""
    with_day = events.where(D.in_calendar(F.col("event_time"))).withColumn(
        "day", D.epoch_millis_to_utc_date(F.col("event_time")))
    return with_day.groupBy("day", "os_type").agg(
        F.sum("click_count").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("events"),
        F.countDistinct("uid").alias("users"))


def local_date_time(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Event time as local 'yyyy-MM-dd' and 'HH:mm:ss' text in ``zone``."""
    local = D.epoch_millis_to_local(F.col("event_time"), zone)
    return events.where(D.in_calendar(F.col("event_time"))).select(
        "topic_partition", "offset", "event_time",
        D.ntz_date_text(local).alias("event_date"), D.ntz_clock_text(local).alias("event_clock"))


def hours_between(events: DataFrame) -> DataFrame:
    """Per user and UTC day, the first and last click time of day, the
    seconds between them and the hours as two-decimal text."""
    wall = D.epoch_millis_to_utc_wall(F.col("event_time"))
    clocks = events.where(D.in_calendar(F.col("event_time"))).select(
        "uid", F.to_date(wall).alias("day"), D.ntz_clock_text(wall).alias("clock"))
    g = clocks.groupBy("uid", "day").agg(F.min("clock").alias("first_time"),
                                          F.max("clock").alias("last_time"))
    seconds = D.seconds_of_day(F.col("last_time")) - D.seconds_of_day(F.col("first_time"))
    return g.select("uid", "day", "first_time", "last_time", seconds.cast("bigint").alias("seconds"),
                    D.hours_text(seconds).alias("hours"))


def lookup_state(events: DataFrame, state: DataFrame) -> DataFrame:
    """Stored counters of every user seen, with ``found``.

    The distinct users are reduced before the join, so a hot user costs one
    row; the store side is joined by key and broadcast by adaptive
    execution only when its measured size is small.
    """
    users = events.select("uid").distinct()
    s = state.select("uid", "click_count", "row_count", F.lit(True).alias("_found"))
    j = users.join(s, "uid", "left")
    return j.select("uid", "click_count", "row_count", F.coalesce("_found", F.lit(False)).alias("found"))


def _stored_counter(c: str):
    """A stored counter as bigint (null read as 0); anything but ASCII
    digits fails the job."""
    v = F.col(c)
    return (F.when(v.isNull(), F.lit(0).cast("bigint"))
            .when(v.rlike("^[0-9]+\\z"), v.cast("bigint"))
            .otherwise(F.raise_error(F.concat(F.lit(f"stored {c} is not a number: "), v)).cast("bigint")))


def merge_touched(totals: DataFrame, state: DataFrame) -> DataFrame:
    """New absolute counters of the users in ``totals`` only: stored value
    (null as 0) plus the totals, as decimal text. One left join, so the
    store is read only for the keys a batch touched."""
    t = totals.select("uid", F.col("click_count").alias("_clicks"), F.col("row_count").alias("_rows"))
    j = t.join(state.select("uid", "click_count", "row_count"), "uid", "left")
    return j.select("uid", (_stored_counter("click_count") + F.col("_clicks")).cast("string").alias("click_count"),
                    (_stored_counter("row_count") + F.col("_rows")).cast("string").alias("row_count"))


def restored_hashes(totals: DataFrame, state: DataFrame) -> DataFrame:
    """``key, fields``: the hash of each user from a snapshot of counters and the
    ``totals`` since. Users without new events keep their counters as
    written, and an absent one gives no field; for the others it counts as 0."""
    t = totals.select("uid", F.col("click_count").alias("_clicks"), F.col("row_count").alias("_rows"))
    both = state.select("uid", "click_count", "row_count").join(t, "uid", "full")

    def counter(stored: str, more: str):
        v = F.col(stored)
        known = (F.when(v.isNull() | v.rlike("^[0-9]+\\z"), v)
                 .otherwise(F.raise_error(F.concat(F.lit(f"stored {stored} is not a number: "), v)).cast("string")))
        return (F.when(F.col(more).isNull(), known)
                .otherwise((F.coalesce(known, F.lit("0")).cast("decimal(38,0)") + F.col(more)).cast("string")))

    fields = counters_as_map(["clickCount", "rowCount"], [counter("click_count", "_clicks"), counter("row_count", "_rows")])
    return both.select(F.col("uid").alias("key"), F.map_filter(fields, lambda _, v: v.isNotNull()).alias("fields"))


def encode_events(events: DataFrame) -> DataFrame:
    """(key, value) messages with null keys and four-field JSON values."""
    return events.select(F.lit(None).cast("string").alias("key"),
                         encode_click(F.col("uid"), F.col("event_time"), F.col("os_type"),
                                      F.col("click_count")).alias("value"))
