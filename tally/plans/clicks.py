"""Click analytics jobs over the ``user_events`` topic records and the
per-user counters of the key-value store (``click_state``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators import clicks as C
from tally.operators import visits as V
from tally.session import work_dir
from tally.sinks.hashes import FolderHashes, HashClient, read_hashes, write_hashes
from tally.sources.tables import read_table
from tally.streaming import clicks as SC
from tally.streaming import store as S
from tally.streaming.sources import topic_records_stream

EVENT_COLUMNS = ["topic_partition", "offset", "uid", "event_time", "os_type", "click_count", "ts"]


def read_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_events").select(
        "offset", "topic_partition", "topic", "key", "value", "ts")


def stream_records(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic records of ``user_events`` as a stream, from the earliest."""
    return topic_records_stream(spark, tables_dir, "user_events.parquet", max_files_per_trigger)


def valid_events(spark: SparkSession, tables_dir: str, in_runs: bool = False) -> DataFrame:
    return C.valid_clicks(read_records(spark, tables_dir), in_runs=in_runs)


def parse_json_events(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                      strict: bool = False) -> DataFrame:
    """Typed events of the valid messages, each record once.

    One pass parses the records and writes them partitioned by ``status``:
    ``status=valid`` holds the typed events and ``status=quarantine`` the
    invalid records with their raw value and reason. Returns the valid
    events read back. Strict mode fails on the first invalid record and
    writes nothing.
    """
    parsed = C.parsed_distinct(read_records(spark, tables_dir))
    if strict:
        parsed = parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid click message: "), F.coalesce("value", F.lit("null"))))))
    out = output_dir or work_dir(spark, "click_events")
    status = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    raw = F.when(F.col("reason").isNotNull(), F.col("value"))
    (parsed.select(*EVENT_COLUMNS, raw.alias("value"), "reason", status.alias("status"))
     .write.mode("overwrite").partitionBy("status").parquet(out))
    return spark.read.parquet(f"{out}/status=valid").select(*EVENT_COLUMNS)


def click_analytics(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                    checkpoint_dir: str | None = None) -> DataFrame:
    """Stream click events into restartable all-time totals per user.

    Two checkpointed queries over the record stream: the totals, written to
    a keyed store each batch, and the quarantine of invalid messages.
    Returns the store's current totals.
    """
    store = store_dir or work_dir(spark, "click_totals")
    ckpt = checkpoint_dir or work_dir(spark, "click_totals_checkpoint")
    records = stream_records(spark, tables_dir)
    q1 = SC.start_totals(records, store, f"{ckpt}/totals")
    q2 = SC.start_quarantine(records, f"{store}_quarantine", f"{ckpt}/quarantine")
    S.run_to_completion(q1)
    S.run_to_completion(q2)
    return SC.read_totals(spark, store)


def stream_clicks_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals per user kept as streaming state; each batch emits
    the changed users, and the latest emission per user is returned."""
    store = work_dir(spark, "click_updates")
    S.run_to_completion(SC.start_totals(stream_records(spark, tables_dir), store,
                                        work_dir(spark, "click_updates_checkpoint")))
    return SC.read_totals(spark, store)


def stream_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop the totals stream after its first batch, one file of the table,
    and restart it from its checkpoint for all others at once; the result equals
    one uninterrupted run."""
    store = work_dir(spark, "click_resume")
    ckpt = work_dir(spark, "click_resume_checkpoint")
    S.stop_after_first_batch(SC.start_totals(stream_records(spark, tables_dir, 1), store, ckpt, available_now=False))
    S.run_to_completion(SC.start_totals(stream_records(spark, tables_dir), store, ckpt))
    return SC.read_totals(spark, store)


def stream_clicks_per_batch(spark: SparkSession, tables_dir: str, seconds: int = 5) -> DataFrame:
    """Clicks and events per user in each 5-second batch of arrival time."""
    return C.clicks_per_batch(valid_events(spark, tables_dir), seconds)


def stream_keyed_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge streamed totals into the stored per-user counters."""
    state = read_table(spark, tables_dir, "click_state").select("uid", "click_count", "row_count")
    store = work_dir(spark, "click_store")
    S.run_to_completion(SC.start_upsert(stream_records(spark, tables_dir), state, store,
                                        work_dir(spark, "click_store_checkpoint")))
    return SC.read_upserted(spark, store, state)


def stream_single_counter(spark: SparkSession, tables_dir: str, hash_key: str = "user_clicks") -> DataFrame:
    """One hash of click counters: (hash_key, field = uid, value)."""
    totals = click_analytics(spark, tables_dir)
    return totals.select(F.lit(hash_key).alias("hash_key"), F.col("uid").alias("field"),
                         F.col("click_count").alias("value"))


def state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored counters of every user seen in the stream, noting absent users."""
    state = read_table(spark, tables_dir, "click_state")
    return C.lookup_state(valid_events(spark, tables_dir), state)


def stream_keyed_sum(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Running click sum per user published as a derived stream; returns
    the latest value per key."""
    topic = topic_dir or work_dir(spark, "click_sums_topic")
    S.run_to_completion(SC.start_derived_topic(stream_records(spark, tables_dir), topic,
                                               work_dir(spark, "click_sums_checkpoint")))
    latest = S.read_latest(spark, topic, ["key"], ["value"], SC.DERIVED_SCHEMA)
    return latest.select(F.col("key").alias("uid"), F.col("value").alias("total"))


def stream_fan_out(spark: SparkSession, tables_dir: str, consumers: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Two consumers with separate checkpoints each read the whole derived
    running-sum stream."""
    topic = work_dir(spark, "click_sums_topic")
    S.run_to_completion(SC.start_derived_topic(stream_records(spark, tables_dir), topic,
                                               work_dir(spark, "click_sums_checkpoint")))
    out = None
    for name in consumers:
        store = work_dir(spark, f"consumer_{name}")
        S.run_to_completion(SC.start_consumer(spark, topic, name, store,
                                              work_dir(spark, f"consumer_{name}_checkpoint")))
        got = S.read_latest(spark, store, ["consumer", "uid"], ["total"],
                            "consumer string, uid string, total string")
        out = got if out is None else out.unionByName(got)
    return out


def publish_table_to_topic(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Encode parsed events as four-field JSON messages with null keys and
    write them as (key, value) records; returns the records read back."""
    topic = topic_dir or work_dir(spark, "click_topic")
    C.encode_events(valid_events(spark, tables_dir)).write.mode("overwrite").parquet(topic)
    return spark.read.schema("key string, value string").parquet(topic)


def publish_to_kafka(events: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish encoded events to a Kafka topic (needs the Kafka connector)."""
    (C.encode_events(events).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())


def scan_json(spark: SparkSession, tables_dir: str, folder: str | None = None,
              sampling_ratio: float = 1.0) -> DataFrame:
    """The click messages as JSON lines, read with an inferred schema.

    The message values are written as a JSON-lines folder first; lines that
    are not JSON objects land in ``_corrupt_record``. Schema inference reads
    the whole folder unless ``sampling_ratio`` is below 1.
    """
    path = folder or work_dir(spark, "click_messages")
    read_records(spark, tables_dir).select(F.coalesce("value", F.lit("")).alias("value")).write.mode(
        "overwrite").text(path)
    return spark.read.option("samplingRatio", str(sampling_ratio)).json(path)


def epoch_to_date_time(spark: SparkSession, tables_dir: str, zone: str = "UTC") -> DataFrame:
    """Event time as local date and time-of-day text in ``zone``."""
    return C.local_date_time(valid_events(spark, tables_dir), zone)


def hours_between(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between each user's first and last click time per UTC day."""
    return C.hours_between(valid_events(spark, tables_dir))


def daily_clicks_by_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks, events and distinct users per operating system."""
    return C.daily_clicks_by_os(valid_events(spark, tables_dir))


def click_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of every user; a new one starts after ``gap_minutes`` without an event."""
    return V.sessions(valid_events(spark, tables_dir, in_runs=True), gap_minutes * 60_000)


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of the users who first clicked in a week are active again in each later week."""
    return V.retention(valid_events(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different users on each day, in the last 7 and in the last 30 days."""
    return V.rolling_users(valid_events(spark, tables_dir))


def concurrent_visitors(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """The most users online at the same time on each day, and when that was first reached."""
    return V.peak_users(valid_events(spark, tables_dir), gap_minutes * 60_000)


def restore_click_store(spark: SparkSession, tables_dir: str, client: HashClient | None = None,
                        connections: int = 16) -> DataFrame:
    """Refill a lost key-value store of click counters from its last snapshot and all clicks since.

    Without a ``client``, the hashes go to a new store in the session's shared
    folder. A repeated run leaves the same store. Returns the fields read back from it.
    """
    client = client or FolderHashes(work_dir(spark, "click_hashes"), connections)
    hashes = C.restored_hashes(C.click_totals(valid_events(spark, tables_dir)), read_table(spark, tables_dir, "click_state"))
    work_dir(spark, "hashes")  # registers the checkpoint folder
    hashes = hashes.checkpoint()
    write_hashes(hashes, client, connections)
    return read_hashes(hashes, client).withColumnRenamed("key", "uid")


# Expected results, stated as DuckDB SQL over the same tables; the tests compare the jobs with them.

VALID_EVENTS_SQL = r"""
WITH r AS (
  SELECT *, CASE WHEN json_valid(value) THEN value END AS j FROM user_events),
t AS (
  SELECT topic_partition, "offset", ts, j,
         json_type(j, '$.uid') AS uid_t, json_extract_string(j, '$.uid') AS uid,
         json_type(j, '$.click_count') AS cc_t, json_extract_string(j, '$.click_count') AS cc,
         json_type(j, '$.event_time') AS et_t, json_extract_string(j, '$.event_time') AS et,
         json_type(j, '$.os_type') AS os_t, json_extract_string(j, '$.os_type') AS os
  FROM r WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'),
c AS (
  SELECT *, CASE
      WHEN cc_t IN ('BIGINT', 'UBIGINT') AND CAST(cc AS HUGEINT) >= 0 THEN TRY_CAST(cc AS BIGINT)
      WHEN cc_t = 'DOUBLE' AND CAST(cc AS DOUBLE) >= 0 THEN TRY_CAST(floor(CAST(cc AS DOUBLE)) AS BIGINT)
      WHEN cc_t = 'VARCHAR' AND regexp_full_match(cc, '[0-9]+(\.[0-9]+)?')
        THEN TRY_CAST(split_part(cc, '.', 1) AS BIGINT) END AS click_count
  FROM t),
v AS (
  SELECT topic_partition, "offset", uid,
         CASE WHEN et_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(et AS BIGINT)
              WHEN et_t = 'VARCHAR' AND regexp_full_match(et, '[0-9]+') THEN TRY_CAST(et AS BIGINT) END
           AS event_time,
         CASE WHEN os_t = 'VARCHAR' THEN os END AS os_type, click_count, ts
  FROM c WHERE uid_t = 'VARCHAR' AND uid <> '' AND click_count IS NOT NULL),
events AS (
  SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY topic_partition, "offset") = 1)
"""

PARSE_JSON_EVENTS_SQL = VALID_EVENTS_SQL + """
SELECT topic_partition, "offset", uid, event_time, os_type, click_count, ts FROM events
"""

CLICK_TOTALS_SQL = VALID_EVENTS_SQL + """
SELECT uid, CAST(SUM(click_count) AS BIGINT) AS click_count, COUNT(*) AS row_count
FROM events GROUP BY uid
"""

CLICK_ANALYTICS_SQL = CLICK_TOTALS_SQL
STREAM_CLICKS_CUMULATIVE_SQL = CLICK_TOTALS_SQL
STREAM_RESUME_SQL = CLICK_TOTALS_SQL

PUBLISH_TABLE_TO_TOPIC_SQL = VALID_EVENTS_SQL + """
SELECT CAST(NULL AS VARCHAR) AS key,
       '{"uid":' || CAST(to_json(uid) AS VARCHAR)
       || CASE WHEN event_time IS NULL THEN '' ELSE ',"event_time":"' || CAST(event_time AS VARCHAR) || '"' END
       || CASE WHEN os_type IS NULL THEN '' ELSE ',"os_type":' || CAST(to_json(os_type) AS VARCHAR) END
       || ',"click_count":' || CAST(click_count AS VARCHAR) || '}' AS value
FROM events
"""

STREAM_CLICKS_PER_BATCH_SQL = VALID_EVENTS_SQL + """
SELECT CAST(make_timestamp(CAST(floor(epoch_us(ts) / 5000000) * 5000000 AS BIGINT)) AS TIMESTAMP)
         AS batch_start,
       uid, CAST(SUM(click_count) AS BIGINT) AS click_sum, COUNT(*) AS event_count
FROM events GROUP BY 1, 2
"""

STREAM_KEYED_UPSERT_SQL = VALID_EVENTS_SQL + r""",
tot AS (SELECT uid, CAST(SUM(click_count) AS BIGINT) AS c, COUNT(*) AS n FROM events GROUP BY uid)
SELECT coalesce(s.uid, t.uid) AS uid,
       CASE WHEN t.uid IS NULL THEN s.click_count
            ELSE CAST(coalesce(CAST(s.click_count AS BIGINT), 0) + t.c AS VARCHAR) END AS click_count,
       CASE WHEN t.uid IS NULL THEN s.row_count
            ELSE CAST(coalesce(CAST(s.row_count AS BIGINT), 0) + t.n AS VARCHAR) END AS row_count
FROM click_state s FULL OUTER JOIN tot t ON s.uid = t.uid
"""

STREAM_SINGLE_COUNTER_SQL = VALID_EVENTS_SQL + """
SELECT 'user_clicks' AS hash_key, uid AS field, CAST(SUM(click_count) AS BIGINT) AS value
FROM events GROUP BY uid
"""

STATE_LOOKUP_SQL = VALID_EVENTS_SQL + """
SELECT u.uid, s.click_count, s.row_count, s.uid IS NOT NULL AS found
FROM (SELECT DISTINCT uid FROM events) u LEFT JOIN click_state s ON u.uid = s.uid
"""

STREAM_KEYED_SUM_SQL = VALID_EVENTS_SQL + """
SELECT uid, CAST(CAST(SUM(click_count) AS BIGINT) AS VARCHAR) AS total FROM events GROUP BY uid
"""

STREAM_FAN_OUT_SQL = VALID_EVENTS_SQL + """
SELECT c.consumer, uid, CAST(CAST(SUM(click_count) AS BIGINT) AS VARCHAR) AS total
FROM events, (VALUES ('a'), ('b')) c(consumer) GROUP BY c.consumer, uid
"""

EPOCH_TO_DATE_TIME_SQL = VALID_EVENTS_SQL + """
SELECT topic_partition, "offset", event_time,
       strftime(make_timestamp(event_time * 1000), '%Y-%m-%d') AS event_date,
       strftime(make_timestamp(event_time * 1000), '%H:%M:%S') AS event_clock
FROM events WHERE event_time IS NOT NULL
"""

DAILY_CLICKS_BY_OS_SQL = VALID_EVENTS_SQL + """
SELECT CAST(make_timestamp(event_time * 1000) AS DATE) AS day, os_type,
       CAST(SUM(click_count) AS BIGINT) AS clicks, COUNT(*) AS events, COUNT(DISTINCT uid) AS users
FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

HOURS_BETWEEN_SQL = VALID_EVENTS_SQL + r"""
, g AS (
  SELECT uid, CAST(make_timestamp(event_time * 1000) AS DATE) AS day,
         min(strftime(make_timestamp(event_time * 1000), '%H:%M:%S')) AS first_time,
         max(strftime(make_timestamp(event_time * 1000), '%H:%M:%S')) AS last_time
  FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT *, CAST(
      (CAST(split_part(last_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(last_time, ':', 2) AS BIGINT) * 60
       + CAST(split_part(last_time, ':', 3) AS BIGINT))
    - (CAST(split_part(first_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(first_time, ':', 2) AS BIGINT) * 60
       + CAST(split_part(first_time, ':', 3) AS BIGINT)) AS BIGINT) AS seconds
  FROM g),
f AS (SELECT *, printf('%.2f', round_even(CAST(CAST(seconds / 3600.0 AS FLOAT) AS DOUBLE), 2)) AS t FROM s)
SELECT uid, day, first_time, last_time, seconds,
       CASE WHEN starts_with(t, '0.') THEN substr(t, 2) WHEN starts_with(t, '-0.') THEN '-' || substr(t, 3)
            ELSE t END AS hours
FROM f
"""

HOURS_BETWEEN_SECONDS_SQL = VALID_EVENTS_SQL + """
SELECT uid, CAST(make_timestamp(event_time * 1000) AS DATE) AS day,
       min(strftime(make_timestamp(event_time * 1000), '%H:%M:%S')) AS first_time,
       max(strftime(make_timestamp(event_time * 1000), '%H:%M:%S')) AS last_time
FROM events WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

CLICK_SESSIONS_SQL = VALID_EVENTS_SQL + """
, s AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w < 1800000 THEN 0 ELSE 1 END AS f
        FROM events WHERE event_time IS NOT NULL WINDOW w AS (PARTITION BY uid ORDER BY event_time)),
n AS (SELECT *, SUM(f) OVER (PARTITION BY uid ORDER BY event_time, f DESC ROWS UNBOUNDED PRECEDING) AS k FROM s)
SELECT uid, CAST(k AS BIGINT) AS session_number, MIN(event_time) AS start_time, MAX(event_time) AS end_time,
       CAST(SUM(click_count) AS BIGINT) AS clicks, COUNT(*) AS events
FROM n GROUP BY uid, k
"""

_ACTIVE_DAYS_SQL = VALID_EVENTS_SQL + """
, d AS (SELECT DISTINCT uid, CAST(make_timestamp(event_time * 1000) AS DATE) AS day
        FROM events WHERE event_time BETWEEN 0 AND 253402300799999)
"""

WEEKLY_RETENTION_SQL = _ACTIVE_DAYS_SQL + """
, w AS (SELECT DISTINCT uid, CAST(date_trunc('week', day) AS DATE) AS week FROM d),
firsts AS (SELECT uid, MIN(week) AS cohort_week FROM w GROUP BY uid),
cohorts AS (SELECT cohort_week, COUNT(*) AS cohort_users FROM firsts GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, COUNT(*) AS active_users,
       cohort_users, COUNT(*) / cohort_users AS retention
FROM w JOIN firsts USING (uid) JOIN cohorts USING (cohort_week) GROUP BY cohort_week, week, cohort_users
"""

ROLLING_ACTIVE_USERS_SQL = _ACTIVE_DAYS_SQL + """
, days AS (SELECT DISTINCT CAST(day + CAST(i AS INTEGER) AS DATE) AS day FROM d, range(30) r(i))
SELECT days.day, COUNT(DISTINCT uid) FILTER (d.day = days.day) AS daily_users,
       COUNT(DISTINCT uid) FILTER (d.day > days.day - 7) AS weekly_users, COUNT(DISTINCT uid) AS monthly_users
FROM days JOIN d ON d.day BETWEEN days.day - 29 AND days.day
WHERE days.day <= (SELECT MAX(day) FROM d) GROUP BY days.day
"""

CONCURRENT_VISITORS_SQL = VALID_EVENTS_SQL + """
, times AS (SELECT uid, event_time AS t FROM events WHERE event_time BETWEEN 0 AND 253402300799999),
starts AS (SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY uid ORDER BY t) < 1800000 THEN 0 ELSE 1 END AS f FROM times),
numbered AS (SELECT *, SUM(f) OVER (PARTITION BY uid ORDER BY t, f DESC ROWS UNBOUNDED PRECEDING) AS k FROM starts),
visits AS (SELECT MIN(t) AS a, MAX(t) AS b FROM numbered GROUP BY uid, k),
midnights AS (SELECT DISTINCT t // 86400000 * 86400000 AS t FROM times),
changes AS (SELECT a AS t, 1 AS n FROM visits UNION ALL SELECT b + 1, -1 FROM visits UNION ALL SELECT t, 0 FROM midnights),
online AS (SELECT t, CAST(SUM(SUM(n)) OVER (ORDER BY t) AS BIGINT) AS users FROM changes GROUP BY t)
SELECT CAST(make_timestamp(m.t * 1000) AS DATE) AS day, MAX(users) AS peak_users, arg_max(o.t, (users, -o.t)) AS peak_time
FROM online o JOIN midnights m ON o.t // 86400000 * 86400000 = m.t GROUP BY m.t
"""

RESTORE_CLICK_STORE_SQL = STREAM_KEYED_UPSERT_SQL.replace("SELECT coalesce(s.uid", ", m AS (SELECT coalesce(s.uid") + """)
SELECT uid, 'clickCount' AS field, click_count AS value FROM m WHERE click_count IS NOT NULL
UNION ALL SELECT uid, 'rowCount', row_count FROM m WHERE row_count IS NOT NULL
"""
