"""Jobs over the registration feed and the landed files of the dataset folder, mostly streams.

The registration feed and the landed lines are read as file streams from the
dataset folder; each job processes everything available, stops, and returns
its published table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from examflow.operators.seats import daily_seats
from examflow.session import materialize, workspace
from examflow.streaming import feed
from examflow.streaming.landing import landing_summary_stream
from examflow.tables import read_table

EVENTS = "registration_events.parquet"
LINES = "landing_lines.parquet"


def stream_event_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed event once, from its earliest arrival."""
    return feed.dedupe_feed(spark, data_dir, EVENTS, workspace(spark, "event_dedupe")).select(*feed.EVENT_COLUMNS)


def stream_registrations_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events and registrations per event-time hour and type."""
    return feed.hourly_counts(spark, data_dir, EVENTS, workspace(spark, "hourly"))


def stream_latest_registration_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state per registration, upserted from the feed."""
    return feed.registration_state(spark, data_dir, EVENTS, workspace(spark, "registration_state"))


def stream_late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late events arrive, per event-time day, over the deduplicated feed."""
    return feed.lateness_by_day(spark, data_dir, EVENTS, workspace(spark, "late_events"))


def stream_activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Activity sessions per registration (30-minute inactivity gap)."""
    return feed.activity_sessions(spark, data_dir, EVENTS, workspace(spark, "sessions"))


def stream_daily_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct events per day, one column per event type."""
    return feed.daily_type_counts(spark, data_dir, EVENTS, workspace(spark, "daily_types"))


def stream_accommodation_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and registrations per requested accommodation kind."""
    return feed.accommodation_counts(spark, data_dir, EVENTS, workspace(spark, "requests"))


def stream_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed registrations without an exam record."""
    return feed.orphan_events(spark, data_dir, EVENTS, read_table(spark, data_dir, "candidates"),
                              workspace(spark, "orphans"))


def stream_landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipality summary kept current as landed files arrive."""
    return landing_summary_stream(spark, data_dir, LINES, workspace(spark, "landing_stream"))


def daily_seat_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats needed per exam municipality at the end of each day of the registration period, for planning sites."""
    columns = ["event_id", "NU_INSCRICAO", "event_type", "event_time", "CO_MUNICIPIO_PROVA"]
    events = feed.distinct_events(read_table(spark, data_dir, "registration_events").select(*feed.EVENT_COLUMNS))
    return daily_seats(materialize(events.select(*columns), "distinct-events"))


DISTINCT_EVENTS_SQL = """
events AS (SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingest_time, NU_INSCRICAO, event_type, event_time, CO_MUNICIPIO_PROVA NULLS FIRST,
               TP_SEXO NULLS FIRST, channel, requests NULLS FIRST, note NULLS FIRST) AS rn
    FROM registration_events) WHERE rn = 1)
"""

STREAM_EVENT_DEDUPE_SQL = "WITH " + DISTINCT_EVENTS_SQL + """
SELECT event_id, NU_INSCRICAO, event_type, event_time, ingest_time, CO_MUNICIPIO_PROVA, TP_SEXO, channel, requests
FROM events
"""

STREAM_REGISTRATIONS_HOURLY_SQL = "WITH " + DISTINCT_EVENTS_SQL + """
SELECT date_trunc('hour', event_time) AS window_start, date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end,
       event_type, count(*) AS events, count(DISTINCT NU_INSCRICAO) AS registrations
FROM events GROUP BY 1, 2, 3
"""

STREAM_LATE_EVENT_REPORT_SQL = "WITH " + DISTINCT_EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 3600000000) AS late_1h,
       count(*) FILTER (WHERE epoch_us(ingest_time) - epoch_us(event_time) > 86400000000) AS late_1d,
       CAST(floor(max(epoch_us(ingest_time) - epoch_us(event_time)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM events GROUP BY 1
"""

STREAM_DAILY_EVENT_TYPES_SQL = "WITH " + DISTINCT_EVENTS_SQL + """
SELECT CAST(event_time AS DATE) AS event_date,
  count(*) FILTER (WHERE event_type = 'created') AS created,
  count(*) FILTER (WHERE event_type = 'updated') AS updated,
  count(*) FILTER (WHERE event_type = 'site_changed') AS site_changed,
  count(*) FILTER (WHERE event_type = 'fee_paid') AS fee_paid,
  count(*) FILTER (WHERE event_type = 'fee_waived') AS fee_waived,
  count(*) FILTER (WHERE event_type = 'request_added') AS request_added,
  count(*) FILTER (WHERE event_type = 'cancelled') AS cancelled,
  count(*) AS total
FROM events GROUP BY 1
"""

STREAM_ACCOMMODATION_REQUESTS_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
kinds AS (SELECT DISTINCT event_id, NU_INSCRICAO, unnest(requests) AS request FROM events)
SELECT request, count(*) AS events, count(DISTINCT NU_INSCRICAO) AS registrations
FROM kinds WHERE request IS NOT NULL GROUP BY 1
"""

STREAM_ORPHAN_EVENTS_SQL = "WITH " + DISTINCT_EVENTS_SQL + """
SELECT NU_INSCRICAO, count(*) AS events, min(event_time) AS first_event, list_sort(list(DISTINCT event_type)) AS types
FROM events e
WHERE NOT EXISTS (SELECT 1 FROM candidates c WHERE c.NU_INSCRICAO = e.NU_INSCRICAO)
GROUP BY 1
"""

STREAM_LATEST_REGISTRATION_STATE_SQL = "WITH " + DISTINCT_EVENTS_SQL + """
SELECT NU_INSCRICAO, count(*) AS events, min(event_time) AS first_event, max(event_time) AS last_event_time,
       arg_max(event_type, (event_time, event_id)) AS last_event_type,
       arg_max(CO_MUNICIPIO_PROVA, (event_time, event_id)) FILTER (WHERE CO_MUNICIPIO_PROVA IS NOT NULL) AS site,
       arg_max(TP_SEXO, (event_time, event_id)) FILTER (WHERE TP_SEXO IS NOT NULL) AS sex,
       bool_or(event_type IN ('fee_paid', 'fee_waived')) AS fee_settled,
       coalesce(list_sort(list_distinct(flatten(list(requests) FILTER (WHERE requests IS NOT NULL)))), []) AS requests
FROM events GROUP BY 1
"""

STREAM_ACTIVITY_SESSIONS_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
marked AS (SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                            OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
           FROM events WINDOW w AS (PARTITION BY NU_INSCRICAO ORDER BY event_time, event_id)),
numbered AS (SELECT *, sum(new_s) OVER (PARTITION BY NU_INSCRICAO ORDER BY event_time, event_id
                                        ROWS UNBOUNDED PRECEDING) AS s FROM marked)
SELECT NU_INSCRICAO, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, list_sort(list(DISTINCT event_type)) AS types
FROM numbered GROUP BY NU_INSCRICAO, s
"""

DAILY_SEAT_DEMAND_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
deciding AS (SELECT NU_INSCRICAO, event_time, event_id,
                    CASE WHEN event_type <> 'cancelled' THEN CO_MUNICIPIO_PROVA END AS site
             FROM events WHERE event_type = 'cancelled' OR CO_MUNICIPIO_PROVA IS NOT NULL),
days AS (SELECT CAST(unnest(range(min(event_time)::DATE, max(event_time)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS d
         FROM events),
seated AS (SELECT d, site, row_number() OVER (PARTITION BY d, NU_INSCRICAO ORDER BY event_time DESC, event_id DESC) AS rn
           FROM days JOIN deciding ON event_time < d + INTERVAL 1 DAY)
SELECT d AS seat_date, site AS CO_MUNICIPIO_PROVA, count(*) AS seats
FROM seated WHERE rn = 1 AND site IS NOT NULL GROUP BY 1, 2
"""
