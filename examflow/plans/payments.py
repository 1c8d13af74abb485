"""Jobs that follow registrations through payment, and the load that they put on the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from examflow.operators.intervals import peak_overlap, value_in_force
from examflow.operators.sessions import sessionize
from examflow.plans.feed import DISTINCT_EVENTS_SQL, EVENTS
from examflow.session import materialize, workspace
from examflow.sources.files import overwrite_parquet
from examflow.streaming import feed, payments
from examflow.tables import read_table, table_path

SITE = "CO_MUNICIPIO_PROVA"


def stream_unpaid_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registrations whose fee was not settled within three days of their creation."""
    return payments.unpaid_registrations(spark, data_dir, EVENTS, workspace(spark, "unpaid"))


STREAM_UNPAID_REGISTRATIONS_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
fees AS (SELECT NU_INSCRICAO, min(event_time) FILTER (WHERE event_type = 'created') AS created_at,
                min(event_time) FILTER (WHERE event_type IN ('fee_paid', 'fee_waived')) AS settled_at
         FROM events GROUP BY 1)
SELECT NU_INSCRICAO, created_at, created_at + INTERVAL 3 DAY AS deadline, settled_at FROM fees
WHERE created_at IS NOT NULL AND (settled_at IS NULL OR settled_at > created_at + INTERVAL 3 DAY)
  AND created_at + INTERVAL 3 DAY < (SELECT max(ingest_time) FROM registration_events)
"""


def stream_time_to_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each creation of a registration waited for its first payment."""
    return payments.time_to_payment(spark, data_dir, EVENTS, workspace(spark, "time_to_payment"))


STREAM_TIME_TO_PAYMENT_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
timely AS (SELECT * FROM events WHERE ingest_time <= event_time + INTERVAL 168 HOUR),
ranked AS (
  SELECT c.event_id, c.NU_INSCRICAO, p.event_id AS payment_id, c.event_time AS created_at, p.event_time AS paid_at,
         row_number() OVER (PARTITION BY c.event_id ORDER BY p.event_time, p.event_id) AS rn
  FROM timely c JOIN timely p ON c.NU_INSCRICAO = p.NU_INSCRICAO AND c.event_type = 'created' AND p.event_type = 'fee_paid'
   AND p.event_time BETWEEN c.event_time AND c.event_time + INTERVAL 720 HOUR)
SELECT event_id, NU_INSCRICAO, payment_id, created_at, paid_at,
       CAST((epoch_us(paid_at) - epoch_us(created_at)) // 1000000 AS BIGINT) AS wait_seconds
FROM ranked WHERE rn = 1
"""


def distinct_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored feed event once."""
    return feed.distinct_events(read_table(spark, data_dir, "registration_events").select(*feed.EVENT_COLUMNS))


def publish_payments_by_site(events: DataFrame, root: str, sources: list[str]) -> DataFrame:
    """Write each payment with the site in force, and beside it the payments per site; return the first."""
    deciding = events.where(F.col(SITE).isNotNull() | (F.col("event_type") == "fee_paid"))
    sited = value_in_force(deciding.drop("ingest_time"), "NU_INSCRICAO", "event_time", "event_id", SITE)
    credited = sited.where(F.col("event_type") == "fee_paid").select(
        "event_id", "NU_INSCRICAO", F.col("event_time").alias("paid_at"),
        F.col(f"in_force.{SITE}").alias(SITE), F.col("in_force.event_time").alias("chosen_at"),
    )
    overwrite_parquet(credited, f"{root}/payments", sources)
    stored = events.sparkSession.read.parquet(f"{root}/payments")
    overwrite_parquet(stored.groupBy(SITE).agg(F.count(F.lit(1)).alias("payments")), f"{root}/payments_by_site", sources)
    return stored


def payments_by_site_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each fee payment to the exam municipality chosen at that moment."""
    events = materialize(distinct_feed(spark, data_dir), "distinct-events")
    return publish_payments_by_site(events, workspace(spark, "serving"), [table_path(data_dir, "registration_events")])


PAYMENTS_BY_SITE_IN_FORCE_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
ranked AS (
  SELECT p.event_id, p.NU_INSCRICAO, p.event_time AS paid_at, s.CO_MUNICIPIO_PROVA, s.event_time AS chosen_at,
         row_number() OVER (PARTITION BY p.event_id ORDER BY s.event_time DESC NULLS LAST, s.event_id DESC) AS rn
  FROM events p LEFT JOIN events s
    ON s.NU_INSCRICAO = p.NU_INSCRICAO AND s.CO_MUNICIPIO_PROVA IS NOT NULL AND s.event_time <= p.event_time
  WHERE p.event_type = 'fee_paid')
SELECT event_id, NU_INSCRICAO, paid_at, CO_MUNICIPIO_PROVA, chosen_at FROM ranked WHERE rn = 1
"""


def peak_sessions_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most registration sessions open at once in each channel, and when, to size the service."""
    sessions = sessionize(distinct_feed(spark, data_dir), ["channel", "NU_INSCRICAO"], "event_time", feed.SESSION_GAP_MINUTES)
    spans = materialize(sessions.select("channel", "session_start", "session_end"), "channel-sessions")
    return peak_overlap(spans, "channel", "session_start", "session_end").withColumnRenamed("intervals", "sessions")


PEAK_SESSIONS_BY_CHANNEL_SQL = "WITH " + DISTINCT_EVENTS_SQL + """,
marked AS (SELECT *, coalesce(event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE, true)::INT AS new_s
           FROM events WINDOW w AS (PARTITION BY channel, NU_INSCRICAO ORDER BY event_time, event_id)),
numbered AS (SELECT *, sum(new_s) OVER (PARTITION BY channel, NU_INSCRICAO ORDER BY event_time, event_id
                                        ROWS UNBOUNDED PRECEDING) AS s FROM marked),
sessions AS (SELECT channel, min(event_time) AS a, max(event_time) + INTERVAL 30 MINUTE AS b
             FROM numbered GROUP BY channel, NU_INSCRICAO, s),
moments AS (SELECT channel, t, sum(d) AS d FROM (
              SELECT channel, a AS t, 1 AS d FROM sessions UNION ALL SELECT channel, b, -1 FROM sessions)
            GROUP BY ALL HAVING sum(d) <> 0),
open AS (SELECT channel, t, sum(d) OVER w AS n, lead(t) OVER w AS until FROM moments
         WINDOW w AS (PARTITION BY channel ORDER BY t ROWS UNBOUNDED PRECEDING)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY n DESC, t) AS rn FROM open)
SELECT channel, (SELECT count(*) FROM sessions s WHERE s.channel IS NOT DISTINCT FROM r.channel) AS sessions,
       n::BIGINT AS peak, t AS peak_start, until AS peak_end FROM ranked r WHERE rn = 1
"""
