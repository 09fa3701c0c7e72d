"""Ingestion jobs: raw feeds to typed event tables and quarantine tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import lines as L
from shoplens.sources.tables import read_lines, read_table


def _raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_lines(spark, root, name)


def ingest_behavior_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed behaviour events, one per behaviour line that parses."""
    return L.behavior_events(_raw(spark, root, "behavior_log"))


def quarantine_behavior_lines(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour lines that do not parse, with the reason."""
    return L.behavior_rejects(_raw(spark, root, "behavior_log"))


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed request events, one per access-log line that parses."""
    return L.access_events(_raw(spark, root, "access_log"))


def quarantine_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Access-log lines that do not parse, with the reason."""
    return L.access_rejects(_raw(spark, root, "access_log"))


def ingest_login_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed login attempts, one per login line that parses."""
    return L.login_events(_raw(spark, root, "login_log"))


def quarantine_login_log(spark: SparkSession, root: str) -> DataFrame:
    """Login lines that do not parse, with the reason."""
    return L.login_rejects(_raw(spark, root, "login_log"))


def page_view_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed behaviour events whose behaviour is exactly ``pv``."""
    return L.page_views(ingest_behavior_lines(spark, root))


def payment_events(spark: SparkSession, root: str) -> DataFrame:
    """Order events that carry a transaction id, whatever their type."""
    return L.payment_events(read_table(spark, root, "order_log"))


def write_parsed(parsed: DataFrame, base_path: str, mode: str = "errorifexists") -> dict:
    """Write typed events and rejected lines from a single pass over the source.

    The parsed rows go into one dataset partitioned by ``outcome``
    (``events`` or ``rejects``), so the raw feed is read once.  Returns the
    folder of each table; a reader selects the columns it needs (typed
    columns for events, ``seq, value, reason`` for rejects).
    """
    outcome = F.when(F.col("reason").isNull(), F.lit("events")).otherwise(F.lit("rejects"))
    (parsed.withColumn("outcome", outcome)
     .write.mode(mode).partitionBy("outcome").parquet(base_path))
    return {"events": f"{base_path}/outcome=events", "rejects": f"{base_path}/outcome=rejects"}


# Result SQL (DuckDB) stating what each ingestion query returns, over
# views named after the feeds.  Used by the tests as an independent oracle.

def _trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def _int_sql(expr: str, type_name: str = "BIGINT") -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({expr} AS {type_name}) END")


def _fields_sql(sep: str) -> str:
    return f"string_split(regexp_replace(value, '{sep}+$', ''), '{sep}')"


BEHAVIOR_PARSED_SQL = f"""
SELECT seq, value, len(p) AS n_fields,
       {_int_sql('f1')} AS user_id, {_int_sql('f2')} AS item_id,
       {_int_sql('f3', 'INTEGER')} AS category_id, f4 AS behavior, {_int_sql('f5')} AS event_time
FROM (SELECT seq, value, p,
             {_trim_sql('p[1]')} AS f1, {_trim_sql('p[2]')} AS f2, {_trim_sql('p[3]')} AS f3,
             {_trim_sql('p[4]')} AS f4, {_trim_sql('p[5]')} AS f5
      FROM (SELECT seq, value, {_fields_sql(',')} AS p FROM behavior_log))
"""

BEHAVIOR_EVENTS_SQL = f"""
SELECT seq, user_id, item_id, category_id, behavior, event_time
FROM ({BEHAVIOR_PARSED_SQL})
WHERE n_fields >= 5 AND user_id IS NOT NULL AND item_id IS NOT NULL
  AND category_id IS NOT NULL AND event_time IS NOT NULL
"""

BEHAVIOR_REJECTS_SQL = f"""
SELECT seq, value, CASE WHEN n_fields < 5 THEN 'fields' ELSE 'number' END AS reason
FROM ({BEHAVIOR_PARSED_SQL})
WHERE n_fields < 5 OR user_id IS NULL OR item_id IS NULL
   OR category_id IS NULL OR event_time IS NULL
"""

PAGE_VIEWS_SQL = f"""
SELECT seq, user_id, item_id, category_id, event_time
FROM ({BEHAVIOR_EVENTS_SQL}) WHERE behavior = 'pv'
"""

LOGIN_PARSED_SQL = f"""
SELECT seq, value, len(p) AS n_fields, {_int_sql('f1')} AS user_id, f2 AS ip,
       f3 AS event_type, {_int_sql('f4')} AS event_time
FROM (SELECT seq, value, p, {_trim_sql('p[1]')} AS f1, {_trim_sql('p[2]')} AS f2,
             {_trim_sql('p[3]')} AS f3, {_trim_sql('p[4]')} AS f4
      FROM (SELECT seq, value, {_fields_sql(',')} AS p FROM login_log))
"""

LOGIN_EVENTS_SQL = f"""
SELECT seq, user_id, ip, event_type, event_time FROM ({LOGIN_PARSED_SQL})
WHERE n_fields >= 4 AND user_id IS NOT NULL AND event_time IS NOT NULL
"""

LOGIN_REJECTS_SQL = f"""
SELECT seq, value, CASE WHEN n_fields < 4 THEN 'fields' ELSE 'number' END AS reason
FROM ({LOGIN_PARSED_SQL})
WHERE n_fields < 4 OR user_id IS NULL OR event_time IS NULL
"""

ACCESS_PARSED_SQL = f"""
SELECT seq, value, n_fields, ip, user_id, method, url,
       CASE WHEN regexp_full_match(tf, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}:[0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
             AND TRY_CAST(tp[4] AS INT) < 24 AND TRY_CAST(tp[5] AS INT) < 60 AND TRY_CAST(tp[6] AS INT) < 60
            THEN epoch(try_strptime(
                   lpad(tp[1], 2, '0') || '/' || lpad(tp[2], 2, '0') || '/' || tp[3] || ' '
                   || lpad(tp[4], 2, '0') || ':' || lpad(tp[5], 2, '0') || ':' || lpad(tp[6], 2, '0'),
                   '%d/%m/%Y %H:%M:%S'))::BIGINT END AS event_time
FROM (SELECT seq, value, len(p) AS n_fields, {_trim_sql('p[1]')} AS ip, {_trim_sql('p[2]')} AS user_id,
             {_trim_sql('p[4]')} AS tf, {_trim_sql('p[6]')} AS method, {_trim_sql('p[7]')} AS url,
             regexp_split_to_array({_trim_sql('p[4]')}, '[/:]') AS tp
      FROM (SELECT seq, value, {_fields_sql(' ')} AS p FROM access_log))
"""

ACCESS_EVENTS_SQL = f"""
SELECT seq, ip, user_id, event_time, method, url FROM ({ACCESS_PARSED_SQL})
WHERE n_fields >= 7 AND event_time IS NOT NULL
"""

ACCESS_REJECTS_SQL = f"""
SELECT seq, value, CASE WHEN n_fields < 7 THEN 'fields' ELSE 'time' END AS reason
FROM ({ACCESS_PARSED_SQL})
WHERE n_fields < 7 OR event_time IS NULL
"""

PAYMENT_EVENTS_SQL = """
SELECT seq, order_id, event_type, tx_id, event_time FROM order_log
WHERE tx_id IS NOT NULL AND tx_id <> ''
"""

INGEST_BEHAVIOR_LINES_SQL = BEHAVIOR_EVENTS_SQL
QUARANTINE_BEHAVIOR_LINES_SQL = BEHAVIOR_REJECTS_SQL
INGEST_ACCESS_LOG_SQL = ACCESS_EVENTS_SQL
QUARANTINE_ACCESS_LOG_SQL = ACCESS_REJECTS_SQL
INGEST_LOGIN_LOG_SQL = LOGIN_EVENTS_SQL
QUARANTINE_LOGIN_LOG_SQL = LOGIN_REJECTS_SQL
PAGE_VIEW_EVENTS_SQL = PAGE_VIEWS_SQL
