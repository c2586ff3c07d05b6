"""Reference SQL (DuckDB dialect) for :mod:`netwatch.plans.messages`."""

from netwatch.plans.ingest_sql import DECODED_MESSAGES_CTE

DROP_PRODUCER_RETRIES_SQL = """
SELECT "partition", "offset", copies FROM (
  SELECT "partition", "offset", CAST(count(*) OVER (PARTITION BY key, value) AS BIGINT) AS copies,
         row_number() OVER (PARTITION BY key, value ORDER BY "timestamp", "partition", "offset") AS place
  FROM topic_messages WHERE key IS NOT NULL AND value IS NOT NULL)
WHERE place = 1
UNION ALL
SELECT "partition", "offset", CAST(1 AS BIGINT) FROM topic_messages WHERE key IS NULL OR value IS NULL
"""

DETECTOR_LATENCY_SQL = DECODED_MESSAGES_CTE + """,
commits AS (SELECT batch_id, max(committed_at) AS committed_at FROM sink_commits GROUP BY batch_id),
batches AS (SELECT DISTINCT batch_id, committed_at FROM batch_offsets LEFT JOIN commits USING (batch_id)),
read AS (
  SELECT o.batch_id, coalesce(m.ok, false) AS ok,
         CASE WHEN epoch_us(m."timestamp") <> -1000 THEN epoch_us(m."timestamp") END AS sent
  FROM batch_offsets o JOIN judged m ON m."partition" = o."partition"
   AND m."offset" >= o.start_offset AND m."offset" < o.end_offset)
SELECT b.batch_id, any_value(b.committed_at) AS committed_at, CAST(count(r.batch_id) AS BIGINT) AS messages,
       avg(CASE WHEN r.ok THEN 1.0 WHEN NOT r.ok THEN 0.0 END) AS valid_share,
       avg((epoch_us(b.committed_at) - r.sent) / 1e6) AS avg_lag_s, max((epoch_us(b.committed_at) - r.sent) / 1e6) AS max_lag_s
FROM batches b LEFT JOIN read r ON r.batch_id = b.batch_id GROUP BY b.batch_id
"""
