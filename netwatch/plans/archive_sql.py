"""Reference SQL (DuckDB dialect) for the archive jobs in :mod:`netwatch.plans.archive`."""

from netwatch.plans.report_sql import CATEGORISED_PREDICTIONS_CTE, FULL_HISTORY_THREAT_REPORT_SQL

UNREPORTED_BATCHES_SQL = """
WITH fresh AS (SELECT DISTINCT batch_id FROM sink_commits
               WHERE batch_id NOT IN (SELECT batch_id FROM archived_batches)),
file_batch AS (SELECT file_path, min(batch_id) AS batch_id FROM sink_commits GROUP BY file_path),
preds AS (SELECT f.batch_id, count(*) AS n FROM sink_rows r JOIN file_batch f ON f.file_path = r.file_path
          WHERE r.line_no > 0 AND trim(r.line, ' \t\r\n') <> '' GROUP BY f.batch_id)
SELECT c.batch_id, CAST(count(DISTINCT c.file_path) AS BIGINT) AS files,
       CAST(coalesce(max(p.n), 0) AS BIGINT) AS predictions, max(c.committed_at) AS committed_at
FROM sink_commits c JOIN fresh USING (batch_id) LEFT JOIN preds p ON p.batch_id = c.batch_id
GROUP BY c.batch_id
"""

MARK_BATCHES_REPORTED_SQL = """
SELECT batch_id, min(run_id) AS run_id, false AS is_new FROM archived_batches GROUP BY batch_id
UNION ALL
SELECT DISTINCT batch_id, (SELECT coalesce(max(run_id), 0) + 1 FROM archived_batches) AS run_id, true AS is_new
FROM sink_commits WHERE batch_id NOT IN (SELECT batch_id FROM archived_batches)
"""

# The first run against the tables: the batches archived_batches lacks.
_FRESH_FILTER = "WHERE batch_id NOT IN (SELECT batch_id FROM archived_batches)"

ARCHIVE_REPORTED_BATCHES_SQL = CATEGORISED_PREDICTIONS_CTE + (
    f"SELECT batch_id, file_path, line_no, prediction FROM preds {_FRESH_FILTER}"
)

INCREMENTAL_THREAT_REPORT_SQL = FULL_HISTORY_THREAT_REPORT_SQL.replace(
    "WHERE r.line_no > 0 AND trim(r.line, ' \t\r\n') <> ''",
    "WHERE r.line_no > 0 AND trim(r.line, ' \t\r\n') <> '' "
    "AND c.batch_id NOT IN (SELECT batch_id FROM archived_batches)", 1)
