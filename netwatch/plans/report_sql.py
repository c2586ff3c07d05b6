"""Reference SQL (DuckDB dialect) for the report jobs, used as an independent check.

Each constant computes the same result as the job of the same name in
:mod:`netwatch.plans.report`, over views named after the tables.
"""

# Committed predictions with class index, signature and family.
CATEGORISED_PREDICTIONS_CTE = """
WITH preds AS (
    SELECT c.batch_id, r.file_path, r.line_no,
           TRY_CAST(trim(r.line, ' \t\r\n') AS DOUBLE) AS prediction
    FROM sink_rows r
    JOIN (SELECT file_path, min(batch_id) AS batch_id FROM sink_commits GROUP BY file_path) c
      ON c.file_path = r.file_path
    WHERE r.line_no > 0 AND trim(r.line, ' \t\r\n') <> ''
), indexed AS (
    SELECT *, TRY_CAST(trunc(prediction) AS INTEGER) AS predictionInteger FROM preds
), named AS (
    SELECT i.*, CASE WHEN i.predictionInteger IS NULL THEN NULL
                     ELSE coalesce(l.signature, 'new_attack') END AS predictionString
    FROM indexed i LEFT JOIN model_labels l ON l.label_index = i.predictionInteger
), cat AS (
    SELECT n.*, coalesce(t.category, 'Unknown') AS category
    FROM named n LEFT JOIN attack_taxonomy t ON t.signature = n.predictionString
), report_order AS (
    SELECT * FROM (VALUES (0, 'probe'), (1, 'dos'), (2, 'r2l'), (3, 'u2r'), (4, 'normal'), (5, 'Unknown'))
        AS v(position, category)
)
"""

CATEGORISE_PREDICTIONS_SQL = CATEGORISED_PREDICTIONS_CTE + """
SELECT file_path, line_no, prediction, predictionInteger, predictionString, category FROM cat
"""

READ_COMMITTED_PREDICTIONS_SQL = CATEGORISED_PREDICTIONS_CTE + """
SELECT batch_id, file_path, line_no, prediction FROM preds
"""

CATEGORY_DISTRIBUTION_SQL = CATEGORISED_PREDICTIONS_CTE + """
SELECT o.position, o.category, CAST(count(c.category) AS BIGINT) AS count
FROM report_order o LEFT JOIN cat c ON c.category = o.category
GROUP BY o.position, o.category
"""

SIGNATURE_DISTRIBUTION_SQL = CATEGORISED_PREDICTIONS_CTE + """
SELECT t.category, t.signature AS predictionString, CAST(count(c.predictionString) AS BIGINT) AS count
FROM attack_taxonomy t LEFT JOIN cat c ON c.predictionString = t.signature
WHERE t.signature <> 'normal'
GROUP BY t.category, t.signature
"""

SIGNATURE_DISTRIBUTION_WITH_UNMAPPED_SQL = CATEGORISED_PREDICTIONS_CTE + """
, observed AS (
    SELECT predictionString, count(*) AS n FROM cat
    WHERE predictionString IS NULL OR predictionString <> 'normal'
    GROUP BY predictionString
), known AS (
    SELECT signature, category FROM attack_taxonomy WHERE signature <> 'normal'
)
SELECT coalesce(k.category, 'Unknown') AS category,
       coalesce(k.signature, o.predictionString) AS predictionString,
       CAST(coalesce(o.n, 0) AS BIGINT) AS count
FROM known k FULL OUTER JOIN observed o ON o.predictionString = k.signature
"""

ATTACK_PERCENTAGE_SQL = CATEGORISED_PREDICTIONS_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE category = 'normal') AS BIGINT) AS normal,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) - count(*) FILTER (WHERE category = 'normal'))::DOUBLE / count(*) * 100 END
           AS attack_percent
FROM cat
"""

SIGNATURE_COUNTS_SQL = CATEGORISED_PREDICTIONS_CTE + """
SELECT category, predictionString, CAST(count(*) AS BIGINT) AS count FROM cat GROUP BY ALL
"""

CATEGORY_COUNTS_SQL = CATEGORISED_PREDICTIONS_CTE + """
SELECT category, CAST(count(*) AS BIGINT) AS count FROM cat GROUP BY ALL
"""

SIGNATURES_BY_CATEGORY_SQL = """
SELECT category, list_sort(list_distinct(list(signature))) AS signatures
FROM attack_taxonomy WHERE category IS NOT NULL GROUP BY category
"""

FULL_HISTORY_THREAT_REPORT_SQL = CATEGORISED_PREDICTIONS_CTE + """
, totals AS (
    SELECT CAST(count(*) AS BIGINT) AS total,
           CAST(count(*) FILTER (WHERE category = 'normal') AS BIGINT) AS normal FROM cat
), descr AS (
    SELECT category, coalesce(min(description), '') AS description FROM attack_taxonomy GROUP BY category
)
SELECT 'headline' AS section, NULL::INTEGER AS position, NULL::VARCHAR AS category,
       NULL::VARCHAR AS signature, NULL::VARCHAR AS description, total AS count,
       CASE WHEN total = 0 THEN NULL ELSE (total - normal)::DOUBLE / total * 100 END AS attack_percent
FROM totals
UNION ALL
SELECT 'category', o.position, o.category, NULL, coalesce(d.description, ''),
       CAST(count(c.category) AS BIGINT), NULL
FROM report_order o LEFT JOIN cat c ON c.category = o.category
LEFT JOIN descr d ON d.category = o.category
GROUP BY o.position, o.category, d.description
UNION ALL
SELECT 'signature', NULL, t.category, t.signature, NULL,
       CAST(count(c.predictionString) AS BIGINT), NULL
FROM attack_taxonomy t LEFT JOIN cat c ON c.predictionString = t.signature
WHERE t.signature <> 'normal'
GROUP BY t.category, t.signature
"""

ATTACK_SHARE_PER_BATCH_SQL = CATEGORISED_PREDICTIONS_CTE + """
, per_batch AS (
    SELECT batch_id, count(*) AS total, count(*) FILTER (WHERE category = 'normal') AS normal
    FROM cat GROUP BY batch_id
), batches AS (
    SELECT batch_id, max(committed_at) AS committed_at FROM sink_commits GROUP BY batch_id
)
SELECT b.batch_id, b.committed_at,
       CAST(coalesce(p.total, 0) AS BIGINT) AS total,
       CAST(coalesce(p.normal, 0) AS BIGINT) AS normal,
       CASE WHEN coalesce(p.total, 0) = 0 THEN NULL
            ELSE (p.total - p.normal)::DOUBLE / p.total * 100 END AS attack_percent
FROM batches b LEFT JOIN per_batch p ON p.batch_id = b.batch_id
"""

SINK_COMMIT_AUDIT_SQL = """
SELECT r.file_path, c.batch_id, c.batch_id IS NOT NULL AS committed,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE r.line_no > 0 AND trim(r.line, ' \t\r\n') <> '') AS BIGINT) AS data_lines,
       coalesce(bool_or(r.line_no = 0 AND r.line = 'prediction') FILTER (WHERE r.line_no = 0), false) AS header_ok
FROM sink_rows r
LEFT JOIN (SELECT file_path, min(batch_id) AS batch_id FROM sink_commits GROUP BY file_path) c
  ON c.file_path = r.file_path
GROUP BY r.file_path, c.batch_id
"""
