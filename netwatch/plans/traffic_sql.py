"""Reference SQL (DuckDB dialect) for :mod:`netwatch.plans.traffic`."""

from netwatch.plans.ingest_sql import DECODED_MESSAGES_CTE
from netwatch.schema import CATEGORICAL_COLUMNS, RECORD_COLUMNS

UNSEEN_CATEGORY_SHARE_BY_DAY_SQL = (
    DECODED_MESSAGES_CTE
    + ", kept AS (SELECT * FROM conn_records WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in RECORD_COLUMNS) + "),\n"
    + "traffic AS (" + " UNION ALL ".join(
        f"SELECT CAST(timezone('UTC', \"timestamp\") AS DATE) AS day, '{c}' AS \"column\", {c} AS value "
        f"FROM judged WHERE ok" for c in CATEGORICAL_COLUMNS) + "),\n"
    + "seen AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS \"column\", {c} AS value FROM kept" for c in CATEGORICAL_COLUMNS) + ")\n"
    + "SELECT t.day, t.\"column\", CAST(count(*) AS BIGINT) AS messages,\n"
      "       CAST(count(*) FILTER (WHERE s.value IS NULL) AS BIGINT) AS unseen,\n"
      "       count(*) FILTER (WHERE s.value IS NULL)::DOUBLE / count(*) * 100 AS unseen_percent\n"
      "FROM traffic t LEFT JOIN seen s ON s.\"column\" = t.\"column\" AND s.value = t.value\n"
      "GROUP BY t.day, t.\"column\""
)
