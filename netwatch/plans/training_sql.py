"""Reference SQL (DuckDB dialect) for the jobs in :mod:`netwatch.plans.training_data`."""

from netwatch.plans.ingest_sql import DECODED_MESSAGES_CTE
from netwatch.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS

# Labelled rows whose 41 record fields are all present.
KEPT_CTE = ("WITH kept AS (SELECT * FROM conn_records WHERE "
            + " AND ".join(f"{c} IS NOT NULL" for c in RECORD_COLUMNS) + ")\n")

LABEL_VOCABULARY_SQL = KEPT_CTE + """
, counts AS (SELECT attack, count(*) AS count FROM kept WHERE attack IS NOT NULL GROUP BY attack)
SELECT attack, CAST(count AS BIGINT) AS count,
       CAST(row_number() OVER (ORDER BY count DESC, attack) - 1 AS INTEGER) AS label
FROM counts
UNION ALL
SELECT NULL, CAST(count(*) FILTER (WHERE attack IS NULL) AS BIGINT),
       CAST((SELECT count(*) FROM counts) AS INTEGER)
FROM kept
"""


def _vocab_cte(source: str, columns: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS count FROM {source} "
        f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in columns)
    return (f"vocab AS (SELECT \"column\", value, count, CAST(row_number() OVER "
            f"(PARTITION BY \"column\" ORDER BY count DESC, value) - 1 AS INTEGER) AS idx "
            f"FROM ({parts}))")


def _vector_select(source: str, label: bool, extra: str = "") -> str:
    joins = " ".join(
        f"LEFT JOIN (SELECT value, idx FROM vocab WHERE \"column\" = '{c}') v_{c} ON v_{c}.value = r.{c}"
        for c in CATEGORICAL_COLUMNS)
    slots = [f"CAST(coalesce(v_{c}.idx, (SELECT count(*) FROM vocab WHERE \"column\" = '{c}')) AS DOUBLE)"
             for c in CATEGORICAL_COLUMNS]
    slots += [f"CAST(r.{c} AS DOUBLE)" for c in NUMERIC_COLUMNS]
    cols = "[" + ", ".join(slots) + "] AS features"
    if label:
        cols += (", CAST(coalesce(lv.idx, (SELECT count(*) FROM labels)) AS DOUBLE) AS label")
        joins += " LEFT JOIN labels lv ON lv.attack = r.attack"
    return f"SELECT {extra}{cols} FROM {source} r {joins}"


TRAINING_FEATURE_VECTORS_SQL = (
    KEPT_CTE + ", " + _vocab_cte("kept", CATEGORICAL_COLUMNS)
    + ", labels AS (SELECT attack, row_number() OVER (ORDER BY count(*) DESC, attack) - 1 AS idx "
      "FROM kept WHERE attack IS NOT NULL GROUP BY attack)\n"
    + _vector_select("kept", label=True)
)

FIT_SERVING_FEATURES_SQL = (
    "WITH " + _vocab_cte("conn_records", CATEGORICAL_COLUMNS)
    + "\nSELECT \"column\", value, CAST(count AS BIGINT) AS count, idx AS \"index\" FROM vocab"
)

UNMAPPED_TRAINING_LABELS_SQL = """
SELECT attack, CAST(count(*) AS BIGINT) AS count FROM conn_records
WHERE attack IS NOT NULL AND attack NOT IN (SELECT signature FROM attack_taxonomy WHERE signature IS NOT NULL)
GROUP BY attack
"""

TRAINING_LABEL_DISTRIBUTION_SQL = """
WITH fam AS (
    SELECT r.attack, coalesce(t.category, 'Unknown') AS category
    FROM conn_records r LEFT JOIN attack_taxonomy t ON t.signature = r.attack
)
SELECT category, attack, CAST(count(*) AS BIGINT) AS count,
       count(*)::DOUBLE / (SELECT count(*) FROM conn_records) AS share
FROM fam GROUP BY category, attack
"""

TRAINING_ATTACK_SHARE_SQL = """
WITH fam AS (
    SELECT coalesce(t.category, 'Unknown') AS category
    FROM conn_records r LEFT JOIN attack_taxonomy t ON t.signature = r.attack
)
SELECT CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE category = 'normal') AS BIGINT) AS normal,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE (count(*) - count(*) FILTER (WHERE category = 'normal'))::DOUBLE / count(*) * 100 END
           AS attack_percent
FROM fam
"""

RECORDS_OF_FAMILY_SQL = """
SELECT r.* FROM conn_records r LEFT JOIN attack_taxonomy t ON t.signature = r.attack
WHERE coalesce(t.category, 'Unknown') = 'normal'
"""

LABEL_VOCABULARY_DRIFT_SQL = KEPT_CTE + """
, fitted AS (
    SELECT attack AS signature,
           CAST(row_number() OVER (ORDER BY count(*) DESC, attack) - 1 AS INTEGER) AS fitted_index
    FROM kept WHERE attack IS NOT NULL GROUP BY attack
)
SELECT coalesce(d.signature, f.signature) AS signature, d.label_index AS deployed_index,
       f.fitted_index, coalesce(d.label_index = f.fitted_index, false) AS agree
FROM model_labels d FULL OUTER JOIN fitted f ON f.signature = d.signature
"""


_KEPT_BODY = KEPT_CTE[len("WITH "):].rstrip()

MESSAGE_FEATURE_VECTORS_SQL = (
    DECODED_MESSAGES_CTE + ", " + _KEPT_BODY + ", " + _vocab_cte("kept", CATEGORICAL_COLUMNS) + "\n"
    + _vector_select("(SELECT * FROM judged WHERE ok)", label=False, extra='r."partition", r."offset", ')
)

UNSEEN_CATEGORIES_IN_TRAFFIC_SQL = (
    DECODED_MESSAGES_CTE + ", " + _KEPT_BODY + ",\n"
    + "traffic AS (" + " UNION ALL ".join(
        f"SELECT '{c}' AS \"column\", {c} AS value FROM judged WHERE ok" for c in CATEGORICAL_COLUMNS) + "),\n"
    + "seen AS (" + " UNION ALL ".join(
        f"SELECT DISTINCT '{c}' AS \"column\", {c} AS value FROM kept" for c in CATEGORICAL_COLUMNS) + ")\n"
    + "SELECT t.\"column\", t.value, CAST(count(*) AS BIGINT) AS messages FROM traffic t "
      "WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.\"column\" = t.\"column\" AND s.value = t.value) "
      "GROUP BY t.\"column\", t.value"
)
