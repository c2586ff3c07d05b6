"""Reference SQL (DuckDB dialect) for the distance jobs in :mod:`netwatch.plans.anomaly`."""

from netwatch.plans.training_sql import KEPT_CTE
from netwatch.schema import LABELLED_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS

_NUM = NUMERIC_COLUMNS
_COLS = ", ".join(LABELLED_COLUMNS)
_TIE = ", ".join(f"{c} ASC NULLS FIRST" for c in RECORD_COLUMNS) + ", attack ASC NULLS FIRST"

_FAMILY = (", fam AS (SELECT k.*, coalesce(t.category, 'Unknown') AS family "
           "FROM kept k LEFT JOIN attack_taxonomy t ON t.signature = k.attack)\n")

FAMILY_CENTROID_OUTLIERS_SQL = KEPT_CTE + _FAMILY + (
    ", means AS (SELECT family, " + ", ".join(f"avg({c}::DOUBLE) AS m_{c}" for c in _NUM)
    + " FROM fam GROUP BY family),\n"
    "scored AS (SELECT f.*, " + " + ".join(f"(f.{c}::DOUBLE - m.m_{c}) ** 2" for c in _NUM)
    + " AS distance FROM fam f JOIN means m ON m.family = f.family)\n"
    f"SELECT CAST(row_number() OVER (ORDER BY distance DESC, {_TIE}) AS INTEGER) AS rank, family, distance, {_COLS}\n"
    f"FROM scored ORDER BY distance DESC, {_TIE} LIMIT 10"
)

NORMAL_PROFILE_OUTLIERS_SQL = KEPT_CTE + (
    ", profile AS (SELECT " + ", ".join(f"avg({c}::DOUBLE) AS m_{c}" for c in _NUM)
    + " FROM kept WHERE attack = 'normal' HAVING count(*) > 0),\n"
    "scored AS (SELECT k.*, " + " + ".join(f"(k.{c}::DOUBLE - p.m_{c}) ** 2" for c in _NUM)
    + " AS distance FROM kept k, profile p)\n"
    f"SELECT CAST(row_number() OVER (ORDER BY distance DESC, {_TIE}) AS INTEGER) AS rank, distance, {_COLS}\n"
    f"FROM scored ORDER BY distance DESC, {_TIE} LIMIT 10"
)

# Pairwise silhouette: quadratic in the row count, for small data only.
SILHOUETTE_BY_ATTACK_FAMILY_SQL = KEPT_CTE + _FAMILY + (
    ", pts AS (SELECT row_number() OVER () AS id, family, " + ", ".join(f"{c}::DOUBLE AS {c}" for c in _NUM)
    + " FROM fam),\n"
    "sizes AS (SELECT family, count(*) AS n FROM pts GROUP BY family),\n"
    "pair AS (SELECT a.id, a.family AS own, b.family AS other, sum("
    + " + ".join(f"(a.{c} - b.{c}) ** 2" for c in _NUM)
    + ") AS total FROM pts a JOIN pts b ON a.id <> b.id GROUP BY a.id, a.family, b.family),\n"
    "mean_d AS (SELECT p.id, p.own, p.other, p.total / CASE WHEN p.own = p.other THEN s.n - 1 ELSE s.n END AS d "
    "FROM pair p JOIN sizes s ON s.family = p.other),\n"
    "ab AS (SELECT id, own, max(d) FILTER (WHERE own = other) AS a, min(d) FILTER (WHERE own <> other) AS b "
    "FROM mean_d GROUP BY id, own),\n"
    "s AS (SELECT p.id, p.family, CASE WHEN ab.a IS NULL OR ab.b IS NULL OR ab.a = ab.b THEN 0.0 "
    "ELSE (ab.b - ab.a) / greatest(ab.a, ab.b) END AS s FROM pts p LEFT JOIN ab ON ab.id = p.id)\n"
    "SELECT family, CAST(count(*) AS BIGINT) AS rows, avg(s) AS silhouette FROM s GROUP BY family\n"
    "UNION ALL SELECT NULL, CAST(count(*) AS BIGINT), avg(s) FROM s"
)
