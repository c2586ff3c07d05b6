"""Reference SQL (DuckDB dialect) for the replay-set jobs in :mod:`netwatch.plans.replay`."""

from netwatch.schema import RECORD_COLUMNS

_COLS = ", ".join(RECORD_COLUMNS)
_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in RECORD_COLUMNS)

# Unlabelled records numbered in the total order (each field ascending, nulls first).
RANKED_CTE = (
    f"WITH r AS (SELECT {_COLS} FROM conn_records),\n"
    f"ranked AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) - 1 AS pos, count(*) OVER () AS n FROM r)\n"
)

FIRST_HALF_ROWS_SQL = RANKED_CTE + f"SELECT {_COLS} FROM ranked WHERE pos < n // 2"

REMAINDER_KEEP_DUPLICATES_SQL = RANKED_CTE + f"SELECT {_COLS} FROM ranked WHERE pos >= n // 2"

REMAINDER_DISTINCT_SQL = RANKED_CTE + (
    f"SELECT {_COLS} FROM r EXCEPT SELECT {_COLS} FROM ranked WHERE pos < n // 2"
)

SPLIT_REPLAY_LOGS_SQL = RANKED_CTE + (
    f"SELECT 1 AS half, {_COLS} FROM ranked WHERE pos < n // 2\n"
    f"UNION ALL\n"
    f"SELECT 2 AS half, * FROM (SELECT {_COLS} FROM r EXCEPT SELECT {_COLS} FROM ranked WHERE pos < n // 2)"
)
