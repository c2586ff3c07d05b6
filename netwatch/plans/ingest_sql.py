"""Reference SQL (DuckDB dialect) for the ingest jobs in :mod:`netwatch.plans.ingest`."""

from netwatch.schema import RECORD_FIELDS

_INT_RE = "[+-]?[0-9]+"
_RATE_RE = "[ \t\r]*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?[ \t\r]*"


def _typed_token(i: int, name: str, typ: str) -> str:
    tok = f"tok[{i + 1}]"
    if typ == "int":
        return f"CASE WHEN regexp_full_match({tok}, '{_INT_RE}') THEN TRY_CAST({tok} AS INTEGER) END AS {name}"
    if typ == "double":
        return (f"CASE WHEN regexp_full_match({tok}, '{_RATE_RE}') "
                f"AND isfinite(TRY_CAST(trim({tok}, ' \t\r') AS DOUBLE)) "
                f"THEN TRY_CAST(trim({tok}, ' \t\r') AS DOUBLE) END AS {name}")
    return f"{tok} AS {name}"


_NUMERIC = [n for n, t in RECORD_FIELDS if t != "string"]
_ALL = [n for n, _ in RECORD_FIELDS]

# Log lines typed positionally; ok when 41+ tokens and every numeric token typed.
PARSED_LINES_CTE = (
    "WITH split AS (SELECT file_name, line_no, value, string_split(value, ',') AS tok FROM log_lines),\n"
    "typed AS (SELECT file_name, line_no, value, len(tok) AS n_tok,\n    "
    + ",\n    ".join(_typed_token(i, n, t) for i, (n, t) in enumerate(RECORD_FIELDS))
    + "\n  FROM split),\n"
    "judged AS (SELECT *, n_tok >= 41 AND " + " AND ".join(f"{n} IS NOT NULL" for n in _NUMERIC)
    + " AS ok FROM typed)\n"
)

_LINE_REASON = (
    "CASE WHEN n_tok < 41 THEN printf('expected at least %d comma-separated fields, found %d', 41, n_tok) "
    + " ".join(
        f"WHEN {n} IS NULL THEN '{n}: "
        + ("not a 32-bit integer" if t == "int" else "not a finite decimal number") + "'"
        for n, t in RECORD_FIELDS if t != "string")
    + " END"
)

PARSE_LOG_LINES_SQL = PARSED_LINES_CTE + (
    "SELECT file_name, line_no, "
    + ", ".join(f"CASE WHEN ok THEN {n} END AS {n}" for n in _ALL)
    + f", {_LINE_REASON} AS error FROM judged"
)

QUARANTINE_BAD_LOG_LINES_SQL = PARSED_LINES_CTE + (
    f"SELECT file_name, line_no, value, {_LINE_REASON} AS reason FROM judged WHERE NOT ok"
)


def _json_field(name: str, typ: str) -> str:
    path = f"'$.{name}'"
    t = f"json_type(txt, {path})"
    if typ == "int":
        return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT') "
                f"THEN TRY_CAST(json_extract(txt, {path}) AS INTEGER) END AS {name}")
    if typ == "double":
        return (f"CASE WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT') "
                f"AND isfinite(TRY_CAST(json_extract(txt, {path}) AS DOUBLE)) "
                f"THEN TRY_CAST(json_extract(txt, {path}) AS DOUBLE) END AS {name}")
    return f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(txt, {path}) END AS {name}"


# Topic messages decoded strictly; ok when the text is a JSON object with all fields typed.
DECODED_MESSAGES_CTE = (
    "WITH msgs AS (SELECT \"partition\", \"offset\", decode(key) AS msg_key, \"timestamp\",\n"
    "    CASE WHEN value IS NOT NULL AND json_valid(decode(value)) "
    "AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS txt,\n"
    "    decode(value) AS payload FROM topic_messages),\n"
    "typed AS (SELECT \"partition\", \"offset\", msg_key, \"timestamp\", payload,\n    "
    + ",\n    ".join(_json_field(n, t) for n, t in RECORD_FIELDS)
    + "\n  FROM msgs),\n"
    "judged AS (SELECT *, " + " AND ".join(f"{n} IS NOT NULL" for n in _ALL)
    + " AS ok FROM typed)\n"
)

DECODE_TOPIC_MESSAGES_SQL = DECODED_MESSAGES_CTE + (
    "SELECT \"partition\", \"offset\", msg_key, \"timestamp\", coalesce(ok, false) AS valid, "
    + ", ".join(f"CASE WHEN ok THEN {n} END AS {n}" for n in _ALL)
    + " FROM judged"
)

_EXPECTED = {"int": "a 32-bit JSON integer", "double": "a finite JSON number", "string": "a JSON string"}
_MESSAGE_REASON = (
    "CASE WHEN payload IS NULL THEN 'value is null' "
    "WHEN trim(payload) = '' THEN 'empty value' "
    + " ".join(f"WHEN {n} IS NULL THEN 'field {n} is missing, null or not {_EXPECTED[t]}'"
               for n, t in RECORD_FIELDS)
    + " END"
)

QUARANTINE_BAD_MESSAGES_SQL = DECODED_MESSAGES_CTE + (
    f"SELECT \"partition\", \"offset\", payload, {_MESSAGE_REASON} AS reason "
    "FROM judged WHERE NOT coalesce(ok, false)"
)

TOPIC_OFFSET_PROGRESS_SQL = DECODED_MESSAGES_CTE + """
SELECT "partition", CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (WHERE coalesce(ok, false)) AS BIGINT) AS valid,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time,
       CAST(count(*) FILTER (WHERE msg_key IS NULL) AS BIGINT) AS null_keys
FROM judged GROUP BY "partition"
"""

VALIDATE_TRAINING_RECORDS_SQL = (
    "SELECT *, " + " AND ".join(f"{n} IS NOT NULL" for n in _ALL) + " AS valid, "
    "CASE WHEN " + " AND ".join(f"{n} IS NOT NULL" for n in _ALL)
    + " THEN NULL ELSE 'null fields: ' || concat_ws(', ', "
    + ", ".join(f"CASE WHEN {n} IS NULL THEN '{n}' END" for n in _ALL)
    + ") END AS reason FROM conn_records"
)
