"""The connection-record data model, defined once.

A connection record has 41 positional fields (the KDD-99 layout): three
categorical strings, 23 counters stored as 32-bit ints and 15 rates stored as
doubles.  A labelled record adds the true signature (``attack``) and a
difficulty score (``last_flag``) that is not a feature.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 41 record fields, in record (file) order, with their Spark SQL types.
RECORD_FIELDS: list[tuple[str, str]] = [
    ("duration", "int"),
    ("protocol_type", "string"),
    ("service", "string"),
    ("flag", "string"),
    ("src_bytes", "int"),
    ("dst_bytes", "int"),
    ("land", "int"),
    ("wrong_fragment", "int"),
    ("urgent", "int"),
    ("hot", "int"),
    ("num_failed_logins", "int"),
    ("logged_in", "int"),
    ("num_compromised", "int"),
    ("root_shell", "int"),
    ("su_attempted", "int"),
    ("num_root", "int"),
    ("num_file_creations", "int"),
    ("num_shells", "int"),
    ("num_access_files", "int"),
    ("num_outbound_cmds", "int"),
    ("is_host_login", "int"),
    ("is_guest_login", "int"),
    ("count", "int"),
    ("srv_count", "int"),
    ("serror_rate", "double"),
    ("srv_serror_rate", "double"),
    ("rerror_rate", "double"),
    ("srv_rerror_rate", "double"),
    ("same_srv_rate", "double"),
    ("diff_srv_rate", "double"),
    ("srv_diff_host_rate", "double"),
    ("dst_host_count", "int"),
    ("dst_host_srv_count", "int"),
    ("dst_host_same_srv_rate", "double"),
    ("dst_host_diff_srv_rate", "double"),
    ("dst_host_same_src_port_rate", "double"),
    ("dst_host_srv_diff_host_rate", "double"),
    ("dst_host_serror_rate", "double"),
    ("dst_host_srv_serror_rate", "double"),
    ("dst_host_rerror_rate", "double"),
    ("dst_host_srv_rerror_rate", "double"),
]

LABEL_FIELDS: list[tuple[str, str]] = [("attack", "string"), ("last_flag", "string")]
LABELLED_FIELDS: list[tuple[str, str]] = RECORD_FIELDS + LABEL_FIELDS

RECORD_COLUMNS: list[str] = [name for name, _ in RECORD_FIELDS]
LABELLED_COLUMNS: list[str] = RECORD_COLUMNS + [name for name, _ in LABEL_FIELDS]

# Feature layout: the three categoricals become vector slots 0-2, the 38
# numerics follow in record order as slots 3-40.
CATEGORICAL_COLUMNS: list[str] = ["protocol_type", "service", "flag"]
NUMERIC_COLUMNS: list[str] = [n for n, t in RECORD_FIELDS if t != "string"]
INT_COLUMNS: list[str] = [n for n, t in RECORD_FIELDS if t == "int"]
RATE_COLUMNS: list[str] = [n for n, t in RECORD_FIELDS if t == "double"]
INDEX_SUFFIX = "_index"
INDEXED_COLUMNS: list[str] = [c + INDEX_SUFFIX for c in CATEGORICAL_COLUMNS]
FEATURE_INPUTS: list[str] = INDEXED_COLUMNS + NUMERIC_COLUMNS

_SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType()}


def _struct(fields: list[tuple[str, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in fields])


RECORD_SCHEMA: T.StructType = _struct(RECORD_FIELDS)
LABELLED_SCHEMA: T.StructType = _struct(RECORD_FIELDS + LABEL_FIELDS)

PREDICTION_SCHEMA = T.StructType([T.StructField("prediction", T.DoubleType(), True)])


def ddl(fields: list[tuple[str, str]]) -> str:
    """DDL string such as ``"duration int, protocol_type string, ..."``."""
    return ", ".join(f"`{n}` {t}" for n, t in fields)


RECORD_DDL = ddl(RECORD_FIELDS)
LABELLED_DDL = ddl(RECORD_FIELDS + LABEL_FIELDS)
