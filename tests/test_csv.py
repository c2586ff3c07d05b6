"""Comma-separated files: exact texts, surplus fields and inferred types. All rows are made up."""

from __future__ import annotations

import pytest

from netwatch.schema import LABELLED_COLUMNS, RECORD_COLUMNS
from netwatch.sources import csv_io


def write(folder, lines, name="a.csv"):
    (folder / name).write_text("".join(f"{line}\n" for line in lines), encoding="utf-8", newline="")
    return str(folder)


RECORD = "0,tcp,http,SF," + ",".join(["1"] * 20) + "," + ",".join(["0.5"] * 7) + ",3,4," + ",".join(["0.25"] * 8)


def test_texts_stay_as_they_are(spark, tmp_path):
    path = write(tmp_path, ['a, b ,"x,y","say ""hi""","",', "ü,\t,'q',+5,1.50, "])
    assert [tuple(r) for r in csv_io.read_raw_csv(spark, path).collect()] == [
        ("a", " b ", "x,y", 'say "hi"', "", None), ("ü", "\t", "'q'", "+5", "1.50", " ")]


def test_label_columns_are_ignored(spark, tmp_path):
    """Surplus fields neither drop a line nor empty a field; neither do a missing one and a value that is null."""
    odd = RECORD.replace("http", ' HTTP"s ').replace("tcp", "")
    path = write(tmp_path, [f"{RECORD},normal,21", f"{RECORD},,", f"{odd},neptune,5", RECORD])
    rows = csv_io.read_connections(spark, path).collect()
    assert [r["service"] for r in rows] == ["http", "http", ' HTTP"s ', "http"] and rows[2]["protocol_type"] is None
    assert all(r[c] is not None for r in rows for c in RECORD_COLUMNS if c != "protocol_type") and rows[0] == rows[1] == rows[3]
    assert csv_io.read_connections(spark, path).columns == RECORD_COLUMNS
    assert csv_io.read_labelled(spark, path).columns == LABELLED_COLUMNS


@pytest.mark.parametrize("values, kind", [
    (["1", "-3", "", "2147483647"], "int"), (["1", "2147483648"], "bigint"), (["1", "9223372036854775808"], "double"),
    (["1", "1.0"], "double"), (["1e-5", ".5"], "double"), (["1", "NaN"], "string"), (["1", " 2"], "string"), (["", ""], "string"),
    (["1"] * 3000 + ["x"], "string"), (["1", '""'], "string")])
def test_narrowest_type_of_the_whole_column(spark, tmp_path, values, kind):
    path = write(tmp_path, ["key,value", *(f"k,{v}" for v in values)])
    write(tmp_path, ["key,value", "k,1"] if kind != "string" or any(values) else ["key,value", "k,"], "b.csv")
    found = {r["column"]: r for r in csv_io.infer_column_types(csv_io.read_headed_csv(spark, path)).collect()}
    assert (found["value"]["type"], found["value"]["position"]) == (kind, 1)
    assert found["key"]["non_nulls"] == len(values) + 1
    assert dict(csv_io.read_inferred_csv(spark, path).dtypes) == {"key": "string", "value": kind}
