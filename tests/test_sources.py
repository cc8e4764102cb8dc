"""CSV export lines, named tables and CSV export round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from staybook.sources.csv_lines import FIELD_PATTERN, csv_scan_raw, file_row_counts, load_bronze
from staybook.sources.tables import csv_export_sorted, read_csv_text, read_raw_csv, replace_table, table_path

LINE_SCHEMA = "line_id long, file_name string, line_no long, line string"


def lines(spark, files):
    rows, lid = [], 0
    for name, texts in files.items():
        for no, text in enumerate(texts, start=1):
            lid += 1
            rows.append((lid, name, no, text))
    return spark.createDataFrame(rows, LINE_SCHEMA)


# Made-up export files for the test, with the awkward cases of real exports:
# quoted commas and quotes, an empty first field, a null token, a blank line,
# a truncated line and untrimmed spaces.
FILES = {
    "intakes_export_000001.csv": [
        "animal_id,name,breed",
        'A1,"Bean ""Beanie""","Lab, Mix"',
        ",NA,Pug",
        "",
        "A3, Spot ,",
        "A4",
    ],
    "intakes_export_000002.csv": ["animal_id,name,breed", "A5,Rex,Pug"],
    "outcomes_export_000001.csv": ["animal_id,breed", "B1,Pug"],
    "notes.txt": ["hello"],
}


def test_scan_raw_long_form(spark):
    got = {(r.file_name, r.line_no, r.column_name): r.value for r in csv_scan_raw(lines(spark, FILES)).collect()}
    f = "intakes_export_000001.csv"
    assert got[(f, 2, "name")] == 'Bean "Beanie"'
    assert got[(f, 2, "breed")] == "Lab, Mix"
    assert got[(f, 3, "animal_id")] is None and got[(f, 3, "name")] is None and got[(f, 3, "breed")] == "Pug"
    assert got[(f, 5, "name")] == " Spot " and got[(f, 5, "breed")] is None
    assert got[(f, 6, "animal_id")] == "A4" and got[(f, 6, "breed")] is None
    assert (f, 4, "animal_id") not in got


def test_bronze_tables_and_file_counts(spark):
    df = lines(spark, FILES)
    bronze = load_bronze(df, "intakes_export_")
    assert bronze.columns == ["animal_id", "name", "breed"]
    assert bronze.count() == 5
    counts = {r.file_name: (r.relation, r.rows_loaded) for r in file_row_counts(df).collect()}
    assert counts == {
        "intakes_export_000001.csv": ("bronze_intakes", 4),
        "intakes_export_000002.csv": ("bronze_intakes", 1),
        "outcomes_export_000001.csv": ("bronze_outcomes", 1),
    }


def test_line_with_too_many_fields_fails(spark):
    df = lines(spark, {"intakes_export_9.csv": ["a,b", "1,2,3"]})
    with pytest.raises(Exception, match="more fields"):
        csv_scan_raw(df).collect()


def test_replace_table_twice_keeps_one_copy(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("b", "x")], "k string, v string")
    replace_table(df, "replace_twice")
    back = replace_table(df, "replace_twice")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_csv_export_round_trip(spark):
    # Made-up rows with a comma, quotes, spaces and nulls.
    rows = [("B", " x ", None), ("A", 'say "hi"', "2"), ("A", "a,b", "1"), (None, "z", "0")]
    df = spark.createDataFrame(rows, "animal_id string, name string, datetime string")
    path = table_path(spark, "exports/roundtrip")
    csv_export_sorted(df, path, ["animal_id", "datetime"])
    back = read_csv_text(spark, path).orderBy(F.col("_metadata.file_name"), F.col("animal_id").asc_nulls_last(), "datetime")
    assert [tuple(r) for r in back.collect()] == [("A", "a,b", "1"), ("A", 'say "hi"', "2"), ("B", " x ", None), (None, "z", "0")]


def test_read_raw_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # a made-up export file with a quoted comma, doubled quotes, null tokens and spaces
    with open(os.path.join(folder, "intakes.csv"), "w") as f:
        f.write('animal_id,name,breed\nA1,"Bean ""B""","Lab, Mix"\nA2,NA,  Pug \nA3,,n/a\n')
    rows = sorted(map(tuple, read_raw_csv(spark, folder).collect()))
    assert rows == [("A1", 'Bean "B"', "Lab, Mix"), ("A2", None, "  Pug "), ("A3", None, None)]
    assert read_raw_csv(spark, folder).dtypes == [("animal_id", "string"), ("name", "string"), ("breed", "string")]


def test_long_quoted_field_is_one_field(spark):
    long = '"' + 'a,""b' * 20_000 + '"'
    line = spark.createDataFrame([(f"x,{long},y,",)], "line string")
    found = line.select(F.regexp_extract_all("line", F.lit(FIELD_PATTERN), F.lit(1))).first()[0]
    assert found == ["x", long, "y"]
