"""File sources round-trip small made-up files: delimited loads, multi-line CSV, text corpora."""

from __future__ import annotations

import gzip
import os
import tempfile

from wharf.sources import files


def test_delimited_load_with_bad_lines_and_gzip(spark):
    folder = tempfile.mkdtemp(prefix="landing-")
    # made-up landing file for the test: a header, a blank line, an empty field, a short line
    text = "A;B;C\n1;x;2024-01-31\n\n2;;2024-02-01\n3;toolongvalue\n"
    with open(os.path.join(folder, "one.csv"), "w") as f:
        f.write(text)
    with gzip.open(os.path.join(folder, "two.csv.gz"), "wt") as f:
        f.write("A;B;C\n4;y;2024-03-01\n")
    df = files.read_delimited(spark, folder, ["a", "b", "c"], sep=";", header=True, max_lengths={"b": 5})
    rows = sorted((r.a, r.b, r.c, r.file_name) for r in df.collect())
    assert rows == [("1", "x", "2024-01-31", "one.csv"), ("2", None, "2024-02-01", "one.csv"),
                    ("3", "toolo", None, "one.csv"), ("4", "y", "2024-03-01", "two.csv.gz")]


def test_multiline_csv_with_json_cells(spark):
    folder = tempfile.mkdtemp(prefix="mcsv-")
    # made-up report file for the test: a quoted cell spanning lines with doubled quotes
    with open(os.path.join(folder, "r.csv"), "w") as f:
        f.write('table_name,analysis\nT1,"```json\n{""A"": {""issue"": ""x""}}\n```"\nT2,plain\n')
    rows = {r.table_name: r.analysis for r in files.read_multiline_csv(spark, folder, ["table_name", "analysis"]).collect()}
    assert rows == {"T1": '```json\n{"A": {"issue": "x"}}\n```', "T2": "plain"}


def test_text_corpus_reads_whole_files_recursively(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    os.makedirs(os.path.join(folder, "a", "b"))
    with open(os.path.join(folder, "a", "b", "x.sql"), "w") as f:
        f.write("select 1;\n\nselect 2;\n")
    with open(os.path.join(folder, "a", "note.txt"), "w") as f:
        f.write("not sql")
    rows = files.read_text_corpus(spark, folder).collect()
    assert len(rows) == 1 and rows[0].source_name.endswith("a/b/x.sql") and rows[0].definition == "select 1;\n\nselect 2;\n"
