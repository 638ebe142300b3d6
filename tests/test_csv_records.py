"""CSV record assembly against Python's csv module on a file spread over many partitions."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import functions as F

from tallystar.schema import REQUIRED_COLUMNS
from tallystar.sources import csv_text


def test_records_match_python_csv_across_partitions(spark):
    rng = random.Random(7)
    # Made-up field values for the test, some with commas, quotes and line breaks.
    pieces = ["plain", "with, comma", 'say "hi"', "two\nlines", "three\nline\nfield", "", "NA", "trailing  "]
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(REQUIRED_COLUMNS)
    expected = []
    for i in range(1500):
        row = [f"S{i}"] + [rng.choice(pieces) for _ in REQUIRED_COLUMNS[1:]]
        writer.writerow(row)
        expected.append(row)
    text_lines = buf.getvalue().split("\n")
    data = [("big.csv", n + 1, line) for n, line in enumerate(text_lines)]
    lines = spark.createDataFrame(data, "file_name string, line_no long, line string").repartition(11)
    got = {r.record_no: r for r in csv_text.parse_extract_text(lines, chunk_rows=97).collect()}
    assert len(got) == len(expected)
    nulls = {"", "NA"}
    for i, row in enumerate(expected, start=1):
        want = [None if v in nulls else v for v in row]
        assert [got[i][c] for c in REQUIRED_COLUMNS] == want


def test_quotes_and_empty_fields_as_in_python_csv(spark):
    # Made-up lines with quotes in odd places.
    text = ',a,b\n5" pipe,"x, ""y""",z\n,,\n"two\n5" tall"" lines",q"r,"s"t\n\n"",\'"\',"a\n\nb"\n"open, to\nthe end'
    want = [row for row in csv.reader(io.StringIO(text)) if row]
    lines = spark.createDataFrame([("f.csv", n, line) for n, line in enumerate(text.split("\n"), 1)], "file_name string, line_no long, line string")
    for rows in (1, 3, 1000):
        got = csv_text.records(lines, chunk_rows=rows).select("record", csv_text.split_fields(F.col("record_text")).alias("f")).orderBy("record").collect()
        assert [r.f for r in got] == want
        assert [r.record for r in got] == list(range(1, len(want) + 1))
