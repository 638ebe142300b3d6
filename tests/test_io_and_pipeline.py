"""CSV text parsing, star export and load, and the fail-before-write rule of full rebuilds."""

from __future__ import annotations

import dataclasses
import os
import uuid

import pytest

from tallystar.plans import queries
from tallystar.plans.star import star_from_extract
from tallystar.schema import REQUIRED_COLUMNS
from tallystar.sources import csv_text


def _lines(spark, files):
    data = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "file_name string, line_no long, line string")


def test_csv_records_quotes_nulls_and_headers(spark):
    header = "﻿" + ",".join(reversed(REQUIRED_COLUMNS)) + ",observacao"
    values = ["S1", "2024-01-02", "5", 'Lima, "Bia"', "NA", "Multi\nline", "SP", "Sul", "1", "9", "Pen", "Office",
              "Writing", "10.00", "1", "0", "4.00", "3", "Eva", "Team B", "Online", "Concluído"]
    quoted = [f'"{v.replace(chr(34), chr(34) * 2)}"' if any(ch in v for ch in ',"\n') else v for v in values]
    record = ",".join(reversed(quoted)) + ",extra\r"
    first, second = record.split("\n")
    files = {
        "a.csv": [header, first, second, "", ""],
        "b.csv": [",".join(c for c in REQUIRED_COLUMNS if c != "channel"), ",".join(["S2"] + ["x"] * 20)],
    }
    lines = _lines(spark, files)
    parsed = {(r.file_name, r.record_no): r for r in csv_text.parse_extract_text(lines).collect()}
    row = parsed[("a.csv", 1)]
    assert row.customer_name == 'Lima, "Bia"' and row.city == "Multi\nline" and row.customer_segment is None
    assert row.order_status == "Concluído" and row.sale_id == "S1" and len(parsed) == 2
    assert parsed[("b.csv", 1)].channel is None
    missing = [tuple(r) for r in csv_text.missing_columns(csv_text.headers(csv_text.records(lines))).collect()]
    assert missing == [("b.csv", "channel")]
