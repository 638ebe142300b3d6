"""A small made-up sales extract with one row per tricky case."""

from __future__ import annotations

import datetime as dt

from tallystar.schema import REQUIRED_COLUMNS

# Made-up sales rows for tests; None marks a null token in the delivered file.
ROWS = [
    ["X1", "2023-02-28", "1", " Ana ", "Retail", "Goiânia", "go", "centro-oeste", "1", "10", "Desk", "Office", "Tables", "100.00", "2", "0.10", "60.00", "7", "Rui", "Team A", "Online", "Concluído"],
    ["X1", "not-a-date", "1", "Ana", "Retail", "Goiânia", "GO", "Centro-Oeste", "1", "10", "Desk", "Office", "Tables", "999.00", "2", "0.10", "60.00", "7", "Rui", "Team A", "Online", "Concluído"],
    ["X2", "2023-01-01", "3", "Caio", "Retail", "Recife", "PE", "Nordeste", "3", "10", "Desk", "Office", "Tables", "100.00", "1", "0.00", "60.00", "7", "Rui", "Team A", "Store", " CANCELADO"],
    ["X2", "2023-01-01", "3", "Caio", "Retail", "Recife", "PE", "Nordeste", "3", "10", "Desk", "Office", "Tables", "100.00", "1", "0.00", "60.00", "7", "Rui", "Team A", "Store", "Concluído"],
    ["X3", "2024-02-29", "1", "Ana", None, "Anápolis", "GO", "CENTRO-OESTE", "1", "10", "Desk", "Office", "Tables", "100.00", "3.0", "0.00", "60.00", "7", "Rui", "Team A", "Store", "Concluído"],
    ["X4", "2024-03-02", "1", "Ana", None, None, "GO", "Centro-Oeste", "1", "10", "Desk", "Office", "Tables", "100.00", "1", "0.10", "60.00", "7", "Rui", "Team A", "Online", " devolvido"],
    ["X5", "2024-03-03", "2", 'Lima, "Bia"', "Corporate", None, "sp", "sudeste", "2", "11", "Pen", "Office", "Writing", "10.00", "1", "1.00", "4.00", "8", "Eva", "Team B", "Phone", "Concluído"],
    ["X6", "2024-03-03", "2", 'Lima, "Bia"', "Corporate", None, "SP", "Sudeste", "2", "11", "Pen", "Office", "Writing", "10.05", "1", "0.10", "4.00", "8", "Eva", "Team B", "Online", "Pendente"],
    ["X7", "2024-03-04", "2", 'Lima, "Bia"', "Corporate", None, "SP", "Sudeste", "2", "11", "Pen", "Office", "Writing", "10.00", "1", "0.00", "4.00", "8", "Eva", "Team B", "Online", None],
]

EXTRACT_DDL = ", ".join(f"{c} string" for c in REQUIRED_COLUMNS) + ", extract_file string, line_no bigint, ingested_at timestamp_ntz"


def extract(spark, rows=None):
    """The rows as an extract table in file order, one delivered file."""
    rows = ROWS if rows is None else rows
    at = dt.datetime(2024, 3, 10, 6, 0)
    data = [tuple(r) + ("vendas_test.csv", i + 2, at) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, EXTRACT_DDL)
