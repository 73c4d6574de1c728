"""Intake of CSV extracts with line breaks in fields and other date layouts; all lines are made up."""

from __future__ import annotations

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from remitflow.functions.parsing import parse_line_timestamp
from remitflow.plans.intake import ingest_extracts

HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,CustomerID,Country\n"


def extract(path, *lines, header=HEADER):
    path.write_text(header + "".join(line + "\n" for line in lines), encoding="utf-8")
    return str(path)


def test_fields_with_line_breaks_stay_whole_and_dates_follow_their_file(spark, tmp_path, caplog):
    first = extract(tmp_path / "a.csv", '1,A,"two\nlines, ""quoted""\n",2,03.02.2024 10:00:00,1.5,7,France', "2,B,x,1,2024-02-03 10:00:00,1.0,7,France")
    second = extract(tmp_path / "b.csv", "3,C,y,1,03/02/2024 10:00:00,1.0,8,Spain", "4,C,y,1,12/13/2024 10:00:00,1.0,8,Spain",
                     "5,C,y,1,03/02/2024 10:00:00 ,1.0,8,Spain")
    with caplog.at_level(logging.INFO, "remitflow.intake"):
        found = ingest_extracts(spark, {first: ["dd.MM.yyyy HH:mm:ss"], second: ["dd/MM/yyyy HH:mm:ss"]}).orderBy("invoice").collect()
    assert [(r.invoice, r.description, r.invoice_date) for r in found] == [
        ("1", 'two\nlines, "quoted"\n', datetime(2024, 2, 3, 10)), ("3", "y", datetime(2024, 2, 3, 10))]
    assert "lines in 2, kept 1, dropped 1" in caplog.text and "lines in 3, kept 1, dropped 2" in caplog.text


def test_a_missing_column_stops_the_intake(spark, tmp_path):
    path = extract(tmp_path / "a.csv", "1,A", header="Invoice,Country\n")
    with pytest.raises(ValueError, match=r"\['customer_id', 'invoice_date', 'price', 'quantity'\]"):
        ingest_extracts(spark, {path: ["yyyy-MM-dd"]})


def test_layouts_fit_whole_texts_only(spark):
    texts = ["5.1.2024", "05.01.2024", "5.1.2024 7", "31.2.2024", "5x1x2024", None, "5.1.2024\n", "20240105"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = [r[0] for r in df.select(parse_line_timestamp(F.col("t"), ["d.M.yyyy", "yyyyMMdd"])).collect()]
    assert found == [datetime(2024, 1, 5)] * 2 + [None] * 5 + [datetime(2024, 1, 5)]
    with pytest.raises(ValueError, match="lacks d"):
        parse_line_timestamp(F.col("t"), ["MM/yyyy"])
