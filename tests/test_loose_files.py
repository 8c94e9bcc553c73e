"""Loose CSV files against Python's own CSV reader, and round trips through written files."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import pyarrow.parquet as pq

from marketlake.plans import prices as P
from marketlake.plans import statements as S
from marketlake.sources import delimited as D

FILES = "path string, modification_time timestamp, length bigint, content binary"


def landed(spark, files: dict[str, bytes]):
    now = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(path, now, len(data), data) for path, data in files.items()], FILES)


def slow_rows(files: list[dict]) -> dict:
    """(path, line) -> account, description and amount text of every good statement file."""
    found = {}
    for f in files:
        if not re.search(r"(^|/)itr_cia_aberta_.+_\d{4}\.csv$", f["path"]) or not f["content"]:
            continue
        lines = re.sub(r"\r?\n\Z", "", f["content"].decode("iso-8859-1")).split("\n")
        fields = [next(csv.reader([line.removesuffix("\r")], delimiter=";"), [""]) for line in lines]
        if any(len(row) > len(fields[0]) for row in fields):
            continue
        for at, row in enumerate(fields[1:], 2):
            if row != [""]:
                named = dict(zip(fields[0], row))
                found[f["path"], at] = tuple((named.get(c) or "").strip() or None for c in ("CD_CONTA", "DS_CONTA", "ST_CONTA_FIXA"))
    return found


def test_statement_files_equal_a_csv_reader(spark, sf_dir):
    files = pq.read_table(os.path.join(sf_dir, "loose_files.parquet")).to_pylist()
    found = S.statement_csv_consolidation(spark, sf_dir).collect()
    assert {(r.path, r.line_no): (r.cd_conta, r.ds_conta, r.st_conta_fixa) for r in found} == slow_rows(files)
    assert len(found) == len(slow_rows(files)) > 0


def test_odd_statement_files(spark):
    # Made up for the test: quoted separators and quotes, missing fields, empty lines, and files to skip.
    head = "DS_CONTA;VL_CONTA;CD_CONTA\r\n"
    good = head + '"a; ""b""";1.234,5; 1 \r\n\r\nplain "c" d;;\r\nshort\r\n"x"y;-2;3'
    files = {
        "in/itr_cia_aberta_DRE_con_2020.csv": good.encode("iso-8859-1"),
        "in/itr_cia_aberta_DRE_con_2021.csv": b"",
        "in/itr_cia_aberta_DRE_con_2022.csv": (head + 'a;1;"open\r\n').encode(),
        "in/itr_cia_aberta_DRE_con_2023.csv": (head + "a;1;2;3\r\n").encode(),
        "in/itr_cia_aberta_DRE_con_2024.csv": head.encode(),
        "in/other.csv": head.encode(),
    }
    table = landed(spark, files)
    found = {r.line_no: (r.ds_conta, r.amount and float(r.amount), r.cd_conta) for r in D.statement_rows(table).collect()}
    assert found == {2: ('a; "b"', 1234.5, "1"), 4: ('plain "c" d', None, None), 5: ("short", None, None), 6: ("xy", -2.0, "3")}
    skipped = {r.path[-8:-4]: r.reason for r in D.skipped_files(table).collect()}
    assert skipped == {"2021": "empty", "2022": "open_quote", "2023": "too_many_fields"}


def test_written_csv_reads_back_equal(spark, sf_dir, tmp_path):
    rows = S.statement_csv_consolidation(spark, sf_dir)
    D.write_csv(rows, str(tmp_path / "csv"), ["statement"])
    again = D.read_csv(spark, str(tmp_path / "csv"), rows.schema, ["statement"])
    assert sorted(map(str, again.collect())) == sorted(map(str, rows.collect()))
    folders = [d for d in os.listdir(tmp_path / "csv") if d.startswith("statement=")]
    assert all(sum(f.endswith(".csv") for f in os.listdir(tmp_path / "csv" / d)) == 1 for d in folders)
    odd = spark.createDataFrame([("a", ' "q"; , \\ ', None), ("a", "x\\", 1.5), ("b", "é", None)], "k string, t string, v double")
    D.write_csv(odd, str(tmp_path / "odd"), ["k"])
    assert sorted(map(str, D.read_csv(spark, str(tmp_path / "odd"), odd.schema, ["k"]).collect())) == sorted(map(str, odd.collect()))


FIELDS = {"Open": 2, "High": 3, "Low": 4, "Close": 5, "Adj Close": 6, "Volume": 7}


def slow_bars(files: list[dict]) -> dict:
    found = {}
    for f in sorted(files, key=lambda f: (f["modification_time"], f["path"])):
        if not f["path"].startswith("exports/prices/"):
            continue
        names, tickers, _, *lines = [line.removesuffix("\r").split(",") for line in f["content"].decode().removesuffix("\n").split("\n")]
        seen = set()
        for date, *cells in lines:
            if date in seen or not re.fullmatch(r"\d{4}-\d\d-\d\d", date):
                continue
            seen.add(date)
            bars, taken = {}, set()
            for name, ticker, cell in zip(names[1:], tickers[1:], cells):
                if name in FIELDS and (name, ticker) not in taken:
                    taken.add((name, ticker))
                    pattern = r"-?\d+(\.0)?" if name == "Volume" else r"-?\d+(\.\d+)?"
                    if re.fullmatch(pattern, cell):
                        bar = bars.setdefault(ticker, [ticker, dt.date.fromisoformat(date)] + [None] * 6 + [f["path"]])
                        bar[FIELDS[name]] = int(float(cell)) if name == "Volume" else float(cell)
            found |= {(ticker, date): tuple(bar) for ticker, bar in bars.items()}
    return found


def test_wide_exports_equal_a_plain_reading(spark, sf_dir):
    files = pq.read_table(os.path.join(sf_dir, "loose_files.parquet")).to_pylist()
    found = [tuple(r) for r in P.wide_price_load(spark, sf_dir).collect()]
    assert sorted(found) == sorted(slow_bars(files).values()) and found


def test_odd_wide_exports(spark):
    # Made up for the test: repeated columns and dates, unknown fields, short lines and cells that are no numbers.
    first = "Price,Close,Close,Volume,Other,Close\r\nTicker,A,A,A,A,B\r\nDate,,,,,\r\n2024-01-02,1.5,9,10.0,7,\r\n2024-01-02,2,2,2,2,2\r\nnote,1,1,1,1,1\r\n2024-01-03,x,5\r\n2024-01-04,1e3,,7.5,,3\r\n"
    later = "Price,Open\nTicker,A\nDate,\n2024-01-02,4\n2024-13-02,4\n"
    table = landed(spark, {"exports/prices/a.csv": first.encode(), "exports/prices/b.csv": later.encode(), "exports/prices/c.csv": b""})
    found = {(r.ticker, str(r.trade_date)): tuple(r)[2:] for r in D.wide_export_bars(table).collect()}
    a, b = "exports/prices/a.csv", "exports/prices/b.csv"
    assert found == {("A", "2024-01-02"): (4.0, None, None, None, None, None, b), ("B", "2024-01-04"): (None, None, None, 3.0, None, None, a)}


def test_bars_survive_a_wide_export(spark, sf_dir):
    bars = P.wide_price_load(spark, sf_dir).drop("path")
    extreme = [("Z", dt.date(2024, 1, 2), 1.2345678901234567e-5, 123456789012345.6, 0.1, 1e7, -0.5, 2**53)]
    bars = bars.unionByName(spark.createDataFrame(extreme, bars.schema))
    files = D.to_wide_exports(bars, lots=3)
    again = D.wide_export_bars(files.selectExpr("path", "timestamp'2025-01-01' AS modification_time", "content"))
    assert sorted(map(str, again.drop("path").collect())) == sorted(map(str, bars.collect()))
    assert files.count() > 3
