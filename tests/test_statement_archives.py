"""Archive expansion and header binding, checked against a direct zipfile reading of the same bytes."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pyarrow.parquet as pq

from marketlake.plans import statements as S
from marketlake.sources import archives as AR


def _expected_lines(landed_rows):
    out, failed = [], []
    for path, content in landed_rows:
        if not path.endswith(".zip"):
            continue
        try:
            zf = zipfile.ZipFile(io.BytesIO(content))
            members = [(m.filename, zf.read(m)) for m in zf.infolist() if m.filename.lower().endswith(".csv")]
        except Exception:
            failed.append(path)
            continue
        for name, data in members:
            if not data:
                continue
            text = data.decode("iso-8859-1")
            lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
            if text.endswith("\n"):
                lines = lines[:-1]
            for i, ln in enumerate(lines, 1):
                out.append((path, name, i, ln))
    return out, failed


def test_unpack_matches_direct_reading(spark, sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "landed_files.parquet"), columns=["path", "content"]).to_pylist()
    expected, failed = _expected_lines([(r["path"], r["content"]) for r in table])
    got = S.statement_archive_unpack(spark, sf_dir).collect()
    ok = sorted((r.path, r.member, r.line_no, r.line) for r in got if r.status == "ok")
    bad = sorted(r.path for r in got if r.status == "failed")
    assert ok == sorted(expected)
    assert bad == sorted(failed)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_header_binding_and_odd_archives(spark):
    # Made-up statement archives for the test: layouts differ by year, one member has a
    # malformed last line, one archive is truncated and one member is empty.
    y2012 = "CNPJ_CIA;DENOM_CIA;CD_CVM;VL_CONTA\r\n 00.000.001/0001-00 ;ALFA;000101;1234,50\r\n00.000.002/0001-00;AÇÚCAR;000102;-7,25\r\n"
    y2013 = "cd_cvm;cnpj_cia;vl_conta;st_conta_fixa;ds_conta\n000103;00.000.003/0001-00;1.234,5;S;Receita\nbroken;line\n"
    good = _zip({
        "itr_cia_aberta_BPA_con_2012.csv": y2012.encode("iso-8859-1"),
        "itr_cia_aberta_DRE_ind_2013.csv": y2013.encode("iso-8859-1"),
        "empty.csv": b"",
        "readme.txt": b"not a statement",
    })
    truncated = good[: len(good) // 2]
    now = dt.datetime(2025, 1, 1)
    landed = spark.createDataFrame(
        [("landing/cvm/a/itr_cia_aberta_2012.zip", now, len(good), good),
         ("landing/cvm/a/itr_cia_aberta_2099.zip", now, len(truncated), truncated)],
        "path string, modification_time timestamp, length bigint, content binary",
    )
    unpacked = AR.unpack_archives(landed)
    statuses = {(r.path, r.status) for r in unpacked.collect()}
    assert ("landing/cvm/a/itr_cia_aberta_2099.zip", "failed") in statuses
    rows, rejects = AR.bind_statement_members(unpacked)
    got = {(r.statement, r.year, r.line_no): r for r in rows.collect()}
    assert set(got) == {("BPA_con", 2012, 2), ("BPA_con", 2012, 3), ("DRE_ind", 2013, 2)}
    first = got[("BPA_con", 2012, 2)]
    assert first.cnpj_cia == " 00.000.001/0001-00 " and first.cd_cvm == "000101" and first.vl_conta == "1234,50"
    assert first.ds_conta is None and first.st_conta_fixa is None
    assert got[("BPA_con", 2012, 3)].denom_cia == "AÇÚCAR"
    later = got[("DRE_ind", 2013, 2)]
    assert (later.cd_cvm, later.cnpj_cia, later.vl_conta, later.st_conta_fixa, later.ds_conta) == (
        "000103", "00.000.003/0001-00", "1.234,5", "S", "Receita")
    assert [(r.member, r.line_no) for r in rejects.collect()] == [("itr_cia_aberta_DRE_ind_2013.csv", 3)]


def test_damaged_and_large_members(spark):
    # Made up for the test: one member damaged in the middle, one longer than any piece, one with odd line breaks.
    text = "".join(f"{i};line {i * 7919 % 1000}\r\n" for i in range(200_000))
    large, breaks = "itr_cia_aberta_DRE_con_2020.csv", "itr_cia_aberta_DRE_con_2021.csv"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(large, text)
        zf.writestr(breaks, "a\rb\r\n\n\r\nlast\r")
        whole = zf.getinfo(large).compress_size
    good = buf.getvalue()
    damaged = good[: whole // 2] + b"\x00\x00\x00\x00" + good[whole // 2 + 4 :]
    now = dt.datetime(2025, 1, 1)
    rows = [("good.zip", now, 1, good), ("damaged.zip", now, 1, damaged), ("empty.zip", now, 0, b"")]
    landed = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    found = (tuple(r) for r in AR.unpack_archives(landed).where("member is null or line_no > 199998 or member like '%2021.csv'").collect())
    assert sorted(found, key=str) == sorted([
        ("good.zip", breaks, 1, "a\rb", "ok"), ("good.zip", breaks, 2, "", "ok"), ("good.zip", breaks, 3, "", "ok"), ("good.zip", breaks, 4, "last\r", "ok"),
        ("good.zip", large, 199_999, text.splitlines()[-2], "ok"), ("good.zip", large, 200_000, text.splitlines()[-1], "ok"),
        ("damaged.zip", None, None, None, "failed"), ("empty.zip", None, None, None, "failed"),
    ], key=str)
