"""Statement archives: expand landed ZIP files into member lines, then bind columns by header name.

An archive is only cut into its members where it is read; their compressed bytes are dealt over the tasks,
which unpack them piece by piece, so neither an archive nor a member is ever held unpacked.  Binding columns
by header name happens afterwards in Spark, by a join of each member's lines with its header.
"""

from __future__ import annotations

import io
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

UNPACKED_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("member", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("status", StringType()),
    ]
)

# Statement member files: itr_cia_aberta_<statement>_<year>.csv
MEMBER_PATTERN = r"^itr_cia_aberta_(.+)_(\d{4})\.csv$"

# Columns taken from statement members, bound by header name.
STATEMENT_FIELDS = (
    "cnpj_cia", "dt_refer", "versao", "denom_cia", "cd_cvm", "dt_ini_exerc", "dt_fim_exerc",
    "cd_conta", "ds_conta", "vl_conta", "st_conta_fixa",
)

_BATCH_LINES = 50_000
_PIECE_BYTES = 1 << 20
#: What ``zipfile`` and ``zlib`` raise for archives they cannot read.
_UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, zlib.error, struct.error, OSError, EOFError, ValueError, KeyError, RuntimeError)


def _members(content: bytes) -> Iterator[tuple[str, int, int, bytes]]:
    """Name, compression method, checksum and compressed bytes of each ``.csv`` member."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            if info.filename.endswith(".csv"):
                archive.open(info).close()  # compares the member's own header with the directory
                name_size, extra_size = struct.unpack_from("<HH", content, info.header_offset + 26)
                begin = info.header_offset + 30 + name_size + extra_size
                yield info.filename, info.compress_type, info.CRC, content[begin : begin + info.compress_size]


def _pieces(method: int, data: bytes) -> Iterator[bytes]:
    """The unpacked bytes of a member, a piece at a time."""
    if method == zipfile.ZIP_STORED:
        yield data
    elif method == zipfile.ZIP_DEFLATED:
        unpack = zlib.decompressobj(-zlib.MAX_WBITS)
        while data:
            yield unpack.decompress(data, _PIECE_BYTES)
            data = unpack.unconsumed_tail
        yield unpack.flush()
        if not unpack.eof:
            raise EOFError("the member ends early")
    else:
        raise NotImplementedError(f"compression method {method}")


def _is_intact(method: int, checksum: int, data: bytes) -> bool:
    found = 0
    try:
        for piece in _pieces(method, data):
            found = zlib.crc32(piece, found)
    except _UNREADABLE:
        return False
    return found == checksum


def _lines(method: int, data: bytes) -> Iterator[list[str]]:
    """Lines of a member without their LF or CRLF, in batches; a final line break adds none."""
    batch, rest = [], ""
    for piece in _pieces(method, data):
        *lines, rest = (rest + piece.decode("iso-8859-1")).split("\n")
        batch += [line[:-1] if line.endswith("\r") else line for line in lines]
        if len(batch) >= _BATCH_LINES:
            yield batch
            batch = []
    yield [*batch, rest] if rest else batch


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"path": pa.string(), "member": pa.string(), "method": pa.int32(), "checksum": pa.int64(), "data": pa.binary()})
    for batch in batches:
        for path, content in zip(*(column.to_pylist() for column in batch.columns)):
            try:
                found = [(path, *member) for member in _members(content)]
            except _UNREADABLE:
                found = [(path, None, None, None, None)]
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)


def _check_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bad = [r["path"] for r in batch.to_pylist() if r["member"] is None or not _is_intact(r["method"], r["checksum"], r["data"])]
        yield pa.RecordBatch.from_pydict({"path": pa.array(bad, pa.string())})


def _unpack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for r in batch.to_pylist():
            number = 1
            for lines in _lines(r["method"], r["data"]):
                same = [pa.array([r[name]] * len(lines), pa.string()) for name in ("path", "member")]
                numbers = pa.array(range(number, number + len(lines)), pa.int64())
                columns = [*same, numbers, pa.array(lines, pa.string()), pa.array(["ok"] * len(lines), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=UNPACKED_SCHEMA.names)
                number += len(lines)


def unpack_archives(landed: DataFrame) -> DataFrame:
    """One row per line of each ``.csv`` member of each ``.zip`` landed file; an archive that cannot be read
    in full yields a single ``failed`` row with no member."""
    archives = landed.filter(F.col("path").endswith(".zip")).select("path", "content")
    members = archives.mapInArrow(_list_members, "path string, member string, method int, checksum long, data binary").repartition("path", "member")
    failed = members.mapInArrow(_check_members, "path string").distinct()
    lines = members.join(failed, "path", "left_anti").mapInArrow(_unpack_members, UNPACKED_SCHEMA)
    nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in UNPACKED_SCHEMA.fields[1:4]]
    return lines.unionByName(failed.select("path", *nothing, F.lit("failed").alias("status")))


def bind_statement_members(unpacked: DataFrame, fields=STATEMENT_FIELDS) -> tuple[DataFrame, DataFrame]:
    """(rows, rejects) of statement members: rows bind fields by header name, case-insensitive.

    A line with exactly as many fields as its header gives a row; other lines are
    rejects.  Statement and year come from the member name.
    """
    ok = unpacked.filter((F.col("status") == "ok") & F.col("member").rlike(MEMBER_PATTERN))
    headers = ok.filter(F.col("line_no") == 1).select(
        "path", "member", F.transform(F.split("line", ";", -1), lambda h: F.lower(F.trim(h))).alias("_header")
    )
    body = ok.filter(F.col("line_no") > 1).join(headers, ["path", "member"])
    body = body.withColumn("_f", F.split("line", ";", -1))
    fits = F.size("_f") == F.size("_header")
    rows = body.filter(fits)
    cols = []
    for name in fields:
        idx = F.array_position(F.col("_header"), name)
        cols.append(F.when(idx > 0, F.element_at(F.col("_f"), idx.cast("int"))).alias(name))
    rows = rows.select(
        "path",
        F.regexp_extract("member", MEMBER_PATTERN, 1).alias("statement"),
        F.regexp_extract("member", MEMBER_PATTERN, 2).cast("int").alias("year"),
        "line_no",
        *cols,
    )
    rejects = body.filter(~fits).select(
        "path", "member", "line_no", "line", F.size("_f").cast("bigint").alias("fields"), F.size("_header").cast("bigint").alias("header_fields")
    )
    return rows, rejects
