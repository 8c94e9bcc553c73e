"""Loose CSV files: statement files with differing layouts, wide price exports, and CSV output.

Landed files arrive as rows with their whole ``content``.  They are split into lines and fields by built-in
expressions, and a file's header travels with its lines, so nothing is shuffled to bind columns to names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.columns import file_name, utrim
from marketlake.operators.statements import consolidate

STATEMENT_NAME = r"^itr_cia_aberta_(.+)_([0-9]{4})\.csv$"
#: Columns of a statement file as the consolidated table names them, besides those from the file itself.
STATEMENT_TEXTS = ("cnpj_cia", "denom_cia", "cd_cvm", "dt_refer", "versao", "ordem_exerc", "dt_ini_exerc", "dt_fim_exerc", "cd_conta", "ds_conta", "escala_moeda", "vl_conta", "st_conta_fixa")

PRICE_FIELDS = {"Open": "open", "High": "high", "Low": "low", "Close": "close", "Adj Close": "adj_close", "Volume": "volume"}
EXPORT_PREFIX = "exports/prices/"


def file_text_lines(content: Column, charset: str) -> Column:
    """The lines of a file without their LF or CRLF; a final line break adds none, and an empty file has none."""
    text = content.cast("string") if charset == "UTF-8" else F.decode(content, charset)  # a cast takes broken UTF-8 too
    return F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(F.regexp_replace(text, r"\r?\n\z", ""), r"\r?\n", -1))


# ---------------------------------------------------------------------------
# Statement files.

# A field is quoted (and may then hold separators and doubled quotes) or runs up to the next separator.
_FIELD = r'(?:"(?:[^"]++|"")*+"[^;]*+|[^";][^;]*+|)'


def quoted_fields(line: Column) -> Column:
    """Fields of a ``;``-separated line, outer quotes dropped and doubled ones halved; null if a quote is left open."""
    found = F.regexp_extract_all(F.concat(line, F.lit(";")), F.lit(f"({_FIELD});"), F.lit(1))
    inner = F.transform(found, lambda f: F.when(f.startswith('"'), F.replace(F.regexp_replace(f, r'^"((?:[^"]++|"")*+)"', "$1"), F.lit('""'), F.lit('"'))).otherwise(f))
    whole = F.concat(line, F.lit(";")).rlike(f"^(?:{_FIELD};)++$")
    return F.when(~F.contains(line, F.lit('"')), F.split(line, ";", -1)).when(whole, inner)


def statement_files(files: DataFrame) -> DataFrame:
    """The statement files among ``files`` with their ``_lines``, each as an array of fields, and ``skipped``, the reason not to load a file.

    Reasons are ``empty``, ``open_quote`` and ``too_many_fields``; null for good files.
    """
    name = file_name("path")
    found = files.where(name.rlike(STATEMENT_NAME)).select(
        "path",
        "modification_time",
        F.regexp_extract(name, STATEMENT_NAME, 1).alias("statement"),
        F.regexp_extract(name, STATEMENT_NAME, 2).cast("int").alias("year"),
        F.transform(file_text_lines(F.col("content"), "ISO-8859-1"), quoted_fields).alias("_lines"),
    )
    width = F.size(F.get("_lines", 0))
    reason = (
        F.when(F.size("_lines") == 0, "empty")
        .when(F.exists("_lines", lambda fields: fields.isNull()), "open_quote")
        .when(F.exists("_lines", lambda fields: F.size(fields) > width), "too_many_fields")
    )
    return found.withColumn("skipped", reason)


def skipped_files(files: DataFrame) -> DataFrame:
    """``path`` and ``reason`` of each statement file that cannot be loaded."""
    return statement_files(files).where(F.col("skipped").isNotNull()).select("path", F.col("skipped").alias("reason"))


def statement_rows(files: DataFrame) -> DataFrame:
    """Typed lines of all good statement files, whatever columns each has and in whatever order."""
    lines = statement_files(files).where(F.col("skipped").isNull()).select(
        "path", "modification_time", "statement", "year", F.get("_lines", 0).alias("_header"), F.posexplode("_lines").alias("_at", "_fields")
    )

    def field(name: str) -> Column:
        at = F.array_position("_header", name.upper())
        value = F.when(at > 0, F.get("_fields", (at - 1).cast("int")))
        return F.when(utrim(value) != "", value).alias(name)

    filled = (F.col("_at") > 0) & (F.col("_fields") != F.array(F.lit("")))
    named = lines.where(filled).select(
        "statement",
        "year",
        F.col("path").alias("source_file"),
        (F.col("_at") + 1).cast("long").alias("line_no"),
        F.col("modification_time").alias("delivered_at"),
        *[field(name) for name in STATEMENT_TEXTS],
    )
    fixed = utrim("st_conta_fixa").alias("st_conta_fixa")
    return consolidate(named, fixed).withColumnRenamed("source_file", "path").select(
        "path", "line_no", "statement", "year", "cnpj_cia", "denom_cia", "cd_cvm", "dt_refer", "versao", "ordem_exerc",
        "dt_ini_exerc", "dt_fim_exerc", "cd_conta", "ds_conta", "escala_moeda", "amount", "st_conta_fixa",
    )


# ---------------------------------------------------------------------------
# Wide price exports.


def wide_export_bars(files: DataFrame) -> DataFrame:
    """Bars from wide price exports, one column per field and ticker; the latest export with a bar gives all of it.

    Within an export the first of repeated columns and dates counts.  Cells are reduced to one row per export,
    ticker and date before they are shuffled.
    """
    lines = files.where(F.col("path").startswith(EXPORT_PREFIX)).select(
        "path", "modification_time", F.transform(file_text_lines(F.col("content"), "UTF-8"), lambda line: F.split(line, ",", -1)).alias("_lines")
    )
    dated = lines.select(
        "path", "modification_time", F.get("_lines", 0).alias("_names"), F.get("_lines", 1).alias("_tickers"), F.posexplode("_lines").alias("_line", "_cells")
    ).where((F.col("_line") > 2) & F.get("_cells", 0).rlike(r"^\d{4}-\d{2}-\d{2}$"))
    cells = dated.select(
        "path",
        "modification_time",
        F.try_to_date(F.get("_cells", 0), "yyyy-MM-dd").alias("trade_date"),
        "_line",
        F.posexplode(F.arrays_zip(F.col("_names").alias("name"), F.col("_tickers").alias("ticker"), F.col("_cells").alias("cell"))).alias("_column", "_c"),
    ).where((F.col("_column") > 0) & F.col("trade_date").isNotNull() & F.col("_c.name").isin(*PRICE_FIELDS) & (F.col("_c.ticker") != ""))
    number = F.when(F.col("_c.cell").rlike(r"^-?\d+(\.\d+)?$"), F.col("_c.cell").try_cast("double"))
    count = F.when(F.col("_c.cell").rlike(r"^-?\d+(\.0)?$"), F.regexp_replace("_c.cell", r"\.0$", "").try_cast("long"))
    order = F.col("_line").cast("long") * F.lit(1 << 31) + F.col("_column")

    def first(name: str, column: str) -> Column:
        return F.min_by(count if column == "volume" else number, F.when(F.col("_c.name") == name, order)).alias(column)

    columns = list(PRICE_FIELDS.values())
    bars = cells.groupBy(F.col("_c.ticker").alias("ticker"), "trade_date", "modification_time", "path").agg(*[first(n, c) for n, c in PRICE_FIELDS.items()])
    latest = F.max_by(F.struct(*columns, "path"), F.struct("modification_time", "path")).alias("_bar")
    return bars.where(F.coalesce(*columns).isNotNull()).groupBy("ticker", "trade_date").agg(latest).select("ticker", "trade_date", "_bar.*")


def plain_number(value: Column) -> Column:
    """A double as plain decimal text that reads back equal, for sizes from 1e-5 to 1e15."""
    text = value.cast("string")
    exact = F.regexp_replace(text.try_cast("decimal(38,22)").cast("string"), r"\.?0+$", "")
    return F.when(text.contains("E"), exact).otherwise(text)


def to_wide_exports(bars: DataFrame, lots: int = 1) -> DataFrame:
    """``bars`` as wide exports, the inverse of :func:`wide_export_bars`: ``path`` and ``content`` of one file per year and lot.

    Tickers are dealt into ``lots`` by hash; choose so many that a year of one fits a file comfortably.
    """
    texts = [F.coalesce(F.col(c).cast("string") if c == "volume" else plain_number(F.col(c)), F.lit("")) for c in PRICE_FIELDS.values()]
    lot = bars.select(F.year("trade_date").alias("year"), F.pmod(F.xxhash64("ticker"), F.lit(lots)).alias("lot"), "trade_date", "ticker", F.array(*texts).alias("texts"))
    tickers = lot.groupBy("year", "lot").agg(F.sort_array(F.collect_set("ticker")).alias("tickers"))
    days = lot.groupBy("year", "lot", "trade_date").agg(F.map_from_entries(F.collect_list(F.struct("ticker", "texts"))).alias("by_ticker"))
    blank = F.array(*[F.lit("")] * len(PRICE_FIELDS))
    cells = F.flatten(F.transform("tickers", lambda t: F.coalesce(F.try_element_at("by_ticker", t), blank)))
    line = F.concat_ws(",", F.date_format("trade_date", "yyyy-MM-dd"), cells)
    names = F.flatten(F.transform("tickers", lambda t: F.array(*map(F.lit, PRICE_FIELDS))))
    owners = F.flatten(F.transform("tickers", lambda t: F.array_repeat(t, len(PRICE_FIELDS))))
    heads = F.array(F.concat_ws(",", F.lit("Price"), names), F.concat_ws(",", F.lit("Ticker"), owners), F.concat(F.lit("Date"), F.repeat(F.lit(","), F.size(names))))
    files = days.join(tickers, ["year", "lot"]).groupBy("year", "lot", "tickers").agg(F.sort_array(F.collect_list(line)).alias("lines"))
    text = F.concat(F.array_join(F.concat(heads, F.col("lines")), "\n"), F.lit("\n"))
    return files.select(F.format_string(f"{EXPORT_PREFIX}%d_%02d.csv", "year", F.col("lot") + 1).alias("path"), F.encode(text, "UTF-8").alias("content"))


# ---------------------------------------------------------------------------
# CSV output.

_CSV = {"header": True, "encoding": "UTF-8", "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": '""'}


def write_csv(rows: DataFrame, folder: str, by: list[str]) -> None:
    """Write ``rows`` to the new ``folder``: one UTF-8 CSV file with a header for each value of the columns ``by``.

    A file is written by one task, which streams its rows.
    """
    rows.repartition(*by).write.options(**_CSV).partitionBy(*by).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType, by: list[str]) -> DataFrame:
    """The rows that :func:`write_csv` wrote to ``folder`` by the columns ``by``, in the columns and types of ``schema``."""
    inside = [f for f in schema.fields if f.name not in by]
    whole = StructType([*inside, *[schema[name] for name in by]])
    return spark.read.options(**_CSV).schema(whole).csv(folder).select(*schema.names)
