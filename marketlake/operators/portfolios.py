"""Index portfolio files: tagging, validation, parsing into constituents, rejects and coverage.

Landed files arrive as rows of a binary file listing (path, modification_time,
length, content).  Tagging matches catalog codes inside file names with an
equi-join: every substring of a name with a catalog code's length is a
candidate key, so no file is compared with every code.  Parsing decodes the
bytes, splits them into numbered lines and fields with built-in expressions and
never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.columns import file_name, utrim

PORTFOLIO_PREFIX = "landing/b3/"
#: Characters of a file's text that are searched for codes at a time.
STRETCH = 2048
PROCESSED_PREFIX = "processed/b3/transform_1/"


def portfolio_files(landed: DataFrame, prefix: str = PORTFOLIO_PREFIX) -> DataFrame:
    """Landed files under the portfolio prefix, with their file name."""
    return landed.filter(F.col("path").startswith(prefix)).withColumn("name", file_name("path"))


def tag_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each file whose name contains catalog codes (case-sensitive): the code with the smallest
    ``list_position`` and the number of distinct codes found.  Files without a code are absent."""
    codes = catalog.select("index_code", "list_position")
    lo = codes.select(F.min(F.length("index_code"))).scalar()
    hi = codes.select(F.max(F.length("index_code"))).scalar()
    name_len = F.length("name")
    with_len = files.select("path", "name", F.explode(F.sequence(lo, hi)).alias("_len"))
    starts = with_len.filter(name_len >= F.col("_len")).select(
        "path", "name", "_len", F.explode(F.sequence(F.lit(1), name_len - F.col("_len") + 1)).alias("_pos")
    )
    pieces = starts.select("path", F.substring(F.col("name"), F.col("_pos"), F.col("_len")).alias("index_code"))
    hits = pieces.join(codes, "index_code").distinct()
    return hits.groupBy("path").agg(
        F.min_by("index_code", "list_position").alias("index_code"),
        F.count_distinct("index_code").alias("matched_codes"),
    )


def validate_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each file: ``failed``/``empty`` when zero-length, ``valid``/``name`` when its name
    carries a code, ``valid``/``content`` when the decoded text contains a code ignoring case,
    else ``unverified``/``no_code``."""
    by_name = tag_files(files, catalog).select("path", F.col("index_code").alias("_name_code"))
    tagged = files.join(by_name, "path", "left")
    need_content = tagged.filter((F.col("length") > 0) & F.col("_name_code").isNull())
    text = need_content.select("path", F.lower(F.decode("content", "ISO-8859-1")).alias("_text"))
    codes = catalog.select(F.col("index_code").alias("_code"), F.lower("index_code").alias("_part"), "list_position")
    # Every part of the text as long as some code meets the codes by equality; a text is taken a stretch at a time.
    lengths = codes.select(F.sort_array(F.collect_set(F.length("_part")))).scalar()
    sized = text.select("path", "_text", F.explode(lengths).alias("_len")).where(F.length("_text") >= F.col("_len"))
    begins = F.explode(F.sequence(F.lit(1), F.length("_text"), F.lit(STRETCH))).alias("_at")
    stretches = sized.select("path", "_len", begins, "_text").select("path", "_len", F.substring("_text", F.col("_at"), F.col("_len") + (STRETCH - 1)).alias("_text"))
    starts = F.sequence(F.lit(1), F.length("_text") - F.col("_len") + 1)
    parts = F.transform(starts, lambda at: F.substring(F.col("_text"), at, F.col("_len")))
    whole = stretches.where(F.length("_text") >= F.col("_len"))
    found = whole.select("path", F.explode(F.array_distinct(parts)).alias("_part")).join(codes, "_part").groupBy("path").agg(
        F.min_by("_code", "list_position").alias("_content_code")
    )
    out = tagged.join(found, "path", "left")
    empty = F.col("length") == 0
    return out.select(
        "path",
        F.when(empty, F.lit(None).cast("string"))
        .when(F.col("_name_code").isNotNull(), F.col("_name_code"))
        .otherwise(F.col("_content_code"))
        .alias("index_code"),
        F.when(empty, F.lit("failed"))
        .when(F.col("_name_code").isNotNull() | F.col("_content_code").isNotNull(), F.lit("valid"))
        .otherwise(F.lit("unverified"))
        .alias("status"),
        F.when(empty, F.lit("empty"))
        .when(F.col("_name_code").isNotNull(), F.lit("name"))
        .when(F.col("_content_code").isNotNull(), F.lit("content"))
        .otherwise(F.lit("no_code"))
        .alias("reason"),
    )


def latest_file(tagged_files: DataFrame) -> DataFrame:
    """Per index code, the file with the greatest modification time (ties: greatest path) and its extension."""
    g = tagged_files.groupBy("index_code").agg(
        F.max_by(
            F.struct("path", "modification_time", "length", "name"), F.struct("modification_time", "path")
        ).alias("_f")
    )
    name = F.col("_f.name")
    ext = F.when(name.contains("."), F.lower(F.regexp_extract(name, r"\.([^.]*)$", 1))).otherwise(F.lit(""))
    return g.select("index_code", "_f.path", "_f.modification_time", "_f.length", ext.alias("extension"))


def file_lines(files: DataFrame, charset: str = "ISO-8859-1") -> DataFrame:
    """One row per line: path, 1-based line_no, the line without its LF/CRLF, and the file's line count.

    A final line break does not start another line.
    """
    text = F.decode("content", charset)
    body = F.regexp_replace(text, r"\r?\n\z", "")
    arr = F.when(F.length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(body, r"\r?\n", -1))
    with_arr = files.select("path", arr.alias("_lines"))
    return with_arr.select(
        "path",
        F.size("_lines").alias("n_lines"),
        F.posexplode("_lines").alias("_i", "line"),
    ).select("path", (F.col("_i") + 1).cast("bigint").alias("line_no"), "line", "n_lines")


def body_lines(lines: DataFrame, header_lines: int = 2, footer_lines: int = 2) -> DataFrame:
    """Lines between the title/header lines and the footer lines."""
    return lines.filter(
        (F.col("line_no") > header_lines) & (F.col("line_no") <= F.col("n_lines") - footer_lines)
    )


def _fields(line):
    return F.split(line, ";", -1)


def is_accepted(line) -> "F.Column":
    """5 fields, or 6 with an empty sixth."""
    f = _fields(line)
    return (F.size(f) == 5) | ((F.size(f) == 6) & (F.get(f, 5) == ""))


def _qty(f):
    return F.regexp_replace(F.get(f, 3), r"\.", "").try_cast("bigint")


def _weight(f, to: str = "decimal(9,3)"):
    return F.replace(F.get(f, 4), F.lit(","), F.lit(".")).try_cast(to)


def constituents(lines: DataFrame) -> DataFrame:
    """Typed constituent rows from accepted body lines; a code repeated in a file keeps its first line."""
    acc = body_lines(lines).filter(is_accepted(F.col("line")))
    f = _fields(F.col("line"))
    typed = acc.select(
        "path",
        "line_no",
        utrim(F.get(f, 0)).alias("code"),
        utrim(F.get(f, 1)).alias("name"),
        utrim(F.get(f, 2)).alias("share_type"),
        _qty(f).alias("theoretical_qty"),
        _weight(f).alias("weight_pct"),
    )
    first = Window.partitionBy("path", "code").orderBy("line_no")
    return typed.withColumn("_k", F.row_number().over(first)).filter(F.col("_k") == 1).drop("_k")


def rejects(lines: DataFrame) -> DataFrame:
    """Body lines that are not constituent rows, with the reason: ``fields`` or ``number``."""
    body = body_lines(lines)
    f = _fields(F.col("line"))
    # NaN and infinite weights are no numbers either: neither lies below infinity.
    bad_number = _qty(f).isNull() | ~F.coalesce(F.abs(_weight(f, "double")) < float("inf"), F.lit(False))
    reason = F.when(~is_accepted(F.col("line")), F.lit("fields")).when(bad_number, F.lit("number"))
    return body.select("path", "line_no", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def portfolio_changes(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Constituents that entered, left or changed between each file of an index and the one before it.

    ``files`` has ``path``, ``index_code`` and ``modification_time``; ``rows`` are their :func:`constituents`.  Each
    constituent is listed once for its own file and once for the next, where both sides meet; files without
    constituents are passed over.
    """
    held = rows.select("path").distinct().join(files, "path")
    by_time = Window.partitionBy("index_code").orderBy("modification_time", "path")
    following = F.lead(F.struct("path", "modification_time")).over(by_time)
    placed = held.select("index_code", "path", "modification_time", F.lag("path").over(by_time).alias("_before"), following.alias("_after"))
    values = F.struct("theoretical_qty", "weight_pct")
    nothing = F.lit(None).cast("struct<theoretical_qty: bigint, weight_pct: decimal(9,3)>")

    def side(path: Column, at: Column, previous: Column, old: Column, new: Column) -> Column:
        return F.struct(path.alias("path"), at.alias("changed_at"), previous.alias("previous_path"), old.alias("old"), new.alias("new"))

    as_new = side(F.col("path"), F.col("modification_time"), F.col("_before"), nothing, values)
    as_old = side(F.col("_after.path"), F.col("_after.modification_time"), F.col("path"), values, nothing)
    both = rows.join(placed, "path").select("index_code", "code", F.explode(F.array(as_new, as_old)).alias("_s")).select("index_code", "code", "_s.*")
    met = (
        both.where(F.col("path").isNotNull() & F.col("previous_path").isNotNull())
        .groupBy("index_code", "path", "changed_at", "previous_path", "code")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .where(~F.col("old").eqNullSafe(F.col("new")))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return met.select(
        "index_code", "path", "changed_at", "previous_path", "code", change.alias("change"),
        F.col("old.theoretical_qty").alias("old_qty"), F.col("new.theoretical_qty").alias("new_qty"),
        F.col("old.weight_pct").alias("old_weight_pct"), F.col("new.weight_pct").alias("new_weight_pct"),
    )


def coverage(catalog: DataFrame, tagged_files: DataFrame, processed: DataFrame) -> DataFrame:
    """Per catalog code: a usable raw file exists, a processed output exists; found, total and missing repeat."""
    raw = tagged_files.filter(F.col("length") > 0).select("index_code").distinct().withColumn("has_raw", F.lit(True))
    outputs = processed.select(F.col("path").alias("_out_path")).withColumn("has_output", F.lit(True))
    expected = catalog.select("index_code", F.concat(F.lit(PROCESSED_PREFIX), "index_code", F.lit(".csv")).alias("_out_path"))
    rows = (
        expected.join(raw, "index_code", "left")
        .join(outputs, "_out_path", "left")
        .select(
            "index_code",
            F.coalesce("has_raw", F.lit(False)).alias("has_raw"),
            F.coalesce("has_output", F.lit(False)).alias("has_output"),
        )
    )
    found = rows.select(F.count_if("has_raw")).scalar()
    total = rows.select(F.count(F.lit(1))).scalar()
    missing = rows.select(F.sort_array(F.collect_list(F.when(~F.col("has_raw"), F.col("index_code"))))).scalar()
    return rows.select("index_code", "has_raw", "has_output", found.alias("found"), total.alias("total"), missing.alias("missing"))
