"""Column expressions for cleaning identifiers, numbers, dates and symbols.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space trimmed from text edges: ASCII white space (tab, line feed, vertical tab,
# form feed, carriage return, space), next line, and the Unicode space, line and paragraph separators.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r "
    "\u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A Brazilian-formatted amount: optional minus, digits or dot-grouped thousands,
# optional decimal comma with up to ten decimals.
BR_AMOUNT_PATTERN = r"^-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,10})?$"

# A company tax id in its punctuated form NN.NNN.NNN/NNNN-NN.
TAX_ID_PATTERN = r"^\d{2}\.\d{3}\.\d{3}/\d{4}-\d{2}$"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim leading and trailing Unicode white space (plain ``trim`` only removes spaces).

    ``trim`` with an explicit character set runs in one pass over each edge.
    """
    return F.trim(col_(c), F.lit(WHITE_SPACE))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty or only Unicode white space.

    An anchored match stops at the first visible character, so long texts are
    not scanned to the end.
    """
    return col_(c).rlike(r"^[\t-\r\x{85}\p{Z}]*\z")


def usable(c: str | Column) -> Column:
    """A double that is neither null nor NaN."""
    x = col_(c)
    return x.isNotNull() & ~F.isnan(x)


def nan_to_null(c: str | Column) -> Column:
    """NaN and infinities become NULL; other values pass through."""
    x = col_(c)
    return F.when(F.isnan(x) | (F.abs(x) == F.lit(float("inf"))), F.lit(None)).otherwise(x)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double, NULL when ``den`` is 0 or either side is NULL."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def digits_to_long(c: str | Column) -> Column:
    """Integer of trimmed text when it is all ASCII digits, else NULL."""
    t = utrim(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("bigint"))


def iso_date(c: str | Column) -> Column:
    """Date from ``yyyy-MM-dd`` text; NULL when the text is not a valid date."""
    t = utrim(c)
    return F.when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def parse_br_amount(c: str | Column, scale: str = "decimal(28,10)") -> Column:
    """Decimal-comma text (``-1.234,50``) to a decimal; NULL unless the whole text matches."""
    t = utrim(c)
    normal = F.regexp_replace(F.regexp_replace(t, r"\.", ""), ",", ".")
    return F.when(t.rlike(BR_AMOUNT_PATTERN), normal.try_cast(scale))


def exchange_code(c: str | Column) -> Column:
    """Ticker without a trailing ``.SA``."""
    return F.regexp_replace(col_(c), r"\.SA$", "")


def vendor_symbol(c: str | Column) -> Column:
    """Index symbols (``^``) unchanged; others as ``CODE.SA``."""
    x = col_(c)
    return F.when(x.startswith("^"), x).otherwise(F.concat(exchange_code(x), F.lit(".SA")))


def safe_name(c: str | Column) -> Column:
    """Upper-cased ticker with ``.`` replaced by ``_``, usable as a file name."""
    return F.upper(F.replace(col_(c), F.lit("."), F.lit("_")))


def file_name(path: str | Column) -> Column:
    """Text after the last ``/`` of a path."""
    return F.regexp_extract(col_(path), r"([^/]*)$", 1)


def round_half_away(c: str | Column, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal form, back to double."""
    x = col_(c)
    return F.round(x.try_cast("decimal(38,12)"), digits).cast("double")


def percent_text(c: str | Column, digits: int = 2) -> Column:
    """``-10.00%`` style text; NULL stays NULL."""
    x = round_half_away(c, digits)
    return F.when(x.isNotNull(), F.concat(F.format_string(f"%.{digits}f", x), F.lit("%")))


def fixed_text(c: str | Column, digits: int = 2) -> Column:
    x = round_half_away(c, digits)
    return F.when(x.isNotNull(), F.format_string(f"%.{digits}f", x))


def money_text(c: str | Column, prefix: str = "R$ ", digits: int = 2) -> Column:
    """``R$ 1,234.50`` style text with thousands separators."""
    x = round_half_away(c, digits)
    return F.when(x.isNotNull(), F.concat(F.lit(prefix), F.format_string(f"%,.{digits}f", x)))


def date_text(c: str | Column, pattern: str = "dd/MM/yyyy") -> Column:
    """Date as display text, ``dd/MM/yyyy`` by default."""
    return F.date_format(col_(c), pattern)
