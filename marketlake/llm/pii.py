"""Personal data: anchors found by one automaton, expanded and checked by small parsers.

An Aho-Corasick automaton runs over each text once and stops at what personal data cannot do without:
at-signs, digits, URL schemes and words that announce an identifier.  From there a local parser finds
where the e-mail address, number or account begins and ends, and checks it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Kinds in the order in which spans are listed; the last two come from schemes and cues.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "account")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMERIC = re.compile(r"[0-9 ().+-]*")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[^\s/?#\"'<>]+")
#: Words before an account number or key, and how its value is told from ordinary words after them.
CUES = ("iban", "ssn", "passport", "account", "acct", "api_key", "apikey", "secret", "token", "password", "passwd")
VALUE = re.compile(r"""(?:[ _-]?(?:no|nr|number|id|key)\b\.?)?[ \t]*[:=#]?[ \t]*["']?([A-Za-z0-9](?:[ -]?[A-Za-z0-9]){5,63})""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16}(?![A-Za-z0-9])")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in "0123456789":
        found.add_word(digit, ("digit", 1))
    for cue in CUES:
        for form in (cue, cue.capitalize(), cue.upper()):
            found.add_word(form, ("cue", len(form)))
    found.add_word("@", ("at", 1))
    found.add_word("://", ("scheme", 3))
    found.add_word("AKIA", ("key", 4))
    found.make_automaton()
    return found


def _numbers(text: str, begin: int, end: int) -> Iterator[tuple[str, int, int]]:
    """Addresses, cards and phone numbers in a stretch of digits and the characters that may join them."""
    for chain in DOTTED.finditer(text, begin, end):
        parts, at = chain[0].split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            size = len(".".join(parts[k : k + 4]))
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[k : k + 4]):
                yield "ip", at, at + size
            at += size + 1
    for card in CARD.finditer(text, begin, end):
        digits = card[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            yield "card", card.start(), card.end()
    for phone in PHONE.finditer(text, begin, end):
        if 8 <= sum(map(str.isdigit, phone[0])) <= 15:
            yield "phone", phone.start(), phone.end()


def _account(text: str, at: int) -> tuple[int, int] | None:
    """The value that a cue ending at ``at`` announces: one with four digits or more, whole words only."""
    found = VALUE.match(text, at)
    if not found:
        return None
    begin, end = found.span(1)
    last = 0
    for word in re.finditer(r"[A-Za-z0-9]+", text[begin:end]):
        if not any(map(str.isdigit, word[0])):
            break
        last = word.end()
    return (begin, begin + last) if sum(map(str.isdigit, text[begin : begin + last])) >= 4 else None


def personal_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each find, by kind and then start."""
    spans: list[tuple[str, int, int]] = []
    email_end = numeric_end = 0
    for last, (anchor, size) in anchors.iter(text or ""):
        if anchor == "digit":
            if last >= numeric_end:
                numeric_end = NUMERIC.match(text, last).end()
                spans.extend(_numbers(text, last - (last > 0 and text[last - 1] == "+"), numeric_end))
        elif anchor == "at":
            begin = last
            while begin > email_end and text[begin - 1] in LOCAL:
                begin -= 1
            domain = DOMAIN.match(text, last + 1) if begin < last else None
            if domain:
                email_end = domain.end()
                spans.append(("email", begin, email_end))
        elif anchor == "scheme":
            if login := USER_INFO.match(text, last + 1):
                spans.append(("login", *login.span()))
        elif anchor == "key":
            if key := ACCESS_KEY.match(text, last + 1 - size):
                spans.append(("account", *key.span()))
        elif value := _account(text, last + 1):
            spans.append(("account", *value))
    return sorted(set(spans), key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def masked(text: str | None, spans: list[tuple[str, int, int]]) -> str | None:
    """The text with every span replaced by its kind; of overlapping spans the first names the whole."""
    pieces, done = [], 0
    for kind, begin, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if begin >= done:
            pieces += [text[done:begin], f"<{kind}>"]
        done = max(done, end)
    return "".join([*pieces, text[done:]]) if spans else text


def find_personal_data(text: Column) -> Column:
    """Spans of personal data in each text, as an array of structs ``kind``, ``start``, ``end``; empty for null."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        anchors = _anchors()
        for texts in batches:
            rows = [[dict(zip(("kind", "start", "end"), s)) for s in personal_spans(t.as_py(), anchors)] for t in texts]
            yield pa.array(rows, kind)

    return arrow_udf(found, "array<struct<kind: string, start: int, end: int>>")(text)


def mask_personal_data(text: Column) -> Column:
    """Each text with personal data replaced by its kind, such as ``<email>``; null stays null."""

    def hidden(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        anchors = _anchors()
        for texts in batches:
            yield pa.array([masked(t, personal_spans(t, anchors)) for t in texts.to_pylist()], pa.string())

    return arrow_udf(hidden, "string")(text)


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """What personal data each document holds and where."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", find_personal_data(F.col("text")).alias("spans"))
    return docs.select(
        "doc_id",
        *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(listed(of(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
