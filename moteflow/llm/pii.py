"""Find personal data in whole texts.

Regular expressions propose spans, validators confirm them (number ranges,
the Luhn sum of cards, the mod-97 sum of bank accounts), and words just before
a span raise or lower its score.  Confirmed e-mail addresses, network
addresses, cards and phone numbers are always reported; account and identity
numbers only from a score of 0.6.

Every pattern runs in time proportional to the text, whatever it holds.
"""

from __future__ import annotations

import re
import string
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moteflow.llm.batches import add_from_text, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn")
LEAST_SCORE = 0.6
# Code points before a span in which context words count.
CONTEXT_CHARS = 48

_LOCAL = string.ascii_letters + string.digits + "._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Starts only at the first digit of a number.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"[A-Z]{2}(?<![A-Za-z0-9][A-Z]{2})[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"[0-9]{3}(?<![0-9-][0-9]{3})-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words that make a kind more likely, or less, when they come just before a span.
_SUPPORT = {
    "email": re.compile(r"(?i)mail|contact|write to"),
    "ip": re.compile(r"(?i)\bip\b|address|host|server|client"),
    "card": re.compile(r"(?i)card|visa|master|credit|payment"),
    "phone": re.compile(r"(?i)phone|call|tel|mobile|fax|contact"),
    "iban": re.compile(r"(?i)iban|account|bank|transfer"),
    "ssn": re.compile(r"(?i)ssn|social|security|tax|identity"),
}
_AGAINST = re.compile(r"(?i)version|isbn|order|invoice|part no|serial|example")
_SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.4}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an account number, without blanks, passes its mod-97 checksum."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    done = 0
    at = text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def _accounts(text: str):
    m = _IBAN.search(text)
    while m:
        # The account may be followed by other capitals: try the ends at its blanks, longest first.
        start, end = m.span()
        while end > start:
            account = text[start:end].replace(" ", "")
            if 15 <= len(account) <= 34 and mod97(account):
                yield start, end
                break
            end = text.rfind(" ", start, end)
        # What follows, or what a failed match covers, may hold the next account.
        m = _IBAN.search(text, max(end, start + 1))


def _proposed(text: str):
    if "@" in text:
        yield from (("email", *s) for s in _emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    yield from (("iban", *s) for s in _accounts(text))
    yield from (("ssn", *m.span()) for m in _SSN.finditer(text))


def find_spans(text: str) -> list[Span]:
    """Personal data in ``text``, by kind in the order of ``KINDS``, then by start (in code points)."""
    found = []
    for kind, start, end in _proposed(text):
        before = text[max(0, start - CONTEXT_CHARS):start]
        score = _SCORES[kind] + 0.3 * bool(_SUPPORT[kind].search(before)) - 0.2 * bool(_AGAINST.search(before))
        if kind in BASE_KINDS or score >= LEAST_SCORE:
            found.append(Span(kind, start, end, round(min(score, 1.0), 2)))
    return found


def with_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``pii``: the spans of personal data in each whole text.

    Null and empty texts have an empty list.  Repeated rows stay.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def convert(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([[s._asdict() for s in find_spans(t)] for t in texts.to_pylist()], pa.list_(span))]

    return add_from_text(docs, text, "pii array<struct<kind: string, start: bigint, end: bigint, score: double>>", convert)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, all spans, and a digest of the four base kinds."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("pii", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = with_personal_data(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return found.select(
        "doc_id", *map(count, BASE_KINDS),
        F.sha2(listed(F.filter("pii", lambda s: s["kind"].isin(*BASE_KINDS))), 256).alias("base_sha256"),
        listed(F.col("pii")).alias("spans"))
