"""Find personal data: patterns propose spans, checksums confirm, context adjusts.

A pattern only proposes.  Card numbers must pass Luhn, account numbers (IBAN)
mod-97, addresses and phone numbers their ranges.  Words close to a span then
raise its score.  Kinds whose shape alone says little, such as social security
numbers, count only with such a word beside them.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEARBY = 40  # characters on either side in which context words count
LEAST_SCORE = 0.5

#: Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Score of a confirmed span without context.
SCORES = {"email": 0.95, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
#: Words that speak for a kind.
CONTEXT = {
    "email": re.compile(r"(?i)mail|contact|kontakt|correo|courriel"),
    "ip": re.compile(r"(?i)\bip\b|address|host|server"),
    "card": re.compile(r"(?i)card|visa|credit|karte|carte|tarjeta"),
    "phone": re.compile(r"(?i)phone|\btel|call|mobile|fax"),
    "iban": re.compile(r"(?i)iban|account|konto|compte|cuenta"),
    "ssn": re.compile(r"(?i)\bssn\b|social security"),
}

LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits is tried from its first digit only: what fails there fails from every later one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
NOT_DIGIT = re.compile(r"[^0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


class Span(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Every second digit from the right is doubled; the sum of all digits is a multiple of ten."""
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(map(int, digits[::-2]))) % 10 == 0


def mod97(iban: str) -> bool:
    """The account number with its first four characters last, letters as 10 to 35, leaves 1."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str):
    """Leftmost addresses, found from each ``@`` so that long runs without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (done := domain.end())
        at = text.find("@", max(at + 1, done))


def _confirmed(text: str):
    """Kind, start and end of each proposed span that its validator accepts."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part := x.lstrip("0")) <= 3 and int(part or 0) <= 255 for x in m[0].split(".")):
            yield "ip", m.start(), m.end()
    for m in CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            yield "card", m.start(), m.end()
    for m in PHONE.finditer(text):
        if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", m.start(), m.end()
    for m in IBAN.finditer(text):
        if 15 <= len(number := m[0].replace(" ", "")) <= 34 and mod97(number):
            yield "iban", m.start(), m.end()
    for m in SSN.finditer(text):
        yield "ssn", m.start(), m.end()


def find_spans(text: str) -> list[Span]:
    """All personal data of a text, by start, then kind.

    Emails, addresses, cards and phone numbers that pass their check always stay; the other kinds need
    ``LEAST_SCORE``.
    """
    spans = []
    for kind, start, end in _confirmed(text):
        beside = text[max(0, start - NEARBY) : start] + "\n" + text[end : end + NEARBY]
        score = min(1.0, SCORES[kind] + 0.3 * bool(CONTEXT[kind].search(beside)))
        if score >= LEAST_SCORE:
            spans.append(Span(kind, start, end, score))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def with_spans(docs: DataFrame, text: str = "text", name: str = "pii") -> DataFrame:
    """``docs`` with its personal data as an array of ``kind, start, end, score``; null texts have none."""
    out = docs.withColumn(name, F.array().cast("array<struct<kind:string,start:long,end:long,score:double>>"))
    names = out.columns

    def add(batches):
        for batch in batches:
            columns = list(batch.columns)
            found = [[s._asdict() for s in find_spans(t.as_py() or "")] for t in batch.column(names.index(text))]
            columns[names.index(name)] = pa.array(found, columns[names.index(name)].type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return out.mapInArrow(add, out.schema)
