"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Mail addresses, network addresses, card numbers and international phone numbers
always count once their own checks pass.  Bank accounts (IBAN), identity numbers
and national phone numbers count if their score reaches a threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: In the order in which spans are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "identity_number", "national_phone"]
ALWAYS = {"email", "ip", "card", "phone"}

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
IDENTITY_NUMBER = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
NATIONAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{3}\) ?|[0-9]{3}[-. ])[0-9]{3}[-. ][0-9]{4}(?![0-9-])")

#: Score before context, and words within ``NEAR`` characters that raise or lower it.
BASE_SCORE = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "identity_number": 0.45, "national_phone": 0.4}
FOR = {
    "email": "mail|contact|write",
    "ip": "ip|address|host|client|login",
    "card": "card|visa|credit|debit|pay",
    "phone": "phone|tel|call|mobile|fax|contact",
    "iban": "iban|account|bank|transfer",
    "identity_number": "ssn|social|security|identity|tax",
    "national_phone": "phone|tel|call|mobile|fax|contact",
}
AGAINST = "version|release|order|item|isbn|part|serial|example"
NEAR = 40
CONTEXT = {kind: re.compile(rf"\b(?:({words})|{AGAINST})", re.IGNORECASE) for kind, words in FOR.items()}


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """The check of bank accounts: country and check digits at the end, letters as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each @ outwards, which stays linear where a long word has none."""
    free = 0  # where the next address may start: after the last one and the last @
    for m in DOMAIN.finditer(text):
        head = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
        size = len(head) - len(head.rstrip(LOCAL_PART))
        if size:
            yield m.start() - size, m.end()
            free = m.end()
        else:
            free = m.start() + 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts, which may end before the words in capitals that follow them."""
    m = IBAN.search(text)
    while m:
        start, end = m.span()
        while end > start:
            account = text[start:end].replace(" ", "")
            if 15 <= len(account) <= 34 and passes_mod_97(account):
                yield start, end
                break
            end = text.rfind(" ", start, end)
        m = IBAN.search(text, max(end, start + 4))


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans that pass their own checks, by kind."""
    for start, end in _emails(text) if "@" in text else ():
        yield "email", start, end
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *m.span()
    for m in PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(map(str.isdigit, m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for kind, pattern in (("identity_number", IDENTITY_NUMBER), ("national_phone", NATIONAL_PHONE)):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def _score(text: str, kind: str, start: int, end: int) -> float:
    score = BASE_SCORE[kind]
    for m in CONTEXT[kind].finditer(text[max(0, start - NEAR) : start] + " " + text[end : end + NEAR]):
        score += 0.2 if m[1] else -0.2
    return min(1.0, max(0.0, round(score, 2)))


def find_spans(text: str | None, threshold: float = 0.5) -> list[Span]:
    """Personal data in a text, by kind as in ``KINDS``, then by place; kinds may overlap."""
    if not text or not re.search("[0-9@]", text):
        return []
    scored = (Span(*found, _score(text, *found)) for found in _proposed(text))
    return [s for s in scored if s.kind in ALWAYS or s.score >= threshold]


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with each span replaced by its kind, as in ``<EMAIL>``; of overlapping spans the first to start names the whole."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s.start, -s.end)):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def personal_data(docs: DataFrame, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` and the ``masked`` text of every document; a null text has no spans and stays null.

    Returns a row per input row: the id as it is, ``masked`` and ``spans``.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            found = [find_spans(t, threshold) for t in texts]
            masked = pa.array([mask(t, s) for t, s in zip(texts, found)], pa.string())
            spans = pa.array([[s._asdict() for s in each] for each in found], SPANS)
            yield pa.RecordBatch.from_arrays([batch.column(0), masked, spans], [id_col, "masked", "spans"])

    schema = f"`{id_col}` {id_type}, masked string, spans array<struct<kind:string,start:int,end:int,score:double>>"
    return docs.select(id_col, F.col(text_col).alias("text")).mapInArrow(search, schema)


def mask_personal_data(docs: DataFrame, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by its kind; all other columns stay."""

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda t: mask(t, find_spans(t, threshold)), na_action="ignore")

    return docs.withColumn(text_col, masked(F.col(text_col)))
