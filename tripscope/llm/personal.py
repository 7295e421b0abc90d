"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby adjust how sure they are."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import texts

#: Kinds that are reported wherever they are valid, and kinds that also need the score asked for.
STATED = ("email", "ip", "card", "phone")
FURTHER = ("iban", "ssn", "birth")
#: How sure a valid span is by itself, and with one of these words up to ``NEAR`` characters before it.
ALONE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.9, "ssn": 0.3, "birth": 0.1}
CONTEXT = {
    "email": r"e-?mail|contact|write to",
    "ip": r"ip|address|host|server",
    "card": r"card|visa|mastercard|amex|credit|debit|payment",
    "phone": r"phone|tel|call|mobile|fax|whatsapp",
    "iban": r"iban|account|bank|transfer",
    "ssn": r"ssn|social security|taxpayer",
    "birth": r"born|birth|birthday|dob",
}
NEAR, RAISE = 50, 0.5

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])([A-Z]{2})[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_BIRTH = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}-[01]?[0-9]-[0-3]?[0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})(?![0-9])")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_WORDS = {kind: re.compile(rf"(?<![a-z])(?:{words})(?![a-z])", re.IGNORECASE) for kind, words in CONTEXT.items()}
#: Characters of an account number (IBAN) by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28,
    "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27, "GB": 22, "GE": 22, "GI": 23, "GL": 18,
    "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LI": 21, "LT": 20,
    "LU": 20, "LV": 21, "MC": 27, "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29,
    "PT": 25, "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "TN": 24, "TR": 26, "UA": 29, "VG": 24, "XK": 20,
}


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number's two check digits fit."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their ``@``: the name in front is read backwards, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        free = found.end() if found else at + 1
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    for m in _IBAN.finditer(text):
        size, end, seen = IBAN_LENGTHS.get(m[1], 99), m.start(), 0
        while seen < size and end < m.end():
            seen += text[end] != " "
            end += 1
        whole = end == len(text) or not (text[end].isascii() and text[end].isalnum())
        if seen == size and whole and passes_mod_97(text[m.start() : end].replace(" ", "")):
            yield m.start(), end


def _spans(text: str) -> Iterator[tuple[str, int, int]]:
    """All valid spans, in the order of the kinds and then of the text."""
    for start, end in _emails(text):
        yield "email", start, end
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in _accounts(text):
        yield "iban", start, end
    for kind, pattern in ("ssn", _SSN), ("birth", _BIRTH):
        for m in pattern.finditer(text):
            yield kind, *m.span()


def find_personal_data(frame: DataFrame, id_col: str = "doc_id", text_col: str = "text", minimum: float = 0.5) -> DataFrame:
    """``id`` and ``found``, the spans of personal data in each whole text: kind, start, end (code points) and score.

    E-mail addresses, IP addresses, payment cards (Luhn) and phone numbers are always reported; bank accounts
    (mod 97), US social security numbers and dates of birth if their score reaches ``minimum``, which the last
    two do only near a word such as "born". Spans of one kind never overlap; those of different kinds may. They
    are ordered by kind as listed here, then by place. A null or empty text has none; repeated rows each give a
    row; other input columns are not carried.
    """

    def work(batch: pa.RecordBatch) -> dict:
        found = []
        for text in batch.column("text").to_pylist():
            rows = []
            for kind, start, end in _spans(text or ""):
                score = min(1.0, ALONE[kind] + (RAISE if _WORDS[kind].search(text[max(0, start - NEAR) : start]) else 0))
                if kind in STATED or score >= minimum:
                    rows.append({"kind": kind, "start": start, "end": end, "score": score})
            found.append(rows)
        return {"id": batch.column("id"), "found": found}

    schema = "id long, found array<struct<kind: string, start: long, end: long, score: double>>"
    return texts.per_slice(texts.documents(frame, id_col, text_col), work, schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many e-mail addresses, IP addresses, cards and phone numbers it holds, and where all personal data is."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        F.col("id").alias("doc_id"),
        *map(count, STATED),
        F.sha2(listed(F.filter("found", lambda x: x.kind.isin(*STATED))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
