"""Format-preserving pseudonyms for personal numbers, dates, addresses and mail names."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # dates of 1900 to 2099

NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")  # of mail names
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
FINDER = re.compile(r"""
    (?<![\w.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\w]|\.\d)
  | (?<![\w-])(?P<date>(?:19|20)\d\d-\d\d-\d\d|\d\d[./]\d\d[./](?:19|20)\d\d)(?![\w-])
  | (?<![\w.])(?P<phone>\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}|\(\d{3}\)[ ]?\d{3}-\d{4}|\d{3}-\d{3}-\d{4})(?!\w)
  | (?<![\w.-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])
  | (?<![\w.-])(?P<number>\d(?:[ -]?\d){12,18})(?![\w-])
""", re.X | re.A)
HINT = re.compile(r"@|\d[ .-]?\d")  # in every text that holds a value
LAYOUT = re.compile(r"\d{3,}(?:[ -]\d{3,})+")  # groups of digits as cards show them


def values(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of everything that looks like a value, in order and without overlaps.

    A mail address is found from its ``@``, with the name read backwards, so a long run of
    letters is read once however it continues.
    """
    mails, at, free = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in NAME:
            start -= 1
        while start < at and text[start] in "._%+-":
            start += 1
        if start < at and (domain := DOMAIN.match(text, at)):
            mails.append(("mail", start, free := domain.end()))
        at = text.find("@", at + 1)
    found, ahead = [], iter([*mails, ("", len(text) + 1, len(text) + 1)])
    mail = next(ahead)
    for m in FINDER.finditer(text):
        while mail[2] <= m.start():
            found.append(mail)
            mail = next(ahead)
        if m.end() <= mail[1]:
            found.append((m.lastgroup, m.start(), m.end()))
    return found + [m for m in [mail, *ahead] if m[0]]


def luhn_digit(digits: str) -> str:
    """The check digit that completes ``digits``."""
    total = sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
    return str(-total % 10)


class Feistel:
    """Keyed permutations of the numbers from 0 to ``size - 1``, and their inverses."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, purpose: str, step: int, value: int, size: int) -> int:
        seen = f"{purpose}|{step}|{value}|{size}".encode()
        return int.from_bytes(blake2b(seen, key=self.key, digest_size=max(16, size.bit_length() // 8 + 8)).digest()) % size

    def permute(self, value: int, size: int, purpose: str, back: bool = False) -> int:
        """A balanced network over the next larger rectangle, walked on until it lands below ``size``."""
        if size < 2:
            return value
        high = max(2, int(size ** 0.5) if size < 1 << 52 else 1 << (size.bit_length() // 2))
        low = -(-size // high)
        while True:
            a, b = divmod(value, low)
            steps = range(ROUNDS)
            for i in reversed(steps) if back else steps:
                sign = -1 if back else 1
                if i % 2:
                    a = (a + sign * self._mix(purpose, i, b, high)) % high
                else:
                    b = (b + sign * self._mix(purpose, i, a, low)) % low
            value = a * low + b
            if value < size:
                return value

    def text(self, text: str, purpose: str, back: bool = False) -> str:
        """Digits become digits and letters letters of the same case; other characters stay."""
        places = [(i, DIGITS if c in DIGITS else LETTERS) for i, c in enumerate(text) if c.isascii() and c.isalnum()]
        value, size = 0, 1
        for i, alphabet in places:
            value, size = value * len(alphabet) + alphabet.index(text[i].lower()), size * len(alphabet)
        shape = "".join("9" if alphabet is DIGITS else "a" for _, alphabet in places)
        value = self.permute(value, size, f"{purpose}|{shape}", back)
        out = list(text)
        for i, alphabet in reversed(places):
            value, at = divmod(value, len(alphabet))
            out[i] = alphabet[at].upper() if text[i].isupper() else alphabet[at]
        return "".join(out)

    def digits(self, text: str, purpose: str, back: bool = False) -> str:
        """Like ``text`` on the digits alone, so equal numbers stay equal in any punctuation."""
        own = re.sub(r"\D", "", text)
        new = iter(self.text(own, purpose, back))
        return re.sub(r"\d", lambda _: next(new), text)

    def walk(self, text: str, purpose: str, valid: Callable[[str], bool], back: bool = False) -> str:
        """Like ``digits``, repeated until the number is ``valid``, as ``text`` must be; still a permutation."""
        text = self.digits(text, purpose, back)
        while not valid(text):
            text = self.digits(text, purpose, back)
        return text


def valid_card(text: str) -> bool:
    """13 to 19 digits that start as cards do and end in their check digit."""
    digits = re.sub(r"\D", "", text)
    return 13 <= len(digits) <= 19 and digits[0] in "23456" and luhn_digit(digits[:-1]) == digits[-1]


def valid_ssn(text: str) -> bool:
    """No part is all zeros, and the first is one that is given out."""
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def as_date(text: str) -> tuple[date, str] | None:
    for order, pattern in (("%Y-%m-%d", r"(\d{4})-(\d\d)-(\d\d)"), ("%d.%m.%Y", r"(\d\d)\.(\d\d)\.(\d{4})"),
                           ("%m/%d/%Y", r"(\d\d)/(\d\d)/(\d{4})")):
        if m := re.fullmatch(pattern, text):
            parts = dict(zip(re.findall("[Ymd]", order), map(int, m.groups())))
            try:
                return date(parts["Y"], parts["m"], parts["d"]), order
            except ValueError:
                return None
    return None


def pseudonym(kind: str, found: str, feistel: Feistel, back: bool = False) -> str | None:
    """The stand-in of one value in its own format; None if the value is not valid.

    A card number keeps a valid check digit, a date stays a date, a mail address keeps its
    domain and a phone number its country code.  Numbers that fail their check are no cards and stay.
    """
    if kind == "mail":
        name, _, domain = found.rpartition("@")
        return f"{feistel.text(name, kind, back)}@{domain}"
    if kind == "ip":
        if any(int(part) > 255 or part != str(int(part)) for part in found.split(".")):
            return None
        return str(ipaddress.IPv4Address(feistel.permute(int(ipaddress.IPv4Address(found)), 1 << 32, kind, back)))
    if kind == "date":
        if (parsed := as_date(found)) is None:
            return None
        day = feistel.permute((parsed[0] - FIRST_DAY).days, DAYS, kind, back)
        return (FIRST_DAY + timedelta(day)).strftime(parsed[1])
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=[ (-])", found)
        start = code.end() if code else 0
        return found[:start] + feistel.digits(found[start:], kind, back)
    if kind == "ssn":
        return feistel.walk(found, kind, valid_ssn, back) if valid_ssn(found) else None
    if valid_card(found):
        return feistel.walk(found, "card", valid_card, back)
    for part in LAYOUT.finditer(found):  # a card beside other numbers
        if valid_card(part[0]):
            before, after = found[:part.start()], found[part.end():]
            return before + feistel.walk(part[0], "card", lambda new: valid_card(new) and not valid_card(before + new + after),
                                         back) + after
    return None


def pseudonymized(docs: DataFrame, key: bytes, doc_id: str = "doc_id", text: str = "text", back: bool = False) -> DataFrame:
    """One row per document: ``id``, ``text`` with pseudonyms, and ``found``.

    Each entry of ``found`` has ``kind``, ``start`` and ``end`` of a value in the text as it
    was, in code points.  Equal values get equal pseudonyms in all documents; nobody without
    ``key`` can tell the value.  ``back`` turns pseudonyms into the values again.  Null texts
    stay null and have nothing found.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feistel = Feistel(key)
        stand_in = lru_cache(1 << 16)(lambda kind, value: pseudonym(kind, value, feistel, back))
        for batch in batches:
            texts, found = [], []
            for text in batch.column(1).to_pylist():
                here, parts, done = [], [], 0
                for kind, start, end in values(text) if text and HINT.search(text) else ():
                    if (new := stand_in(kind, text[start:end])) is not None:
                        here.append({"kind": kind, "start": start, "end": end})
                        parts += text[done:start], new
                        done = end
                texts.append("".join(parts) + text[done:] if parts else text)
                found.append(here)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(found, spans)],
                                             ["id", "text", "found"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string, "
                                "found array<struct<kind:string,start:int,end:int>>")
