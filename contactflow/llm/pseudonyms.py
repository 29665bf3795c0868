"""Pseudonyms that keep their format, for personal data in text.

Card numbers, phone numbers, network addresses, dates, mail addresses and secrets are
found by pattern and validated.  Each is replaced by a keyed permutation of all values of
its own format: a Feistel network over its digits or letters.  The same value gets the
same pseudonym everywhere, so records stay linked, and a pseudonym still looks and
validates like what it replaces.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 10

_DIGITS = "0123456789"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = _LOWER.upper()

#: Texts with more digits and letters than this are permuted piece by piece, in time that
#: grows with their length.
LONGEST_NUMBER = 64


class Feistel:
    """A keyed permutation of the numbers below any size."""

    def __init__(self, key: bytes):
        self.key = key

    def _mix(self, purpose: str, turn: int, data: bytes, size: int) -> bytes:
        """``size`` bytes that depend on the key and on everything given."""
        digest = hmac.digest(self.key, f"{purpose}|{size}|{turn}|".encode() + data, hashlib.sha256)
        return digest[:size] if size <= len(digest) else hashlib.shake_256(digest).digest(size)

    def permute(self, value: int, size: int, purpose: str, back: bool = False) -> int:
        """Send ``value`` to another number below ``size``; ``back`` undoes it.

        The number is written as two digits of a base whose square is at least ``size``;
        results beyond ``size`` are permuted again until one falls inside.
        """
        base = 1
        while base * base < size:
            base *= 2
        width = (base.bit_length() + 7) // 8
        purpose = f"{purpose}|{size:x}"

        def mix(turn: int, half: int) -> int:
            return int.from_bytes(self._mix(purpose, turn, half.to_bytes(width, "big"), width), "big")

        while True:
            high, low = divmod(value, base)
            for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    high, low = (low - mix(turn, high)) % base, high
                else:
                    high, low = low, (high + mix(turn, low)) % base
            value = high * base + low
            if value < size:
                return value

    def permute_text(
        self, text: str, purpose: str, back: bool = False, kinds: tuple[str, ...] = (_DIGITS, _LOWER, _UPPER)
    ) -> str:
        """Permute the characters of ``text`` that are in one of ``kinds``, each within its own kind."""
        place = {character: (kind, index) for kind in kinds for index, character in enumerate(kind)}
        found = [place.get(character) for character in text]
        digits = [(len(entry[0]), entry[1]) for entry in found if entry]
        if len(digits) > LONGEST_NUMBER:
            digits = self._permute_digits(digits, purpose, back)
        else:
            value, size = 0, 1
            for base, digit in digits:
                value = value * base + digit
                size *= base
            value = self.permute(value, size, purpose, back)
            for i in reversed(range(len(digits))):
                value, digit = divmod(value, digits[i][0])
                digits[i] = (digits[i][0], digit)
        new = iter(digits)
        return "".join([entry[0][next(new)[1]] if entry else character for character, entry in zip(text, found)])

    def _permute_digits(self, digits: list[tuple[int, int]], purpose: str, back: bool) -> list[tuple[int, int]]:
        """Permute digits of mixed bases: each half in turn is shifted by what the other yields."""
        middle = len(digits) // 2
        halves = [digits[:middle], digits[middle:]]
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            fixed, moved = halves[turn % 2], halves[1 - turn % 2]
            shifts = self._mix(purpose, turn, bytes([digit for _, digit in fixed]), 2 * len(moved))
            sign = -1 if back else 1
            halves[1 - turn % 2] = [
                (base, (digit + sign * (256 * high + low)) % base)
                for (base, digit), high, low in zip(moved, shifts[::2], shifts[1::2])
            ]
        return halves[0] + halves[1]


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(pattern: str, digits: str) -> str:
    """Put ``digits`` in the places of those in ``pattern``."""
    source = iter(digits)
    return "".join(next(source) if c in _DIGITS else c for c in pattern)


def _card(found: str, cipher: Feistel, back: bool) -> str | None:
    """Issuer digit, length and grouping stay; the check digit stays valid, or invalid."""
    digits = re.sub(r"\D", "", found)
    if not 13 <= len(digits) <= 19:
        return None
    shift = (int(digits[-1]) - int(luhn_digit(digits[:-1]))) % 10
    body = digits[0] + cipher.permute_text(digits[1:-1], f"card {digits[0]}", back)
    return _refill(found, body + str((int(luhn_digit(body)) + shift) % 10))


def _phone(found: str, cipher: Feistel, back: bool) -> str | None:
    """A country code set apart stays; so do leading zeros, length and punctuation."""
    tail = ""
    while sum(c in _DIGITS for c in found) > 15:  # numbers after it, such as a post code
        shorter = re.sub(r"\D+\d+$", "", found)
        if shorter == found:
            return None
        found, tail = shorter, found[len(shorter) :] + tail
    digits = re.sub(r"\D", "", found)
    if len(digits) < 7:
        return None
    kept = re.sub(r"\D", "", re.match(r"(?:(?:\+|00)\d{1,3}(?=\D))?[0\D]*", found)[0])
    own = digits[len(kept) :]
    # What was no address and had no more zeros in front must stay so, to be found again.
    while True:
        own = cipher.permute_text(own, f"phone {kept}", back)
        new = _refill(found, kept + own)
        if not own.startswith("0") and not re.fullmatch(_ADDRESS, new):
            return new + tail


def _announced_phone(found: str, cipher: Feistel, back: bool) -> str | None:
    """Only the number changes, not the words before it."""
    lead = re.match(r"\D*", found)[0]
    new = _phone(found[len(lead) :], cipher, back)
    return None if new is None else lead + new


def _address(found: str, cipher: Feistel, back: bool) -> str | None:
    """An IPv4 address becomes another one."""
    parts = bytes(int(part) for part in found.split("."))
    value = cipher.permute(int.from_bytes(parts, "big"), 1 << 32, "address", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


_FIRST_DAY = dt.date(1900, 1, 1).toordinal()
_DAYS = dt.date(2100, 1, 1).toordinal() - _FIRST_DAY


def _date(found: str, cipher: Feistel, back: bool) -> str | None:
    """A date from 1900 to 2099 becomes another; the order of day and month is kept."""
    first, mark, second, _, third = re.split(r"([-/.])", found)
    year_first = len(first) == 4
    year, month, day = (first, second, third) if year_first else (third, second, first)
    american = not year_first and int(month) > 12
    if american:
        month, day = day, month
    try:
        number = dt.date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= number < _DAYS:
        return None
    # A month-first date must stay recognisable as one, so its day stays above 12.
    while True:
        number = cipher.permute(number, _DAYS, f"date {american}", back)
        new = dt.date.fromordinal(number + _FIRST_DAY)
        if not american or new.day > 12:
            break
    if year_first:
        return f"{new.year:04d}{mark}{new.month:02d}{mark}{new.day:02d}"
    parts = (new.month, new.day) if american else (new.day, new.month)
    return f"{parts[0]:02d}{mark}{parts[1]:02d}{mark}{new.year:04d}"


def _mail(found: str, cipher: Feistel, back: bool) -> str | None:
    """Letters and digits before the @ change; the domain stays."""
    name, domain = found.rsplit("@", 1)
    return f"{cipher.permute_text(name, f'mail {domain.lower()}', back)}@{domain}"


def _social(found: str, cipher: Feistel, back: bool) -> str | None:
    return cipher.permute_text(found, "social", back)


def _account(found: str, cipher: Feistel, back: bool) -> str | None:
    """An IBAN with valid check digits becomes another valid one of its country."""

    def check(country: str, account: str) -> str:
        return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"

    plain = found.replace(" ", "")
    if not 15 <= len(plain) <= 34 or check(plain[:2], plain[4:]) != plain[2:4]:
        return None
    account = cipher.permute_text(plain[4:], f"account {plain[:2]}", back)
    source = iter(plain[:2] + check(plain[:2], account) + account)
    return "".join(c if c == " " else next(source) for c in found)


def _secret(found: str, cipher: Feistel, back: bool) -> str | None:
    """The value of a key or password changes; the words that introduce it stay."""
    lead = re.match(r"(?:AKIA|ASIA|gh[opsu]_|sk-|xox[abps]-)|.*?[=:]\s*[\"']?", found, re.S)[0]
    value = found[len(lead) :]
    if set(value) <= set("0123456789abcdef"):  # hexadecimal stays so
        return lead + cipher.permute_text(value, "secret", back, ("0123456789abcdef",))
    if set(value) <= set("0123456789ABCDEF"):
        while True:  # without a letter, it would no longer be known as upper case
            value = cipher.permute_text(value, "secret", back, ("0123456789ABCDEF",))
            if not value.isdigit():
                return lead + value
    return lead + cipher.permute_text(value, "secret", back)


_PART = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_ADDRESS = rf"{_PART}(?:\.{_PART}){{3}}"

_GAP = r"[ \u00a0\u202f\-]"
#: Ways to write a phone number.  Three digits between dots may be an amount (612.345.678)
#: and one dot a decimal point, so these need a leading zero or a country code.
_PHONES = [
    rf"(?:\+|00)\d{{1,3}}(?:{_GAP}|[./])?(?:\(0\){_GAP}?)?(?:\(\d{{1,5}}\){_GAP}?)?\d{{1,12}}(?:(?:{_GAP}|[./])\d{{2,8}}){{0,5}}",
    rf"(?:\(\d{{1,6}}\){_GAP}?|0\d{{1,5}}(?: ?[/\-] ?|{_GAP}))\d{{2,8}}(?:{_GAP}\d{{2,8}}){{0,4}}(?:-\d)?",
    r"0\d{8,11}",
    r"0\d{1,5}(?:\.\d{2,8}){1,4}",
    r"(?!\d{1,3}(?:\.\d{3})+(?!\.?\d))\d{2,3}(?:\.\d{2,4}){2,4}",
    rf"(?<!\d-)\d{{2,3}}{_GAP}\d{{6,7}}",
    rf"\d{{2,4}}(?:{_GAP}\d{{2,4}}){{1,4}}",
]
#: Words after which a number without gaps, or one like an amount, is a phone number.
_ANNOUNCED = (
    r"\b(?i:t[eé]l|phone|fax|mobil|m[oó]vil|handy|portable|cell|call|whatsapp)(?i:[a-zéó]*)"
    r"(?: (?i:number|no|nr|is|ist|est|es)\b)*[.:]{0,2} ?"
)

#: Kinds of personal data: name, pattern, and what replaces a match.  Earlier kinds win.
KINDS: list[tuple[str, str, Callable[[str, Feistel, bool], str | None]]] = [
    ("secret", r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\bgh[opsu]_[A-Za-z0-9]{36}\b|\bsk-[A-Za-z0-9]{20,}|\bxox[abps]-[A-Za-z0-9-]{10,}"
     r"|\b(?i:password|passwd|pwd|token|secret|api_?key)\s*[=:]\s*[\"']?[A-Za-z0-9+/_\-]{8,}", _secret),
    ("mail", r"(?<![A-Za-z0-9_.+\-])[A-Za-z0-9_.+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}", _mail),
    ("account", r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _account),
    ("date", r"(?<![\d.])(?:\d{4}([-/.])\d{1,2}\1\d{1,2}|\d{1,2}([-/.])\d{1,2}\2\d{4})(?!\d)", _date),
    ("address", rf"(?<![\d.]){_ADDRESS}(?!\.?\d)", _address),
    ("social", r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])", _social),
    ("card", r"(?<!\d)\d(?:[ \-]?\d){12,18}(?!\d)", _card),
    ("phone", rf"(?<![\w+.,])(?:{'|'.join(_PHONES)})(?![.,]?\d)|\+\d{{7,15}}(?!\d)", _phone),
    ("announced phone", rf"{_ANNOUNCED}(?:\d{{7,12}}|\d{{3}}\.\d{{3}}\.\d{{3}})(?![.,]?\d)", _announced_phone),
]


def _joined() -> str:
    """All patterns in one, a group each; back references are renumbered to match."""
    parts, groups = [], 0
    for _, pattern, _ in KINDS:
        groups += 1
        parts.append("(" + re.sub(r"\\([12])(?=\\d)", lambda m: f"\\{int(m[1]) + groups}", pattern) + ")")
        groups += re.compile(pattern).groups
    return "|".join(parts)


_PATTERN = re.compile(_joined())
_GROUP_KIND: dict[int, int] = {}
_group = 1
for _number, (_, _pattern, _) in enumerate(KINDS):
    _GROUP_KIND[_group] = _number
    _group += 1 + re.compile(_pattern).groups
#: Texts without any of these hold none of the kinds.
_POSSIBLE = re.compile(r"\d|@|(?i:password|passwd|pwd|token|secret|api_?key)|gh[opsu]_|sk-|xox|AKIA|ASIA")


class Pseudonymizer:
    """Replaces personal data in texts; ``back`` restores it."""

    def __init__(self, key: bytes, back: bool = False):
        self.cipher = Feistel(key)
        self.back = back
        self.replaced = 0
        self._one = lru_cache(maxsize=50_000)(self._replacement)

    def _replacement(self, kind: int, found: str) -> str | None:
        return KINDS[kind][2](found, self.cipher, self.back)

    def _replace(self, match: re.Match) -> str:
        kind = next(_GROUP_KIND[group] for group in _GROUP_KIND if match[group] is not None)
        new = self._one(kind, match[0])
        if new is None:
            return match[0]
        self.replaced += 1
        return new

    def __call__(self, text: str) -> tuple[str, int]:
        """The text with pseudonyms, and how many there are."""
        if not _POSSIBLE.search(text):
            return text, 0
        self.replaced = 0
        return _PATTERN.sub(self._replace, text), self.replaced


def pseudonymize(docs: DataFrame, key: bytes, back: bool = False) -> DataFrame:
    """Replace personal data in the whole ``text`` of every row of ``docs``.

    All columns are returned, ``text`` changed and ``n_pseudonyms`` (its replacements)
    added or overwritten; null stays null.  With ``back`` and the same key, the originals
    return.  Matches that do not validate, such as a date that does not exist or an
    address part over 255, are left alone.
    """

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pseudonymizer = Pseudonymizer(key, back)
        for batch in batches:
            texts, counts = [], []
            for text in batch["text"]:
                text = text.as_py()
                text, count = (None, 0) if text is None else pseudonymizer(text)
                texts.append(text)
                counts.append(count)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {"text": pa.array(texts, pa.string()), "n_pseudonyms": pa.array(counts, pa.int64())}
            yield pa.record_batch(columns)

    rows = docs.withColumn("n_pseudonyms", F.lit(0).cast("long"))
    return rows.mapInArrow(replace, rows.schema)
