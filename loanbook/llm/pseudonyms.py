"""Replaces personal data by format-preserving pseudonyms.

A keyed Feistel network permutes the values that a format allows, so a card number becomes another valid card number
and a date another date. The permutation is the same everywhere: equal values stay equal across documents, different
ones stay different, and whoever holds the key can turn them back.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column

ROUNDS = 8


def permute(value: int, size: int, key: bytes, name: str, back: bool = False) -> int:
    """Maps 0 <= value < size to another value of that range, one to one; ``back`` undoes it.

    The network works on an even number of bits; results beyond ``size`` are permuted again until one falls inside.
    """
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    width = (half + 7) // 8

    def scramble(turn: int, x: int) -> int:
        message = b"%d|%d|" % (size, turn) + name.encode() + x.to_bytes(width, "big")
        return int.from_bytes(hashlib.blake2b(message, key=key, digest_size=max(8, width)).digest(), "big") & mask

    while True:
        left, right = value >> half, value & mask
        for turn in reversed(range(ROUNDS)) if back else range(ROUNDS):
            if back:
                left, right = right ^ scramble(turn, left), left
            else:
                left, right = right, left ^ scramble(turn, right)
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that makes ``digits`` a valid card number."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-1::-2]) + sum(int(d) for d in digits[-2::-2])
    return str(-doubled % 10)


def _refill(template: str, characters: str, replaced: str) -> str:
    """``template`` with its characters of that kind replaced in order."""
    new = iter(replaced)
    return "".join(next(new) if c in characters else c for c in template)


DIGITS = "0123456789"


def _permuted_digits(digits: str, key: bytes, name: str, back: bool) -> str:
    return str(permute(int(digits), 10 ** len(digits), key, name, back)).zfill(len(digits))


def _card(text: str, key: bytes, back: bool) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = _permuted_digits(digits[:-1], key, "card", back)
    return _refill(text, DIGITS, body + luhn_digit(body))


#: Characters of an IBAN by country.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
        26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
        31: "MT SC", 32: "LC",
    }.items()
    for country in countries.split()
}


def _iban_spans(text: str) -> Iterator[tuple[int, int]]:
    """Possible IBANs, without words in capitals that follow them."""
    at = 0
    while match := _ANY["iban"].search(text, at):
        places = [k for k in range(match.start(), match.end()) if text[k] != " "]
        size = _IBAN_SIZES.get(match[0][:2], len(places))
        at = places[size - 1] + 1 if size < len(places) and text[places[size - 1] + 1] == " " else match.end()
        yield match.start(), at


def _iban(text: str, key: bytes, back: bool) -> str | None:
    plain = text.replace(" ", "")
    value = lambda s: int("".join(str(int(c, 36)) for c in s))
    if value(plain[4:] + plain[:4]) % 97 != 1:
        return None
    body = _permuted_characters(plain[4:], key, "iban" + plain[:2], back)
    check = f"{98 - value(body + plain[:2] + '00') % 97:02d}"
    return _refill(text, DIGITS + UPPER, plain[:2] + check + body)


#: First digits of the country codes of one and of two digits; all others have three.
_SHORT_CODES = re.compile(
    "1|7|2[07]|3[0123469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
)


def _phone(text: str, key: bytes, back: bool) -> str | None:
    """The country code stays; a number without one counts as the same national number."""
    digits = re.sub(r"\D", "", text)
    code = ""
    if text.startswith("+"):
        short = _SHORT_CODES.match(digits)
        code = short[0] if short else digits[:3]
    national = digits[len(code) :]
    return _refill(text, DIGITS, code + _permuted_digits(national, key, "phone", back)) if national else None


def _social(text: str, key: bytes, back: bool) -> str | None:
    area, group, serial = (int(x) for x in text.split("-"))
    if area in (0, 666) or area >= 900 or not group or not serial:
        return None
    areas = [n for n in range(1, 900) if n != 666]
    place = (areas.index(area) * 99 + group - 1) * 9999 + serial - 1
    place = permute(place, len(areas) * 99 * 9999, key, "social", back)
    return f"{areas[place // 9999 // 99]:03d}-{place // 9999 % 99 + 1:02d}-{place % 9999 + 1:04d}"


def _address(text: str, key: bytes, back: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip", back)
    return ".".join(map(str, value.to_bytes(4, "big")))


_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1), 73049  # to the end of 2099


def _date(text: str, key: bytes, back: bool) -> str | None:
    parts = re.split(r"\D", text)
    year_first = len(parts[0]) == 4
    for order in ((0, 1, 2),) if year_first else ((2, 1, 0), (2, 0, 1)):  # the day comes first, if that can be
        try:
            day = (datetime.date(*(int(parts[k]) for k in order)) - _FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= day < _DAYS:
            return None
        new = _FIRST_DAY + datetime.timedelta(permute(day, _DAYS, key, "date", back))
        if order == (2, 0, 1) and new.day <= 12:  # would be read the other way round
            order = (2, 1, 0)
        fields = dict(zip(order, (f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}")))
        mark = re.search(r"\D", text)[0]
        return mark.join(fields[k] for k in range(3))
    return None


LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _permuted_characters(text: str, key: bytes, name: str, back: bool = False) -> str:
    """ASCII letters become letters of the same case and digits digits; all other characters stay."""
    kinds = [next((k for k in (DIGITS, LOWER, UPPER) if c in k), "") for c in text]
    value, size = 0, 1
    for c, kind in zip(text, kinds):
        if kind:
            value, size = value * len(kind) + kind.index(c), size * len(kind)
    value = permute(value, size, key, name, back) if size > 1 else 0
    out = []
    for c, kind in zip(reversed(text), reversed(kinds)):
        if kind:
            value, place = divmod(value, len(kind))
            c = kind[place]
        out.append(c)
    return "".join(reversed(out))


def _mail(text: str, key: bytes, back: bool) -> str | None:
    user, host = text.rsplit("@", 1)
    name, top = host.rsplit(".", 1)
    # user and host apart, so that people of one company stay so
    return f"{_permuted_characters(user, key, 'user', back)}@{_permuted_characters(name, key, 'host', back)}.{top}"


def _secret(text: str, key: bytes, back: bool) -> str | None:
    if not re.search(r"\d", text):  # prose after a colon, not a credential
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text):
        value = permute(int(text, 16), 16 ** len(text), key, "hex", back)
        return f"{value:0{len(text)}{'x' if text == text.lower() else 'X'}}"
    return _permuted_characters(text, key, "secret", back)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: where it may stand, and its pseudonym or None where the text is no valid value."""

    name: str
    pattern: str
    replace: Callable[[str, bytes, bool], str | None]


#: Earlier kinds win where two could match at one place. All but mail and secret begin with a digit, a plus or a bracket.
KINDS = (
    Kind("iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _iban),
    Kind("card", r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-]|\.\d)", _card),
    Kind("social", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _social),
    Kind("ip", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    Kind("date", r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d|\d\d([./-])\d\d\1\d{4})(?![\w/-]|\.\d)", _date),
    Kind("phone", r"(?<![\w.])(?:\+\d{1,3}[ .-]?)(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}(?!\w)"
                  r"|(?<![\w.])\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])\d{3}[.-]\d{3}[.-]\d{4}(?![\w-])", _phone),
    Kind("mail", r"(?<![\w.+-])[\w.+-]+@(?:[\w-]+\.)+[A-Za-z]{2,}(?![\w-])", _mail),
    Kind("secret", r"(?i:(?<=token)|(?<=secret)|(?<=passwd)|(?<=password)|(?<=api_key)|(?<=apikey)|(?<=access_key))"
                   r"""["']?\s{0,3}[=:]\s{0,3}["']?([\w+/=.-]{8,})""", _secret),
)

_ANY = {kind.name: re.compile(kind.pattern) for kind in KINDS}
_HINTS = {"mail": "@", "secret": re.compile(r"(?i)token|secret|passw|api_?key|access_key")}
_DIGIT = re.compile(r"\d")


def find_values(text: str) -> list[tuple[int, int, Kind]]:
    """Spans of possible personal data, in order and without overlaps."""
    found: list[tuple[int, int, Kind]] = []
    if "@" in text:
        found += [(m.start(), m.end(), k) for k in KINDS if k.name == "mail" for m in _ANY["mail"].finditer(text)]
    if _HINTS["secret"].search(text):
        found += [(*m.span(1), KINDS[-1]) for m in _ANY["secret"].finditer(text)]
    if _DIGIT.search(text):
        found += [(start, end, KINDS[0]) for start, end in _iban_spans(text)]
        found += [(m.start(), m.end(), k) for k in KINDS[1:-2] for m in _ANY[k.name].finditer(text)]
    return found


def pseudonymise(text: str, key: bytes, back: bool = False) -> tuple[str, list[str]]:
    """The text with pseudonyms for its personal data, and the kind of each value replaced."""
    out, kinds, at = [], [], 0
    places = {id(k): n for n, k in enumerate(KINDS)}
    for start, end, kind in sorted(find_values(text), key=lambda x: (x[0], places[id(x[2])])):
        if start < at:
            continue
        new = kind.replace(text[start:end], key, back)
        if new is not None:
            out += [text[at:start], new]
            kinds.append(kind.name)
            at = end
    return "".join(out) + text[at:], kinds


def pseudonymise_texts(
    documents: DataFrame, key: bytes, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row: the id, the text with pseudonyms, and ``kinds`` (how many values of each kind were replaced).

    Numbers are only replaced when they are valid: cards and IBANs by their check digits, dates by the calendar. A null
    text stays null, without replacements.
    """
    source = documents.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, kinds = _replaced(batch.column(1), key)
            kinds = pa.array([[(k, found.count(k)) for k in sorted(set(found))] for found in kinds], _KINDS)
            yield pa.RecordBatch.from_arrays([batch.column(0), texts, kinds], names=["id", "text", "kinds"])

    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(run, f"id {id_type}, text string, kinds map<string, bigint>")
    return found.select(F.col("id").alias(id_column), F.col("text").alias(text_column), "kinds")


def with_pseudonyms(documents: DataFrame, key: bytes, text_column: str = "text") -> DataFrame:
    """``documents`` with all its columns and rows, the personal data in one of them replaced."""
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, _ = _replaced(batch.column(place), key)
            columns = [texts if n == place else x for n, x in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return documents.mapInArrow(run, documents.schema)


_KINDS = pa.map_(pa.string(), pa.int64())


def _replaced(texts: pa.Array, key: bytes) -> tuple[pa.Array, list[list[str]]]:
    pairs = [(None, []) if not t.is_valid else pseudonymise(t.as_py(), key) for t in texts]
    return pa.array([text for text, _ in pairs], pa.string()), [kinds for _, kinds in pairs]
