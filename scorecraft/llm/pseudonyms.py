"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, identity numbers, dates, network addresses, mail addresses and access keys are
found, validated and replaced by a keyed permutation of the same format: a card number becomes another valid
card number with the same grouping, a date another date written alike. Equal values get equal pseudonyms
in all documents, so records stay linked, and the key's holder can undo them (``reverse``).

The permutation is an alternating Feistel network on a value's digits and letters, read as a number with
mixed bases. Its round function is keyed BLAKE2b.
"""

from __future__ import annotations

import datetime
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from scorecraft.llm.memory import lean

ROUNDS = 10
#: Alphabets whose characters stand for each other; other characters stay as they are.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ", "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ")
_PLACE = {c: (alphabet, i) for alphabet in ALPHABETS for i, c in enumerate(alphabet)}
_FIRST_DAY, _DAYS = datetime.date(1900, 1, 1).toordinal(), 73049       # 1900-01-01 to 2099-12-31


class Permutation:
    """A keyed one-to-one mapping of digit lists with given bases, or of numbers below a limit."""

    def __init__(self, key: bytes, purpose: str, reverse: bool = False):
        self.key, self.purpose, self.reverse = hashlib.blake2b(key).digest(), purpose.encode(), reverse

    def _round(self, i: int, value: int, limit: int) -> int:
        size = (limit.bit_length() + 135) // 8                          # 16 spare bytes keep the remainder even
        seed = b"%s|%d|%d|%d" % (self.purpose, i, limit, value)
        block = hashlib.blake2b(seed, key=self.key, digest_size=64).digest()
        while len(block) < size:
            block += hashlib.blake2b(block, key=self.key, digest_size=64).digest()
        return int.from_bytes(block[:size], "big") % limit

    def halves(self, a: int, b: int, left: int, right: int) -> tuple[int, int]:
        """Permute pairs of a number below ``left`` and one below ``right``."""
        for i in reversed(range(ROUNDS)) if self.reverse else range(ROUNDS):
            sign = -1 if self.reverse else 1
            if i % 2:
                b = (b + sign * self._round(i, a, right)) % right
            else:
                a = (a + sign * self._round(i, b, left)) % left
        return a, b

    def digits(self, values: list[int], bases: list[int]) -> list[int]:
        middle, numbers, limits = (len(values) + 1) // 2, [], []
        for part in (slice(0, middle), slice(middle, None)):
            number, limit = 0, 1
            for value, base in zip(values[part], bases[part]):
                number, limit = number * base + value, limit * base
            numbers.append(number), limits.append(limit)
        out = []
        for number, part in zip(self.halves(*numbers, *limits), (bases[:middle], bases[middle:])):
            some = []
            for base in reversed(part):
                number, value = divmod(number, base)
                some.append(value)
            out += reversed(some)
        return out

    def below(self, value: int, limit: int) -> int:
        """Permute the numbers below ``limit``: walk on while the result lies outside."""
        side = 1 << (limit.bit_length() + 1) // 2
        while True:
            a, b = self.halves(*divmod(value, side), side, side)
            if (value := a * side + b) < limit:
                return value

    def characters(self, text: str) -> str:
        """Permute digits and letters among their alphabets, in place."""
        places = [_PLACE.get(c) for c in text]
        new = iter(self.digits([p[1] for p in places if p], [len(p[0]) for p in places if p]))
        return "".join(p[0][next(new)] if p else c for c, p in zip(text, places))


def luhn(digits: str) -> int:
    """Check digit that completes a card number."""
    doubled = sum(sum(divmod(2 * int(c), 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(digits)))
    return -doubled % 10


def _card(text: str, p: Permutation) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(set(digits)) == 1 or luhn(digits[:-1]) != int(digits[-1]):
        return None
    new = p.characters(digits[:-1])
    new = iter(new + str(luhn(new)))
    return re.sub(r"\d", lambda _: next(new), text)


def _day(text: str, p: Permutation) -> str | None:
    a, b, c = re.split(r"[-/.]", text)
    year, month, day = (a, b, c) if len(a) == 4 else (c, b, a)
    american = "/" in text and int(month) > 12                         # 12/31/2020
    if american:
        month, day = day, month
    try:
        at = datetime.date(int(year), int(month), int(day)).toordinal() - _FIRST_DAY
    except ValueError:
        return None
    if not 0 <= at < _DAYS:
        return None
    while True:                        # a date that could be read either way must stay one that reads the same way
        at = p.below(at, _DAYS)
        new = datetime.date.fromordinal(at + _FIRST_DAY)
        if "/" not in text or (new.day > 12) == (int(day) > 12):
            break
    parts = [f"{new.year:04d}", f"{new.month:02d}", f"{new.day:02d}"]
    if len(a) != 4:
        parts = [parts[1], parts[2], parts[0]] if american else parts[::-1]
    separator = re.search(r"[-/.]", text)[0]
    return separator.join(parts)


def _address(text: str, p: Permutation) -> str | None:
    octets = [int(x) for x in text.split(".")]
    if max(octets) > 255 or any(len(x) > 1 and x[0] == "0" for x in text.split(".")):
        return None
    return ".".join(map(str, p.digits(octets, [256] * 4)))


def _identity(text: str, p: Permutation) -> str | None:
    return None if text[:3] in ("000", "666") or text[4:6] == "00" or text[-4:] == "0000" else p.characters(text)


def _phone(text: str, p: Permutation) -> str | None:
    country = re.match(r"\+\d{1,3}(?=\D)", text)                       # the country stays
    kept = country.end() if country else 0
    return text[:kept] + p.characters(text[kept:]) if 7 <= len(re.sub(r"\D", "", text)) <= 15 else None


def _mail(text: str, p: Permutation) -> str | None:
    name, _, host = text.rpartition("@")
    return f"{p.characters(name)}@{host}"


def _key(text: str, p: Permutation) -> str | None:
    """Hexadecimal keys keep the case of their letters."""
    if not re.search(r"\d", text) or not re.search(r"[A-Fa-f]", text):
        return None
    new = "".join(f"{v:x}" for v in p.digits([int(c, 16) for c in text], [16] * len(text)))
    return new.upper() if text.isupper() else new


#: Kind, pattern, and what replaces a match (None: not valid, left alone). The first pattern that fits counts.
KINDS: tuple[tuple[str, str, Callable[[str, Permutation], str | None]], ...] = (
    ("email", r"[^\W_][\w.+%-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}(?![\w-])", _mail),
    ("key", r"[0-9a-f]{32,}(?!\w)|[0-9A-F]{32,}(?!\w)", _key),
    ("address", r"\d{1,3}(?:\.\d{1,3}){3}(?![\w.]*\d)", _address),
    ("date", r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?!\w)", _day),
    ("identity", r"\d{3}-\d\d-\d{4}(?![\w-])", _identity),
    ("card", r"(?:\d[ -]?){12,18}\d(?!\w)", _card),
    ("phone", r"(?:\+\d{1,3} ?)?\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\w)|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w|\.\d)|"
              r"\d{3}[.-]\d{3}[.-]\d{4}(?!\w)", _phone),
)
_ANY = re.compile(r"(?<![\w.+@-])(?:" + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS).replace(
    r"\d", "[0-9]") + ")")
_HINT = re.compile(r"[0-9@]").search
_ONE = {kind: re.compile(pattern.replace(r"\d", "[0-9]")) for kind, pattern, _ in KINDS}
_DIGITS = re.compile(r"[0-9]+")
_RUN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
#: A card number as it is usually written, whatever follows; the shortest form that is valid counts.
_USUAL_CARDS = tuple(re.compile(p + r"(?!\w)") for p in (
    r"[0-9]{13,19}", r"[0-9]{4}([ -])[0-9]{6}\1[0-9]{4,5}", r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}",
    r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}\1[0-9]{3}"))


@lru_cache(maxsize=64)
def _permutation(key: bytes, kind: str, reverse: bool) -> Permutation:
    return Permutation(key, kind, reverse)


def _usual_card(text: str, at: int, p: Permutation) -> tuple[int, str] | None:
    """End and pseudonym of a card number in usual groups at ``at``."""
    for i, pattern in enumerate(_USUAL_CARDS):
        match = pattern.match(text, at)
        new = _card(match[0], p) if match else None
        while new and any((m := shorter.match(new)) and _card(m[0], p) for shorter in _USUAL_CARDS[:i]):
            new = _card(new, p)                                        # it must not read as a shorter card with more digits
        if new:
            return match.end(), new
    return None


def _number(text: str, at: int, key: bytes, reverse: bool, cards_only: bool) -> tuple[int, str, str] | None:
    """End, pseudonym and kind of the value that begins at ``at``, where more digits may follow it."""
    card = _permutation(key, "card", reverse)
    if found := _usual_card(text, at, card):
        return *found, "card"
    for kind in () if cards_only else ("date", "identity", "phone"):
        match = _ONE[kind].match(text, at)
        if match and not re.match("-[0-9]", text[match.end():match.end() + 2]):
            if new := _REPLACE[kind](match[0], _permutation(key, kind, reverse)):
                return match.end(), new, kind
    return None


def _other_card(text: str, at: int, p: Permutation) -> tuple[int, str | None]:
    """End and pseudonym of a card number in other groups: the longest valid run, or the end of what was tried.

    Runs that stop before more digits need groups of three digits or more, since columns of small numbers
    would often pass the check by chance.
    """
    match = _ONE["card"].match(text, at)
    tried = end = match.end() if match else at
    while end > at and sum(c.isdigit() for c in text[at:end]) >= 13:
        if new := _card(text[at:end], p):
            return end, new
        if min(map(len, re.split("[ -]", text[at:end]))) < 3:
            break
        end = max(text.rfind(" ", at, end), text.rfind("-", at, end))
    return tried, None


def _numbers(text: str, key: bytes, reverse: bool, kinds: list[str]) -> str:
    """Replace the values in a run of digit groups, of which each may begin one."""
    out, at, tried, fresh = [], 0, 0, True
    while at < len(text):
        found = _number(text, at, key, reverse, not fresh)
        if not found and fresh and at >= tried:
            tried, new = _other_card(text, at, _permutation(key, "card", reverse))
            found = (tried, new, "card") if new else None
        if found:
            end, new, kind = found
            kinds.append(kind)
        else:
            end = _DIGITS.match(text, at).end()
            new = text[at:end]
        out += [new, text[end:end + 1]]
        fresh = bool(found) or text[end:end + 1] == " "                # after a hyphen, only check digits tell a value
        at = end + 1
    return "".join(out)


def pseudonymise(text: str, key: bytes, reverse: bool = False) -> tuple[str, list[str]]:
    """The text with its personal data replaced, and the kinds of what was replaced, in order.

    Numbers may stand side by side, such as a card's with its expiry date. A card number in unusual groups
    with more digits after it is replaced too, but ``reverse`` may then read its end differently.
    """
    if not _HINT(text):
        return text, []
    kinds: list[str] = []
    out, at = [], 0
    while match := _ANY.search(text, at):
        kind, end = match.lastgroup, match.end()
        if kind == "card":
            end = _RUN.match(text, match.start()).end()
            if re.match(r"\w", text[end:end + 1]):                     # the last group belongs to a word
                end = max(match.end(), text.rfind(" ", 0, end), text.rfind("-", 0, end))
            new = _numbers(text[match.start():end], key, reverse, kinds)
        else:
            new = _REPLACE[kind](match[0], _permutation(key, kind, reverse))
            if new is None:
                new = match[0]
            else:
                kinds.append(kind)
        out += [text[at:match.start()], new]
        at = end
    return "".join(out) + text[at:], kinds


_REPLACE = {kind: function for kind, _, function in KINDS}


@lean
def _replace(batches: Iterator[pa.RecordBatch], key: bytes, reverse: bool, at: int) -> Iterator[pa.RecordBatch]:
    """Replace column ``at`` and append the kinds; other columns pass through."""
    for batch in batches:
        texts, kinds = [], []
        for text in batch.column(at).to_pylist():
            new, found = (None, []) if text is None else pseudonymise(text, key, reverse)
            texts.append(new), kinds.append(found)
        columns = [*batch.columns, pa.array(kinds, pa.list_(pa.string()))]
        columns[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "_kinds"])


def with_pseudonyms(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text",
                    reverse: bool = False, keep: bool = False) -> DataFrame:
    """Replace personal data in every text: ``id_col``, ``text_col`` and ``kinds`` (of the replaced values, in order).

    ``reverse`` turns pseudonyms back into the original values. With ``keep``, all columns of ``docs`` stay
    and ``kinds`` is left out. One row per input row, repeated and null ids included; null text stays null.
    No rows move between tasks.
    """
    rows = docs if keep else docs.select(F.col(f"`{id_col}`").cast("bigint").alias(id_col), F.col(f"`{text_col}`"))
    schema = StructType([*rows.schema.fields, StructField("_kinds", ArrayType(StringType()))])
    out = rows.mapInArrow(partial(_replace, key=key, reverse=reverse, at=rows.columns.index(text_col)), schema)
    return out.drop("_kinds") if keep else out.withColumnRenamed("_kinds", "kinds")
