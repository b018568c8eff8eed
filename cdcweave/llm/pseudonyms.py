"""Format-preserving pseudonyms for numbers and dates that identify people.

Card numbers, telephone numbers, IP addresses and dates are checked first and then
replaced by others of the same kind and format. A Feistel network under a secret key
permutes each kind's values, so equal values stay equal across all documents, no two
values meet, and the holder of the key can undo it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

ROUNDS = 8
#: Dates are permuted within these years.
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days

_FOUND = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<phone>\+1 ?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})"
    r"|(?P<address>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<iso>\d{4}-\d{2}-\d{2})"
    r"|(?P<day_first>\d{2}[./]\d{2}[./]\d{4})"
    r"|(?P<card>(?=\d(?:[ -]?\d){12})\d+(?:[ -]\d+)*)"  # a run of digit groups that can hold card numbers
    r")(?!\w|[.-]\d)", re.ASCII)
_DATE = re.compile(r"(?<!\d)(?P<iso>\d{4}-\d{2}-\d{2})(?![\d-])", re.ASCII)
#: How cards show their digits; a run is searched for these groups first.
CARD_GROUPS = {(4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3)}


class Pseudonyms:
    """Keyed permutations of the values of each kind."""

    def __init__(self, key: bytes):
        self.key = key

    def _round(self, kind: str, size: int, number: int, half: int) -> int:
        digest = hashlib.blake2b(f"{kind}/{size}/{number}/{half}".encode(), key=self.key, digest_size=16).digest()
        return int.from_bytes(digest, "big")

    def permute(self, kind: str, value: int, size: int, back: bool = False) -> int:
        """Another number below ``size``; with ``back``, the one that leads to ``value``."""
        side = int((size - 1) ** 0.5) + 1
        while side * side < size:
            side += 1
        while True:  # results beyond the range are permuted again until they lie within it
            left, right = divmod(value, side)
            for number in reversed(range(ROUNDS)) if back else range(ROUNDS):
                if back:
                    left, right = (right - self._round(kind, size, number, left)) % side, left
                else:
                    left, right = right, (left + self._round(kind, size, number, right)) % side
            value = left * side + right
            if value < size:
                return value

    def replace(self, found: re.Match, back: bool = False) -> str:
        """The pseudonym of a match, or the match itself if it is no valid value."""
        kind, text = found.lastgroup, found[0]
        if kind == "phone":
            digits = re.sub(r"\D", "", text)[1:]
            return "+1" + _refilled(text[2:], f"{self.permute(kind, int(digits), 10**10, back):010d}")
        if kind == "address":
            parts = [int(part) for part in text.split(".")]
            if max(parts) > 255:
                return text
            value = self.permute(kind, int.from_bytes(bytes(parts), "big"), 2**32, back)
            return ".".join(map(str, value.to_bytes(4, "big")))
        year, month, day = (text.split("-") if kind == "iso" else re.split(r"[./]", text)[::-1])
        try:
            number = (date(int(year), int(month), int(day)) - FIRST_DAY).days
        except ValueError:
            return text
        if not 0 <= number < DAYS:
            return text
        other = FIRST_DAY + timedelta(self.permute("date", number, DAYS, back))
        return _refilled(text, other.strftime("%Y%m%d" if kind == "iso" else "%d%m%Y"))

    def card(self, text: str, back: bool = False) -> str:
        """The pseudonym of a valid card number."""
        digits = new = re.sub(r"\D", "", text)
        while True:  # a longer number that does not start with a valid one of 16 digits gets another such number
            body = f"{self.permute('card', int(new[:-1]), 10 ** (len(new) - 1), back):0{len(new) - 1}d}"
            new = body + _check_digit(body)
            if _valid(new[:16]) == _valid(digits[:16]):
                return _refilled(text, new)

    def rewrite(self, text: str, back: bool = False) -> tuple[str, int]:
        """The text with pseudonyms, and how many values were replaced.

        Card numbers are also found among other numbers. There, about one in ten
        pseudonyms makes another valid number with its neighbours if these are
        grouped like a card's digits; ``back`` may then take the wrong one.
        """
        count = 0

        def replace(found: re.Match) -> str:
            nonlocal count
            if found.lastgroup == "card":
                run, out, at = found[0], [], 0
                for start, end in _cards(run):
                    new = self.card(run[start:end], back)
                    count += new != run[start:end]
                    out += [_DATE.sub(replace, run[at:start]), new]
                    at = end
                return "".join([*out, _DATE.sub(replace, run[at:])])
            new = self.replace(found, back)
            count += new != found[0]
            return new

        return _FOUND.sub(replace, text), count


def _refilled(text: str, digits: str) -> str:
    """The text with its digits replaced in order."""
    left = iter(digits)
    return re.sub(r"\d", lambda _: next(left), text)


def _check_digit(body: str) -> str:
    """The last digit of a card number by Luhn's rule."""
    doubled = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(body)))
    return str(-sum(value - 9 * (value > 9) for value in doubled) % 10)


def _valid(digits: str) -> bool:
    return _check_digit(digits[:-1]) == digits[-1]


def _cards(run: str) -> list[tuple[int, int]]:
    """Where the valid card numbers lie in a run of digit groups, in order.

    A number is made of whole groups and has 13 to 19 digits. Common groupings go
    first, then longer numbers. Groups of one or two digits count only if the run
    is nothing but the number, or tables of small numbers would be full of cards.
    """
    groups, found = [group.span() for group in re.finditer(r"\d+", run)], []
    for i, (start, _) in enumerate(groups):
        digits, lengths = "", ()
        for a, end in groups[i:i + 19]:
            digits, lengths = digits + run[a:end], (*lengths, end - a)
            if len(digits) > 19:
                break
            if len(digits) >= 13 and (min(lengths) > 2 or end - start == len(run)) and _valid(digits):
                found.append((len(lengths) > 1 and lengths not in CARD_GROUPS, -len(digits), start, end))
    taken, chosen = bytearray(len(run)), []
    for _, _, start, end in sorted(found):
        if not any(taken[start:end]):
            taken[start:end] = b"\1" * (end - start)
            chosen.append((start, end))
    return sorted(chosen)


def pseudonymise(documents: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The documents with pseudonyms in their texts and their number in ``n_replaced``.

    Invalid values (a card number that fails its check digit, a 30 February) stay.
    Null and empty texts stay as they are, with 0 replaced; an existing ``n_replaced``
    is overwritten; all other columns and repeated rows stay.
    """
    @F.pandas_udf("struct<text: string, n: int>")
    def rewrite(column: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = Pseudonyms(key)
        for part in column:
            yield pd.DataFrame([names.rewrite(one) if one is not None else (None, 0) for one in part], columns=["text", "n"])

    found = documents.withColumn("_new", rewrite(F.col(text)))
    return found.withColumn(text, F.col("_new.text")).withColumn("n_replaced", F.col("_new.n")).drop("_new")


def private_values(spark: SparkSession, root: str, key: bytes = b"example key: pass a secret of your own") -> DataFrame:
    """All documents with their identifying numbers and dates under pseudonyms."""
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key)
