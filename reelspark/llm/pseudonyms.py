"""Pseudonyms for personal data that keep its format.

Numbers and dates are checked first (check digits, ranges, the calendar). Each
valid value is then numbered within all values of its format, that number is
permuted under a secret key, and the value with the new number takes its place.
So a card number stays a valid card number, different values stay different, and
equal values stay equal in all documents, however they are punctuated.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import unicodedata
from collections.abc import Callable, Iterator
from datetime import date
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelspark.llm.common import prepare, read

DIGITS, SMALL, LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Permutation:
    """A keyed permutation of 0..size-1 for any size: a Feistel network, walked until the result is inside."""

    def __init__(self, key: bytes, rounds: int = 8):
        self.key, self.rounds = hashlib.blake2b(key).digest(), rounds

    def __call__(self, value: int, size: int, kind: str) -> int:
        half = max(1, (size - 1).bit_length() + 1 >> 1)
        width, mask = -(-half // 8), (1 << half) - 1
        while True:
            left, right = value >> half, value & mask
            for turn in range(self.rounds):
                said = f"{kind},{size},{turn},{right}".encode()
                mixed = hashlib.blake2b(said, key=self.key, digest_size=width).digest()
                left, right = right, left ^ (int.from_bytes(mixed) & mask)
            value = left << half | right
            if value < size:
                return value


@cache
def alphabet(character: str) -> str:
    """The characters that may take this one's place: those of its kind among its 256 neighbours in Unicode."""
    for own in (DIGITS, SMALL, LARGE):
        if character in own:
            return own
    first, kind = ord(character) & ~255, unicodedata.category(character)
    return "".join(c for c in map(chr, range(max(first, 128), first + 256)) if unicodedata.category(c) == kind)


def refill(text: str, characters: str) -> str:
    """Put the characters in the places of the letters and digits of text."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in text)


def spell(text: str, permute: Permutation, kind: str) -> str:
    """Permute characters, each within its own alphabet."""
    sets = [alphabet(c) for c in text]
    value, size = 0, 1
    for c, s in zip(text, sets):
        value, size = value * len(s) + s.index(c), size * len(s)
    value = permute(value, size, f"{kind} {''.join(s[0] for s in sets)}")
    out = []
    for s in reversed(sets):
        value, k = divmod(value, len(s))
        out.append(s[k])
    return "".join(reversed(out))


def luhn(digits: str) -> int:
    """The check digit that follows these digits."""
    doubled = (int(c) * (2 - k % 2) for k, c in enumerate(reversed(digits)))
    return -sum(x - 9 * (x > 9) for x in doubled) % 10


def card(text: str, permute: Permutation) -> str | None:
    """The first digit, which names the kind of card, stays; the last one is computed anew."""
    digits = re.sub(r"\D", "", text)
    if luhn(digits[:-1]) != int(digits[-1]) or len(set(digits)) == 1:
        return None
    body = digits[0] + spell(digits[1:-1], permute, "card " + digits[0])
    return refill(text, f"{body}{luhn(body)}")


def iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(c, 36)) for c in f"{account}{country}00")) % 97


def iban(text: str, permute: Permutation) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or f"{iban_check(country, account):02}" != plain[2:4]:
        return None
    account = spell(account, permute, "iban " + country)
    return refill(text, f"{country}{iban_check(country, account):02}{account}")


def address(text: str, permute: Permutation) -> str | None:
    """Internet addresses of version 4."""
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(bytes(parts)), 1 << 32, "address").to_bytes(4)))


def social(text: str, permute: Permutation) -> str | None:
    """US social security numbers: no part is 0, the first is neither 666 nor over 899."""
    area, group, serial = (int(x) for x in text.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    number = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    number, serial = divmod(permute(number, 898 * 99 * 9999, "social"), 9999)
    area, group = divmod(number, 99)
    return f"{area + 1 + (area >= 665):03}-{group + 1:02}-{serial + 1:04}"


def phone(text: str, permute: Permutation) -> str | None:
    """The country code stays."""
    code = m[0] if (m := re.match(r"\+\d{1,3}(?=\D)", text)) else ""
    digits = re.sub(r"\D", "", text[len(code):])
    if not 7 <= len(digits) <= 12:
        return None
    return code + refill(text[len(code):], spell(digits, permute, "phone " + code.lstrip("+")))


FIRST_DAY, LAST_DAY = date(1900, 1, 1).toordinal(), date(2099, 12, 31).toordinal()


def day(text: str, permute: Permutation) -> str | None:
    """Days of 1900 to 2099, written year-month-day or day/month/year."""
    parts = re.findall(r"\d+", text)
    year_first = len(parts[0]) == 4
    try:
        number = date(*map(int, parts if year_first else parts[::-1])).toordinal() - FIRST_DAY
    except ValueError:
        return None
    size = LAST_DAY - FIRST_DAY + 1
    if not 0 <= number < size:
        return None
    new = date.fromordinal(permute(number, size, "day") + FIRST_DAY).strftime("%Y%m%d")
    return refill(text, new if year_first else new[6:] + new[4:6] + new[:4])


NAME_SIGNS = "._+%-"
DOMAIN = re.compile(r"@(?:[\w-]++\.)+[^\W\d_]{2,}")
#: Longer names than the standard allows are permuted in parts, each together with its place.
LONGEST_NAME = 64


def emails(text: str) -> Iterator[tuple[int, int, int]]:
    """Where each address begins, where its @ stands and where it ends. Names are read backwards from the @."""
    end = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > end and (text[start - 1] in NAME_SIGNS or unicodedata.category(text[start - 1])[0] in "LMN"):
            start -= 1
        if start < domain.start():
            end = domain.end()
            yield start, domain.start(), end


def email(name: str, domain: str, permute: Permutation) -> str:
    """The name's letters and digits in any script are replaced; the domain stays."""
    plain = "".join(c for c in name if c not in NAME_SIGNS)
    parts = range(0, len(plain), LONGEST_NAME)
    new = iter("".join(spell(plain[k:k + LONGEST_NAME], permute, f"email {k} {domain.lower()}") for k in parts))
    return "".join(c if c in NAME_SIGNS else next(new) for c in name) + domain


KINDS: dict[str, tuple[str, Callable[[str, Permutation], str | None]]] = {
    "iban": (r"\b[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b", iban),
    "phone": (r"(?:(?<!\w)\+\d{1,3}[ .-]?)?(?<!\w)\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\w)"
              r"|(?<!\w)\+\d{1,3}(?:[ .-]\d{2,4}){2,4}(?![\w])|(?<![\w.-])\d{3}(?P<p>[ .-])\d{3}(?P=p)\d{4}(?![\w-])", phone),
    "day": (r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d(?P<d>[./])\d\d(?P=d)\d{4})(?![\w/-])", day),
    "social": (r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", social),
    "address": (r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", address),
    "card": (r"(?<!\w)(?:\d{13,19}|\d{4}(?P<c>[ -])\d{4}(?P=c)\d{4}(?P=c)\d{4}|\d{4}(?P<a>[ -])\d{6}(?P=a)\d{5})(?!\w)", card),
}
"""For each kind of value other than e-mail addresses: where it may stand, and its pseudonym, which is None if the value isn't valid."""


VALUES = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in KINDS.items()))
HINT = re.compile(r"[0-9@]")


class Pseudonymizer:
    def __init__(self, key: str):
        self.permute = Permutation(key.encode())

    def replace(self, text: str | None) -> tuple[str | None, list[str]]:
        """The text with pseudonyms, and the kind of each value replaced."""
        found: list[str] = []
        if text is None or not HINT.search(text):
            return text, found

        def new(match: re.Match) -> str:
            kind = next(k for k in KINDS if match[k] is not None)
            value = KINDS[kind][1](match[0], self.permute)
            if value is None:
                return match[0]
            found.append(kind)
            return value

        parts, end = [], 0
        for start, at, after in emails(text):
            parts += [VALUES.sub(new, text[end:start]), email(text[start:at], text[at:after], self.permute)]
            found.append("email")
            end = after
        return "".join([*parts, VALUES.sub(new, text[end:])]), found


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in text; add pii_kinds, the kind of each value replaced, in order.

    Other columns stay as they are, but for one named pii_kinds, which is replaced.
    A null text stays null. Repeated rows stay, and get the same pseudonyms.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("text string, kinds array<string>")
    def replace(text: pd.Series) -> pd.DataFrame:
        own = Pseudonymizer(key)
        return pd.DataFrame([own.replace(t) for t in text], columns=["text", "kinds"])

    kept = [F.col("_new.text").alias("text") if c == "text" else F.col(c) for c in docs.columns if c != "pii_kinds"]
    return docs.withColumn("_new", replace("text")).select(*kept, F.col("_new.kinds").alias("pii_kinds"))


def session_key(spark: SparkSession) -> str:
    """The secret of the pseudonyms, from spark.reelspark.pseudonymKey.

    Where it is unset, the session draws a key of its own: values then stay
    linked within the session only.
    """
    name = "spark.reelspark.pseudonymKey"
    if not spark.conf.get(name, ""):
        spark.conf.set(name, secrets.token_hex(32))
    return spark.conf.get(name)


def pseudonymous_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The texts of all documents with pseudonyms for personal data."""
    return pseudonymize(read(spark, base_dir, "documents").select("doc_id", "text"), session_key(spark))
