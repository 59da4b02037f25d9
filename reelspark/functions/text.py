"""Text functions as Spark Column expressions (JVM-side, codegen friendly).

``norm_title`` is the title key used for fuzzy title matching: decompose
Unicode (NFD), drop combining marks, map the few letters that do not decompose,
turn everything but ASCII letters and digits into spaces, collapse, trim and
lower-case. Spark has no Unicode normalisation function, so the decomposition
is precomputed once from ``unicodedata`` into a character translation table
(the rule, not a hand-written list), and combining marks are removed by a
character class generated from the same rule.
"""

from __future__ import annotations

import html
import sys
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that NFD does not decompose, with their plain spelling
# (both cases): l-stroke, o-slash, ae, oe, sharp s, d-stroke.
SPECIAL_LETTERS = {
    "ł": "l", "Ł": "L", "ø": "o", "Ø": "O", "æ": "ae", "Æ": "AE",
    "œ": "oe", "Œ": "OE", "ß": "ss", "đ": "d", "Đ": "D",
}

_ASCII_ALNUM = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")


def _strip(ch: str) -> str:
    s = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
    for k, v in SPECIAL_LETTERS.items():
        s = s.replace(k, v)
    return s


@lru_cache(maxsize=1)
def _fold_tables() -> tuple[str, str, dict[str, str], str]:
    """(from_chars, to_chars, multi-letter replacements, combining-mark class)."""
    src, dst, multi = [], [], {}
    for cp in range(0x80, 0x10000):
        ch = chr(cp)
        if 0xD800 <= cp <= 0xDFFF or unicodedata.combining(ch):
            continue
        s = _strip(ch)
        if s == ch or not s or not set(s) <= _ASCII_ALNUM:
            continue
        if len(s) == 1:
            src.append(ch)
            dst.append(s)
        else:
            multi[ch] = s
    # Ranges of code points with a non-zero canonical combining class.
    ranges, start, prev = [], None, None
    for cp in range(0, sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        if unicodedata.combining(chr(cp)):
            if start is None:
                start = cp
            elif cp != prev + 1:
                ranges.append((start, prev))
                start = cp
            prev = cp
    if start is not None:
        ranges.append((start, prev))
    cls = "[" + "".join(
        f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges) + "]"
    return "".join(src), "".join(dst), multi, cls


def norm_title(c: Column | str) -> Column:
    """Accent- and punctuation-free lower-case title key; null gives ''."""
    src, dst, multi, marks = _fold_tables()
    col = F.col(c) if isinstance(c, str) else c
    # Decomposed input is rare: only strings holding a mark pay for the long
    # generated class (every mark with a non-zero combining class is a mark).
    x = F.when(col.rlike("\\p{M}"), F.regexp_replace(col, marks, "")).otherwise(col)
    for k, v in multi.items():
        x = F.replace(x, F.lit(k), F.lit(v))
    x = F.translate(x, src, dst)
    x = F.regexp_replace(x, "[^A-Za-z0-9]+", " ")
    return F.coalesce(F.lower(F.trim(x)), F.lit(""))


def split_list(c: Column | str, pattern: str = ",") -> Column:
    """Split on a separator pattern, trim items, drop empty items; order kept.

    A null input gives an empty array.
    """
    col = F.col(c) if isinstance(c, str) else c
    parts = F.transform(F.split(col, pattern), lambda x: F.trim(x))
    return F.coalesce(F.filter(parts, lambda x: x != ""), F.array().cast("array<string>"))


def split_people(c: Column | str) -> Column:
    """People lists are separated by ',' or '|'."""
    return split_list(c, "[,|]")


def starts_with_http(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.startswith("http"), F.lit(False))


def is_blank(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isNull() | (F.trim(col) == "")


def html_unescape(c: Column | str) -> Column:
    """Decode every named and numeric character reference, once.

    Only texts with an '&' are sent to Python.
    """
    @F.pandas_udf("string")
    def decode(text: pd.Series) -> pd.Series:
        return text.map(html.unescape, na_action="ignore")

    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(decode(F.when(col.contains("&"), col)), col)


def clean_comment(c: Column | str) -> Column:
    """Comment text as the scorer and the admission rules see it.

    Entities decoded; '<...>' tags (shortest match), 'http...' tokens and
    m:ss time marks removed; every character other than a Unicode letter or
    digit, '_', white space or . , ! ? ' " removed; white space collapsed.
    """
    x = html_unescape(c)
    x = F.regexp_replace(x, "<.*?>", "")
    x = F.regexp_replace(x, "(?U)http\\S+", "")
    x = F.regexp_replace(x, "(?U)\\b\\d{1,2}:\\d{2}\\b", "")
    x = F.regexp_replace(x, "(?U)[^\\p{L}\\p{N}_\\s.,!?'\"]", "")
    x = F.regexp_replace(x, "(?U)\\s+", " ")
    return F.trim(x)


# Phrases that mark a comment as spam (compared in lower case).
SPAM_KEYWORDS = ["subscribe"]


def is_spam(c: Column | str) -> Column:
    """Spam test on the raw text: keyword, a link, shouting, or repetition."""
    col = F.col(c) if isinstance(c, str) else c
    low = F.lower(col)
    kw = F.lit(False)
    for k in SPAM_KEYWORDS:
        kw = kw | low.contains(k)
    words = F.filter(F.split(col, "(?U)\\s+"), lambda w: w != "")
    n = F.size(words)
    repetitive = (n > 10) & ((F.size(F.array_distinct(words)) / n) < 0.4)
    shouting = (F.upper(col) == col) & (F.lower(col) != col)
    return kw | col.contains("http") | shouting | repetitive


def mask_for_scoring(c: Column | str) -> Column:
    """'@name' tokens become '@user' and 'http...' tokens become 'http'."""
    col = F.col(c) if isinstance(c, str) else c
    users = F.regexp_replace(col, r"(?U)(?<!\S)@\S+", "@user")
    return F.regexp_replace(users, r"(?U)(?<!\S)http\S*", "http")


def video_id(c: Column | str) -> Column:
    """Text after the last 'v=' of a watch URL, up to the next '&'."""
    col = F.col(c) if isinstance(c, str) else c
    after = F.element_at(F.split(col, "v="), -1)
    return F.when(col.contains("v="), F.split(after, "&").getItem(0)).otherwise(col)
