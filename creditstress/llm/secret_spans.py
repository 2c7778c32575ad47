"""Spans of secrets in text: keys by their form, passwords by what guessing them would cost.

Assigned keys, access keys and long hexadecimal strings are found by pattern.
Values that stand in a credential's place, such as after ``passphrase:``, are
secrets only if they are hard to guess: ``password: changeme`` is an example in
a manual, not a leak. The cost of a guess is that of the cheapest way to cut a
value into common words, dates, repeats, keyboard walks and random characters.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "credential")

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{32,}")

#: Words that announce a credential, in lower case.
CONTEXTS = ("password", "passwd", "passphrase", "passcode", "pwd", "secret", "token", "api_key", "apikey", "api key", "credential", "bearer")
CREDENTIAL = re.compile(
    rf"""(?:{"|".join(CONTEXTS)})s?["']?(?:\x20*[:=]\x20*|\x20is\x20(?=["']))(?:"([^"\n]{{6,}})"|'([^'\n]{{6,}})'|([^\s"',;<>]{{6,}}))""",
    re.IGNORECASE | re.ASCII,
)

#: Words that people put into passwords, the commonest first.
PASSWORD_WORDS = (
    "password", "admin", "welcome", "login", "secret", "letmein", "monkey", "dragon", "master", "love", "hello", "test",
    "user", "pass", "changeme", "change", "example", "default", "guest", "root", "token", "key", "your", "my", "the", "here",
    "me", "please", "enter", "new", "old", "temp", "demo", "sample", "foo", "bar", "baz", "shadow", "sunshine", "princess",
    "football", "baseball", "soccer", "hockey", "superman", "batman", "trustno", "iloveyou", "summer", "winter", "spring",
    "autumn", "monday", "friday", "january", "michael", "jennifer", "jordan", "thomas", "daniel", "andrew", "charlie",
    "ashley", "access", "server", "system", "public", "private", "service", "database", "null", "none", "true", "false",
    "string", "value", "placeholder", "required", "forgot", "reset", "correct", "horse", "battery", "staple", "computer",
    "internet", "freedom", "whatever", "cookie", "cheese", "pepper", "ginger", "flower", "purple", "orange", "silver",
    "golden", "black", "white", "green", "happy", "lucky", "magic", "mother", "father", "family", "house", "money",
)
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
#: Bits of a guess from which a value counts as a secret: over ten billion guesses.
SECRET_BITS = 34.0


def _neighbours() -> set[tuple[str, str]]:
    """Pairs of keys that touch on a keyboard, each row half a key to the right of the one above."""
    at = {key: (row, column + row / 2) for row, keys in enumerate(KEYBOARD_ROWS) for column, key in enumerate(keys)}
    near = {(a, b) for a in at for b in at if a != b and abs(at[a][0] - at[b][0]) <= 1 and abs(at[a][1] - at[b][1]) <= 1}
    return near | {(a, b) for row in ("abcdefghijklmnopqrstuvwxyz", "0123456789") for a, b in (*zip(row, row[1:]), *zip(row[1:], row))}


NEIGHBOURS = _neighbours()
DATE = re.compile(
    r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])$"
    r"|(?:0?[1-9]|[12]\d|3[01])([-/.]?)(?:0?[1-9]|1[0-2])\2(?:(?:19|20)\d\d|\d\d)$|(?:19|20)\d\d$"
)


def character_bits(character: str) -> float:
    """Bits of a random character of the same class."""
    if character.isdigit():
        return math.log2(10)
    return math.log2(26) if character.isalpha() else math.log2(33)


def guess_bits(value: str, ranks: dict[str, int], enough: float = math.inf) -> float:
    """Bits of the cheapest guess of ``value``: the minimum over all ways to cut it into segments.

    ``ranks`` gives each known word (lower case) its place among the commonest.
    A segment costs one bit for its kind besides its own bits. Guesses of ``enough``
    bits are not followed further; if no cheaper one is left, the result is infinite.
    """
    lower = value.lower()
    longest = max(map(len, ranks), default=0)
    best = [0.0] + [math.inf] * len(value)
    reached = 0
    # Where the repeats of a unit began and end, by the unit's length and place.
    repeats: dict[tuple[int, int], tuple[int, int]] = {}
    for start in range(len(value)):
        if start > reached:
            return math.inf
        so_far = best[start]
        if so_far >= enough:
            continue

        def offer(end: int, bits: float) -> None:
            nonlocal reached
            if so_far + bits < min(best[end], enough):
                best[end] = so_far + bits
                reached = max(reached, end)

        offer(start + 1, character_bits(value[start]))
        for end in range(start + 2, min(len(value), start + longest) + 1):
            if rank := ranks.get(lower[start:end]):
                offer(end, 1 + math.log2(rank + 1) + (value[start:end] != lower[start:end]))
        for end in range(start + 4, min(len(value), start + 10) + 1):
            if DATE.match(value[start:end]):
                offer(end, 1 + math.log2(365 * 100))
        end = start + 1
        while end < len(value) and (end - start) / 2 < enough and (lower[end - 1], lower[end]) in NEIGHBOURS:
            end += 1
            if end - start >= 3:
                offer(end, 1 + math.log2(47) + (end - start) / 2)
        for unit in range(1, min(8, (len(value) - start) // 2) + 1):
            first, last = repeats.get((unit, start % unit), (0, 0))
            # Repeats counted from an earlier start are as cheap for every end.
            if start < last and so_far >= best[first] + math.log2((start - first) / unit / 2 + 1):
                continue
            end = start + unit
            if value.startswith(value[start:end], end):
                own = sum(map(character_bits, value[start:end]))
                while value.startswith(value[start : start + unit], end):
                    end += unit
                    offer(end, 1 + own + math.log2((end - start) // unit))
                repeats[unit, start % unit] = start, end
    return best[-1]


def secret_finder(words: Iterable[str] = PASSWORD_WORDS, bits: float = SECRET_BITS) -> Callable[[str], list[tuple[str, int, int]]]:
    """A function from a text to its spans (kind, start, end) in code points, ordered by start and kind."""
    ranks: dict[str, int] = {}
    for word in words:
        ranks.setdefault(word.lower(), len(ranks) + 1)
    short_cost = lru_cache(100_000)(lambda value: guess_bits(value, ranks, bits))

    def cost(value: str) -> float:
        return short_cost(value) if len(value) <= 200 else guess_bits(value, ranks, bits)

    def find(text: str) -> list[tuple[str, int, int]]:
        spans = [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
        if "AKIA" in text:
            spans += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
        lower = text.lower()
        if any(context in lower for context in CONTEXTS):
            spans += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
            spans += [("credential", *m.span(m.lastindex)) for m in CREDENTIAL.finditer(text) if cost(m[m.lastindex]) >= bits]
        return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))

    return find


def secret_spans(text: Column, words: Iterable[str] = PASSWORD_WORDS, bits: float = SECRET_BITS) -> Column:
    """Array of (kind, start, end) of all secrets in a text column; null texts count as empty.

    The whole text is searched. ``start`` and ``end`` count code points, the end
    is exclusive. Spans of one kind don't overlap; those of different kinds may.
    """
    words = tuple(words)

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def find(texts: pd.Series) -> pd.Series:
        spans = secret_finder(words, bits)
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in spans(t)] if t else [])

    return find(text)


def find_secrets(docs: DataFrame, words: Iterable[str] = PASSWORD_WORDS, bits: float = SECRET_BITS) -> DataFrame:
    """One row per row of ``docs`` with doc_id and its ``secrets``; repeated rows and clean texts stay, other columns go."""
    return docs.select("doc_id", secret_spans(F.col("text"), words, bits).alias("secrets"))
