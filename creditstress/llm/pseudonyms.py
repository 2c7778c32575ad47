"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, social security numbers, network addresses and
dates are permuted with a key inside their own format by a Feistel network. The
same value becomes the same pseudonym in every document, so records stay
linked, and different values stay different. Values that fail the checks of
their kind are left as they are. Mail addresses have no bounded format; they
become a keyed name.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditstress.llm.common import let

#: Session setting that holds the secret key.
PSEUDONYM_KEY = "creditstress.pseudonym.key"

MAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
ADDRESS = rf"(?<![\w.]){OCTET}(?:\.{OCTET}){{3}}(?![\w]|\.\d)"
DATE = r"(?<![\w/.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w/]|[.-]\d)"
SOCIAL_SECURITY = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
CARD = r"(?<!\w)\d(?:[ -]?\d){12,18}(?!\w)"
#: Ways to read a card number where other digits may stand next to it, the likeliest first; the last only where digits begin.
CARD_READINGS = (
    r"(?<!\w)(?=(\d{13,19}(?!\w)|\d{4}([ -])\d{4}\2\d{4}\2\d{4}(?!\w)|\d{4}[ -]\d{6}[ -]\d{5}(?!\w)))",
    r"(?<!\w)(?=(\d{4}([ -])\d{4}\2\d{4}\2\d{4}\2\d{3}(?!\w)))",
    rf"(?<!\d[ -])(?=({CARD}))",
)
NORTH_AMERICAN = r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
#: The digit groups of an international number after its first.
MORE_GROUPS = r"(?:[ -]?\d{2,4}){1,3}"
INTERNATIONAL = rf"\+\d{{1,3}}[ -]?(?:\(\d{{1,4}}\)[ -]?)?\d{{2,4}}{MORE_GROUPS}"
PHONE = rf"(?<![\w+])(?:{NORTH_AMERICAN}|{INTERNATIONAL})(?!\w)"
PERSONAL = "|".join((MAIL, ADDRESS, DATE, SOCIAL_SECURITY, PHONE))

DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "MM/dd/yyyy", "dd/MM/yyyy")
#: Dates are permuted among those of 1900 to 2099: 73,049 days, which is 17 times 4,297.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)
ROUNDS = 10


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, kind: str) -> Column:
    """Permute the pairs of a number below ``left_size`` and one below ``right_size``; a struct (left, right).

    In turn, each part is shifted by a keyed hash of the other. Every round can
    be undone, so no two pairs share a result. All parts must be below 10^9.
    """

    def shift(half: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, F.lit(kind), turn.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turn(parts: Column, i: Column) -> Column:
        first = F.struct(((parts.left + shift(parts.right, i, left_size)) % left_size).alias("left"), parts.right.alias("right"))
        second = F.struct(parts.left.alias("left"), ((parts.right + shift(parts.left, i, right_size)) % right_size).alias("right"))
        return F.when(i % 2 == 0, first).otherwise(second)

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Permute strings of 2 to 18 digits among those of the same length."""

    def permuted(value: Column) -> Column:
        half = F.floor(F.length(value) / 2).cast("int")
        rest = F.length(value) - half

        def ten_to(power: Column) -> Column:
            return F.rpad(F.lit("1"), power + 1, "0").cast("long")

        parts = feistel(F.left(value, half).cast("long"), F.right(value, rest).cast("long"), ten_to(half), ten_to(rest), key, kind)
        return let(parts, lambda p: F.concat(F.lpad(p.left.cast("string"), half, "0"), F.lpad(p.right.cast("string"), rest, "0")))

    return let(digits, permuted)


def fill_in(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits``, in turn; the other characters stay."""

    def character(i: Column) -> Column:
        own = F.substring(form, i, F.lit(1))
        seen = F.length(F.regexp_replace(F.left(form, i), r"\D", ""))
        return F.when(own.rlike("[0-9]"), F.substring(digits, seen, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), character), "")


def card_pseudonym(value: Column, digits: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last is chosen so that the checksum holds again."""

    def checked(start: Column) -> Column:
        last = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: F.call_function("luhn_check", F.concat(start, d)))
        return F.concat(start, F.get(last, F.lit(0)))

    new = let(permute_digits(F.left(digits, F.length(digits) - 1), key, "card"), checked)
    return let(new, lambda n: fill_in(value, n))


def phone_pseudonym(value: Column, digits: Column, key: Column) -> Column:
    """The last ten digits are permuted, or all but one of a shorter number; a country code before them stays."""
    moved = F.least(F.lit(10), F.greatest(F.length(digits) - F.when(value.startswith("+"), 1).otherwise(0), F.lit(2)))
    new = F.concat(F.left(digits, F.length(digits) - moved), permute_digits(F.right(digits, moved), key, "phone"))
    return let(new, lambda n: fill_in(value, n))


def address_pseudonym(value: Column, key: Column) -> Column:
    """The 32 bits of the address are permuted."""

    def permuted(o: Column) -> Column:
        parts = feistel(F.get(o, 0) * 256 + F.get(o, 1), F.get(o, 2) * 256 + F.get(o, 3), F.lit(65536), F.lit(65536), key, "address")
        octets = (lambda p: F.floor(p.left / 256), lambda p: p.left % 256, lambda p: F.floor(p.right / 256), lambda p: p.right % 256)
        return let(parts, lambda p: F.concat_ws(".", *(octet(p).cast("string") for octet in octets)))

    return let(F.split(value, r"\.").cast("array<long>"), permuted)


def date_pseudonym(value: Column, key: Column) -> Column:
    """Valid dates from 1900 to 2099 are permuted among themselves and written as before; others stay."""
    left_size, right_size = map(F.lit, DAY_PARTS)

    def written(form: str) -> Callable[[Column], Column]:
        def moved(day: Column) -> Column:
            parts = feistel(F.floor(day / right_size), day % right_size, left_size, right_size, key, "date")
            new = let(parts, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p.left * right_size + p.right).cast("int")))
            return F.when((day >= 0) & (day < DAY_PARTS[0] * DAY_PARTS[1]), F.date_format(new, form))

        return moved

    days = [
        let(F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date")), written(form))
        for form in DATE_FORMATS
    ]
    return F.coalesce(*days, value)


def mail_pseudonym(value: Column, key: Column) -> Column:
    """A keyed name at a reserved domain; addresses that differ in case only are one."""
    return F.concat(F.lit("user-"), F.left(F.sha2(F.concat_ws(":", key, F.lit("mail"), F.lower(value)), 256), F.lit(16)), F.lit("@example.org"))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found value, or the value itself if it fails the checks of its kind."""

    def whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    def by_digits(digits: Column) -> Column:
        return (
            F.when(whole(SOCIAL_SECURITY), let(permute_digits(digits, key, "social security"), lambda n: fill_in(value, n)))
            .when(whole(CARD), F.when(F.call_function("luhn_check", digits), card_pseudonym(value, digits, key)).otherwise(value))
            .when(F.length(digits) >= 7, phone_pseudonym(value, digits, key))
            .otherwise(value)
        )

    return (
        F.when(value.contains("@"), mail_pseudonym(value, key))
        .when(whole(ADDRESS), address_pseudonym(value, key))
        .when(whole(DATE), date_pseudonym(value, key))
        .otherwise(let(F.regexp_replace(value, r"\D", ""), by_digits))
    )


def personal_pattern(text: Column) -> Column:
    """The pattern of all personal data in ``text``: card numbers by their digits, the rest by form.

    Only a checksum tells where a card number ends among other digits. So every
    reading is tried, and those that pass it become part of the pattern.
    """

    def cards(reading: str) -> Column:
        valid = F.filter(F.regexp_extract_all(text, F.lit(reading), F.lit(1)), lambda v: F.call_function("luhn_check", F.regexp_replace(v, r"\D", "")))
        return let(F.array_distinct(valid), lambda v: F.when(F.size(v) > 0, F.concat(F.lit(r"(?<!\w)(?:"), F.array_join(v, "|"), F.lit(r")(?!\w)"))))

    def joined(shaped: Column) -> Column:
        # An international number ends where a card number begins.
        groups = F.concat(F.lit("(?:[ -]?(?!"), shaped, F.lit(r")\d{2,4}){1,3}"))
        return F.concat_ws("|", shaped, long, F.coalesce(F.replace(F.lit(PERSONAL), F.lit(MORE_GROUPS), groups), F.lit(PERSONAL)), other)

    shaped, long, other = map(cards, CARD_READINGS)
    return let(shaped, joined)


def pseudonymised(text: Column, key: Column) -> Column:
    """Text with its personal data replaced; null stays null."""

    def rebuilt(pattern: Column) -> Column:
        found = F.regexp_extract_all(text, F.concat(F.lit("("), pattern, F.lit(")")), F.lit(1))
        between = F.split(text, pattern, -1)
        pairs = F.arrays_zip(between.alias("text"), F.transform(found, lambda v: pseudonym(v, key)).alias("value"))
        return F.array_join(F.transform(pairs, lambda p: F.concat(p["text"], F.coalesce(p["value"], F.lit("")))), "")

    return F.when(text.rlike(f"{PERSONAL}|{CARD}"), let(personal_pattern(text), rebuilt)).otherwise(text)


def session_key(spark: SparkSession) -> str:
    """The secret key that the session sets in ``PSEUDONYM_KEY``, or a new one that nobody knows."""
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced under ``key``.

    All rows and other columns stay; ``n_chars``, if there is one, follows the
    new text. Whoever holds the key can compute the pseudonym of a value, so keep
    it secret, and use one key for all documents that should stay linked. It
    comes from a table of its own, so plans and logs don't show it.
    """
    if not key:
        raise ValueError("the key of pseudonyms is empty")
    secret = docs.sparkSession.createDataFrame([(key,)], "key string").scalar()
    keyed = docs.withColumn("_pseudonym_key", secret)
    changed = keyed.withColumn("text", pseudonymised(keyed["text"], keyed["_pseudonym_key"])).drop("_pseudonym_key")
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed
