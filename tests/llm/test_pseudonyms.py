"""Pseudonyms keep formats, links and checksums. All personal data here is made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from creditstress.llm.pseudonyms import PSEUDONYM_KEY, date_pseudonym, permute_digits, pseudonymise, session_key


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, value string")
    rows = pseudonymise(docs, key).orderBy("doc_id").collect()
    assert [r.value for r in rows] == ["x"] * len(texts)
    assert all(r.text is None or r.n_chars == len(r.text) for r in rows)
    return [r.text for r in rows]


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_values_keep_their_format_and_links(spark):
    card, spaced, phone, short, mail, address = replaced(
        spark, ["pay 4087441028983991.", "4087 4410 2898 3991", "+1 (286) 555-5136", "call 286-555-5136 now", "to Bob.Smith@acme.com!", "from 10.2.3.4, v1.2"])
    assert re.fullmatch(r"pay \d{16}\.", card) and luhn(card) and "4087441028983991" not in card
    assert spaced.replace(" ", "") == card[4:20] and re.fullmatch(r"\d{4} \d{4} \d{4} \d{4}", spaced)
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and re.sub(r"\D", "", phone)[1:] == re.sub(r"\D", "", short)
    assert mail.startswith("to user-") and "acme" not in mail and "Bob" not in mail
    octets = re.fullmatch(r"from (\d+)\.(\d+)\.(\d+)\.(\d+), v1\.2", address)
    assert octets and all(int(o) < 256 for o in octets.groups()) and "10.2.3.4" not in address


def test_values_side_by_side_are_all_replaced(spark):
    (text,) = replaced(spark, ["+1 (826) 555-4081 190.137.223.204 4087441028983991 +44 20 7946 0958 a@b.org"])
    shape = r"\+1 \(\d{3}\) \d{3}-\d{4} \d+\.\d+\.\d+\.\d+ \d{16} \+44 \d\d \d{4} \d{4} user-\w+@example.org"
    assert re.fullmatch(shape, text)
    assert not [v for v in ("826", "190.137", "408744", "7946", "a@b") if v in text]


def test_numbers_next_to_other_digits_are_replaced(spark):
    card, phone, other = "4111 1111 1111 1111", "286-555-5136", "286-555-5137"
    texts = [f"{card} 12/25", f"{card} 123", "4111111111111111 123", f"{card} {phone}", f"{phone} {other}", f"{phone} {card}", f"1234 {card}", f"{card} {card} 07", f"+44 20 7946 0958 {card}", f"+49 30 {card}"]
    for text, new in zip(texts, replaced(spark, texts)):
        assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", text)
        assert not [v for v in (card, card.replace(" ", ""), "1111 1111", phone, other) if v in new], new
    assert replaced(spark, texts)[0].endswith(" 12/25")


def test_keys_matter_and_results_repeat(spark):
    texts = ["4087441028983991 a@b.org"]
    assert replaced(spark, texts) == replaced(spark, texts) != replaced(spark, texts, key="other")


def test_plans_do_not_show_the_key(spark, capsys):
    docs = pseudonymise(spark.createDataFrame([(1, "a@b.org")], "doc_id long, text string"), "a-very-secret-key")
    assert docs.columns == ["doc_id", "text"]
    docs.collect()
    docs.explain("extended")
    assert "a-very-secret-key" not in capsys.readouterr().out
    with pytest.raises(ValueError):
        pseudonymise(docs, "")


def test_sessions_without_a_key_get_a_new_one(spark):
    assert len(session_key(spark)) >= 32 and session_key(spark) != session_key(spark)
    spark.conf.set(PSEUDONYM_KEY, "own")
    try:
        assert session_key(spark) == "own"
    finally:
        spark.conf.unset(PSEUDONYM_KEY)


def test_invalid_values_and_plain_texts_stay(spark):
    texts = ["4087441028983992", "2021-13-40 and 300.1.1.1", "000-12-3456", "chapter 12 of 345", "", None, "1.2.3.4.5", "a" * 200_000, "9" * 100_000]
    assert replaced(spark, texts) == texts


def test_digits_are_permuted(spark):
    for size in (2, 3):
        every = spark.range(10**size).select(F.lpad(F.col("id").cast("string"), size, "0").alias("n"))
        results = {r[0] for r in every.select(permute_digits(F.col("n"), F.lit("k"), "t")).collect()}
        assert len(results) == 10**size and all(len(n) == size for n in results)


def test_dates_are_permuted_among_real_dates(spark):
    days = spark.range(73_049).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "yyyy-MM-dd").alias("day"))
    moved = days.select("day", date_pseudonym(F.col("day"), F.lit("k")).alias("new"))
    count, least, most = moved.agg(F.count_distinct("new"), F.min("new"), F.max("new")).first()
    assert (count, least, most) == (73_049, "1900-01-01", "2099-12-31")
    one, other = replaced(spark, ["born 1980-02-29", "born 29.02.1980"])
    assert one[5:].split("-") == other[5:].split(".")[::-1]
