"""Surrogates keep kind, look, distinctness and coreference. All personal data here is made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from trigram_lm.llm.surrogates import made_up_name, permuted_digits, permuted_word, pseudonymize


def replaced(spark, *texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, digits string")
    return [r.text for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_permutations_keep_values_apart(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    done = [r[0] for r in numbers.select(permuted_digits(F.col("v"), "k")).collect()]
    assert sorted(done) == [f"{i:03}" for i in range(1000)]
    words = [a + b + c for a in "abcdefghij" for b in "xyzé" for c in "0123456789"]
    done = [r[0] for r in spark.createDataFrame([(w,) for w in words], "v string").select(permuted_word(F.col("v"), "k")).collect()]
    assert len(set(done)) == len(words) and all(re.fullmatch("[a-z][a-zß-ÿ][0-9]", w) for w in done)


def test_kinds_and_looks(spark):
    text = "a.b1@mail.test.com +1 (980) 555-6268 4716 1234 1234 1234 10.1.2.3 123-45-6789 DE89370400440532013000."
    (new,) = replaced(spark, text)
    assert re.fullmatch(
        r"[a-z]\.[a-z]\d@[a-z]+\.[a-z]+\.[a-z]+\.example \+1 \(\d{3}\) \d{3}-\d{4} \d{4} \d{4} \d{4} \d{4} \d+\.\d+\.\d+\.\d+ \d{3}-\d{2}-\d{4} DE\w{20}\.", new
    )
    assert not set(text.split()) & set(new.split()) - {"+1"}


def test_phone_formats_and_scripts_of_addresses(spark):
    phones = ["+33 1 23 45 67 89", "+34 612 34 56 78", "555 123 4567"]
    users = ["почта", "ταχυδρομος", "דואר", "żółć", "电子邮件", "전자우편"]
    new = replaced(spark, *phones, *[f"{u}@x.org" for u in users])
    for old, made in zip(phones, new):
        assert old != made and re.sub(r"\d", "0", old) == re.sub(r"\d", "0", made)
    for old, made in zip(users, new[3:]):
        user = made.split("@")[0]
        assert len(user) == len(old) and user.isalnum() and sum(a == b for a, b in zip(old, user)) < len(old) / 2 + 1 and user != old


def test_one_value_has_one_surrogate(spark):
    new = replaced(spark, "(980) 555-6268", "+1 980-555-6268", "X@Y.COM", "x@y.com", "4111111111111111", "4111-1111-1111-1111")
    digits = [re.sub(r"\D", "", t)[-10:] for t in new]
    assert digits[0] == digits[1] and new[2].lower() == new[3] and new[2] != new[3]
    assert new[4] == new[5].replace("-", "")


def test_names_follow_gender_script_and_person(spark):
    new = replaced(spark, "Mrs Jane Doe met Mr. Doe and Mr John Smith.", "Госпожа Анна Петрова", "Herr Doe")
    found = re.fullmatch(r"Mrs (\w+na) (\w+) met Mr\. (\w+) and Mr (\w+ron) (\w+)\.", new[0])
    assert found and found[2] == found[3] != found[5] and new[2] == f"Herr {found[2]}"
    assert re.fullmatch("Госпожа [а-яА-Я]+на [а-яА-Я]+", new[1])


def test_later_mentions_and_titles_without_gender(spark):
    new = replaced(spark, "Mrs Anna Weber called. Weber said Anna's key is Weber's; write to Weber@x.org.", "Frau Dr. Weber, Prof. Ito", "Weber@x.org")
    found = re.fullmatch(r"Mrs (\w+) (\w+) called\. (\w+) said (\w+)'s key is (\w+)'s; write to (\S+)\.", new[0])
    assert found and found[2] == found[3] == found[5] != "Weber" and found[1] == found[4] != "Anna" and found[6] == new[2]
    assert re.fullmatch(rf"Frau Dr\. {found[2]}, Prof\. (?!Ito)\w+", new[1])
    docs = spark.createDataFrame([(1, "Dr Jane Doe met Doe. They left.")], "doc_id long, text string")
    assert pseudonymize(docs, "k").first().n_replaced == 2


def test_made_up_names_never_meet(spark):
    letters = "abcdefghijklmnopqrstuvwxyz"
    names = [(f"{a.upper()}{b}{c}", g) for a in letters for b in letters for c in "aeklm" for g in ("", "f", "m")]
    made = spark.createDataFrame(names, "name string, gender string").select("name", made_up_name(F.col("name"), F.col("gender"), "k").alias("new"))
    made = made.collect()
    assert len({r.new for r in made}) == len(names) and all(r.new != r["name"] for r in made)


def test_surrogates_do_not_depend_on_the_corpus(spark):
    alone = replaced(spark, "Mrs Weber called")
    assert replaced(spark, "Mrs Weber called", *[f"Mr W{a}ber" for a in "aeiou"])[0] == alone[0]


def test_country_codes_stay(spark):
    new = replaced(spark, "+33 1 23 45 67 89", "01 23 45 67 89", "+33123456789", "+420 601 234 567", "06 12 34 56 78")
    assert new[0].startswith("+33 ") and new[3].startswith("+420 ") and new[4].startswith("0") and new[4] != "06 12 34 56 78"
    digits = [re.sub(r"\D", "", t) for t in new]
    assert digits[0] == digits[2] == "33" + digits[1][1:]


def test_accounts_and_addresses_in_other_forms(spark):
    new = replaced(spark, "DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "anna@почта.рф", "a@müller.de")
    assert new[0] == new[1].replace(" ", "") != "DE89370400440532013000" and [len(x) for x in new[1].split()] == [4, 4, 4, 4, 4, 2]
    assert "почта" not in new[2] and "müller" not in new[3] and new[2].endswith(".example")


def test_a_key_is_needed_and_a_column_makes_way(spark):
    docs = spark.createDataFrame([(1, "1.2.3.4", 7)], "doc_id long, text string, n_replaced long")
    assert pseudonymize(docs, "k").columns == ["doc_id", "text", "n_replaced"] and pseudonymize(docs, "k").first().n_replaced == 1
    with pytest.raises(ValueError):
        pseudonymize(docs, "")


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (None, "1.2.3.4"), (2, ""), (2, "")], "doc_id long, text string")
    assert sorted(r.n_replaced for r in pseudonymize(docs, "k").collect()) == [0, 0, 0, 1]
    assert replaced(spark, "version 2.0, 12 items, a1b2c3, 300.1.1.1 and 3.14") == ["version 2.0, 12 items, a1b2c3, 300.1.1.1 and 3.14"]
    assert pseudonymize(docs.limit(0), "k").count() == 0
