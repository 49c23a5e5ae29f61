"""The email cleaning and syntax check against a plain-Python statement of the same rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from access_audit.functions import emails

PY_PATTERN = re.compile(emails.EMAIL_PATTERN.replace(r"\z", r"\Z"))

# Characters that matter to the rules, plus ordinary ones.
ALPHABET = list("aZ09._-+'@!") + ["\t", "\n", "\r", "\f", "\v", " ", "\u00a0", "\u2028", "\u3000", "\ufeff", "\u00e9"]


def python_rules(email):
    form = (email or "").replace("\r", "").replace("\n", "").strip(emails.FORM_STRIP_CHARS)
    norm = form.strip(emails.HANDLER_STRIP_CHARS)
    return form, norm, bool(PY_PATTERN.match(form))


@settings(max_examples=6, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=40, max_size=80))
def test_spark_rules_equal_python_rules(spark, values):
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "i int, email string")
    form = emails.form_value(F.col("email"))
    got = df.select(
        "i",
        form.alias("form"),
        emails.email_norm(form).alias("norm"),
        emails.is_valid_email(form).alias("valid"),
    ).collect()
    for row in got:
        assert (row.form, row.norm, row.valid) == python_rules(values[row.i]), repr(values[row.i])


def test_known_addresses(spark):
    cases = {
        "a@example.com": True,
        "c@localhost": True,
        "a@b-c.d": True,
        "a@-b.c": False,
        "a@b.c-": False,
        "a@@b.c": False,
        "a b@c.d": False,
        "a@b.": False,
        "no-at-sign": False,
        "x@" + "a" * 63 + ".com": True,
        "x@" + "a" * 64 + ".com": False,
        "\u00a0a@example.com": False,
        "a@example.com\u2028": False,
    }
    df = spark.createDataFrame(list(cases.items()), "email string, expected boolean")
    got = df.select("email", "expected", emails.is_valid_email(F.col("email")).alias("valid")).collect()
    assert all(r.valid == r.expected for r in got), [r.email for r in got if r.valid != r.expected]


def test_a_domain_of_very_many_labels_gets_an_answer(spark):
    emails_in = spark.createDataFrame([("a@" + "b." * 100_000 + "c",), ("a@" + "b." * 100_000,)], "email string")
    assert [r[0] for r in emails_in.select(emails.is_valid_email(F.col("email"))).collect()] == [True, False]
