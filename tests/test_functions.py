import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.functions.text import double_from_text
from tidemark.functions import (
    asset_number_value,
    epoch_to_date_key,
    epoch_to_timestamp,
    epoch_to_utc_date,
    safe_identifier,
    utc_date,
    utc_hour_start,
)


@pytest.fixture
def far_zone(spark):
    """Run under a session zone with a half-hour offset, to prove UTC results."""
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


def _one(spark, expr, value, schema="x long"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize(
    "seconds, key",
    [(1569974399, 20191001), (1569974400, 20191002), (0, 19700101), (-1, 19691231), (None, None)],
)
def test_date_key_is_utc_whatever_the_session_zone(spark, far_zone, seconds, key):
    assert _one(spark, epoch_to_date_key(F.col("x")), seconds) == key


def test_utc_date_and_hour_ignore_session_zone(spark, far_zone):
    row = (
        spark.createDataFrame([(1569974399,)], "x long")
        .select(
            epoch_to_utc_date("x").alias("d"),
            utc_date(epoch_to_timestamp("x")).alias("d2"),
            F.unix_seconds(utc_hour_start(epoch_to_timestamp("x"))).alias("h"),
        )
        .first()
    )
    assert row["d"] == dt.date(2019, 10, 1) == row["d2"]
    assert row["h"] == 1569974399 - 1569974399 % 3600


def test_out_of_range_seconds_give_null_not_error(spark):
    assert _one(spark, epoch_to_timestamp("x"), 99_999_999_999_999) is None
    assert _one(spark, epoch_to_date_key("x"), 99_999_999_999_999) is None


@pytest.mark.parametrize(
    "text, value",
    [
        ("15820", 15820),
        ("015820", 15820),
        (" 15820 ", 15820),
        ("+15820", 15820),
        ("-7", -7),
        ("#15820", None),
        ("", None),
        (None, None),
        ("x", None),
        ("1.5", None),
        ("99999999999999999999999", None),
    ],
)
def test_asset_number_value(spark, text, value):
    assert _one(spark, asset_number_value("x"), text, "x string") == value


@pytest.mark.parametrize(
    "login, namespace",
    [
        ("a.b--c@x.org", "a_b_c_x_org"),
        (" x@y ", "_x_y_"),
        ("A__B", "A_B"),
        ("jörg", "j_rg"),
        ("东京", "_"),
        ("plain", "plain"),
    ],
)
def test_safe_identifier(spark, login, namespace):
    # Logins are made up for the test.
    assert _one(spark, safe_identifier("x"), login, "x string") == namespace


# Field text drawn from number characters and what Java's parser also takes:
# padding (ASCII, control and Unicode spaces), names, suffixes, hex, other digits.
_PIECES = list("0123456789+-.eE xXpPdDfFNaIny\t\x01\x0b") + ["\u2003", "\u00a0", "１", "٣", "Infinity", "NaN", "0x1p3"]
_FIELD = st.lists(st.sampled_from(_PIECES), max_size=6).map("".join)


def _expected_double(text):
    import re

    pattern = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return float(text) if text is not None and re.fullmatch(pattern, text) else None


def _expected_long(text):
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**63) <= value < 2**63 else None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(st.one_of(st.none(), _FIELD), min_size=1, max_size=500))
def test_number_rules_match_a_plain_reading_of_them(spark, texts):
    from tidemark.functions import double_from_text, integer_from_text

    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", double_from_text("t").alias("d"), integer_from_text("t").alias("i")).collect()
    for row in got:
        assert row["d"] == _expected_double(row["t"]), row["t"]
        assert row["i"] == _expected_long(row["t"]), row["t"]


def test_number_too_large_for_a_double_is_null(spark):
    rows = spark.createDataFrame([("1e400",), ("-1e400",), ("1.5e300",)], "t string").select(double_from_text("t").alias("r"))
    assert [r["r"] for r in rows.collect()] == [None, None, 1.5e300]
