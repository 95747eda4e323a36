"""Readings written by ``write_landing`` read back exactly, whatever the text."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions import epoch_to_timestamp
from tidemark.sources import read_landing, write_landing

# Text likely to break CSV: separators, quotes, edge spaces, other scripts.
_ALPHABET = st.sampled_from(list(',"\' ;#\\\tab0Z9éß东京ж') + [" "])
_TEXT = st.one_of(st.none(), st.text(_ALPHABET, min_size=1, max_size=12))
_ROW = st.tuples(
    _TEXT,
    st.integers(min_value=0, max_value=2_000_000_000),
    st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
    _TEXT,
)


def _blank_to_null(text):
    # An empty field reads as NULL, so only non-empty text can survive as text.
    return None if text is None or text == "" else text


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(_ROW, min_size=1, max_size=60))
def test_write_then_read_is_exact(spark, tmp_path_factory, rows):
    df = spark.createDataFrame(rows, "AssetNumber string, EventTs long, Value double, Description string")
    df = df.withColumn("EventDate", epoch_to_timestamp("EventTs"))
    out = str(tmp_path_factory.mktemp("rt") / "landing")
    write_landing(df, out, rows_per_file=7)
    back = read_landing(spark, out).collect()
    expected = sorted(
        ((_blank_to_null(a), t, v, _blank_to_null(d)) for a, t, v, d in rows), key=repr
    )
    got = sorted(((r["AssetNumber"], r["Ts"], r["Value"], r["Description"]) for r in back), key=repr)
    assert got == expected
    for r in back:
        day = dt.datetime.fromtimestamp(r["Ts"], dt.timezone.utc).date()
        assert (r["year"], r["month"], r["day"]) == (day.year, day.month, day.day)
