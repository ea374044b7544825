"""Property test: the column expressions agree with a plain Python reading of the rules."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from claimflow.functions import NULL_TOKENS, NUMERIC_PATTERN, amount_class, is_blank, to_number

NUMERIC = re.compile(NUMERIC_PATTERN, re.ASCII)

texts = st.one_of(
    st.sampled_from(NULL_TOKENS + [" ", "none", "NULL ", "1.250.000", "12d", "1e", "+", ".", "-0", "0.0"]),
    st.from_regex(r"\A[ \t]{0,2}[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?[ \t]{0,2}\Z"),
    st.text(alphabet="0123456789.,-+eE aN", max_size=8),
)


def expected(t):
    if t is None or t in NULL_TOKENS:
        return "blank", None
    if NUMERIC.match(t):
        return "numero", float(t.strip(" \t\n\r\f\v"))
    return "ilegible", None


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=150))
def test_amount_reading_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", amount_class("t").alias("c"), to_number("t").alias("n"),
                     is_blank("t").alias("b")).collect()
    for r in rows:
        cls, num = expected(r.t)
        assert r.c == cls, r.t
        assert r.b == (cls == "blank"), r.t
        if num is None:
            assert r.n is None, r.t
        else:
            assert r.n == num, r.t
