"""Publication-date parsing agrees with the plain-Python parser on generated date-like text."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute
from topicfolio.functions.dates import parse_publication_date

digits = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
year = st.integers(min_value=1000, max_value=2999).map(str)
time_part = st.one_of(
    st.just(""), st.just("T10:00:00Z"),
    st.builds(lambda h, m: f"T{h}:{m}", digits, digits),
    st.builds(lambda h, m, s: f"T{h}:{m}:{s}.123+01:00", digits, digits, digits),
)
date_like = st.one_of(
    year,
    st.builds(lambda y, m: f"{y}-{m}", year, digits),
    st.builds(lambda y, m, d, t: f"{y}-{m}-{d}{t}", year, digits, digits, time_part),
    st.builds(lambda y, m, d: f"{y}{m}{d}", year, digits, digits),
    st.builds(lambda y, m, d: f"{y}-{int(m)}-{int(d)}", year, digits, digits),
    st.text(alphabet="0123456789-T:Z ./abc\n", max_size=14),
    st.builds(lambda y, m, d: f"{y}-{m}-{d}\n", year, digits, digits),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(date_like, min_size=50, max_size=300))
def test_parse_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_publication_date(F.col("t")).alias("d")).collect()]
    assert got == [brute.parse_date(t) for t in texts]


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet="abcXYZéÉøß_-' 0123456789/.", max_size=20), min_size=20, max_size=200))
def test_fallback_label_matches_python_title(spark, ids):
    from topicfolio.functions.text import concept_fallback_label

    df = spark.createDataFrame([(i,) for i in ids], "i string")
    got = [r.l for r in df.select(concept_fallback_label(F.col("i")).alias("l")).collect()]
    assert got == [i.split("/")[-1].replace("_", " ").title() for i in ids]
