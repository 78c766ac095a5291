"""Property tests: operators against plain-Python statements of the same rules,
on random inputs built by Hypothesis (one Spark job per example)."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeworks.operators import nested, protect

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

# Text made of letters, punctuation and many kinds of white space, including the separators.
ALPHABET = st.sampled_from(list("aZé,.!-") + [" ", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d",
                                               "\x1e", "\x1f", "\x85", "\xa0", " ", "　", " "])
TEXTS = st.lists(st.text(ALPHABET, max_size=40), min_size=1, max_size=12)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=10))
def test_suffix_mask_is_python_slice(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.name for r in protect.mask_suffix(df, "name").collect()]
    assert got == [None if n is None else "****" + n[-5:] for n in names]


ROW = st.tuples(
    st.integers(-2**40, 2**40),
    st.tuples(st.one_of(st.none(), st.text(max_size=5)),
              st.tuples(st.decimals(min_value=-10**6, max_value=10**6, places=3, allow_nan=False),
                        st.one_of(st.none(), st.integers(-5, 5)))),
    st.one_of(st.none(), st.text(max_size=5)),
)


@SETTINGS
@given(st.lists(ROW, min_size=1, max_size=8))
def test_flatten_then_rebuild_is_identity(spark, rows):
    schema = "a bigint, s struct<x: string, t: struct<y: decimal(20,3), z: int>>, `w.v` string"
    rows = [(a, (x, (Decimal(y).quantize(Decimal("0.001")), z)), w) for a, (x, (y, z)), w in rows]
    df = spark.createDataFrame(rows, schema)
    back = nested.rebuild_nested(nested.flatten_leaves(df), df.schema)
    assert back.collect() == df.collect()


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=8)), min_size=1, max_size=8))
def test_transform_keeps_array_shape(spark, values):
    df = spark.createDataFrame([([(str(i), v) for i, v in enumerate(values)],), (None,), ([],)],
                               "c array<struct<kind: string, value: string>>")
    out = nested.transform_paths(df, ["c.value"], F.upper).collect()
    assert [(e.kind, e.value) for e in out[0].c] == [(str(i), None if v is None else v.upper())
                                                       for i, v in enumerate(values)]
    assert out[1].c is None and out[2].c == []
