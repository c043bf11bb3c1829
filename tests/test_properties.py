"""Property tests: Spark expressions against plain-Python references on
generated inputs (one DataFrame per generated batch)."""

import decimal
import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from daymart.functions import classify as C
from daymart.functions import rules as R
from daymart.functions.casts import strict_cast
from daymart.functions.keys import surrogate_key

FRAGMENTS = sorted({w for _, ws in R.CATEGORY_GROUP_RULES for w in ws} | set(R.PERISHABLE_KEYWORDS)
                   | {w for _, ws, _ in R.UNIT_TYPE_RULES for w in ws} | {"&", " ", "_", "x", "é", "Ä", "100"})


def mixed_case(s):
    return st.sampled_from([s, s.upper(), s.title()])


texts = st.one_of(
    st.none(),
    st.lists(st.sampled_from(FRAGMENTS).flatmap(mixed_case), min_size=0, max_size=4).map("".join),
)


def first_match(text, rule_list, default):
    if text is None:
        return default
    t = text.lower()
    for label, words in rule_list:
        if any(w in t for w in words):
            return label
    return default


def unit_reference(text):
    if text is None:
        return R.UNIT_TYPE_DEFAULT
    t = text.lower()
    for label, must, must_not in R.UNIT_TYPE_RULES:
        if any(w in t for w in must) and not any(w in t for w in must_not):
            return label
    return R.UNIT_TYPE_DEFAULT


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(texts, min_size=1, max_size=60))
def test_product_classifiers_match_reference(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    out = df.select(
        "i", C.category_group(F.col("x")).alias("g"), C.is_perishable(F.col("x")).alias("p"),
        C.unit_type(F.col("x")).alias("u"),
    ).collect()
    for r in out:
        v = values[r["i"]]
        assert r["g"] == first_match(v, R.CATEGORY_GROUP_RULES, R.CATEGORY_GROUP_DEFAULT)
        assert r["p"] == (v is not None and any(w in v.lower() for w in R.PERISHABLE_KEYWORDS))
        assert r["u"] == unit_reference(v)


@SETTINGS
@given(parts=st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=12)), st.one_of(st.none(), st.text(max_size=12))),
                      min_size=1, max_size=40))
def test_surrogate_key_matches_hashlib(spark, parts):
    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    df = spark.createDataFrame(parts, schema)
    got = [r[0] for r in df.select(surrogate_key(F.col("a"), F.col("b"))).collect()]
    want = [None if a is None or b is None else hashlib.md5((a + b).encode("utf-8")).hexdigest() for a, b in parts]
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(min_value=-10**9, max_value=10**9).map(lambda n: n / 1000), min_size=1, max_size=60))
def test_decimal_cast_rounds_half_away_from_zero(spark, values):
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("x", DoubleType())]))
    got = [r[0] for r in df.select(strict_cast(F.col("x"), "decimal(10,2)", "x")).collect()]
    want = [decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP) for v in values]
    assert got == want
