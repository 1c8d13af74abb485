"""Randomised checks: the fused summary equals the join of separate aggregates."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from examflow.functions.masking import mask_digits
from examflow.operators.summaries import category_counts, group_summary, join_summaries, measure_means

NAMES = st.sampled_from(["A", "B", "b", "C ", "Ç", None])
SEX = st.sampled_from(["M", "F", "m", "f", "M ", None])
SCORE = st.one_of(st.none(), st.sampled_from([0.0, 250.5, 500.0, 999.5]), st.floats(0, 1000, allow_nan=False))
ROW = st.tuples(NAMES, SEX, SCORE, SCORE)
SCHEMA = "name string, sex string, s1 double, s2 double"


def rows_of(df):
    def norm(v):
        return round(v, 6) if isinstance(v, float) and not math.isnan(v) else v

    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, max_size=40), st.integers(1, 4))
def test_fused_summary_equals_join_of_aggregates(spark, rows, partitions):
    df = spark.createDataFrame(rows, SCHEMA).repartition(partitions)
    measures = {"s1": "m1", "s2": "m2"}
    fused = group_summary(df, "name", "sex", {"M": "count_m", "F": "count_f"}, measures)
    joined = join_summaries(
        [category_counts(df, "name", "sex", {"M": "count_m", "F": "count_f"}), measure_means(df, "name", measures)],
        "name",
    )
    assert rows_of(fused) == rows_of(joined)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(0, 10**12)), max_size=30))
def test_mask_keeps_rows_and_template(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    out = [r[0] for r in df.select(mask_digits("id")).collect()]
    assert len(out) == len(ids)
    for i, m in zip(ids, out):
        assert m == (None if i is None else "*****" + str(i)[4:8] + "***")
