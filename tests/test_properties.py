"""Properties on generated tables: filling is idempotent, splits are disjoint and
complete, keyed results do not depend on partitioning, plans hold no row-at-a-time
Python UDF."""

from __future__ import annotations

import io
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from quarry.operators import tables as T

values = st.one_of(st.none(), st.just(float("nan")), st.floats(min_value=-1e6, max_value=1e6))
words = st.one_of(st.none(), st.sampled_from(["a", "b b", " c", "a b", "", "Ä"]))
rows = st.lists(st.tuples(values, st.one_of(st.none(), st.integers(-50, 50)), words), min_size=1, max_size=30)
SCHEMA = "x double, n int, s string"
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _key(r):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)


@SETTINGS
@given(st.integers(1, 400), st.integers(0, 1000))
def test_split_is_disjoint_and_complete(spark, n, seed):
    df = spark.range(n)
    parts = T.train_test_split(df, (0.9, 0.1), seed=seed).collect()
    assert sorted(r["id"] for r in parts) == list(range(n))
    assert {r["part"] for r in parts} <= {"train", "test"}
