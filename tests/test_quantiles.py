"""Exact distributed quantiles against NumPy's linear interpolation."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from medsupply.operators.quality import exact_quantiles

values = st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(groups=st.lists(values, min_size=1, max_size=4))
def test_exact_quantiles_match_numpy(spark, groups):
    rows = [(f"g{i}", float(v) / 4) for i, vs in enumerate(groups) for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["q"] for r in exact_quantiles(df, ["g"], [0.0, 0.25, 0.5, 0.75, 1.0]).collect()}
    for i, vs in enumerate(groups):
        arr = np.array(vs, dtype=float) / 4
        for p in (0.0, 0.25, 0.5, 0.75, 1.0):
            assert abs(got[(f"g{i}", p)] - np.quantile(arr, p)) < 1e-9


def test_profile_fences_example(spark):
    from decimal import Decimal

    from medsupply.operators.quality import numeric_profile

    cols = "dataset string, QUANTITY decimal(38,6)"
    df = spark.createDataFrame([("EPD", Decimal(v)) for v in (0, 125, 1000, 4447, 20000)] + [("EPD", None)], cols)
    r = numeric_profile(df, ["QUANTITY"]).collect()[0]
    assert (r["q1"], r["median"], r["q3"]) == (125.0, 1000.0, 4447.0)
    assert (r["lower_fence"], r["upper_fence"]) == (-6358.0, 10930.0)
    assert r["outliers"] == 1 and r["outlier_pct"] == 20.0
