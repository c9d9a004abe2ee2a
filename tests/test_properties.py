"""Property test: exact quantiles equal NumPy's linear interpolation,
however finely a pass cuts the values, for columns with repeats, nulls and constant values."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kirana.operators.quantiles import exact_quantiles

values = st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float),
                            st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.sampled_from([2, 3, 7, 1024]))
def test_exact_quantiles_match_numpy(spark, xs, parts):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    probs = [0.0, 0.25, 0.5, 0.95, 1.0]
    got = exact_quantiles(df, ["x"], probs, parts=parts)["x"]
    present = [x for x in xs if x is not None]
    if not present:
        assert got == [None] * len(probs)
    else:
        assert np.allclose(got, np.quantile(present, probs), rtol=1e-12, atol=1e-9)
