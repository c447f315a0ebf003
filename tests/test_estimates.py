"""Sketches against exact answers; learned jobs against held-out accuracy."""

from __future__ import annotations

import os

import pytest
from beatline.plans import estimates
from beatline.plans.stations import station_points


@pytest.fixture(scope="module")
def small():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, "sf0.01")


def test_income_crime_correlation_matches_numpy(spark, small):
    import numpy as np

    from beatline.plans.questions import community_crime_profile

    rows = [
        (r.income_per_capita, r.crimes_per_capita)
        for r in community_crime_profile(spark, small).collect()
        if r.income_per_capita is not None and r.crimes_per_capita is not None
    ]
    got = estimates.income_crime_correlation(spark, small).collect()[0]
    x, y = np.array([a for a, _ in rows]), np.array([b for _, b in rows])

    def ranks(v):
        order = v.argsort()
        r = np.empty(len(v))
        r[order] = np.arange(1, len(v) + 1)
        for u in np.unique(v):
            r[v == u] = r[v == u].mean()
        return r

    assert got.n_communities == len(rows)
    assert got.pearson_r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert got.spearman_rho == pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1], abs=1e-9)
