"""Change rates and visits against their definitions, and known rates found again."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pricetrail import schemas
from pricetrail.plans import rechecks


def test_likeliest_rate_has_the_highest_likelihood():
    rng = np.random.default_rng(1)
    for _ in range(20):
        stayed, gaps = rng.exponential(20, rng.integers(0, 6)), rng.exponential(9, rng.integers(1, 6))
        found = rechecks.likeliest_rates(np.array([stayed.sum()]), np.zeros(len(gaps), int), gaps, np.ones(len(gaps)))[0]

        def likelihood(rate, stayed=stayed, gaps=gaps):
            return -rate * (1 + stayed.sum()) + np.log(-np.expm1(-rate * gaps)).sum()
        assert likelihood(found) >= max(likelihood(found * (1 + step)) for step in (-0.5, -1e-3, 1e-3, 1.0))


def test_known_rates_are_found(spark):
    """Made-up pages whose prices change at known rates, visited at uneven times."""
    rng, start = np.random.default_rng(2), dt.datetime(2025, 3, 1)
    data = []
    for page, rate in enumerate([0.02, 0.1, 0.3] * 3):
        times = np.cumsum(rng.exponential(3, 1500))
        changes = np.cumsum(rng.exponential(1 / rate, int(times[-1] * rate * 2) + 50))
        for time in times:
            price = 100.0 + np.searchsorted(changes, time)
            data += [("S", "p", float(price), None, "$", None, 0.0, "", f"/{page}", start + dt.timedelta(days=float(time)))]
    rates = {row.url: row.rate for row in rechecks.change_rates(spark.createDataFrame(data, schemas.OBSERVATION)).collect()}
    for page, rate in enumerate([0.02, 0.1, 0.3] * 3):
        assert abs(rates[f"/{page}"] / rate - 1) < 0.25


def test_budget_is_spent_where_it_adds_most(spark, sf0001):
    rows = rechecks.recheck_plan(spark, sf0001).toPandas()
    rate, plan = rows["rate"].to_numpy(), rows["visits_per_day"].to_numpy()
    assert np.isclose(plan.sum(), 0.1 * len(rows), rtol=1e-6)
    assert (plan[rate == 0] == 0).all() and ((rate > 0) == (rows["changes"] > 0)).all()
    some = plan > 0
    x = rate[some] / plan[some]
    added = (1 - np.exp(-x) * (1 + x)) / rate[some]
    assert np.ptp(added) < 1e-5 * added.max()
    # The first visit to a page left out would add no more than the last one to the others.
    assert (1 / rate[(rate > 0) & ~some] <= added.min() * (1 + 1e-6)).all()


def test_nothing_to_plan(spark):
    moment = dt.datetime(2025, 3, 1)
    same = [("S", "p", 5.0, None, "$", None, 0.0, "", "/a", moment + dt.timedelta(days=day)) for day in (0, 1, 1, 4)]
    rows = rechecks.plan_rechecks(spark.createDataFrame(same, schemas.OBSERVATION)).collect()
    assert [tuple(row) for row in rows] == [("/a", 3, 0, 0.0, 0.0)]
    assert rechecks.plan_rechecks(spark.createDataFrame([], schemas.OBSERVATION)).count() == 0
