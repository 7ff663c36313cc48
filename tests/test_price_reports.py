"""Price reports against plain Python over the same listings."""

import math
from collections import defaultdict
from statistics import linear_regression, median

from listingflow.plans.price_reports import depreciation_by_model, price_against_comparables
from listingflow.sources.tables import read_table


def test_price_reports(spark, small):
    rows = [r for r in read_table(spark, small, "car_listings").collect() if r.price and 0 < r.price < math.inf]
    groups, models = defaultdict(list), defaultdict(list)
    for r in rows:
        groups[r.model, r.year].append(r.price)
        if len(r.year) == 4 and r.year.isdigit():
            models[r.model].append((int(r.year), math.log(r.price)))
    found = {r.rowkey: r for r in price_against_comparables(spark, small).collect()}
    assert len(found) == len(rows)
    for r in rows:
        prices, f = groups[r.model, r.year], found[r.rowkey]
        assert f.comparables == len(prices) and math.isclose(f.median_price, median(prices)) and math.isclose(f.ratio, r.price / median(prices))
    kept = {r.model: (r.listings, r.kept_per_year) for r in depreciation_by_model(spark, small).collect()}
    expected = {m: (len(p), math.exp(-linear_regression(*zip(*p)).slope)) for m, p in models.items() if len({y for y, _ in p}) > 1}
    assert kept.keys() == expected.keys()
    assert all(kept[m][0] == n and math.isclose(kept[m][1], k, rel_tol=1e-9) for m, (n, k) in expected.items())
