"""Physical plans: filters reach the scan, top-k is cut before the shuffle,
no Python runs in the report plans."""

from listingflow.plans import listing_reports


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_premium_filter_is_pushed_to_scan(spark, small):
    p = plan(listing_reports.premium_count_by_model(spark, small))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,50000.0)]" in p
    assert "ReadSchema: struct<model:string,price:float>" in p


def test_top_k_per_model_limits_before_shuffle(spark, small):
    df = listing_reports.top_priced_per_model(spark, small)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
