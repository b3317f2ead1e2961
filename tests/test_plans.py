"""Physical plan shape of the batch jobs: no Python in the hot path, no single-partition steps."""

import contextlib
import io

import pytest

from halyard.plans import climate, events, market, posts
from tests.conftest import data_dir

BATCH_JOBS = [
    market.intraday_volatility, market.overnight_volatility, market.period_return, market.period_return_lenient,
    market.monthly_returns, market.best_symbol_per_month, market.top_monthly_returns, market.symbol_risk_return,
    market.quote_validation_report, market.approx_daily_range_quantiles, market.symbol_max_drawdown,
    events.event_unwrap, events.flatten_schedule, events.confirmed_by_city, events.waitlist_by_city,
    events.flatten_reservations, events.event_feed_validation, events.nest_schedule, events.nest_reservations,
    events.event_nest_strict, events.city_slot_totals, events.schedule_cost_by_city,
    climate.station_parse, climate.observation_parse, climate.observation_quality_report,
    climate.observations_with_clusters, climate.cluster_sizes, climate.cluster_profile, climate.eligible_clusters,
    climate.seasonal_amplitude, climate.cluster_features, climate.seasonal_features, climate.observation_split,
    climate.seasonal_fit_quadratic, climate.seasonal_fit_harmonic, climate.station_monthly_climate,
    climate.approx_cluster_temperature_quantiles,
    posts.extract_hashtags, posts.india_posts, posts.post_sentiment, posts.sentiment_by_hashtag,
    posts.post_lateness_report, posts.approx_distinct_hashtags_hourly, posts.approx_top_hashtags_hourly,
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_plan_stays_in_the_jvm_and_parallel(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan


def test_top_k_plans_as_distributed_top_k(spark):
    plan = _plan(market.top_monthly_returns(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(market.period_return(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(dt)" in plan or "In(dt" in plan
    plan = _plan(events.flatten_reservations(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<body:string>" in plan
