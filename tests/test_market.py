import datetime as dt

import pytest
from pyspark.sql import functions as F

from halyard.operators import market
from halyard.plans import market as jobs
from halyard.sources.quotes import QUOTE_SCHEMA, read_quote_folder, write_quote_folder
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("intraday_volatility", jobs.INTRADAY_VOLATILITY_SQL, True),
    ("overnight_volatility", jobs.OVERNIGHT_VOLATILITY_SQL, True),
    ("period_return", jobs.PERIOD_RETURN_SQL, True),
    ("period_return_lenient", jobs.PERIOD_RETURN_LENIENT_SQL, True),
    ("monthly_returns", jobs.MONTHLY_RETURNS_SQL, False),
    ("best_symbol_per_month", jobs.BEST_SYMBOL_PER_MONTH_SQL, True),
    ("top_monthly_returns", jobs.TOP_MONTHLY_RETURNS_SQL, True),
    ("symbol_risk_return", jobs.SYMBOL_RISK_RETURN_SQL, True),
    ("quote_validation_report", jobs.QUOTE_VALIDATION_REPORT_SQL, False),
    ("symbol_max_drawdown", jobs.SYMBOL_MAX_DRAWDOWN_SQL, False),
    ("symbol_market_beta", jobs.SYMBOL_MARKET_BETA_SQL, False),
    ("momentum_backtest", jobs.MOMENTUM_BACKTEST_SQL, True),
]


# Symbols with two different clean rows on one date have no defined "next" row.
AMBIGUOUS_SQL = f"SELECT DISTINCT symbol FROM ({jobs.CLEAN_QUOTES_SQL}) GROUP BY symbol, dt HAVING count(*) > 1"
PAIRED = {"overnight_volatility", "symbol_risk_return", "symbol_max_drawdown"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_against_sql(spark, scale, name, sql, ordered):
    d = data_dir(scale)
    con = duck(d)
    df = getattr(jobs, name)(spark, d)
    if name in PAIRED:
        skip = [r[0] for r in con.execute(AMBIGUOUS_SQL).fetchall()]
        df = df.where(~F.col("symbol").isin(skip))
        sql = f"SELECT * FROM ({sql}) WHERE symbol NOT IN ({AMBIGUOUS_SQL})"
    assert_same(df, con, sql, ordered=ordered)


def _fixture(spark):
    # Made-up quotes covering a dropped missing day, one-row months, a symbol
    # missing the period start or end, a zero open and an exact repeat.
    rows = """AAA,2019-01-01,100,105,95,100,99,1000
AAA,2019-01-31,110,121,99,120,119,1000
AAA,2019-10-27,,,,,,
AAA,2019-12-02,150,165,135,160,159,1000
AAA,2019-12-31,200,240,140,180,179,1000
AAA,2019-12-31,200,240,140,180,179,1000
BBB,2019-01-01,50,55,45,50,50,500
BBB,2019-01-31,50,60,50,60,60,500
BBB,2019-12-31,60,90,60,75,75,500
CCC,2019-12-31,10,12,9,11,11,100
DDD,2019-01-01,20,22,18,20,20,100
DDD,2020-01-02,25,30,25,30,30,100
EEE,2019-06-03,0,2,0,1,1,0"""
    data = []
    for line in rows.splitlines():
        f = line.split(",")
        nums = [float(x) if x else None for x in f[2:]]
        data.append((f[0], dt.date.fromisoformat(f[1]), *nums))
    return spark.createDataFrame(data, QUOTE_SCHEMA)


def test_fixture_volatility_and_period(spark):
    clean = market.clean_quotes(_fixture(spark))
    intra = {r.symbol: r.volatility_pct for r in market.intraday_volatility(clean).collect()}
    assert intra["AAA"] == pytest.approx(25.0) and intra["BBB"] == pytest.approx(30.0)
    assert intra["CCC"] == pytest.approx(30.0) and intra["DDD"] == pytest.approx(20.0)
    assert intra["EEE"] is None
    over = {r.symbol: r.volatility_pct for r in market.overnight_volatility(clean).collect()}
    assert over["AAA"] == pytest.approx(20.0) and over["BBB"] == pytest.approx(0.0)
    assert over["CCC"] is None and over["DDD"] == pytest.approx(25.0) and over["EEE"] is None
    strict = {r.symbol: (r.profit, r.base_price, r.profit_pct) for r in
              market.period_return(clean, "2019-01-01", "2019-12-31").collect()}
    assert strict == {"AAA": (80.0, 100.0, 80.0), "BBB": (25.0, 50.0, 50.0)}
    lenient = {r.symbol: (r.profit, r.base_price, r.profit_pct) for r in
               market.period_return(clean, "2019-01-01", "2019-12-31", lenient=True).collect()}
    assert lenient["CCC"] == (11.0, 0.0, None)
    assert lenient["DDD"] == (-20.0, 20.0, -100.0)
    assert "EEE" not in lenient


def test_fixture_monthly_and_best(spark):
    monthly = market.monthly_returns(market.clean_quotes(_fixture(spark)))
    pct = {(r.symbol, r.month): r.profit_pct for r in monthly.collect()}
    assert pct[("AAA", "2019-01")] == pytest.approx(20.0)
    assert pct[("AAA", "2019-12")] == pytest.approx(20.0)
    assert pct[("BBB", "2019-12")] == pytest.approx(25.0)
    assert pct[("CCC", "2019-12")] == pytest.approx(10.0)
    assert pct[("DDD", "2019-01")] == pytest.approx(0.0)
    assert pct[("DDD", "2020-01")] == pytest.approx(20.0)
    assert pct[("EEE", "2019-06")] is None
    best = [(r.month, r.symbol) for r in market.best_per_month(monthly).collect()]
    assert best == [("2019-01", "AAA"), ("2019-06", "EEE"), ("2019-12", "BBB"), ("2020-01", "DDD")]
    top = market.top_monthly_returns(monthly, 3).collect()
    assert [(r.symbol, r.month) for r in top] == [("BBB", "2019-12"), ("AAA", "2019-01"), ("AAA", "2019-12")]


def test_quantiles_within_rank_bound(spark):
    d = data_dir("sf0.01")
    clean = jobs.clean(spark, d)
    got = {r.symbol: r for r in jobs.approx_daily_range_quantiles(spark, d).collect()}
    ratio = (100 * F.abs(F.col("high") - F.col("low")) / F.col("open"))
    vals = (clean.where("open > 0").groupBy("symbol")
            .agg(F.sort_array(F.collect_list(ratio)).alias("v")).collect())
    for r in vals:
        n = len(r.v)
        g = got[r.symbol]
        assert g.n_days == n
        for q, est in ((0.5, g.range_p50), (0.95, g.range_p95)):
            ranks = [i + 1 for i, x in enumerate(r.v) if x == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_csv_round_trip(spark, scratch_dir):
    d = data_dir("odd")
    quotes = spark.read.parquet(f"{d}/quotes.parquet")
    folder = f"{scratch_dir}/quote_csv"
    write_quote_folder(quotes, folder)
    back = read_quote_folder(spark, folder)
    assert back.schema == QUOTE_SCHEMA
    assert sorted(market.clean_quotes(back).collect()) == sorted(market.clean_quotes(quotes).collect())
    # Loading every file twice leaves the clean table unchanged.
    twice = back.unionByName(read_quote_folder(spark, folder))
    assert market.clean_quotes(twice).count() == market.clean_quotes(quotes).count()


def test_monthly_compat(spark):
    monthly = market.monthly_returns(market.clean_quotes(_fixture(spark)), compat=True)
    pct = {(r.symbol, r.month): r.profit_pct for r in monthly.collect()}
    assert pct[("BBB", "12")] == pytest.approx(125.0)
    assert pct[("CCC", "12")] == pytest.approx(110.0)
    assert pct[("DDD", "01")] == pytest.approx(50.0)
    assert pct[("AAA", "01")] == pytest.approx(20.0)


def test_combine_and_views(spark):
    from halyard.sources.tables import combine, register_views

    # Made-up frames with the same columns in different order.
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k int, v string")
    b = spark.createDataFrame([("x", 1), ("y", 2)], "v string, k int")
    assert combine([a, b]).count() == 4
    assert combine([a, b], distinct=True).count() == 2
    register_views(spark, {"combined_view": combine([a, b])})
    assert spark.sql("SELECT count(*) AS n FROM combined_view").first().n == 4


def test_command_line_runner(spark, scratch_dir):
    from halyard import cli

    assert "market.best_symbol_per_month" in cli.jobs() and "posts.post_sentiment" in cli.jobs()
    out = f"{scratch_dir}/cli_best"
    cli.main(["best_symbol_per_month", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == jobs.best_symbol_per_month(spark, data_dir("sf0.001")).count()
    with pytest.raises(Exception):
        cli.main(["best_symbol_per_month", data_dir("sf0.001"), out])


def test_momentum_without_partners(spark):
    # Made-up months: B is missing in February, nobody has a percentage in March.
    rows = [("2024-01", "A", 10.0), ("2024-01", "B", 20.0), ("2024-02", "A", -100.0), ("2024-03", "A", None), ("2024-04", "A", 5.0)]
    found = market.momentum_backtest(spark.createDataFrame(rows, "month string, symbol string, profit_pct double"), picks=1).collect()
    assert [tuple(r) for r in found] == [
        ("2024-02", 1, 0.0, -100.0, 1.0, 0.0), ("2024-03", 1, 0.0, 0.0, 1.0, 0.0), ("2024-04", 0, 0.0, 5.0, 1.0, 0.0)]


def test_beta_of_still_and_single_symbols(spark):
    # Made-up prices: A doubles each day, B stands still, C has one day, D restarts from 0.
    days = [dt.date(2024, 1, 30), dt.date(2024, 1, 31), dt.date(2024, 2, 1), dt.date(2024, 2, 5)]
    prices = {"A": [1, 2, 4, 16], "B": [5, 5, 5, 5], "C": [3], "D": [1, 0, 7, 7]}
    rows = [(s, d, float(p)) for s, own in prices.items() for d, p in zip(days, own)]
    returns = market.adjusted_returns(spark.createDataFrame(rows, "symbol string, dt date, adj_close double"))
    assert sorted(r.daily for r in returns.where("symbol = 'A' and daily is not null").collect()) == [1, 1, 3]
    found = {r.symbol: r for r in market.market_beta(returns).collect()}
    assert {s: r.days for s, r in found.items()} == {"A": 3, "B": 3, "C": 0, "D": 2}
    assert found["C"].beta is None and found["B"].beta == 0 and found["B"].correlation is None and (found["A"].beta, found["A"].correlation) == pytest.approx((2, 0.75**0.5))
