"""Market jobs over the ``quotes`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns the job's result as a
DataFrame.  The default period is the full 2023-2024 history of the feed.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from halyard.operators import market
from halyard.sources.quotes import read_quote_folder
from halyard.sources.tables import job_folder, read_table, work_root

PERIOD_START = "2023-01-02"
PERIOD_END = "2024-12-31"


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.clean_quotes(read_table(spark, data_dir, "quotes"))


def ingest_quote_files(spark: SparkSession, csv_folder: str, table: str, mode: str = "errorifexists") -> DataFrame:
    """Load per-symbol CSV files, clean them and write the quote table.

    Returns the written table read back, so later queries start from the
    materialised Parquet instead of re-parsing text.  ``mode="overwrite"``
    replaces the table of an earlier run.
    """
    raw = read_quote_folder(spark, csv_folder)
    market.clean_quotes(raw).write.mode(mode).parquet(table)
    return spark.read.parquet(table)


def quote_ingest_from_folder(spark: SparkSession, csv_folder: str) -> DataFrame:
    table = posixpath.join(job_folder(spark, "quote_ingest", csv_folder), "quotes_clean")
    return ingest_quote_files(spark, csv_folder, table, mode="overwrite")


def intraday_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.intraday_volatility(clean(spark, data_dir))


def overnight_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.overnight_volatility(clean(spark, data_dir))


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.period_return(clean(spark, data_dir), PERIOD_START, PERIOD_END)


def period_return_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.period_return(clean(spark, data_dir), PERIOD_START, PERIOD_END, lenient=True)


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.monthly_returns(clean(spark, data_dir))


def best_symbol_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.best_per_month(market.monthly_returns(clean(spark, data_dir)))


def top_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_monthly_returns(market.monthly_returns(clean(spark, data_dir)), 100)


def symbol_risk_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.symbol_risk_return(clean(spark, data_dir), PERIOD_START, PERIOD_END)


def symbol_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.market_beta(market.adjusted_returns(clean(spark, data_dir)))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold each month the ten best symbols of the month before."""
    work_root(spark)  # checkpoints need its folder
    return market.momentum_backtest(market.monthly_returns(clean(spark, data_dir)).checkpoint())


def quote_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.quote_validation_report(read_table(spark, data_dir, "quotes"))


def approx_daily_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.daily_range_quantiles(clean(spark, data_dir))


def symbol_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.max_drawdown(clean(spark, data_dir))


# Expected-result SQL (DuckDB dialect, tables as views named after the inputs) stating
# what the market jobs return; the test suite compares each job against it.
CLEAN_QUOTES_SQL = """
SELECT DISTINCT symbol, dt, open, high, low, close, adj_close, volume FROM quotes
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
  AND adj_close IS NOT NULL AND volume IS NOT NULL
  AND NOT (isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close) OR isnan(volume))
"""

INTRADAY_VOLATILITY_SQL = f"""
WITH c AS ({CLEAN_QUOTES_SQL})
SELECT symbol, avg(CASE WHEN open <> 0 THEN 100.0 * abs(high - low) / open END) AS volatility_pct
FROM c GROUP BY symbol ORDER BY volatility_pct DESC NULLS LAST, symbol
"""

OVERNIGHT_VOLATILITY_SQL = f"""
WITH c AS ({CLEAN_QUOTES_SQL}),
p AS (SELECT symbol, close, lead(open) OVER (PARTITION BY symbol ORDER BY dt) AS next_open FROM c)
SELECT symbol, avg(CASE WHEN close <> 0 THEN 100.0 * abs(close - next_open) / close END) AS volatility_pct
FROM p GROUP BY symbol ORDER BY volatility_pct DESC NULLS LAST, symbol
"""

_PERIOD_LEGS_SQL = f"""
WITH c AS ({CLEAN_QUOTES_SQL})
SELECT symbol,
       max(CASE WHEN dt = DATE '{PERIOD_START}' THEN open END) AS start_open,
       max(CASE WHEN dt = DATE '{PERIOD_END}' THEN close END) AS end_close
FROM c WHERE dt IN (DATE '{PERIOD_START}', DATE '{PERIOD_END}') GROUP BY symbol
"""

PERIOD_RETURN_SQL = f"""
WITH l AS ({_PERIOD_LEGS_SQL})
SELECT symbol, start_open AS base_price, end_close - start_open AS profit,
       CASE WHEN start_open <> 0 THEN 100.0 * (end_close - start_open) / start_open END AS profit_pct
FROM l WHERE start_open IS NOT NULL AND end_close IS NOT NULL
ORDER BY profit_pct DESC NULLS LAST, symbol
"""

PERIOD_RETURN_LENIENT_SQL = f"""
WITH l AS ({_PERIOD_LEGS_SQL})
SELECT symbol, coalesce(start_open, 0.0) AS base_price,
       coalesce(end_close, 0.0) - coalesce(start_open, 0.0) AS profit,
       CASE WHEN coalesce(start_open, 0.0) <> 0
            THEN 100.0 * (coalesce(end_close, 0.0) - start_open) / start_open END AS profit_pct
FROM l ORDER BY profit_pct DESC NULLS LAST, symbol
"""

MONTHLY_RETURNS_SQL = f"""
WITH c AS ({CLEAN_QUOTES_SQL}),
b AS (SELECT symbol, strftime(dt, '%Y-%m') AS month, min(dt) AS d0, max(dt) AS d1 FROM c GROUP BY 1, 2),
m AS (SELECT b.month, b.symbol,
             max(CASE WHEN c.dt = b.d0 THEN c.open END) AS base_price,
             max(CASE WHEN c.dt = b.d1 THEN c.close END) AS last_close
      FROM b JOIN c ON c.symbol = b.symbol AND c.dt IN (b.d0, b.d1) GROUP BY 1, 2)
SELECT month, symbol, base_price, last_close - base_price AS profit,
       CASE WHEN base_price <> 0 THEN 100.0 * (last_close - base_price) / base_price END AS profit_pct
FROM m
"""

BEST_SYMBOL_PER_MONTH_SQL = f"""
SELECT month, symbol, base_price, profit, profit_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY profit_pct DESC NULLS LAST, symbol) AS rn
  FROM ({MONTHLY_RETURNS_SQL})) WHERE rn = 1 ORDER BY month
"""

TOP_MONTHLY_RETURNS_SQL = f"""
SELECT month, symbol, base_price, profit, profit_pct FROM ({MONTHLY_RETURNS_SQL})
WHERE profit_pct IS NOT NULL ORDER BY profit_pct DESC, symbol, month LIMIT 100
"""

SYMBOL_RISK_RETURN_SQL = f"""
SELECT i.symbol, i.volatility_pct AS intraday_pct, o.volatility_pct AS overnight_pct,
       p.base_price, p.profit, p.profit_pct
FROM ({INTRADAY_VOLATILITY_SQL}) i
LEFT JOIN ({OVERNIGHT_VOLATILITY_SQL}) o USING (symbol)
LEFT JOIN ({PERIOD_RETURN_SQL}) p USING (symbol)
ORDER BY i.symbol
"""

QUOTE_VALIDATION_REPORT_SQL = """
WITH g AS (
  SELECT symbol, dt, open, high, low, close, adj_close, volume, count(*) AS copies,
         (open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL OR volume IS NULL
          OR isnan(open) OR isnan(high) OR isnan(low) OR isnan(close) OR isnan(adj_close) OR isnan(volume))
           AS incomplete
  FROM quotes GROUP BY ALL)
SELECT symbol, CAST(sum(copies) AS BIGINT) AS raw_rows,
       CAST(sum(CASE WHEN incomplete THEN copies ELSE 0 END) AS BIGINT) AS incomplete_rows,
       CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(count(*) FILTER (WHERE NOT incomplete AND open = 0) AS BIGINT) AS zero_open_rows,
       CAST(count(*) FILTER (WHERE NOT incomplete) AS BIGINT) AS clean_rows,
       min(dt) FILTER (WHERE NOT incomplete) AS first_dt,
       max(dt) FILTER (WHERE NOT incomplete) AS last_dt
FROM g GROUP BY symbol
"""

SYMBOL_MAX_DRAWDOWN_SQL = f"""
WITH c AS ({CLEAN_QUOTES_SQL}),
p AS (SELECT symbol, dt, close,
             max(close) OVER (PARTITION BY symbol ORDER BY dt, open, high, low, close, adj_close, volume
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak FROM c),
d AS (SELECT symbol, dt, CASE WHEN peak <> 0 THEN 100.0 * (close - peak) / peak END AS dd FROM p)
SELECT symbol, min(dd) + 0.0 AS max_drawdown_pct, arg_min(dt, (dd, dt)) AS trough_dt
FROM d WHERE dd IS NOT NULL GROUP BY symbol
"""

SYMBOL_MARKET_BETA_SQL = f"""
WITH d AS (SELECT symbol, dt, max(adj_close) AS price FROM ({CLEAN_QUOTES_SQL}) GROUP BY ALL),
r AS (SELECT symbol, dt, price / nullif(lag(price) OVER (PARTITION BY symbol ORDER BY dt), 0) - 1 AS r FROM d),
m AS (SELECT symbol, r, avg(r) OVER (PARTITION BY dt) AS m FROM r),
s AS (SELECT symbol, count(r) AS days, covar_pop(r, m) AS c, var_pop(m) FILTER (WHERE r IS NOT NULL) AS vm, var_pop(r) AS vr
      FROM m GROUP BY symbol)
SELECT symbol, days, CASE WHEN days > 1 AND vm >= 1e-15 THEN c / vm END AS beta,
       CASE WHEN days > 1 AND vm >= 1e-15 AND vr >= 1e-15 THEN c / sqrt(vm * vr) END AS correlation
FROM s
"""

MOMENTUM_BACKTEST_SQL = f"""
WITH r AS ({MONTHLY_RETURNS_SQL}),
h AS (SELECT month, lag(month) OVER (ORDER BY month) AS chosen_in,
             coalesce(avg(profit_pct), 0) AS market_pct FROM r GROUP BY month),
p AS (SELECT month, symbol FROM r WHERE profit_pct IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY month ORDER BY profit_pct DESC, symbol) <= 10),
e AS (SELECT h.month, h.market_pct, count(p.symbol) AS picks,
             coalesce(avg(CASE WHEN p.symbol IS NOT NULL THEN coalesce(r.profit_pct, 0) END), 0) AS strategy_pct
      FROM h LEFT JOIN p ON p.month = h.chosen_in LEFT JOIN r ON r.month = h.month AND r.symbol = p.symbol
      WHERE h.chosen_in IS NOT NULL GROUP BY ALL)
SELECT month, picks, strategy_pct, market_pct, product(1 + strategy_pct / 100) OVER (ORDER BY month) AS strategy_growth,
       product(1 + market_pct / 100) OVER (ORDER BY month) AS market_growth
FROM e ORDER BY month
"""
