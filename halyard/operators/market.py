"""Market operators over a long quote table keyed by ``(symbol, dt)``.

Every operator takes the raw or cleaned quote table and returns a DataFrame.
Per-symbol work is expressed as grouped aggregates and symbol-partitioned
windows over one table, so the number of symbols never adds jobs or scans.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halyard.sources.quotes import QUOTE_COLUMNS

FIGURES = ["open", "high", "low", "close", "adj_close", "volume"]

MONTHLY_COLUMNS = ["month", "symbol", "base_price", "profit", "profit_pct"]


def _pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, F.lit(100.0) * numerator / denominator)


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Complete, distinct symbol-day rows.

    Rows with a NULL or NaN figure (including days without trading) are removed
    and exact repeats count once, so loading a file twice changes nothing.
    Rows with ``open = 0`` stay; the operators below skip them where they
    would divide by zero.
    """
    return quotes.select(*QUOTE_COLUMNS).dropna(how="any").dropDuplicates()


def intraday_volatility(clean: DataFrame) -> DataFrame:
    """Mean of ``100 * |high - low| / open`` per symbol, largest first.

    Rows with ``open = 0`` are left out of the mean; a symbol with only such
    rows gets NULL.  Partial aggregation runs before the shuffle.
    """
    ratio = _pct(F.abs(F.col("high") - F.col("low")), F.col("open"))
    return (
        clean.groupBy("symbol")
        .agg(F.avg(ratio).alias("volatility_pct"))
        .orderBy(F.col("volatility_pct").desc_nulls_last(), "symbol")
    )


def _bucket() -> Column:
    """Month of a quote row: the unit that splits one symbol's history across tasks."""
    return F.date_format(F.col("dt"), "yyyy-MM")


def _row_order() -> list[Column]:
    """Order of a symbol's rows: by date, rows sharing a date by their figures."""
    return [F.col("dt"), *[F.col(c) for c in FIGURES]]


def overnight_volatility(clean: DataFrame) -> DataFrame:
    """Mean of ``100 * |close - next open| / close`` per symbol, largest first.

    "Next" is the symbol's next clean trading row, not the next calendar day.
    The symbol's last row has no partner; pairs with ``close = 0`` are skipped.
    Rows sharing a date are ordered by their figures, so reruns agree.

    A symbol's history is split by month: ``lead`` runs within each
    (symbol, month) and the last row of a month takes the open of the first
    row of the symbol's next month, found from one row per month.  So even a
    symbol holding most of the rows is spread over many tasks.
    """
    rows = clean.withColumn("bucket", _bucket())
    within = Window.partitionBy("symbol", "bucket").orderBy(*_row_order())
    paired = rows.select("symbol", "bucket", "close", F.lead("open").over(within).alias("next_open"))
    firsts = rows.groupBy("symbol", "bucket").agg(F.min(F.struct(*_row_order())).alias("first"))
    by_month = Window.partitionBy("symbol").orderBy("bucket")
    carry = firsts.select("symbol", "bucket", F.lead("first.open").over(by_month).alias("carry_open"))
    joined = paired.join(carry, ["symbol", "bucket"])
    next_open = F.coalesce(F.col("next_open"), F.col("carry_open"))
    gap = _pct(F.abs(F.col("close") - next_open), F.col("close"))
    return (
        joined.groupBy("symbol")
        .agg(F.avg(gap).alias("volatility_pct"))
        .orderBy(F.col("volatility_pct").desc_nulls_last(), "symbol")
    )


def _as_date(value) -> Column:
    if isinstance(value, (_dt.date, _dt.datetime)):
        value = value.isoformat()[:10]
    return F.to_date(F.lit(value))


def period_legs(clean: DataFrame, start, end) -> DataFrame:
    """Per symbol: the open on ``start`` and the close on ``end`` (NULL when absent).

    Only the two dates are read, so the filter reaches the Parquet scan.  With
    several different rows on one date the largest open or close is used.
    """
    s, e = _as_date(start), _as_date(end)
    return (
        clean.where(F.col("dt").isin(s, e))
        .groupBy("symbol")
        .agg(
            F.max(F.when(F.col("dt") == s, F.col("open"))).alias("start_open"),
            F.max(F.when(F.col("dt") == e, F.col("close"))).alias("end_close"),
        )
    )


def period_return(clean: DataFrame, start, end, lenient: bool = False) -> DataFrame:
    """Profit and percent return from the open on ``start`` to the close on ``end``.

    By default a symbol needs rows on both dates.  ``lenient=True`` keeps a
    symbol with either date and counts the missing leg as 0, the legacy
    report form (no start row: base 0 and NULL percent; no end row: -100%).
    """
    legs = period_legs(clean, start, end)
    if lenient:
        base = F.coalesce(F.col("start_open"), F.lit(0.0))
        end_close = F.coalesce(F.col("end_close"), F.lit(0.0))
    else:
        legs = legs.where(F.col("start_open").isNotNull() & F.col("end_close").isNotNull())
        base, end_close = F.col("start_open"), F.col("end_close")
    out = legs.select(
        "symbol",
        base.alias("base_price"),
        (end_close - base).alias("profit"),
    )
    return out.withColumn("profit_pct", _pct(F.col("profit"), F.col("base_price"))).orderBy(
        F.col("profit_pct").desc_nulls_last(), "symbol"
    )


def monthly_returns(clean: DataFrame, compat: bool = False) -> DataFrame:
    """Per symbol and calendar month (``yyyy-MM``): first open to last close.

    One grouped aggregate: the earliest row's open (largest open on a tied
    date) and the latest row's close (largest close on a tied date).  A month
    with one row uses it for both legs.

    ``compat=True`` gives the legacy report form: the month key is ``MM``
    (equal months of different years merge) and a one-row month's profit is
    its whole close.
    """
    month = F.date_format(F.col("dt"), "MM" if compat else "yyyy-MM")
    first = F.min(F.struct(F.col("dt"), (-F.col("open")).alias("neg_open")))
    last = F.max(F.struct(F.col("dt"), F.col("close")))
    agg = clean.groupBy(month.alias("month"), "symbol").agg(
        first.alias("first"), last.alias("last"), F.count(F.lit(1)).alias("rows")
    )
    base = -F.col("first.neg_open") + F.lit(0.0)
    profit = F.col("last.close") - base
    if compat:
        profit = F.when(F.col("rows") == 1, F.col("last.close")).otherwise(profit)
    return agg.select(
        "month",
        "symbol",
        base.alias("base_price"),
        profit.alias("profit"),
    ).withColumn("profit_pct", _pct(F.col("profit"), F.col("base_price")))


def best_per_month(monthly: DataFrame) -> DataFrame:
    """The symbol-month with the highest ``profit_pct`` of each month.

    NULL percentages rank last and ties go to the smaller symbol, so each
    month yields one row.  The rank filter plans as a per-partition group limit.
    """
    w = Window.partitionBy("month").orderBy(F.col("profit_pct").desc_nulls_last(), "symbol")
    return (
        monthly.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select(*MONTHLY_COLUMNS)
        .orderBy("month")
    )


def top_monthly_returns(monthly: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` best symbol-months by percent return (NULL percentages excluded).

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps n
    rows and only those reach the final merge.
    """
    return (
        monthly.where(F.col("profit_pct").isNotNull())
        .orderBy(F.col("profit_pct").desc(), "symbol", "month")
        .limit(n)
        .select(*MONTHLY_COLUMNS)
    )


def symbol_risk_return(clean: DataFrame, start, end) -> DataFrame:
    """One report row per symbol: intraday and overnight volatility and the period return."""
    intraday = intraday_volatility(clean).withColumnRenamed("volatility_pct", "intraday_pct")
    overnight = overnight_volatility(clean).withColumnRenamed("volatility_pct", "overnight_pct")
    period = period_return(clean, start, end)
    return (
        intraday.join(overnight, "symbol", "left")
        .join(period, "symbol", "left")
        .select("symbol", "intraday_pct", "overnight_pct", "base_price", "profit", "profit_pct")
        .orderBy("symbol")
    )


def max_drawdown(clean: DataFrame) -> DataFrame:
    """Largest fall of each symbol's close below its running peak, in percent.

    ``max_drawdown_pct`` is the most negative ``100 * (close - peak) / peak``
    over the symbol's rows in date order (0 when the close never falls),
    ``trough_dt`` the earliest date reaching it.  The running peak is a
    running maximum within each (symbol, month), raised by the peak of all
    earlier months from a per-symbol series of one row per month, so no task
    holds a whole symbol.
    """
    rows = clean.withColumn("bucket", _bucket())
    within = Window.partitionBy("symbol", "bucket").orderBy(*_row_order()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = rows.select("symbol", "bucket", "dt", "close", F.max("close").over(within).alias("month_peak"))
    month_max = rows.groupBy("symbol", "bucket").agg(F.max("close").alias("m"))
    before = Window.partitionBy("symbol").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = month_max.select("symbol", "bucket", F.max("m").over(before).alias("earlier_peak"))
    peak = F.greatest(F.col("month_peak"), F.col("earlier_peak"))
    dd = _pct(F.col("close") - peak, peak)
    return (
        running.join(carry, ["symbol", "bucket"])
        .select("symbol", "dt", dd.alias("dd"))
        .where(F.col("dd").isNotNull())
        .groupBy("symbol")
        .agg(F.min(F.struct("dd", "dt")).alias("m"))
        .select("symbol", (F.col("m.dd") + F.lit(0.0)).alias("max_drawdown_pct"), F.col("m.dt").alias("trough_dt"))
    )


def adjusted_returns(clean: DataFrame) -> DataFrame:
    """``symbol, dt, daily``: each day's change of the adjusted close from the symbol's previous day.

    Of several rows on one date the largest adjusted close counts.  A symbol's first
    day, and one after an adjusted close of 0, have a NULL return.  As for the
    overnight gap, a symbol's history is split by month.
    """
    days = clean.groupBy("symbol", "dt").agg(F.max("adj_close").alias("price")).withColumn("bucket", _bucket())
    within = Window.partitionBy("symbol", "bucket").orderBy("dt")
    lasts = days.groupBy("symbol", "bucket").agg(F.max_by("price", "dt").alias("last"))
    carry = lasts.select("symbol", "bucket", F.lag("last").over(Window.partitionBy("symbol").orderBy("bucket")).alias("carried"))
    paired = days.withColumn("previous", F.lag("price").over(within)).join(carry, ["symbol", "bucket"])
    previous = F.coalesce("previous", "carried")
    return paired.select("symbol", "dt", F.when(previous != 0, F.col("price") / previous - 1).alias("daily"))


def market_beta(returns: DataFrame) -> DataFrame:
    """How strongly each symbol moves with the market, the plain mean of all returns of a date.

    ``beta`` is NULL with fewer than two returns or a still market, ``correlation``
    also for a still symbol.
    """
    market = returns.groupBy("dt").agg(F.avg("daily").alias("market"))
    known = F.when(F.col("daily").isNotNull(), F.col("market"))
    moments = returns.join(market, "dt").groupBy("symbol").agg(
        F.count("daily").alias("days"),
        F.covar_pop("daily", "market").alias("together"),
        F.var_pop(known).alias("market_var"),
        F.var_pop("daily").alias("own_var"),
    )
    moves = (F.col("days") >= 2) & (F.col("market_var") >= 1e-15)
    return moments.select(
        "symbol",
        "days",
        F.when(moves, F.col("together") / F.col("market_var")).alias("beta"),
        F.when(moves & (F.col("own_var") >= 1e-15), F.col("together") / F.sqrt(F.col("market_var") * F.col("own_var"))).alias("correlation"),
    )


def momentum_backtest(monthly: DataFrame, picks: int = 10) -> DataFrame:
    """What holding the best symbols of the month before would have earned, beside the whole market.

    Months are those with a row, in order; each but the first is held.  A pick without
    a return in the held month earns 0.  Growth compounds over the held months.
    """
    in_order = Window.orderBy("month")  # one row for each month
    months = monthly.groupBy("month").agg(F.avg("profit_pct").alias("market_pct")).select(
        "month", F.coalesce("market_pct", F.lit(0.0)).alias("market_pct"), F.lag("month").over(in_order).alias("chosen_in")
    ).where(F.col("chosen_in").isNotNull())
    best = Window.partitionBy("month").orderBy(F.desc("profit_pct"), "symbol")
    chosen = monthly.where(F.col("profit_pct").isNotNull()).withColumn("place", F.row_number().over(best)).where(F.col("place") <= picks)
    held = months.select("month", "chosen_in").join(chosen.select(F.col("month").alias("chosen_in"), "symbol"), "chosen_in")
    earned = held.join(monthly.select("month", "symbol", "profit_pct"), ["month", "symbol"], "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("picks"), F.avg(F.coalesce("profit_pct", F.lit(0.0))).alias("strategy_pct")
    )
    rows = months.join(earned, "month", "left").fillna(0, ["picks", "strategy_pct"])
    growth = lambda percent: F.product(1 + F.col(percent) / 100).over(in_order)
    return rows.select(
        "month", "picks", "strategy_pct", "market_pct", growth("strategy_pct").alias("strategy_growth"), growth("market_pct").alias("market_growth")
    ).orderBy("month")


def quote_validation_report(quotes: DataFrame) -> DataFrame:
    """Per-symbol quality counts for raw quotes before cleaning.

    Exact repeats are found by a grouped count over all columns (NULLs compare
    equal); the per-symbol roll-up is a second, pre-aggregated step, so a
    symbol holding most rows is still spread over many tasks.
    """
    incomplete = F.lit(False)
    for c in FIGURES:
        incomplete = incomplete | F.col(c).isNull() | F.isnan(F.col(c))
    copies = quotes.select(*QUOTE_COLUMNS).groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    complete = ~incomplete
    return copies.groupBy("symbol").agg(
        F.sum("copies").alias("raw_rows"),
        F.sum(F.when(incomplete, F.col("copies")).otherwise(0)).cast("bigint").alias("incomplete_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("repeated_rows"),
        F.count_if(complete & (F.col("open") == 0)).alias("zero_open_rows"),
        F.count_if(complete).alias("clean_rows"),
        F.min(F.when(complete, F.col("dt"))).alias("first_dt"),
        F.max(F.when(complete, F.col("dt"))).alias("last_dt"),
    ).select(
        "symbol",
        F.col("raw_rows").cast("bigint"),
        "incomplete_rows",
        "repeated_rows",
        "zero_open_rows",
        "clean_rows",
        "first_dt",
        "last_dt",
    )


def daily_range_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of ``100 * |high - low| / open`` per symbol.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    n / accuracy), so a symbol with very many rows never gathers them in memory.
    """
    ratio = _pct(F.abs(F.col("high") - F.col("low")), F.col("open"))
    return (
        clean.where(F.col("open") > 0)
        .select("symbol", ratio.alias("r"))
        .groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("n_days"),
            F.percentile_approx("r", [0.5, 0.95], accuracy).alias("q"),
        )
        .select(
            "symbol",
            "n_days",
            F.col("q")[0].alias("range_p50"),
            F.col("q")[1].alias("range_p95"),
        )
    )
