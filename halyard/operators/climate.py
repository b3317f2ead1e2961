"""Climate operators: stations, clustered observations, profiles and seasonal fits.

Per-cluster work (profiles, eligibility, regressions) is one grouped aggregate
over all clusters instead of a driver loop of jobs per cluster.  Grouping keys
such as a cluster can hold a large share of rows; every aggregate used here
combines partially on the map side, so a hot cluster does not land whole in
one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halyard.functions import seasonal as fs
from halyard.sources.stations import compact_date

TEMPERATURE_MEASURES = ["TMAX", "TMIN"]
FEATURE_COLUMNS = [
    "lat_mean",
    "lon_mean",
    "lat_std",
    "lon_std",
    "tmax_mean",
    "tmin_mean",
    "tmax_std",
    "tmin_std",
    "precip_mean",
    "tmax_amplitude",
    "tmin_amplitude",
]


def grid_cluster(lat: Column, lon: Column) -> Column:
    """Fixed 10-degree grid cell of a position: ``floor((lat+90)/10)*36 + floor((lon+180)/10)``.

    A deterministic stand-in for a fitted station cluster, so the downstream
    climate operators can be checked exactly.
    """
    return (F.floor((lat + 90) / 10) * 36 + F.floor((lon + 180) / 10)).cast("int")


def located_stations(parsed: DataFrame) -> DataFrame:
    """Distinct parsed stations that have a position."""
    return parsed.dropDuplicates().where(F.col("lat").isNotNull() & F.col("lon").isNotNull())


def grid_stations(parsed: DataFrame) -> DataFrame:
    """``sid, lat, lon, cluster`` with the grid stand-in cluster."""
    return (
        located_stations(parsed)
        .select("sid", "lat", "lon")
        .dropDuplicates()
        .withColumn("cluster", grid_cluster(F.col("lat"), F.col("lon")))
    )


def clean_observations(raw: DataFrame, *flags: str) -> DataFrame:
    """Distinct raw rows with a valid date, as ``sid, date, measure, value`` and the named flags.

    Exact repeats (every field, flags included) count once; rows whose date is
    not a real ``yyyyMMdd`` day are dropped.  Measures stay case-sensitive.
    """
    return (
        raw.dropDuplicates()
        .select("sid", compact_date(F.col("date")).alias("date"), "measure", "value", *flags)
        .where(F.col("date").isNotNull())
    )


def attach_clusters(obs: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each observation's station position and cluster; unknown stations drop out.

    The station side is small next to the observations; Spark broadcasts it
    when its measured size is under the broadcast threshold, and adaptive
    execution splits skewed station keys when it is not.
    """
    return obs.join(stations.select("sid", "lat", "lon", "cluster"), "sid").select(*obs.columns, "lat", "lon", "cluster")


def _measure_value(measure: str) -> Column:
    return F.when(F.col("measure") == measure, F.col("value"))


def cluster_sizes(stations: DataFrame, clustered: DataFrame) -> DataFrame:
    """Stations and observation rows per cluster that holds a station."""
    per_station = stations.groupBy("cluster").agg(F.count_distinct("sid").alias("stations"))
    per_obs = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("observation_rows"))
    return per_station.join(per_obs, "cluster", "left").select(
        "cluster", "stations", F.coalesce(F.col("observation_rows"), F.lit(0)).alias("observation_rows")
    )


def _profile_aggregates() -> list[Column]:
    tmax, tmin = _measure_value("TMAX"), _measure_value("TMIN")
    return [
        F.avg("lat").alias("lat_mean"),
        F.stddev_samp("lat").alias("lat_std"),
        F.avg("lon").alias("lon_mean"),
        F.stddev_samp("lon").alias("lon_std"),
        F.avg(tmax).alias("tmax_mean"),
        F.stddev_samp(tmax).alias("tmax_std"),
        F.avg(tmin).alias("tmin_mean"),
        F.stddev_samp(tmin).alias("tmin_std"),
        F.avg(_measure_value("PRCP")).alias("precip_mean"),
    ]


def cluster_profile(clustered: DataFrame) -> DataFrame:
    """Means and sample deviations of position and temperatures, mean precipitation.

    Position statistics weight every observation row, whatever its measure.
    """
    return clustered.groupBy("cluster").agg(*_profile_aggregates())


def _count_aggregates() -> list[Column]:
    return [
        F.count_if(F.col("measure") == "TMAX").alias("tmax_rows"),
        F.count_if(F.col("measure") == "TMIN").alias("tmin_rows"),
        F.count_if(F.col("measure") == "PRCP").alias("prcp_rows"),
    ]


def _eligible(min_temp: int, min_precip: int) -> Column:
    return (
        (F.col("tmax_rows") >= min_temp)
        & (F.col("tmin_rows") >= min_temp)
        & (F.col("prcp_rows") >= min_precip)
    )


def eligible_clusters(clustered: DataFrame, min_temp: int = 20, min_precip: int = 3) -> DataFrame:
    """Clusters with enough TMAX, TMIN and PRCP rows to profile and fit."""
    return (
        clustered.groupBy("cluster")
        .agg(*_count_aggregates())
        .where(_eligible(min_temp, min_precip))
    )


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumns(fs.seasonal_columns(F.col("date")))


def _per_measure_fits(
    clustered: DataFrame,
    x1: Callable[[DataFrame], Column],
    x2: Callable[[DataFrame], Column],
    ok: Callable[[str], Column],
    names: tuple[str, str],
    min_temp: int,
    min_precip: int,
    extra: Callable[[Column], dict[str, Column]] = lambda on: {},
) -> DataFrame:
    """Two-feature OLS for TMAX and TMIN of every eligible cluster in one ``groupBy('cluster')``.

    Each measure's moments see only its own rows (inputs are NULL elsewhere);
    eligibility counts come from the same aggregate, and ``inline`` turns the
    two measures into rows, so the whole fit is a single shuffle.  ``extra``
    adds per-measure aggregates, named with the measure's prefix.
    """
    df = _with_features(clustered)
    aggs = list(_count_aggregates())
    for m in TEMPERATURE_MEASURES:
        on = F.col("measure") == m
        prefix = f"fit_{m.lower()}_"
        aggs += fs.ols_moments(
            F.when(on, F.col("value")), F.when(on, x1(df)), F.when(on, x2(df)), prefix=prefix
        )
        aggs += [c.alias(f"{prefix}{name}") for name, c in extra(on).items()]
    agg = df.groupBy("cluster").agg(*aggs).where(_eligible(min_temp, min_precip))
    fits = []
    for m in TEMPERATURE_MEASURES:
        prefix = f"fit_{m.lower()}_"
        intercept, a, b = fs.ols_coefficients(ok(prefix), prefix=prefix)
        fits.append(
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"{prefix}rows").alias("rows"),
                intercept.alias("intercept"),
                a.alias(names[0]),
                b.alias(names[1]),
            )
        )
    return agg.select("cluster", F.inline(F.array(*fits)))


def seasonal_fit_harmonic(clustered: DataFrame, min_temp: int = 20, min_precip: int = 3) -> DataFrame:
    """``value = intercept + a sin t + b cos t`` per eligible cluster and temperature measure.

    Closed-form OLS from one grouped aggregate; NULL when the (sin, cos)
    covariance determinant shows a singular fit (e.g. one or two dates).
    """
    fits = _per_measure_fits(
        clustered,
        lambda df: F.col("sin_doy"),
        lambda df: F.col("cos_doy"),
        fs.harmonic_ok,
        ("coef_sin", "coef_cos"),
        min_temp,
        min_precip,
    )
    return fits.withColumn("amplitude", F.hypot("coef_sin", "coef_cos"))


def seasonal_amplitude(clustered: DataFrame, min_temp: int = 20, min_precip: int = 3) -> DataFrame:
    """Size of the yearly cycle, ``sqrt(a^2 + b^2)``, per eligible cluster and measure."""
    return seasonal_fit_harmonic(clustered, min_temp, min_precip).select("cluster", "measure", "amplitude")


def seasonal_fit_quadratic(clustered: DataFrame, min_temp: int = 20, min_precip: int = 3) -> DataFrame:
    """``value = intercept + a doy + b doy^2`` per eligible cluster and temperature measure.

    NULL coefficients when fewer than three distinct days of year occur.  The
    distinct days are collected as a set, bounded by 366 per group.
    """
    return _per_measure_fits(
        clustered,
        lambda df: F.col("doy").cast("double"),
        lambda df: F.col("doy_sq").cast("double"),
        lambda prefix: F.col(f"{prefix}days") >= 3,
        ("coef_doy", "coef_doy_sq"),
        min_temp,
        min_precip,
        extra=lambda on: {"days": F.size(F.collect_set(F.when(on, F.col("doy"))))},
    )


def cluster_features(clustered: DataFrame, min_temp: int = 20, min_precip: int = 3) -> DataFrame:
    """The eleven-feature row of each eligible cluster, from one fused aggregate.

    Profile statistics, eligibility counts and the TMAX and TMIN harmonic
    moments are all computed in a single ``groupBy('cluster')``: conditional
    inputs (NULL outside a measure) make each moment see only its own rows.
    """
    df = _with_features(clustered)
    moment_cols = []
    for m in TEMPERATURE_MEASURES:
        on = F.col("measure") == m
        moment_cols += fs.ols_moments(
            F.when(on, F.col("value")), F.when(on, F.col("sin_doy")), F.when(on, F.col("cos_doy")), prefix=f"fit_{m.lower()}_"
        )
    agg = df.groupBy("cluster").agg(*_profile_aggregates(), *_count_aggregates(), *moment_cols)
    amplitudes = {}
    for m in TEMPERATURE_MEASURES:
        _, a, b = fs.ols_coefficients(fs.harmonic_ok(f"fit_{m.lower()}_"), prefix=f"fit_{m.lower()}_")
        amplitudes[f"{m.lower()}_amplitude"] = F.hypot(a, b)
    return agg.where(_eligible(min_temp, min_precip)).select(
        "cluster", *[amplitudes.get(c, F.col(c)).alias(c) for c in FEATURE_COLUMNS]
    )


def suspect_temperatures(readings: DataFrame, spreads: float = 4.0, min_temp: int = 20, min_precip: int = 3) -> DataFrame:
    """Readings more than ``spreads`` standard errors from the yearly curve of their cluster and measure.

    ``readings`` are clustered observations with their ``q_flag``.  The curves are
    fitted to unflagged readings of eligible clusters, all in one aggregate that also
    gives the spread around them; a second pass compares every reading, flagged or
    not.  A curve that is singular or fits its readings exactly accuses none.
    """
    rows = _with_features(readings)
    moments, curves = [], []
    for m in TEMPERATURE_MEASURES:
        p, good = f"fit_{m.lower()}_", (F.col("measure") == m) & F.col("q_flag").isNull()
        value, sin, cos = (F.when(good, F.col(c)) for c in ("value", "sin_doy", "cos_doy"))
        moments += [*fs.ols_moments(value, sin, cos, prefix=p), F.var_pop(value).alias(f"{p}v_y")]
        level, a, b = fs.ols_coefficients(fs.harmonic_ok(p), prefix=p)
        unexplained = F.col(f"{p}v_y") - a * F.col(f"{p}c_1y") - b * F.col(f"{p}c_2y")
        # What is left of an exact fit is rounding, in proportion to the variance.
        spread = F.when(unexplained > 1e-12 * F.col(f"{p}v_y"), F.sqrt(unexplained))
        curves.append(F.struct(F.lit(m).alias("measure"), level.alias("level"), a.alias("a"), b.alias("b"), spread.alias("spread")))
    fits = rows.groupBy("cluster").agg(*_count_aggregates(), *moments).where(_eligible(min_temp, min_precip))
    fits = fits.select("cluster", F.inline(F.array(*curves))).where(F.col("spread") >= 1e-6)
    expected = F.col("level") + F.col("a") * F.col("sin_doy") + F.col("b") * F.col("cos_doy")
    return (
        rows.where(F.col("measure").isin(*TEMPERATURE_MEASURES))
        .join(fits, ["cluster", "measure"])
        .withColumn("expected", expected)
        .where(F.abs(F.col("value") - F.col("expected")) > spreads * F.col("spread"))
        .select(
            "sid", "date", "measure", "value", "cluster", "expected",
            ((F.col("value") - F.col("expected")) / F.col("spread")).alias("deviation"),
            F.col("q_flag").isNotNull().alias("flagged"),
        )
    )


def seasonal_features(obs: DataFrame) -> DataFrame:
    """Observations with ``doy``, ``doy_sq``, ``sin_doy`` and ``cos_doy``."""
    return _with_features(obs.select("sid", "date", "measure", "value"))


def select_observations(obs: DataFrame, measure: str | None = None, cluster: int | None = None) -> DataFrame:
    """Observations of one measure and/or one cluster (equality filters, pushed to the scan)."""
    out = obs
    if measure is not None:
        out = out.where(F.col("measure") == measure)
    if cluster is not None:
        out = out.where(F.col("cluster") == cluster)
    return out


def train_test_split(
    df: DataFrame, fraction: float = 0.8, seed: int = 10190, keys: list[str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into about ``fraction`` training and the rest test rows.

    With ``keys`` the split is a hash of the key columns (see
    :func:`halyard.functions.seasonal.hash_bucket`), reproducible by any
    engine and independent of partitioning; without keys it is Spark's
    seeded ``randomSplit``.
    """
    if keys:
        bucket = fs.hash_bucket(*[F.col(k).cast("string") for k in keys])
        train = bucket >= F.lit(round(100 * (1 - fraction)))
        return df.where(train), df.where(~train)
    first, second = df.randomSplit([fraction, 1 - fraction], seed=seed)
    return first, second


def split_observations(obs: DataFrame) -> DataFrame:
    """Mark about 20% of rows as test rows by a hash of ``sid|date|measure``."""
    return obs.select(
        "sid",
        "date",
        "measure",
        "value",
        fs.is_test_row(F.col("sid"), F.col("date").cast("string"), F.col("measure")).alias("is_test"),
    )


def daily_mean(obs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean value and row count per date (and per ``keys``) over the given observations."""
    return obs.groupBy(*keys, "date").agg(F.avg("value").alias("value"), F.count(F.lit(1)).alias("rows"))


def station_monthly_climate(obs: DataFrame) -> DataFrame:
    """Per station and month: mean high, mean low, total precipitation, days reported.

    Distinct days are a set of at most 31 dates per group, so no separate
    distinct-count pass is needed.
    """
    rows = obs.where(F.col("measure").isin("TMAX", "TMIN", "PRCP"))
    return rows.groupBy("sid", F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.avg(_measure_value("TMAX")).alias("tmax_mean"),
        F.avg(_measure_value("TMIN")).alias("tmin_mean"),
        F.sum(_measure_value("PRCP")).alias("prcp_total"),
        F.size(F.collect_set("date")).cast("bigint").alias("days_reported"),
    )


def temperature_quantiles(clustered: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of TMAX per cluster (bounded sketch per group)."""
    return (
        clustered.where(F.col("measure") == "TMAX")
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            "cluster",
            "n",
            F.col("q")[0].alias("tmax_p10"),
            F.col("q")[1].alias("tmax_p50"),
            F.col("q")[2].alias("tmax_p90"),
        )
    )
