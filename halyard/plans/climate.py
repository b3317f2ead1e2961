"""Climate jobs over ``station_lines`` and ``observations``.

Most jobs use a fixed 10-degree grid cell as each station's cluster (see
:func:`halyard.operators.climate.grid_cluster`), which makes every per-cluster
result reproducible; :func:`station_clustering` and :func:`climate_zoning_job`
fit k-means instead.  Each function takes ``(spark, data_dir)``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halyard.functions import seasonal as fs
from halyard.operators import climate as cl
from halyard.operators import models
from halyard.sources.stations import OBSERVATION_SCHEMA, parse_observations, parse_station_lines
from halyard.sources.tables import job_folder, read_stored, read_table, table_path, work_root

STATION_CLUSTERS = 10
CLIMATE_ZONES = 5
#: Cluster counts worth comparing: coarse regions up to single neighbourhoods.
PROPOSED_CLUSTERS = [10, 50, 1000, 2000]


def parsed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_station_lines(read_table(spark, data_dir, "station_lines"))


def raw_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations with their declared schema; extra fields in the file are ignored."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(table_path(data_dir, "observations"))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.clean_observations(raw_observations(spark, data_dir))


def grid_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.grid_stations(parsed_stations(spark, data_dir))


def clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.attach_clusters(observations(spark, data_dir), grid_stations(spark, data_dir))


def station_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed_stations(spark, data_dir)


def observation_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_observations(raw_observations(spark, data_dir))


def observation_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station counts of repeats, bad dates and failed quality flags.

    Repeats are counted by grouping on every field, then rolled up per
    station; ``known_station`` comes from a semi-aggregated join against the
    distinct parsed station ids.
    """
    from halyard.sources.stations import compact_date

    raw = raw_observations(spark, data_dir)
    cols = raw.columns
    copies = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_sid = copies.groupBy("sid").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
        F.sum(F.when(compact_date(F.col("date")).isNull(), F.col("copies")).otherwise(0)).alias("bad_date_rows"),
        F.sum(F.when(F.col("q_flag").isNotNull(), F.col("copies")).otherwise(0)).alias("flagged_rows"),
    )
    known = parsed_stations(spark, data_dir).select("sid").distinct().withColumn("known", F.lit(True))
    return per_sid.join(known, "sid", "left").select(
        "sid",
        F.col("rows").cast("bigint"),
        F.col("repeated_rows").cast("bigint"),
        F.col("bad_date_rows").cast("bigint"),
        F.col("flagged_rows").cast("bigint"),
        F.coalesce(F.col("known"), F.lit(False)).alias("known_station"),
    )


def station_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-means (k=10) over station positions; the model and its centres are saved for later assignment."""
    stations = cl.located_stations(parsed_stations(spark, data_dir))
    model, assigned = models.cluster_stations(stations, STATION_CLUSTERS)
    folder = job_folder(spark, "station_clustering", data_dir)
    if model is not None:
        model.write().overwrite().save(posixpath.join(folder, "model"))
    models.cluster_centres(assigned).write.mode("overwrite").parquet(posixpath.join(folder, "centres"))
    return assigned.select("sid", "lat", "lon", "cluster")


def observations_with_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustered(spark, data_dir)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = grid_stations(spark, data_dir)
    return cl.cluster_sizes(stations, cl.attach_clusters(observations(spark, data_dir), stations))


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_profile(clustered(spark, data_dir))


def eligible_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.eligible_clusters(clustered(spark, data_dir))


def seasonal_amplitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.seasonal_amplitude(clustered(spark, data_dir))


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.cluster_features(clustered(spark, data_dir))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    work_root(spark)  # checkpoints need its folder
    features = cl.cluster_features(clustered(spark, data_dir)).checkpoint()
    return models.climate_zones(features, cl.FEATURE_COLUMNS, CLIMATE_ZONES)


def seasonal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.seasonal_features(observations(spark, data_dir))


def observation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.split_observations(observations(spark, data_dir))


def seasonal_fit_quadratic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.seasonal_fit_quadratic(clustered(spark, data_dir))


def seasonal_fit_harmonic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.seasonal_fit_harmonic(clustered(spark, data_dir))


def compared_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """TMAX rows of the eligible cluster with the most TMAX rows, with seasonal features."""
    obs = clustered(spark, data_dir)
    chosen = models.most_observed_cluster(cl.eligible_clusters(obs))
    rows = obs.where(F.col("measure") == "TMAX").join(F.broadcast(chosen), "cluster")
    return rows.withColumns(fs.seasonal_columns(F.col("date")))


def _split_rows(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "is_test", fs.is_test_row(F.col("sid"), F.col("date").cast("string"), F.col("measure"))
    )


def _compare(spark: SparkSession, data_dir: str, rows: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    models_df = models.fit_seasonal_models(rows.where(~F.col("is_test")))
    coef_path = posixpath.join(job_folder(spark, job, data_dir), "coefficients")
    models_df.write.mode("overwrite").parquet(coef_path)
    fitted = spark.read.parquet(coef_path)
    predictions = models.predict_seasonal(rows.where(F.col("is_test")), fitted)
    return fitted, predictions


def seasonal_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit both seasonal models on training rows of the compared cluster; held-out errors.

    The fitted coefficients are written next to the job's output.
    """
    rows = _split_rows(compared_rows(spark, data_dir))
    fitted, predictions = _compare(spark, data_dir, rows, "seasonal_model_comparison")
    return models.regression_metrics(predictions, fitted).drop("cluster")


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _split_rows(compared_rows(spark, data_dir))
    _, predictions = _compare(spark, data_dir, rows, "held_out_predictions")
    return predictions.select(
        "sid", "date", "value", "pred_quadratic", "pred_harmonic", "abs_err_quadratic", "abs_err_harmonic"
    )


def _daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.daily_mean(compared_rows(spark, data_dir), keys=("cluster",))


def daily_cluster_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily_means(spark, data_dir).select("date", "value", "rows")


def seasonal_model_comparison_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison over daily mean highs, split by a hash of the date."""
    daily = _daily_means(spark, data_dir).withColumns(fs.seasonal_columns(F.col("date")))
    rows = daily.withColumn("is_test", fs.is_test_row(F.col("date").cast("string")))
    fitted, predictions = _compare(spark, data_dir, rows, "seasonal_model_comparison_daily")
    return models.regression_metrics(predictions, fitted).drop("cluster")


def station_monthly_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.station_monthly_climate(observations(spark, data_dir))


def approx_cluster_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cl.temperature_quantiles(clustered(spark, data_dir))


def fit_zones(
    stations: DataFrame, obs: DataFrame, station_k: int = STATION_CLUSTERS, zone_k: int = CLIMATE_ZONES
) -> tuple[DataFrame, DataFrame]:
    """Cluster stations, profile and fit each cluster, and zone the clusters.

    Returns the stations with their cluster and the clusters with their zone.
    Clusters without enough data for a zone are missing from the latter.
    """
    work_root(stations.sparkSession)  # checkpoints need its folder
    _, assigned = models.cluster_stations(stations, station_k)
    assigned = assigned.checkpoint()
    features = cl.cluster_features(cl.attach_clusters(obs, assigned)).checkpoint()
    return assigned, models.climate_zones(features, cl.FEATURE_COLUMNS, zone_k)


def zone_stations(
    stations: DataFrame, obs: DataFrame, station_k: int = STATION_CLUSTERS, zone_k: int = CLIMATE_ZONES
) -> DataFrame:
    """The cluster and climate zone of each station; the zone is NULL where its cluster has none."""
    assigned, zones = fit_zones(stations, obs, station_k, zone_k)
    return assigned.join(zones, "cluster", "left").select("sid", "lat", "lon", "cluster", "zone")


def save_zone_models(stations: DataFrame, obs: DataFrame, path: str) -> None:
    """Fit station clusters and their zones and store both at ``path``: ``cluster, centre_lat, centre_lon, zone``."""
    assigned, zones = fit_zones(stations, obs)
    models.cluster_centres(assigned).join(zones, "cluster", "left").write.parquet(path)


def zone_new_stations(listed: DataFrame, earlier: DataFrame, saved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stations of a later list that the earlier one did not place.

    The first result gives those with a position the cluster and zone of the nearest
    saved centre, the second names those without one.  Nothing is fitted, and no
    station's row depends on the others.
    """
    known = cl.located_stations(earlier).select("sid").distinct()
    placed = cl.located_stations(listed).select("sid", "lat", "lon").distinct()
    unplaced = listed.select("sid").distinct().join(placed, "sid", "left_anti").join(known, "sid", "left_anti")
    rows = models.nearest_centre(placed.join(known, "sid", "left_anti"), saved)
    return rows.select("sid", "lat", "lon", "cluster", "centre_lat", "centre_lon", "zone"), unplaced


def station_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place the new stations of ``station_lines_update`` with the models saved from ``station_lines``.

    The models are fitted at the first run and read afterwards.
    """
    folder = job_folder(spark, "station_zone_assignment", data_dir)
    path = posixpath.join(folder, "models")
    earlier = parsed_stations(spark, data_dir)
    if read_stored(spark, path) is None:
        save_zone_models(cl.located_stations(earlier), observations(spark, data_dir), path)
    listed = parse_station_lines(read_table(spark, data_dir, "station_lines_update"))
    rows, unplaced = zone_new_stations(listed, earlier, spark.read.parquet(path))
    unplaced.write.mode("overwrite").parquet(posixpath.join(folder, "without_position"))
    return rows


def station_cluster_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare station clusterings with 10 to 2,000 clusters; each one's assignment is stored."""
    folder = job_folder(spark, "station_cluster_selection", data_dir)

    def write(assigned: DataFrame, k: int) -> DataFrame:
        path = posixpath.join(folder, f"k={k}")
        assigned.write.mode("overwrite").parquet(path)
        return spark.read.schema(assigned.schema).parquet(path)

    return models.compare_cluster_counts(cl.located_stations(parsed_stations(spark, data_dir)), PROPOSED_CLUSTERS, write)


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highs and lows far from the yearly curve of their station cluster."""
    readings = cl.clean_observations(raw_observations(spark, data_dir), "q_flag")
    return cl.suspect_temperatures(cl.attach_clusters(readings, grid_stations(spark, data_dir)))


def climate_zoning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: station clusters to climate zones, one row per located station."""
    stations = cl.located_stations(parsed_stations(spark, data_dir))
    result = zone_stations(stations, observations(spark, data_dir))
    out = posixpath.join(job_folder(spark, "climate_zoning_job", data_dir), "station_zones")
    result.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Expected-result SQL (DuckDB dialect, tables as views named after the inputs) stating
# what the climate jobs return; the test suite compares each job against it.
_TRIM = "' ' || chr(9)"

STATION_PARSE_SQL = f"""
SELECT trim(substring(line, 1, 11), {_TRIM}) AS sid,
       TRY_CAST(nullif(trim(substring(line, 13, 8), {_TRIM}), '') AS DOUBLE) AS lat,
       TRY_CAST(nullif(trim(substring(line, 22, 9), {_TRIM}), '') AS DOUBLE) AS lon,
       TRY_CAST(nullif(trim(substring(line, 32, 6), {_TRIM}), '') AS DOUBLE) AS elev,
       nullif(trim(substring(line, 42), {_TRIM}), '') AS name
FROM station_lines
"""

_COMPACT_DATE = "CASE WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END"

OBSERVATION_PARSE_SQL = f"""
SELECT sid, {_COMPACT_DATE} AS date, measure, value FROM observations
"""

_CLEAN_OBS = f"""
SELECT sid, {_COMPACT_DATE} AS date, measure, value
FROM (SELECT DISTINCT * FROM observations) WHERE {_COMPACT_DATE} IS NOT NULL
"""

_GRID_STATIONS = f"""
SELECT DISTINCT sid, lat, lon,
       CAST(floor((lat + 90) / 10) * 36 + floor((lon + 180) / 10) AS INTEGER) AS cluster
FROM (SELECT DISTINCT * FROM ({STATION_PARSE_SQL})) WHERE lat IS NOT NULL AND lon IS NOT NULL
"""

OBSERVATIONS_WITH_CLUSTERS_SQL = f"""
SELECT o.sid, o.date, o.measure, o.value, s.lat, s.lon, s.cluster
FROM ({_CLEAN_OBS}) o JOIN ({_GRID_STATIONS}) s ON o.sid = s.sid
"""

CLUSTER_SIZES_SQL = f"""
SELECT s.cluster, s.stations, coalesce(o.n, 0) AS observation_rows
FROM (SELECT cluster, count(DISTINCT sid) AS stations FROM ({_GRID_STATIONS}) GROUP BY cluster) s
LEFT JOIN (SELECT cluster, count(*) AS n FROM ({OBSERVATIONS_WITH_CLUSTERS_SQL}) GROUP BY cluster) o
  USING (cluster)
"""

_PROFILE_COLUMNS = """
       avg(lat) AS lat_mean, stddev_samp(lat) AS lat_std, avg(lon) AS lon_mean, stddev_samp(lon) AS lon_std,
       avg(value) FILTER (WHERE measure = 'TMAX') AS tmax_mean,
       stddev_samp(value) FILTER (WHERE measure = 'TMAX') AS tmax_std,
       avg(value) FILTER (WHERE measure = 'TMIN') AS tmin_mean,
       stddev_samp(value) FILTER (WHERE measure = 'TMIN') AS tmin_std,
       avg(value) FILTER (WHERE measure = 'PRCP') AS precip_mean"""

CLUSTER_PROFILE_SQL = f"""
SELECT cluster, {_PROFILE_COLUMNS}
FROM ({OBSERVATIONS_WITH_CLUSTERS_SQL}) GROUP BY cluster
"""

ELIGIBLE_CLUSTERS_SQL = f"""
SELECT cluster, count(*) FILTER (WHERE measure = 'TMAX') AS tmax_rows,
       count(*) FILTER (WHERE measure = 'TMIN') AS tmin_rows,
       count(*) FILTER (WHERE measure = 'PRCP') AS prcp_rows
FROM ({OBSERVATIONS_WITH_CLUSTERS_SQL}) GROUP BY cluster
HAVING tmax_rows >= 20 AND tmin_rows >= 20 AND prcp_rows >= 3
"""

_FEATURED = f"""
SELECT *, dayofyear(date) AS doy, dayofyear(date) * dayofyear(date) AS doy_sq,
       sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy
FROM ({OBSERVATIONS_WITH_CLUSTERS_SQL})
WHERE measure IN ('TMAX', 'TMIN') AND cluster IN (SELECT cluster FROM ({ELIGIBLE_CLUSTERS_SQL}))
"""


def _ols_sql(x1: str, x2: str) -> str:
    return f"""
  count(*) AS rows, avg(value) AS m_y, avg({x1}) AS m_1, avg({x2}) AS m_2,
  var_pop({x1}) AS v_1, var_pop({x2}) AS v_2, covar_pop({x1}, {x2}) AS c_12,
  covar_pop({x1}, value) AS c_1y, covar_pop({x2}, value) AS c_2y"""


_COEF_A = "(c_1y * v_2 - c_2y * c_12) / (v_1 * v_2 - c_12 * c_12)"
_COEF_B = "(c_2y * v_1 - c_1y * c_12) / (v_1 * v_2 - c_12 * c_12)"
_COEF_C = f"(m_y - {_COEF_A} * m_1 - {_COEF_B} * m_2)"

SEASONAL_FIT_HARMONIC_SQL = f"""
SELECT cluster, measure, rows,
       CASE WHEN v_1 * v_2 - c_12 * c_12 > 1e-14 THEN {_COEF_C} END AS intercept,
       CASE WHEN v_1 * v_2 - c_12 * c_12 > 1e-14 THEN {_COEF_A} END AS coef_sin,
       CASE WHEN v_1 * v_2 - c_12 * c_12 > 1e-14 THEN {_COEF_B} END AS coef_cos,
       CASE WHEN v_1 * v_2 - c_12 * c_12 > 1e-14 THEN sqrt({_COEF_A} * {_COEF_A} + {_COEF_B} * {_COEF_B}) END
         AS amplitude
FROM (SELECT cluster, measure, {_ols_sql('sin_doy', 'cos_doy')} FROM ({_FEATURED}) GROUP BY cluster, measure)
"""

SEASONAL_AMPLITUDE_SQL = f"SELECT cluster, measure, amplitude FROM ({SEASONAL_FIT_HARMONIC_SQL})"

SEASONAL_FIT_QUADRATIC_SQL = f"""
SELECT cluster, measure, rows,
       CASE WHEN days >= 3 THEN {_COEF_C} END AS intercept,
       CASE WHEN days >= 3 THEN {_COEF_A} END AS coef_doy,
       CASE WHEN days >= 3 THEN {_COEF_B} END AS coef_doy_sq
FROM (SELECT cluster, measure, count(DISTINCT doy) AS days,
             {_ols_sql('CAST(doy AS DOUBLE)', 'CAST(doy_sq AS DOUBLE)')}
      FROM ({_FEATURED}) GROUP BY cluster, measure)
"""

CLUSTER_FEATURES_SQL = f"""
SELECT p.cluster, p.lat_mean, p.lon_mean, p.lat_std, p.lon_std, p.tmax_mean, p.tmin_mean, p.tmax_std,
       p.tmin_std, p.precip_mean, x.amplitude AS tmax_amplitude, n.amplitude AS tmin_amplitude
FROM ({CLUSTER_PROFILE_SQL}) p
JOIN ({ELIGIBLE_CLUSTERS_SQL}) e USING (cluster)
LEFT JOIN ({SEASONAL_AMPLITUDE_SQL}) x ON x.cluster = p.cluster AND x.measure = 'TMAX'
LEFT JOIN ({SEASONAL_AMPLITUDE_SQL}) n ON n.cluster = p.cluster AND n.measure = 'TMIN'
"""

SEASONAL_FEATURES_SQL = f"""
SELECT sid, date, measure, value, CAST(dayofyear(date) AS INTEGER) AS doy,
       CAST(dayofyear(date) * dayofyear(date) AS INTEGER) AS doy_sq,
       sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy
FROM ({_CLEAN_OBS})
"""


def _md5_bucket(text: str) -> str:
    return f"(CAST('0x' || substr(md5({text}), 1, 8) AS UBIGINT) % 100)"


_ROW_KEY = "sid || '|' || strftime(date, '%Y-%m-%d') || '|' || measure"

OBSERVATION_SPLIT_SQL = f"""
SELECT sid, date, measure, value, {_md5_bucket(_ROW_KEY)} < 20 AS is_test FROM ({_CLEAN_OBS})
"""

STATION_MONTHLY_CLIMATE_SQL = f"""
SELECT sid, strftime(date, '%Y-%m') AS month,
       avg(value) FILTER (WHERE measure = 'TMAX') AS tmax_mean,
       avg(value) FILTER (WHERE measure = 'TMIN') AS tmin_mean,
       sum(value) FILTER (WHERE measure = 'PRCP') AS prcp_total,
       count(DISTINCT date) AS days_reported
FROM ({_CLEAN_OBS}) WHERE measure IN ('TMAX', 'TMIN', 'PRCP') GROUP BY 1, 2
"""

_COMPARED = f"""
SELECT *, dayofyear(date) AS doy, dayofyear(date) * dayofyear(date) AS doy_sq,
       sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy,
       {_md5_bucket(_ROW_KEY)} < 20 AS is_test
FROM ({OBSERVATIONS_WITH_CLUSTERS_SQL})
WHERE measure = 'TMAX'
  AND cluster = (SELECT cluster FROM ({ELIGIBLE_CLUSTERS_SQL}) ORDER BY tmax_rows DESC, cluster LIMIT 1)
"""

DAILY_CLUSTER_MEAN_SQL = f"SELECT date, avg(value) AS value, count(*) AS rows FROM ({_COMPARED}) GROUP BY date"


def _comparison_sql(rows: str) -> str:
    q = f"SELECT {_ols_sql('CAST(doy AS DOUBLE)', 'CAST(doy_sq AS DOUBLE)')} FROM ({rows}) WHERE NOT is_test"
    h = f"SELECT {_ols_sql('sin_doy', 'cos_doy')} FROM ({rows}) WHERE NOT is_test"
    coef = f"""
    SELECT q.rows AS train_rows, {_prefixed('q')}, {_prefixed('h')}
    FROM ({q}) q, ({h}) h"""
    pred = f"""
    SELECT r.*, train_rows,
           q_c + q_a * doy + q_b * doy_sq AS pred_quadratic,
           h_c + h_a * sin_doy + h_b * cos_doy AS pred_harmonic
    FROM ({rows}) r, ({coef}) m WHERE r.is_test"""
    return pred


def _prefixed(p: str) -> str:
    def sub(expr: str) -> str:
        for n in ("m_y", "m_1", "m_2", "v_1", "v_2", "c_12", "c_1y", "c_2y"):
            expr = expr.replace(n, f"{p}.{n}")
        return expr

    return f"{sub(_COEF_C)} AS {p}_c, {sub(_COEF_A)} AS {p}_a, {sub(_COEF_B)} AS {p}_b"


def _metrics_sql(pred: str) -> str:
    return f"""
SELECT model, train_rows, test_rows, mae, mse, sqrt(mse) AS rmse,
       CASE WHEN var_y > 0 THEN 1 - mse / var_y END AS r2
FROM (
  SELECT 'quadratic' AS model, any_value(train_rows) AS train_rows, count(*) AS test_rows,
         avg(abs(value - pred_quadratic)) AS mae, avg(power(value - pred_quadratic, 2)) AS mse,
         var_pop(value) AS var_y FROM ({pred})
  UNION ALL
  SELECT 'harmonic', any_value(train_rows), count(*), avg(abs(value - pred_harmonic)),
         avg(power(value - pred_harmonic, 2)), var_pop(value) FROM ({pred}))
"""


HELD_OUT_PREDICTIONS_SQL = f"""
SELECT sid, date, value, pred_quadratic, pred_harmonic,
       abs(value - pred_quadratic) AS abs_err_quadratic, abs(value - pred_harmonic) AS abs_err_harmonic
FROM ({_comparison_sql(_COMPARED)})
"""

SEASONAL_MODEL_COMPARISON_SQL = _metrics_sql(_comparison_sql(_COMPARED))

_DAILY_ROWS = f"""
SELECT date, value, dayofyear(date) AS doy, dayofyear(date) * dayofyear(date) AS doy_sq,
       sin(2 * pi() * dayofyear(date) / 365) AS sin_doy, cos(2 * pi() * dayofyear(date) / 365) AS cos_doy,
       {_md5_bucket("strftime(date, '%Y-%m-%d')")} < 20 AS is_test
FROM ({DAILY_CLUSTER_MEAN_SQL})
"""

SEASONAL_MODEL_COMPARISON_DAILY_SQL = _metrics_sql(_comparison_sql(_DAILY_ROWS))

OBSERVATION_QUALITY_REPORT_SQL = f"""
SELECT g.sid, CAST(sum(copies) AS BIGINT) AS rows, CAST(sum(copies - 1) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN bad THEN copies ELSE 0 END) AS BIGINT) AS bad_date_rows,
       CAST(sum(CASE WHEN q_flag IS NOT NULL THEN copies ELSE 0 END) AS BIGINT) AS flagged_rows,
       g.sid IN (SELECT sid FROM ({STATION_PARSE_SQL})) AS known_station
FROM (SELECT sid, date, measure, value, m_flag, q_flag, s_flag, obs_time, count(*) AS copies,
             {_COMPACT_DATE} IS NULL AS bad
      FROM observations GROUP BY ALL) g
GROUP BY g.sid
"""

# The yearly curve of unflagged readings, solved from covariances, and the readings far from it.
SUSPECT_TEMPERATURES_SQL = f"""
WITH r AS (
  SELECT o.sid, o.date, o.measure, o.value, o.q_flag, s.cluster,
         sin(2 * pi() * dayofyear(o.date) / 365) AS x, cos(2 * pi() * dayofyear(o.date) / 365) AS z
  FROM (SELECT sid, {_COMPACT_DATE} AS date, measure, value, q_flag FROM (SELECT DISTINCT * FROM observations)) o
  JOIN ({_GRID_STATIONS}) s USING (sid) WHERE o.date IS NOT NULL),
e AS (SELECT cluster FROM r GROUP BY cluster
      HAVING count(*) FILTER (WHERE measure = 'TMAX') >= 20 AND count(*) FILTER (WHERE measure = 'TMIN') >= 20
         AND count(*) FILTER (WHERE measure = 'PRCP') >= 3),
m AS (SELECT cluster, measure, avg(value) AS my, avg(x) AS mx, avg(z) AS mz, var_pop(x) AS vx, var_pop(z) AS vz,
             covar_pop(x, z) AS cxz, covar_pop(x, value) AS cx, covar_pop(z, value) AS cz
      FROM r WHERE measure IN ('TMAX', 'TMIN') AND q_flag IS NULL GROUP BY ALL),
c AS (SELECT cluster, measure, my, mx, mz, (cx * vz - cz * cxz) / (vx * vz - cxz * cxz) AS a,
             (cz * vx - cx * cxz) / (vx * vz - cxz * cxz) AS b
      FROM m SEMI JOIN e USING (cluster) WHERE vx * vz - cxz * cxz > 1e-14),
p AS (SELECT r.*, my + a * (x - mx) + b * (z - mz) AS expected FROM r JOIN c USING (cluster, measure)),
s AS (SELECT cluster, measure, sqrt(avg((value - expected) ** 2)) AS spread FROM p WHERE q_flag IS NULL GROUP BY ALL)
SELECT sid, date, measure, value, cluster, expected, (value - expected) / spread AS deviation, q_flag IS NOT NULL AS flagged
FROM p JOIN s USING (cluster, measure) WHERE spread >= 1e-6 AND abs(value - expected) > 4 * spread
"""
