import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from halyard.operators import climate as cl
from halyard.plans import climate as jobs
from halyard.sources.stations import parse_station_lines
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("station_parse", jobs.STATION_PARSE_SQL),
    ("observation_parse", jobs.OBSERVATION_PARSE_SQL),
    ("observation_quality_report", jobs.OBSERVATION_QUALITY_REPORT_SQL),
    ("observations_with_clusters", jobs.OBSERVATIONS_WITH_CLUSTERS_SQL),
    ("cluster_sizes", jobs.CLUSTER_SIZES_SQL),
    ("cluster_profile", jobs.CLUSTER_PROFILE_SQL),
    ("eligible_clusters", jobs.ELIGIBLE_CLUSTERS_SQL),
    ("seasonal_amplitude", jobs.SEASONAL_AMPLITUDE_SQL),
    ("seasonal_fit_harmonic", jobs.SEASONAL_FIT_HARMONIC_SQL),
    ("seasonal_fit_quadratic", jobs.SEASONAL_FIT_QUADRATIC_SQL),
    ("cluster_features", jobs.CLUSTER_FEATURES_SQL),
    ("seasonal_features", jobs.SEASONAL_FEATURES_SQL),
    ("observation_split", jobs.OBSERVATION_SPLIT_SQL),
    ("station_monthly_climate", jobs.STATION_MONTHLY_CLIMATE_SQL),
    ("daily_cluster_mean", jobs.DAILY_CLUSTER_MEAN_SQL),
    ("held_out_predictions", jobs.HELD_OUT_PREDICTIONS_SQL),
    ("seasonal_model_comparison", jobs.SEASONAL_MODEL_COMPARISON_SQL),
    ("seasonal_model_comparison_daily", jobs.SEASONAL_MODEL_COMPARISON_DAILY_SQL),
    ("suspect_temperatures", jobs.SUSPECT_TEMPERATURES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_against_sql(spark, scale, name, sql):
    d = data_dir(scale)
    assert_same(getattr(jobs, name)(spark, d), duck(d), sql, digits=5)


def _check_kmeans(rows, cols, label, k):
    pts = [([r[c] for c in cols], r[label]) for r in rows]
    groups = {}
    for p, c in pts:
        groups.setdefault(c, []).append(p)
    centres = {c: [sum(x[i] for x in ps) / len(ps) for i in range(len(cols))] for c, ps in groups.items()}
    distinct = len({tuple(p) for p, _ in pts})
    assert len(groups) == min(k, distinct)
    assert all(0 <= c < k for c in groups)
    for p, c in pts:
        own = sum((a - b) ** 2 for a, b in zip(p, centres[c]))
        best = min(sum((a - b) ** 2 for a, b in zip(p, ctr)) for ctr in centres.values())
        assert own <= best * 1.001 + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_station_clustering_is_a_kmeans_fixed_point(spark, scale):
    d = data_dir(scale)
    rows = jobs.station_clustering(spark, d).collect()
    stations = cl.located_stations(jobs.parsed_stations(spark, d)).select("sid").distinct().count()
    assert len(rows) == stations == len({r.sid for r in rows})
    _check_kmeans(rows, ["lat", "lon"], "cluster", jobs.STATION_CLUSTERS)


def test_climate_zones_is_a_kmeans_fixed_point(spark):
    d = data_dir("sf0.1")
    feats = {r.cluster: r for r in jobs.cluster_features(spark, d).dropna().collect()}
    zones = jobs.climate_zones(spark, d).collect()
    assert {z.cluster for z in zones} == set(feats)
    rows = [dict(feats[z.cluster].asDict(), zone=z.zone) for z in zones]
    _check_kmeans(rows, cl.FEATURE_COLUMNS, "zone", jobs.CLIMATE_ZONES)


def test_zoning_job_end_to_end(spark):
    out = jobs.climate_zoning_job(spark, data_dir("sf0.1")).collect()
    assert out and all(0 <= r.zone < jobs.CLIMATE_ZONES for r in out)


def test_station_line_edge_cases(spark):
    # Made-up lines: truncated, trailing tab, missing coordinates.
    lines = ["XAN00000035  46.6536   13.4675   ", "XAB00000001  10.0000   20.0000   30.0    Some Name   HCN 12345\t",
             "XAB00000002"]
    rows = parse_station_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert rows[0].name is None and rows[0].elev is None and rows[0].lat == pytest.approx(46.6536)
    assert rows[1].name == "Some Name   HCN 12345"
    assert rows[2].sid == "XAB00000002" and rows[2].lat is None


def _planted(spark, fn, days):
    # Made-up observations following a known curve, for coefficient recovery.
    rows = []
    for d in days:
        date = dt.date(2023, 1, 1) + dt.timedelta(days=d - 1)
        for m in ("TMAX", "TMIN"):
            rows.append(("S1", date, m, float(fn(d)), 1.0, 2.0, 7))
        rows.append(("S1", date, "PRCP", 1.0, 1.0, 2.0, 7))
    return spark.createDataFrame(rows, "sid string, date date, measure string, value double, lat double, "
                                       "lon double, cluster int")


def test_planted_harmonic_and_quadratic(spark):
    def harmonic(d):
        t = 2 * math.pi * d / 365
        return 100 + 30 * math.sin(t) + 40 * math.cos(t)

    for days in (range(1, 366), range(1, 121)):
        fit = {r.measure: r for r in cl.seasonal_fit_harmonic(_planted(spark, harmonic, days)).collect()}
        assert fit["TMAX"].coef_sin == pytest.approx(30, abs=1e-6)
        assert fit["TMAX"].coef_cos == pytest.approx(40, abs=1e-6)
        assert fit["TMAX"].intercept == pytest.approx(100, abs=1e-6)
        assert fit["TMAX"].amplitude == pytest.approx(50, abs=1e-6)
    quad = cl.seasonal_fit_quadratic(_planted(spark, lambda d: 5 + 2 * d - 0.01 * d * d, range(1, 366))).collect()
    assert quad[0].coef_doy == pytest.approx(2, abs=1e-6) and quad[0].coef_doy_sq == pytest.approx(-0.01, abs=1e-9)
    singular = cl.seasonal_fit_harmonic(_planted(spark, harmonic, [5, 6] * 15)).collect()
    assert all(r.amplitude is None for r in singular)


def test_eligibility_thresholds(spark):
    # Made-up clusters with row counts at and just under each threshold.
    rows = []
    for cluster, (a, b, c) in enumerate([(20, 20, 3), (19, 20, 3), (20, 19, 3), (20, 20, 2)]):
        for m, n in (("TMAX", a), ("TMIN", b), ("PRCP", c)):
            rows += [("S", dt.date(2023, 1, 1), m, 1.0, 0.0, 0.0, cluster)] * n
    df = spark.createDataFrame(rows, "sid string, date date, measure string, value double, lat double, "
                                     "lon double, cluster int")
    assert [r.cluster for r in cl.eligible_clusters(df).collect()] == [0]


def test_quantiles_within_rank_bound(spark):
    d = data_dir("sf0.01")
    got = {r.cluster: r for r in jobs.approx_cluster_temperature_quantiles(spark, d).collect()}
    vals = (jobs.clustered(spark, d).where("measure = 'TMAX'").groupBy("cluster")
            .agg(F.sort_array(F.collect_list("value")).alias("v")).collect())
    assert set(got) == {r.cluster for r in vals}
    for r in vals:
        n, g = len(r.v), got[r.cluster]
        assert g.n == n
        for q, est in ((0.1, g.tmax_p10), (0.5, g.tmax_p50), (0.9, g.tmax_p90)):
            ranks = [i + 1 for i, x in enumerate(r.v) if x == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_split_and_selection(spark):
    d = data_dir("sf0.01")
    obs = jobs.clustered(spark, d)
    train, test = cl.train_test_split(obs, keys=["sid", "date", "measure"])
    flagged = cl.split_observations(obs).where("is_test").count()
    assert test.count() == flagged and train.count() + flagged == obs.count()
    assert 0.1 < flagged / obs.count() < 0.3
    r_train, r_test = cl.train_test_split(obs, seed=1)
    assert r_train.count() + r_test.count() == obs.count()
    tmax = cl.select_observations(obs, measure="TMAX")
    assert tmax.where("measure <> 'TMAX'").count() == 0


def test_observation_csv_tolerates_surplus_fields(spark, scratch_dir):
    from halyard.sources.stations import parse_observations, read_observation_csv

    # Made-up records: flags and time after the value, one record with extra fields, one bad date.
    text = "ZZ000000001,19000101,TMAX,125,,,X,0700\nZZ000000001,19000229,TMIN,-5\nZZ000000002,19000102,PRCP,0,T,,X,0800,extra\n"
    path = f"{scratch_dir}/obs.csv"
    with open(path, "w") as fh:
        fh.write(text)
    rows = parse_observations(read_observation_csv(spark, path)).collect()
    assert [tuple(r) for r in rows] == [
        ("ZZ000000001", dt.date(1900, 1, 1), "TMAX", 125.0),
        ("ZZ000000001", None, "TMIN", -5.0),
        ("ZZ000000002", dt.date(1900, 1, 2), "PRCP", 0.0),
    ]


def test_new_stations_take_the_zone_of_the_nearest_centre(spark):
    schema = "sid string, lat double, lon double"
    earlier = spark.createDataFrame([("A", 1.0, 1.0), ("B", None, None)], schema)
    listed = spark.createDataFrame([("A", 9.0, 9.0), ("B", 2.0, 2.0), ("B", 2.0, 2.0), ("C", 8.0, 9.0), ("D", None, 3.0)], schema)
    saved = spark.createDataFrame([(0, 0.0, 0.0, 4), (1, 10.0, 10.0, None)], "cluster int, centre_lat double, centre_lon double, zone int")
    rows, unplaced = jobs.zone_new_stations(listed, earlier, saved)
    assert sorted(map(tuple, rows.collect())) == [("B", 2.0, 2.0, 0, 0.0, 0.0, 4), ("C", 8.0, 9.0, 1, 10.0, 10.0, None)]
    assert [r.sid for r in unplaced.collect()] == ["D"]


def test_zone_models_stay_as_saved(spark):
    d = data_dir("sf0.001")
    first, second = (sorted(map(tuple, jobs.station_zone_assignment(spark, d).collect())) for _ in range(2))
    assert first == second and len(first) > 0
    centres = {r[3]: r[4:6] for r in first}
    assert all(r[4:6] == centres[r[3]] for r in first)


def test_exact_curves_accuse_nothing(spark):
    # Made-up readings on three days that a yearly curve meets exactly, and one flagged far away.
    days = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 8, 1)]
    rows = [("S", d, m, float(v), None, 1) for m in ("TMAX", "TMIN", "PRCP") for d, v in zip(days, (10, 70, 40)) for _ in range(20)]
    rows.append(("S", days[0], "TMAX", 9999.0, "X", 1))
    schema = "sid string, date date, measure string, value double, q_flag string, cluster int"
    assert cl.suspect_temperatures(spark.createDataFrame(rows, schema)).count() == 0
    noisy = rows + [("S", d, "TMAX", float(v + off), None, 1) for d, v in zip(days, (10, 70, 40)) for off in (-5, 5)]
    found = cl.suspect_temperatures(spark.createDataFrame(noisy, schema)).collect()
    assert [(r.value, r.flagged) for r in found] == [(9999.0, True)]
