"""Landing, lineage, run, energy, weather and accelerometer queries against
their SQL statements, and the window jobs against a direct recomputation."""

import numpy as np
import pytest

from featureline.plans import accel, energy, landing, lineage, weather

CASES = [
    (landing.landing_flatten_people, landing.LANDING_FLATTEN_PEOPLE_SQL),
    (landing.landing_validate_requests, landing.LANDING_VALIDATE_REQUESTS_SQL),
    (lineage.lineage_parents, lineage.LINEAGE_PARENTS_SQL),
    (lineage.artifact_catalog, lineage.ARTIFACT_CATALOG_SQL),
    (lineage.best_runs, lineage.BEST_RUNS_SQL),
    (energy.energy_fill_forward_backward, energy.ENERGY_FILL_FORWARD_BACKWARD_SQL),
    (energy.energy_latest_readings, energy.ENERGY_LATEST_READINGS_SQL),
    (energy.energy_clean_load_report, energy.ENERGY_CLEAN_LOAD_REPORT_SQL),
    (energy.energy_point_in_time_features, energy.ENERGY_POINT_IN_TIME_FEATURES_SQL),
    (lineage.model_registry_history, lineage.MODEL_REGISTRY_HISTORY_SQL),
    (weather.weather_parse_features, weather.WEATHER_PARSE_FEATURES_SQL),
    (weather.weather_split_temporal, weather.WEATHER_SPLIT_TEMPORAL_SQL),
    (accel.accel_clean_lines, accel.ACCEL_CLEAN_LINES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_table_query_matches_sql(spark, root, duck, matches, fn, sql):
    matches(fn(spark, root), duck, sql)


def _weather_frame(duck):
    df = duck.execute("SELECT * FROM weather").df()
    df["ts"] = __import__("pandas").to_datetime(df["date_time"], format="%d.%m.%Y %H:%M:%S", errors="coerce")
    df = df[df["ts"].notna()].drop_duplicates()
    df["t"] = df["ts"].astype("int64") // 10**9
    wv = df["wv_m_per_s"].where(df["wv_m_per_s"] != -9999.0, 0.0)
    th = np.radians(df["wd_deg"])
    df["wx"], df["wy"] = wv * np.cos(th), wv * np.sin(th)
    for name, period in (("day", 86400.0), ("year", 365.2425 * 86400.0)):
        df[f"{name}_sin"] = np.sin(df["t"] * 2 * np.pi / period)
        df[f"{name}_cos"] = np.cos(df["t"] * 2 * np.pi / period)
    df = df.sort_values(["station_id", "ts"] + weather.MEASURES, kind="mergesort")
    df["r"] = df.groupby("station_id").cumcount()
    df["m"] = df.groupby("station_id")["r"].transform("size")
    df["split"] = np.where(df["r"] < np.floor(df["m"] * 0.7), "train", "test")
    train = df[df["split"] == "train"]
    for c in weather.FEATURES:
        df[c] = (df[c] - train[c].mean()) / train[c].std(ddof=0)
    return df


def test_forecast_windows_match_direct_recomputation(spark, root, duck):
    history, horizon, stride = 8, 2, 2
    got = {(r["station_id"], r["window_start"]): r
           for r in weather.weather_forecast_examples(spark, root, history, horizon, stride).collect()}
    df = _weather_frame(duck)
    want = {}
    for (station, split), g in df.groupby(["station_id", "split"]):
        vals = g[weather.FEATURES].to_numpy()
        target = g["t_degc"].to_numpy()
        starts = g["ts"].to_list()
        span = history + horizon
        for s in range(len(g)):
            idx = [s + stride * j for j in range(span)]
            if idx[-1] >= len(g):
                break
            feats = vals[idx[:history]]
            if np.isnan(feats).any() or np.isnan(vals[idx]).any() or np.isnan(target[idx[-1]]):
                continue
            want[(station, starts[s].to_pydatetime())] = (split, feats, target[idx[-1]])
    assert set(got) == set(want)
    for key, (split, feats, target) in want.items():
        row = got[key]
        assert row["split"] == split
        assert np.allclose(np.array(row["features"]), feats, atol=1e-9)
        assert row["target"] == pytest.approx(target, abs=1e-9)


def test_activity_windows_match_direct_recomputation(spark, root, duck):
    import pandas as pd
    got = {(r["user_id"], r["window_index"]): r for r in accel.activity_window_examples(spark, root, 8, 4).collect()}
    lines = duck.execute("SELECT DISTINCT ON (file_name, line) file_name, line FROM accel_lines").df()
    text = lines["line"].str.replace(r",?;$", "", regex=True)
    parts = text.str.split(",")
    ok = parts.str.len() == 6
    rec = pd.DataFrame(parts[ok].tolist(), columns=["user_id", "activity", "ts", "x", "y", "z"])
    for c in ("user_id", "ts"):
        rec[c] = pd.to_numeric(rec[c], errors="coerce", downcast=None)
        rec = rec[rec[c].notna() & (rec[c] == rec[c].round())]
    for c in ("x", "y", "z"):
        rec[c] = pd.to_numeric(rec[c], errors="coerce")
    rec = rec[rec[["x", "y", "z"]].notna().all(axis=1) & (rec["activity"] != "")]
    rec["user_id"] = rec["user_id"].astype("int64")
    rec["split"] = np.where(rec["user_id"] % 1000 <= 30, "train", "test")
    train = rec[rec["split"] == "train"]
    for c in ("x", "y", "z"):
        rec[c] = (rec[c] - train[c].mean()) / train[c].std(ddof=0)
    want = {}
    for user, g in rec.sort_values(["user_id", "ts", "activity", "x", "y", "z"]).groupby("user_id"):
        for k in range(0, len(g) // 4 + 1):
            w = g.iloc[4 * k: 4 * k + 8]
            if len(w) < 8:
                break
            counts = w["activity"].value_counts()
            label = sorted(counts[counts == counts.max()].index)[0]
            want[(user, k)] = (w[["x", "y", "z"]].to_numpy(), label)
    assert set(got) == set(want)
    for key, (feats, label) in want.items():
        assert got[key]["label"] == label
        assert np.allclose(np.array(got[key]["features"]), feats, atol=1e-9)
