"""Laws of the jobs whose exact output is open, checked by brute force on sf0.01."""

import numpy as np
import pandas as pd

from tripscope.plans import features, profiles, sampling
from tripscope.schema import SENSOR_COLUMNS
from tripscope.sources.readers import load_labels, load_readings


def test_approx_trip_count_within_five_percent(spark, sf001):
    r = load_readings(spark, sf001, source=True).toPandas()
    got = profiles.approx_trip_count(spark, sf001).toPandas()
    assert len(got) == r["source_file"].nunique() + 1
    for _, row in got.iterrows():
        part = r if row["source_file"] is None else r[r["source_file"] == row["source_file"]]
        exact = part["bookingID"].nunique()
        assert row["reading_rows"] == len(part)
        assert abs(row["approx_trips"] - exact) <= 0.05 * exact and row["approx_trips"] <= row["reading_rows"]


def test_approx_quantiles_rank_error(spark, sf001):
    r = load_readings(spark, sf001).toPandas()
    got = profiles.approx_signal_quantiles(spark, sf001).toPandas().set_index("signal")
    assert sorted(got.index) == sorted(SENSOR_COLUMNS)
    for c in SENSOR_COLUMNS:
        v = np.sort(r[c].dropna().to_numpy())
        n = len(v)
        assert got.loc[c, "n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            q = got.loc[c, col]
            lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right")
            assert hi > lo and lo <= p * n + 0.01 * n and hi >= p * n - 0.01 * n
        assert got.loc[c, "q25"] <= got.loc[c, "q50"] <= got.loc[c, "q75"]


def test_sample_counts_match_brute_force(spark, sf001):
    r = load_readings(spark, sf001).toPandas()
    lab = load_labels(spark, sf001).toPandas()
    got = sampling.sample_trips(spark, sf001, n=10, seed=3).toPandas()
    assert len(got) == 10 and got["bookingID"].is_unique
    for _, row in got.iterrows():
        assert row["reading_rows"] == (r["bookingID"] == row["bookingID"]).sum()
        assert row["label_rows"] == (lab["bookingID"] == row["bookingID"]).sum()
    split = sampling.split_trips(spark, sf001, ratio=0.3, seed=3).toPandas()
    assert len(split) == r["bookingID"].nunique()
    assert (split["part"] == "holdout").sum() == round(0.3 * len(split))


def test_sequences_have_fixed_length_and_end_with_last_reading(spark, sf001):
    seqs = features.trip_sequences(spark, sf001, maxlen=64).toPandas().set_index("bookingID")
    enriched = features.enrich_readings(spark, sf001).toPandas()
    assert all(len(v) == 64 * 16 for v in seqs["values"])
    timed = enriched[enriched["second"].notna()]
    for trip, rows in timed.groupby("bookingID"):
        if enriched[(enriched["bookingID"] == trip) & enriched["second"].isna()].shape[0]:
            continue
        last = rows.sort_values("sequence").iloc[-1]
        tail = np.asarray(seqs.loc[trip, "values"][-16:])
        assert np.isclose(tail[9], 0.0 if pd.isna(last["Speed"]) else last["Speed"] / 35)
        assert np.isclose(tail[11], last["second"] / 1750)
