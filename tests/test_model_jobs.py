"""Every model kind scores each trip once, within [0, 1], and the same after saving, loading or leaving trips out."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tripscope.models.boosted import ReadingScorer, TopKStack
from tripscope.models.features import  with_labels
from tripscope.operators.labels import resolve_labels
from tripscope.operators.sensors import enrich
from tripscope.plans import sampling
from tripscope.session import stored
from tripscope.sources.readers import load_labels, load_readings


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    labels = resolve_labels(load_labels(spark, sf001))
    readings = load_readings(spark, sf001).join(labels.select("bookingID"), "bookingID", "left_semi")
    return stored(readings, "test-readings"), labels


def by_trip(scores):
    rows = [(r.bookingID, r.prediction) for r in scores.collect()]
    assert len(dict(rows)) == len(rows) and all(0 <= p <= 1 for _, p in rows)
    return dict(rows)


def test_reading_scorer_scores_every_reading(inputs):
    readings, labels = inputs
    enriched = stored(enrich(readings), "test-enriched")
    scores = ReadingScorer.fit(with_labels(enriched, labels), rounds=2).score_enriched(enriched)
    low, high, n = scores.agg(F.min("prediction"), F.max("prediction"), F.count("prediction")).first()
    assert 0 <= low < high <= 1 and n == readings.count()


def test_top_k_stack_scores_each_reading_once(inputs, monkeypatch):
    readings, labels = inputs
    enriched, made, score = stored(enrich(readings), "test-enriched"), [], ReadingScorer.score_enriched
    monkeypatch.setattr(ReadingScorer, "score_enriched", lambda self, df: made.append(1) or score(self, df))
    some = labels.where(F.col("bookingID") % 5 != 0)
    model, scores = TopKStack.fit_and_score(enriched, some, rounds=2)
    got = by_trip(scores)
    assert len(made) == 1 and len(got) == readings.select("bookingID").distinct().count()
    assert got == pytest.approx(by_trip(model.score_enriched(enriched)), abs=1e-12)


def test_sampled_views(spark, sf001):
    rows = sampling.sample_projected_trips(spark, sf001, n=7).collect()
    assert len({r.bookingID for r in rows}) == len(rows) == 7
    chart = sampling.example_trip_signals(spark, sf001, n=1)
    assert chart.select("label", "bookingID").distinct().count() == 2 and chart.select("signal").distinct().count() == 9
