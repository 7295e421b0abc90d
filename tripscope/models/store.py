"""Saving and loading trip models by their stored kind tag.

A saved model is a folder: ``meta`` holds one JSON line with the kind tag,
the ordered feature list and any small parameters (such as the network's
1,345 weights); Spark ML stages sit in sub-folders. Everything is written
through Spark, so the folder may live on any file system the cluster reads.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import SparkSession


class ModelKindError(ValueError):
    """A saved model has no kind tag, an unknown one, or not the expected one."""


def write_meta(spark: SparkSession, path: str, meta: dict) -> None:
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
        os.path.join(path, "meta")
    )


def read_meta(spark: SparkSession, path: str) -> dict:
    try:
        rows = spark.read.text(os.path.join(path, "meta")).collect()
    except Exception as exc:
        raise ModelKindError(f"no model kind tag under {path}") from exc
    if not rows:
        raise ModelKindError(f"empty model kind tag under {path}")
    meta = json.loads(rows[0][0])
    if not meta.get("kind"):
        raise ModelKindError(f"model under {path} has no kind tag")
    return meta


def registry() -> dict:
    from tripscope.models.boosted import ReadingScorer, TopKStack
    from tripscope.models.cnn import CnnModel
    from tripscope.models.forest import ForestModel
    from tripscope.models.stack import StackModel

    return {m.kind: m for m in (ForestModel, CnnModel, StackModel, ReadingScorer, TopKStack)}


def load_model(spark: SparkSession, path: str, expected: str | None = None):
    """Load the model saved at ``path``, choosing its class by the stored tag.

    A missing or unknown tag, or a tag other than ``expected``, is an error.
    """
    meta = read_meta(spark, path)
    kind = meta["kind"]
    kinds = registry()
    if kind not in kinds:
        raise ModelKindError(f"unknown model kind {kind!r} under {path}")
    if expected is not None and kind != expected:
        raise ModelKindError(f"model under {path} is {kind!r}, not {expected!r}")
    return kinds[kind].load(spark, path, meta)


TRIP_MODEL_KINDS = ("rf", "cnn", "cnn-rf-stack")


def load_trip_model(spark: SparkSession, path: str):
    """Load a model that scores whole trips (rf, cnn or cnn-rf-stack)."""
    model = load_model(spark, path)
    if model.kind not in TRIP_MODEL_KINDS:
        raise ModelKindError(f"model under {path} is {model.kind!r}, which does not score trips")
    return model
