"""Models in service: every saved model stays, and a pointer says which one serves."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from stemline.operators.classifiers import load_model, save_model
from stemline.workspace import newest_text, publish_text

_SERVING = "serving-"


def serve_model(spark: SparkSession, model: PipelineModel, root: str, name: str) -> None:
    """Save a model under ``root/name`` and let it serve from then on.

    It is saved whole before the pointer moves, so that readers find the model before it until then, and for good if saving fails.
    """
    folder = f"{root.rstrip('/')}/{name}"
    version = f"model-{uuid.uuid4().hex[:12]}"
    save_model(model, folder, version)
    newest = newest_text(spark, folder, _SERVING)
    publish_text(spark, folder, _SERVING, newest[0] + 1 if newest else 0, version)


def serving_model(spark: SparkSession, root: str, name: str) -> PipelineModel:
    """The model that serves under ``root/name``."""
    folder = f"{root.rstrip('/')}/{name}"
    newest = newest_text(spark, folder, _SERVING)
    if newest is None:
        raise FileNotFoundError(f"no model serves under {folder}")
    return load_model(folder, newest[1])
