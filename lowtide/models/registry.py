"""Saved models, the training run report, and the registry of promoted versions."""

from __future__ import annotations

import time
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lowtide.config import AUC_GOAL
from lowtide.models.classifiers import Classifier
from lowtide.sources import files
from lowtide.sources.tables import Table
from lowtide.sources.workspace import Layer, Workspace

DEFAULT_MODEL_NAME = "balance_distress"

_METADATA_FILE = "model.json"


class ModelNotFoundError(LookupError):
    """Raised when no saved or promoted model has the given name."""
