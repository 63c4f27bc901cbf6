"""The layered directory layout in which jobs publish their tables."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lowtide.sources import files
from lowtide.sources.scratch import get_shared_folder
from lowtide.sources.tables import Table

log = logging.getLogger(__name__)


class Layer(StrEnum):
    """Data layers of a workspace, from raw data to reports."""

    RAW = "01_raw"
    ELABORATION = "02_elaboration"
    PRIMARY = "03_primary"
    PROCESSING = "04_processing"
    FEATURES = "05_features"
    SCORING = "06_scoring"
    OUTPUT = "07_output"
    REPORTING = "08_reporting"


@dataclass(frozen=True)
class Workspace:
    """A root directory with one subdirectory per layer, plus ``artifacts`` for non-table files."""

    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession) -> Workspace:
        """Return a new, empty workspace under the session's shared directory."""
        root = files.join(get_shared_folder(spark), f"workspace-{uuid.uuid4().hex}")
        log.info("publishing in the new workspace %s", root)
        return cls(spark, root)

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def artifact_path(self, *parts: str) -> str:
        return self.path("artifacts", *parts)

    def table(self, layer: Layer, name: str) -> Table:
        return Table(self.spark, self.path(layer, name))

    def create_layers(self) -> None:
        for layer in Layer:
            files.make_folder(self.spark, self.path(layer))

    def write_document(self, name: str, document: Any) -> int:
        """Write a new version of a JSON document, such as a feature list, and return its number."""
        folder = self.artifact_path("documents", name)
        versions = [
            int(file_name.partition(".")[0])
            for file_name in files.list_names(self.spark, folder)
        ]
        version = max(versions, default=0) + 1
        files.write_json(
            self.spark, files.join(folder, f"{version:08d}.json"), document
        )
        return version

    def read_document(self, name: str) -> Any:
        """Read the latest version of a JSON document."""
        folder = self.artifact_path("documents", name)
        version_files = files.list_names(self.spark, folder)
        if not version_files:
            raise FileNotFoundError(f"no document '{name}' in {self.root}")
        return files.read_json(self.spark, files.join(folder, version_files[-1]))


def publish(
    df: DataFrame, workspace: Workspace | None, layer: Layer, name: str
) -> DataFrame:
    """Overwrite a layer table with ``df``, record its profile and return the stored data."""
    table = (workspace or Workspace.new(df.sparkSession)).table(layer, name)
    table.replace(df)
    return table.read()
