"""External catalog tables over existing files, and parameterized SQL queries."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowtide.functions.dates import date_literal
from lowtide.session import get_shuffle_partitions
from lowtide.sources import delimited, files
from lowtide.sources.tables import (
    DELETED_COLUMN,
    VERSION_COLUMN,
    Table,
    changelog_schema,
    conform_to_schema,
)
from lowtide.sources.workspace import Layer, Workspace


class PartitionFilterRequiredError(ValueError):
    """Raised when a table too large for a full scan is read without a date partition filter."""


@dataclass(frozen=True)
class Warehouse:
    """A catalog namespace of external tables. Dropping them does not delete the data files."""

    spark: SparkSession
    namespace: str

    @classmethod
    def of(cls, workspace: Workspace, namespace: str | None = None) -> Warehouse:
        """Get or create a workspace's namespace. The default name is derived from its root path."""
        namespace = (
            namespace
            or f"lowtide_{hashlib.sha1(workspace.root.encode()).hexdigest()[:12]}"
        )
        location = _quote_literal(workspace.artifact_path("warehouse"))
        workspace.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(namespace)} LOCATION {location}"
        )
        return cls(workspace.spark, namespace)

    def qualified(self, name: str) -> str:
        return f"{_quote_identifier(self.namespace)}.{_quote_identifier(name)}"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def table_names(self) -> list[str]:
        rows = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.namespace)}"
        ).collect()
        names = {row.tableName for row in rows if not row.isTemporary}
        return sorted(names - set(map(_changelog_table_name, names)))

    def register_delimited(
        self, name: str, path: str, schema: str | None = None, separator: str = ","
    ) -> DataFrame:
        """Create or replace a table over delimited files, inferring the schema if none is given."""
        self.drop_table(name)
        return self.spark.catalog.createTable(
            self.qualified(name),
            path,
            "csv",
            schema and StructType.fromDDL(schema),
            inferSchema="true",
            **delimited.strict_read_options(separator),
        )

    def register_stored(self, name: str, table: Table) -> None:
        """Create or replace an external table over a layer table's live files, without writing data.

        A keyed table with deltas is registered as a view that returns the latest row per key.
        """
        profile = table.profile()
        schema = StructType.fromJson(profile.schema).toNullable()
        qualified_name = self.qualified(name)
        folders = [table.folder(version) for version in profile.live_versions]
        versions = ",".join(folder.rpartition("/")[2] for folder in folders)
        location = (
            folders[0]
            if len(folders) == 1
            else files.join(table.path, f"{{{versions}}}")
        )
        self.drop_table(name)
        if not profile.key or len(folders) == 1:
            self._declare(qualified_name, schema, location, profile.partition_by)
            return
        changelog_table = self.qualified(_changelog_table_name(name))
        self._declare(changelog_table, changelog_schema(schema), location)
        self.spark.sql(
            f"""CREATE VIEW {qualified_name} AS SELECT {_quote_identifiers(schema.names)} FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY {_quote_identifiers(profile.key)} ORDER BY {VERSION_COLUMN} DESC NULLS LAST
                ) AS _age FROM {changelog_table}
            ) WHERE _age = 1 AND {DELETED_COLUMN} IS NOT TRUE"""
        )

    def register_layers(self, workspace: Workspace) -> dict[str, Layer]:
        """Register every dataset in the workspace layers and return a name-to-layer mapping.

        If two datasets have the same name, the one in the later layer takes precedence.
        """
        datasets = {
            entry.partition(".")[0]: (layer, workspace.table(layer, entry))
            for layer in sorted(Layer)
            for entry in files.list_names(self.spark, workspace.path(layer))
            if not workspace.table(layer, entry).is_unfinished()
        }
        for name, (_, table) in datasets.items():
            if table.exists():
                self.register_stored(name, table)
            else:
                self.register_delimited(name, table.path)
        return {name: layer for name, (layer, _) in datasets.items()}

    def drop_table(self, name: str) -> None:
        catalog = self.spark.catalog
        if not catalog.tableExists(self.qualified(name)):
            return
        table_type = catalog.getTable(self.qualified(name)).tableType
        if table_type == "VIEW":
            self.spark.sql(f"DROP VIEW {self.qualified(name)}")
            self.drop_table(_changelog_table_name(name))
        elif table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        else:
            raise ValueError(
                f"{self.qualified(name)} is not external; dropping it would lose data"
            )

    def drop_tables(self) -> None:
        for name in self.table_names():
            self.drop_table(name)

    def drop(self) -> None:
        """Drop all tables, and then the namespace."""
        self.drop_tables()
        self.spark.sql(f"DROP DATABASE {_quote_identifier(self.namespace)} RESTRICT")

    def _declare(
        self,
        qualified_name: str,
        schema: StructType,
        location: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        partition_clause = f"PARTITIONED BY ({_quote_identifiers(partition_by)})"
        layout_clause = (
            partition_clause if partition_by else "OPTIONS (recursiveFileLookup true)"
        )
        self.spark.sql(
            f"CREATE TABLE {qualified_name} ({schema.toDDL()}) USING parquet {layout_clause} "
            f"LOCATION {_quote_literal(location)}"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(qualified_name)


@dataclass(frozen=True)
class DailyTable:
    """A table with an explicit schema and daily partitions. Reads require a date filter."""

    warehouse: Warehouse
    name: str
    storage: Table
    schema: str
    day_column: str

    def replace(self, frame: DataFrame, is_clustered: bool = False) -> None:
        """Overwrite the table. Set ``is_clustered`` if each input partition spans only a few days."""
        df = conform_to_schema(frame, StructType.fromDDL(self.schema))
        if not is_clustered:
            # Range partitioning writes one file for a small day and splits a skewed day across tasks.
            # The partition count is fixed, since opening a file per day is slow even with little data.
            sort_columns = [self.day_column, *df.drop(self.day_column).columns]
            df = df.repartitionByRange(
                get_shuffle_partitions(frame.sparkSession), *sort_columns
            )
        self.storage.replace(df, partition_by=[self.day_column])
        self.warehouse.register_stored(self.name, self.storage)

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the rows in an inclusive date range, pruning all other partitions."""
        if first_day is None and last_day is None:
            raise PartitionFilterRequiredError(
                f"{self.name} needs a filter on {self.day_column}"
            )
        df = self.warehouse.table(self.name)
        day = F.col(self.day_column)
        if first_day is not None:
            df = df.where(day >= date_literal(first_day))
        if last_day is not None:
            df = df.where(day <= date_literal(last_day))
        return df


def run_stored_query(
    spark: SparkSession, query: str, tables: Mapping[str, DataFrame], **params: Any
) -> DataFrame:
    """Run a SQL query with named ``{table}`` and ``:value`` placeholders.

    Values are bound as parameters and never interpolated into the SQL text.
    """
    return spark.sql(query, args=params, **tables)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_identifiers(identifiers: Sequence[str]) -> str:
    return ", ".join(map(_quote_identifier, identifiers))


def _changelog_table_name(name: str) -> str:
    """Return the name of the changelog table that backs a keyed table's view."""
    return f"{name}__changes"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
