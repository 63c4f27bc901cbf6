"""Versioned Parquet tables with atomic commits.

Each write goes to a new version directory and is committed only once its profile, a small JSON
metadata file, is written next to the data. The profile records what was written and which
versions make up the table, so an interrupted write leaves the last committed version readable
and nothing is ever overwritten in place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lowtide.session import fits_broadcast, get_rows_per_task, spread
from lowtide.sources import files
from lowtide.sources.scratch import compact_parquet_options, stage

PROFILE_FILE = "_profile.json"

# A keyed table is compacted once it has this many live versions; until then upserts write deltas.
MAX_KEYED_FOLDERS = 16

VERSION_COLUMN = "_version"
DELETED_COLUMN = "_deleted"
_MONTH_COLUMN = "_month"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match the target table's schema."""


@dataclass(frozen=True)
class WriteProfile:
    """Metadata for one committed write. ``num_rows`` counts the rows of that write only."""

    version: int
    num_rows: int
    num_columns: int
    column_names: list[str]
    schema: dict
    live_versions: list[int]
    key: list[str]
    partition_by: list[str]
    notes: dict[str, Any]
    has_tails: bool = False


def conform_to_schema(frame: DataFrame, schema: StructType) -> DataFrame:
    """Reorder columns to match ``schema``; raise on missing or extra columns and type mismatches."""
    expected_types = {field.name: field.dataType.simpleString() for field in schema}
    actual_types = dict(frame.dtypes)
    mismatches = [
        f"{name} is {actual_types.get(name, 'absent')} but must be {expected_types.get(name, 'absent')}"
        for name in {**expected_types, **actual_types}
        if expected_types.get(name) != actual_types.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError("rows do not fit the table: " + "; ".join(mismatches))
    return frame.select(*expected_types)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table that supports a single writer and concurrent readers.

    ``notes`` are custom metadata committed atomically with a write's rows. Jobs record their
    progress there so that they can detect a retried write.
    """

    spark: SparkSession
    path: str
    month_column: str | None = None

    def filed_by_month(self, date_column: str) -> Table:
        """Return this table set to write separate files per month, so date filters can skip files."""
        return Table(self.spark, self.path, date_column)

    def folder(self, version: int) -> str:
        return files.join(self.path, f"v{version:08d}")

    def profile(self) -> WriteProfile | None:
        """Return the profile of the latest committed write, or None if there is none."""
        for version in reversed(self._started_versions()):
            path = files.join(self.folder(version), PROFILE_FILE)
            if files.exists(self.spark, path):
                return WriteProfile(**files.read_json(self.spark, path))
        return None

    def exists(self) -> bool:
        return self.profile() is not None

    def is_unfinished(self) -> bool:
        """Return whether writes were started but none has been committed."""
        return bool(self._started_versions()) and not self.exists()

    def notes(self) -> dict[str, Any]:
        profile = self.profile()
        return profile.notes if profile else {}

    def obsolete_folders(self) -> list[str]:
        """List the directories of superseded and aborted writes. Cleanup is left to the operator."""
        profile = self._required_profile()
        older_versions = (
            version for version in self._started_versions() if version < profile.version
        )
        return [
            self.folder(version)
            for version in older_versions
            if version not in profile.live_versions
        ]

    def read(self) -> DataFrame:
        """Read the latest committed snapshot of the table."""
        return self._read(self._required_profile())

    def read_writes(self) -> DataFrame:
        """Read all rows of every live version, including superseded rows, with ``VERSION_COLUMN``.

        Unlike :meth:`read` on a keyed table, this needs no shuffle and allows predicate pushdown.
        """
        profile = self._required_profile()
        schema = StructType.fromJson(profile.schema).add(VERSION_COLUMN, "integer")
        return self._scan(profile.live_versions, schema).fillna(
            profile.live_versions[0], VERSION_COLUMN
        )

    def read_appended(
        self, after_version: int = 0, up_to_version: int | None = None
    ) -> DataFrame:
        """Read only the rows appended in the version range ``(after_version, up_to_version]``."""
        profile = self._required_profile()
        max_version = profile.version if up_to_version is None else up_to_version
        versions = [
            version
            for version in profile.live_versions
            if after_version < version <= max_version
        ]
        return self._scan(versions, StructType.fromJson(profile.schema))

    def replace(
        self,
        frame: DataFrame,
        notes: Mapping[str, Any] | None = None,
        partition_by: Sequence[str] = (),
    ) -> WriteProfile:
        """Overwrite the table with ``frame``."""
        return self._write(frame, frame.schema, [], [], notes, partition_by)

    def append(
        self, frame: DataFrame, notes: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Append rows by column name, creating the table if needed, and return the appended rows.

        Existing notes are carried forward, since the rows they describe remain in the table.
        """
        profile = self._profile_to_extend()
        if profile and profile.key:
            raise ValueError(
                f"{self.path} is keyed by {profile.key}; upsert into it instead"
            )
        if profile:
            frame = conform_to_schema(frame, StructType.fromJson(profile.schema))
            notes = profile.notes | dict(notes or {})
        retained_versions = profile.live_versions if profile else []
        return self._scan(
            [self._write(frame, frame.schema, retained_versions, [], notes).version],
            frame.schema,
        )

    def append_new(self, frame: DataFrame, key: Sequence[str]) -> DataFrame:
        """Append only the rows whose key is not yet in the table, making retries idempotent.

        Only existing keys within the incoming key range are read, so none if keys keep increasing.
        """
        if self.exists():
            existing_keys = self.read().select(*key)
            key_ranges = frame.agg(
                *[F.array(F.min(name), F.max(name)) for name in key]
            ).first()
            for name, (low, high) in zip(key, key_ranges):
                existing_keys = existing_keys.where(F.col(name).between(low, high))
            frame = frame.join(existing_keys, list(key), "left_anti")
        return self.append(frame)

    def upsert(
        self,
        changes: DataFrame,
        key: Sequence[str],
        delete: Column | None = None,
        notes: Mapping[str, Any] | None = None,
        tails: bool = False,
    ) -> None:
        """Insert or update one row per non-null key, and delete rows where ``delete`` is true.

        Upserts are merge-on-read: only changed rows are written, so the cost scales with the
        size of the change. Set ``tails`` only if the last key column orders the rows within a
        group and ``changes`` contains every row of a group from its first changed row onward.
        Readers then merge per group instead of per row.
        """
        profile = self._profile_to_extend()
        schema = StructType.fromJson(profile.schema) if profile else changes.schema
        is_deleted = (
            F.lit(False) if delete is None else F.coalesce(delete, F.lit(False))
        )
        changes = conform_to_schema(changes, schema).withColumn(
            DELETED_COLUMN, is_deleted
        )
        if profile is None:
            self._write(
                changes.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN),
                schema,
                [],
                key,
                notes,
            )
        elif (
            profile.key != list(key) or len(profile.live_versions) >= MAX_KEYED_FOLDERS
        ):
            self._write(
                _apply_changes(self._read(profile), changes, key),
                schema,
                [],
                key,
                notes,
            )
        else:
            changes = changes.withColumn(VERSION_COLUMN, F.lit(profile.version + 1))
            has_tails = tails and (profile.has_tails or len(profile.live_versions) == 1)
            self._write(
                changes, schema, profile.live_versions, key, notes, has_tails=has_tails
            )

    def _started_versions(self) -> list[int]:
        names = files.list_names(self.spark, self.path)
        return [
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        ]

    def _profile_to_extend(self) -> WriteProfile | None:
        profile = self.profile()
        if profile and profile.partition_by:
            raise ValueError(f"{self.path} is partitioned and can only be replaced")
        return profile

    def _required_profile(self) -> WriteProfile:
        profile = self.profile()
        if profile is None:
            raise FileNotFoundError(f"no complete table at {self.path}")
        return profile

    def _write(
        self,
        frame: DataFrame,
        schema: StructType,
        retained_versions: Sequence[int],
        key: Sequence[str],
        notes: Mapping[str, Any] | None,
        partition_by: Sequence[str] = (),
        has_tails: bool = False,
    ) -> WriteProfile:
        version = max(self._started_versions(), default=0) + 1
        observation = Observation()
        observed_df = frame.observe(observation, F.count("*").alias("rows"))
        partition_columns = list(partition_by)
        if self.month_column:
            observed_df = observed_df.withColumn(
                _MONTH_COLUMN, F.trunc(self.month_column, "month")
            )
            partition_columns.append(_MONTH_COLUMN)
        writer = observed_df.write.options(**compact_parquet_options(frame))
        writer.parquet(self.folder(version), partitionBy=partition_columns or None)
        profile = WriteProfile(
            version=version,
            num_rows=observation.get["rows"],
            num_columns=len(schema),
            column_names=schema.names,
            schema=schema.jsonValue(),
            live_versions=[*retained_versions, version],
            key=list(key),
            partition_by=list(partition_by),
            notes=dict(notes or {}),
            has_tails=has_tails,
        )
        files.write_json(
            self.spark, files.join(self.folder(version), PROFILE_FILE), asdict(profile)
        )
        return profile

    def _scan(
        self, versions: Sequence[int], schema: StructType, is_partitioned: bool = False
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option(
            "recursiveFileLookup", not is_partitioned
        )
        df = reader.parquet(*map(self.folder, versions))
        return df if df.columns == schema.names else df.select(*schema.names)

    def _read(self, profile: WriteProfile) -> DataFrame:
        schema = StructType.fromJson(profile.schema)
        base_version, *delta_versions = profile.live_versions
        if not (profile.key and delta_versions):
            return self._scan(profile.live_versions, schema, bool(profile.partition_by))
        if profile.has_tails:
            return self._read_tails(profile, schema)
        value_columns = [
            name for name in [*schema.names, DELETED_COLUMN] if name not in profile.key
        ]
        latest_values = [
            F.max_by(name, VERSION_COLUMN).alias(name) for name in value_columns
        ]
        base = self._scan([base_version], schema)
        changes = self._scan(delta_versions, changelog_schema(schema))
        n_base = self._rows_written([base_version])
        n_changes = self._rows_written(delta_versions)
        if n_changes <= max(n_base, get_rows_per_task(self.spark)):
            return _apply_changes(
                base, changes.groupBy(*profile.key).agg(*latest_values), profile.key
            )
        # An anti-join merge would shuffle the base anyway, and shuffle the larger change set twice.
        changelog = self._scan(profile.live_versions, changelog_schema(schema)).fillna(
            base_version, VERSION_COLUMN
        )
        merged = (
            spread(changelog, n_base + n_changes, *profile.key)
            .groupBy(*profile.key)
            .agg(*latest_values)
        )
        return merged.where(f"{DELETED_COLUMN} IS NOT TRUE").select(*schema.names)

    def _rows_written(self, versions: Sequence[int]) -> int:
        paths = (files.join(self.folder(version), PROFILE_FILE) for version in versions)
        return sum(files.read_json(self.spark, path)["num_rows"] for path in paths)

    def _read_tails(self, profile: WriteProfile, schema: StructType) -> DataFrame:
        """Read each version's rows per group, up to the position where a later version supersedes them."""
        *group_columns, order_column = profile.key
        versions = profile.live_versions
        range_key = [*group_columns, VERSION_COLUMN]
        changelog = self._scan(versions, changelog_schema(schema)).fillna(
            versions[0], VERSION_COLUMN
        )
        bounds = F.min(order_column).alias("_from"), F.max(order_column).alias("_to")
        ranges = changelog.groupBy(*range_key).agg(*bounds)
        newest_first = Window.partitionBy(*group_columns).orderBy(
            F.desc(VERSION_COLUMN)
        )
        cutoff = F.min("_from").over(
            newest_first.rowsBetween(Window.unboundedPreceding, -1)
        )
        cutoffs = stage(
            ranges.withColumn("_end", cutoff)
            .where("_end <= _to")
            .select(*range_key, "_end")
        )
        can_broadcast = fits_broadcast(cutoffs)

        def read_live_rows(version: int) -> DataFrame:
            version_cutoffs = cutoffs.where(F.col(VERSION_COLUMN) == version).drop(
                VERSION_COLUMN
            )
            df = self._scan([version], changelog_schema(schema)).where(
                f"{DELETED_COLUMN} IS NOT TRUE"
            )
            joined = df.join(
                F.broadcast(version_cutoffs) if can_broadcast else version_cutoffs,
                group_columns,
                "left",
            )
            return joined.where(
                F.isnull("_end") | (F.col(order_column) < F.col("_end"))
            )

        return reduce(DataFrame.union, map(read_live_rows, versions)).select(
            *schema.names
        )


def changelog_schema(schema: StructType) -> StructType:
    """Return a keyed table's changelog schema. Its base version lacks the two added columns."""
    return (
        StructType(list(schema))
        .add(DELETED_COLUMN, "boolean")
        .add(VERSION_COLUMN, "integer")
    )


def _apply_changes(
    base: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    unchanged = base.join(changes.select(*key), list(key), "left_anti").select(
        *base.columns
    )
    return unchanged.unionByName(
        changes.where(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
    )
