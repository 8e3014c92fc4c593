"""Versioned tables that can be safely overwritten while they are being read.

Overwriting a directory that is also the job's input loses the data if the write fails. Instead,
each write goes to a new directory and is committed by a numbered manifest listing the table's data:

    <root>/data/write=<id>/part=<name>/...
    <root>/versions/00000007.json

A failed write never commits a manifest, so readers keep seeing the previous version. Tables have
named partitions (*parts*), usually dates, so a write can overwrite some and keep the rest.
Nothing is ever deleted; `unused_folders` lists cleanup candidates for a retention policy.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.sources.folders import Folder
from marketlake.sources.tables import empty_frame

_PART_COLUMN = "part"

# Compact a partition after this many writes so that small files do not accumulate.
MAX_WRITES_PER_PART = 16


class VersionedTable:
    """A table snapshot at the requested or latest version, advanced only by its own writes.

    A write raises `FileExistsError` if a concurrent writer has committed a newer version.
    The column names `write` and `part` are reserved: they are stored only in directory names.

    Attributes:
        version: The version number, or 0 if the table has never been written.
        notes: The writer's progress metadata, committed atomically with the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        version: int | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.root = str(root)
        self.data_folder = f"{root}/data"
        self.file_format = file_format
        self._versions = Folder(spark, f"{root}/versions")
        if version is None:
            version = int((self._versions.last_name() or "0").removesuffix(".json"))
        self.version = version
        manifest = (
            json.loads(self._versions.read_text(_file_name(version))) if version else {}
        )
        self.schema = (
            StructType.fromJson(manifest["schema"]) if manifest else StructType()
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._writes: dict[str, list[str]] = manifest.get("parts", {})

    @property
    def exists(self) -> bool:
        """Whether any version has been committed."""
        return self.version > 0

    @property
    def parts(self) -> list[str]:
        """Sorted names of the non-empty partitions."""
        return sorted(self._writes)

    @property
    def newest_parts(self) -> list[str]:
        """Sorted names of the partitions that this version wrote to."""
        version_prefix = f"{self.version:08d}-"
        return [
            part
            for part in self.parts
            if self._writes[part][-1].startswith(version_prefix)
        ]

    @property
    def scattered_parts(self) -> list[str]:
        """Sorted names of the partitions that need compaction."""
        return [
            part
            for part in self.parts
            if len(self._writes[part]) >= MAX_WRITES_PER_PART
        ]

    def partitions(self, parts: Iterable[str] | None = None) -> list[tuple[str, str]]:
        """Return a (write ID, partition name) pair for each directory in `folders`."""
        selected_parts = self.parts if parts is None else parts
        return [
            (write_id, part)
            for part in selected_parts
            for write_id in self._writes.get(part, ())
        ]

    def folders(self, parts: Iterable[str] | None = None) -> list[str]:
        """Return the data directories of the given partitions (all by default)."""
        partitions = self.partitions(parts)
        return [
            f"{self.data_folder}/write={write_id}/{_PART_COLUMN}={part}"
            for write_id, part in partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return unreferenced directories from older versions and failed or in-progress writes."""
        referenced_paths = set(self.folders())
        data_dir = Folder(self.spark, self.data_folder)
        write_dirs = [
            Folder(self.spark, f"{data_dir.path}/{name}") for name in data_dir.names()
        ]
        all_paths = [
            f"{write_dir.path}/{name}"
            for write_dir in write_dirs
            for name in write_dir.names()
        ]
        return [path for path in all_paths if path not in referenced_paths]

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default). Columns added later are null in older rows."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written at {self.root}.")
        paths = self.folders(parts)
        if not paths:
            return empty_frame(self.spark, self.schema)
        return self.spark.read.format(self.file_format).schema(self.schema).load(paths)

    def replace(
        self,
        df: DataFrame,
        part: Column | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the whole table with `df`, partitioned by the `part` expression."""
        new_writes = self._write(df, F.lit("all") if part is None else part)
        self._publish(new_writes, df.schema, notes)

    def replace_parts(
        self,
        df: DataFrame,
        part: Column,
        outdated: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` and drop any others listed in `outdated`."""
        outdated = set(outdated)
        retained_writes = {
            name: write_ids
            for name, write_ids in self._writes.items()
            if name not in outdated
        }
        self._publish(
            retained_writes | self._write(df, part), self._widened(df.schema), notes
        )

    def append(
        self, df: DataFrame, part: Column, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append `df`. `part` must also be valid for existing rows, because compaction uses it."""
        if parts_to_compact := self.scattered_parts:
            self.replace_parts(self.read(parts_to_compact), part)
        new_writes = self._write(df, part)
        merged_writes = {
            name: self._writes.get(name, []) + write_ids
            for name, write_ids in new_writes.items()
        }
        self._publish(self._writes | merged_writes, self._widened(df.schema), notes)

    def _write(self, df: DataFrame, part: Column) -> dict[str, list[str]]:
        write_id = f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        write_dir = Folder(self.spark, f"{self.data_folder}/write={write_id}")
        output_df = df.withColumn(_PART_COLUMN, part.cast("string"))
        output_df.write.format(self.file_format).partitionBy(_PART_COLUMN).save(
            write_dir.path
        )
        return {
            name.removeprefix(f"{_PART_COLUMN}="): [write_id]
            for name in write_dir.names()
        }

    def _widened(self, schema: StructType) -> StructType:
        new_fields = [field for field in schema if field.name not in self.schema.names]
        return StructType([*self.schema, *new_fields])

    def _publish(
        self,
        writes: dict[str, list[str]],
        schema: StructType,
        notes: Mapping[str, Any] | None,
    ) -> None:
        schema = StructType(
            [field for field in schema if field.name != _PART_COLUMN]
        ).toNullable()
        notes = {**self.notes, **(notes or {})}
        manifest = {"schema": schema.jsonValue(), "parts": writes, "notes": notes}
        self._versions.create_text(_file_name(self.version + 1), json.dumps(manifest))
        self.version += 1
        self.schema, self.notes, self._writes = schema, notes, writes


def publish(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at `root` with `df` and read it back."""
    table = VersionedTable(df.sparkSession, root)
    table.replace(df)
    return table.read()


def _file_name(version: int) -> str:
    return f"{version:08d}.json"
