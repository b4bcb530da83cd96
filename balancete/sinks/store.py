"""Parquet tables with atomic multi-table commits.

A failed job can leave a plain Parquet folder partially written. To avoid this, every write goes to
a new folder, and a small versioned manifest, written last, lists the folders that make up each table.
Files are never modified or deleted; uncommitted writes are simply never referenced by a manifest.
"""

import json
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from balancete.sinks.folders import SharedPath

# Compact an upserted table or partition into one folder once it reaches this many folders.
MAX_UPSERT_FOLDERS = 8

_WRITE_ID_COLUMN = "write_id"


class TableStore:
    """Named tables in one folder. Changes are visible to other readers only after :meth:`commit`.

    Concurrent writers are not supported. ``last_batch`` is the id of the last committed streaming
    micro-batch, or -1 if there is none.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._folder = folder
        manifest_names = [
            name for name in (folder / "_manifests").names() if name.endswith(".json")
        ]
        manifest = (
            json.loads((folder / "_manifests" / manifest_names[-1]).read_text())
            if manifest_names
            else {}
        )
        self._version: int = manifest.get("version", 0)
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self._writes = count()
        self.last_batch: int = manifest.get("last_batch", -1)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Return a snapshot of the table, or of the given partitions. Later writes don't affect it."""
        if table not in self:
            raise FileNotFoundError(f"There is no table {table} in {self._folder.uri}")
        metadata = self._tables[table]
        schema = StructType.fromJson(metadata["schema"])
        key_columns = metadata["key"]
        folders = (
            metadata["folders"]
            if partitions is None
            else self._folders_of(table, partitions)
        )
        df = self._scan(table, schema, folders)
        if key_columns and len(folders) > len(
            set(map(_parse_partition_value, folders))
        ):
            # Select the keys from the grouping columns so that filters on them are pushed down to the scan.
            values = struct(*(name for name in schema.names if name not in key_columns))
            df = (
                df.groupBy(*key_columns)
                .agg(max_by(values, _WRITE_ID_COLUMN).alias("_newest"))
                .select(*key_columns, "_newest.*")
            )
        return df.select(*schema.names)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        return self._write(table, df, keep=[], partition_by=partition_by)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``df`` to the table and return the written rows."""
        return self._write(
            table, df, keep=self._folders(table), partition_by=partition_by
        )

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str, partitions: Iterable
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving the others untouched."""
        self._write(
            table,
            df,
            keep=self._folders_beside(table, partitions),
            partition_by=partition_by,
        )

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Upsert ``df`` into the table on ``key_columns`` and return the written rows.

        ``partition_by`` must be one of the key columns. Partitions that receive no rows are never rewritten.
        """
        written_df = self._write(
            table, df, self._folders(table), partition_by, key_columns
        )
        folder_counts = Counter(map(_parse_partition_value, self._folders(table)))
        if to_compact := [
            partition
            for partition, num_folders in folder_counts.items()
            if num_folders >= MAX_UPSERT_FOLDERS
        ]:
            self._write(
                table,
                self.read(table, to_compact),
                self._folders_beside(table, to_compact),
                partition_by,
                key_columns,
            )
        return written_df

    def forget(self, table: str) -> None:
        """Drop a table from the store if it exists, without deleting its files."""
        self._tables.pop(table, None)

    def commit(self, batch: int | None = None) -> None:
        """Atomically commit all pending changes, optionally recording a streaming micro-batch id."""
        self._version += 1
        self.last_batch = self.last_batch if batch is None else batch
        manifest = {
            "version": self._version,
            "last_batch": self.last_batch,
            "tables": self._tables,
        }
        (self._folder / "_manifests" / f"{self._version:012d}.json").create_text(
            json.dumps(manifest)
        )

    def unused_folders(self) -> list[str]:
        """Return the unreferenced folders of the current tables. They can be deleted when no job is running."""
        referenced = {
            (table, folder.partition("/")[0])
            for table in self._tables
            for folder in self._folders(table)
        }
        existing = (
            (table, name)
            for table in self._tables
            for name in (self._folder / table).names()
        )
        return [
            (self._folder / table / name).uri
            for table, name in existing
            if (table, name) not in referenced
        ]

    def _folders(self, table: str) -> list[str]:
        return self._tables[table]["folders"] if table in self else []

    def _folders_of(self, table: str, partitions: Iterable) -> list[str]:
        partition_values = set(map(str, partitions))
        return [
            folder
            for folder in self._folders(table)
            if _parse_partition_value(folder) in partition_values
        ]

    def _folders_beside(self, table: str, partitions: Iterable) -> list[str]:
        return sorted(
            set(self._folders(table)) - set(self._folders_of(table, partitions))
        )

    def _write(
        self,
        table: str,
        df: DataFrame,
        keep: list[str],
        partition_by: str | None = None,
        key_columns: Sequence[str] = (),
    ) -> DataFrame:
        # Folder names sort in write order, which reads rely on to pick the latest row per key.
        folder_name = f"{_WRITE_ID_COLUMN}={self._version:012d}-{next(self._writes):06d}-{uuid.uuid4().hex}"
        target = self._folder / table / folder_name
        df.write.parquet(target.uri, partitionBy=partition_by)
        if partition_by:
            new_folders = [
                f"{folder_name}/{child}"
                for child in target.names()
                if child.startswith(f"{partition_by}=")
            ]
        else:
            new_folders = [folder_name]
        self._tables[table] = {
            "schema": df.schema.jsonValue(),
            "key": list(key_columns),
            "folders": keep + new_folders,
        }
        return self._scan(table, df.schema, new_folders).select(*df.columns)

    def _scan(self, table: str, schema: StructType, folders: list[str]) -> DataFrame:
        root = self._folder / table
        reader = root.spark.read.schema(
            StructType(list(schema)).add(_WRITE_ID_COLUMN, "string")
        ).option("basePath", root.uri)
        return reader.parquet(*((root / folder).uri for folder in folders))


def _parse_partition_value(folder: str) -> str:
    """Return the partition value in a manifest folder path, or an empty string if the table is unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
