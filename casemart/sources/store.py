"""Versioned Parquet tables with atomic multi-table commits.

A load rewrites the fact table while reading it, and must keep the fact, history and log tables consistent. Every
write therefore goes to a new folder, and a job ends by creating one versioned commit file that lists each table's
folders. Readers use the latest commit. Nothing is overwritten or deleted: an interrupted job leaves only
unreferenced folders, and every earlier snapshot stays readable for auditing.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casemart.operators.bounded import create_local_df
from casemart.sources.filesystem import Folder
from casemart.sources.scratch import scratch_folder

# The values that identify one replaceable table partition, such as (vendor,) or (vendor, load_date, batch_id).
PartitionKey = Sequence[Any]

_PARTITION_COLUMN = "part"
_SEPARATOR, _NULL = "\x1f", "\x00"


class TableStore:
    """A set of tables under one root folder. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)

    @classmethod
    def temporary(cls, spark: SparkSession) -> TableStore:
        """Create an empty store in the shared scratch space."""
        return cls(spark, scratch_folder(spark, "store"))

    def latest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so a binary search avoids listing a long commit log."""
        upper_bound = 1
        while self.folder.exists(_commit_file(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self.folder.exists(_commit_file(version)),
        )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot of the tables as of ``version``, which defaults to the latest."""
        return Snapshot(self, version)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read a table as of the latest commit. See ``Snapshot.read``."""
        return self.snapshot().read(table, schema)

    def unused_folders(self, kept_versions: int = 1) -> list[str]:
        """List the folders not referenced by the last ``kept_versions`` commits, excluding in-progress writes.

        Deleting them depends on the retention policy, so it is left to the operator.
        """
        latest = self.snapshot()
        retained = [
            self.snapshot(latest.version - offset)
            for offset in range(1, min(kept_versions, latest.version))
        ]
        referenced = {
            folder
            for snap in [latest, *retained]
            for table in snap.tables
            for folder in snap.folders(table)
        }
        unreferenced = []
        for table in latest.tables:
            for write_dir in self.folder.children(table):
                if int(write_dir.split("-")[0]) <= latest.version:
                    folders = _list_partition_folders(
                        self.folder, f"{table}/{write_dir}"
                    ).values() or [f"{table}/{write_dir}"]
                    unreferenced += [
                        path
                        for path in map(self.folder.path, folders)
                        if path not in referenced
                    ]
        return unreferenced

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction, and commit any changes atomically if the block exits without an error.

        Raises ``FileExistsError`` if another job has committed since the transaction started.
        """
        txn = Transaction(self)
        initial_state = txn.as_json()
        yield txn
        if txn.as_json() != initial_state:
            self.folder.create_text(_commit_file(txn.version + 1), txn.as_json())


class Snapshot:
    """A consistent view of a store: its tables, and the ``notes`` metadata in which jobs track their progress."""

    def __init__(self, store: TableStore, version: int | None = None):
        self.spark = store.spark
        self._folder = store.folder
        if version is None:
            version = store.latest_version()
        state = (
            json.loads(self._folder.read_text(_commit_file(version))) if version else {}
        )
        self.version = version
        self.tables: dict[str, dict] = state.get("tables", {})
        self.notes: dict[str, Any] = state.get("notes", {})

    def as_json(self) -> str:
        """Serialize this snapshot to the JSON stored in its commit file."""
        return json.dumps({"tables": self.tables, "notes": self.notes})

    def folders(
        self, table: str, keys: Iterable[PartitionKey] | None = None
    ) -> list[str]:
        """List a table's Parquet folders, optionally limited to the partitions with the given ``keys``."""
        partitions = self.tables.get(table, {}).get("parts", {})
        selected_names = (
            partitions if keys is None else dict.fromkeys(map(_partition_name, keys))
        )
        return [
            self._folder.path(partitions[name])
            for name in selected_names
            if name in partitions
        ]

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        keys: Iterable[PartitionKey] | None = None,
    ) -> DataFrame:
        """Read a table, or only the partitions with the given ``keys``. Later commits do not affect the result.

        If ``schema`` is given, only its columns are read, and a missing table returns an empty DataFrame.
        """
        if schema is None:
            if table not in self.tables:
                raise KeyError(
                    f"no table {table!r} in {self._folder.root}, which has {sorted(self.tables)}"
                )
            schema = StructType.fromJson(self.tables[table]["schema"])
        folders = self.folders(table, keys)
        if not folders:
            return create_local_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*folders)


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until the commit.

    Different tables, or different partitions of one table, may be written from different threads.
    """

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return the written rows."""
        return self.replace_part(table, df, [uuid.uuid4()])

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df``, partitioned by ``partition_by``, and return the written rows."""
        new_partitions = (
            self._write_parts(table, df, partition_by)
            if partition_by
            else {"all": self._write(table, df)}
        )
        self.drop(table)
        self._parts(table, df.schema).update(new_partitions)
        return self.read(table)

    def replace_part(self, table: str, df: DataFrame, key: PartitionKey) -> DataFrame:
        """Overwrite only the partition with the given ``key`` and return the written rows."""
        folder = self._write(table, df)
        self._parts(table, df.schema)[_partition_name(key)] = folder
        return self.read(table, keys=[key])

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[Column | str],
        keys: Sequence[PartitionKey],
        clustered: bool = False,
    ) -> DataFrame:
        """Overwrite only the partitions with the given ``keys`` and return the written rows.

        Every row's ``partition_by`` values must match one of the keys. A key with no rows leaves its partition
        empty. Set ``clustered`` to skip a shuffle when each task already holds rows for only a few partitions.
        """
        if len(keys) == 1:
            return self.replace_part(table, df, keys[0])
        new_partitions = self._write_parts(table, df, partition_by, clustered)
        self.drop_parts(table, keys)
        self._parts(table, df.schema).update(new_partitions)
        return self.read(table, keys=keys)

    def share_part(
        self, table: str, key: PartitionKey, target_table: str, target_key: PartitionKey
    ) -> None:
        """Replace a partition of ``target_table`` with one from ``table``. Both then reference the same files."""
        metadata = self.tables[table]
        target_partitions = self._parts(
            target_table, StructType.fromJson(metadata["schema"])
        )
        target_partitions.pop(_partition_name(target_key), None)
        if folder := metadata["parts"].get(_partition_name(key)):
            target_partitions[_partition_name(target_key)] = folder

    def drop(self, table: str) -> None:
        """Drop a table if it exists. Its files are retained for the earlier commits that reference them."""
        self.tables.pop(table, None)

    def drop_parts(self, table: str, keys: Iterable[PartitionKey]) -> None:
        """Drop partitions from a table. Their files are retained for the earlier commits that reference them."""
        for key in keys:
            self.tables.get(table, {}).get("parts", {}).pop(_partition_name(key), None)

    def _parts(self, table: str, schema: StructType) -> dict[str, str]:
        metadata = self.tables.setdefault(
            table, {"schema": schema.toNullable().jsonValue(), "parts": {}}
        )
        stored_schema = StructType.fromJson(metadata["schema"]).simpleString()
        if stored_schema != schema.simpleString():
            raise ValueError(
                f"table {table!r} holds {stored_schema}, not {schema.simpleString()}"
            )
        return metadata["parts"]

    def _write(self, table: str, df: DataFrame, partition_by: str | None = None) -> str:
        folder = f"{table}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(self._folder.path(folder), partitionBy=partition_by)
        return folder

    def _write_parts(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[Column | str],
        clustered: bool = False,
    ) -> dict[str, str]:
        """Write partitions. Rebalancing avoids a file per task in every partition, and still splits large ones."""
        keyed_df = df.withColumn(
            _PARTITION_COLUMN, _partition_name_column(partition_by)
        )
        clustered_df = (
            keyed_df if clustered else keyed_df.hint("rebalance", _PARTITION_COLUMN)
        )
        return _list_partition_folders(
            self._folder, self._write(table, clustered_df, _PARTITION_COLUMN)
        )


def _list_partition_folders(root: Folder, write_dir: str) -> dict[str, str]:
    prefix = f"{_PARTITION_COLUMN}="
    return {
        name.removeprefix(prefix): f"{write_dir}/{name}"
        for name in root.children(write_dir)
        if name.startswith(prefix)
    }


def _commit_file(version: int) -> str:
    return f"commits/{version:08d}.json"


def _partition_name(key: PartitionKey) -> str:
    """Hash a partition key, since folder names cannot distinguish null from empty or hold arbitrary strings."""
    serialized_key = _SEPARATOR.join(
        _NULL if value is None else str(value) for value in key
    )
    return hashlib.md5(serialized_key.encode(), usedforsecurity=False).hexdigest()


def _partition_name_column(partition_by: Sequence[Column | str]) -> Column:
    columns = [
        F.col(column) if isinstance(column, str) else column for column in partition_by
    ]
    return F.md5(
        F.concat_ws(
            _SEPARATOR, *[F.coalesce(c.cast("string"), F.lit(_NULL)) for c in columns]
        )
    )
