"""A directory of Parquet tables with atomic multi-table commits.

Spark's file writers cannot overwrite or append to several tables atomically. Every write therefore
goes to a new folder, and a small JSON manifest then publishes the folders that make up each table::

    _commits/00000007.json
    facts/write=v7-5f0c2a9e/publication_year=2019/part-....parquet

A job that fails before committing leaves the existing tables unchanged. Files are never
overwritten or deleted; :meth:`TableStore.unused_folders` lists candidates for cleanup.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import takewhile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from presslake.filesystem import Folder
from presslake.operators.quality import enforce_schema
from presslake.operators.sizing import collect_bounded
from presslake.operators.staging import (
    create_scratch_folder,
    writer_without_success_marker,
)
from presslake.sinks.amendments import amended, delta_schema, to_deltas
from presslake.sinks.partitioning import Partitioning

SMALL_FOLDER_BYTES = 256 << 20

_COMMITS = "_commits"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_DEFAULT_PARTITION = "0"
_MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class _ManifestEntry:
    """A table, or an export if ``schema`` is None. ``amendments`` are deltas merged on ``key``."""

    schema: dict | None = None
    partitioning: Partitioning | None = None
    folders: list[str] = field(default_factory=list)
    key: str | None = None
    amendments: list[str] = field(default_factory=list)

    def all_folders(self) -> list[str]:
        return self.folders + self.amendments

    def partition_of(self, folder: str) -> str:
        return folder.rpartition("=")[2] if self.partitioning else _DEFAULT_PARTITION

    def folders_in(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return self.folders
        return [
            folder for folder in self.folders if self.partition_of(folder) in partitions
        ]


class Snapshot:
    """A view of the tables as of one commit, with job metadata in ``notes``."""

    def __init__(
        self,
        store: TableStore,
        version: int,
        entries: dict[str, _ManifestEntry],
        notes: dict,
    ):
        self.store = store
        self.version = version
        self.notes = dict(notes)
        self._entries = dict(entries)

    def __contains__(self, name: str) -> bool:
        return name in self._entries

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding exports."""
        return sorted(name for name, entry in self._entries.items() if entry.schema)

    def schema(self, name: str) -> StructType:
        """Return the table's declared schema."""
        return StructType.fromJson(self._entry(name).schema)

    def partitioning(self, name: str) -> Partitioning | None:
        """Return the table's partitioning, or None if it is unpartitioned."""
        return self._entry(name).partitioning

    def has_files(self, name: str) -> bool:
        """Return whether the table has any data or delta files."""
        return bool(self._entry(name).all_folders())

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or the given partitions of it, with all deltas applied."""
        entry = self._entry(name)
        df = self._read_folders(name, entry.folders_in(partitions))
        return (
            amended(df, self._amendments(name), entry.key) if entry.amendments else df
        )

    def location(self, name: str) -> str:
        """Return the path of an export's current files."""
        (folder,) = self._entry(name).folders
        return f"{self.store.path}/{name}/{folder}"

    def revision(self, name: str) -> str:
        """Return a hash that changes whenever the content of a table or export changes."""
        return hashlib.sha256(
            "\n".join(self._entry(name).all_folders()).encode()
        ).hexdigest()

    def partitions(self, name: str) -> set[str]:
        """Return the table's partitions that have data files."""
        entry = self._entry(name)
        return set(map(entry.partition_of, entry.folders))

    def partition_value(self, name: str) -> str:
        """Return the SQL expression that computes a row's partition value."""
        partitioning = self.partitioning(name)
        partition_expr = partitioning.expression if partitioning else _DEFAULT_PARTITION
        return f"coalesce(string({partition_expr}), '{_NULL_PARTITION}')"

    def partitions_of(self, name: str, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``; empty only if ``df`` is empty."""
        values_df = df.selectExpr(self.partition_value(name)).distinct()
        return {
            row[0]
            for row in collect_bounded(
                values_df, _MAX_PARTITIONS, f"{name}'s partitions"
            )
        }

    def _amendments(self, name: str) -> DataFrame:
        entry = self._entry(name)
        schema = delta_schema(self.schema(name), entry.key)
        return self._read_folders(name, entry.amendments, schema)

    def _read_folders(
        self, name: str, folders: list[str], schema: StructType | None = None
    ) -> DataFrame:
        schema, base_path = schema or self.schema(name), f"{self.store.path}/{name}"
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`"
                for c in schema
            )
            return self.store.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = self.store.spark.read.schema(schema).option("basePath", base_path)
        df = reader.parquet(*(f"{base_path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def _entry(self, name: str) -> _ManifestEntry:
        if name not in self._entries:
            raise LookupError(f"{self.store.path} has no {name!r}")
        return self._entries[name]


class Transaction(Snapshot):
    """A set of pending changes to a snapshot.

    Writes are deferred until commit and then run concurrently. :meth:`read` does not see pending
    writes, so read a table before modifying its rows.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version, base._entries, base.notes)
        self._base = base
        self._writes: list[Callable[[], tuple[str, list[str]]]] = []

    def create(
        self,
        name: str,
        schema: StructType | str,
        partitioning: Partitioning | None = None,
    ) -> None:
        """Create an empty table, replacing any existing table with that name."""
        struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._entries[name] = _ManifestEntry(struct_type.jsonValue(), partitioning)

    def ensure(
        self, name: str, schema: str, partitioning: Partitioning | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self.create(name, schema, partitioning)

    def add_column(self, name: str, column: str, data_type: str) -> None:
        """Add a column if missing. No files are rewritten; it is null for existing rows."""
        schema = self.schema(name)
        if column not in schema.names:
            schema.add(StructType.fromDDL(f"{column} {data_type}")[0])
            self._entries[name] = replace(self._entry(name), schema=schema.jsonValue())

    def append(self, name: str, df: DataFrame, *, clustered: bool = False) -> None:
        """Append ``df``, which must match the table's columns and types exactly."""
        valid_df = enforce_schema(df, self.schema(name), name)
        partitioning = self.partitioning(name)
        if partitioning is None:
            self._queue(name, writer_without_success_marker(valid_df).parquet)
        else:
            writer = writer_without_success_marker(
                partitioning.arrange(valid_df, clustered=clustered)
            )
            self._queue(
                name, writer.partitionBy(partitioning.name).parquet, partitioning.name
            )

    def replace(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> None:
        """Create or replace a table with the schema and data of ``df``."""
        self.create(name, df.schema.toNullable(), partitioning)
        self.append(name, df)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions (all by default) with ``df``."""
        self._retire(name, set(self._entry(name).folders_in(partitions)))
        self.append(name, df, clustered=clustered)

    def amend(
        self, name: str, key: str, df: DataFrame, emptied: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` as a merge-on-read delta, replacing all stored rows that match on ``key``.

        Keys that are in ``emptied`` but not in ``df`` are deleted. No files are rewritten.
        """
        entry = self._entry(name)
        folder = self._new_folder()
        if entry.amendments and entry.key != key:
            raise ValueError(f"{name} has amendments by {entry.key}; compact it first")
        deltas_df = to_deltas(
            enforce_schema(df, self.schema(name), name), key, self.version, emptied
        )
        self._entries[name] = replace(
            entry, key=key, amendments=[*entry.amendments, folder]
        )

        def write_deltas() -> tuple[str, list[str]]:
            writer_without_success_marker(deltas_df).parquet(
                f"{self.store.path}/{name}/{folder}"
            )
            return name, []

        self._writes.append(write_deltas)

    def rewrite(
        self,
        name: str,
        partitions: Collection[str] = (),
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        *,
        clustered: bool = False,
    ) -> None:
        """Merge deltas into the data files, applying ``transform`` to at least ``partitions``."""
        entry = self._entry(name)
        partitions = set(partitions)
        if entry.amendments:
            base_df = self._read_folders(name, entry.folders)
            deltas_df = self._amendments(name)
            partitions |= self.partitions_of(
                name, base_df.join(deltas_df, entry.key, "semi")
            )
        df = transform(self.read(name, partitions))
        self._entries[name] = replace(entry, amendments=[])
        self.replace_partitions(name, df, partitions, clustered=clustered)

    def export(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Replace an export with the files ``write_fn`` writes to a new folder, in any format."""
        self._entries[name] = _ManifestEntry()
        self._queue(name, write_fn)

    def _retire(self, name: str, folders: set[str]) -> None:
        entry = self._entry(name)
        self._entries[name] = replace(
            entry, folders=[f for f in entry.folders if f not in folders]
        )

    def _new_folder(self) -> str:
        return f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _queue(
        self,
        name: str,
        write_fn: Callable[[str], object],
        partition_col: str | None = None,
    ) -> None:
        folder = self._new_folder()

        def run_write() -> tuple[str, list[str]]:
            write_fn(f"{self.store.path}/{name}/{folder}")
            if partition_col is None:
                return name, [folder]
            children = self.store.folder.names(f"{name}/{folder}")
            return name, [
                f"{folder}/{c}" for c in children if c.startswith(f"{partition_col}=")
            ]

        self._writes.append(run_write)

    def _commit(self) -> None:
        # Each thread needs its own copy of the job group and the other local properties.
        writes = [
            inheritable_thread_target(self.store.spark)(write) for write in self._writes
        ]
        with ThreadPoolExecutor(max(len(writes), 1)) as pool:
            futures = [pool.submit(write) for write in writes]
        for name, folders in (future.result() for future in futures):
            entry = self._entries[name]
            self._entries[name] = replace(entry, folders=entry.folders + folders)
        if (self._entries, self.notes) != (self._base._entries, self._base.notes):
            entries = {name: asdict(entry) for name, entry in self._entries.items()}
            manifest = json.dumps({"entries": entries, "notes": self.notes})
            self.store.folder.create_text(_commit_file(self.version + 1), manifest)


class TableStore:
    """A store of tables and exports. Supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        commits = [
            name for name in self.folder.names(_COMMITS) if name.endswith(".json")
        ]
        self._version = max(
            (int(name.removesuffix(".json")) for name in commits), default=0
        )

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot, isolated from later commits."""
        while self.folder.exists(_commit_file(self._version + 1)):
            self._version += 1
        if self._version == 0:
            return Snapshot(self, 0, {}, {})
        manifest = json.loads(self.folder.read_text(_commit_file(self._version)))
        entries = {}
        for name, entry in manifest["entries"].items():
            spec = entry.pop("partitioning")
            entries[name] = _ManifestEntry(
                partitioning=spec and Partitioning(*spec), **entry
            )
        return Snapshot(self, self._version, entries, manifest["notes"])

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit and is discarded on any exception.

        Raises ``FileExistsError`` if another job has committed since the transaction began.
        """
        tx = Transaction(self.snapshot())
        yield tx
        tx._commit()

    def compact(self, name: str, max_folders: int = 1) -> None:
        """Compact each partition's latest small folders if there are more than ``max_folders``.

        Large folders are skipped so that the cost does not grow with table size. If there are at
        least ``max_folders`` deltas, they are first merged into the affected partitions.
        """

        def is_small_folder(folder: str) -> bool:
            return self.folder.size(f"{name}/{folder}") < SMALL_FOLDER_BYTES

        with self.transaction() as tx:
            if len(tx._entry(name).amendments) >= max(max_folders, 1):
                tx.rewrite(name)
        with self.transaction() as tx:
            folders_to_compact = []
            for partition in tx.partitions(name):
                folders = tx._entry(name).folders_in({partition})
                if len(folders) > max_folders:
                    small_folders = list(takewhile(is_small_folder, reversed(folders)))
                    folders_to_compact += (
                        small_folders if len(small_folders) > max_folders else []
                    )
            if folders_to_compact:
                df = tx._read_folders(name, folders_to_compact)
                tx._retire(name, set(folders_to_compact))
                tx.append(name, df if tx.partitioning(name) else df.hint("rebalance"))

    def unused_folders(self) -> list[str]:
        """List folders from superseded or aborted writes, safe to delete when no job is running."""
        unused = []
        for name, entry in self.snapshot()._entries.items():
            used = {folder.partition("/")[0] for folder in entry.all_folders()}
            unused += [
                f"{self.path}/{name}/{f}"
                for f in self.folder.names(name)
                if f not in used
            ]
        return sorted(unused)


def create_temp_store(spark: SparkSession, purpose: str) -> TableStore:
    """Create an empty store that lasts for the lifetime of the Spark application."""
    return TableStore(spark, create_scratch_folder(spark, purpose))


def resolve_export_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the location of export ``name`` if ``path`` is a store that has it, else ``path``."""
    snapshot = TableStore(spark, path).snapshot()
    return snapshot.location(name) if name in snapshot else path


def _commit_file(version: int) -> str:
    return f"{_COMMITS}/{version:08d}.json"
