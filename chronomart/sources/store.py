"""A Parquet table store with atomic commits.

Data is only ever written to new folders. A small versioned catalog file lists the folders that
make up each table, and writing the next catalog file commits the transaction. A job that fails
before then leaves orphaned folders that readers ignore. Committed data is never overwritten
or deleted.

A store supports one transaction at a time. Threads may share it if they write to different tables.
"""

import json
import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from chronomart.session import RECOMMENDED_SETTINGS
from chronomart.sources import files
from chronomart.sources.scratch import CODEC, observe, scratch_scope

PARTITION_COLUMN = "part_id"
_PARTITION_FOLDER = re.compile(rf"{PARTITION_COLUMN}=(-?[0-9]+)")
_CATALOG_FILE = re.compile(r"([0-9]+)\.json")
_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"

# Partition ID for rows whose partition expression is null.
NULL_PARTITION_ID = -1


def partition_id(partition: Column) -> Column:
    return coalesce(partition.cast("long"), lit(NULL_PARTITION_ID))


def write_partitioned(rows: DataFrame, partition_col: str, path: str) -> None:
    """Write partitioned Parquet, defaulting to concurrent output writers to avoid a sort."""
    conf = rows.sparkSession.conf
    if conf.get(_MAX_WRITERS_CONFIG_KEY, None) is None:
        conf.set(_MAX_WRITERS_CONFIG_KEY, RECOMMENDED_SETTINGS[_MAX_WRITERS_CONFIG_KEY])
    rows.write.partitionBy(partition_col).parquet(path, compression=CODEC)


@dataclass(frozen=True)
class Folders:
    """Parquet folders read as one table. Each maps to a partition ID, or None if unpartitioned."""

    schema: StructType
    paths: Mapping[str, int | None] = field(default_factory=dict)

    @property
    def is_partitioned(self) -> bool:
        return None not in self.paths.values()

    def within(self, partitions: Collection[int]) -> "Folders":
        """Return the folders of the given partitions, plus any unpartitioned folders."""
        selected_ids = {None, *partitions}
        return Folders(
            self.schema, {p: n for p, n in self.paths.items() if n in selected_ids}
        )

    def __add__(self, other: "Folders") -> "Folders":
        return Folders(self.schema, {**self.paths, **other.paths})

    def __sub__(self, other: "Folders") -> "Folders":
        return Folders(
            self.schema, {p: n for p, n in self.paths.items() if p not in other.paths}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        if self.paths:
            return spark.read.schema(self.schema).parquet(*self.paths)
        # limit(0) marks the relation as empty, so the optimizer can eliminate joins with it.
        null_row = lit(None).cast(self.schema.toNullable()).alias("row")
        return spark.range(1).limit(0).select(null_row).select("row.*")

    def to_json(self, root: str) -> dict:
        """Serialize, making paths under ``root`` relative so the store can be copied or moved."""
        root_prefix = re.compile(f"^{re.escape(root)}/")
        paths = {
            root_prefix.sub("./", path): part_id for path, part_id in self.paths.items()
        }
        return {"schema": self.schema.jsonValue(), "paths": paths}

    @classmethod
    def from_json(cls, entry: dict, root: str) -> "Folders":
        paths = {
            root + path[1:] if path.startswith("./") else path: part_id
            for path, part_id in entry["paths"].items()
        }
        return cls(StructType.fromJson(entry["schema"]), paths)


@dataclass
class Snapshot:
    """One catalog version: its tables and the small JSON metadata (``notes``) saved with them."""

    spark: SparkSession
    root: str
    version: int
    tables: dict[str, Folders]
    notes: dict[str, Any]

    def read(self, table: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read a table, optionally pruned to the given partitions."""
        if table not in self.tables:
            raise LookupError(
                f"no table named {table!r}; there are {sorted(self.tables)}"
            )
        folders = self.tables[table]
        return (folders if partitions is None else folders.within(partitions)).read(
            self.spark
        )


class Transaction(Snapshot):
    """The next, uncommitted catalog version. A transaction reads its own writes."""

    def new_folder(self, name: str) -> str:
        """Allocate a path for non-table files. After the commit, ``Store.folder`` returns it."""
        self.notes[name] = uuid4().hex
        return f"{self.root}/{name}/{self.notes[name]}"

    def write(
        self,
        table: str,
        rows: DataFrame,
        partition: Column | None = None,
        **metrics: Column,
    ) -> tuple[Folders, dict[str, Any]]:
        """Write data files for a table without registering them in the catalog.

        Return the new folders along with the ``rows`` count and the named metrics.
        ``partition`` is an integer expression used to partition the output into folders.
        """
        folder = files.ManagedFolder(self.spark, f"{self.root}/{table}")
        observed, observation = observe(rows, **metrics)
        if partition is None:
            observed.write.parquet(folder.path, compression=CODEC)
            paths = {folder.path: None}
        else:
            with_partition_id = observed.withColumn(
                PARTITION_COLUMN, partition_id(partition)
            )
            write_partitioned(with_partition_id, PARTITION_COLUMN, folder.path)
            matches = map(
                _PARTITION_FOLDER.fullmatch, files.list_names(self.spark, folder.path)
            )
            paths = {
                f"{folder.path}/{match[0]}": int(match[1]) for match in matches if match
            }
        write_metrics = observation.get
        if not write_metrics["rows"]:
            folder.remove()
            paths = {}
        return Folders(rows.schema, paths), write_metrics

    def replace(
        self, table: str, rows: DataFrame, partition: Column | None = None
    ) -> int:
        """Replace a table and return the number of rows written."""
        self.tables[table], write_metrics = self.write(table, rows, partition)
        return write_metrics["rows"]

    def ensure(
        self, table: str, schema: StructType, existing_data: str | None = None
    ) -> None:
        """Create a table if it does not exist, either empty or referencing Parquet data in place."""
        paths = (
            {files.qualify_path(self.spark, existing_data): None}
            if existing_data
            else {}
        )
        self.tables.setdefault(table, Folders(schema, paths))


class Store:
    """A transactional table store under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, str(root))
        self._last_seen = 0

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot."""
        version = self._last_seen
        if not files.exists(self.spark, self._catalog_path(version)):
            names = files.list_names(self.spark, f"{self.root}/_catalog")
            version = max(
                (int(m[1]) for m in map(_CATALOG_FILE.fullmatch, names) if m), default=0
            )
        while files.exists(self.spark, self._catalog_path(version + 1)):
            version += 1
        self._last_seen = version
        if not version:
            return Snapshot(self.spark, self.root, version, {}, {})
        catalog = json.loads(files.read_text(self.spark, self._catalog_path(version)))
        tables = {
            name: Folders.from_json(entry, self.root)
            for name, entry in catalog["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, catalog["notes"])

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def folder(self, name: str) -> str:
        """Return the latest committed path allocated for ``name`` by ``Transaction.new_folder``."""
        return f"{self.root}/{name}/{self.snapshot().notes[name]}"

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's writes atomically on exit. Nothing is committed if it raises.

        If another writer has committed in the meantime, the commit fails with ``FileExistsError``.
        The block is also a ``scratch_scope``: its intermediate results are deleted on exit.
        """
        base = self.snapshot()
        txn = Transaction(
            self.spark, self.root, base.version + 1, {**base.tables}, {**base.notes}
        )
        with scratch_scope(self.spark):
            yield txn
        if (txn.tables, txn.notes) != (base.tables, base.notes):
            tables = {
                name: folders.to_json(self.root) for name, folders in txn.tables.items()
            }
            catalog = json.dumps({"tables": tables, "notes": txn.notes})
            files.create_text(self.spark, self._catalog_path(txn.version), catalog)

    def publish(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace a table in a single transaction and return the committed data."""
        with self.transaction() as txn:
            txn.replace(table, rows)
        return txn.read(table)

    def _catalog_path(self, version: int) -> str:
        return f"{self.root}/_catalog/{version:010d}.json"
