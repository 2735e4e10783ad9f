"""Parquet tables with atomic commits."""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlake.sources.folders import Folder, Journal, escape_glob

# Identifies the write that produced a row, for use in ``combine`` functions. Later writes sort higher.
WRITE_ID_COLUMN = "write_id"


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark has size statistics and needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically within a source."""

    source: str
    number: int = 0


class VersionedFolder:
    """A dataset that stores each write in its own subfolder and tracks the active ones in a journal.

    Spark's overwrite mode deletes the old files first, so a failure loses the data, and a job cannot
    read the path it is overwriting. Here each write is committed atomically after it completes.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._journal = Journal(spark, f"{self.path}/_journal")

    def folders(self) -> list[str]:
        """Return the subfolders in the current snapshot, oldest first."""
        return self._paths(self._journal.load())

    def _paths(self, state: dict) -> list[str]:
        return [f"{self.path}/{name}" for name in state.get("folders", [])]

    def unused_folders(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes. Cleanup is left to storage retention policies."""
        all_names = Folder(self.spark, self.path).names(f"{WRITE_ID_COLUMN}=*")
        active_names = {
            name.partition("/")[0] for name in self._journal.load().get("folders", [])
        }
        return [f"{self.path}/{name}" for name in all_names if name not in active_names]

    def applied(self) -> dict[str, int]:
        """Return the last committed batch number for each source."""
        return self._journal.load().get("applied", {})

    def has(self, batch: Batch | None) -> bool:
        """Return whether the batch is already committed. Only a source's latest batch may be replayed."""
        if batch is None:
            return False
        latest = self.applied().get(batch.source, -1)
        if batch.number < latest:
            raise ValueError(
                f"{self.path} is already at batch {latest} of {batch.source}; was the source reset?"
            )
        return batch.number == latest

    @contextmanager
    def writing(
        self, keep: Sequence[str], batch: Batch | None = None, **metadata
    ) -> Iterator[str]:
        """Yield a new output folder. On success, commit a snapshot of the ``keep`` folders followed by the new one."""
        state = self._journal.load()
        name = f"{WRITE_ID_COLUMN}={state['version'] + 1:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{name}"
        retained_names = [folder.removeprefix(f"{self.path}/") for folder in keep]
        applied = state.get("applied", {}) | (
            {batch.source: batch.number} if batch else {}
        )
        self._journal.save(
            {
                **state,
                **metadata,
                "folders": [*retained_names, name],
                "applied": applied,
            }
        )


class StoredTable(VersionedFolder):
    """A Parquet table that supports full overwrites and incremental merge-on-read updates.

    An update appends only the changed rows. ``combine`` merges rows from multiple writes, for example
    by keeping the latest record per key. Once there are more than ``compact_after`` writes, the
    recent ones are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int = 50,
    ):
        super().__init__(spark, path)
        self.partition_by = tuple(partition_by)
        self._cluster_by = tuple(cluster_by)
        self._combine = combine
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self.folders())

    def schema(self) -> StructType:
        return StructType.fromJson(self._journal.load()["schema"]).toNullable()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered to the keys in ``matching``.

        The key filter is applied before writes are merged, so a lookup does not shuffle the table.
        """
        state = self._journal.load()
        if not (folders := self._paths(state)):
            raise FileNotFoundError(f"no table has been written to {self.path}")
        df = self._scan(folders, StructType.fromJson(state["schema"]))
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").selectExpr(
                *df.columns
            )
        if len(folders) > 1 and state.get("needs_combine"):
            if not self._combine:
                raise ValueError(
                    f"{self.path} holds changes; open it the way the job that writes it does"
                )
            df = self._combine(df)
        return df.drop(WRITE_ID_COLUMN)

    def replace(
        self, df: DataFrame, verify: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Overwrite the table and return the new snapshot. If ``verify`` raises on it, nothing is committed."""
        with self.replacing(df) as snapshot_df:
            if verify:
                verify(snapshot_df)
        return snapshot_df

    @contextmanager
    def replacing(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        batch: Batch | None = None,
    ) -> Iterator[DataFrame]:
        """Overwrite the whole table with ``df``, or only the given values of the first partition column.

        Yields the staged snapshot, which becomes visible to readers when the block exits successfully.
        """
        retained_paths = []
        for folder in self.folders() if partitions is not None else []:
            subfolders = [
                f"{folder}/{name}"
                for name in Folder(self.spark, folder).names(
                    f"{self.partition_by[0]}=*"
                )
            ]
            partition_paths = (
                subfolders
                if folder.rpartition("/")[2].startswith(WRITE_ID_COLUMN)
                else [folder]
            )
            retained_paths += [
                path
                for path in partition_paths
                if path.rpartition("=")[2] not in partitions
            ]
        with self.writing(
            retained_paths, batch, schema=df.schema.jsonValue()
        ) as folder:
            self._write(self._clustered(df), folder)
            yield self._scan([*retained_paths, folder], df.schema).drop(WRITE_ID_COLUMN)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df`` unless ``batch`` is already committed. Rows within ``df`` must already be combined."""
        if self.has(batch):
            return
        metadata = {
            "schema": df.schema.jsonValue(),
            "needs_combine": self._combine is not None,
        }
        with self.writing(self.folders(), batch, **metadata) as folder:
            self._write(df, folder)
        if len(self.folders()) > self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Compact recent writes. An older write is only rewritten once later writes total at least its size."""
        folders = self.folders()
        sizes = [Folder(self.spark, folder).size() for folder in folders]
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            max(len(sizes) - 2, 0),
        )
        df = self._scan(folders[start:], self.schema())
        with self.writing(folders[:start]) as folder:
            self._write(
                self._clustered(
                    (self._combine(df) if self._combine else df).drop(WRITE_ID_COLUMN)
                ),
                folder,
            )

    def _clustered(self, df: DataFrame) -> DataFrame:
        if not self._cluster_by:
            return df
        # Salt with the row hash so a hot key can span range partitions instead of skewing one task.
        return df.repartitionByRange(
            *self.partition_by, *self._cluster_by, xxhash64(*df.columns)
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        if self._cluster_by:
            df = df.sortWithinPartitions(*self.partition_by, *self._cluster_by)
        df.write.partitionBy(*self.partition_by).parquet(folder)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(schema)).add(WRITE_ID_COLUMN, "string")
        )
        return reader.option("basePath", self.path).parquet(*map(escape_glob, folders))
