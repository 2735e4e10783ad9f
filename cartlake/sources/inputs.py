"""Resolve the input tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.folders import Folder, escape_glob
from cartlake.sources.raw_layer import RawLayer
from cartlake.sources.schemas import LOOKUPS, SCHEMAS
from cartlake.sources.tables import StoredTable

# Warehouse subfolders for the ``RawLayer`` and the lookup tables.
RAW_FOLDER = "raw"
LOOKUP_FOLDER = "lookups"


class InputTables(dict):
    """A folder's tables keyed by name, each loaded lazily with its declared schema.

    A table is the file or folder ``<name>.parquet``. A warehouse folder is also accepted: it provides the
    raw tables and the lookups that were loaded into it.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__()
        self._spark = spark
        self._folder = Folder(spark, data_dir)

    def __missing__(self, name: str) -> DataFrame:
        self[name] = self._from_warehouse(name) or self._spark.read.schema(
            SCHEMAS[name]
        ).parquet(self._path(name))
        return self[name]

    def as_stored(self, name: str) -> DataFrame:
        """Read the table with its stored schema, which may differ from the declared one."""
        return self._from_warehouse(name) or self._spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return escape_glob(f"{self._folder.path}/{name}.parquet")

    def _from_warehouse(self, name: str) -> DataFrame | None:
        if self._folder.exists(f"{name}.parquet"):
            return None
        if name.startswith("raw_") and self._folder.exists(RAW_FOLDER):
            return RawLayer(self._spark, f"{self._folder.path}/{RAW_FOLDER}").read(
                name.removeprefix("raw_")
            )
        if name in LOOKUPS and self._folder.exists(LOOKUP_FOLDER):
            return StoredTable(
                self._spark, f"{self._folder.path}/{LOOKUP_FOLDER}/{name}"
            ).read()
        return None
