"""Discover and read the gzip JSON Lines files uploaded to the landing zone.

A landing zone has one folder per bucket. An object's live version is the file ``<bucket>/<object name>``, with
invalid path characters percent-encoded. When multiple generations of an object are retained, each is stored
as ``<object name>#<generation>.gz``. Versions of a live file are distinguished by modification time.
"""

import re
from collections.abc import Collection, Iterator
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substring_index,
    try_url_decode,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamReader

from cartlake.operators.arrivals import parse_lines
from cartlake.session import scratch_folder
from cartlake.sources.folders import Folder, escape_glob
from cartlake.sources.gzip_lines import read_gzip_lines
from cartlake.sources.schemas import RAW_COLUMNS
from cartlake.sources.tables import create_local_dataframe

_INCOMING = "staging/*/incoming"
_GENERATION = r"#(-?[0-9]+)\.gz(?![\s\S])"
# Hadoop paths reject or normalize away colons, control characters, and empty or dot segments.
_NOT_IN_PATHS = r"[:\x00-\x1f]|(?<![^/])(?:/|\.(?=\.?/))"

_LISTING_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.gz"}
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class LandedFile(NamedTuple):
    """An upload's ``file`` struct: its path and its modification time in epoch milliseconds."""

    path: str
    modified: int


def file_name(name: str) -> str:
    """Percent-encode an object name, with or without a bucket prefix, for use as a path."""
    return re.sub(f"%|{_NOT_IN_PATHS}", lambda match: f"%{ord(match[0]):02X}", name)


def _url_decode(text: Column) -> Column:
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


class LandingZone:
    """A landing zone at ``path`` with one subfolder per bucket. If ``bucket`` is set, ``path`` is that bucket."""

    def __init__(self, spark: SparkSession, path: str, bucket: str | None = None):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._bucket = bucket
        self._incoming = _INCOMING if bucket else f"*/{_INCOMING}"

    def uploads(self) -> DataFrame:
        """List all uploads in the incoming folders. A live file's generation is its modification time."""
        hidden_df = self.hidden_uploads()
        if not self._folder.has_match(self._incoming):
            return hidden_df
        return self._listed(self._spark.read).unionByName(hidden_df)

    def watch(self) -> DataFrame:
        """Stream the non-hidden uploads, emitting each path once regardless of file age."""
        return self._listed(self._spark.readStream.option("maxFileAge", "36500d"))

    def hidden_uploads(self) -> DataFrame:
        """List the uploads that Spark's file listing skips because a path segment starts with ``_`` or a dot."""
        names = [
            name for name in self._hidden_names(self._incoming) if name.endswith(".gz")
        ]
        rows = [
            (f"{self._folder.path}/{name}", mtime)
            for name, mtime in self._folder.modified(names).items()
        ]
        return self._describe(
            create_local_dataframe(self._spark, rows, "path string, modified long")
        )

    def find(
        self, object_keys: Collection[tuple], live_only: bool = False
    ) -> dict[tuple, LandedFile]:
        """Look up each (bucket, object name, generation) key individually and return the files that exist.

        A key without a generation resolves to the live file. If that is missing and ``live_only`` is false,
        the lookup falls back to the highest retained generation.
        """
        names = {
            key: self._name(*key)
            for key in object_keys
            if self._bucket in (None, key[0])
        }
        mtimes = self._folder.modified(names.values())
        for key, name in list(names.items()):
            if key[2] is None and name not in mtimes and not live_only:
                matches = (
                    re.search(_GENERATION, entry)
                    for entry in self._folder.names(f"{escape_glob(name)}#*.gz")
                )
                names[key] = self._name(
                    *key[:2],
                    max((int(match[1]) for match in matches if match), default=None),
                )
                mtimes |= self._folder.modified([names[key]])
        return {
            key: LandedFile(f"{self._folder.path}/{name}", mtimes[name])
            for key, name in names.items()
            if name in mtimes
        }

    def _name(self, bucket: str, name: str, generation: int | None) -> str:
        live_name = file_name(name if self._bucket else f"{bucket}/{name}")
        return live_name if generation is None else f"{live_name}#{generation}.gz"

    def _hidden_names(self, folders: str, pattern: str = "[_.]*") -> Iterator[str]:
        while self._folder.has_match(f"{folders}/*"):
            for name in self._folder.names(f"{folders}/{pattern}"):
                if pattern == "*":
                    yield name
                elif _is_hidden(name):
                    yield name
                    yield from self._hidden_names(escape_glob(name), "*")
            folders += "/*"

    def _listed(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = (
            reader.format("binaryFile")
            .schema(_LISTING_SCHEMA)
            .options(**_LISTING_OPTIONS)
        )
        files_df = reader.load(f"{escape_glob(self._folder.path)}/{self._incoming}")
        return self._describe(
            files_df.select("path", unix_millis("modificationTime").alias("modified"))
        )

    def _describe(self, files: DataFrame) -> DataFrame:
        rel_path = _url_decode(expr(f"substring(path, {len(self._folder.path) + 2})"))
        return files.withColumn(
            "name", concat(lit(f"{self._bucket}/" if self._bucket else ""), rel_path)
        ).select(
            struct("path", "modified").alias("file"),
            substring_index("name", "/", 1).alias("bucket_name"),
            regexp_replace("name", f"^[^/]*/|{_GENERATION}", "").alias("object_name"),
            coalesce(
                regexp_extract("name", _GENERATION, 1).try_cast("long"), "modified"
            ).alias("generation"),
        )


def list_uploads(
    spark: SparkSession, path: str, bucket: str | None = None
) -> DataFrame:
    return LandingZone(spark, path, bucket).uploads()


def _is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip the file. A name such as ``_a=1`` is treated as a partition and is read."""
    return re.search(r"(^|/)(\.[^/]*|_[^/=]*)\Z", path) is not None


def read_records(
    spark: SparkSession, loads: dict[str, LandedFile], table: str
) -> DataFrame:
    """Parse each load's file with ``parse_lines`` and add its ``_load_id``. Each file is decompressed and parsed once.

    Spark cannot read hidden files, so they are copied to a scratch folder first.
    """
    read_paths = {file.path: file.path for file in loads.values()}
    for path in filter(_is_hidden, read_paths):
        read_paths[path] = Folder(spark, scratch_folder(spark)).copy_in(
            path, "upload.gz"
        )
    load_rows = [(read_paths[file.path], load_id) for load_id, file in loads.items()]
    records_df = parse_lines(
        read_gzip_lines(spark, sorted(read_paths.values())), RAW_COLUMNS[table]
    )
    # Safe to broadcast: the caller already holds the loads in memory and limits their number.
    load_ids_df = broadcast(
        create_local_dataframe(spark, load_rows, "path string, _load_id string")
    )
    return records_df.join(
        load_ids_df, _url_decode(col("uri")) == col("path"), "left"
    ).drop("uri", "path")


def require_unchanged(spark: SparkSession, files: Collection[LandedFile]) -> None:
    """Raise if a file has changed since it was listed, as its rows would be attributed to the wrong version."""
    root = commonprefix([file.path for file in files]).rpartition("/")[0]
    expected_mtimes = {
        file.path.removeprefix(f"{root}/"): file.modified for file in files
    }
    if (
        changed := expected_mtimes.items()
        - Folder(spark, root).modified(expected_mtimes).items()
    ):
        raise OSError(
            f"{root}/{min(changed)[0]} changed while it was being loaded; nothing was published"
        )
