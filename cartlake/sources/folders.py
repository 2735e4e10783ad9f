"""Folder operations on any file system that Spark is configured for."""

import json
import re
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

# Each file status lookup on an object store costs a round trip, so run them concurrently.
_PARALLEL_REQUESTS = 8


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def input_files(df: DataFrame) -> Sequence[str]:
    """Return the input file URIs of ``df``. Unlike ``df.inputFiles()``, this fetches them lazily from the JVM."""
    return df._jdf.inputFiles()


class Folder:
    """A folder accessed through Hadoop's ``FileSystem``. Names and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return (
            self._fs.globStatus(self._path_class(f"{escape_glob(self.path)}/{pattern}"))
            or []
        )

    def _name(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [self._name(status) for status in self._matches(pattern)]

    def names_backwards(self, pattern: str) -> Iterator[str]:
        matches = self._matches(pattern)
        return (self._name(matches[index]) for index in reversed(range(len(matches))))

    def count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def has_match(self, pattern: str) -> bool:
        return self.count(pattern) > 0

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._fs.getContentSummary(self._at("")).getLength()

    def modified(self, names: Collection[str]) -> dict[str, int]:
        """Return each file's modification time in epoch milliseconds, omitting names that are not files."""

        def get_mtime(name: str) -> int | None:
            path = self._at(name)
            return (
                self._fs.getFileStatus(path).getModificationTime()
                if self._fs.isFile(path)
                else None
            )

        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            return {
                name: mtime
                for name, mtime in zip(names, pool.map(get_mtime, names))
                if mtime is not None
            }

    def copy_in(self, source: str, name: str) -> str:
        """Copy a file from any file system to a new entry in this folder and return the destination path."""
        source_path = self._path_class(source)
        hadoop_conf = self._fs.getConf()
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            source_path.getFileSystem(hadoop_conf),
            source_path,
            self._fs,
            self._at(name),
            False,
            False,
            hadoop_conf,
        )
        return f"{self.path}/{name}"

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, failing if the target already exists."""
        destination = self._at(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{target}")
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._at(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.path}")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on uniquely named scratch folders the calling job just created."""
        self._fs.delete(self._at(""), True)


class Journal:
    """The state of a job or table, persisted as versioned JSON files. The latest version is the current state.

    Files are grouped into subfolders of 1,000, so finding the latest stays cheap for long-running streams.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def load(self) -> dict:
        for shard in self._folder.names_backwards("[0-9]*"):
            for name in self._folder.names_backwards(f"{shard}/*.json"):
                return json.loads(self._folder.read_text(name))
        return {"version": 0}

    def save(self, state: dict) -> dict:
        """Save ``state`` as the next version. Fails if another writer has saved a version since it was loaded."""
        new_state = {**state, "version": state["version"] + 1}
        shard, offset = divmod(new_state["version"], 1_000)
        self._folder.create_text(
            f"{shard:07d}/{offset:03d}.json", json.dumps(new_state, indent=1)
        )
        return new_state
