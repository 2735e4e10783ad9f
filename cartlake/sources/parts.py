"""Resumable exports of document collections to gzip JSON Lines part files."""

import logging
import math
import re
import uuid
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, isnotnull, lit, xxhash64

from cartlake.sources.folders import Folder, Journal, escape_glob
from cartlake.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = (
    "collection_name string, first_id string, last_id string, part_count long, exported_count long, "
    "rejected_count long, rejected_part_count long, high_water_mark string, done boolean"
)
DEFAULT_STEPS = 16
_IDS_SAMPLED_PER_STEP = 100

# CSV is the only Spark writer with a configurable file extension. JSON text has no raw control
# characters, so using them as the delimiter and quote writes every line unchanged.
_JSON_LINES_OPTIONS = {
    "extension": "jsonl",
    "compression": "gzip",
    "sep": "\x01",
    "quote": "\x02",
    "escape": "\x02",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass
class ExportProgress:
    """A collection's manifest entry. ``high_water_mark`` is the highest id exported or rejected."""

    first_id: str | None = None
    last_id: str | None = None
    part_count: int = 0
    exported_count: int = 0
    rejected_count: int = 0
    rejected_part_count: int = 0
    high_water_mark: str | None = None
    done: bool = False

    def advance(self, metrics: Row) -> None:
        self.high_water_mark = metrics.mark
        self.exported_count += metrics.lines
        self.rejected_count += metrics.documents - metrics.lines
        if metrics.lines:
            self.first_id = metrics.first_id if self.first_id is None else self.first_id
            self.last_id = metrics.last_id


def _write_metrics(slot: int) -> Column:
    """Build the metrics for the collection in ``slot``. They are observed during the write to avoid an extra scan."""
    in_slot = f"slot = {slot}"
    is_exported = f"slot = {slot} AND line IS NOT NULL"
    return expr(f"""
        struct(count_if({in_slot}) AS documents,
               count_if({is_exported}) AS lines,
               max(if({in_slot}, doc_id, NULL)) AS mark,
               min(if({is_exported}, doc_id, NULL)) AS first_id,
               max(if({is_exported}, doc_id, NULL)) AS last_id) AS slot_{slot}
    """)


def _pending_documents_filter(
    progress: Mapping[str, ExportProgress], last_ids: Mapping[str, str | None]
) -> Column:
    """Build a filter for each unfinished collection in ``last_ids``: ids above its high-water mark, up to its last id."""
    predicate = lit(False)
    for name, last_id in last_ids.items():
        if not (entry := progress.get(name, ExportProgress())).done:
            lower_bound = (
                lit(True)
                if entry.high_water_mark is None
                else col("doc_id") > entry.high_water_mark
            )
            upper_bound = lit(True) if last_id is None else col("doc_id") <= last_id
            predicate |= (col("collection_name") == name) & lower_bound & upper_bound
    return predicate


def _estimate_step_boundaries(ids_df: DataFrame, steps: int) -> list[str]:
    """Estimate roughly equal id ranges from a fixed-size sample and return the upper bounds of all but the last."""
    if steps <= 1:
        return []
    sample = sorted(
        row.doc_id
        for row in ids_df.orderBy(xxhash64("doc_id")).take(
            steps * _IDS_SAMPLED_PER_STEP
        )
    )
    return sorted(
        {sample[len(sample) * step // steps - 1] for step in range(1, steps)}
        - {sample[-1]}
    )


class PartExport:
    """An export of document collections to part files under ``target``.

    ``folders`` maps each collection to its output folder, and ``line`` serializes a document. A
    document whose line is null is quarantined under ``rejected/<collection>``. With ``ordered``, the parts
    hold disjoint, ascending id ranges, at the cost of a shuffle.

    Each step writes its parts to a hidden staging folder, then commits the manifest, and only then moves each
    collection's folder into place as ``<name>.step-<number>``. A resumed export completes any committed moves
    and rewrites uncommitted parts, so readers never see a part that the manifest does not record.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        name: str,
        folders: Mapping[str, str],
        line: Column,
        part_size: int,
        ordered: bool,
    ):
        if part_size < 1:
            raise ValueError(f"part_size must be positive, not {part_size}")
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", name):
            raise ValueError(
                f"{name!r} cannot start a file name that Spark's readers would pick up"
            )
        self._spark = spark
        self._root = Folder(spark, target)
        self._name = name
        self._folders = {
            collection: folder.rstrip("/") for collection, folder in folders.items()
        }
        self._line = line
        self._part_size = part_size
        self._ordered = ordered
        self._journal = Journal(spark, f"{self._root.path}/_manifests/{name}")

    def manifest(self) -> DataFrame:
        """Return the saved ``ExportProgress`` of every collection with at least one processed document."""
        entries = self._progress(self._journal.load()).items()
        return create_local_dataframe(
            self._spark,
            [(name, *astuple(entry)) for name, entry in entries],
            _MANIFEST_SCHEMA,
        )

    def part_pattern(self, collection: str) -> str | None:
        """Return a glob pattern for the collection's part folders in this export, or None if there are none."""
        pattern = escape_glob(f"{self._folders[collection]}/{self._name}") + ".step-*"
        return (
            f"{escape_glob(self._root.path)}/{pattern}"
            if self._root.has_match(pattern)
            else None
        )

    def count_lines(self) -> DataFrame:
        """Read the part files back and return the ``line_count`` per collection."""
        collection_dfs = [
            self._spark.read.text(pattern).select(
                lit(collection).alias("collection_name")
            )
            for collection in self._folders
            if (pattern := self.part_pattern(collection))
        ]
        lines_df = reduce(
            DataFrame.unionByName,
            collection_dfs,
            create_local_dataframe(self._spark, [], "collection_name string"),
        )
        return lines_df.groupBy("collection_name").agg(F.count("*").alias("line_count"))

    def saved_steps(self) -> int:
        return self._journal.load()["version"]

    def run(self, documents_df: DataFrame, steps: int = DEFAULT_STEPS) -> Counter:
        """Export the pending documents of unfinished collections and return the exported count per collection.

        Progress is checkpointed about every ``part_size`` documents of a collection, but at most ``steps`` times.
        Each step scans the source for one id range, which is cheap if the source is stored in id order.
        """
        state = self._journal.load()
        self._publish(state.get("moves", []))
        pending_df = documents_df.filter(
            _pending_documents_filter(
                self._progress(state), dict.fromkeys(self._folders)
            )
        )
        plans = []
        for name, count in pending_df.groupBy("collection_name").count().collect():
            ids_df = pending_df.filter(col("collection_name") == name).select("doc_id")
            boundaries = _estimate_step_boundaries(
                ids_df, min(steps, math.ceil(count / self._part_size))
            )
            plans.append([(name, boundary) for boundary in (*boundaries, None)])
        exported_counts = (
            self.export_up_to(documents_df, dict(filter(None, step)))
            for step in zip_longest(*plans)
        )
        return sum(exported_counts, Counter())

    def export_up_to(
        self, documents_df: DataFrame, last_ids: Mapping[str, str | None]
    ) -> Counter:
        """Run one step, exporting each collection in ``last_ids`` from its high-water mark up to the given id.

        An id of None exports all remaining documents and marks the collection as done.
        """
        state = self._journal.load()
        self._publish(state.get("moves", []))
        progress = self._progress(state)
        collections = [
            name for name in last_ids if not progress.get(name, ExportProgress()).done
        ]
        if not collections:
            return Counter()

        staging_dir = f"_work/{uuid.uuid4().hex}"
        step_metrics = self._write(
            documents_df.filter(_pending_documents_filter(progress, last_ids)),
            collections,
            staging_dir,
        )

        for name, metrics in zip(collections, step_metrics):
            if metrics.documents:
                progress.setdefault(name, ExportProgress()).advance(metrics)
            if name in progress:
                progress[name].done = last_ids[name] is None
                log.info("%s of %s: %s", self._name, name, progress[name])

        moves = self._moves(staging_dir, collections, progress, state["version"] + 1)
        entries = {name: asdict(entry) for name, entry in progress.items()}
        self._journal.save({**state, "collections": entries, "moves": moves})
        self._publish(moves)
        Folder(self._spark, f"{self._root.path}/{staging_dir}").remove()
        return Counter(
            {name: metrics.lines for name, metrics in zip(collections, step_metrics)}
        )

    @staticmethod
    def _progress(state: dict) -> dict[str, ExportProgress]:
        return {
            name: ExportProgress(**entry)
            for name, entry in state.get("collections", {}).items()
        }

    def _write(
        self, documents_df: DataFrame, collections: list[str], staging_dir: str
    ) -> list[Row]:
        """Write the parts of all collections in one pass, and return each collection's ``_write_metrics``."""
        if self._ordered:
            documents_df = documents_df.repartitionByRange("collection_name", "doc_id")
        slot = array_position(lit(collections), col("collection_name")) - 1
        observation = Observation()
        output_df = (
            documents_df.withColumns({"slot": slot, "line": self._line})
            .observe(observation, *map(_write_metrics, range(len(collections))))
            .withColumn("readable", isnotnull("line"))
            .withColumn(
                "line", expr("coalesce(line, to_json(struct(doc_id, doc_json)))")
            )
        )
        if self._ordered:
            output_df = output_df.sortWithinPartitions("slot", "readable", "doc_id")
        writer = output_df.select("slot", "readable", "line").write.partitionBy(
            "slot", "readable"
        )
        writer.options(**_JSON_LINES_OPTIONS, maxRecordsPerFile=self._part_size).csv(
            f"{self._root.path}/{staging_dir}"
        )
        return [observation.get[f"slot_{slot}"] for slot in range(len(collections))]

    def _moves(
        self,
        staging_dir: str,
        collections: list[str],
        progress: dict[str, ExportProgress],
        step: int,
    ) -> list[tuple[str, str]]:
        """Return the staged folder moves, at most two per collection, and add their part counts to ``progress``."""
        moves = []
        for slot, name in enumerate(collections):
            exported_dir, rejected_dir = (
                f"{staging_dir}/slot={slot}/readable={readable}"
                for readable in ("true", "false")
            )
            if part_count := self._root.count(f"{exported_dir}/part-*"):
                progress[name].part_count += part_count
                moves.append(
                    (
                        exported_dir,
                        f"{self._folders[name]}/{self._name}.step-{step:05d}",
                    )
                )
            if part_count := self._root.count(f"{rejected_dir}/part-*"):
                progress[name].rejected_part_count += part_count
                moves.append(
                    (rejected_dir, f"rejected/{name}/{self._name}.step-{step:05d}")
                )
        return moves

    def _publish(self, moves: list[tuple[str, str]]) -> None:
        for source, target in moves:
            if self._root.exists(source) and self._root.exists(target):
                # Object stores rename a folder file by file, so an interrupted move may be incomplete.
                for part in self._root.names(f"{source}/part-*"):
                    if not self._root.exists(
                        destination := f"{target}/{part.rpartition('/')[2]}"
                    ):
                        self._root.move(part, destination)
            elif self._root.exists(source):
                self._root.move(source, target)
