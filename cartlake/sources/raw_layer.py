"""Raw layer tables with exactly-once ingestion of landing zone files."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from cartlake.operators.arrivals import (
    CORRUPT_FILE_ERROR,
    LOAD_COLUMNS,
    get_requested_loads,
    route_arrivals,
)
from cartlake.operators.joins import lookup
from cartlake.session import run_concurrently, scratch_scope
from cartlake.sources.folders import Folder, Journal, escape_glob
from cartlake.sources.landing import (
    LandedFile,
    LandingZone,
    read_records,
    require_unchanged,
)
from cartlake.sources.schemas import RAW_COLUMNS, RAW_KEYS, text_schema
from cartlake.sources.tables import create_local_dataframe

log = logging.getLogger(__name__)

_LEDGER = "ledger"
_OBJECT = ("bucket_name", "object_name")
_SCHEMAS = {
    **{
        table: text_schema(*columns, "_load_id")
        for table, columns in RAW_COLUMNS.items()
    },
    _LEDGER: (
        "load_id string, bucket_name string, object_name string, generation long, target_table string, "
        "status string, bad_lines long, output_rows long, reason string, file_modified long"
    ),
}


class LoadOutcome(NamedTuple):
    """The result of a file load, with status loaded, rejected or missing."""

    status: str
    bad_lines: int | None = None
    output_rows: int = 0
    reason: str | None = None


class RawLayer:
    """The three raw tables and a ledger of all load attempts.

    Each is stored as Parquet segments tracked in a journal. Data and ledger entries are committed atomically
    in one journal entry, so after a failure a file is either both loaded and recorded, or neither.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_every: int = 50,
        files_per_step: int = 10_000,
    ):
        self.spark, self.path = spark, path.rstrip("/")
        self._compact_every = compact_every
        self._files_per_step = files_per_step
        self._journal = Journal(spark, f"{self.path}/_journal")

    def read(self, table: str) -> DataFrame:
        return self._stored(table).drop("_load_id")

    def tables(self) -> dict[str, DataFrame]:
        """Return all three raw tables, keyed by the names used in the warehouse models."""
        return {f"raw_{table}": self.read(table) for table in RAW_COLUMNS}

    def ledger(self) -> DataFrame:
        """Return one row per load with its status: loaded, rejected (with a reason) or missing.

        ``file_modified`` identifies the file version that was read.
        """
        return self._stored(_LEDGER)

    def audited_ledger(self) -> DataFrame:
        """Return the ledger with ``output_rows`` recomputed from the raw tables."""
        load_id_dfs = (
            self._stored(table).selectExpr("_load_id AS load_id")
            for table in RAW_COLUMNS
        )
        row_counts = (
            reduce(DataFrame.unionByName, load_id_dfs).groupBy("load_id").count()
        )
        joined_df = self.ledger().join(row_counts, "load_id", "left")
        return joined_df.withColumn("output_rows", expr("coalesce(count, 0)")).drop(
            "count"
        )

    def record_origins(self) -> DataFrame:
        """Return each record's source file, natural key and completeness metrics, for tracing sparse records."""
        record_dfs = (
            self._stored(table).selectExpr(
                "_load_id AS load_id",
                f"{RAW_KEYS[table]} AS record_key",
                " + ".join(f"bigint({name} IS NOT NULL)" for name in columns)
                + " AS filled_columns",
                " + ".join(f"coalesce(length({name}), 0L)" for name in columns)
                + " AS text_length",
            )
            for table, columns in RAW_COLUMNS.items()
        )
        return lookup(
            reduce(DataFrame.unionByName, record_dfs), self.ledger(), ["load_id"]
        ).select(
            "target_table",
            "bucket_name",
            "object_name",
            "record_key",
            "filled_columns",
            "text_length",
        )

    def load_uploads(self, uploads: DataFrame, new_objects_only: bool = False) -> None:
        """Load the ``LandingZone`` uploads that map to a raw table, skipping versions already in the ledger.

        With ``new_objects_only``, skip an object if any of its versions is in the ledger.
        """
        loads = route_arrivals(uploads).filter("target_table IS NOT NULL")
        ledger = self.ledger()
        known = ledger.selectExpr(
            *_OBJECT, "generation AS known_generation", "file_modified"
        )
        # Match versions by generation, or by modification time if the file is or was a live file.
        same_version = new_objects_only | expr(
            "generation = known_generation OR generation = file_modified OR file.modified = known_generation"
        )
        pending = loads.join(
            known,
            [*(loads[name] == known[name] for name in _OBJECT), same_version],
            "left_anti",
        )
        for batch in self._steps(pending):
            self._load_step(
                batch, {load.load_id: LandedFile(*load.file) for load in batch}
            )

    def load_announced(self, notifications: DataFrame, zone: LandingZone) -> None:
        """Run the loads requested by notifications that are not yet in the ledger, without listing the zone."""
        for batch in self._steps(
            get_requested_loads(notifications).join(
                self.ledger(), "load_id", "left_anti"
            )
        ):
            keys = {
                load.load_id: (load.bucket_name, load.object_name, load.generation)
                for load in batch
            }
            files = zone.find(keys.values())
            files |= self._live_files(
                [
                    key
                    for key in keys.values()
                    if key not in files and key[2] is not None
                ],
                zone,
            )
            self._load_step(
                batch,
                {load_id: files[key] for load_id, key in keys.items() if key in files},
            )

    def _live_files(
        self, generations: Sequence[tuple], zone: LandingZone
    ) -> dict[tuple, LandedFile]:
        """Return live files to use as fallbacks for generations with no retained copy.

        Each live file version maps to a single generation: the one in the ledger, otherwise the highest requested.
        """
        latest_keys = {key[:2]: key for key in sorted(generations)}
        live_files = zone.find(
            [(*object_key, None) for object_key in latest_keys], live_only=True
        )
        if not live_files:
            return {}
        versions = create_local_dataframe(
            self.spark,
            [(*key[:2], file.modified) for key, file in live_files.items()],
            "bucket_name string, object_name string, file_modified long",
        )
        unmatched_df = versions.join(
            self.ledger().filter("generation IS NOT NULL"),
            versions.columns,
            "left_anti",
        )
        return {
            latest_keys[bucket, name]: live_files[bucket, name, None]
            for bucket, name, _ in unmatched_df.collect()
        }

    def _steps(self, loads: DataFrame) -> Iterator[Sequence[Row]]:
        """Fetch loads to the driver in bounded batches, since Spark readers require lists of paths."""
        # Rebalance first: a file listing has one partition per large file, and each partition fetch triggers a job.
        return batched(loads.hint("rebalance").toLocalIterator(), self._files_per_step)

    def compact(self, small_bytes: int = 128 * 2**20) -> None:
        """Compact the small segments produced by frequent loads. Large segments are never rewritten."""
        state = self._journal.load()
        compacted_segment = uuid.uuid4().hex
        for name in _SCHEMAS:
            segments = state.get(name, [])
            small_segments = [
                seg
                for seg in segments
                if Folder(self.spark, self._at(name, seg)).size() < small_bytes
            ]
            if len(small_segments) > 1:
                self._write(
                    self._scan(name, small_segments).hint("rebalance"),
                    name,
                    compacted_segment,
                )
                state[name] = [
                    *(seg for seg in segments if seg not in small_segments),
                    compacted_segment,
                ]
        self._journal.save(state)

    def _at(self, name: str, segment: str) -> str:
        return f"{self.path}/{name}/{segment}"

    def _stored(self, name: str) -> DataFrame:
        return self._scan(name, self._journal.load().get(name, []))

    def _scan(self, name: str, segments: Sequence[str]) -> DataFrame:
        if not segments:
            return create_local_dataframe(self.spark, [], _SCHEMAS[name])
        return self.spark.read.schema(_SCHEMAS[name]).parquet(
            *(escape_glob(self._at(name, seg)) for seg in segments)
        )

    def _write(self, df: DataFrame, name: str, segment: str) -> None:
        if name == "events":
            # Most jobs filter on a few event types. Sorting lets them skip the Parquet pages of the others.
            df = df.sortWithinPartitions("collection")
        df.write.parquet(self._at(name, segment))

    def _load_step(self, loads: Sequence[Row], files: Mapping[str, LandedFile]) -> None:
        """Append ``files`` (keyed by load ID) and record all loads, marking those without a file as missing."""
        state, by_table = self._journal.load(), defaultdict(dict)
        for load in loads:
            if load.load_id in files:
                by_table[load.target_table][load.load_id] = files[load.load_id]
        with scratch_scope(self.spark):
            results = run_concurrently(
                self.spark, *(partial(self._append, *item) for item in by_table.items())
            )

        outcomes, segments = defaultdict(lambda: LoadOutcome("missing")), {
            _LEDGER: uuid.uuid4().hex
        }
        for table, (segment, table_outcomes) in zip(by_table, results):
            outcomes |= table_outcomes
            segments[table] = segment
        modified_times = {load_id: file.modified for load_id, file in files.items()}
        entries = [
            (
                *(load[name] for name in LOAD_COLUMNS),
                *outcomes[load.load_id],
                modified_times.get(load.load_id),
            )
            for load in loads
        ]
        self._write(
            create_local_dataframe(self.spark, entries, _SCHEMAS[_LEDGER]).coalesce(1),
            _LEDGER,
            segments[_LEDGER],
        )
        log.info("recording %d loads in %s", len(entries), self.path)
        updated_segments = {
            name: [*state.get(name, []), segment] for name, segment in segments.items()
        }
        state = self._journal.save(
            {**state, **updated_segments, "steps": state.get("steps", 0) + 1}
        )
        if state["steps"] % self._compact_every == 0:
            self.compact()

    def _append(
        self, table: str, files: dict[str, LandedFile]
    ) -> tuple[str, dict[str, LoadOutcome]]:
        """Write files with no malformed lines to a new segment, and return its name and the load outcomes.

        All rows are staged and then validated. The staging segment is used as is unless rejected rows must be removed.
        """
        segment = staging = uuid.uuid4().hex
        self._write(read_records(self.spark, files, table), table, staging)
        require_unchanged(self.spark, files.values())
        df = self.spark.read.schema("_load_id string, _problem string").parquet(
            escape_glob(self._at(table, staging))
        )
        load_stats = df.groupBy("_load_id").agg(
            count("*"),
            count("_problem"),
            F.min("_problem"),
            bool_or(col("_problem") == CORRUPT_FILE_ERROR),
        )
        outcomes = dict.fromkeys(files, LoadOutcome("loaded", bad_lines=0))
        for load_id, total_lines, bad_lines, reason, is_corrupt in load_stats.collect():
            if load_id is None:
                raise OSError(
                    f"Spark read {total_lines} lines for {table} under another path than it was given"
                )
            rejected = (
                LoadOutcome("rejected", reason=CORRUPT_FILE_ERROR)
                if is_corrupt
                else LoadOutcome("rejected", bad_lines, 0, reason)
            )
            outcomes[load_id] = (
                rejected if bad_lines else LoadOutcome("loaded", 0, total_lines)
            )
        if rejected := [
            load_id
            for load_id, outcome in outcomes.items()
            if outcome.status == "rejected"
        ]:
            segment = uuid.uuid4().hex
            self._write(
                self._scan(table, [staging]).filter(~col("_load_id").isin(rejected)),
                table,
                segment,
            )
            Folder(self.spark, self._at(table, staging)).remove()
        return segment, outcomes
