"""Table storage for jobs: the tables in an input directory, overlaid with the versions jobs have written.

Parquet has no transactions, so a job writes new files alongside the old ones and then publishes the current
version of each table with one atomic rename. Nothing is overwritten or deleted, and a failed job changes
nothing. Append-only tables skip publishing, so any number of jobs can append to them concurrently.

    input_dir/<table>.parquet             file or directory; append-only
    output_dir/<table>/<time>-<id>/       one version: its Parquet files and a manifest of retained older files
    output_dir/_published/<number>.json   commit log; the highest number is current
"""

import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.errors import ConcurrentWriteError, JobError
from passata.filesystem import FileSystem
from passata.operators.dedupe import keep_max_per_key
from passata.scratch import new_scratch_path
from passata.sources.schemas import APPEND_ONLY_TABLES, SOURCE_TABLES, TABLES


class Warehouse:
    """Reads and publishes tables by name. A job sees the snapshot from when it started, plus its own writes.

    Jobs may share an output directory; if two rewrite the same table concurrently, the later commit fails.
    Without ``output_dir`` the job is a dry run, and its writes are discarded when the application exits.
    """

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.files = FileSystem(spark)
        self.input_dir = self.files.absolute(str(input_dir))
        if not self.files.exists(self.input_dir):
            raise JobError(f"the input folder {input_dir} does not exist")
        self.output_dir = self.files.absolute(
            str(output_dir or new_scratch_path(spark))
        )
        self._published = self._last_publication()[1]
        # Uncommitted writes of the current atomic block; None outside a block.
        self._pending: dict[str, str] | None = None
        self._lock = threading.Lock()

    def input_path(self, table: str) -> str:
        return f"{self.input_dir}/{table}.parquet"

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Read this job's view of a table. A table not yet written is empty, with the schema of ``like``."""
        df = self.scan(table, self.paths(table), like)
        return (
            keep_max_per_key(df, ["process_name"], ["updated_at_utc"])
            if table == "process_control"
            else df
        )

    def paths(self, table: str) -> list[str]:
        """Return the files and directories that make up a table."""
        if manifest := self._contents(table):
            return manifest["paths"]
        if table in SOURCE_TABLES:
            return [self.input_path(table)]
        candidates = {
            self.input_path(table): TABLES,
            f"{self.output_dir}/{table}": APPEND_ONLY_TABLES,
        }
        return [
            path
            for path, tables in candidates.items()
            if table in tables and self.files.exists(path)
        ]

    def scan(
        self,
        table: str,
        paths: Sequence[str],
        like: DataFrame | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read the given paths of a table, optionally adding each row's source URI as a ``file`` column."""
        schema = self._schema(table, like)
        if not paths:
            return self.spark.range(0).select(
                F.inline(F.lit(None).cast(f"array<struct<{schema}>>"))
            )
        base_path = self.input_path(table)
        root_paths = [path for path in paths if path == base_path]
        input_files = [path for path in paths if path.startswith(f"{base_path}/")]
        output_paths = [
            path for path in paths if not f"{path}/".startswith(f"{base_path}/")
        ]
        # basePath preserves the partition columns when reading individual files of a partitioned input.
        groups = (
            (root_paths, {}),
            (input_files, {"basePath": base_path}),
            (output_paths, {"recursiveFileLookup": True}),
        )
        scans = (
            self.spark.read.schema(schema).options(**opts).parquet(*group)
            for group, opts in groups
            if group
        )
        if with_file:
            scans = (
                scan.withColumn("file", F.col("_metadata.file_path")) for scan in scans
            )
        return reduce(DataFrame.unionByName, scans)

    def new_path(self, name: str) -> str:
        """Return a unique path in the output directory. Paths for the same name sort chronologically."""
        return f"{self.output_dir}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        table: str,
        df: DataFrame,
        keep: Sequence[str],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Write a new table version made up of ``df`` and the paths in ``keep``; return the written rows."""
        version_dir = self.new_path(table)
        df.write.parquet(version_dir)
        schema = TABLES.get(table) or _schema_ddl(df if like is None else like)
        self.files.write_text(
            f"{version_dir}/_contents.json",
            json.dumps({"schema": schema, "paths": [*keep, version_dir]}),
        )
        with self._lock, self.atomically():
            self._pending[table] = version_dir
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        return self.write(table, df, keep=[])

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows. Appends to an append-only table are visible immediately, even inside an atomic block."""
        if table not in APPEND_ONLY_TABLES:
            return self.write(table, df, keep=self.paths(table))
        append_dir = self.new_path(table)
        df.write.parquet(append_dir)
        return self.spark.read.schema(df.schema).parquet(append_dir)

    @contextmanager
    def atomically(self) -> Iterator[None]:
        """Publish the block's writes in one commit when the outermost block exits, or none of them if it fails."""
        if self._pending is not None:
            yield
            return
        self._pending = {}
        try:
            yield
            if self._pending:
                self._publish(self._pending)
        finally:
            self._pending = None

    def publish_together(self, *writes: Callable[[], Any]) -> list[Any]:
        """Run writes to different tables concurrently, publish them atomically and return their results."""
        with self.atomically():
            return run_concurrently(self.spark, *writes)

    def _contents(self, table: str) -> dict | None:
        """Return the manifest (schema and paths) of the table's current version, if there is one."""
        version_dir = (self._pending or {}).get(table) or self._published.get(table)
        return version_dir and json.loads(
            self.files.read_text(f"{version_dir}/_contents.json")
        )

    def _schema(self, table: str, like: DataFrame | None) -> str:
        if table in TABLES:
            return TABLES[table]
        if manifest := self._contents(table):
            return manifest["schema"]
        if like is None:
            raise JobError(f"no job has written the table {table} to {self.output_dir}")
        return _schema_ddl(like)

    def _last_publication(self) -> tuple[int, dict[str, str]]:
        log_dir = f"{self.output_dir}/_published"
        commit_ids = (
            name.removesuffix(".json")
            for name in self.files.names_in(log_dir)
            if name.endswith(".json")
        )
        latest_id = max(map(int, commit_ids), default=0)
        return latest_id, (
            json.loads(self.files.read_text(f"{log_dir}/{latest_id}.json"))
            if latest_id
            else {}
        )

    def _publish(self, writes: dict[str, str]) -> None:
        latest_id, current = self._last_publication()
        if conflicts := [
            table
            for table in writes
            if current.get(table) != self._published.get(table)
        ]:
            raise ConcurrentWriteError(
                f"another job has changed {', '.join(conflicts)}; run this one again"
            )
        temp_path = f"{self.output_dir}/_published/{uuid.uuid4().hex}.draft"
        self.files.write_text(temp_path, json.dumps(current | writes, indent=1))
        if not self.files.rename_if_absent(
            temp_path, f"{self.output_dir}/_published/{latest_id + 1}.json"
        ):
            raise ConcurrentWriteError(
                "another job published at the same moment; run this one again"
            )
        self._published = self._published | writes


def _schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
