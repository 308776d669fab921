"""Run a file stream over an input table and merge each micro-batch into the warehouse.

Late data must never be dropped, so a watermark could never evict state. Per-submission state is
therefore kept in tables rather than in the state store: tables are merged with map-side combining
and adaptive skew handling, and can be queried. Every merge is idempotent, which turns Spark's
at-least-once delivery of micro-batches into exactly-once results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.errors import JobError
from passata.operators.joins import prune_to_batch_keys
from passata.scratch import materialize, short_lived_scratch
from passata.sources.schemas import APPEND_ONLY_TABLES, TABLES
from passata.sources.warehouse import Warehouse


@dataclass(frozen=True)
class StreamSettings:
    """Micro-batch size and trigger settings for a file stream."""

    files_per_batch: int = 1000
    # Run continuously and poll for new files at this interval. If None, stop once all available files are processed.
    poll_seconds: int | None = None


DEFAULT_STREAM_SETTINGS = StreamSettings()


@dataclass(frozen=True)
class StreamRunner:
    """Runs a named streaming query, resuming from its checkpoint in the output directory."""

    tables: Warehouse
    name: str
    pace: StreamSettings

    def read(self, table: str) -> DataFrame:
        """Stream a table's input files, plus job output if it is append-only, using its declared schema."""
        warehouse = self.tables
        # Raise maxFileAge: by default Spark skips files more than a week older than the newest one.
        reader = warehouse.spark.readStream.options(
            maxFilesPerTrigger=self.pace.files_per_batch, maxFileAge="36500d"
        )
        # A file stream needs a directory or a glob; the braces form a glob that also matches a single file.
        input_stream = reader.schema(TABLES[table]).parquet(
            f"{warehouse.input_dir}/{{{table}.parquet}}"
        )
        if table in APPEND_ONLY_TABLES:
            return input_stream.unionByName(
                reader.parquet(f"{warehouse.output_dir}/{table}/*")
            )
        if not warehouse.files.exists(warehouse.input_path(table)):
            raise JobError(f"{warehouse.input_path(table)} does not exist")
        return input_stream

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[DataFrame], object],
        output_mode: str = "append",
    ) -> None:
        """Call ``process_batch`` on each micro-batch until the stream has caught up or is stopped."""

        def handle_batch(batch: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch(self.tables.spark):
                process_batch(batch)

        poll_seconds = self.pace.poll_seconds
        trigger = (
            {"availableNow": True}
            if poll_seconds is None
            else {"processingTime": f"{poll_seconds} seconds"}
        )
        query = (
            stream.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation",
                f"{self.tables.output_dir}/_checkpoints/{self.name}",
            )
            .foreachBatch(handle_batch)
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def settle(self, batch: DataFrame) -> DataFrame:
        """Materialize a micro-batch and read it back in the job's session, where AQE can handle skew."""
        return materialize(batch, self.tables.spark)


def filter_newer_rows(
    df: DataFrame, applied_df: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Materialize the rows of ``df`` (one per key) that are new or sort after their key's applied version."""
    versions = prune_to_batch_keys(applied_df, df, key).select(
        key, F.struct(*order_by).alias("applied")
    )
    is_newer = F.col("applied").isNull() | (F.struct(*order_by) > F.col("applied"))
    return materialize(
        df.join(versions, key, "left").filter(is_newer).select(df.columns)
    )
