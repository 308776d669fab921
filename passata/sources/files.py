"""Read raw files written by a scheduler or collector into the schemas of the landed tables.

Invalid UTF-8 byte sequences are replaced.
"""

from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passata.filesystem import FileSystem
from passata.functions.text import empty_to_null
from passata.operators.evaluation import create_single_row_df
from passata.sources.payloads import HTTP_OK
from passata.sources.schemas import SOURCE_TABLES


def read_log_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.log`` files under ``folder`` into the ``run_log_files`` schema."""
    return _read_text_files(spark, folder, "*.[lL][oO][gG]").toDF(
        "file_path", "modified_at_utc", "log_text"
    )


def read_payload_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the ``.json`` files under ``folder``, one HTTP response body each, into a landed table's schema.

    Other columns are parsed from the file path, as in ``listing_id=7/requested_form_id=3/page_no=1.json``,
    where a ``url`` value is percent-encoded. The status defaults to 200 unless the path includes an
    ``http_status``, and the fetch time is the file's modification time.
    """

    def extract_path_value(name: str):
        # The path is reported as a URI, so a percent-encoded value has been encoded twice.
        value = F.regexp_extract("path", rf"/{name}=([^/]*?)(?:/|\.json\z)", 1)
        return F.try_url_decode(F.try_url_decode(empty_to_null(value)))

    column_overrides = {
        "fetched_at_utc": F.col("modified"),
        "http_status": F.coalesce(
            extract_path_value("http_status"), F.lit(str(HTTP_OK))
        ),
        "body": F.col("text"),
    }
    columns = (
        column_overrides.get(field.name, extract_path_value(field.name))
        .try_cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(SOURCE_TABLES[table])
    )
    return _read_text_files(spark, folder, "*.json").select(*columns)


def _read_text_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    binary_df = spark.read.format("binaryFile").load(
        folder, recursiveFileLookup=True, pathGlobFilter=pattern
    )
    text_df = binary_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("modificationTime").alias("modified"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("text"),
    )
    # Spark skips zero-byte files, but an empty log or response body indicates a failure and must be included.
    all_empty_files = FileSystem(spark).empty_files(folder)
    empty_files = [
        (path, modified)
        for path, modified in all_empty_files
        if fnmatchcase(path.rpartition("/")[2], f"[!._]{pattern}")
    ]
    if not empty_files:
        return text_df
    paths, modified_times = (
        F.lit(list(column)) for column in zip(*empty_files, strict=True)
    )
    empty_files_df = (
        create_single_row_df(spark, files=F.arrays_zip(paths, modified_times))
        .select(F.inline("files"))
        .toDF("path", "modified")
    )
    return text_df.union(
        empty_files_df.select("path", F.timestamp_millis("modified"), F.lit(""))
    )
