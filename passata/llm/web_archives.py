"""Write and read web archives packaged as ZIP files in the WACZ layout.

A package stores its WARC files uncompressed under ``archive/`` and CDXJ indexes under ``indexes/``.
Reading takes two steps: one task per package turns its directory and indexes into byte ranges, and
the ranges are distributed across the cluster. A package of any size is thus read in parallel without
being extracted. Executors access the files through ``pyarrow.fs``: shared mounts, HDFS, S3 or GCS.
"""

import hashlib
import itertools
import json
import posixpath
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passata.llm.arrays import slice_by_size
from passata.llm.frames import broadcast_if_small, store
from passata.llm.warc import (
    GZIP_WBITS,
    REVISIT_PROFILE,
    decode_record,
    encode_record,
    build_http_header,
    format_index_line,
    parse_index_line,
)
from passata.llm.words import CHUNK_BYTES, iter_chunks
from passata.llm.zip_directory import (
    STORED,
    ArchiveError,
    Member,
    iter_member_blocks,
    iter_members,
    read_range,
)
from passata.operators.joins import join_lookup

_RANGES_SCHEMA = "path string, member string, start long, length long"
_RECORDS_SCHEMA = (
    "path string, member string, start long, record_id string, record_type string, target_uri string, "
    "page_id long, revisited_id string, headers map<string, string>, payload binary, payload_bytes long, "
    "payload_digest string"
)
_DATA_MEMBER = "archive/data.warc.gz"
_INDEX_MEMBER = "indexes/index.cdxj"
# Printable ASCII is left unescaped in URIs; spaces, newlines and all other characters are percent-encoded.
_URI_SAFE = "".join(map(chr, range(0x21, 0x7F)))


@dataclass(frozen=True)
class Packaging:
    """Archive write options. A package rolls over once it reaches ``package_bytes`` or ``package_records``."""

    min_revisit_bytes: int = 100
    package_bytes: int = 1 << 30
    package_records: int = 100_000
    gzip_level: int = 3


def write_archives(
    pages: DataFrame,
    output_dir: str,
    packaging: Packaging = Packaging(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to new packages in a shared directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id
    is written as a response and the others as revisits of it. A null html becomes an empty payload and
    a null url becomes ``about:blank``. A page with a null id is always a response; duplicate rows
    produce identical records.

    Returns the ``path``, ``records`` and ``bytes`` of each package. Keep this manifest: a failed task
    attempt may leave an orphaned package in the directory, but never in the manifest.
    """
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    payloads_df = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    digest_groups = payloads_df.where(
        F.octet_length("payload") >= packaging.min_revisit_bytes
    ).groupBy("digest")
    canonical_df = digest_groups.agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)
    is_revisit = F.col("page_id") > F.col("first_id")
    records_df = join_lookup(
        payloads_df, broadcast_if_small(store(canonical_df)), ["digest"]
    ).select(
        "page_id",
        "url",
        "digest",
        F.octet_length("payload").alias("size"),
        F.when(is_revisit, F.col("first_id")).alias("revisits"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_pages = (
            page
            for batch in batches
            for chunk in iter_chunks(batch["payload"])
            for page in batch[chunk].to_pylist()
        )
        for first_page in pending_pages:
            path = f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}.wacz"
            num_records, num_bytes = _write_package(
                path,
                itertools.chain([first_page], pending_pages),
                packaging,
                captured_at,
            )
            yield pa.record_batch(
                {"path": [path], "records": [num_records], "bytes": [num_bytes]}
            )

    return store(
        records_df.mapInArrow(write_partition, "path string, records long, bytes long")
    )


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the ``path``, ``member``, ``start`` and ``length`` of every indexed record, given each package's ``path``.

    Null and duplicate paths are skipped. A package that is corrupt, has no index or has compressed
    WARC members fails the job with its path in the error, rather than silently losing records.
    """

    def locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with _open_archive(path) as file:
                ranges = _read_record_ranges(file)
                while range_batch := list(itertools.islice(ranges, 10_000)):
                    yield pa.record_batch(
                        [[path] * len(range_batch), *zip(*range_batch)],
                        ["path", "member", "start", "length"],
                    )

    # Each path is only a few bytes but expensive to process, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths_df = (
        packages.select("path").dropna().repartition(num_partitions, "path").distinct()
    )
    return store(paths_df.mapInArrow(locate_partition, _RANGES_SCHEMA))


def read_records(
    ranges: DataFrame, split_bytes: int = 4 << 20, task_bytes: int = 64 << 20
) -> DataFrame:
    """Read any subset of the ranges from :func:`locate_records`, with one request per ``split_bytes`` of a package.

    Returns each record's location, ``record_id``, ``record_type``, ``target_uri``, ``page_id``, the
    ``revisited_id`` it refers to, all ``headers``, and its own ``payload`` (revisits are not resolved).
    ``payload_bytes`` and the SHA-256 ``payload_digest`` are computed from the bytes actually read.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORDS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_rows = (row for batch in batches for row in batch.to_pylist())
        for (path, _), split_rows in itertools.groupby(
            range_rows, lambda row: (row["path"], row["split"])
        ):
            split_rows = list(split_rows)
            start, end = split_rows[0]["start"], max(
                row["start"] + row["length"] for row in split_rows
            )
            with _open_archive(path) as file:
                data = read_range(file, start, end - start)
                for chunk in slice_by_size(
                    np.array([row["length"] for row in split_rows]), CHUNK_BYTES
                ):
                    yield pa.RecordBatch.from_pylist(
                        [
                            _parse_record_row(row, data, start)
                            for row in split_rows[chunk]
                        ],
                        schema,
                    )

    total_bytes = ranges.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        ranges.sparkSession.sparkContext.defaultParallelism, total_bytes // task_bytes
    )
    splits_df = ranges.withColumn(
        "split", F.floor(F.col("start") / split_bytes)
    ).repartition(num_partitions, "path", "split")
    return splits_df.sortWithinPartitions("path", "start").mapInArrow(
        read_partition, _RECORDS_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add that response's page id as ``refers_to``.

    Only the payload columns present in ``records`` are filled. They are null for a revisit whose
    response is missing from ``records``.
    """
    payload_columns = [
        name
        for name in ("payload", "payload_bytes", "payload_digest")
        if name in records.columns
    ]
    is_revisit = F.col("record_type") == "revisit"
    revisited_ids_df = (
        records.where(is_revisit)
        .select(F.col("revisited_id").alias("record_id"))
        .distinct()
    )
    responses_df = join_lookup(
        records.where(~is_revisit), revisited_ids_df, ["record_id"], "left_semi"
    )
    responses_df = (
        responses_df.groupBy("record_id")
        .agg(F.first(F.struct("page_id", *payload_columns)))
        .toDF("wanted", "response")
    )
    # Responses join on their own id to avoid skew: a null join key would send them all to one partition.
    joined_df = join_lookup(
        records.withColumn("wanted", F.coalesce("revisited_id", "record_id")),
        responses_df,
        ["wanted"],
    )
    resolved_columns = {
        name: F.when(is_revisit, F.col("response")[name]).otherwise(F.col(name))
        for name in payload_columns
    }
    refers_to = F.when(is_revisit, F.col("response.page_id"))
    return joined_df.withColumns({**resolved_columns, "refers_to": refers_to}).drop(
        "wanted", "response"
    )


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path (Hadoop schemes, no percent-encoding) to a file system and a path within it."""
    local_path = re.sub("^file:(//)?", "", path)
    if "://" not in local_path:
        return fs.LocalFileSystem(), local_path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


@contextmanager
def _open_archive(path: str) -> Iterator[pa.NativeFile]:
    file_system, fs_path = _resolve_file_system(path)
    try:
        with file_system.open_input_file(fs_path) as file:
            yield file
    except (ArchiveError, zlib.error) as error:
        raise ArchiveError(f"{path}: {error}") from error


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _encode_page_record(
    page: dict, uri: str, date: str, compression_level: int
) -> bytes:
    is_revisit = page["revisits"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["revisits"], page["digest"]) if is_revisit else None
        ),
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        headers, build_http_header(page["size"]) + page["payload"], compression_level
    )


def _write_package(
    path: str, pages: Iterator[dict], packaging: Packaging, captured_at: datetime
) -> tuple[int, int]:
    """Stream pages into one package until it is full. Returns its record count and size in bytes."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    file_system, fs_path = _resolve_file_system(path)
    file_system.create_dir(posixpath.dirname(fs_path))
    index_lines = []
    data_size = 0
    data_hash = hashlib.sha256()
    with file_system.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    ) as file:
        with zipfile.ZipFile(file, "w") as package:
            with package.open(_DATA_MEMBER, "w", force_zip64=True) as data_file:
                for page in itertools.islice(pages, packaging.package_records):
                    uri = quote(page["url"] or "about:blank", safe=_URI_SAFE)
                    record = _encode_page_record(page, uri, date, packaging.gzip_level)
                    location = {
                        "filename": posixpath.basename(_DATA_MEMBER),
                        "offset": data_size,
                        "length": len(record),
                    }
                    index_lines.append(
                        format_index_line(
                            uri,
                            timestamp,
                            {"digest": f"sha256:{page['digest']}", **location},
                        )
                    )
                    data_hash.update(record)
                    data_size += data_file.write(record)
                    if data_size >= packaging.package_bytes:
                        break
            index = "".join(sorted(index_lines)).encode()
            package.writestr(_INDEX_MEMBER, index, zipfile.ZIP_DEFLATED)
            resources = [
                _build_resource_entry(_DATA_MEMBER, data_hash.hexdigest(), data_size),
                _build_resource_entry(
                    _INDEX_MEMBER, hashlib.sha256(index).hexdigest(), len(index)
                ),
            ]
            package.writestr(
                "datapackage.json",
                json.dumps({"profile": "data-package", "resources": resources}),
            )
        return len(index_lines), file.tell()


def _build_resource_entry(member: str, sha256: str, size: int) -> dict:
    return {
        "name": posixpath.basename(member),
        "path": member,
        "hash": f"sha256:{sha256}",
        "bytes": size,
    }


def _read_record_ranges(file: pa.NativeFile) -> Iterator[tuple[str, int, int]]:
    """Yield the member name, offset within the package and length of each indexed record."""
    members = list(iter_members(file))
    members_by_name = {
        name: member
        for member in members
        for name in (member.name, posixpath.basename(member.name))
    }
    indexes = [
        member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
    ]
    if not indexes:
        raise ArchiveError("it has no CDXJ index")
    for index in indexes:
        for line in _read_index_lines(file, index):
            name, offset, length = parse_index_line(line)
            member = members_by_name.get(name)
            if (
                member is None
                or member.method != STORED
                or not 0 <= offset < offset + length <= member.size
            ):
                raise ArchiveError(
                    f"{index.name} points to bytes that are not in a stored member {name}"
                )
            yield member.name, member.start + offset, length


def _read_index_lines(file: pa.NativeFile, index: Member) -> Iterator[bytes]:
    """Yield the record lines of an index, skipping blank and metadata lines."""
    blocks = iter_member_blocks(file, index)
    partial_line = b""
    for block in itertools.chain(
        _decompress_gzip(blocks) if index.name.endswith(".gz") else blocks, [b"\n"]
    ):
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from (
            line for line in lines if line.strip() and not line.startswith(b"!meta ")
        )


def _decompress_gzip(blocks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a multi-member gzip stream, the format used for large indexes."""
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for block in blocks:
        while block:
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(block)
            block = decompressor.unused_data


def _parse_record_row(location: dict, data: bytes, data_start: int) -> dict:
    """Parse the record at ``location`` into a ``_RECORDS_SCHEMA`` row. ``data`` begins at offset ``data_start``."""
    start = location["start"] - data_start
    headers, payload = decode_record(data[start : start + location["length"]])
    page_id = headers.get("warc-page-id", "")
    return {
        **location,
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "target_uri": headers.get("warc-target-uri"),
        "page_id": int(page_id) if re.fullmatch(r"-?\d{1,19}", page_id) else None,
        "revisited_id": headers.get("warc-refers-to"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
    }
