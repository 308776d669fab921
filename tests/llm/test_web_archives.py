"""Tests for web archives: lossless round trips and compatibility with Python's ``zipfile`` module."""

import gzip
import hashlib
import io
import json
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from passata.llm.web_archives import (
    Packaging,
    locate_records,
    read_records,
    resolve_revisits,
    write_archives,
)
from passata.llm.zip_directory import ArchiveError, iter_member_blocks, iter_members
from tests.llm.support import RandomTextGenerator, documents, with_conflicting_columns
from tests.support import collect_rows


def build_zip(contents, comment=b""):
    with io.BytesIO() as buffer:
        with zipfile.ZipFile(buffer, "w") as zip_file:
            zip_file.comment = comment
            for name, (content, compression) in contents.items():
                zip_file.writestr(name, content, compression)
        return buffer.getvalue()


def extract_zip(data):
    file = pa.BufferReader(data)
    return {
        member.name: b"".join(iter_member_blocks(file, member))
        for member in iter_members(file)
    }


ZIP_CONTENTS = {
    "é/stored": (b"abc" * 50_000, zipfile.ZIP_STORED),
    "deflated": (b"xyz" * 999, zipfile.ZIP_DEFLATED),
}


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_from_standard_and_zip64_archives(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    data = build_zip(
        ZIP_CONTENTS,
        comment=b"PK\x05\x06 looks like an end record, but is only a comment",
    )
    assert (b"PK\x06\x06" in data) == zip64
    assert extract_zip(data) == {
        name: content for name, (content, _) in ZIP_CONTENTS.items()
    }


def test_corrupt_archive_raises_archive_error():
    data = build_zip(ZIP_CONTENTS)
    # These archives are corrupted on purpose.
    for corrupted in (data[:-5], b"", data[9:], data.replace(b"abc", b"abd")):
        with pytest.raises(ArchiveError):
            extract_zip(corrupted)


def test_pages_round_trip_across_multiple_packages(spark, tmp_path):
    generator = RandomTextGenerator(1)
    shared_html = "é" * 50
    # Each row is (page_id, url, html, expected refers_to page ID for revisit records).
    rows = [
        *[(3, "http://a.example/x y\r\nWARC-Type: forged", shared_html, None)] * 2,
        *[
            (5, None, shared_html, 3),
            (None, "", shared_html, None),
            (6, "u", "s" * 99, None),
            (7, "u", "s" * 99, None),
        ],
        *[
            (8, "u", None, None),
            (9, "u", "", None),
            (10, "u", "\r\n\r\nWARC/1.1\r\n\r\n\x00", None),
        ],
        (-11, "u", generator.text(500_000), None),
        *(
            (page_id, f"http://b.example/{page_id}", shared_html, 3)
            for page_id in range(100, 140)
        ),
    ]
    pages = with_conflicting_columns(
        documents(
            spark, (row[:3] for row in rows), "page_id long, url string, html string"
        )
    )
    packages = write_archives(
        pages, f"file:{tmp_path}/my 100% archives", Packaging(package_records=4)
    )
    records = collect_rows(
        resolve_revisits(read_records(locate_records(packages), split_bytes=500))
    )

    actual = Counter(
        (record["page_id"], record["payload"], record["refers_to"])
        for record in records
    )
    assert actual == Counter(
        (page_id, (html or "").encode(), refers_to)
        for page_id, _, html, refers_to in rows
    )
    for record in records:
        assert record["payload_digest"] == hashlib.sha256(record["payload"]).hexdigest()
        assert record["record_type"] == (
            "revisit" if record["refers_to"] else "response"
        )
    for package in collect_rows(packages):
        with zipfile.ZipFile(package["path"].removeprefix("file:")) as zip_file:
            assert (
                gzip.decompress(zip_file.read("archive/data.warc.gz")).count(
                    b"WARC-Date"
                )
                == package["records"]
                <= 4
            )
            for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(zip_file.read(resource['path'])).hexdigest()}"
                )


def write_third_party_package(path, compression):
    """Write a package as other tools do: two uncompressed WARC files and one multi-member gzip index."""
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:a\r\n folded\r\nContent-Length: 2"
    record = header + b"\r\n\r\nhi\r\n\r\n"
    locations = [
        {"filename": name, "offset": "3", "length": str(len(record))}
        for name in ("1.warc", "2.warc")
    ]
    index_lines = [
        "!meta 0 {}\n",
        *(f"a 2026 {json.dumps(location)}\n" for location in locations),
    ]
    contents = {
        f"archive/{location['filename']}": (b"pad" + record, compression)
        for location in locations
    }
    contents["indexes/index.cdx.gz"] = (
        b"".join(gzip.compress(line.encode()) for line in index_lines),
        zipfile.ZIP_STORED,
    )
    path.write_bytes(build_zip(contents))
    return [(str(path),), (str(path),), (None,)]


def test_reads_third_party_package(spark, tmp_path):
    packages = documents(
        spark,
        write_third_party_package(tmp_path / "a.wacz", zipfile.ZIP_STORED),
        "path string",
    )
    records = read_records(locate_records(packages)).select(
        "member", "record_type", "target_uri", "payload"
    )
    assert sorted(records.collect()) == [
        (f"archive/{n}.warc", "resource", "urn:a folded", b"hi") for n in (1, 2)
    ]


def test_compressed_warc_member_raises_error_with_package_path(spark, tmp_path):
    packages = documents(
        spark,
        write_third_party_package(tmp_path / "b.wacz", zipfile.ZIP_DEFLATED),
        "path string",
    )
    with pytest.raises(PySparkException, match="b.wacz: .* not in a stored member"):
        locate_records(packages)
