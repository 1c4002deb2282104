"""Tests for writing, normalizing and reading WARC archives. The pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import random
import zlib
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.helpers import assert_rows_equal, to_tuples
from tests.llm import corpus
from tripleloom.llm import warc
from tripleloom.llm.warc_format import format_record
from tripleloom.operators.relational import create_local_df

RECORD_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\né😀"
PAGES = [
    (1, "http://a.example/", "<p>same</p>"),
    (7, "http://b.example/é x\r\nWARC-Type: forged", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "http://c.example/", "<p>same</p>"),
    (4, "", None),
    (5, "http://d.example/", ""),
    (6, "http://e.example/", RECORD_LIKE_PAYLOAD),
    (6, "http://e.example/", RECORD_LIKE_PAYLOAD),
    (8, "http://f.example/", "long " * 2_000_000),
]


def local(uri):
    return Path(unquote(urlparse(uri).path))


def read_gzip_members(path):
    members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        members.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    return members


def expected_pages(min_bytes):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        response_id = max(
            other_id or 0
            for other_id, _, other_html in PAGES
            if (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None)
            if page_id == response_id or len(payload) < min_bytes
            else ("revisit", response_id)
        )
        yield page_id, len(payload), base64.b32encode(
            hashlib.sha1(payload).digest()
        ).decode(), *record_fields


@pytest.mark.parametrize("least_bytes", [0, 1])
def test_edge_case_pages_round_trip(spark, tmp_path, least_bytes):
    records_df = warc.plan_records(
        corpus.with_conflicting_columns(
            create_local_df(spark, PAGES, corpus.PAGES_SCHEMA)
        ),
        least_bytes,
    )
    archives_df = warc.write_archives(
        records_df.coalesce(1), str(tmp_path / "one stream"), file_bytes=1500
    )
    report = warc.normalize_archives(archives_df, str(tmp_path / "by record")).collect()
    assert 1 < len(report) < len(PAGES) == sum(row.n_records for row in report)
    for row in report:
        (source_bytes,), members = read_gzip_members(
            local(row.source)
        ), read_gzip_members(local(row.archive))
        assert (
            b"".join(members) == source_bytes
            and len(members) == row.n_records
            and row.defect is None
        )

    records_df = warc.read_records(warc.read_index(spark, str(tmp_path / "by record")))
    assert_rows_equal(warc.extract_pages(records_df), expected_pages(least_bytes))
    assert set(
        to_tuples(records_df.where("url LIKE '%e.example/'").select("payload"))
    ) == {(RECORD_LIKE_PAYLOAD.encode(),)}


def test_normalize_handles_third_party_and_corrupt_archives(spark, tmp_path):
    folded_header_record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <urn:x:0>\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    random_record = format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>"},
        random.Random(1).randbytes(900_000),
    )
    contents = {
        "whole": gzip.compress(folded_header_record + random_record),
        "members": gzip.compress(folded_header_record + random_record[:50])
        + gzip.compress(random_record[50:]),
        "empty": gzip.compress(b""),
        "cut": gzip.compress(folded_header_record + random_record)[:600_000],
        "garbled": gzip.compress(folded_header_record + b"no record"),
        "plain": folded_header_record,
    }
    (tmp_path / "in").mkdir()
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)

    report = warc.normalize_archives(
        warc.list_archives(spark, str(tmp_path / "in")), str(tmp_path / "out")
    ).collect()
    outcomes = {
        local(row.source).name.partition(".")[0]: (row.n_records, bool(row.defect))
        for row in report
    }
    valid_outcomes = {"whole": (2, False), "members": (2, False), "empty": (0, False)}
    assert outcomes == valid_outcomes | {
        "cut": (1, True),
        "garbled": (1, True),
        "plain": (0, True),
    }
    for row in report:
        index_entries = map(
            json.loads, local(row.archive + warc.INDEX_SUFFIX).read_text().splitlines()
        )
        content = local(row.archive).read_bytes()
        records_by_id = {
            e["record_id"]: gzip.decompress(content[e["offset"] :][: e["length"]])
            for e in index_entries
        }
        assert records_by_id == dict(
            [("<urn:x:0>", folded_header_record), ("<urn:x:1>", random_record)][
                : row.n_records
            ]
        )


def test_normalize_rejects_existing_output_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.normalize_archives(
            create_local_df(spark, [], "archive string"), str(tmp_path)
        )
