"""Tests for WARC round trips and replica audits. Corruption is simulated."""

import gzip
import hashlib
import random
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from tallyrank.llm.fixity import (
    Manifest,
    audit_replicas,
    compare_roots,
    find_differing_ranges,
)
from tallyrank.llm.warc import format_record, scan_records, write_archives
from tests.llm.corpora import LONG_TEXT, make_corpus_df, normalize_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
RECORD_TIMESTAMP = datetime(2025, 1, 1, tzinfo=UTC)
RECORDS = [
    format_record(
        i,
        f"http://a.test/{i}",
        random.Random(i).randbytes(9000).hex(),
        RECORD_TIMESTAMP,
    )
    for i in range(300)
]
GZIP_MEMBERS = [gzip.compress(record, 1, mtime=0) for record in RECORDS]


def _compute_offsets(records):
    return list(accumulate(map(len, records), initial=0))


def _corrupt_byte(records, record_index, byte_offset):
    corrupted = bytearray(records[record_index])
    corrupted[byte_offset] ^= 1
    return [*records[:record_index], bytes(corrupted), *records[record_index + 1 :]]


def _build_manifests(spark, base_dir, **replicas):
    for replica, archives in replicas.items():
        (base_dir / replica / "crawl").mkdir(parents=True)
        for name, records in archives.items():
            (base_dir / replica / name).write_bytes(b"".join(records))
    return {
        name: Manifest.build(
            spark, str(base_dir / name), str(base_dir / f"{name}-manifest")
        )
        for name in replicas
    }


def _collect_audit_findings(manifests):
    return normalize_rows(
        audit_replicas(manifests)
        .select("replica", "archive", "finding", "offset")
        .collect()
    )


def test_edge_case_pages_round_trip_through_warc(spark, tmp_path):
    pages = [
        (1, None, None),
        (None, "http://a.test/é \r\nX: y", ""),
        (2, "u", LONG_TEXT),
        (3, "u", "é"),
    ] * 2
    pages.append((4, "u", RECORDS[0].decode()))
    output_dir = tmp_path / "odd name"
    index = (
        write_archives(
            make_corpus_df(spark, pages, PAGES_SCHEMA),
            str(output_dir),
            RECORD_TIMESTAMP,
        )
        .orderBy("archive", "offset")
        .collect()
    )
    digests = []
    for (page_id, _, html), row in zip(pages, index, strict=True):
        member = (output_dir / row.archive).read_bytes()[
            row.offset : row.offset + row.length
        ]
        header, block = gzip.decompress(member).split(b"\r\n\r\n", 1)
        assert (row.page_id, block[:-4].decode(), header.count(b"\n")) == (
            page_id,
            html or "",
            7,
        )
        digests.append((*row[1:], hashlib.sha256(member).digest()))
    scanned_df = (
        scan_records(spark, str(output_dir))
        .where("record_id LIKE '<urn:uuid:%>'")
        .drop("record_id")
    )
    assert normalize_rows(scanned_df.collect()) == normalize_rows(digests)
    with pytest.raises(FileExistsError):
        write_archives(
            make_corpus_df(spark, pages, PAGES_SCHEMA),
            str(output_dir),
            RECORD_TIMESTAMP,
        )


def test_merkle_diff_returns_only_corrupted_ranges(spark, tmp_path):
    intact = {"crawl/a.warc.gz": GZIP_MEMBERS, "b.warc": RECORDS[:5] * 2}
    corrupted = {
        **intact,
        "crawl/a.warc.gz": _corrupt_byte(_corrupt_byte(GZIP_MEMBERS, 7, 4), 250, 500),
    }
    manifests = _build_manifests(spark, tmp_path, first=intact, second=corrupted)
    offsets = _compute_offsets(GZIP_MEMBERS)
    assert dict(compare_roots(manifests).drop("root").collect()) == {
        "crawl/a.warc.gz": False,
        "b.warc": True,
    }
    assert sorted(
        row.position for row in find_differing_ranges(manifests).rows.collect()
    ) == [
        offsets[7] >> 16,
        offsets[250] >> 16,
    ]
    expected = [
        ("altered", offsets[7]),
        ("missing", offsets[250]),
        ("unreadable", offsets[250]),
    ]
    assert _collect_audit_findings(manifests) == [
        ("second", "crawl/a.warc.gz", *finding) for finding in expected
    ]
    assert (
        _collect_audit_findings(
            {"first": manifests["first"], "again": manifests["first"]}
        )
        == []
    )


def test_majority_vote_locates_corruption_in_each_replica(spark, tmp_path, as_if_huge):
    plain, gzipped = RECORDS[:6], GZIP_MEMBERS[:6]
    manifests = _build_manifests(
        spark,
        tmp_path,
        a={
            "p.warc": _corrupt_byte(plain, 1, 900),
            "z.warc.gz": gzipped,
            "lost.warc": plain[:1] * 2,
        },
        b={
            "p.warc": _corrupt_byte(plain, 3, 0),
            "z.warc.gz": [*gzipped[:5], gzipped[5][:-9]],
            "lost.warc": plain[:1] * 2,
        },
        c={
            "p.warc": [*plain, RECORDS[9]],
            "z.warc.gz": [gzipped[0], gzipped[2], gzipped[1], *gzipped[3:]],
        },
    )
    plain_offsets = _compute_offsets(plain)
    gzip_offsets = _compute_offsets(gzipped)
    expected = [
        ("a", "p.warc", "altered", plain_offsets[1]),
        ("b", "p.warc", "missing", plain_offsets[3]),
        ("b", "p.warc", "unreadable", plain_offsets[3]),
        ("b", "z.warc.gz", "missing", gzip_offsets[5]),
        ("b", "z.warc.gz", "unreadable", gzip_offsets[5]),
        ("c", "p.warc", "unexpected", plain_offsets[6]),
        ("c", "z.warc.gz", "moved", gzip_offsets[1]),
        ("c", "z.warc.gz", "moved", gzip_offsets[1] + len(gzipped[2])),
        ("c", "lost.warc", "missing", 0),
        ("c", "lost.warc", "missing", plain_offsets[1]),
    ]
    assert _collect_audit_findings(manifests) == normalize_rows(expected)


def test_empty_input_produces_empty_replica(spark, tmp_path):
    assert (
        write_archives(
            make_corpus_df(spark, [], PAGES_SCHEMA),
            str(tmp_path / "none"),
            RECORD_TIMESTAMP,
        ).collect()
        == []
    )
    empty_manifest = Manifest.build(
        spark, str(tmp_path / "none"), str(tmp_path / "manifest")
    )
    assert (
        _collect_audit_findings({"one": empty_manifest, "other": empty_manifest}) == []
    )
    findings_df = audit_replicas(
        {
            "empty": empty_manifest,
            **_build_manifests(spark, tmp_path, full={"p.warc": RECORDS[:1]}),
        }
    )
    assert findings_df.select("replica", "finding", "repair_from").collect() == [
        ("empty", "missing", "full")
    ]
