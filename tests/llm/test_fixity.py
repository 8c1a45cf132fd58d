"""Fixity tests using synthetic pages and deliberately corrupted WARC archives."""

import gzip
import hashlib
import shutil

import pytest
from pyspark.errors import AnalysisException

from areastat.llm.fixity import MerkleTree, diff_replicas, build_merkle_tree
from areastat.llm.warc import hash_records, write_warc
from areastat.operators.reshape import create_small_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, make_prose, with_conflicting_columns

DATE = "2026-01-01T00:00:00Z"


def make_pages_df(spark, rows):
    return create_small_dataframe(spark, rows, "page_id long, url string, html string")


def record(record_id, body=None):
    body = make_prose(600, record_id).encode() if body is None else body
    return (
        b"WARC/1.0\r\nWARC-Target-URI: x:%d\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (record_id, len(body), body)
    )


def write_archive(archive_dir, files):
    for name, records in files.items():
        (archive_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (archive_dir / name).write_bytes(b"".join(records))
    return str(archive_dir)


def test_write_warc_stores_every_page_at_its_indexed_offset(spark, tmp_path):
    rows = [
        (None, None, None),
        *[(1, "x:a\r\nInjected: 1", "same")] * 2,
        (2, "x:long", make_prose(300_000, 1)),
    ]
    rows += [(3, f"x:{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    archive_dir = tmp_path / "new archive"
    index = write_warc(
        with_conflicting_columns(make_pages_df(spark, rows), "record", "file").coalesce(
            1
        ),
        str(archive_dir),
        DATE,
        900,
    ).collect()
    gzip_members = [
        (archive_dir / entry.file).read_bytes()[entry.offset :][: entry.length]
        for entry in index
    ]
    parsed_records = [
        gzip.decompress(member).split(b"\r\n\r\n", 1) for member in gzip_members
    ]
    assert [body for _, body in parsed_records] == [
        f"{html or ''}\r\n\r\n".encode() for *_, html in rows
    ]
    assert all(
        header.endswith(b"Length: %d" % (len(body) - 4))
        for header, body in parsed_records
    )
    assert not any(b"\nInjected" in header for header, _ in parsed_records)
    assert len({entry.file for entry in index}) > 2
    expected = [
        (*entry, True, hashlib.sha256(member).digest())
        for entry, member in zip(index, gzip_members)
    ]
    assert sorted(hash_records(spark, str(archive_dir)).collect()) == sorted(expected)
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, rows), str(archive_dir), DATE)


def test_hashes_every_byte_once_regardless_of_split_size(spark, tmp_path):
    plain = [
        b"junk",
        record(1),
        record(2, b"WARC/ in passing\r\n\r\n"),
        b"\0" * 40_000,
        record(3),
        record(4)[:-9],
    ]
    gzipped = [gzip.compress(record(5)), b"\x1f\x8b\x08 junk", gzip.compress(record(6))]
    archive_dir = write_archive(
        tmp_path,
        {"a.warc": plain, "b.warc.gz": gzipped, "empty.warc": [], "notes.txt": [b"x"]},
    )
    unsplit_rows, split_rows = (
        sorted(hash_records(spark, archive_dir, split_bytes).collect())
        for split_bytes in (1 << 20, 1500)
    )
    assert unsplit_rows == sorted(set(split_rows))
    assert [row.digest for row in unsplit_rows] == [
        hashlib.sha256(segment).digest() for segment in plain + gzipped
    ]
    assert [row.readable for row in unsplit_rows] == [
        False,
        True,
        True,
        False,
        True,
        False,
        True,
        False,
        True,
    ]


def test_diff_replicas_detects_each_corruption_type(spark, tmp_path):
    plain = [record(n) for n in range(60)]
    gzipped = [gzip.compress(record(n)) for n in range(60, 120)]
    bit_flipped = gzipped[30][:200] + bytes([gzipped[30][200] ^ 1]) + gzipped[30][201:]
    files = {
        "a.warc": plain,
        "deep/b.warc.gz": gzipped,
        "twins.warc": plain[:1] * 2,
        "same.warc": plain[:9],
    }
    corrupted_files = {
        "a.warc": [*plain[:58], plain[58][:-10] + plain[58][-9:], plain[59]],
        "deep/b.warc.gz": [*gzipped[:30], bit_flipped, *gzipped[31:59]],
        "twins.warc": [plain[0], plain[0].replace(b"ba", b"BA")],
        "same.warc": plain[:9],
        "new.warc": plain[7:8],
    }
    expected_tree = build_merkle_tree(
        spark, write_archive(tmp_path / "one", files | {"lost.warc": plain[8:9]})
    )
    diff_df = diff_replicas(
        expected_tree,
        build_merkle_tree(
            spark, write_archive(tmp_path / "two", corrupted_files), split_bytes=50_000
        ),
    )
    assert sorted(
        diff_df.select("file", "offset", "finding", "url", "found_readable").collect()
    ) == [
        ("a.warc", sum(map(len, plain[:58])), "altered", "x:58", False),
        ("a.warc", sum(map(len, plain[:59])), "moved", "x:59", None),
        ("deep/b.warc.gz", sum(map(len, gzipped[:30])), "altered", "x:90", False),
        ("deep/b.warc.gz", sum(map(len, gzipped[:59])), "missing", "x:119", None),
        ("lost.warc", 0, "missing", "x:8", None),
        ("new.warc", 0, "unexpected", "x:7", True),
        ("twins.warc", len(plain[0]), "altered", "x:0", True),
    ]
    replica_tree = build_merkle_tree(
        spark,
        str(shutil.copytree(tmp_path / "one", tmp_path / "three")),
        split_bytes=50_000,
    )
    assert (
        replica_tree.root == expected_tree.root
        and diff_replicas(expected_tree, replica_tree).collect() == []
    )


def test_diff_replicas_skips_matching_subtrees(spark, tmp_path):
    """Removing the intact file's leaves from one tree must not affect the diff, which skips that subtree."""
    left_tree = build_merkle_tree(
        spark,
        write_archive(tmp_path / "one", {"a.warc": [record(1)], "b.warc": [record(2)]}),
    )
    right_tree = build_merkle_tree(
        spark,
        write_archive(tmp_path / "two", {"a.warc": [record(1)], "b.warc": [record(3)]}),
    )
    pruned_tree = type(right_tree)(
        (*right_tree.levels[:-1], right_tree.levels[-1].where("file != 'a.warc'"))
    )
    assert left_tree.root != right_tree.root
    assert diff_replicas(left_tree, pruned_tree).select(
        "file", "finding"
    ).collect() == [("b.warc", "altered")]


def test_audits_single_replica_against_saved_manifest(spark, tmp_path):
    archive_dir = write_archive(tmp_path / "only", {"a.warc": [record(1), record(2)]})
    manifest_path = str(tmp_path / "manifest")
    tree = build_merkle_tree(spark, archive_dir)
    tree.save(manifest_path)
    write_archive(
        tmp_path / "only", {"a.warc": [record(1), record(2).replace(b"ba", b"BA")]}
    )
    saved_tree = MerkleTree.load(spark, manifest_path)
    corrupted_tree = build_merkle_tree(spark, archive_dir)
    assert saved_tree.root == tree.root != corrupted_tree.root
    assert diff_replicas(saved_tree, corrupted_tree).select(
        "offset", "finding"
    ).collect() == [(len(record(1)), "altered")]
    with pytest.raises(AnalysisException, match="already exists"):
        corrupted_tree.save(manifest_path)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        write_warc(make_pages_df(spark, []), f"{tmp_path}/none", DATE).collect() == []
    )
    tree = build_merkle_tree(spark, f"{tmp_path}/none")
    assert tree.root is None and diff_replicas(tree, tree).collect() == []
