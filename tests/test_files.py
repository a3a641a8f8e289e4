"""Tests for the plain file and SequenceFile readers and writers."""

import bz2
import gzip
import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs.compaction import compact_files
from fleetgauge.jobs.posts import load_envelope_files
from fleetgauge.session import session_settings
from fleetgauge.sources.files import FileTree
from fleetgauge.sources.inputs import load_table
from fleetgauge.sources.inventory import build_file_inventory
from fleetgauge.sources.sequence_files import read_sequence_files, write_sequence
from fleetgauge.sources.text_records import read_records
from tests.support import dying_before_commit, executed_plan, collect_sorted

EDGE_CASE_FILE_NAMES = [
    "_h/agent.log.1",
    ".agent.log",
    "agent.log.2._COPYING_",
    "agent.log.2024-10-04T01:00",
    "x:y/[a]*",
]


def write_file_tree(root, files):
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def test_inventory_lists_data_files_recursively(spark, tmp_path):
    files = {
        "a b/k=v/c%20+é": b"x",
        "top": b"yy",
        "empty": b"",
        ".dot": b"z",
        "_k=v/in": b"z",
        "a/_metadata": b"z",
    }
    root = write_file_tree(tmp_path / "_root", files)
    expected = [
        ("/a b/k=v/c%20+é", 1, hashlib.md5(b"x").hexdigest()),
        ("/top", 2, hashlib.md5(b"yy").hexdigest()),
    ]
    assert (
        collect_sorted(
            build_file_inventory(spark, root), "path", "n_bytes", "content_md5"
        )
        == expected
    )
    assert (
        collect_sorted(
            build_file_inventory(spark, root, whole_file_bytes=1),
            "path",
            "n_bytes",
            "content_md5",
        )
        == expected
    )
    assert "content" not in executed_plan(
        build_file_inventory(spark, root, digests=False)
    )


def test_records_are_split_on_line_endings_or_delimiter(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    root = write_file_tree(
        tmp_path,
        {
            "a+ %/1.log": b"x\r\n\ry\t\xff\n",
            "b/2.log.gz": gzip.compress(b"z"),
            "b/c/3.log": b"no",
        },
    )
    expected_lines = [
        ("/a+ %/1.log", ""),
        ("/a+ %/1.log", "x"),
        ("/a+ %/1.log", "y\t�"),
        ("/b/2.log.gz", "z"),
    ]
    assert collect_sorted(read_records(spark, root, "/*/*.log*")) == expected_lines
    assert collect_sorted(
        read_records(spark, root, "/a*/*", delimiter="\t"), "record"
    ) == [("x\r\n\ry",), ("�\n",)]
    assert read_records(spark, root, "/nothing/*").isEmpty()


def test_edge_case_file_names_are_read_and_bom_is_preserved(spark, tmp_path):
    root = write_file_tree(
        tmp_path / "in", dict.fromkeys(EDGE_CASE_FILE_NAMES, "\ufeffabc".encode())
    )
    paths = sorted((f"/{name}",) for name in EDGE_CASE_FILE_NAMES)
    assert (
        collect_sorted(compact_files(spark, root, f"{tmp_path}/out", 2).read(), "path")
        == paths
    )
    assert collect_sorted(build_file_inventory(spark, root), "path") == paths[2:]
    for whole_file_bytes in (100, 1):
        records_df = read_records(
            spark, root, "/{*,*/*}", whole_file_bytes=whole_file_bytes
        )
        assert collect_sorted(records_df) == [(path, "\ufeffabc") for (path,) in paths]


def test_inventory_lists_all_files_in_wide_directory_tree(spark, tmp_path):
    root = write_file_tree(tmp_path, {f"{i}/deep/er/file": b"x" for i in range(150)})
    assert build_file_inventory(spark, root, digests=False).count() == 150


@pytest.mark.parametrize("delimiter", [None, "\t", "aa"])
def test_records_are_unaffected_by_split_and_chunk_boundaries(
    spark, tmp_path, delimiter
):
    text = (
        "".join(
            random.Random(1).choices(
                ["a", "é", "\r", "\n", "\r\n", "\t", "b" * 20], k=400
            )
        )
        + "\r"
    )
    compressors = {
        "plain": bytes,
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "deflate": zlib.compress,
    }
    root = write_file_tree(
        tmp_path,
        {
            f"f.{suffix}": compress(text.encode())
            for suffix, compress in compressors.items()
        },
    )
    expected_records = (
        text.split(delimiter) if delimiter else re.split("\r\n|\r|\n", text)[:-1]
    )
    for whole_file_bytes in (1, 10_000):
        with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "13"}):
            actual = collect_sorted(
                read_records(spark, root, "/*", delimiter, whole_file_bytes)
            )
        assert actual == sorted(
            (f"/f.{suffix}", record)
            for suffix in compressors
            for record in expected_records
        )


@pytest.mark.parametrize("codec", ["lz4", "snappy"])
def test_block_compressed_text_is_read_including_hidden_files(spark, tmp_path, codec):
    spark.range(2, numPartitions=1).selectExpr("string(id)").write.text(
        f"{tmp_path}/text", compression=codec
    )
    names, (part_file,) = [
        f"{stem}.log.{codec}" for stem in (".z", "_y", "x")
    ], tmp_path.glob("text/part-*")
    root = write_file_tree(
        tmp_path / "in", dict.fromkeys(names, part_file.read_bytes())
    )
    assert collect_sorted(read_records(spark, root, "/*")) == [
        (f"/{name}", record) for name in names for record in "01"
    ]


def test_read_pieces_preserves_bytes_across_splits(spark, tmp_path):
    random_bytes = bytes(random.Random(2).choices(b"\n\n\r\xff\xef\x00ab", k=900))
    contents = [
        random_bytes,
        random_bytes + b"\n",
        b"\xef\xbb\xbf" + random_bytes,
        b"x" * 300,
        b"\n" * 200,
        b"short",
        b"",
    ]
    files = {f"f{n}": content for n, content in enumerate(contents)} | {
        "_f": random_bytes,
        "f.gz": gzip.compress(random_bytes),
    }
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "101"}):
        chunks_df = FileTree(spark, write_file_tree(tmp_path, files)).read_pieces(
            F.lit(True), piece_bytes=32
        )
        chunks = collect_sorted(chunks_df, "path", "byte_offset", "content")
    reassembled = dict.fromkeys([path[1:] for path, *_ in chunks], b"")
    for path, offset, content in chunks:
        assert offset == len(reassembled[path[1:]]) and len(content) <= 32
        reassembled[path[1:]] += content
    assert reassembled == files


def test_file_jobs_run_on_filesystem_accessible_only_to_spark(spark, tmp_path, mounted):
    files = {
        "metrics/a": b"1\n2",
        "metrics/_b": b"3",
        "metrics/c:d": b"4",
        "metrics/e": b"",
    }
    write_file_tree(tmp_path / "in", files)
    root = f"{mounted}/in"
    non_empty_paths = [("/metrics/_b",), ("/metrics/a",), ("/metrics/c:d",)]
    assert (
        collect_sorted(build_file_inventory(spark, root), "path") == non_empty_paths[1:]
    )
    assert (
        collect_sorted(
            compact_files(spark, root, f"{mounted}/merged", 2).read(), "path"
        )
        == non_empty_paths
    )
    posts_df = load_envelope_files(spark, root, f"{mounted}/out").read()
    assert collect_sorted(posts_df, "body") == [("",), ("1\n2",), ("3",), ("4",)]
    records_df = read_records(spark, root, "/metrics/*", whole_file_bytes=2)
    assert collect_sorted(records_df, "record") == [("1",), ("2",), ("3",), ("4",)]
    assert "FileScan text" in executed_plan(
        records_df
    ) and "Arrow" not in executed_plan(records_df)


def test_each_envelope_file_is_loaded_as_one_post_exactly_once(spark, tmp_path):
    bodies = {
        "metrics/b": "",
        "metrics/_a": "\ufeff{\n",
        "entities/c": "{}",
        "other/d": "{}",
    }
    root = write_file_tree(
        tmp_path / "in", {path: body.encode() for path, body in bodies.items()}
    )
    output_dir = f"{tmp_path}/out"
    for path in bodies:
        os.utime(f"{root}/{path}", (0, 9 if path == "entities/c" else 5))
    load_envelope_files(spark, root, output_dir)
    write_file_tree(tmp_path / "in", {"metrics/a": b"new"})
    with dying_before_commit("collector_posts"):
        load_envelope_files(spark, root, output_dir)
    load_envelope_files(spark, root, output_dir)
    expected = [
        (1, "metrics", "\ufeff{\n"),
        (2, "metrics", ""),
        (3, "entities", "{}"),
        (4, "metrics", "new"),
    ]
    assert (
        collect_sorted(
            load_table(spark, output_dir, "collector_posts"),
            "post_id",
            "endpoint",
            "body",
        )
        == expected
    )


@pytest.mark.parametrize(
    ("compression", "unpack"), [("none", bytes), ("gzip", gzip.decompress)]
)
def test_compaction_preserves_bytes_and_order(spark, tmp_path, compression, unpack):
    files = {
        f"d{n % 3}/f{n}": bytes([n, 255, 13, 10]) * (400 if n == 7 else n + 1)
        for n in range(30)
    }
    root = write_file_tree(tmp_path / "in", files)
    index = collect_sorted(
        compact_files(spark, root, f"{tmp_path}/out", 6, compression).read()
    )
    outputs = [
        unpack(path.read_bytes())
        for path in sorted((tmp_path / "out/merged").glob("part-*"))
    ]
    assert 1 < len(outputs) <= 6
    for part_no, output in enumerate(outputs):
        assert output == b"".join(
            files[row[0][1:]] + b"\n" for row in index if row[4] == part_no
        )
    assert [b"".join(outputs)[offset:][:size] for _, size, offset, *_ in index] == [
        files[p] for p in sorted(files)
    ]
    assert all(
        (tmp_path / "in" / path).read_bytes() == content
        for path, content in files.items()
    )


@pytest.mark.parametrize(
    ("schema", "pairs", "compression"),
    [
        (
            "k bigint, v binary",
            [(1, b""), (2**40, b"\xff\x00"), (2**40, b"\xff\x00")],
            "deflate",
        ),
        ("k string, v double", [("é", 0.1), ("", -3.0)], "bzip2"),
        ("k int, v boolean", [(-1, True)], "none"),
        ("k smallint, v float", [(7, 0.5)], "snappy"),
        ("k tinyint, v string", [(7, "x")], "gzip"),
        (
            "k bigint, v array<string>",
            [(1, []), (2, ["", "é" * 200, "x" * 70_000])],
            "lz4",
        ),
        (
            "k string, v map<smallint, double>",
            [("a", {}), ("b", {1: 0.5, -2: None})],
            "deflate",
        ),
    ],
)
def test_sequence_files_round_trip(spark, tmp_path, schema, pairs, compression):
    write_sequence(
        spark.createDataFrame(pairs, schema).coalesce(1),
        f"{tmp_path}/pairs",
        compression,
    )
    assert collect_sorted(
        read_sequence_files(spark, f"{tmp_path}/pairs", schema)
    ) == sorted(pairs)
    header = (tmp_path / "pairs/part-00000").read_bytes()[:200]
    assert header.startswith(b"SEQ") and (b"Codec" in header) == (compression != "none")


def test_maps_are_compatible_with_rdd_api_and_schema_mismatch_raises(spark, tmp_path):
    pairs = [(1, {"a" * 300: 0.5, "b": None})]
    schema = "k int, v map<string, double>"
    write_sequence(spark.createDataFrame(pairs, schema), f"{tmp_path}/ours")
    assert spark.sparkContext.sequenceFile(f"{tmp_path}/ours").collect() == pairs
    spark.sparkContext.parallelize(pairs, 1).saveAsSequenceFile(f"{tmp_path}/theirs")
    assert (
        collect_sorted(read_sequence_files(spark, f"{tmp_path}/theirs", schema))
        == pairs
    )
    with pytest.raises(ValueError, match="does not hold"):
        read_sequence_files(spark, f"{tmp_path}/ours", "k int, v string")


def test_primitive_pairs_are_read_without_python_workers(spark, tmp_path):
    write_sequence(spark.range(3).selectExpr("id", "id AS v"), f"{tmp_path}/pairs")
    plan = executed_plan(
        read_sequence_files(spark, f"{tmp_path}/pairs", "k bigint, v bigint")
    )
    assert (
        "SerializeFromObject" in plan
        and "Python" not in plan
        and "ExistingRDD" not in plan
    )
