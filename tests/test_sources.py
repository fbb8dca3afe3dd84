"""Training-file readers on small hand-built files, including malformed ones."""

from __future__ import annotations

import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rankloom.session import training_rows
from rankloom.sources.ranking_text import line_heads, parse_pairs, plain_features, ranking_samples
from rankloom.sources.training_files import read_idx, read_sample_major


def _write_idx(tmp_path, magic=2051, n=3, labels_n=3):
    img, lab = tmp_path / "img.idx", tmp_path / "lab.idx"
    img.write_bytes(struct.pack(">IIII", magic, n, 1, 2) + bytes(range(2 * n)))
    lab.write_bytes(struct.pack(">II", 2049, labels_n) + bytes([7, 8, 9][:labels_n]))
    return str(img), str(lab)


def test_idx_round_trip(spark, tmp_path):
    img, lab = _write_idx(tmp_path)
    rows = sorted((r.idx, r.label, list(r.pixels)) for r in read_idx(spark, img, lab, partitions=2).collect())
    assert rows == [(0, 7, [0.0, 1.0]), (1, 8, [2.0, 3.0]), (2, 9, [4.0, 5.0])]


def test_idx_checks_magic_and_counts(spark, tmp_path):
    img, lab = _write_idx(tmp_path, magic=1234)
    with pytest.raises(ValueError):
        read_idx(spark, img, lab)
    img, lab = _write_idx(tmp_path, labels_n=2)
    with pytest.raises(ValueError):
        read_idx(spark, img, lab)


def test_sample_major(spark, tmp_path):
    (tmp_path / "rows").mkdir()
    (tmp_path / "rows" / "part-0.txt").write_text("0#0,1\n1#2,0\nbad#1,1\n2#1\n3#5,0\n")
    (tmp_path / "names").mkdir()
    (tmp_path / "names" / "part-0.txt").write_text("0,f1\n1,f2\n")
    (tmp_path / "thr").mkdir()
    (tmp_path / "thr" / "part-0.txt").write_text("0#0.1,0.2,0.3\n1#1.0,2.0\n")
    rows, rejects = read_sample_major(spark, str(tmp_path / "rows"), str(tmp_path / "names"), str(tmp_path / "thr"))
    assert sorted((r.id, r.bins, r["values"]) for r in rows.collect()) == [
        (0, [0, 1], [0.1, 2.0]), (1, [2, 0], [0.3, 1.0])]
    assert sorted(r.line_no for r in rejects.collect()) == [2, 3, 4]


def test_ranking_samples_keep_wide_features_and_file_order(spark, tmp_path):
    # Lines made up for the test, in files of unequal size: Spark reads the large one first.
    files = [[f"1 qid:{i} rank:1 1:{i} 25:7" for i in range(3)], [f"0 qid:{i} rank:1 1:{i}" for i in range(3, 2000)],
             [f"2 qid:{i} rank:1 1:{i}" for i in range(2000, 2010)]]
    for n, lines in enumerate(files):
        folder = tmp_path / "ranking_lines.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(pa.table({"line": lines}), folder / f"part-{n}.parquet")
    rows, _ = ranking_samples(spark, str(tmp_path))
    found = rows.orderBy("j").select("j", "qid", "features").collect()
    assert [(r.j, r.qid) for r in found] == [(i, i) for i in range(2010)]
    assert len(found[0].features) == 25 and found[0].features[24] == 7


def test_training_rows_lie_in_no_more_partitions_than_cores(spark):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = training_rows(spark.range(50_000).repartition(40), "test_rows")
        assert rows.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism and rows.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_plain_ranking_lines_are_parsed_in_batches_like_others(spark):
    texts = ["1 qid:3 rank:2 1:0.5 3:7 1:9", "2  qid:4   2:-0.25 # d", "1 qid:3 rank:x 2:1", "1 qid:3 1:a 2:1e1 2:5", "0 qid:1"]
    heads = line_heads(spark.createDataFrame([(text,) for text in texts], "line string").coalesce(1))
    assert [r[0] for r in heads.select(plain_features("body")).collect()] == [[0.5, 0.0, 7.0], [0.0, -0.25], [0.0, 1.0], None, None]
    got = parse_pairs(heads).select("label", "qid", "rank", "features", "bad_pairs", "doc_ref").collect()
    assert [tuple(r) for r in got] == [(1, 3, 2, [0.5, 0.0, 7.0], 0, None), (2, 4, None, [0.0, -0.25], 0, "d"), (1, 3, None, [0.0, 1.0], 1, None),
                                       (1, 3, None, [0.0, 10.0], 1, None), (0, 1, None, [], 0, None)]
