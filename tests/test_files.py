"""Packing, listing and copying of files and cells."""

from loglens.plans.cells import copy_columns
from loglens.sources.files import file_inventory, list_files, pack_files


def test_empty_and_nested_files_are_packed_and_listed(spark, tmp_path):
    files = {"a.txt": b"text", "empty.txt": b"", "deep/er/é 1%.txt": b"", "deep/b.bin": b"\x00\xff"}
    for name, content in files.items():
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    packed = pack_files(spark, str(tmp_path / "in"), str(tmp_path / "packed")).collect()
    assert sorted((r.file_name, bytes(r.content)) for r in packed) == sorted((n.split("/")[-1], c) for n, c in files.items())
    listed = file_inventory(spark, str(tmp_path / "in")).collect()
    assert {(r.path, r.length) for r in listed} == {(n, len(c)) for n, c in files.items()} and len(listed) == len(files)


def test_copying_columns_again_doubles_nothing(spark, tmp_path):
    rows = [("r1", "geo", "city", 1, "5"), ("r1", "geo", "city", 2, "6"), ("r2", "act", "page", 1, "9"), ("r3", "geo", "area", 1, "x")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string")
    target = str(tmp_path / "target")
    for _ in range(2):
        assert sorted(map(tuple, copy_columns(cells, [("geo", "city")], target).collect())) == rows[:2]
    copy_columns(cells, [("act", "page")], target)
    copied = spark.read.parquet(target).select(*cells.columns).collect()
    assert sorted(map(tuple, copied)) == sorted(rows[:3])


def test_small_files_share_tasks(spark, tmp_path):
    """Each task reports to the driver, so their number must follow the bytes, not the files."""
    for i in range(150):
        (tmp_path / f"{i}.txt").write_text("x")
    assert list_files(spark, str(tmp_path)).select("path").rdd.getNumPartitions() == 1
