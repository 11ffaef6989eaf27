"""Real CSV files: line numbers across splits, headers, and a resumed import."""

import csv
import gzip

from gaugeworks.sources.reading_files import CELLS, read_reading_files
from gaugeworks.streaming import files_stream as FS


def write(path, names, rows):
    opened = gzip.open(path, "wt", newline="") if path.suffix == ".gz" else open(path, "w", newline="")
    with opened as f:
        out = csv.writer(f)
        out.writerow(names)
        out.writerows(rows)


def made_up(n, start=0):
    return [[f"SN-{i % 7}", "2025-11-01T00:00:00", f"{i}.5", "", " 7 ", "x,y" if i == n - 1 else "9", i, ""]
            for i in range(start, start + n)]


def expected(path, names, rows):
    return {(path.name, i + 2): tuple(str(row[names.index(c)]) if c in names else None for c in CELLS)
            for i, row in enumerate(rows)}


def test_lines_are_numbered_across_splits(spark, tmp_path):
    files = {"a.csv": (list(CELLS), made_up(3000)), "b.csv.gz": (list(CELLS), made_up(50)),
             "c.csv": (["humidity", "device_id"], [["1", "SN-1"], ["", "SN-2"]]), "d.csv": (list(CELLS), [])}
    want = {}
    for name, (names, rows) in files.items():
        write(tmp_path / name, names, rows)
        want |= expected(tmp_path / name, names, rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_000)
    try:
        got = read_reading_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {(r["source_file"], r["line_no"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_import_of_csv_files_resumes(spark, tmp_path):
    source, out, checkpoint = tmp_path / "files", tmp_path / "out", tmp_path / "checkpoint"
    source.mkdir()
    for name, rows in (("a.csv", made_up(20)), ("b.csv", made_up(5, 100))):
        write(source / name, CELLS, rows)
        for _ in range(2):
            FS.run_import(spark, str(source), str(out), str(checkpoint), "2025-12-01 00:00:00", fmt="csv").awaitTermination()
    loaded = {(r["source_file"], r["line_no"]) for r in spark.read.parquet(str(out / "messages")).collect()}
    refused = [(r["source_file"], r["line_no"], r["reason"]) for r in spark.read.parquet(str(out / "quarantine")).collect()]
    assert refused == [("a.csv", 21, "bad_value")]
    assert loaded == {("a.csv", i) for i in range(2, 21)} | {("b.csv", i) for i in range(2, 7)}
