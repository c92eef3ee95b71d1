"""Path parts of warehouse and staged files, on made-up paths."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from loadsmith.functions import paths
from loadsmith.sources.text import scan_lines_with_position

PATHS = [
    "warehouse/emp_by_dept_ab12/deptno=30/part-00001-x.txt",
    "warehouse/emp_hourly_cd34/d=20240105/h=20/part-00002-y.txt.gz",
    "warehouse/emp_flat_ef56/part-00003-z.txt",
    "warehouse/emp_by_dept_ab12/deptno=30/_SUCCESS",
    "warehouse/emp_by_dept_ab12/deptno=30/.part-00001-x.txt.crc",
    "warehouse/emp_by_dept_ab12/deptno=40/_temporary/0/_temporary/attempt_1/part-00009",
    "lonely.txt",
]


def test_path_parts(spark):
    df = spark.createDataFrame([(p,) for p in PATHS], "path string")
    rows = {
        r.path: r
        for r in df.select(
            "path",
            paths.table_root("path").alias("root"),
            paths.directory("path").alias("dir"),
            paths.file_name("path").alias("name"),
            paths.partition_below_root("path").alias("part"),
            paths.is_data_file("path").alias("data"),
            paths.before_segment("path", "_temporary").alias("tmp_part"),
        ).collect()
    }
    r = rows[PATHS[1]]
    assert (r.root, r.dir, r.name, r.part, r.data) == (
        "warehouse/emp_hourly_cd34", "warehouse/emp_hourly_cd34/d=20240105/h=20", "part-00002-y.txt.gz", "d=20240105/h=20", True)
    assert rows[PATHS[2]].part == "" and rows[PATHS[2]].data
    assert not rows[PATHS[3]].data and not rows[PATHS[4]].data and not rows[PATHS[5]].data
    assert rows[PATHS[5]].tmp_part == "warehouse/emp_by_dept_ab12/deptno=40"
    assert (rows[PATHS[6]].dir, rows[PATHS[6]].name) == ("", "lonely.txt")


def test_stamp_time_is_utc_whatever_the_session_zone(spark):
    df = spark.createDataFrame([("202401052025",), ("2024010520",), ("202413052025",)], "s string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r.t for r in df.select(F.unix_seconds(paths.stamp_time("s")).alias("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [int(dt.datetime(2024, 1, 5, 20, 25, tzinfo=dt.timezone.utc).timestamp()), None, None]


def test_scan_lines_with_position_keeps_every_line(spark, scratch):
    root = f"{scratch}/staged"
    os.makedirs(f"{root}/temp/202401010000/d=20240101/h=00")
    # Made-up staged files: CRLF endings, an empty line, non-ASCII text, no final newline.
    with open(f"{root}/temp/202401010000/d=20240101/h=00/part-1.txt", "wb") as fh:
        fh.write("a\tb\r\n\n林东\tx\nlast".encode("utf-8"))
    with open(f"{root}/temp/202401010000/d=20240101/h=00/part-2.txt", "wb") as fh:
        fh.write(b"only\n")
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.line_no, r.value) for r in scan_lines_with_position(spark, root).collect())
    assert got == [
        ("part-1.txt", 1, "a\tb"), ("part-1.txt", 2, ""), ("part-1.txt", 3, "林东\tx"), ("part-1.txt", 4, "last"),
        ("part-2.txt", 1, "only"),
    ]
    assert {r.file_path for r in scan_lines_with_position(spark, root).collect()} == {
        "temp/202401010000/d=20240101/h=00/part-1.txt", "temp/202401010000/d=20240101/h=00/part-2.txt"}


def test_line_numbers_of_files_read_in_many_splits(spark, scratch):
    lines = {f"d={k}/part-{k}.txt": [f"{k} {'x' * (i % 7)}" if i % 5 else "" for i in range(400 * k)] for k in (1, 2, 3)}
    for name, text in lines.items():
        os.makedirs(f"{scratch}/{os.path.dirname(name)}", exist_ok=True)
        with open(f"{scratch}/{name}", "w") as fh:
            fh.write("\n".join(text) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = scan_lines_with_position(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r.file_path, r.line_no, r.value) for r in rows) == sorted(
        (name, i, value) for name, text in lines.items() for i, value in enumerate(text, start=1)
    )
