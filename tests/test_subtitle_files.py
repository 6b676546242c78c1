"""Subtitle cues of files written by hand; the spoken lines are made up for the test."""

import pytest

from lessonlens.plans import subtitle_files
from lessonlens.sources import read_lines, read_numbered_lines

LINES = ["before any cue", " 7\t", "00:00:01,000 --> 00:00:02,500", "one ", "  ", "two", "8", "01:02:03,004 -->  00:00:09,000",
         "9", "01:02:03,004 --> 99:59:59,999 ", "", "not spoken", "1234567890", "00:00:00,000 --> 00:00:00,001", "10",
         "00:00:05,000 --> 00:00:06,000", "00:00:06,000 --> 00:00:07,000", "é 🎓", "11"]
CUES = [(3, 7, 1000, 2500, "one \n  \ntwo\n8\n01:02:03,004 -->  00:00:09,000"), (10, 9, 3723004, 359999999, ""),
        (14, None, 0, 1, ""), (16, 10, 5000, 6000, ""), (17, None, 6000, 7000, "é 🎓\n11")]


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_cues_of_a_file(spark, tmp_path, line_end):
    for course, name in ((3, "001"), (4, "a%2Fb.srt")):
        folder = tmp_path / f"course_id={course}" / f"file_name={name}"
        folder.mkdir(parents=True)
        (folder / "lecture.txt").write_bytes(line_end.join(LINES).encode())
    got = subtitle_files.ingest_subtitle_files(spark, str(tmp_path)).orderBy("course_id", "line_no").collect()
    assert [tuple(r) for r in got] == [(3, "001", *cue) for cue in CUES] + [(4, "a/b.srt", *cue) for cue in CUES]


def test_lines_of_a_file_read_in_blocks_keep_their_order(spark, tmp_path):
    (tmp_path / "long.txt").write_text("\n".join(f"line {i}" for i in range(1, 5001)))
    (tmp_path / "short.txt").write_text("line 1\nline 2\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        assert read_lines(spark, str(tmp_path)).rdd.getNumPartitions() > 1
        rows = read_numbered_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(rows) == 5002 and all(r.value == f"line {r.line_no}" for r in rows)
