"""Load lecture subtitles delivered as text files into a table of timed cues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.functions.text import is_cue_line, is_timing_line, strip_control
from lessonlens.session import table_location
from lessonlens.sources.files import read_numbered_lines
from lessonlens.sources.sinks import write_table

# Deliveries hold one folder per lecture: course_id=<id>/file_name=<name>/.
LECTURE = ("course_id", "file_name")
FOLDERS = "course_id long, file_name string"


def _milliseconds(time: Column) -> Column:
    """Milliseconds of a time ``hh:mm:ss,mmm``."""
    hours, minutes, seconds, rest = (F.substring(time, start, length).cast("long")
                                     for start, length in ((1, 2), (4, 2), (7, 2), (10, 3)))
    return ((hours * 60 + minutes) * 60 + seconds) * 1000 + rest


def subtitle_cues(lines: DataFrame) -> DataFrame:
    """One row per timing line: its place, cue number, times and spoken text.

    ``lines`` has ``course_id``, ``file_name``, ``line_no`` and ``value``.  The
    text ends before the first empty line and before the next cue.  All steps
    order the lines of one file, so they share one shuffle.
    """
    in_file = Window.partitionBy(*LECTURE).orderBy("line_no")
    trimmed = strip_control("value")
    number = F.when(is_cue_line("value") & (F.length(trimmed) <= 9), trimmed.cast("int"))
    marked = lines.select(*LECTURE, "line_no", "value", is_timing_line("value").alias("timing"), number.alias("number"))
    marked = marked.select(
        "*", F.lag("number").over(in_file).alias("cue_no"), F.count_if("timing").over(in_file).alias("cue"),
        ((F.col("value") == "") | (F.col("number").isNotNull() & F.lead("timing", 1, False).over(in_file))).alias("ends"))
    in_cue = Window.partitionBy(*LECTURE, "cue").orderBy("line_no")
    spoken = marked.where("cue > 0").withColumn("over", F.max("ends").over(in_cue))
    line = F.when(~F.col("timing") & ~F.col("over"), F.struct("line_no", "value"))
    at_timing = F.col("timing")
    times = strip_control(F.max(F.when(at_timing, F.col("value"))))
    return (spoken.groupBy(*LECTURE, "cue")
            .agg(F.min("line_no").alias("line_no"), F.max(F.when(at_timing, F.col("cue_no"))).alias("cue_no"),
                 _milliseconds(F.substring(times, 1, 12)).alias("start_ms"),
                 _milliseconds(F.substring(times, 18, 12)).alias("end_ms"),
                 F.array_join(F.transform(F.sort_array(F.collect_list(line)), lambda x: x["value"]), "\n").alias("text"))
            .drop("cue"))


def ingest_subtitle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all subtitle files under ``folder`` and replace the cue table."""
    return write_table(subtitle_cues(read_numbered_lines(spark, folder, FOLDERS)), table_location(spark, "subtitle_cues"))
