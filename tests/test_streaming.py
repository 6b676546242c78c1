"""Streams over several micro-batches, with a stop and restart, equal batch results."""

import datetime
import os

from pyspark.sql import functions as F

from lessonlens.sources.streams import folder_stream, kafka_records
from lessonlens.sources.tables import SCHEMAS
from lessonlens.streaming import logs, sinks, views

T0 = datetime.datetime(2025, 6, 2, 10, 0, 0)


def _records(spark):
    rows = []
    for i in range(60):
        ts = T0 + datetime.timedelta(seconds=17 * i)
        if i % 10 == 9:
            ts -= datetime.timedelta(minutes=90)           # a late record
        course = [b"Alpha", b"Beta", b"", None][i % 4]
        rows.append((i, i % 2, "views", str(i % 3).encode(), course, ts))
    rows.append(rows[5])                                     # a redelivered copy
    rows.append((100, 0, "views", b"7", b"Alpha", T0 + datetime.timedelta(seconds=30)))  # boundary
    return spark.createDataFrame(rows, SCHEMAS["view_records"])


def _write_batches(df, folder, parts=4, rows=None):
    ordered = rows if rows is not None else sorted(df.collect(), key=lambda r: r.kafka_offset)
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size:(i + 1) * size]
        df.sparkSession.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append") \
            .parquet(folder)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(x) for x in r))


def test_tumbling_and_sliding_equal_batch_across_restart(spark, scratch_dir):
    records = _records(spark)
    ordered = sorted(records.collect(), key=lambda r: r.kafka_offset)
    src = os.path.join(scratch_dir, "topic")
    _write_batches(records, src, 2, ordered[:40])
    state = os.path.join(scratch_dir, "state")
    views.run_windowed_watch_time(folder_stream(spark, src, "view_records", 1), state, "30 seconds")
    _write_batches(records, src, 2, ordered[40:])
    resumed = views.run_windowed_watch_time(folder_stream(spark, src, "view_records", 1), state,
                                            "30 seconds")
    assert _sorted(resumed) == _sorted(views.windowed_watch_time(records, "30 seconds"))
    boundary = resumed.where(F.col("window_start") == T0 + datetime.timedelta(seconds=30))
    assert boundary.count() >= 1

    sliding = views.run_windowed_watch_time(folder_stream(spark, src, "view_records", 1),
                                            os.path.join(scratch_dir, "sliding"), "60 minutes",
                                            "1 minute")
    assert _sorted(sliding) == _sorted(views.windowed_watch_time(records, "60 minutes", "1 minute"))
    assert _sorted(views.hourly_from_minutes(views.minute_watch_time(records))) == _sorted(sliding)
    from_minutes = views.run_hourly_watch_time(folder_stream(spark, src, "view_records", 1),
                                               os.path.join(scratch_dir, "minutes"))
    assert _sorted(from_minutes) == _sorted(sliding)


def test_leaderboard_ranks_each_window(spark, scratch_dir):
    records = _records(spark)
    src = os.path.join(scratch_dir, "topic")
    _write_batches(records, src)
    board = views.run_leaderboard(folder_stream(spark, src, "view_records", 1),
                                  os.path.join(scratch_dir, "board"), k=2)
    totals = views.windowed_watch_time(records, "60 minutes", "1 minute")
    per_window = {r.window_start: r.n for r in totals.groupBy("window_start")
                  .agg(F.least(F.count(F.lit(1)), F.lit(2)).alias("n")).collect()}
    got = {}
    for r in board.collect():
        got.setdefault(r.window_start, []).append((r.rank, r.seconds_viewed, r.course))
    assert {w: len(v) for w, v in got.items()} == per_window
    for ranks in got.values():
        ranks.sort()
        assert [r[0] for r in ranks] == list(range(1, len(ranks) + 1))
        assert all((a[1], b[2]) >= (b[1], a[2]) for a, b in zip(ranks, ranks[1:]))


def test_changed_boards_are_published_in_every_batch(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sinks, "COMPACT_EVERY", 2)
    records = _records(spark)
    ordered = sorted(records.collect(), key=lambda r: r.kafka_offset)
    src, state = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "state")
    # The second part has no record with a course, so it changes no board.
    parts = [ordered[:15], [r for r in ordered if r.record_value is None][:3], ordered[15:40], ordered[40:]]
    before = {}
    for number, part in enumerate(parts):
        _write_batches(records, src, 1, part)
        board = views.run_leaderboard(folder_stream(spark, src, "view_records", 1), state, k=2)
        so_far = spark.createDataFrame([r for p in parts[:number + 1] for r in p], records.schema)
        assert _sorted(board) == _sorted(views.leaderboard(views.windowed_watch_time(so_far, "60 minutes", "1 minute"), 2))
        # What this batch published: only boards of windows whose totals it changed.
        published = spark.read.parquet(f"{state}/boards/batches/{number}/*").select("window_start").distinct()
        totals = {(r.window_start, r.course): r.seconds_viewed
                  for r in views.windowed_watch_time(so_far, "60 minutes", "1 minute").collect()}
        assert {r[0] for r in published.collect()} == {w for (w, c), n in totals.items() if before.get((w, c)) != n}
        before = totals
    assert sorted(os.listdir(f"{state}/boards/compacted")) == ["1", "3"]


def test_boards_appear_before_the_input_ends(spark, scratch_dir):
    """One run over three files publishes three boards; the first one knows the first file only."""
    records = _records(spark)
    src, state = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "state")
    _write_batches(records, src, 3)
    board = views.run_leaderboard(folder_stream(spark, src, "view_records", 1), state)
    first = spark.read.parquet(f"{state}/boards/batches/0/*").select(board.columns)
    assert sorted(os.listdir(f"{state}/boards/batches")) == ["0", "1", "2"]
    assert first.agg(F.max("seconds_viewed")).first()[0] < board.agg(F.max("seconds_viewed")).first()[0]
    assert _sorted(board) == _sorted(views.leaderboard(views.windowed_watch_time(records, "60 minutes", "1 minute")))


def test_record_ingest_writes_each_record_once(spark, scratch_dir):
    records = _records(spark)
    src = os.path.join(scratch_dir, "topic")
    _write_batches(records, src, 2, sorted(records.collect(), key=lambda r: r.kafka_offset)[:30])
    out, ckpt = os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "ckpt")
    views.run_record_ingest(folder_stream(spark, src, "view_records", 1), out, ckpt)
    _write_batches(records, src, 2)               # the first 30 are delivered again
    table = views.run_record_ingest(folder_stream(spark, src, "view_records", 1), out, ckpt)
    assert table.count() == records.select("kafka_partition", "kafka_offset").distinct().count()
    keys = {r.kafka_offset: r.course_id for r in table.collect()}
    assert keys[100] == 7 and keys[0] == 0


def test_watermark_drops_late_records(spark, scratch_dir):
    records = _records(spark)
    src = os.path.join(scratch_dir, "topic")
    _write_batches(records, src, 4)
    emitted = views.run_watermarked_watch_time(folder_stream(spark, src, "view_records", 1),
                                               os.path.join(scratch_dir, "wm"), "10 minutes")
    total = views.windowed_watch_time(records, "30 seconds")
    on_time = F.col("window_start") >= T0 - datetime.timedelta(minutes=10)
    assert _sorted(emitted.where(on_time)) == _sorted(total.where(on_time))
    assert emitted.where(~on_time).count() < total.where(~on_time).count()


def test_log_stream_counts_and_ingest_survive_restart(spark, scratch_dir):
    # Made-up log lines for the test.
    rows = [(T0 + datetime.timedelta(seconds=3 * i), f"h{i % 2}",
             ["INFO,Mon", "WARN: Tue", "debug,x", "", "beat"][i % 5]) for i in range(40)]
    lines = spark.createDataFrame(rows, SCHEMAS["log_lines"])
    src = os.path.join(scratch_dir, "logs")

    def write(part):
        spark.createDataFrame(part, SCHEMAS["log_lines"]).coalesce(1).write.mode("append").parquet(src)

    write(rows[:25])
    state = os.path.join(scratch_dir, "counts")
    out, ckpt = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "ckpt")
    logs.run_sliding_level_counts(folder_stream(spark, src, "log_lines", 1), state)
    logs.run_log_ingest(folder_stream(spark, src, "log_lines", 1), out, ckpt)
    write(rows[25:])
    counts = logs.run_sliding_level_counts(folder_stream(spark, src, "log_lines", 1), state)
    table = logs.run_log_ingest(folder_stream(spark, src, "log_lines", 1), out, ckpt)
    assert _sorted(counts) == _sorted(logs.sliding_level_counts(lines))
    assert _sorted(table) == _sorted(logs.split_lines(lines))
    assert counts.agg(F.sum("lines")).first()[0] == 4 * len(rows)


def test_incidents_are_published_whole_and_joined_by_late_errors(spark, scratch_dir):
    # Made-up log lines for the test.
    def line(host, minute, second, text):
        return (T0 + datetime.timedelta(minutes=minute, seconds=second), host, text)

    src, state = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "state")
    batches = [[line("a", 0, 0, "ERROR,x"), line("a", 4, 59, " fatal : y"), line("a", 10, 0, "ERROR,x"), line("b", 1, 0, "INFO,ERROR")],
               [line("a", 15, 0, "Error"), line("b", 1, 0, "FATAL"), line("b", 1, 0, "FATAL")],
               [line("a", 7, 0, "ERROR: late")]]
    published = []
    for batch in batches:
        spark.createDataFrame(batch, SCHEMAS["log_lines"]).coalesce(1).write.mode("append").parquet(src)
        found = logs.run_log_incidents(folder_stream(spark, src, "log_lines", 1), state)
        published.append(sorted((r.host, str(r.started_at)[14:19], str(r.ended_at)[14:19], r.errors, r.fatal_errors)
                                for r in found.collect()))
    assert published == [
        [("a", "00:00", "04:59", 2, 1), ("a", "10:00", "10:00", 1, 0)],
        [("a", "00:00", "04:59", 2, 1), ("a", "10:00", "10:00", 1, 0), ("a", "15:00", "15:00", 1, 0), ("b", "01:00", "01:00", 2, 2)],
        [("a", "00:00", "10:00", 4, 1), ("a", "15:00", "15:00", 1, 0), ("b", "01:00", "01:00", 2, 2)]]


def test_jobs_go_on_in_their_state_folder(spark, scratch_dir):
    records = _records(spark)
    ordered = sorted(records.collect(), key=lambda r: r.kafka_offset)
    topic, state = f"{scratch_dir}/view_records.parquet", f"{scratch_dir}/state"
    for part in (ordered[:30], ordered[30:]):
        _write_batches(records, topic, 1, part)
        totals = views.tumbling_watch_time_job(spark, scratch_dir, f"{state}/totals")
        table = views.ingest_view_records_job(spark, scratch_dir, f"{state}/ingest")
    assert _sorted(totals) == _sorted(views.windowed_watch_time(records, "30 seconds"))
    assert table.count() == records.select("kafka_partition", "kafka_offset").distinct().count()


def test_topic_messages_take_the_record_shape(spark):
    class Reader:
        """Stands in for the stream reader, whose connector is not on the class path."""
        options = {}

        def format(self, name):
            self.options["format"] = name
            return self

        def option(self, key, value):
            self.options[key] = value
            return self

        def load(self):
            return spark.createDataFrame(
                [(b"7", b"Alpha", "views", 3, 11, T0, 0)], "key binary, value binary, topic string, partition int, "
                "offset bigint, timestamp timestamp, timestampType int")

    session = type("Session", (), {"readStream": Reader()})
    shaped = kafka_records(session, "broker:9092", "views", "earliest", {"maxOffsetsPerTrigger": "1000"})
    assert Reader.options == {"format": "kafka", "kafka.bootstrap.servers": "broker:9092", "subscribe": "views",
                              "startingOffsets": "earliest", "maxOffsetsPerTrigger": "1000"}
    assert shaped.dtypes == _records(spark).dtypes
    assert tuple(shaped.first())[:5] == (11, 3, "views", b"7", b"Alpha")
