"""Splitting, word extraction, subtitle markup and log parsing edge cases."""

from pyspark.sql import functions as F

from lessonlens.functions import text as T
from lessonlens.operators import tokens as tok
from lessonlens.plans import logs, subtitles
from lessonlens.streaming import logs as stream_logs


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr("s").alias("x")).first().x


def test_pieces_follow_single_space_split(spark):
    cases = {" a  b ": ["", "a", "", "b"], "": [""], "   ": [], "a\tb c": ["a\tb", "c"],
             "INFO: disk 7 ready": ["INFO:", "disk", "7", "ready"]}
    for value, expected in cases.items():
        assert _one(spark, T.pieces, value) == expected


def test_letters_lower_deletes_rather_than_replaces(spark):
    assert _one(spark, T.letters_lower, "Don't café\tX1y") == "dont caf\txy"


def test_words_keep_tabs_and_drop_blank_pieces(spark):
    lines = spark.createDataFrame([("Hello  World\t!",), ("   ",), ("\t",), ("00:00:01,000 --> 00:00:02,000",),
                                   ("12",), ("a\tb",)], "line string")
    got = sorted(r.word for r in tok.words(lines, "line").collect())
    assert got == ["a\tb", "hello", "world\t"]


def test_line_kinds(spark):
    cases = {" 12 ": "cue", "00:01:02,500 --> 00:01:05,000\r": "timing", " \t": "blank",
             "1:01:02,500 --> 00:01:05,000": "speech", "abc1": "speech", "": "blank"}
    for value, kind in cases.items():
        assert _one(spark, T.line_kind, value) == kind


def test_keyword_ranking_removes_exact_stop_words_and_breaks_ties(spark):
    lines = spark.createDataFrame(
        [(1, 1, "f", 1, "the cat the dog"), (2, 1, "f", 2, "The Cat sat"), (3, 2, "g", 1, "so dog")],
        "line_id bigint, course_id bigint, file_name string, line_no int, line string")
    # "so " with its trailing space and "The" in the list never match lower-cased words.
    stops = spark.createDataFrame([("the",), ("the",), ("so ",), ("The",)], "word string")
    got = [(r.rank, r.word, r.occurrences)
           for r in subtitles.keyword_ranking(lines, stops, k=3).orderBy("rank").collect()]
    assert got == [(1, "cat", 2), (2, "dog", 2), (3, "sat", 1)]
    common = sorted(r.word for r in subtitles.derive_stop_words(lines).collect())
    assert common == ["dog"]
    # A course whose lines hold no words still counts, so no word is common to all.
    markup_only = lines.union(spark.createDataFrame([(9, 3, "h", 1, "00:00:01,000 --> 00:00:02,000")],
                                                    lines.schema))
    assert subtitles.derive_stop_words(markup_only).count() == 0
    per_course = {(r.course_id, r.rank): r.word for r in
                  subtitles.keyword_ranking_per_course(lines, stops, k=2).collect()}
    assert per_course == {(1, 1): "cat", (1, 2): "dog", (2, 1): "dog", (2, 2): "so"}


def test_word_char_variant_drops_markup_and_keeps_digits(spark):
    lines = spark.createDataFrame(
        [(1, 1, "f", 1, "12"), (2, 1, "f", 2, "00:00:01,000 --> 00:00:02,000"),
         (3, 1, "f", 3, " Python3 is\tfun_stuff, python3! "), (4, 1, "f", 4, "")],
        "line_id bigint, course_id bigint, file_name string, line_no int, line string")
    stops = spark.createDataFrame([("is",)], "word string")
    got = {r.word: r.occurrences
           for r in subtitles.keyword_ranking_word_chars(lines, stops).collect()}
    assert got == {"python3": 2, "isfun_stuff": 1}


def test_log_level_and_date_text(spark):
    lines = spark.createDataFrame(
        [("WARN,Mon Mar 03 14:02:11 UTC 2025",), ("ERROR: Monday 3 March 0915",),
         (" info,x",), ("",), ("heartbeat",), ("a:b,c",)], "line string")
    got = [(r.level, r.date_text) for r in stream_logs.split_lines(
        lines.withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
        .withColumn("host", F.lit("h"))).collect()]
    assert got == [("WARN", "Mon Mar 03 14:02:11 UTC 2025"), ("ERROR", "Monday 3 March 0915"),
                   (" info", "x"), ("", None), ("heartbeat", None), ("a", "b,c")]


def test_level_messages_and_digit_free_tokens(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame([("INFO: disk 7 ready", "a"), ("DEBUG: cache miss", "a"), ("INFO: user login ok", "b")],
                                  "line string, host string")
    messages = {r.level: r.message for r in logs.level_messages(lines).collect()}
    assert messages == {"INFO": "INFO has 2 instances", "DEBUG": "DEBUG has 1 instances"}
    tokens = {r.token: r.occurrences for r in logs.token_occurrences(lines).collect()}
    assert sum(tokens.values()) == 10 and tokens["INFO:"] == 2 and "7" not in tokens
    per_host = {r.host: (r.lines, r.tokens, r.digit_free_tokens)
                for r in logs.host_token_counts(lines).collect()}
    assert per_host == {"a": (2, 7, 6), "b": (1, 4, 4)}


def test_time_results_do_not_depend_on_session_zone(spark):
    from lessonlens.plans import quality, view_records
    from lessonlens.sources.tables import read_table
    from tests.helpers import data_dir

    base = data_dir("sf0.001")

    def results():
        lines = read_table(spark, base, "log_lines")
        records = read_table(spark, base, "view_records")
        titles = read_table(spark, base, "course_titles")
        views = read_table(spark, base, "chapter_views")
        return (sorted(map(tuple, logs.level_datetimes(lines).collect())),
                sorted(map(tuple, view_records.daily_course_watch_time(records, titles).collect()),
                       key=str),
                sorted(r.t for r in views.select(quality.parse_view_time("date_and_time")
                                                 .alias("t")).collect() if r.t))

    before = results()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert results() == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
