"""Declared schemas of the platform's tables and a reader that applies them.

Tables are stored as Parquet, one dataset per name under a base folder
(``<base>/<name>.parquet``).  Reading with a declared schema means no
inference pass, a stable result type whatever the files hold, and column
pruning: only the columns a plan selects are read from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lessonlens.session import path_exists

_L, _I, _S, _D = T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType()
_B, _BIN, _TS, _DATE = T.BooleanType(), T.BinaryType(), T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "course_chapters": _schema(("chapter_id", _L), ("course_id", _L)),
    "course_titles": _schema(("course_id", _L), ("title", _S)),
    "chapter_positions": _schema(("chapter_id", _L), ("position", _I)),
    "chapter_views": _schema(("user_id", _L), ("chapter_id", _L), ("date_and_time", _S)),
    "subtitle_lines": _schema(("line_id", _L), ("course_id", _L), ("file_name", _S),
                              ("line_no", _I), ("line", _S)),
    "stop_words": _schema(("word", _S)),
    "log_lines": _schema(("received_at", _TS), ("host", _S), ("line", _S)),
    "view_records": _schema(("kafka_offset", _L), ("kafka_partition", _I), ("topic", _S),
                            ("record_key", _BIN), ("record_value", _BIN), ("record_ts", _TS)),
    "subscriber_months": _schema(("customer_id", _L), ("observation_date", _DATE),
                                 ("is_cancelled", _B), ("payment_method_type", _S),
                                 ("country", _S), ("rebill_period_in_months", _I),
                                 ("first_sub", _B), ("age", _I), ("all_time_views", _I),
                                 ("last_month_views", _I), ("next_month_views", _I)),
    "free_trials": _schema(("trial_id", _L), ("country", _S), ("rebill_period", _I),
                           ("payments_made", _I), ("chapter_access_count", _I),
                           ("seconds_watched", _I)),
    "house_sales": _schema(("id", _L), ("date", _S), ("price", _D), ("bedrooms", _I),
                           ("bathrooms", _D), ("sqft_living", _I), ("sqft_lot", _I),
                           ("floors", _D), ("waterfront", _I), ("view", _I), ("condition", _I),
                           ("grade", _I), ("sqft_above", _I), ("sqft_basement", _I),
                           ("yr_built", _I), ("yr_renovated", _I), ("zipcode", _I),
                           ("lat", _D), ("long", _D), ("sqft_living15", _I), ("sqft_lot15", _I)),
    "exam_results": _schema(("student_id", _S), ("exam_center_id", _S), ("subject", _S),
                            ("year", _S), ("quarter", _S), ("score", _S), ("grade", _S)),
    "gym_competitors": _schema(("competitor_id", _L), ("gender", _S), ("age", _I),
                               ("height", _I), ("weight", _I), ("no_of_reps", _I)),
    "recommendation_requests": _schema(("request_id", _L), ("user_id", _L), ("requested_at", _TS)),
    "partner_usage": _schema(("row_id", _L), ("partner_id", _L), ("report_month", _DATE), ("course_name", _S),
                             ("learners", _S), ("minutes_watched", _S), ("last_active", _S)),
}


# Delivered CSV files: quotes are doubled, text keeps its spaces and line breaks, an empty
# field is null and "" is the empty string.
CSV_FORMAT = {"quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WITHOUT_HEADER = ("chapter_views", "course_chapters", "course_titles")
# The reader turns text equal to its null value into null, so that value must be one no text has.
_NO_TEXT = "\uffff"


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """All CSV files of table ``name`` at any depth under ``path``, with the table's declared columns.

    A field that does not fit its column stops the job instead of becoming null.
    """
    return (spark.read.schema(SCHEMAS[name])
            .options(**CSV_FORMAT, multiLine=True, header=name not in CSV_WITHOUT_HEADER, nullValue=_NO_TEXT,
                     emptyValue="", mode="FAILFAST", recursiveFileLookup=True)
            .csv(path))


def _stored_at(spark: SparkSession, base_dir: str, name: str) -> tuple[str, bool]:
    """Where table ``name`` lies, and whether it was delivered as CSV."""
    csv_path = f"{base_dir.rstrip('/')}/{name}.csv"
    return (csv_path, True) if path_exists(spark, csv_path) else (table_path(base_dir, name), False)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a platform table with its declared schema.

    A table delivered as CSV lies in ``<base>/<name>.csv``, a file or folder, and is read from there.
    """
    path, as_csv = _stored_at(spark, base_dir, name)
    return read_csv_table(spark, path, name) if as_csv else spark.read.schema(SCHEMAS[name]).parquet(path)


def table_version(spark: SparkSession, base_dir: str, *names: str) -> str:
    """A tag for the present files of the named tables.

    It changes when a file is added, removed or written anew, so whatever was
    derived from the tables can be kept under it and found stale later.  Spark
    lists the files; their contents are not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([_stored_at(spark, base_dir, name)[0] for name in names]))
    count, digest = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{count}-{(digest or 0) % 2 ** 64:016x}"
