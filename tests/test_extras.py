"""Escape hatches, legends, stream sinks and cluster summaries."""

import pandas as pd
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lessonlens.functions import scoring
from lessonlens.ml import metrics
from lessonlens.operators import udfs
from lessonlens.streaming.sinks import run, stream_sink


def test_registered_scalar_is_callable_from_sql(spark):
    def group(codes: pd.Series) -> pd.Series:
        return codes.where(codes.isin(["GB", "US"]), "OTHER")

    udfs.register_scalar(spark, "country_class", group, "string")
    df = spark.createDataFrame([("GB",), ("FR",), (None,)], "country string")
    got = [r[0] for r in df.select(F.call_function("country_class", "country")).collect()]
    assert got == ["GB", "OTHER", "OTHER"]
    native = [r[0] for r in df.select(scoring.country_group("country")).collect()]
    assert native == ["GB", "EUROPE", "OTHER"]


def test_country_groups_are_exact(spark):
    df = spark.createDataFrame([(c,) for c in ["GB", "EL", "GR", "gb", " US", "UNKNOWN", None,
                                                "EU", "CH"]], "c string")
    got = [r[0] for r in df.select(scoring.country_group("c")).collect()]
    assert got == ["GB", "EUROPE", "OTHER", "OTHER", "OTHER", "UNKNOWN", "OTHER", "EUROPE",
                   "EUROPE"]


def test_stream_sink_to_memory(spark, scratch_dir):
    src = f"{scratch_dir}/in"
    spark.createDataFrame([(1,), (2,), (2,)], "v int").write.parquet(src)
    stream = spark.readStream.schema("v int").parquet(src)
    writer = stream_sink(stream.groupBy("v").count(), format="memory", mode="complete",
                         query_name="sink_check")
    run(writer, f"{scratch_dir}/ckpt")
    assert sorted(map(tuple, spark.table("sink_check").collect())) == [(1, 1), (2, 2)]


def test_cluster_summary_counts_empty_clusters(spark):
    clustered = spark.createDataFrame([(Vectors.dense([0.0, 0.0]), 0), (Vectors.dense([2.0, 0.0]), 0)],
                                      ["features", "prediction"])
    centres = spark.createDataFrame([(0, [1.0, 0.0]), (1, [9.0, 9.0])],
                                    "cluster int, centre array<double>")
    got = {r.cluster: (r.size, r.cost) for r in metrics.cluster_summary(clustered, centres).collect()}
    assert got == {0: (2, 2.0), 1: (0, 0.0)}


def test_socket_source_has_the_log_shape(spark):
    from lessonlens.sources.streams import socket_lines

    lines = socket_lines(spark, "localhost", 9999, source_host="app-1")
    assert lines.isStreaming
    assert [f.name for f in lines.schema] == ["received_at", "host", "line"]


def test_session_defaults_are_usable(spark):
    from lessonlens.session import DEFAULT_CONF

    provider = DEFAULT_CONF["spark.sql.streaming.stateStore.providerClass"]
    jvm = spark.sparkContext._jvm
    assert jvm.java.lang.Class.forName(provider) is not None
