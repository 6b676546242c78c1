"""Mix document sources to target weights by systematic sampling.

Every document of a source is expected ``target / size`` times.  Running that
expectation over the source's documents, from a random offset, and emitting a
document each time the sum passes a whole number takes every source to its
target while no document strays from its expectation by a full copy.  Documents
run in order of size, so long and short ones are taken in proportion.  A few
long documents can still decide, so each source draws several offsets and keeps
the one whose copies have the size nearest to its target.

Running sums over a source of any size come from totals of its runs: a run is
one size class of the source, further split by id, and only its members are
numbered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.llm.words import free_name
from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path

WORD = r"[^\x20\x09-\x0D]+"
RUN_ROWS = 100_000
# Random offsets that each source tries.
OFFSETS = 32


def source_targets(sized: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3,
                   seed: int = 42) -> DataFrame:
    """Per source its place, total size, target, expected copies of a document and random offsets.

    Sources in code-point order, null last, take the ``weights`` in turn and
    share the total size of all of them.  No target exceeds ``most_copies``
    times its source's size; what that leaves over goes to the others by weight.
    The random offset is drawn in as many versions as there are ``OFFSETS``.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(ordered) - 1, F.lit(len(weights))) + 1
    limit, weight = F.col("limit"), F.col("weight")
    # Sources reach their limit in order of limit / weight.  The level each of
    # them would see, with the earlier ones at their limits, falls below its
    # own ratio exactly from the first source that stays under its limit.
    filling = Window.orderBy(limit / weight, F.col("place"))
    full_before = F.sum(limit).over(filling) - limit
    weight_left = F.sum(weight).over(everything) - F.sum(weight).over(filling) + weight
    level = (F.sum("source_size").over(everything) - full_before) / weight_left
    return (totals.select("*", F.row_number().over(ordered).alias("place"),
                          F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
                          (F.col("source_size") * float(most_copies)).alias("limit"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= limit / weight, F.col("level"))).over(everything))
            .withColumn("target", F.least(limit, F.coalesce("level", F.lit(float("inf"))) * weight))
            .select("source", "place", "documents", "source_size", "target",
                    F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected"),
                    F.array(*[(F.pmod(F.xxhash64("source", F.lit(seed + i)), F.lit(1024)) + 0.5) / 1024
                              for i in range(OFFSETS)]).alias("offsets")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3,
                seed: int = 42) -> DataFrame:
    """One row per document: its size in words, its source's size and target, and its ``copies``.

    Null texts have no words; a source without words has target 0 and gives no
    copies.  Null sources form one source.  Repeated rows count as documents of
    their own.  The same rows and seed always give the same copies.
    """
    checkpoint_root(docs.sparkSession)
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                        F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(WORD)), F.lit(0))
                        .cast("long").alias("size")).checkpoint()
    targets = source_targets(sized, weights, most_copies, seed).checkpoint()
    runs = F.ceil(F.col("documents") / RUN_ROWS)
    keyed = (sized.withColumnRenamed("source", "of_source")
             .join(targets, F.col("of_source").eqNullSafe(F.col("source")))
             .withColumn("size_class", F.floor(F.log2(F.col("size") + 1.0) * 4))
             .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(seed)), runs)))
    run = ["place", "size_class", "part"]
    counts = keyed.groupBy(*run).agg(F.count("*").alias("members"))
    before = F.sum("members").over(Window.partitionBy("place").orderBy("size_class", "part")) - F.col("members")
    numbered = (keyed.join(counts.select(*run, before.alias("before")), run)
                .withColumn("number", F.col("before") + F.row_number().over(
                    Window.partitionBy(*run).orderBy("size", "doc_id"))))

    numbered = numbered.select("doc_id", "source", "place", "size", "source_size", "target", "expected", "offsets", "number").checkpoint()

    def copies(offset: Column) -> Column:
        def passed(number: Column) -> Column:
            return F.floor(number * F.col("expected") + offset)

        return F.least(passed(F.col("number")) - passed(F.col("number") - 1), F.ceil("expected"))

    misses = [F.abs(F.sum(F.col("size") * copies(F.get("offsets", F.lit(i)))) - F.first("target")) for i in range(OFFSETS)]
    nearest = (numbered.groupBy("place").agg(F.array(*misses).alias("misses"), F.first("offsets").alias("drawn"))
               .select("place", F.get("drawn", F.array_position("misses", F.array_min("misses")).cast("int") - 1).alias("offset")))
    return (numbered.join(nearest, "place")
            .select("doc_id", "source", "size", "source_size", "target", copies(F.col("offset")).alias("copies")))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: int = 3,
                    seed: int = 42) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as the mix takes it, numbered by ``copy``.

    Rows that share an id are all taken as often as the most taken one.  Where
    ``docs`` has a column ``copy``, the number is called ``copy_1``.
    """
    mix = mix_sources(docs, weights, most_copies, seed)
    taken_id, times, copy = (free_name(docs, name) for name in ("taken_id", "times", "copy"))
    taken = mix.where("copies > 0").groupBy(F.col("doc_id").alias(taken_id)).agg(F.max("copies").cast("int").alias(times))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col(taken_id)))
            .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(times))).alias(copy)))


def source_mix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mixed = mix_sources(spark.read.parquet(table_path(base_dir, "documents")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"))
