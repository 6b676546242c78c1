"""Column statistics in a single pass: summaries, correlations, a fitted line.

Each function runs one aggregate over the input -- every statistic and every
column pair is a separate aggregate expression of the same scan -- and then
turns the one-row result into long form with ``inline``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _value(c: str, nulls: str) -> Column:
    v = F.col(c).cast("double")
    return F.coalesce(v, F.lit(0.0)) if nulls == "zero" else v


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count of non-null values, mean, sample deviation, min and max per column."""
    aggs, structs = [], []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"),
                 F.stddev_samp(v).alias(f"s{i}"), F.min(v).alias(f"lo{i}"),
                 F.max(v).alias(f"hi{i}")]
        structs.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                                F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("stddev"),
                                F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max")))
    return df.agg(*aggs).select(F.inline(F.array(*structs)))


def _pair_aggs(pairs: Sequence[tuple[str, str]], nulls: str) -> tuple[list[Column], dict]:
    """Co-moment aggregates for the pairs, each computed once.

    With nulls read as 0 every row counts for every pair, so each column's
    variance is shared by all its pairs and only one covariance per
    unordered pair is added.  Pairwise deletion needs the variances of the
    rows where both values are present, so each pair gets its own three.
    """
    aggs, refs = [], {}
    for a, b in pairs:
        key = tuple(sorted((a, b)))
        if key in refs:
            continue
        i = len(refs)
        x, y = _value(key[0], nulls), _value(key[1], nulls)
        if nulls == "zero":
            for c in key:
                if ("var", c) not in refs:
                    refs[("var", c)] = f"var{len(refs)}"
                    aggs.append(F.regr_sxx(_value(c, nulls), _value(c, nulls))
                                .alias(refs[("var", c)]))
            refs[key] = (refs[("var", key[0])], refs[("var", key[1])], f"sxy{i}")
            if key[0] != key[1]:
                aggs.append(F.regr_sxy(y, x).alias(f"sxy{i}"))
        else:
            refs[key] = (f"sxx{i}", f"syy{i}", f"sxy{i}")
            aggs += [F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}"),
                     F.regr_sxy(y, x).alias(f"sxy{i}")]
    return aggs, refs


def _corr_expr(a: str, b: str, refs: dict) -> Column:
    sxx, syy, sxy = (F.col(n) for n in refs[tuple(sorted((a, b)))])
    if a == b:
        return F.when(sxx > 0, F.lit(1.0))
    # Rounding can push a perfect correlation a hair past 1; clamp it back.
    r = sxy / F.sqrt(sxx * syy)
    return F.when((sxx > 0) & (syy > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def correlation_matrix(df: DataFrame, cols: Sequence[str], nulls: str = "zero") -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included.

    ``nulls="zero"`` reads a null as 0 (the convention of Spark's
    ``stat.corr``); ``"pairwise"`` skips a row where either value is null.
    A constant column gives null instead of a division error.
    """
    pairs = [(a, b) for a in cols for b in cols]
    aggs, refs = _pair_aggs(pairs, nulls)
    # One row of sums is fetched; expressions over it for every pair cost more than the sums.
    sums = df.agg(*aggs).first()

    def corr(a: str, b: str) -> float | None:
        xx, yy, xy = refs[tuple(sorted((a, b)))]
        if not sums[xx] or not sums[yy]:
            return None
        return 1.0 if a == b else max(-1.0, min(1.0, sums[xy] / math.sqrt(sums[xx] * sums[yy])))

    return df.sparkSession.createDataFrame([(a, b, corr(a, b)) for a, b in pairs],
                                           "col_a string, col_b string, corr double")


def target_correlations(df: DataFrame, target: str, cols: Sequence[str],
                        nulls: str = "zero") -> DataFrame:
    """Pearson correlation of each column with ``target``."""
    pairs = [(target, c) for c in cols]
    aggs, refs = _pair_aggs(pairs, nulls)
    rows = [F.struct(F.lit(c).alias("column_name"), _corr_expr(target, c, refs).alias("corr"))
            for c in cols]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def least_squares_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Ordinary least squares ``y = intercept + slope * x`` with R² and row count.

    Rows where either value is null are skipped.  A constant ``x`` gives null
    slope, intercept and R².
    """
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    stats = df.agg(F.regr_sxx(yv, xv).alias("sxx"), F.regr_sxy(yv, xv).alias("sxy"),
                   F.regr_syy(yv, xv).alias("syy"), F.regr_avgx(yv, xv).alias("mx"),
                   F.regr_avgy(yv, xv).alias("my"), F.regr_count(yv, xv).alias("n"))
    slope = F.when(F.col("sxx") > 0, F.col("sxy") / F.col("sxx"))
    r2 = F.when(F.col("sxx") > 0,
                F.try_divide(F.col("sxy") * F.col("sxy") / F.col("sxx"), F.col("syy")))
    return stats.select(slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
                        r2.alias("r2"), F.col("n").cast("bigint").alias("n"))
