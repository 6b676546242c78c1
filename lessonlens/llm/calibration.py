"""Isotonic calibration of raw scores on binned label counts."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 400


def isotonic(scored: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bin centres and label rates that never fall, from columns ``raw`` and ``label``.

    Raw scores count within [0, 1]; they are binned in Spark, so any number of
    rows gives at most ``BINS`` totals.  Neighbouring bins are pooled until the
    rates rise (pool adjacent violators).  Without rows every rate is 0.5.
    """
    place = F.least(F.greatest(F.floor(F.col("raw") * BINS), F.lit(0)), F.lit(BINS - 1))
    bins = (scored.groupBy(place.alias("bin")).agg(F.count("*").alias("n"), F.sum("label").alias("ones"))
            .orderBy("bin").collect())
    pools: list[list[float]] = []
    for row in bins:
        pools.append([row["n"], row["ones"], 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n, ones, width = pools.pop()
            pools[-1] = [pools[-1][0] + n, pools[-1][1] + ones, pools[-1][2] + width]
    if not bins:
        return np.array([0.5]), np.array([0.5])
    rates = np.repeat([ones / n for n, ones, _ in pools], [width for *_, width in pools])
    return np.array([(row["bin"] + 0.5) / BINS for row in bins]), rates
