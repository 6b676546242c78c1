"""Accept or block URLs by rules, and by a character language model where no rule fits.

Two variable-order Markov models, of accepted and of blocked URLs, predict each
character from up to three before it.  A URL is judged by the difference of its
log-likelihoods per character, against the threshold that best separates URLs
that were kept out of the models.  Everything is DataFrame operations over
counts of character runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.session import checkpoint_root
from lessonlens.sources.tables import table_path

CONTEXT = 3
BINS = 1000
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    rest = F.when(F.contains(url, F.lit("://")), F.regexp_replace(url, r"(?s)^.*?://", ""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (F.coalesce(host, F.lit("")),
            F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null if none does.

    A rule ``host/path`` fits its host and all subdomains where the path starts
    alike.  The rules become one expression, which suits a list kept in
    settings; of two equally long rules that fit, the first wins.
    """
    rule = verdict = F.lit(None).cast("string")
    for says, text in reversed(sorted(rules, key=lambda r: -len(r[1]))):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + rest))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def likelihood_ratios(runs: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Per character run ``gram``, how much likelier its last character is among accepted URLs.

    ``runs`` holds every run with its counts ``allow`` and ``block``.  Each
    order's estimate is smoothed towards the next shorter one's.
    """
    totals = runs.agg(F.sum("allow"), F.sum("block")).first()
    table = runs
    for says, total in zip(("allow", "block"), totals):
        last = F.sum(says).over(Window.partitionBy(F.substring("gram", CONTEXT + 1, 1)))
        estimate = (last + smoothing / 256) / ((total or 0) + smoothing)
        for order in range(1, CONTEXT + 1):
            begin = CONTEXT + 1 - order
            seen = F.sum(says).over(Window.partitionBy(F.substring("gram", begin, order + 1)))
            context = F.sum(says).over(Window.partitionBy(F.substring("gram", begin, order)))
            estimate = (seen + smoothing * estimate) / (context + smoothing)
        table = table.withColumn(f"of_{says}", estimate)
    return table.select("gram", (F.log("of_allow") - F.log("of_block")).alias("ratio"))


def best_threshold(scored: DataFrame) -> float:
    """The score that best separates labels ``allow`` and ``block``, each weighing the same; 0 without either."""
    low, high, allowed, blocked = scored.agg(
        F.min("score"), F.max("score"), F.count_if(F.col("verdict") == "allow"),
        F.count_if(F.col("verdict") == "block")).first()
    if not allowed or not blocked or low == high:
        return 0.0
    place = F.least(F.floor((F.col("score") - low) / (high - low) * BINS), F.lit(BINS - 1))
    gain = F.when(F.col("verdict") == "block", 1 / blocked).otherwise(-1 / allowed)
    below = F.sum("gain").over(Window.orderBy("bin"))
    best = (scored.groupBy(place.alias("bin")).agg(F.sum(gain).alias("gain"))
            .select("bin", F.round(below, 9).alias("below")).orderBy(F.desc("below"), "bin").first())
    return low + (best["bin"] + 1) / BINS * (high - low)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits or null, ``score`` and ``verdict``.

    URLs that a rule judges teach the models, four fifths of them as counts and
    the rest for the threshold.  Equal URLs are counted once.  A URL without
    host and path, null ones included, scores 0.
    """
    checkpoint_root(pages.sparkSession)
    url = F.col("url").cast("string")
    host, path = host_and_path(url)
    # The models read the whole URL after its scheme, query and fragment too.
    parts = pages.select("page_id", host.alias("host"), path.alias("path"),
                         F.concat(host, F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))).alias("spelling"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    parts = parts.select("*", rule.alias("rule"), verdict.alias("ruled"))
    # One spelling has one host and path, and so one rule.
    urls = parts.where(F.col("spelling") != "").select("spelling", "ruled").distinct()
    padded = F.concat(F.lit("\n" * CONTEXT), "spelling")
    grams = F.transform(F.sequence(F.lit(1), F.char_length(padded) - CONTEXT),
                        lambda i: F.substring(padded, i, F.lit(CONTEXT + 1)))
    tuned = F.pmod(F.xxhash64("spelling"), F.lit(5)) == 0
    spelled = urls.select("spelling", "ruled", tuned.alias("tuned"), F.explode(grams).alias("gram"))
    learned = [F.count_if((F.col("ruled") == says) & ~F.col("tuned")).alias(says) for says in ("allow", "block")]
    ratios = likelihood_ratios(spelled.groupBy("gram").agg(*learned))
    scored = (spelled.join(ratios, "gram").groupBy("spelling")
              .agg(F.avg("ratio").alias("score"), F.first("ruled").alias("verdict"), F.first("tuned").alias("tuned"))
              .checkpoint())
    threshold = best_threshold(scored.where(F.col("tuned") & F.col("verdict").isNotNull()))
    score = F.coalesce("score", F.lit(0.0))
    return (parts.join(scored.select("spelling", "score"), "spelling", "left")
            .select("page_id", "host", "path", "rule",
                    F.coalesce("ruled", F.when(score >= threshold, "allow").otherwise("block")).alias("verdict"),
                    score.alias("score")))


def url_verdicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return judge_urls(spark.read.parquet(table_path(base_dir, "pages")))
