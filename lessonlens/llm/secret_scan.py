"""Find secrets in documents, scanning every distinct text once per version of a rule.

A ledger keeps one row for each text, named by its SHA-256, and version of a
rule: the places that the rule found in it, if any.  A scan looks only for
pairs that the ledger lacks, adds them, and hands the findings to every
document that holds the text.  Copies, earlier versions that come back and
unchanged documents cost no second scan; a changed rule gets a new version and
is the only one that runs again.  Everything is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonlens.session import checkpoint_root, fresh_location, path_exists
from lessonlens.sources.tables import table_path


class Rule(NamedTuple):
    """A pattern whose matches count if their ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
REPORTED = ("assign", "access", "hex")
_LEDGER = "blob binary, kind string, version int, places array<struct<start:bigint,end:bigint>>"


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _matches(rule: Rule) -> Column:
    """All matches of a rule in ``text``: characters skipped since the last one, and lengths of match and group."""
    lengths = [F.transform(parts, lambda part: F.char_length(part).cast("long")) for parts in (
        F.split("text", rule.pattern, -1),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)),
        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group)))]
    matches = F.transform(F.arrays_zip(*[part.alias(name) for part, name in zip(lengths, ("skipped", "size", "value"))]),
                          lambda m, i: F.struct(F.lit(rule.kind).alias("kind"), i.alias("number"), m["skipped"].alias("skipped"),
                                                m["size"].alias("size"), m["value"].alias("value")))
    return F.when(F.array_contains("due", rule.kind) & F.rlike("text", F.lit(rule.pattern)), matches)


def find_places(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Places of all matches, per ``blob`` and ``kind``, in characters with the end exclusive.

    ``texts`` holds each ``text`` once, with its ``blob`` and the kinds ``due`` to be looked for.
    """
    matches = F.flatten(F.array_compact(F.array(*[_matches(rule) for rule in rules])))
    so_far = Window.partitionBy("blob", "kind").orderBy("number")
    end = F.sum(F.col("skipped") + F.col("size")).over(so_far)
    least = F.element_at(F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, rule.least)]), F.col("kind"))
    return (texts.select("blob", F.inline(matches)).where(F.col("size").isNotNull())
            .select("blob", "kind", "size", "value", end.alias("end")).where(F.col("value") >= least)
            .groupBy("blob", "kind")
            .agg(F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "end"))).alias("places")))


def scan_documents(docs: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc_id`` and ``findings`` (start, end, kind) of every row, by start and then in the order of ``rules``.

    ``ledger`` is the folder of the ledger, which is made when missing.  A null
    text counts as empty.  Every row is answered, repeated ones and those
    without an id too; other columns are not read.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    paths = texts.select("doc_id", _blob(F.col("text")).alias("blob")).checkpoint()
    current = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    due = paths.select("blob").distinct().select("blob", F.inline(current))
    contents = texts.select(_blob(F.col("text")).alias("blob"), "text")
    if path_exists(spark, ledger):
        due = due.join(spark.read.schema(_LEDGER).parquet(ledger), ["blob", "kind", "version"], "left_anti").checkpoint()
        contents = contents.join(due.groupBy("blob").agg(F.collect_set("kind").alias("due")), "blob")
    else:
        contents = contents.withColumn("due", F.array(*[F.lit(r.kind) for r in rules]))
    found = find_places(contents.distinct(), rules)
    due.join(found, ["blob", "kind"], "left").write.mode("append").parquet(ledger)

    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    # Written out, so that Spark can split the join where many documents hold one text.
    known = (spark.read.schema(_LEDGER).parquet(ledger).where(F.col("places").isNotNull())
             .where(F.array_contains(current, F.struct("kind", "version")))
             .select("blob", order.alias("order"), "kind", F.inline("places"))
             .groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", "order", "end", "kind"))).alias("findings")).checkpoint())
    findings = F.transform("findings", lambda f: F.struct(f["start"].alias("start"), f["end"].alias("end"), f["kind"].alias("kind")))
    return (paths.join(known, "blob", "left")
            .select("doc_id", F.coalesce(findings, F.array().cast("array<struct<start:bigint,end:bigint,kind:string>>"))
                    .alias("findings")))


def secret_findings_job(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets in every document: their number by kind, their places, and a digest of the places.

    With a ledger folder of its own, each call scans only what the ones before it did not.
    """
    found = scan_documents(spark.read.parquet(table_path(base_dir, "documents")),
                           ledger or fresh_location(spark, "secret_scan"))

    def listed(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in REPORTED],
                        F.sha2(listed(of(*REPORTED)), 256).alias("base_sha256"),
                        listed(F.col("findings")).alias("spans"))
