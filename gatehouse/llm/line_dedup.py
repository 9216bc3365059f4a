"""Remove lines that were seen before, alone or only in runs, found by winnowing.

Of every few consecutive runs of lines the one with the smallest hash is a
fingerprint, so two documents that share a longer passage share a fingerprint.
Where a fingerprint was seen before, the match grows both ways as long as the
lines agree with the earlier place. A passage has its next fingerprint within
reach, so matches cover it whole. What no match covers, such as a single repeated
line between new ones, is then compared run by run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored
from gatehouse.sources.warehouse import read_table

# The shortest run of lines that counts as repeated. With one, no repeated line stays.
RUN_LINES = 1
# One of so many consecutive runs is a fingerprint. Matches grow by less each way.
WINDOW_RUNS = 4


def line_hashes(docs: DataFrame) -> DataFrame:
    """(doc_id, at, hashes): places and hashes of each document's lines that
    aren't blank, compared without leading and trailing ASCII white space."""

    def described(line, at):
        bare = F.btrim(line, F.lit(" \t\r\x0b\f"))
        return F.struct(at.alias("at"), F.xxhash64(bare).alias("hash"), (bare == "").alias("blank"))

    lines = F.transform(F.split("text", "\n"), described)
    full = F.filter(lines, lambda line: ~line["blank"])
    return (
        docs.filter(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long").alias("doc_id"), full.alias("full"))
        .select("doc_id", F.col("full.at").alias("at"), F.col("full.hash").alias("hashes"))
        .filter(F.size("hashes") > 0)
    )


def run_hashes(lines: DataFrame, run_lines: int) -> DataFrame:
    """(doc_id, runs): the hash of every `run_lines` consecutive lines of a document."""
    starts = F.sequence(F.lit(1), F.size("hashes") - run_lines + 1)
    runs = F.transform(starts, lambda start: F.xxhash64(F.slice("hashes", start, run_lines)))
    return lines.filter(F.size("hashes") >= run_lines).select("doc_id", runs.alias("runs"))


def fingerprints(runs: DataFrame) -> DataFrame:
    """(doc_id, start, run, before, after): the fingerprints of each document and
    the runs on both sides, nearest first."""
    reach = WINDOW_RUNS - 1

    def least(window):
        part = F.slice("runs", window + 1, WINDOW_RUNS)
        return (window + F.array_position(part, F.array_min(part)) - 1).cast("int")

    def described(start):
        return F.struct(
            start.alias("start"),
            F.get("runs", start).alias("run"),
            F.reverse(F.slice("runs", F.greatest(start - reach, F.lit(0)) + 1, F.least(start, F.lit(reach)))).alias("before"),
            F.slice("runs", start + 2, reach).alias("after"),
        )

    windows = F.sequence(F.lit(0), F.greatest(F.size("runs") - WINDOW_RUNS, F.lit(0)))
    chosen = F.array_distinct(F.transform(windows, least))
    return runs.select("doc_id", F.explode(F.transform(chosen, described)).alias("f")).select("doc_id", "f.*")


def _seen_before(places: DataFrame, label: str, *more: str) -> DataFrame:
    """The places whose run has an earlier one, by doc_id, then line, with the
    `first` and its columns `more`.

    Places are reduced to the first and last before the shuffle, so a passage in a
    third of all documents makes no pairs. The result is stored, which lets the
    join split the places of a very common run over several tasks."""
    place = F.struct("doc_id", "start")
    first = (
        places.groupBy("run").agg(F.min(F.struct("doc_id", "start", *more)).alias("first"), F.max(place).alias("last"))
        .filter((F.col("first.doc_id") != F.col("last.doc_id")) | (F.col("first.start") != F.col("last.start")))
        .select("run", "first")
    )
    return places.join(stored(first, label), "run").filter(place > F.struct("first.doc_id", "first.start"))


def _agreeing(own: str, other: str) -> Column:
    """How many runs agree before the first that doesn't."""
    same = F.zip_with(own, other, lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False)).cast("int")
    return F.when(differs == 0, F.size(same)).otherwise(differs - 1)


def matched_runs(runs: DataFrame) -> DataFrame:
    """(doc_id, starts): the runs in matches around fingerprints that were seen before."""
    seen = _seen_before(fingerprints(runs), "first-fingerprints", "before", "after")
    match = F.sequence(
        F.col("start") - _agreeing("before", "first.before"), F.col("start") + _agreeing("after", "first.after")
    )
    return seen.select("doc_id", match.alias("match")).groupBy("doc_id").agg(
        F.array_distinct(F.flatten(F.collect_list("match"))).alias("starts")
    )


def repeated_runs(lines: DataFrame, run_lines: int) -> DataFrame:
    """(doc_id, start): the runs of `run_lines` lines that also begin at an
    earlier place, by doc_id, then line.

    The first place of a run is in no match, so the runs that are left over are
    compared among themselves."""
    runs = run_hashes(lines, run_lines)
    matched = stored(matched_runs(runs), "matched-runs")
    every = F.sequence(F.lit(0), F.size("runs") - 1)
    left = F.when(F.col("starts").isNull(), every).otherwise(F.array_except(every, "starts"))
    rest = (
        runs.join(matched, "doc_id", "left")
        .select("doc_id", F.explode(F.transform(left, lambda at: F.struct(at.alias("start"), F.get("runs", at).alias("run")))).alias("r"))
        .select("doc_id", "r.*")
    )
    single = _seen_before(rest, "first-runs").select("doc_id", "start")
    return matched.select("doc_id", F.explode("starts").alias("start")).unionByName(single)


def remove_repeated_lines(docs: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): every document without the lines of
    runs that occurred before, in a smaller doc_id or further up.

    Blank lines are neither compared nor removed. A text of fewer lines than a
    run, a null text and a row without doc_id come back unchanged. Rows that
    repeat a doc_id are one document and lose the same lines; other columns
    are left out."""
    lines = stored(line_hashes(docs), "line-hashes")
    runs = repeated_runs(lines, run_lines)
    covered = (
        runs.groupBy("doc_id").agg(F.collect_set("start").alias("starts"))
        .join(lines.dropDuplicates(["doc_id"]), "doc_id")
        .select("doc_id", "at", "starts", F.explode(F.sequence(F.lit(0), F.lit(run_lines - 1))).alias("step"))
        .select("doc_id", F.explode(F.transform("starts", lambda s: F.get("at", s + F.col("step")))).alias("line"))
        .groupBy("doc_id").agg(F.collect_set("line").alias("removed"))
    )
    split = docs.select("doc_id", "text", F.split("text", "\n").alias("lines")).join(covered, "doc_id", "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    rest = F.array_join(F.transform(kept, lambda at: F.get("lines", at)), "\n")
    return split.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(rest).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
    )


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents of the folder without repeated lines."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))
