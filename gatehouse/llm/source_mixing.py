"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised. Exponent 1 keeps the natural shares, 0 makes all sources equal.
The exponent is searched for a wanted evenness or a limit on repetition, and
the weights are then realised as a budget of tokens per source, spent on
permutations of the source's documents."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gatehouse.llm.tables import stored, whole_text
from gatehouse.sources.warehouse import read_table

# Documents that are put in order together. It only sets the grain of the work.
BLOCK_DOCUMENTS = 5000
# The search cuts the exponent's range into so many pieces, so often.
PIECES, ROUNDS = 32, 5
# However even the weights are to be, no source is repeated more often, compared
# with the commonest one. A tiny source then keeps a smaller weight.
MOST_REPEATS = 1000


def document_tokens(docs: DataFrame) -> DataFrame:
    """(doc_id, source, tokens): words of each whole text, at least one per document."""
    words = F.regexp_count(whole_text(), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select("doc_id", "source", F.greatest(words, F.lit(1)).cast("long").alias("tokens"))


def _mixtures(sources: DataFrame, total: int, exponents: list[float]) -> list[dict]:
    """For each exponent: the evenness of the weights (entropy as a share of
    its maximum) and how much more often the rarest source is repeated than the
    commonest."""
    share = F.col("tokens") / F.lit(total)
    power = F.pow(share, F.col("exponent"))
    sums = (
        sources.withColumn("exponent", F.explode(F.array(*map(F.lit, exponents))))
        .groupBy("exponent")
        .agg(
            F.sum(power).alias("z"),
            F.sum(power * F.log(share)).alias("logs"),
            F.count(F.lit(1)).alias("n"),
            F.min(share).alias("least"),
            F.max(share).alias("most"),
        )
    )
    out = []
    for r in sorted(sums.collect(), key=lambda r: r.exponent):
        entropy = math.log(r.z) - r.exponent * r.logs / r.z
        out.append(
            {
                "exponent": r.exponent,
                "evenness": entropy / math.log(r.n) if r.n > 1 else 1.0,
                "spread": (r.most / r.least) ** (1 - r.exponent),
                "z": r.z,
                # Tokens to draw, in corpora, so that the commonest source is used exactly once.
                "budget": r.z * r.most ** (1 - r.exponent),
                "rarest": r.least ** (r.exponent - 1) / r.z,
            }
        )
    return out


def find_mixture(
    sources: DataFrame, total: int, evenness: float | None, max_repeats: float | None, budget: int | None
) -> dict:
    """The mixture nearest to the natural shares with at least the wanted
    evenness, or the most even one within the limit on repetition. Where that
    evenness takes more than MOST_REPEATS, they are the limit instead."""

    def repeats(mix: dict) -> float:
        return mix["spread"] if budget is None else budget / total * mix["rarest"]

    if evenness is not None:
        even = _last_fitting(sources, total, lambda mix: mix["evenness"] >= evenness)[0]
        if repeats(even) <= MOST_REPEATS:
            return even
        max_repeats = MOST_REPEATS
    return _last_fitting(sources, total, lambda mix: repeats(mix) > max_repeats)[1]


def _last_fitting(sources: DataFrame, total: int, fits: Callable[[dict], bool]) -> tuple[dict, dict]:
    """The mixture of the largest exponent that fits and that of the next
    exponent. Both are the same at the ends of the range."""

    # `fits` holds up to some exponent and for none above it.
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        mixes = _mixtures(sources, total, [low + (high - low) * k / PIECES for k in range(PIECES + 1)])
        fitting = [k for k, mix in enumerate(mixes) if fits(mix)]
        at = max(fitting, default=-1)
        if at in (-1, PIECES):
            return mixes[max(at, 0)], mixes[max(at, 0)]
        low, high = mixes[at]["exponent"], mixes[at + 1]["exponent"]
    return mixes[at], mixes[at + 1]


def mix_sources(
    docs: DataFrame,
    evenness: float | None = 0.95,
    max_repeats: float | None = None,
    budget: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """One row per draw of a document: (doc_id, source, tokens, pass, place, weight).

    Give either `evenness` (the entropy of the weights as a share of its
    maximum, as far as MOST_REPEATS allows) or `max_repeats` (how often a source
    may be repeated). `budget` is the number of tokens to draw; by default just
    enough to use every document at least once. A source draws whole passes over its documents, each in its
    own order, and a part of a last pass up to its share of the budget, rounded
    up to a document. `place` from 0 to 1 is how far the source has then spent
    its share: in the order of `place`, every stretch has the target weights.

    A null source is a source of its own; empty texts count as one token; rows
    repeated in the input are drawn as often. An empty table gives no rows."""
    if (evenness is None) == (max_repeats is None):
        raise ValueError("give either evenness or max_repeats")
    sized = stored(document_tokens(docs), "document-tokens")
    sources = stored(
        sized.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents")),
        "source-tokens",
    )
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        none = sized.withColumn("pass", F.lit(1)).withColumn("place", F.lit(0.0))
        return none.withColumn("weight", F.lit(0.0))
    mix = find_mixture(sources, total, evenness, max_repeats, budget)
    weight = F.pow(F.col("tokens") / total, F.lit(mix["exponent"])) / mix["z"]
    quota = F.col("weight") * (mix["budget"] * total if budget is None else budget)
    plan = sources.withColumn("weight", weight).select(
        F.col("source").alias("of"),
        F.col("tokens").alias("pass_tokens"),
        "weight",
        quota.alias("quota"),
        F.ceil(F.col("documents") / BLOCK_DOCUMENTS).alias("blocks"),
    )
    # A hair less than the exact quota, so that rounding never starts another pass.
    hair = 1 - 1e-9
    passes = F.sequence(F.lit(1), F.greatest(F.ceil(F.col("quota") * hair / F.col("pass_tokens")), F.lit(1)).cast("int"))
    draws = (
        sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .withColumn("pass", F.explode(passes))
        .withColumn("dealt", F.xxhash64("doc_id", "pass", F.lit(seed)))
        .withColumn("block", F.pmod("dealt", "blocks"))
    )
    # A pass is a permutation of blocks and of the documents in each, so a large
    # source is never sorted as a whole: only its blocks are summed up in order.
    block = ["of", "pass", "block"]
    before_block = F.sum("block_tokens").over(
        Window.partitionBy("of", "pass").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = draws.groupBy(*block).agg(F.sum("tokens").alias("block_tokens")).select(
        F.col("of").alias("start_of"),
        F.col("pass").alias("start_pass"),
        F.col("block").alias("start_block"),
        F.coalesce(before_block, F.lit(0)).alias("before_block"),
    )
    within = F.sum("tokens").over(
        Window.partitionBy(*block).orderBy("dealt", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    )
    spent = (F.col("pass") - 1) * F.col("pass_tokens") + F.col("before_block") + F.col("within") - F.col("tokens")
    # Without a budget every document is used, so the first pass is never cut.
    drawn = (F.col("place") < hair) | (F.lit(budget is None) & (F.col("pass") == 1))
    return (
        draws.withColumn("within", within)
        .join(
            starts,
            F.col("of").eqNullSafe(F.col("start_of"))
            & (F.col("pass") == F.col("start_pass"))
            & (F.col("block") == F.col("start_block")),
        )
        .withColumn("place", spent / F.col("quota"))
        .filter(drawn)
        .select("doc_id", "source", "tokens", "pass", "place", "weight")
    )


def source_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mixture of all documents of the folder."""
    return mix_sources(read_table(spark, data_dir, "documents"))
