"""Find benchmark text in documents by winnowing.

Every few consecutive word sequences leave the one with the smallest hash as a
fingerprint. Two texts that share a span of SPAN_WORDS words then share a
fingerprint, at the same place of the span. Fingerprints of documents and
benchmark items are joined, and each hit is extended both ways word by word,
which settles exactly which words of the document the item covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored, whole_text
from gatehouse.sources.warehouse import read_table

# Words in a row that count as the benchmark's; shorter items count as a whole.
SPAN_WORDS = 13
# Words per hashed sequence. SPAN_WORDS - GRAM_WORDS + 1 of them compete for a
# fingerprint, so that every span holds one.
GRAM_WORDS = 8
# A word sequence is one number: its hash, and in the low bits its place in the
# text, so that the smallest is also the first. Equal hashes of different
# sequences only cost a comparison.
PLACE_MASK = (1 << 30) - 1
# A document is contaminated when one in so many of its words is the benchmark's.
WORDS_PER_HIT = 20
# Fingerprints of the benchmark that are sent to every executor, about 40 MB;
# more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and all other characters beyond ASCII; only A-Z lose their case."""
    capitals = "".join(map(chr, range(65, 91)))
    lower = F.translate(text, capitals, capitals.lower())
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _no_places() -> Column:
    return F.array().cast("array<int>")


def fingerprints(texts: DataFrame, key: list[str], short: list[int]) -> DataFrame:
    """(key, size, at, gram): the fingerprints of texts with `words`.

    size is 0 for those of long spans. For each size in `short`, every sequence
    of so many words is one, to match items of just that size."""
    hashed = texts.select(*key, F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    n = F.size("hashes")

    def grams(size: int, least: int) -> Column:
        starts = F.sequence(F.lit(0), n - size)
        each = F.transform(
            starts,
            lambda at: F.xxhash64(F.slice("hashes", at + 1, size)).bitwiseAND(~PLACE_MASK).bitwiseOR(at.cast("long")),
        )
        return F.when(n >= least, each)

    rivals = SPAN_WORDS - GRAM_WORDS + 1
    long = hashed.select(*key, grams(GRAM_WORDS, SPAN_WORDS).alias("grams")).filter(F.col("grams").isNotNull())
    smallest = F.transform(
        F.sequence(F.lit(1), F.size("grams") - rivals + 1), lambda at: F.array_min(F.slice("grams", at, rivals))
    )
    marks = long.select(*key, F.lit(0).alias("size"), F.explode(F.array_distinct(smallest)).alias("mark"))
    for size in short:
        marks = marks.unionByName(hashed.select(*key, F.lit(size).alias("size"), F.explode(grams(size, size)).alias("mark")))
    return marks.select(
        *key,
        "size",
        F.col("mark").bitwiseAND(PLACE_MASK).cast("int").alias("at"),
        F.col("mark").bitwiseAND(~PLACE_MASK).alias("gram"),
    )


def _covered(hit: Column) -> Column:
    """Places of the document's words that the item covers, extending the hit
    both ways: every sequence of the item's words that agrees with the document."""
    item, shift = hit["words"], hit["shift"]
    size = F.least(F.size(item), F.lit(SPAN_WORDS))
    equal = F.transform(item, lambda word, at: F.get("words", at + shift).eqNullSafe(word))
    # How many words agree up to each place; a window counts when all of its words do.
    runs = F.aggregate(
        equal,
        F.struct(F.lit(0).alias("run"), _no_places().alias("ends"), F.lit(0).alias("at")),
        lambda state, same: F.struct(
            F.when(same, state["run"] + 1).otherwise(0).alias("run"),
            F.when(same & (state["run"] + 1 >= size), F.concat(state["ends"], F.array(state["at"]))).otherwise(state["ends"]).alias("ends"),
            (state["at"] + 1).alias("at"),
        ),
    )["ends"]
    return F.flatten(F.transform(runs, lambda end: F.sequence(shift + end - size + 1, shift + end)))


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For every document, how many of its words lie in benchmark text.

    Returns (doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    item_ids). Null texts have no words; items without words match nothing;
    items that repeat an item_id count once. Rows that repeat a doc_id are
    matched by their own words, and a row without doc_id has no hits."""
    texts = benchmark.select("item_id", words_of(whole_text()).alias("words")).filter(F.size("words") > 0)
    items = stored(texts.distinct().withColumn("item", F.xxhash64("item_id", "words")), "benchmark-words")
    size = F.when(F.size("words") < SPAN_WORDS, F.size("words")).otherwise(0)
    short = sorted(row.n for row in items.select(size.alias("n")).distinct().collect() if row.n)
    tests = stored(
        fingerprints(items.withColumn("item_size", size), ["item", "item_size"], short)
        .filter(F.col("size") == F.col("item_size"))
        .select("size", "gram", "item", F.col("at").alias("item_at")),
        "benchmark-fingerprints",
    )
    keys = tests.select("size", "gram").distinct()
    if tests.count() <= BROADCAST_ROWS:
        keys = F.broadcast(keys)
    named = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    spoken = named.select("doc_id", words_of(whole_text()).alias("words"))
    shared = fingerprints(spoken, ["doc_id"], short).join(keys, ["size", "gram"], "left_semi")
    hits = (
        stored(shared, "shared-fingerprints")
        .join(tests, ["size", "gram"])
        .select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .distinct()
        .join(items.withColumnRenamed("words", "item_words"), "item")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("item_id", F.col("item_words").alias("words"), "shift")).alias("hits"))
    )
    none = F.array().cast(hits.schema["hits"].dataType)
    matched = (
        docs.select("doc_id", "text")
        .join(hits, "doc_id", "left")
        .select("doc_id", words_of(whole_text()).alias("words"), F.coalesce("hits", none).alias("hits"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.transform(
                "hits",
                lambda hit: F.struct(hit["item_id"].cast("string").alias("item_id"), _covered(hit).alias("places")),
            ).alias("hits"),
        )
    )
    real = F.filter("hits", lambda hit: F.size(hit["places"]) > 0)
    counted = matched.select(
        "doc_id",
        "n_words",
        F.size(F.array_distinct(F.flatten(F.col("hits.places")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.transform(real, lambda hit: hit["item_id"]))).alias("item_ids"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (F.col("n_hit") * WORDS_PER_HIT >= F.col("n_words"))).alias("contaminated"),
        "item_ids",
    )


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark text in all documents of the folder."""
    return find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
