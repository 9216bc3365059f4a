"""Find personal data by fixed forms, and by patterns learned from their contexts.

E-mail and IP addresses, card and phone numbers that match a fixed form are
the seeds. The words in front of them are candidate patterns ("call", "my
card"). Patterns and the values that follow them make a graph, in which
patterns earn trust from the values known to be personal and pass it on to
others. What follows a trusted pattern and looks like an identifier is then
personal data of that kind, though it has no fixed form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored, whole_text
from gatehouse.sources.warehouse import read_table

# A match can only begin where the match before it ended or where no character
# of its kind stands in front; saying so keeps the search linear.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Words with a digit or an @, and number groups that follow them after a space.
IDENTIFIER = r"(?<![^\s\"'<>,;])[^\s\"'<>,;]*[0-9@][^\s\"'<>,;]*+(?:\x20[(0-9][0-9().-]*+)*+"
# An identifier without @ has at least so many digits.
IDENTIFIER_DIGITS = 5
CONTEXT_CHARS = 60
BLOCK_MATCHES = 256
# Times that trust goes from values to patterns and back; the doubt, in values,
# that a pattern has to outweigh; and the trust from which a pattern is used.
ROUNDS, DOUBT, TRUSTED = 3, 3, 0.6


def _pieces(text: Column, form: str) -> Column:
    """array<(between, value)>: every match, and the text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(form), F.lit(0))
    between = F.slice(F.split(text, form, -1), 1, F.size(found))
    return F.zip_with(between, found, lambda b, v: F.struct(F.char_length(b).alias("between"), v.alias("value")))


def _placed(pieces: str) -> Column:
    """array<(start, end, value)> of the matches in a column of pieces, in code points, end exclusive.

    Matches are placed within blocks first, then the blocks within the text:
    appending to one long array would take quadratic time."""
    span = "struct<start:int,end:int,value:string>"

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["between"]
        end = start + F.char_length(piece["value"])
        placed = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(placed)).alias("spans"))

    def add_block(state: Column, block: Column) -> Column:
        moved = F.transform(
            block["spans"],
            lambda s: F.struct(
                (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"].alias("value")
            ),
        )
        blocks = F.concat(state["blocks"], F.array(moved))
        return F.struct((state["at"] + block["at"]).alias("at"), blocks.alias("blocks"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("spans"))
    starts = F.sequence(F.lit(1), F.size(pieces), F.lit(BLOCK_MATCHES))
    blocks = F.transform(starts, lambda at: F.aggregate(F.slice(pieces, at, BLOCK_MATCHES), begin, add))
    first = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("blocks"))
    return F.when(F.size(pieces) > 0, F.flatten(F.aggregate(blocks, first, add_block)["blocks"]))


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of the form is a real one."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(parts, lambda p: (F.char_length(p) <= 3) & (F.coalesce(F.try_to_number(p, F.lit("999")), F.lit(0)) <= 255))
    if kind == "card":
        return F.char_length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def find_forms(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, others): array<(kind, start, end, value, before)> of the
    fixed forms by kind and start, and of all other identifiers, kind null."""
    text = F.col("text")
    texts = docs.select("doc_id", whole_text().alias("text"))
    # Most texts have no such characters, and then need no search.
    needs = {"email": "@", "phone": "+"}
    pieces = {k: F.when(text.contains(needs[k]) if k in needs else text.rlike("[0-9]"), _pieces(text, form)) for k, form in FORMS.items()}
    pieces["other"] = F.when(text.rlike("[0-9@]"), _pieces(text, IDENTIFIER))
    found = texts.select("*", *[p.alias(k) for k, p in pieces.items()]).select(
        "doc_id", "text", *[_placed(k).alias(k) for k in pieces]
    )

    def described(kind: str | None, spans: Column) -> Column:
        def described_span(s: Column) -> Column:
            begin = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
            before = F.substring(text, begin + 1, s["start"] - begin)
            return F.struct(F.lit(kind).cast("string").alias("kind"), s["start"], s["end"], s["value"], before.alias("before"))

        none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
        return F.coalesce(F.transform(spans, described_span), none)

    def real(kind: str) -> Column:
        return F.filter(kind, lambda s: _holds(kind, s["value"]))

    spans = F.concat(*[described(k, real(k)) for k in FORMS])
    digits = lambda s: F.char_length(F.regexp_replace(s["value"], "[^0-9]", ""))
    likely = F.filter("other", lambda s: s["value"].contains("@") | (digits(s) >= IDENTIFIER_DIGITS))
    both = found.select("doc_id", spans.alias("spans"), described(None, likely).alias("others"))
    return both.withColumn("others", F.filter("others", lambda s: ~_overlaps(s, F.col("spans"))))


def contexts(found: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end, value, pattern): each identifier with the last
    word and the last two words in front of it."""
    each = found.select("doc_id", F.explode(F.concat("spans", "others")).alias("s")).select("doc_id", "s.*")
    words = F.regexp_extract_all(F.lower("before"), F.lit(r"\S+"), F.lit(0))
    last = each.select("doc_id", "kind", "start", "end", "value", F.slice(F.reverse(words), 1, 2).alias("w"))
    patterns = F.array_distinct(F.array(F.get("w", F.lit(0)), F.array_join(F.reverse("w"), " ")))
    return last.filter(F.size("w") > 0).withColumn("pattern", F.explode(patterns)).drop("w")


def trusted_patterns(seen: DataFrame) -> DataFrame:
    """(pattern, kind): the patterns whose values are nearly all of one kind.

    Every value counts once for a pattern, however many copies of a text hold
    it, so copied pages lend no trust. The graph is grouped by pattern and by
    value in turn, always summed before it is shuffled."""
    edges = stored(seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "pattern-values")
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n_values"))
    seeds = edges.filter(F.col("kind").isNotNull()).select("value", "kind").distinct().withColumn("trust", F.lit(1.0))
    links = edges.select("pattern", "value")
    values = seeds
    for turn in range(ROUNDS):
        sums = links.join(values, "value").groupBy("pattern", "kind").agg(F.sum("trust").alias("trust"))
        patterns = stored(
            sums.join(sizes, "pattern").select("pattern", "kind", (F.col("trust") / (F.col("n_values") + DOUBT)).alias("trust")),
            "pattern-trust",
        )
        if turn < ROUNDS - 1:
            learned = (
                edges.filter(F.col("kind").isNull())
                .join(patterns.filter(F.col("trust") >= TRUSTED).withColumnRenamed("kind", "of"), "pattern")
                .groupBy("value", F.col("of").alias("kind"))
                .agg(F.max("trust").alias("trust"))
            )
            values = seeds.unionByName(learned)
    best = F.max_by("kind", F.struct("trust", "kind"))
    return patterns.filter(F.col("trust") >= TRUSTED).groupBy("pattern").agg(best.alias("of"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, spans, learned): array<(kind, start, end)> of the fixed forms by
    kind and start, and of what trusted patterns add, none overlapping a fixed form.

    Null counts as the empty text. Rows that repeat a doc_id each get the spans
    found for it; a row without doc_id gets fixed forms only."""
    found = stored(find_forms(docs), "identifiers")
    seen = stored(contexts(found), "identifier-contexts")
    added = (
        seen.filter(F.col("kind").isNull())
        .join(trusted_patterns(seen), "pattern")
        .groupBy("doc_id", "start", "end").agg(F.min("of").alias("kind"))
        .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("kind", "start", "end"))).alias("learned"))
    )
    span = "array<struct<kind:string,start:int,end:int>>"
    plain = F.transform("spans", lambda s: F.struct(s["kind"], s["start"], s["end"])).cast(span)
    return found.join(added, "doc_id", "left").select(
        "doc_id", plain.alias("spans"), F.coalesce("learned", F.array().cast(span)).alias("learned")
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents of the folder."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))

    def of_kind(spans: str, kind: str) -> Column:
        return F.filter(spans, lambda s: s["kind"] == kind)

    merged = F.concat(*[F.array_sort(F.concat(of_kind("spans", k), of_kind("learned", k))) for k in FORMS])
    return found.select(
        "doc_id",
        *[F.size(of_kind("spans", k)).cast("long").alias(f"n_{k}") for k in FORMS],
        F.sha2(_listed(F.col("spans")), 256).alias("base_sha256"),
        _listed(merged).alias("spans"),
        F.size("learned").cast("long").alias("n_learned"),
    )
