import random

from pyspark.sql import functions as F

from gatehouse.llm.line_dedup import line_hashes, matched_runs, remove_repeated_lines, run_hashes
from tests.llm.helpers import by_id, documents


def brute_force(texts: dict, run: int) -> dict:
    seen, out = set(), {}
    for key in sorted(texts):
        lines = (texts[key] or "").split("\n")
        full = [n for n, line in enumerate(lines) if line.strip()]
        gone = set()
        for k in range(len(full) - run + 1):
            part = tuple(lines[n].strip() for n in full[k : k + run])
            if part in seen:
                gone.update(full[k : k + run])
            seen.add(part)
        out[key] = "\n".join(line for n, line in enumerate(lines) if n not in gone)
    return out


def test_later_runs_go_and_the_rest_stays(spark):
    texts = {
        1: "a\nb\nc\nd", 2: "x\n b \n\nc\nd\ny", 3: "b\nc", 4: None, 5: "", 6: "q\nq\nq\nq\nq", 7: "\n\n\n\n", 8: "\n\n\n\n",
        9: "line\r\n" * 3 + "a\nb\nc\nd\nnew",
    }
    docs = documents(spark, texts, hashes=F.lit("clash"), at=F.lit(1), lines=F.lit(2))
    got = by_id(remove_repeated_lines(docs, 3))
    assert {k: r.text for k, r in got.items()} == brute_force(texts, 3) | {4: None}
    assert got[2].text == "x\n\ny" and (got[2].n_lines, got[2].n_removed) == (6, 3)
    assert got[6].text == "q"


def test_matches_brute_force_on_random_lines(spark):
    rng = random.Random(5)
    texts = {k: "\n".join(rng.choice("abcdef") for _ in range(rng.randrange(40))) for k in range(150)}
    texts[150] = "\n".join(rng.choice("abcdefgh") for _ in range(20_000))
    for run in (1, 4):
        got = by_id(remove_repeated_lines(documents(spark, texts), run))
        assert {k: r.text for k, r in got.items()} == brute_force(texts, run)


def test_single_lines_and_short_texts_go_by_default(spark):
    texts = {1: "a\nmenu\nb", 2: "c\n menu\nd", 3: "whole text", 4: "whole text", 5: "e\nf", 6: "e\nf"}
    got = by_id(remove_repeated_lines(documents(spark, texts)))
    assert {k: r.text for k, r in got.items()} == brute_force(texts, 1)
    assert (got[2].text, got[4].text, got[6].text) == ("c\nd", "", "")


def test_odd_rows(spark):
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (None, "a\nb\nc"), (2, "a\nb\nc")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in remove_repeated_lines(docs).collect())
    assert got == [(0, "a\nb\nc", 0), (1, "a\nb\nc", 0), (1, "a\nb\nc", 0), (2, "", 3)]
    assert remove_repeated_lines(docs.limit(0)).count() == 0


def test_passages_are_found_from_fingerprints_and_single_lines_after(spark):
    passage = "\n".join("abcdefghijkl")
    texts = {1: f"one\n{passage}\nmenu\ntwo", 2: f"three\nfour\n{passage}\nfive", 3: "six\nseven\neight\nmenu\nnine"}
    docs = documents(spark, texts)
    found = by_id(matched_runs(run_hashes(line_hashes(docs), 1)))
    assert sorted(found[2].starts) == list(range(2, 14)) and 1 not in found
    got = by_id(remove_repeated_lines(docs))
    assert (got[2].text, got[3].text) == ("three\nfour\nfive", "six\nseven\neight\nnine")
