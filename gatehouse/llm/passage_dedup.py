"""Remove passages that documents repeat, with a count-min sketch in front.

A window is WINDOW_WORDS consecutive words. A first pass counts windows in
count-min sketches, one per task, and adds them up. The sketch may count a
window too often but never too rarely, so a second pass has to look only at
windows that seem to repeat, and groups those exactly.

Windows that overlap mostly share a word sequence, the smallest by hash of all
in the window: their anchor. Equal windows have equal anchors, so the sketch
counts anchors, some twenty times fewer, and a window's estimate is that of
its anchor. Neighbouring windows with one anchor travel together as a stretch."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.llm.tables import stored, whole_text
from gatehouse.llm.word_hashes import hash_runs, hash_spans, hash_words, mixed, run_starts, text_blocks
from gatehouse.sources.warehouse import read_table

WINDOW_WORDS = 50
ANCHOR_WORDS = 16
# Cells of each of the sketch's rows, by the corpus's characters, between these
# bounds. One bit per cell goes to every task: 128 MB a row at most. A fuller
# sketch lets more windows through to the exact pass, never fewer.
SKETCH_ROWS = 2
LEAST_CELLS, MOST_CELLS = 1 << 16, 1 << 30
CHARS_PER_CELL = 16
PART_CELLS = 1 << 20
# Up to so many doc_ids, about 16 MB, are sent to every executor; more are joined by a shuffle.
BROADCAST_DOCUMENTS = 1_000_000

STRETCHES = "doc_id long, anchor long, stretch long, start int, windows array<long>"


def anchors(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window start: the place of its anchor, and the hashes of all word sequences."""
    grams = hash_runs(hashes, ANCHOR_WORDS)
    # The place in the low bits makes the first of equal hashes the smallest.
    low = np.uint64((1 << 30) - 1)
    least = (grams & ~low) | np.arange(len(grams), dtype=np.uint64)
    rivals, width = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    while 2 * width <= rivals:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[starts], least[starts + rivals - width])
    return (least & low).astype(np.int64), grams


def _cells(found: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mixed(found + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64)


def _task_sketch(batches: Iterator[pd.DataFrame], cells: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for _, texts in text_blocks(batch["text"]):
            words = hash_words(texts)
            starts = run_starts(words.firsts, WINDOW_WORDS)
            if len(starts):
                at, grams = anchors(words.hashes, starts)
                found.append(grams[np.unique(at)])
        if found:
            for row in range(SKETCH_ROWS):
                cell, count = np.unique(_cells(np.concatenate(found), row, cells), return_counts=True)
                yield pd.DataFrame({"cell": cell + row * cells, "n": count})


def _bitmap(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    bits = np.zeros(PART_CELLS, dtype=bool)
    bits[rows["cell"].to_numpy() % PART_CELLS] = True
    return pd.DataFrame({"part": [key[0]], "bits": [np.packbits(bits, bitorder="little").tobytes()]})


def repeat_sketch(texts: DataFrame) -> np.ndarray:
    """Per sketch row, one bit for each cell that counted two anchors or more."""
    chars = texts.agg(F.sum(F.char_length("text"))).first()[0] or 0
    cells = min(MOST_CELLS, max(LEAST_CELLS, 1 << (chars // CHARS_PER_CELL).bit_length()))
    counts = texts.mapInPandas(partial(_task_sketch, cells=cells), "cell long, n long")
    repeated = counts.groupBy("cell").agg(F.sum("n").alias("n")).filter(F.col("n") > 1)
    parts = repeated.groupBy(F.floor(F.col("cell") / PART_CELLS).alias("part")).applyInPandas(_bitmap, "part long, bits binary")
    bits = np.zeros(max(SKETCH_ROWS * cells, PART_CELLS) // 8, dtype=np.uint8)
    for row in parts.toLocalIterator():
        at = row.part * PART_CELLS // 8
        bits[at : at + PART_CELLS // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits[: SKETCH_ROWS * cells // 8].reshape(SKETCH_ROWS, -1)


def _seem_repeated(found: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    out = np.ones(len(found), dtype=bool)
    for row, bits in enumerate(sketch):
        cell = _cells(found, row, 8 * len(bits))
        out &= (bits[cell >> 3] >> (cell & 7).astype(np.uint8)) & 1 == 1
    return out


def _stretches(batches: Iterator[pd.DataFrame], sketch: np.ndarray) -> Iterator[pd.DataFrame]:
    """The windows that seem repeated, those with one anchor together."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, texts in text_blocks(batch["text"]):
            words = hash_words(texts)
            starts = run_starts(words.firsts, WINDOW_WORDS)
            if not len(starts):
                continue
            at, grams = anchors(words.hashes, starts)
            begins = np.flatnonzero(np.diff(at, prepend=-1))
            ends = np.append(begins[1:], len(at))
            keep = _seem_repeated(grams[at[begins]], sketch)
            if not keep.any():
                continue
            begins, ends = begins[keep], ends[keep]
            windows = hash_runs(words.hashes, WINDOW_WORDS).view(np.int64)
            doc = np.searchsorted(words.firsts, starts[begins], side="right") - 1
            spans = hash_spans(words.hashes, starts[begins], starts[ends - 1] + WINDOW_WORDS)
            yield pd.DataFrame(
                {
                    "doc_id": ids[first + doc],
                    "anchor": grams[at[begins]].view(np.int64),
                    "stretch": spans.view(np.int64),
                    "start": starts[begins] - words.firsts[doc],
                    "windows": [windows[starts[b] : starts[b] + e - b] for b, e in zip(begins, ends, strict=True)],
                }
            )


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, starts): the windows of each document that also begin in a
    document with a smaller doc_id, exactly.

    Rows are summed up by anchor, stretch and window before each shuffle, so a
    passage that fills a third of the corpus makes no pairs."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    sketch = repeat_sketch(texts.select("text"))
    found = stored(texts.mapInPandas(partial(_stretches, sketch=sketch), STRETCHES), "repeated-stretches")
    groups = found.groupBy("anchor").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        (F.min("stretch") != F.max("stretch")).alias("differ"),
    )
    shared = found.join(groups.filter(F.col("first") < F.col("last")), "anchor")
    # Around most anchors all documents agree, and the first of them is known.
    # Elsewhere the first is found for every distinct stretch.
    whole = shared.select("doc_id", "anchor", "stretch", "start", F.size("windows").alias("n"), "first", "differ")
    kinds = (
        shared.filter("differ").groupBy("anchor", "stretch")
        .agg(F.min("doc_id").alias("own"), F.first("windows").alias("windows"), F.min("first").alias("first"))
    )
    # A stretch's first document can still share some of its windows with an
    # earlier document that goes on differently, at each place where it has the stretch.
    # The first document at an anchor shares none with an earlier one.
    own = F.col("own")
    earliest = (
        kinds.select("anchor", own.alias("owner"), F.explode("windows").alias("window"))
        .groupBy("anchor", "window").agg(F.min("owner").alias("owner"))
    )
    windows = kinds.filter(own > F.col("first")).select("anchor", "stretch", "own", F.posexplode("windows").alias("at", "window"))
    partly = (
        windows.join(earliest, ["anchor", "window"]).filter(own > F.col("owner"))
        .groupBy("anchor", "stretch").agg(F.collect_list("at").alias("partly"))
    )
    owners = kinds.select("anchor", "stretch", own.alias("owner")).join(partly, ["anchor", "stretch"], "left")
    every = F.sequence(F.col("start"), F.col("start") + F.col("n") - 1)
    alike = whole.filter(~F.col("differ") & (F.col("doc_id") > F.col("first"))).select("doc_id", every.alias("starts"))
    some = F.transform("partly", lambda at: F.col("start") + at)
    other = whole.filter("differ").join(owners, ["anchor", "stretch"]).select(
        "doc_id", F.when(F.col("doc_id") > F.col("owner"), every).otherwise(some).alias("starts")
    )
    starts = alike.unionByName(other.filter(F.col("starts").isNotNull()))
    return starts.groupBy("doc_id").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def _rest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        kept, n_words, n_removed = [], [], []
        for text, starts in zip(batch["text"], batch["starts"], strict=True):
            words = text.encode("utf-8", "replace").split()
            removed = 0
            n_words.append(len(words))
            if starts is not None:
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(edges, np.asarray(starts), 1)
                np.add.at(edges, np.asarray(starts) + WINDOW_WORDS, -1)
                covered = np.cumsum(edges[:-1]) > 0
                removed = int(covered.sum())
                words = [words[k] for k in np.flatnonzero(~covered)]
            n_removed.append(removed)
            kept.append(b" ".join(words).decode("utf-8"))
        yield pd.DataFrame({"doc_id": batch["doc_id"], "text": kept, "n_words": n_words, "n_removed": n_removed})


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed): every document without the words in
    windows that also begin in a document with a smaller doc_id.

    The words that stay are joined by single spaces. Windows are judged on the
    input, not on what is left of it. Null and shorter texts repeat nothing; a
    row without doc_id loses nothing; rows that repeat a doc_id are copies of
    one document and lose the same words."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    windows = stored(repeated_windows(docs), "repeated-windows")
    if windows.count() <= BROADCAST_DOCUMENTS:
        # Only the texts that lose words have to meet their windows.
        ids = F.broadcast(windows.select("doc_id"))
        whole = rows.join(ids, "doc_id", "left_anti").withColumn("starts", F.lit(None).cast("array<int>"))
        marked = rows.join(ids, "doc_id", "left_semi").join(windows, "doc_id").unionByName(whole)
    else:
        marked = rows.join(windows, "doc_id", "left")
    return marked.mapInPandas(_rest, "doc_id long, text string, n_words long, n_removed long")


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents of the folder without repeated passages."""
    rest = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
