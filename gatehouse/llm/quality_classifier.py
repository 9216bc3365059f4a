"""Score document quality with a small byte-level convolutional network.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it.
Learned filters slide over each chunk, and each filter's strongest response in
the chunk is kept: noise characters raise some, and text that repeats itself
leaves many low. A hidden layer judges each chunk, its strongest signals over
all chunks are combined into one probability."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from gatehouse.llm.tables import whole_text
from gatehouse.sources.warehouse import read_table

CHUNK_BYTES, CHUNK_STEP = 128, 96
# The network: numbers per byte, bytes per filter, filters, hidden units.
EMBEDDING, WIDTH, FILTERS, HIDDEN = 6, 5, 24, 16
# Labelled documents of either quality that the network learns from, and random
# chunks taken of each.
LEARN_DOCUMENTS, LEARN_CHUNKS = 2000, 32
STEPS, BATCH_DOCUMENTS, BATCH_CHUNKS = 500, 64, 8
# Chunks that are judged at a time.
BLOCK_CHUNKS = 512
# Documents from this score on count as good.
GOOD_SCORE = 0.7

Network = dict[str, np.ndarray]


def chunk_starts(length: int) -> np.ndarray:
    """Where the chunks of a text begin; the last one ends with the text."""
    last = max(0, length - CHUNK_BYTES)
    return np.append(np.arange(0, last, CHUNK_STEP), last)


def _chunks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The chunks as rows of bytes; a shorter text is filled up with zeros."""
    text = np.frombuffer(data.ljust(CHUNK_BYTES, b"\0"), dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(text, CHUNK_BYTES)[starts]


def _responses(net: Network, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest response per chunk, and where it is."""
    places = CHUNK_BYTES - WIDTH + 1
    embedded = net["embedding"][chunks].reshape(len(chunks), -1)
    windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)[:, ::EMBEDDING]
    flat = np.ascontiguousarray(windows).reshape(-1, WIDTH * EMBEDDING)
    found = (flat @ net["filters"]).reshape(len(chunks), places, FILTERS)
    return found.max(axis=1), found


def _signals(net: Network, strongest: np.ndarray, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs and outputs of the hidden layer; the last input is how full the chunk is."""
    filled = (chunks != 0).mean(axis=1, dtype=np.float32)[:, None]
    inputs = np.hstack([np.maximum(strongest + net["bias"], 0), filled])
    return inputs, np.maximum(inputs @ net["hidden"] + net["hidden_bias"], 0)


def _probability(net: Network, signals: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(signals @ net["out"] + net["out_bias"], -30, 30)))


def train(chunks: list[np.ndarray], good: np.ndarray, seed: int = 0) -> Network:
    """Learn the network from the chunks of labelled documents, as many good as bad in each step."""
    rng = np.random.default_rng(seed)
    scale = {
        "embedding": ((256, EMBEDDING), 0.5), "filters": ((WIDTH * EMBEDDING, FILTERS), 0.3), "bias": ((FILTERS,), 0),
        "hidden": ((FILTERS + 1, HIDDEN), 0.3), "hidden_bias": ((HIDDEN,), 0), "out": ((HIDDEN,), 0.3), "out_bias": ((1,), 0),
    }
    net = {k: (rng.standard_normal(shape) * s).astype(np.float32) for k, (shape, s) in scale.items()}
    net["hidden_bias"] += 0.1
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    sides = [np.flatnonzero(good == 0), np.flatnonzero(good == 1)]
    for step in range(1, STEPS + 1):
        docs = np.concatenate([rng.choice(side, BATCH_DOCUMENTS // 2) for side in sides])
        batch = np.concatenate([chunks[d][rng.integers(0, len(chunks[d]), BATCH_CHUNKS)] for d in docs])
        strongest, found = _responses(net, batch)
        inputs, signals = _signals(net, strongest, batch)
        by_doc = signals.reshape(len(docs), BATCH_CHUNKS, HIDDEN)
        pooled = by_doc.max(axis=1)
        error = ((_probability(net, pooled) - good[docs]) / len(docs)).astype(np.float32)
        # Only the chunk and the place that won each maximum pass the error on.
        chosen = by_doc.argmax(axis=1) + np.arange(len(docs))[:, None] * BATCH_CHUNKS
        back = np.zeros_like(signals)
        np.add.at(back, (chosen, np.arange(HIDDEN)), error[:, None] * net["out"])
        back *= signals > 0
        to_filters = (back @ net["hidden"].T)[:, :FILTERS] * (inputs[:, :FILTERS] > 0)
        rows = np.unique(chosen)
        at = found[rows].argmax(axis=1)
        seen = batch[rows[:, None, None], at[:, :, None] + np.arange(WIDTH)]
        weights = net["filters"].T.reshape(FILTERS, WIDTH, EMBEDDING)
        to_embedding = np.zeros_like(net["embedding"])
        np.add.at(to_embedding, seen, to_filters[rows][:, :, None, None] * weights)
        gradient = {
            "embedding": to_embedding,
            "filters": np.einsum("cf,cfwe->wef", to_filters[rows], net["embedding"][seen]).reshape(-1, FILTERS),
            "bias": to_filters.sum(axis=0),
            "hidden": inputs.T @ back,
            "hidden_bias": back.sum(axis=0),
            "out": pooled.T @ error,
            "out_bias": error.sum(keepdims=True),
        }
        for k, g in gradient.items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            rate = 0.01 * (1 - step / (STEPS + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            net[k] -= (rate * mean[k] / (np.sqrt(square[k]) + 1e-8)).astype(np.float32)
    return net


def scores(net: Network, texts: pd.Series) -> np.ndarray:
    """The probability that each text is good, from all of its chunks."""
    signals = np.zeros((len(texts), HIDDEN), dtype=np.float32)
    held, owners, waiting = [], [], 0

    def judge() -> None:
        if held:
            chunks, owner = np.concatenate(held), np.concatenate(owners)
            for k in range(0, len(chunks), BLOCK_CHUNKS):
                part = chunks[k : k + BLOCK_CHUNKS]
                found = _signals(net, _responses(net, part)[0], part)[1]
                np.maximum.at(signals, owner[k : k + BLOCK_CHUNKS], found)
            held.clear()
            owners.clear()

    for n, text in enumerate(texts):
        data = text.encode("utf-8", "replace")
        starts = chunk_starts(len(data))
        for k in range(0, len(starts), 8 * BLOCK_CHUNKS):
            held.append(_chunks(data, starts[k : k + 8 * BLOCK_CHUNKS]))
            owners.append(np.full(len(held[-1]), n))
            waiting += len(held[-1])
            if waiting >= 8 * BLOCK_CHUNKS:
                judge()
                waiting = 0
    judge()
    return _probability(net, signals)


def _sampled_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
            data = text.encode("utf-8", "replace")
            starts = chunk_starts(len(data))
            if len(starts) > LEARN_CHUNKS:
                starts = np.random.default_rng(abs(int(doc_id))).choice(starts, LEARN_CHUNKS, replace=False)
            rows.append(_chunks(data, starts).tobytes())
        yield pd.DataFrame({"quality": batch["quality"], "chunks": rows})


def learn_quality(docs: DataFrame, labels: DataFrame) -> Network | float:
    """Learn from at most LEARN_DOCUMENTS documents of either quality.

    Returns the network, or where one of the qualities has no documents, the
    share of good labels as the score of every text (0.5 without labels)."""
    usable = labels.select("doc_id", "quality").filter(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sides = [usable.filter(F.col("quality") == q).orderBy(*order).limit(LEARN_DOCUMENTS) for q in (0, 1)]
    sample = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(sides[0].union(sides[1])), "doc_id")
    rows = sample.mapInPandas(_sampled_chunks, "quality int, chunks binary").toPandas()
    good = rows["quality"].to_numpy(dtype=np.float32)
    if len(set(good)) < 2:
        return float(good.mean()) if len(good) else 0.5
    order = np.lexsort([rows["chunks"], good])  # rows arrive in any order
    chunks = [np.frombuffer(rows["chunks"][k], dtype=np.uint8).reshape(-1, CHUNK_BYTES) for k in order]
    return train(chunks, good[order])


def quality_score(model: Network | float) -> Column:
    """The probability that the whole text in the column `text` is good. Null
    counts as the empty text, which gets a score like any other."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(scores(model, texts), dtype="float64")

    return score(whole_text())


def good_documents(docs: DataFrame, model: Network | float) -> DataFrame:
    """The documents that the network accepts, all columns unchanged; all of
    them where there were no labels to learn from."""
    return docs if isinstance(model, float) else docs.filter(quality_score(model) >= GOOD_SCORE)


def held_out() -> Column:
    """A quarter of the documents, by the checksum of their id, is kept from learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def quality_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_quality(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
