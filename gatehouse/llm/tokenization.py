"""Encode whole texts with a byte-pair vocabulary, and decode them again.

A long text is halved again and again, the pieces are encoded in parallel, and
neighbours are joined up the same tree. Near a join both sides may be wrong, as
a cut word is merged differently. There the text around the cut is encoded
again, in a growing window, until it has a token in common with either side.

That is exact: merges apply to neighbouring tokens only, so a sequence in which
every two neighbours stand in some right encoding of their surroundings is the
encoding of the whole. How a text is normalised and split into words depends on
a few characters around each place, which MARGIN keeps away from the cuts."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatehouse.llm.tables import whole_text
from gatehouse.sources.warehouse import read_table

# Longer texts are halved until no piece is longer.
PIECE_CHARS = 1 << 15
# Characters next to a cut whose tokens are never trusted, and the first reach of a window.
MARGIN, REACH = 32, 128
# So many rows are encoded or decoded at a time, and a task remembers the ids of
# so many words.
SLICE_ROWS, KNOWN_WORDS = 256, 250_000

PIECES = "doc_id long, text_key string, number int, piece string"
CODED = "doc_id long, text_key string, copies long, number int, piece string, ids binary, begins binary, ends binary"


class Tokens(NamedTuple):
    """The encoding of text[begin:end]: ids, and where each token begins and ends."""

    begin: int
    end: int
    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_span(tokenizer: Tokenizer, text: str, begin: int, end: int) -> Tokens:
    coded = tokenizer.encode(text[begin:end], add_special_tokens=False)
    spans = np.array(coded.offsets, dtype=np.int64).reshape(-1, 2) + begin
    return Tokens(begin, end, np.array(coded.ids, dtype=np.int32), spans[:, 0], spans[:, 1])


def _stands_alone(char: str) -> bool:
    """Whether a character never merges with the one before it when a text is normalised."""
    return unicodedata.category(char)[0] != "M" and not 0x1160 <= ord(char) <= 0x11FF


def _common_token(text: str, one: Tokens, other: Tokens, begin: int, end: int) -> tuple[int, int] | None:
    """Where both encodings have the same token within text[begin:end]."""
    found = {}
    for tokens, k in ((one, 0), (other, 1)):
        first, last = np.searchsorted(tokens.begins, begin), np.searchsorted(tokens.ends, end, side="right")
        for at in range(first, last):
            span = int(tokens.begins[at]), int(tokens.ends[at]), int(tokens.ids[at])
            # Tokens that share a character with a neighbour have no place of their own.
            shared = (at and tokens.ends[at - 1] > span[0]) or (at + 1 < len(tokens.ids) and tokens.begins[at + 1] < span[1])
            if shared or not _stands_alone(text[span[0]]):
                continue
            if not k:
                found[span] = at
            elif span in found:
                return found[span], at
    return None


def join_tokens(tokenizer: Tokenizer, text: str, left: Tokens, right: Tokens) -> Tokens:
    """The encoding of two neighbouring spans of a text as one."""
    cut, reach = left.end, REACH
    while True:
        # A window that begins with a token of the left side meets its rhythm sooner.
        at = int(np.searchsorted(left.begins, cut - reach, side="right")) - 1
        begin = int(left.begins[at]) if cut - reach > left.begin and at > 0 else left.begin
        end = min(right.end, cut + reach)
        window = encode_span(tokenizer, text, begin, end)
        before = (0, 0) if begin == left.begin else _common_token(text, left, window, begin + MARGIN, cut - MARGIN)
        after = (len(window.ids), len(right.ids)) if end == right.end else _common_token(text, window, right, cut + MARGIN, end - MARGIN)
        if before and after:
            parts = [(left, 0, before[0]), (window, before[1], after[0]), (right, after[1], len(right.ids))]
            ids, begins, ends = (np.concatenate([getattr(t, name)[a:b] for t, a, b in parts]) for name in ("ids", "begins", "ends"))
            return Tokens(left.begin, right.end, ids, begins, ends)
        reach *= 2


def join_all(tokenizer: Tokenizer, text: str, pieces: list[Tokens]) -> Tokens:
    """Join a power of two of pieces, pair by pair, up to the whole text."""
    while len(pieces) > 1:
        pieces = [join_tokens(tokenizer, text, *pieces[k : k + 2]) for k in range(0, len(pieces), 2)]
    return pieces[0]


def halved(length: int, piece_chars: int) -> list[int]:
    """The ends of the pieces of a text that is halved until none is longer than piece_chars."""
    depth = max(0, (-(-length // piece_chars) - 1).bit_length())
    return [length * k >> depth for k in range((1 << depth) + 1)]


def _cut(batches: Iterator[pd.DataFrame], piece_chars: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for doc_id, key, text in zip(batch["doc_id"], batch["text_key"], batch["text"], strict=True):
            ends = halved(len(text), piece_chars)
            pieces = [text[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            ids = pd.array([None if pd.isna(doc_id) else int(doc_id)] * len(pieces), dtype="Int64")
            yield pd.DataFrame({"doc_id": ids, "text_key": key, "number": range(len(pieces)), "piece": pieces})


def _encode_pieces(batches: Iterator[pd.DataFrame], vocabulary: str) -> Iterator[pd.DataFrame]:
    tokenizer = _tokenizer(vocabulary)
    for batch in batches:
        coded = [encode_span(tokenizer, piece, 0, len(piece)) for piece in batch["piece"]]
        columns = {name: [getattr(c, name).astype(np.int32).tobytes() for c in coded] for name in ("ids", "begins", "ends")}
        yield batch.assign(doc_id=batch["doc_id"].astype("Int64"), **columns)


def _join_pieces(rows: pd.DataFrame, vocabulary: str) -> pd.DataFrame:
    rows = rows.sort_values("number")
    text = "".join(rows["piece"])
    ends = np.cumsum(rows["piece"].str.len())
    pieces = []
    for row, end in zip(rows.itertuples(), ends, strict=True):
        ids, begins, stops = (np.frombuffer(data, dtype=np.int32) for data in (row.ids, row.begins, row.ends))
        begin = int(end) - len(row.piece)
        pieces.append(Tokens(begin, int(end), ids, begins.astype(np.int64) + begin, stops.astype(np.int64) + begin))
    ids = join_all(_tokenizer(vocabulary), text, pieces).ids
    doc_id = rows["doc_id"].iloc[0]
    return pd.DataFrame(
        {"doc_id": pd.array([None if pd.isna(doc_id) else int(doc_id)], dtype="Int64"), "ids": [ids], "copies": [rows["copies"].iloc[0]]}
    )


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(first, SLICE_ROWS)


def encode_words(tokenizer: Tokenizer, texts: list[str], known: dict[str, bytes]) -> pa.ListArray:
    """The ids of each text. No token crosses a space or line end, so a word that
    comes up again takes the ids it is `known` by."""
    words = [text.replace("\n", " ").split(" ") for text in texts]
    if len(known) > KNOWN_WORDS:
        known.clear()
    new = list(set(chain.from_iterable(words)) - known.keys())
    together = " ".join(new)
    coded = encode_span(tokenizer, together, 0, len(together))
    ends = np.searchsorted(coded.begins, np.cumsum([len(word) + 1 for word in new])).tolist()
    known.update((word, coded.ids[a:b].tobytes()) for word, a, b in zip(new, [0, *ends], ends, strict=False))
    ids = [b"".join(map(known.__getitem__, own)) for own in words]
    offsets = np.cumsum([0] + [len(own) // 4 for own in ids]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(ids), dtype=np.int32))


def encode_texts(docs: DataFrame, vocabulary: str, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """(doc_id, ids): the token ids of every whole text.

    `vocabulary` is the JSON text of a file of the tokenizers library; special
    tokens are neither added nor, where a text spells them, split up. A null text
    is encoded like the empty one, to no ids. Every row gives one, repeated rows too."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    long = F.char_length("text") > piece_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(vocabulary), {}
        for rows in _slices(batches):
            ids = encode_words(tokenizer, rows.column("text").to_pylist(), known)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], ["doc_id", "ids"])

    whole = rows.filter(~long).mapInArrow(encode, "doc_id long, ids array<int>")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _cut(batches, piece_chars)

    def encode_pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _encode_pieces(batches, vocabulary)

    def join_pieces(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        return _join_pieces(pieces, vocabulary)

    # Counting equal pieces deals them over all tasks and encodes repeated rows once.
    pieces = rows.filter(long).withColumn("text_key", F.sha2("text", 256)).mapInPandas(cut, PIECES)
    pieces = pieces.groupBy("doc_id", "text_key", "number", "piece").agg(F.count(F.lit(1)).alias("copies"))
    coded = pieces.select("doc_id", "text_key", "copies", "number", "piece").mapInPandas(encode_pieces, CODED)
    joined = coded.groupBy("doc_id", "text_key").applyInPandas(join_pieces, "doc_id long, ids array<int>, copies long")
    every = joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "ids")
    return whole.unionByName(every)


def decode_ids(coded: DataFrame, vocabulary: str) -> DataFrame:
    """The rows of `encode_texts` with the text that their ids stand for, special tokens included."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        for rows in _slices(batches):
            ids, ends = rows.column("ids").values.to_numpy(), rows.column("ids").offsets.to_numpy()
            texts = [tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return coded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def token_digests_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts, and digests of ids and decoded texts, of all documents of
    the folder. The file defaults to the lower-case word vocabulary in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()
    coded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
