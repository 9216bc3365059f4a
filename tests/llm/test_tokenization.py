import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatehouse.llm import tokenization
from tests.conftest import sf_dir
from tests.llm.helpers import by_id, documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


# Pieces that make cuts hard: contractions, special tokens, accents apart from
# their letters, jamo, digits, runs without a place to split, odd white space.
PARTS = [
    "it's", "we'll", "''s", "!!'re", " ", " ", "\n\t", "<|endoftext|>", "<|startof", "é", "́", "ộ",
    "각", "中文字", "\U0001f600", "123", "aaaa", "abcabc", "Straße", "İ", "x" * 90, "the ", "internationalisation", "-=-=",
]


def test_joined_pieces_equal_the_whole(library):
    rng = random.Random(5)
    for n in range(600):
        parts = rng.sample(PARTS, rng.choice([1, 2, 5, 20]))
        text = "".join(rng.choice(parts) for _ in range(rng.choice([10, 100, 400])))
        ends = tokenization.halved(len(text), rng.choice([7, 50, 300]))
        pieces = [tokenization.encode_span(library, text, a, b) for a, b in zip(ends, ends[1:], strict=False)]
        got = tokenization.join_all(library, text, pieces)
        want = library.encode(text, add_special_tokens=False).ids
        assert got.ids.tolist() == want, (n, text)
        assert tokenization.encode_words(library, [text, "", text], {}).to_pylist() == [want, [], want]


def test_every_row_is_encoded_and_decoded_whole(spark, vocabulary, library):
    texts = {1: "Hello, World!", 2: None, 3: "", 4: "a" * 5000, 5: "word " * 1000, 6: "<|endoftext|>" * 40, 7: " \n"}
    docs = documents(spark, texts, ids=F.lit("?"), copies=F.lit(2), piece=F.lit("?"))
    coded = tokenization.encode_texts(docs, vocabulary, piece_chars=100)
    got = by_id(tokenization.decode_ids(coded, vocabulary))
    assert got.keys() == texts.keys()
    for k, row in got.items():
        ids = library.encode(texts[k] or "", add_special_tokens=False).ids
        assert list(row.ids) == ids
        assert row.text == library.decode(ids, skip_special_tokens=False)
    assert tokenization.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_repeated_rows_and_rows_without_id_stay(spark, vocabulary):
    rows = [(None, "b" * 300), (None, "b" * 300), (1, "b" * 300), (1, "c" * 300), (1, "c" * 300), (1, "d"), (1, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = tokenization.decode_ids(tokenization.encode_texts(docs, vocabulary, piece_chars=64), vocabulary).collect()
    assert sorted((r.doc_id or 0, r.text.replace(" ", "")[0]) for r in got) == [(0, "b")] * 2 + [(1, "b")] + [(1, "c")] * 2 + [(1, "d")] * 2


def test_documents_match_the_library(spark, library):
    want = {}
    for row in spark.read.parquet(f"{sf_dir('sf0.001')}/documents.parquet").select("doc_id", "text").collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False))]
        want[row.doc_id] = (len(ids), *digests)
    got = by_id(tokenization.token_digests_job(spark, sf_dir("sf0.001"), PATH))
    assert {k: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for k, r in got.items()} == want
