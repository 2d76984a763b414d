import os
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chronomart.llm import bpe, queries
from chronomart.llm.token_counts import count_tokens, count_pre_token_pieces
from chronomart.llm.vocabulary import DEFAULT_FILE, load_vocabulary
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_corpus,
    generate_random_text,
    read_stored_rows,
)
from tests.support import settings

EDGE_CASE_TEXTS = [
    "It's we'LL 'd''s !'s 1234 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "a ́b  c d\u0085e\x1cf​g ﻿",
    "ΣΑΣ ẞ ǅ 한국어 한 ＡＢＣ",
    "a" * 30_000,
    "ab" * 999 + "</w>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    code_point_ranges = [
        range(0x250),
        range(0x3000),
        range(0xD800),
        range(0x10000, 0x1FB00),
        [32],
    ]
    random_texts = [
        "".join(chr(rng.choice(rng.choice(code_point_ranges))) for _ in range(80))
        for _ in range(200)
    ]
    return [
        *enumerate(
            [*EDGE_CASE_TEXTS, *random_texts, generate_random_text(rng, 50_000)]
        ),
        *EDGE_CASE_ROWS,
    ]


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_encoding_and_decoding_match_reference_tokenizer(
    spark, vocabulary, library, rows
):
    decoded_df = bpe.decode(
        bpe.encode(create_corpus(spark, rows), vocabulary), vocabulary
    )
    expected = [(doc_id, get_token_ids(library, text)) for doc_id, text in rows]
    assert to_multiset(
        (row.doc_id, tuple(row.ids), row.decoded) for row in decoded_df.collect()
    ) == to_multiset(
        (doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )


def test_readable_decoding_restores_normalised_text(spark, vocabulary):
    encoded_df = bpe.encode(
        create_corpus(spark, [(1, "Größe,\n東京 😀<|endoftext|>ok")]), vocabulary
    )
    decoded_df = bpe.decode(encoded_df, vocabulary, readable=True)
    assert decoded_df.first().decoded == "größe , 東京 😀 <|endoftext|> ok"


def test_decoding_skips_unknown_ids(spark, vocabulary):
    rows = [([0, None, -1, 10**6, 1], "old"), (None, "old"), ([], "old")]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "ids array<int>, decoded string"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == ['! "', "", ""]


def test_batch_pre_tokenization_matches_per_text_results(vocabulary):
    latin1_chars = [chr(code_point) for code_point in range(256)]
    texts = EDGE_CASE_TEXTS + [
        " ".join(f"{a}{b} x{a}{b}" for b in latin1_chars) for a in latin1_chars
    ]
    pre_tokens = vocabulary.split(pa.array(texts))
    actual = np.split(
        pre_tokens.distinct.take(pre_tokens.numbers).to_numpy(False),
        pre_tokens.offsets[1:-1],
    )
    assert vocabulary.splits_plain_runs
    assert list(map(list, actual)) == list(map(vocabulary.pre_tokens, texts))


def test_cache_eviction_does_not_change_encoding(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        encoded_rows = bpe.encode(
            create_corpus(spark, enumerate(EDGE_CASE_TEXTS * 2)), vocabulary
        ).collect()
    assert [row.ids for row in encoded_rows] == [
        get_token_ids(library, text) for text in EDGE_CASE_TEXTS * 2
    ]


def test_rejects_whitespace_preserving_vocabularies():
    with pytest.raises(ValueError, match="word ends"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.mark.parametrize("common_pre_tokens", [0, 20, 100_000])
def test_token_counts_match_reference_tokenizer(
    spark, vocabulary, library, rows, common_pre_tokens
):
    assert to_multiset(
        count_tokens(create_corpus(spark, rows), vocabulary, common_pre_tokens)
    ) == to_multiset(
        (doc_id, len((text or "").encode()), len(get_token_ids(library, text)))
        for doc_id, text in rows
    )


def test_token_counts_handle_skew_from_long_separator_lines(
    spark, vocabulary, library, hot
):
    rows = [
        (doc_id, f"title {doc_id}\n{'=' * 80}\n{'-' * doc_id}") for doc_id in range(90)
    ]
    assert to_multiset(
        count_tokens(create_corpus(spark, rows), vocabulary)
    ) == to_multiset(
        (doc_id, len(text), len(get_token_ids(library, text))) for doc_id, text in rows
    )


def test_piece_counts_have_one_row_per_distinct_pre_token(spark, vocabulary):
    docs = create_corpus(spark, [(1, "The cat, the CAT."), (2, "the")])
    assert to_multiset(count_pre_token_pieces(docs, vocabulary)) == to_multiset(
        [("the", 3, 1), ("cat", 2, 1), (",", 1, 1), (".", 1, 1)]
    )


def test_handles_empty_input(spark, vocabulary):
    docs = create_corpus(spark, [])
    assert count_tokens(docs, vocabulary).count() == 0
    assert bpe.decode(bpe.encode(docs, vocabulary), vocabulary).count() == 0


def test_jobs_match_reference_tokenizer(spark, library, medium_tables):
    def sha256_hex(text):
        return sha256(text.encode()).hexdigest()

    docs = [
        (doc_id, text, get_token_ids(library, text))
        for doc_id, text in read_stored_rows(spark, medium_tables)
    ]
    assert to_multiset(queries.token_counts(spark, medium_tables)) == to_multiset(
        (doc_id, len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, text, ids in docs
    )
    assert to_multiset(queries.bpe_round_trip(spark, medium_tables)) == to_multiset(
        (
            doc_id,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(library.decode(ids, False)),
        )
        for doc_id, _, ids in docs
    )
