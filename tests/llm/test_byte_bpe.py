"""Tests for byte-level BPE encoding and decoding, using tiktoken as the reference."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from playtally.llm import byte_bpe, queries
from playtally.llm.corpus import vocabulary_file
from tests.builders import row_counts, make_df, collect_row_counts
from tests.cross_check import get_data_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    exported,
    generate_text,
    with_conflicting_columns,
)

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A synthetic vocabulary in which a longer token has a higher merge priority than its own parts.
TINY_RANKS = {bytes([byte]): byte for byte in range(256)} | {
    b"aab": 256,
    b"aa": 257,
    b"ab": 258,
    b"aaaa": 260,
}


def make_tiktoken_encoding(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def assert_encoding_matches_tiktoken(spark, texts, ranks, **options):
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text in texts])
    ).withColumn("ids", F.lit("mine"))
    encoded = byte_bpe.encode(docs, ranks, **options)
    actual = encoded.select(
        "text", "ids", byte_bpe.decode(F.col("ids"), ranks)
    ).collect()
    assert encoded.columns == docs.columns
    reference = make_tiktoken_encoding(ranks)
    assert row_counts(
        *[(text, tuple(ids), decoded) for text, ids, decoded in actual]
    ) == row_counts(
        *[
            (text, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
            for text in texts
        ]
    )


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng = random.Random(1)
    pieces = [
        " ",
        "  ",
        "\n",
        "\r\n",
        "'s",
        "'",
        "a",
        "the",
        "7",
        "!",
        "é",
        "\u00a0",
        " ",
        "語",
        "\U0001f3b5",
    ]
    pieces += [".", ",", "A", " The"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000, "east"),
        "a" * 50_001,
        " " * 700 + "=" * 512,
    ]
    texts += [
        "".join(rng.choices(string.ascii_lowercase, k=size))
        for size in (511, 512, 513, 20_000)
    ]
    texts += ["".join(rng.choices(pieces, k=rng.randint(0, 30))) for _ in range(300)]
    assert_encoding_matches_tiktoken(
        spark,
        texts,
        byte_bpe.read_ranks(vocabulary_file("byte_bpe_multi_50k.tiktoken")),
    )


@pytest.mark.parametrize("dictionary_bytes", [0, 1_000])
def test_ties_merge_leftmost_pair_regardless_of_dictionary_size(
    spark, dictionary_bytes
):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aaab ", k=60)) for _ in range(50)] + [
        "".join(rng.choices("aaab", k=900))
    ]
    assert_encoding_matches_tiktoken(
        spark, texts, TINY_RANKS, dictionary_bytes=dictionary_bytes
    )


def test_decode_preserves_invalid_utf8_and_skips_unknown_ids(spark):
    ids = make_df(
        spark,
        "ids array<int>",
        [([0xC3, 259, -1, None, 999, 257, 0xFF],), ([],), (None,)],
    )
    decoded = ids.select(byte_bpe.decode(F.col("ids"), TINY_RANKS).alias("bytes"))
    assert collect_row_counts(decoded) == row_counts((b"\xc3aa\xff",), (b"",), (None,))


def test_decode_with_piece_table_matches_decode_with_ranks(spark):
    ids = make_df(
        spark,
        "ids array<int>",
        [([0xC3, 259, -1, None, 999, 257, 0xFF],), ([],), (None,)],
    )
    ids_with_pieces = ids.withColumn("pieces", byte_bpe.piece_table(spark, TINY_RANKS))
    decoded = ids_with_pieces.select(
        byte_bpe.decode(F.col("ids"), F.col("pieces")).alias("bytes")
    )
    assert collect_row_counts(decoded) == row_counts((b"\xc3aa\xff",), (b"",), (None,))


def test_vocabulary_is_not_embedded_in_plan_or_rows(spark, capsys):
    queries.bpe_round_trip(spark, get_data_folder("sf0.001")).explain("formatted")
    plan = capsys.readouterr().out
    assert len(plan) < 50_000
    assert not re.search(r" AS (maps|pieces)", plan)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_produces_no_token_ids(spark, texts):
    assert_encoding_matches_tiktoken(spark, texts, TINY_RANKS)


def test_round_trip_query_hashes_token_ids_and_decoded_bytes(spark):
    reference = make_tiktoken_encoding(byte_bpe.read_ranks())

    def build_expected_row(doc_id, text, **_):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    actual = queries.bpe_round_trip(spark, get_data_folder("sf0.001"))
    assert collect_row_counts(actual) == row_counts(
        *[build_expected_row(**row) for row in exported("documents")]
    )
