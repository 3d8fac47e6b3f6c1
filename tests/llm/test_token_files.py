"""Test Huffman codes against exhaustive search, and token files against the reference tokenizer."""

import random
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from playtally.llm import queries, token_files, tokenizing
from playtally.llm.corpus import vocabulary_file
from playtally.llm.huffman import CanonicalCode, code_lengths
from playtally.llm.token_files import read_token_files, write_token_files
from tests.builders import row_counts, collect_row_counts
from tests.cross_check import get_data_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    exported,
    generate_text,
    with_conflicting_columns,
)


def reference_token_ids(
    texts: list[str | None], name: str = "byte_bpe_50k.json", end_id: int = 2
) -> list[bytes]:
    tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def reference_token_stream(texts: list[str | None], **options) -> list[tuple]:
    token_ids = reference_token_ids(texts, **options)
    token_counts = [len(packed) // 4 for packed in token_ids]
    return list(
        zip(
            range(len(texts)),
            accumulate(token_counts, initial=0),
            token_counts,
            token_ids,
        )
    )


@pytest.mark.parametrize("limit", [3, 4, 5])
def test_code_lengths_are_optimal_within_length_limit(limit):
    counts = np.array([13, 1, 0, 5, 1, 2, 40])
    lengths = code_lengths(counts, limit)
    nonzero_counts = counts[counts > 0]
    feasible = (
        choice
        for choice in product(range(1, limit + 1), repeat=6)
        if sum(0.5**bits for bits in choice) <= 1
    )
    assert counts @ lengths == min(nonzero_counts @ choice for choice in feasible)
    assert (
        lengths[2] == 0
        and lengths.max() <= limit
        and sum(0.5 ** lengths[counts > 0]) == 1
    )


def test_too_many_symbols_for_length_limit_raises():
    with pytest.raises(ValueError):
        code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    payload, _ = CanonicalCode(np.array([3, 1, 3, 2], np.uint8)).encode(np.arange(4), 4)
    assert f"{int.from_bytes(payload[:2]):016b}".startswith("110" + "0" + "111" + "10")


def test_block_decodes_independently_from_its_checkpoint():
    symbols = np.minimum(np.random.default_rng(1).geometric(0.4, 50_001), 40)
    code = CanonicalCode(code_lengths(np.bincount(symbols), 9))
    payload, checkpoints = code.encode(symbols, 64)
    assert np.array_equal(code.decode(payload, checkpoints, 64, len(symbols)), symbols)
    assert np.array_equal(
        code.decode(payload, checkpoints[100:101], 64, 64), symbols[6400:6464]
    )


def test_token_files_match_tokenizer_and_are_sorted_by_doc_id(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(token_files, "CHUNK_TOKENS", 100)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2_000)
    rng = random.Random(1)
    fragments = [
        " ",
        "  ",
        "\n",
        "'s",
        "'",
        "a",
        "Word",
        "7",
        "!",
        "é",
        "\u00a0",
        "\u2003",
        "—",
        "語",
        "\U0001f3b5",
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(rng, 50_000), "a" * 20_000]
    texts += ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(400)]
    rows = rng.sample(list(enumerate(texts)), len(texts))
    write_token_files(
        with_conflicting_columns(documents(spark, rows)).coalesce(3),
        str(tmp_path),
        end_id=2,
    )

    assert collect_row_counts(read_token_files(spark, str(tmp_path))) == row_counts(
        *reference_token_stream(texts)
    )
    files = sorted(tmp_path.glob("chunks/*.parquet"))
    written_doc_ids = [
        doc_id
        for file in files
        for ids in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in ids
    ]
    assert len(files) > 1 and written_doc_ids == list(range(len(texts)))


def test_round_trip_with_custom_tokenizer_large_token_ids_and_edge_case_doc_ids(
    spark, tmp_path
):
    name = "word_bpe_49k.json"
    rows = [(None, "No Id"), (-5, "same  row"), (-5, "same  row"), (2**62, None)]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        end_id=70_000,
        tokenizer_file=vocabulary_file(name),
    )
    stream = reference_token_stream(
        [text for _, text in rows], name=name, end_id=70_000
    )
    expected = [(row[0], *rest) for row, (_, *rest) in zip(rows, stream)]
    assert collect_row_counts(read_token_files(spark, str(tmp_path))) == row_counts(
        *expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_with_zero_or_one_distinct_token_id(spark, tmp_path, texts):
    write_token_files(documents(spark, texts), str(tmp_path), end_id=2)
    assert collect_row_counts(read_token_files(spark, str(tmp_path))) == row_counts(
        *reference_token_stream(texts)
    )


def test_token_stream_query_matches_reference_on_exported_documents(spark):
    texts = [
        row["text"]
        for row in sorted(exported("documents"), key=lambda row: row["doc_id"])
    ]
    expected = [(*row[:3], zlib.crc32(row[3])) for row in reference_token_stream(texts)]
    assert collect_row_counts(
        queries.token_stream(spark, get_data_folder("sf0.001"))
    ) == row_counts(*expected)
