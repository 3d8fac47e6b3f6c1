"""Test repeated-substring removal against a brute-force count of all sliding windows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from playtally.llm import queries, repeats
from playtally.llm.burrows_wheeler import lcp_array, suffix_array
from playtally.llm.repeats import remove_repeats
from tests.builders import row_counts, collect_row_counts
from tests.cross_check import get_data_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    exported,
    generate_text,
    with_conflicting_columns,
)


def reference_remove_repeats(rows: list[tuple], min_bytes: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if counts[text[start : start + min_bytes]] > 1:
                mask[start : start + min_bytes] = b"x" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                len(text),
                spans,
                bytes(byte for byte, is_repeat in zip(text, mask) if not is_repeat),
            )
        )
    return results


def assert_removal_matches_reference(spark, rows, min_bytes, **options):
    result_rows = remove_repeats(
        with_conflicting_columns(documents(spark, rows)), min_bytes=min_bytes, **options
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), remaining)
        for doc_id, size, spans, remaining in result_rows
    ]
    assert row_counts(*actual) == row_counts(*reference_remove_repeats(rows, min_bytes))


@pytest.mark.parametrize("limit", [1, 4, 50])
def test_lcp_array_matches_common_prefix_lengths_up_to_limit(limit):
    rng = random.Random(limit)
    pattern = rng.choices([2, 3, 4], k=70)
    symbols = [*pattern, *rng.choices([2, 3], k=300), 0, *[4] * 90, *pattern, 1]
    suffixes = suffix_array(np.array(symbols), limit)
    prefixes = [symbols[start : start + limit] for start in suffixes]
    assert prefixes == sorted(prefixes)
    expected = [
        0,
        *[len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])],
        0,
    ]
    assert lcp_array(np.array(symbols)[suffixes - 1], limit).tolist() == expected


def test_repeat_removal_matches_brute_force(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 90, "east")
    long_text = generate_text(rng, 15_000)
    short_text = generate_text(rng, 45)[:250]
    at_threshold = "".join(rng.choices("abcdef", k=400))
    below_threshold = "".join(rng.choices("abcdef", k=399))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(rng, long_text, 150),
        f"{passage} 1 {passage}",
    ]
    texts += ["a" * 400, "b" * 401, "cd" * 201]
    texts += [
        f"x{at_threshold}é",
        f"y{at_threshold}è",
        f"x{below_threshold}x",
        f"y{below_threshold}y",
        short_text,
        short_text,
        short_text,
        short_text,
        "z" * 100_000,
        "\0" * 450,
    ]
    duplicate = generate_text(rng, 100)
    rows = [
        *enumerate(texts),
        (50, duplicate),
        (50, duplicate),
        (50, generate_text(rng, 100)),
        (None, f"no id {passage}"),
    ]
    assert_removal_matches_reference(spark, rows, 400)


def test_skewed_anchors_are_split_without_missing_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2_000)
    rng = random.Random(2)

    def random_text(size):
        return "".join(rng.choices("ab", k=size))

    shared_text = random_text(36)
    texts = [
        random_text(rng.randint(0, 30)) + shared_text + random_text(rng.randint(0, 30))
        for _ in range(300)
    ]
    texts += [
        (random_text(period) * 90)[: 40 + period + extra]
        for period in range(1, 45)
        for extra in (-1, 0)
    ]
    assert_removal_matches_reference(
        spark, list(enumerate(texts)), 40, anchor_bytes=200
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()


def test_removed_repeats_query_hashes_remaining_bytes(spark):
    reference_rows = reference_remove_repeats(
        [(row["doc_id"], row["text"]) for row in exported("documents")], 400
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_rows
    ]
    assert collect_row_counts(
        queries.removed_repeats(spark, get_data_folder("sf0.001"))
    ) == row_counts(*expected)
