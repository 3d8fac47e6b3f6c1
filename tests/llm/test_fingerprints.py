"""Tests for fingerprint difference decoding (peeling), using Python set differences as the reference."""

import random

import pytest
from pyspark.sql import functions as F

from playtally.llm.fingerprints import (
    DEFAULT_WIDTH,
    fingerprint,
    fingerprint_difference,
    paragraph_digests,
    version_difference,
)
from tests.builders import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, uses_python_udf, with_conflicting_columns


def versions(spark, pairs):
    return with_conflicting_columns(make_df(spark, "old string, new string", pairs))


def lines(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def extract_unique_paragraphs(text: str | None) -> set[bytes]:
    return {line.strip() for line in (text or "").encode().splitlines()} - {b""}


def test_version_difference_recovers_exactly_the_changed_paragraphs(spark):
    rng = random.Random(1)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS[::2]]
    pairs += [
        tuple(lines(rng.choices(range(60), k=rng.randint(0, 40))) for _ in "ab")
        for _ in range(150)
    ]
    pairs.append((lines(range(8_000)), lines(range(3_000, 12_000))))
    digests = paragraph_digests("old"), paragraph_digests("new")
    results = (
        versions(spark, pairs)
        .select("old", "new", *digests, version_difference("old", "new"))
        .collect()
    )
    for old, new, old_digests, new_digests, diff in results:
        assert diff.solved
        assert (diff.removed, diff.added) == (
            sorted({*old_digests} - {*new_digests}),
            sorted({*new_digests} - {*old_digests}),
        )
        old, new = extract_unique_paragraphs(old), extract_unique_paragraphs(new)
        assert diff.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert len({row[-1].width for row in results}) >= 3


def test_stored_fingerprints_decode_small_diff_and_report_failure_on_large_diff(spark):
    pairs = [
        (lines(range(5_000)), lines(range(2, 5_001))),
        (lines(range(50)), lines(range(50, 100))),
    ]
    stored = (
        versions(spark, pairs).select(fingerprint("old"), fingerprint("new")).collect()
    )
    assert all(len(serialized) < 1_000 for pair in stored for serialized in pair)
    reloaded = versions(spark, [*map(tuple, stored), (None, None)])
    small_diff, large_diff, null_diff = reloaded.select(
        fingerprint_difference("old", "new")
    ).collect()
    assert (
        small_diff[0].width,
        len(small_diff[0].removed),
        len(small_diff[0].added),
    ) == (DEFAULT_WIDTH, 2, 1)
    assert small_diff[0].likeness == 4_998 / 5_001
    assert tuple(large_diff[0]) == (False, DEFAULT_WIDTH, None, None, None)
    assert null_diff[0] is None


def test_fingerprint_ignores_order_duplicates_and_blank_lines(spark):
    pairs = [("a\nb", " b \r\n\r\na\nb\n"), (None, "\n"), ("a\nb", "a b")]
    matches = versions(spark, pairs).select(fingerprint("old") == fingerprint("new"))
    assert [row[0] for row in matches.collect()] == [True, True, False]


def test_rejects_fingerprints_of_different_widths(spark):
    mismatched = fingerprint_difference(fingerprint("old"), fingerprint("new", 16))
    with pytest.raises(Exception, match="different widths"):
        versions(spark, [("a", "a")]).select(mismatched).collect()


def test_version_difference_handles_empty_input_and_uses_no_python_udf(spark, capsys):
    result = spark.range(0).select(
        version_difference(F.col("id").cast("string"), F.lit("a"))
    )
    assert result.isEmpty() and not uses_python_udf(result, capsys)
