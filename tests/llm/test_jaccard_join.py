"""Test near-duplicate components against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import duckdb
import pytest

from playtally.llm import jaccard_join, queries
from playtally.llm.jaccard_join import drop_near_duplicates, near_duplicate_components
from playtally.sql_text import load_sql
from tests.builders import row_counts, collect_row_counts
from tests.cross_check import get_data_folder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def reference_similarity_classes(
    texts: list[str | None], shingle_size: int = 5, min_percent: int = 80
):
    sets, labels = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= min_percent * len(
            sets[a] | sets[b]
        ):
            new_label, old_label = sorted((labels[a], labels[b]))
            labels = [new_label if label == old_label else label for label in labels]
    return row_counts(*zip(range(len(texts)), map(len, sets), labels))


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUPS_PER_BLOCK", 8)
    rng = random.Random(1)
    words = [f"n{i}" for i in range(30)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\twords",
        "two words more",
        "É one",
        "é one",
    ]
    texts += [
        " ".join(words[:12]),
        " ".join(words[:14]),
        " ".join(words[15:26]),
        " ".join(words[15:28]),
    ]
    long_text = generate_text(rng, 20_000)
    template = generate_text(rng, 120)
    shared_passage = generate_text(rng, 80)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        *[replace_random_words(rng, template, rng.randint(1, 4)) for _ in range(120)],
    ]
    texts += [
        f"{generate_text(rng, rng.randint(5, 30))} {shared_passage}" for _ in range(60)
    ]
    revision = generate_text(rng, 70)
    texts += [revision := replace_random_words(rng, revision, 1) for _ in range(12)]
    rng.shuffle(texts)
    assert collect_row_counts(
        near_duplicate_components(with_conflicting_columns(documents(spark, texts)))
    ) == reference_similarity_classes(texts)


def test_components_include_edges_missed_by_pivots(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(22)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(4, 10))) for _ in range(250)]
    components_df = near_duplicate_components(
        documents(spark, texts), words=1, min_percent=70
    )
    assert collect_row_counts(components_df) == reference_similarity_classes(
        texts, 1, 70
    )


def test_keeps_one_row_per_component_with_duplicate_or_null_ids(spark):
    rng = random.Random(3)
    first, second, third = (generate_text(rng, 100) for _ in range(3))
    expected_rows = [
        (1, first),
        (1, second),
        (3, third),
        (None, third),
        (None, third),
        (6, None),
        (7, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *expected_rows,
                (1, first),
                (2, replace_random_words(rng, second, 1)),
                (4, third),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_row_counts(deduplicated_df, "doc_id", "text", "copy") == row_counts(
        *[(*row, "my copy") for row in expected_rows]
    )


def test_empty_input_has_no_components_and_zero_threshold_raises(spark):
    assert near_duplicate_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        near_duplicate_components(documents(spark, []), min_percent=0)


def test_duplicate_classes_query_matches_reference_sql(spark):
    folder = get_data_folder("sf0.001")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = connection.sql(load_sql("duplicate_classes")).fetchall()
    assert collect_row_counts(queries.duplicate_classes(spark, folder)) == row_counts(
        *expected
    )
