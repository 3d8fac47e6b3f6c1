"""Test source weights against their definition, and the mixing schedule against its token quotas."""

import math
import random
from collections import Counter

import pytest

from playtally.llm import mixing, queries
from playtally.llm.mixing import mix_sources, mixing_schedule, source_weights
from tests.builders import make_df, collect_as_dict, collect_row_counts
from tests.cross_check import get_data_folder
from tests.llm.corpora import documents, uses_python_udf, with_conflicting_columns

SOURCE_SIZES = {"web": 900_000, "books": 90_000, "code": 10_000}


def collect_source_weights(spark, **options) -> dict[str, float]:
    sources_df = make_df(
        spark, "source string, tokens long", list(SOURCE_SIZES.items())
    )
    return collect_as_dict(source_weights(sources_df, **options), "source", "weight")


def test_sampling_exponent_meets_target_entropy(spark):
    weights = collect_source_weights(spark, target_entropy=0.8, max_epochs=100)
    assert -sum(
        weight * math.log(weight, 3) for weight in weights.values()
    ) == pytest.approx(0.8, abs=1e-6)
    exponent = math.log(weights["web"] / weights["books"], 10)
    assert weights["books"] / weights["code"] == pytest.approx(9**exponent)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    weights = collect_source_weights(
        spark, target_entropy=0.99, max_epochs=4, budget_tokens=500_000
    )
    assert weights["code"] * 500_000 / SOURCE_SIZES["code"] == pytest.approx(
        4, abs=1e-4
    )


def test_weights_range_from_proportional_to_uniform_and_infeasible_budget_raises(spark):
    assert collect_source_weights(spark, target_entropy=0.1) == pytest.approx(
        {"web": 0.9, "books": 0.09, "code": 0.01}
    )
    assert collect_source_weights(
        spark, target_entropy=1, max_epochs=100
    ) == pytest.approx(dict.fromkeys(SOURCE_SIZES, 1 / 3))
    with pytest.raises(ValueError):
        collect_source_weights(spark, budget_tokens=3_000_000, max_epochs=2)


def test_schedule_fills_each_quota_with_permuted_blocks(
    spark, monkeypatch, without_broadcast
):
    monkeypatch.setattr(mixing, "BLOCKS_PER_STRIPE", 4)
    rng = random.Random(1)
    sources = ["large"] * 900 + ["small"] * 100 + [None] * 200
    docs_df = documents(
        spark,
        [
            (n, "w " * rng.randint(0, 20), None, source)
            for n, source in enumerate(sources)
        ],
    )
    options = {
        "budget_tokens": 9_000,
        "target_entropy": 1,
        "max_epochs": 10,
        "block_tokens": 100,
    }
    schedule_df = mixing_schedule(with_conflicting_columns(docs_df), **options)
    assert collect_row_counts(schedule_df) == collect_row_counts(
        mixing_schedule(docs_df.repartition(5), **options)
    )

    rows = schedule_df.orderBy("position", "source", "token_offset").collect()
    assert len({row.source for row in rows[: len(rows) // 10]}) == 3
    for source in set(sources):
        source_rows = [row for row in rows if row.source == source]
        end_offsets = [row.token_offset + row.n_tokens for row in source_rows]
        assert [row.token_offset for row in source_rows] == [0, *end_offsets[:-1]]
        assert abs(end_offsets[-1] - 3_000) <= 21 / 2
        count_by_doc_id = Counter(row.doc_id for row in source_rows)
        counts = [
            count_by_doc_id[doc_id]
            for doc_id, doc_source in enumerate(sources)
            if doc_source == source
        ]
        assert max(counts) - min(counts) <= 1
    first_epoch, second_epoch = (
        [row.block for row in rows if (row.source, row.epoch) == ("small", e)]
        for e in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_single_source_keeps_each_edge_case_row_once(spark):
    rows = [(1, None), (1, None), (None, ""), (2, "word " * 100_000), (3, "a b")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(mixed_df.collect()) == Counter(docs_df.collect())


def test_empty_input_returns_empty_schedule(spark):
    assert mixing_schedule(documents(spark, [])).isEmpty()


def test_source_mixture_query_balances_sources_without_python_udfs(spark, capsys):
    schedule_df = queries.source_mixture(spark, get_data_folder("sf0.01"))
    tokens = [
        total for _, total in schedule_df.groupBy("source").sum("n_tokens").collect()
    ]
    assert (
        -sum(n / sum(tokens) * math.log(n / sum(tokens), len(tokens)) for n in tokens)
        > 0.998
    )
    assert not uses_python_udf(schedule_df, capsys)
