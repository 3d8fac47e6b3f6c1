"""Test forward-backward against brute-force enumeration, and the fitted CRF on held-out and code-switched texts."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from playtally.llm import queries
from playtally.llm.crf import forward_backward
from playtally.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_languages,
    label_words,
)
from tests.builders import row_counts, collect_as_dict, collect_row_counts
from tests.cross_check import get_data_folder
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    exported,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (None, generate_text(rng, 60, language), language)
        for language in SYLLABLES
        for _ in range(30)
    ]
    rows += [(1, None, "north"), (2, "123", "digits"), (3, "unlabelled", None), rows[0]]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows)), sample_documents=60
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 1, 5, 3])
    potentials = rng.random((3, lengths.sum()))
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        weights = [
            potentials[path, positions].prod() * transitions[path[:-1], path[1:]].prod()
            for path in paths
        ]
        for path, probability in zip(paths, np.array(weights) / sum(weights)):
            marginals[path, positions] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    actual = forward_backward(potentials, transitions, lengths)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_labels_code_switched_text_per_word(spark, model):
    rng = random.Random(2)
    true_labels = [
        language for language in rng.choices(list(SYLLABLES), k=60) for _ in range(10)
    ]
    text = " ".join(generate_text(rng, 1, language) for language in true_labels)
    predicted = collect_as_dict(
        label_words(documents(spark, [text, None]), model), "position", "lang"
    )
    assert (
        np.mean(
            [
                predicted[position] == language
                for position, language in enumerate(true_labels)
            ]
        )
        > 0.97
    )


def test_learned_transitions_label_unknown_word_from_context(spark, model):
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 8, language)} 語 {generate_text(rng, 8, language)}"
        for language in SYLLABLES
    ]
    unknown_words_df = label_words(documents(spark, texts), model).filter("word = '語'")
    assert collect_as_dict(unknown_words_df, "doc_id", "lang") == dict(
        enumerate(SYLLABLES)
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_scores_full_text_and_marks_texts_without_letters_undetermined(spark, model):
    rng = random.Random(4)
    texts = [
        None,
        "",
        "12 -- 3",
        f"{generate_text(rng, 20_000, 'east')} {generate_text(rng, 60_000, 'south')}",
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, texts)), model
    )
    assert collect_as_dict(predictions_df, "doc_id", "lang_pred") == {
        0: "und",
        1: "und",
        2: "und",
        3: "south",
    }
    assert collect_as_dict(predictions_df, "doc_id", "score") == pytest.approx(
        {0: 0, 1: 0, 2: 0, 3: 0.75}, abs=0.01
    )


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    rng = random.Random(5)
    north = generate_text(rng, 30)
    mixed = " ".join(generate_text(rng, 30, language) for language in SYLLABLES)
    rows = [
        (1, north, "east"),
        (1, north, "east"),
        (None, north),
        (2, mixed),
        (3, None),
        (4, generate_text(rng, 9, "east")),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = keep_languages(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_row_counts(filtered_df, "doc_id", "score") == row_counts(
        *[(doc_id, "my score") for doc_id in (1, 1, None, 4)]
    )
    assert collect_row_counts(
        keep_languages(docs_df, model, languages=["east"]), "doc_id"
    ) == row_counts((4,))


def test_empty_model_predicts_undetermined_and_keeps_rows_with_text(spark):
    empty_model = fit_language_model(documents(spark, []))
    docs_df = documents(spark, ["some words", None])
    assert collect_row_counts(
        identify_languages(docs_df, empty_model), "lang_pred"
    ) == row_counts(("und",), ("und",))
    assert collect_row_counts(
        keep_languages(docs_df, empty_model), "doc_id"
    ) == row_counts((0,))
    assert identify_languages(documents(spark, []), empty_model).isEmpty()


def test_predicted_languages_query_is_accurate_on_held_out_documents(spark):
    true_labels = {
        row["doc_id"]: row["lang"] for row in exported("documents", "sf0.01")
    }
    held_out_df = queries.predicted_languages(spark, get_data_folder("sf0.01")).filter(
        "held_out"
    )
    predicted = collect_as_dict(held_out_df, "doc_id", "lang_pred")
    assert len(predicted) > 150
    assert (
        np.mean(
            [language == true_labels[doc_id] for doc_id, language in predicted.items()]
        )
        > 0.97
    )
