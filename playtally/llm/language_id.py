"""Word-level language identification that handles mixed-language text.

A linear-chain conditional random field (CRF) scores each word by its affixes, its byte n-grams and its frequency in
each language's lexicon, and each pair of adjacent words by a learned transition weight. Forward-backward gives every
word a probability per language, and the mean over a text's words is that language's share of the text.

Corpora are labelled by document, not by word, so the CRF is trained on concatenated pairs of excerpts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.arrays import (
    flat_bytes,
    concat_ranges,
    lengths_to_offsets,
    sliding_integers,
)
from playtally.llm.corpus import let, limit_arrow_batch_size, row_struct, sanitize_text
from playtally.llm.crf import forward_backward

UNDETERMINED = "und"

# Long texts are split into consecutive chains of this many words, each labelled like a sentence in a tagger.
CHAIN_WORDS = 256

# A lexicon word must occur at least once per this many characters of its language. A word and its separator take at
# least two characters, so a lexicon has at most half this many entries, regardless of corpus size.
CHARACTERS_PER_LEXICON_WORD = 200_000
MAX_LEXICON_WORD_LENGTH = 32

EXCERPT_WORDS = 48
TRAINING_STEPS = 150
CHAINS_PER_STEP = 96
LEARNING_RATE = 0.1
TRANSITION_LEARNING_RATE = 0.5

_WORD = r"\p{L}[\p{L}\p{M}]*"
_FEATURE_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Clip scores so that no word rules out a language entirely, which prevents underflow in forward-backward.
_SCORE_FLOOR = -30.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. `lexicon_bands` and `weights` have one row per language; `transitions` holds log potentials."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_bands: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hashed features of all words and the per-word offsets into them, for each feature template."""
        data, offsets = flat_bytes(pc.binary_join_element_wise("<", words, ">", ""))
        ngrams = sliding_integers(data, 4).copy()
        unit_offsets = np.arange(len(words) + 1)
        for bytes_left in (1, 2, 3):
            ngrams[offsets[1:] - bytes_left] &= np.uint32((1 << 8 * bytes_left) - 1)
        templates = []
        for size in (1, 2, 3, 4):
            mask = np.uint32((1 << 8 * size) - 1)
            suffix_starts = np.maximum(offsets[1:] - 1 - size, offsets[:-1])
            templates += [
                (ngrams[offsets[:-1] + 1] & mask, unit_offsets),
                (ngrams[suffix_starts] & mask, unit_offsets),
            ]
            if size in (2, 3):
                templates.append((ngrams & mask, offsets))
        lexicon_indices = (
            pc.index_in(words, self.lexicon).fill_null(len(self.lexicon)).to_numpy()
        )
        templates += [
            (bands[lexicon_indices].astype(np.uint32), unit_offsets)
            for bands in self.lexicon_bands
        ]
        for template_index, (values, feature_offsets) in enumerate(templates):
            hashed = (
                values * _HASH_MULTIPLIER + np.uint32(template_index + 1)
            ) * _HASH_MULTIPLIER
            yield (hashed >> 32 - _FEATURE_BITS).astype(np.intp), feature_offsets

    def infer(
        self, words: pa.DictionaryArray, chain_lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run `forward_backward` over `words`, scoring each distinct word only once."""
        scores = np.zeros((len(self.languages), len(words.dictionary)))
        for features, offsets in self.features(words.dictionary):
            for language, weights in enumerate(self.weights):
                feature_weights = weights[features]
                scores[language] += (
                    feature_weights
                    if len(feature_weights) == scores.shape[1]
                    else np.add.reduceat(feature_weights, offsets[:-1])
                )
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), _SCORE_FLOOR))
        return forward_backward(
            potentials.take(words.indices, axis=1),
            np.exp(self.transitions),
            chain_lengths,
        )

    def word_probabilities(self, texts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language probabilities of every word in `texts`, and each text's word offset."""
        offsets = lengths_to_offsets(pc.list_value_length(texts).to_numpy())
        positions = concat_ranges(np.zeros(len(texts), np.int64), np.diff(offsets))
        chain_lengths = np.diff(
            np.flatnonzero(positions % CHAIN_WORDS == 0), append=offsets[-1]
        )
        return (
            self.infer(texts.flatten().dictionary_encode(), chain_lengths)[0],
            offsets,
        )


def fit_language_model(
    docs: DataFrame, *, sample_documents: int = 8000, seed: int = 0
) -> LanguageModel:
    """Fit a model on the rows that have a non-null `lang` and at least one letter in `text`.

    Lexicons are built from all of these rows. Weights are trained on one excerpt from each of at most
    `sample_documents` documents, sampled evenly across languages. If no rows qualify, the only language is `und`.
    """
    labelled = docs.select(sanitize_text().alias("text"), "lang").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    language_stats = sorted(
        labelled.groupBy("lang")
        .agg(F.count("*"), F.sum(F.length("text") + 1))
        .collect()
    )
    languages, doc_counts, char_counts = map(
        list, zip(*(language_stats or [(UNDETERMINED, 0, 0)]))
    )
    label = F.array_position(F.lit(languages), F.col("lang")) - 1
    labelled = labelled.select("text", label.cast("int").alias("label"))

    weights = np.zeros((len(languages), 1 << _FEATURE_BITS), np.float32)
    model = LanguageModel(
        languages,
        *_build_lexicons(labelled, char_counts),
        weights,
        np.zeros((len(languages),) * 2),
    )
    excerpts = _sample_excerpts(labelled, doc_counts, sample_documents, seed)
    if len(excerpts):
        _train(
            model,
            excerpts["words"].combine_chunks(),
            excerpts["label"].to_numpy(),
            np.random.default_rng(seed),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_shares` (a map of language to word share), `lang_pred` (the top language) and `score` (its share).

    Existing columns with these names are replaced. Only `text` is read. Text that is null or has no letters is
    labelled `und` with score 0. Ties are broken alphabetically.
    """
    shares = F.map_values("lang_shares")
    top_language = F.get(
        F.lit(model.languages),
        (F.array_position(shares, F.col("score")) - 1).cast("int"),
    )
    return (
        docs.withColumn(
            "lang_shares",
            F.map_from_arrays(
                F.lit(model.languages), _predict_language_shares(docs, model)
            ),
        )
        .withColumn("score", F.array_max(shares))
        .withColumn(
            "lang_pred",
            F.when(F.col("score") > 0, top_language).otherwise(UNDETERMINED),
        )
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per word: `doc_id`, `position`, the lowercased `word`, its predicted `lang` and `probability`."""
    broadcast_model = _broadcast_model(docs, model)

    @F.arrow_udf("array<struct<word: string, lang: string, probability: double>>")
    def predict_labels(texts: pa.Array) -> pa.Array:
        model = LanguageModel(**broadcast_model.value)
        probabilities, offsets = model.word_probabilities(texts)
        fields = [
            texts.flatten(),
            pa.array(model.languages).take(probabilities.argmax(0)),
            probabilities.max(0),
        ]
        words = pa.StructArray.from_arrays(fields, ["word", "lang", "probability"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), words)

    words = docs.select(
        "doc_id",
        F.posexplode(predict_labels(_extract_words())).alias("position", "labelled"),
    )
    return words.select("doc_id", "position", "labelled.*")


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter `docs` to rows predicted as one of `languages` (default: any) with a score of at least `min_score`.

    Rows whose text has no letters are dropped. Matching rows are returned unchanged.
    """
    predictions = identify_languages(docs.select(row_struct(docs), "text"), model)
    is_accepted = F.col("lang_pred").isin(languages or model.languages) & (
        F.col("score") >= min_score
    )
    # Avoid a plain filter on `score`: predicate pushdown would run the model once per reference to the column.
    return predictions.select(
        F.inline(F.when(is_accepted & _has_letter(), F.array("row")))
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text()), F.lit(_WORD), 0)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _broadcast_model(docs: DataFrame, model: LanguageModel):
    """Limit the Arrow batch size and broadcast the model's fields, whose size is bounded by the language count."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.sparkSession.sparkContext.broadcast(vars(model))


def _predict_language_shares(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = _broadcast_model(docs, model)

    @F.arrow_udf("array<double>")
    def language_shares(texts: pa.Array) -> pa.Array:
        probabilities, offsets = LanguageModel(
            **broadcast_model.value
        ).word_probabilities(texts)
        counts = np.diff(offsets)
        shares = np.zeros((len(texts), len(probabilities)))
        shares[counts > 0] = (
            np.add.reduceat(probabilities, offsets[:-1][counts > 0], axis=1)
            / counts[counts > 0]
        ).T
        row_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(probabilities)
        return pa.ListArray.from_arrays(row_offsets, shares.round(6).ravel())

    return language_shares(_extract_words())


def _build_lexicons(
    labelled: DataFrame, char_counts: list[int]
) -> tuple[pa.Array, np.ndarray]:
    """Return the frequent words and their frequency band in each language.

    Band 0 marks a word absent from a language's lexicon. The last column is for out-of-vocabulary words.
    """
    frequency = (
        F.col("count")
        * CHARACTERS_PER_LEXICON_WORD
        / F.lit(char_counts)[F.col("label")]
    )
    frequent_words = (
        labelled.select("label", F.explode(_extract_words()).alias("word"))
        .groupBy("label", "word")
        .count()
        .filter(
            (frequency >= 1)
            & (F.col("count") > 2)
            & (F.length("word") <= MAX_LEXICON_WORD_LENGTH)
        )
        .select("label", "word", (F.log(4.0, frequency).cast("int") + 1).alias("band"))
        .toArrow()
    )
    words = frequent_words["word"].combine_chunks().dictionary_encode()
    bands = np.zeros((len(char_counts), len(words.dictionary) + 1), np.uint8)
    bands[frequent_words["label"].to_numpy(), words.indices.to_numpy()] = (
        frequent_words["band"].to_numpy()
    )
    return words.dictionary, bands


def _sample_excerpts(
    labelled: DataFrame, doc_counts: list[int], limit: int, seed: int
) -> pa.Table:
    """Sample one excerpt from each of at most `limit` texts, choosing both by text hash, not by id or row order."""
    text_hash = F.pmod(F.xxhash64(F.lit(seed), "text"), 1 << 62)
    approx_rank_in_language = text_hash / (1 << 62) * F.lit(doc_counts)[F.col("label")]

    def slice_excerpt(words: Column) -> Column:
        start = text_hash % F.greatest(F.size(words) - EXCERPT_WORDS + 1, F.lit(1))
        return F.slice(words, start.cast("int") + 1, EXCERPT_WORDS)

    sampled = labelled.withColumn("place", approx_rank_in_language).filter(
        F.col("place") < limit
    )
    excerpts = sampled.select(
        "place", "label", let(_extract_words(), slice_excerpt).alias("words")
    )
    return excerpts.orderBy("place", "label").limit(limit).toArrow()


def _train(
    model: LanguageModel,
    excerpts: pa.ListArray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train `model` in place with Adagrad, maximizing the likelihood of chains made of two random excerpt slices."""
    all_words = excerpts.flatten()
    sizes = pc.list_value_length(excerpts).to_numpy()
    starts = lengths_to_offsets(sizes)
    parameters = [
        (model.weights, LEARNING_RATE),
        (model.transitions, TRANSITION_LEARNING_RATE),
    ]
    accumulators = [np.full_like(param, 1.0) for param, _ in parameters]
    for _ in range(TRAINING_STEPS):
        batch = rng.integers(len(sizes), size=2 * CHAINS_PER_STEP)
        lengths = rng.integers(1, sizes[batch] + 1)
        positions = concat_ranges(
            starts[batch] + rng.integers(sizes[batch] - lengths + 1), lengths
        )
        words, true_labels = all_words.take(positions).dictionary_encode(), np.repeat(
            labels[batch], lengths
        )
        probabilities, expected_transitions = model.infer(
            words, lengths[::2] + lengths[1::2]
        )

        transition_gradient = -expected_transitions
        np.add.at(transition_gradient, (labels[batch], labels[batch]), lengths - 1)
        np.add.at(transition_gradient, (labels[batch[::2]], labels[batch[1::2]]), 1)
        features, feature_offsets = zip(*model.features(words.dictionary))
        features = np.concatenate(features)
        word_ids = np.concatenate(
            [
                np.repeat(np.arange(len(words.dictionary)), np.diff(offsets))
                for offsets in feature_offsets
            ]
        )
        weight_gradient = np.empty_like(model.weights)
        for language, marginals in enumerate(probabilities):
            errors = np.bincount(words.indices, (true_labels == language) - marginals)
            weight_gradient[language] = np.bincount(
                features, errors[word_ids], model.weights.shape[1]
            )

        for (param, lr), gradient, accumulator in zip(
            parameters, (weight_gradient, transition_gradient), accumulators
        ):
            accumulator += gradient**2
            param += lr * gradient / np.sqrt(accumulator)
