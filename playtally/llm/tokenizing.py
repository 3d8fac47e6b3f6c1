"""Tokenize texts with the `tokenizers` library, using a per-task cache to avoid re-encoding repeated words."""

import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from playtally.llm.arrays import binary_array, flat_bytes, lengths_to_offsets
from playtally.llm.corpus import limit_arrow_batch_size, sanitize_text
from playtally.llm.spacing import split_into_chunks, join_into_runs

# A task clears its word cache when it exceeds this size.
CACHE_BYTES = 32 << 20


def id_type(vocabulary_size: int) -> str:
    """Return the narrowest little-endian dtype (uint16 or uint32) that fits every token id."""
    return "<u2" if vocabulary_size <= 1 << 16 else "<u4"


def tokenize(
    docs: DataFrame, tokenizer_json: str, end_id: int, dtype: str
) -> DataFrame:
    """Return each document's `doc_id` and its token `ids`, terminated by `end_id` and packed as `dtype`.

    No special tokens are added, and special-token strings in the input are encoded as ordinary text.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each task has one core, and every extra tokenizer thread would hold its own memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = _WordCache(tokenizer) if _splits_before_spaces(tokenizer) else None
        for batch in batches:
            ids, offsets = (
                cache.encode(batch["text"])
                if cache
                else _encode(tokenizer, batch["text"].to_pylist())
            )
            terminated_ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
            packed_ids = binary_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield pa.record_batch([batch["doc_id"], packed_ids], ["doc_id", "ids"])

    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(encode_partition, "doc_id long, ids binary")


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Return whether encoding each word with its leading space gives the same ids as encoding the whole text."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(byte) is not None
            for byte in pre_tokenizers.ByteLevel.alphabet()
        )
    )


def _encode(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the token ids of all texts as a flat array, and each text's offset into it."""
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.int32
    )
    return ids, lengths_to_offsets([len(encoding) for encoding in encodings])


class _WordCache:
    """Per-task cache mapping words to token ids, for a byte-level tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        vocabulary = tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.words = pa.array([], pa.binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the same ids and offsets as `_encode`, tokenizing only uncached words."""
        if self.words.nbytes + self.ids.nbytes > CACHE_BYTES:
            self.words, self.ids = self.words[:0], self.ids[:0]
        words, text_offsets = split_into_chunks(texts)
        batch_indices = (
            pc.index_in(self.words, words.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(words.dictionary), -1)
        cache_indices[batch_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self.words) + np.arange(len(misses))
        self._learn(words.dictionary.take(misses))

        ids = self.ids.take(cache_indices).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[text_offsets]

    def _learn(self, words: pa.Array) -> None:
        """Encode new words in concatenated runs, split the ids per word using token byte lengths, and cache them."""
        ids, _ = _encode(self.tokenizer, join_into_runs(words))
        id_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]), flat_bytes(words)[1]
        )
        self.words = pa.concat_arrays([self.words, words])
        self.ids = pa.concat_arrays(
            [self.ids, pa.ListArray.from_arrays(id_offsets.astype(np.int32), ids)]
        )
