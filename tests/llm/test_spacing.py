"""Test that splitting texts into chunks does not change the pre-tokenizer output."""

from itertools import pairwise

import pyarrow as pa
import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from playtally.llm.byte_bpe import SPLIT_PATTERN
from playtally.llm.spacing import split_into_chunks, join_into_runs

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\u00a0",
    "'s",
    "'",
    "a",
    "A",
    " The",
    "7",
    "!",
    ".",
    ",",
    "é",
    "語",
]
TEXT_BATCHES = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=10).map("".join),
    min_size=1,
    max_size=8,
)


def pretokenize(texts: list[str]) -> list[str]:
    return [word for text in texts for word in regex.findall(SPLIT_PATTERN, text)]


@given(TEXT_BATCHES)
@example(["ends in spaces  ", "next", "", " \u00a0 ", "last"])
@settings(max_examples=500, deadline=None, database=None)
def test_chunking_preserves_pretokens_regardless_of_adjacent_texts(texts):
    chunks, offsets = split_into_chunks(pa.array(texts))
    decoded = [chunk.decode() for chunk in chunks.to_pylist()]
    assert [pretokenize(decoded[start:end]) for start, end in pairwise(offsets)] == [
        pretokenize([text]) for text in texts
    ]


@given(TEXT_BATCHES)
@settings(max_examples=500, deadline=None, database=None)
def test_joining_chunks_into_runs_preserves_pretokens(texts):
    unique_chunks = split_into_chunks(pa.array(texts))[0].dictionary
    assert pretokenize(join_into_runs(unique_chunks)) == pretokenize(
        [chunk.decode() for chunk in unique_chunks.to_pylist()]
    )
