"""Test text decoding and memory usage when reading files in Spark tasks."""

import tracemalloc

import pytest

from playtally.sources import files
from tests.builders import make_df, collect_as_dict

CHUNK_BYTES = 8 << 20


def test_task_buffers_one_chunk_at_a_time_without_decoding(
    spark, tmp_path, monkeypatch
):
    file_size = (tmp_path / "songs.csv").write_bytes(
        "a title that ends in a wide character,🎵\n".encode() * 700_000
    )
    chunks_df = make_df(
        spark,
        "object_key string, piece long",
        [("songs.csv", chunk_index) for chunk_index in range(4)],
    )
    monkeypatch.setattr(type(chunks_df), "mapInArrow", lambda _, func, schema: func)
    read_batches = files.read_pieces(chunks_df, str(tmp_path), CHUNK_BYTES)
    batches = chunks_df.toArrow().to_batches()
    tracemalloc.start()
    try:
        batch_sizes = list(
            map(
                lambda batch: sum(text.as_buffer().size for text in batch["content"]),
                read_batches(batches),
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sum(batch_sizes) == file_size
    assert peak_bytes < 2.5 * CHUNK_BYTES


# Synthetic invalid UTF-8: a bad byte, a surrogate, an overlong slash, an out-of-range code point, and a character split across files.
@pytest.mark.parametrize(
    "contents",
    [
        [b"a\xffb"],
        [b"\xed\xa0\x80"],
        [b"\xc0\xaf"],
        [b"\xf4\x90\x80\x80"],
        [b"a\xc3", b"\xa9b", b""],
    ],
)
def test_invalid_bytes_are_replaced_within_each_file(contents):
    assert files._to_string_array(contents).to_pylist() == [
        content.decode(errors="replace") for content in contents
    ]


@pytest.mark.parametrize("piece_bytes", [1, 4, 100])
def test_chunks_are_line_aligned_and_reconstruct_the_file(spark, tmp_path, piece_bytes):
    text = "a,b\n\né,a line longer than a piece\r\n🎵,no line end"
    num_chunks = -(-(tmp_path / "a.csv").write_bytes(text.encode()) // piece_bytes)
    chunks_df = make_df(
        spark,
        "object_key string, piece long",
        [("a.csv", chunk_index) for chunk_index in range(num_chunks)],
    )
    contents = collect_as_dict(
        files.read_pieces(chunks_df, str(tmp_path), piece_bytes), "piece", "content"
    )
    non_empty_chunks = [
        contents[chunk_index]
        for chunk_index in range(num_chunks)
        if contents[chunk_index]
    ]
    assert "".join(non_empty_chunks) == text
    assert all(chunk.endswith("\n") for chunk in non_empty_chunks[:-1])
