"""Length-limited canonical Huffman coding for in-memory symbol arrays within a single task."""

import numpy as np

from playtally.llm.arrays import lengths_to_offsets

# Bounds the decoding table, which has 2^n entries for a maximum code length of n bits.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` using package-merge. Unused symbols get length 0."""
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"Cannot code {len(used_symbols)} symbols with a limit of {max_bits} bits"
        )
    lengths = np.zeros(len(counts), np.uint8)
    if len(used_symbols) < 2:
        lengths[used_symbols] = 1
        return lengths

    symbols_by_count = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        packages = weights[: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([counts[symbols_by_count], packages])
        order = np.argsort(merged, kind="stable")
        weights = merged[order]
        leaf_masks.append(order < len(used_symbols))
    num_selected = 2 * len(used_symbols) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[symbols_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


class CanonicalCode:
    """A canonical Huffman code built from code lengths. Codes are assigned in order of length, then symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.longest = max(int(lengths.max(initial=0)), 1)
        used_symbols = np.flatnonzero(lengths)
        symbols = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        entry_counts = 1 << (self.longest - lengths[symbols].astype(np.int64))
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[symbols] = lengths_to_offsets(entry_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.longest)
        self.table_symbols = np.repeat(symbols.astype("<u4"), entry_counts)
        self.table_lengths = np.repeat(lengths[symbols].astype(np.uint8), entry_counts)

    def encode(self, symbols: np.ndarray, block_size: int) -> tuple[bytes, np.ndarray]:
        """Encode a non-empty symbol array, MSB first. Return the payload and the bit offset of each block."""
        symbols = symbols.astype(np.intp)
        lengths = self.lengths[symbols]
        bit_offsets = np.cumsum(lengths) - lengths
        # Align each code in a 64-bit window beginning at the 32-bit word where the code starts.
        # At least one code starts in every word.
        aligned_codes = self.left_aligned[symbols] >> (bit_offsets & 31)
        first_in_word = np.searchsorted(
            bit_offsets, np.arange(0, int(bit_offsets[-1]) + 1, 32, dtype=np.uint64)
        )
        word_pairs = np.bitwise_or.reduceat(aligned_codes, first_in_word)
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[::block_size].astype(np.int64)

    def decode(
        self, payload: bytes, block_offsets: np.ndarray, block_size: int, count: int
    ) -> np.ndarray:
        """Decode the first `count` symbols from the blocks at the given bit offsets, vectorized across blocks."""
        num_steps = min(block_size, count)
        words = np.frombuffer(payload + bytes(4 * num_steps + 4), ">u4").astype(
            np.uint64
        )
        word_pairs = words[:-1] << 32 | words[1:]
        bit_offsets = block_offsets.astype(np.int64)
        symbols = np.empty((num_steps, len(bit_offsets)), "<u4")
        for step in range(num_steps):
            lookahead = word_pairs[bit_offsets >> 5] << (bit_offsets & 31).view(
                np.uint64
            )
            table_indices = (lookahead >> 64 - self.longest).view(np.int64)
            symbols[step] = self.table_symbols[table_indices]
            bit_offsets += self.table_lengths[table_indices]
        return symbols.T.ravel()[:count]
