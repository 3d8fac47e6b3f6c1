"""Find long repeated substrings in one task's block of byte strings using the Burrows-Wheeler transform (BWT).

The longest common prefix (LCP) array is computed from the BWT alone, in increasing order of length, by extending
suffix-array intervals backwards (Beller, Gog, Ohlebusch and Schnattinger, 2013). The search stops at the minimum
match length: adjacent suffixes that are still unresolved share a prefix at least that long.
"""

from collections.abc import Sequence

import numpy as np

from playtally.llm.arrays import concat_ranges, lengths_to_offsets

# The sort key must fit two ranks and a position into 64 bits.
MAX_BLOCK_SIZE = (1 << 21) - 257

# Window kinds within a block: unique, first occurrence of a duplicate, or later occurrence.
ALONE, FIRST, REPEATED = 1, 2, 3


def find_window_runs(
    strings: Sequence[bytes],
    copy_counts: Sequence[int],
    mark_first: Sequence[bool],
    window_size: int,
) -> tuple[np.ndarray, ...]:
    """Find runs of `window_size`-byte windows of the same kind and return their string indices, starts, ends and kinds.

    `copy_counts` gives each string's multiplicity. Where a string's `mark_first` is false, first occurrences of
    duplicate windows are labelled `REPEATED` instead of `FIRST`.
    """
    sizes = np.array([len(string) + 1 for string in strings])
    offsets = lengths_to_offsets(sizes)
    # Terminate each string with a unique sentinel so that matches cannot cross string boundaries.
    symbols = np.frombuffer(b"\0".join([*strings, b""]), np.uint8).astype(
        np.int64
    ) + len(strings)
    symbols[offsets[1:] - 1] = np.arange(len(strings))

    suffixes = suffix_array(symbols, window_size)
    is_interval_start = lcp_array(symbols[suffixes - 1], window_size)[:-1] < window_size
    interval_starts = np.flatnonzero(is_interval_start)
    is_repeated = (
        np.add.reduceat(np.repeat(copy_counts, sizes)[suffixes], interval_starts) > 1
    )
    kinds = np.empty(len(symbols), np.int8)
    kinds[suffixes] = np.where(is_repeated, REPEATED, ALONE)[
        np.cumsum(is_interval_start) - 1
    ]
    first_occurrences = np.minimum.reduceat(suffixes, interval_starts)[is_repeated]
    kinds[first_occurrences[np.repeat(mark_first, sizes)[first_occurrences]]] = FIRST
    kinds[np.arange(len(symbols)) + window_size >= np.repeat(offsets[1:], sizes)] = 0

    run_bounds = np.flatnonzero(np.diff(kinds, prepend=0))
    runs = np.flatnonzero(kinds[run_bounds])
    first_pos = run_bounds[runs]
    last_pos = run_bounds[runs + 1] - 1
    string_ids = np.searchsorted(offsets, first_pos, "right") - 1
    return (
        string_ids,
        first_pos - offsets[string_ids],
        last_pos + window_size - offsets[string_ids],
        kinds[first_pos],
    )


def suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorting on at least the first `depth` symbols of each suffix."""
    count = len(symbols)
    if count > MAX_BLOCK_SIZE:
        raise ValueError(f"A block holds at most {MAX_BLOCK_SIZE} symbols")
    position_bits = count.bit_length()
    positions = np.arange(count)
    ranks, prefix_length = symbols + 1, 1
    while True:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffixes = keys & (1 << position_bits) - 1
        prefix_length *= ranks_per_key
        if prefix_length >= depth:
            return suffixes
        keys >>= position_bits
        ranks[suffixes] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Compute each sorted suffix's LCP with its predecessor, capped at `max_lcp`, followed by a trailing 0.

    The interval of a substring of length n + 1 ends where the LCP is at most n. Intervals are visited by increasing
    substring length, so the first to end at a position determines its LCP, and only those intervals need extending.
    """
    count = len(bwt)
    order = np.sort(bwt * count + np.arange(count)) % count
    last_to_first = np.empty(count, np.int64)
    last_to_first[order] = np.arange(count)

    # Extend each interval through the BWT runs it overlaps, since repetitive text has few runs.
    is_run_start = np.concatenate([[True], bwt[1:] != bwt[:-1]])
    run_ids = np.cumsum(is_run_start) - 1
    run_starts = np.append(np.flatnonzero(is_run_start), count)
    runs_by_symbol = run_ids[order[is_run_start[order]]]
    same_symbol_idx = np.flatnonzero(np.diff(bwt[run_starts[runs_by_symbol]]) == 0)
    prev_run_end = np.zeros(len(runs_by_symbol), np.int64)
    next_run_start = np.full(len(runs_by_symbol), count)
    prev_run_end[runs_by_symbol[same_symbol_idx + 1]] = run_starts[
        runs_by_symbol[same_symbol_idx] + 1
    ]
    next_run_start[runs_by_symbol[same_symbol_idx]] = run_starts[
        runs_by_symbol[same_symbol_idx + 1]
    ]

    bounds = np.concatenate([[0], np.flatnonzero(np.diff(bwt[order])) + 1, [count]])
    lcp = np.full(count + 1, max_lcp, np.int32)
    lcp[bounds] = 0
    starts, ends = bounds[:-1], bounds[1:]
    for prefix_length in range(1, max_lcp):
        if len(starts) == 0:
            break
        first_runs = run_ids[starts]
        run_counts = run_ids[ends - 1] - first_runs + 1
        runs = concat_ranges(first_runs, run_counts)
        starts = np.repeat(starts, run_counts)
        ends = np.repeat(ends, run_counts)
        first_pos = np.maximum(run_starts[runs], starts)[prev_run_end[runs] <= starts]
        last_pos = (
            np.minimum(run_starts[runs + 1], ends)[next_run_start[runs] >= ends] - 1
        )
        # The extended intervals are disjoint, so sorting starts and ends independently pairs them correctly.
        starts = np.sort(last_to_first[first_pos])
        ends = np.sort(last_to_first[last_pos]) + 1
        is_new = lcp[ends] == max_lcp
        starts, ends = starts[is_new], ends[is_new]
        lcp[ends] = prefix_length
    return lcp
