"""Batched forward-backward algorithm for linear-chain CRFs."""

import numpy as np

from playtally.llm.arrays import concat_ranges, lengths_to_offsets


def forward_backward(
    potentials: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the marginal probability of each label at each position, and the expected transition counts.

    `potentials` has one row per label and one column per position, concatenating sequences of the given positive
    `lengths`. `transitions[a, b]` is the potential of label b directly following a. Sequences are sorted by descending
    length, so those active at a step are a prefix of the previous step's, and each step is one matrix product.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    sequence_indices = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
    positions = lengths_to_offsets(lengths)[longest_first][
        sequence_indices
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
    emissions_by_step = np.split(
        potentials.take(positions, axis=1),
        lengths_to_offsets(batch_sizes)[1:-1],
        axis=1,
    )

    beliefs = []
    for emissions in emissions_by_step:
        belief = (
            emissions * (transitions.T @ beliefs[-1][:, : emissions.shape[1]])
            if beliefs
            else emissions
        )
        beliefs.append(belief / belief.sum(axis=0))

    # Backward pass: smooth each belief using the ratio of the next position's posterior to its forward prediction.
    expected_counts = np.zeros_like(transitions)
    for step in range(len(beliefs) - 1, 0, -1):
        prev_belief = beliefs[step - 1][:, : batch_sizes[step]]
        posterior_ratio = beliefs[step] / (transitions.T @ prev_belief)
        expected_counts += prev_belief @ posterior_ratio.T
        prev_belief *= transitions @ posterior_ratio

    packed_indices = np.empty_like(positions)
    packed_indices[positions] = np.arange(len(positions))
    return (
        np.concatenate(beliefs, axis=1).take(packed_indices, axis=1),
        expected_counts * transitions,
    )
