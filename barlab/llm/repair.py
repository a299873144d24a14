"""Re-Pair grammar compression of token ids, with random access (Larsson and Moffat, 2000).

Frequent pairs of adjacent symbols are repeatedly replaced by new symbols. The original algorithm replaces
one pair at a time. Here each pass replaces every pair that is locally the most frequent, which takes
about ten vectorized passes instead of one step per rule.
"""

from dataclasses import dataclass

import numpy as np

from barlab.llm.batches import lengths_to_offsets

# A rule is stored as three numbers, so a pair must occur at least four times to save space.
MIN_COUNT = 4
MIN_GAIN = 0.002


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair grammar. Symbol ``s`` maps to the token ``terminals[s]``, or to a rule if it is a nonterminal.

    ``rules`` holds one pair of symbols per rule, and ``lengths`` each rule's expanded length in tokens.
    ``sequence`` expands to the full token sequence.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def tokens(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Return the tokens in ``[start, stop)``, expanding only the symbols that overlap that range."""
        n_terminals = len(self.terminals)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        offsets = lengths_to_offsets(lengths[self.sequence])
        start = max(start, 0)
        stop = offsets[-1] if stop is None else min(stop, offsets[-1])
        if start >= stop:
            return np.zeros(0, np.uint32)
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        symbols = self.sequence[first:end].astype(np.int64)
        positions = offsets[first:end] - offsets[first]
        left, right = np.ascontiguousarray(self.rules.T, np.int64)
        expanded = np.empty(offsets[end] - offsets[first], np.int64)
        while len(symbols):
            expanded[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= n_terminals)
            rule_ids = symbols[nonterminal_indices] - n_terminals
            positions = positions[nonterminal_indices]
            symbols = np.concatenate([left[rule_ids], right[rule_ids]])
            positions = np.concatenate(
                [positions, positions + lengths[symbols[: len(rule_ids)]]]
            )
        return self.terminals.astype(np.uint32)[
            expanded[start - offsets[first] : stop - offsets[first]]
        ]


def compress(
    tokens: np.ndarray, min_count: int = MIN_COUNT, min_gain: float = MIN_GAIN
) -> Grammar:
    """Merge pairs occurring at least ``min_count`` times until a pass's relative saving is at most ``min_gain``."""
    is_used = np.bincount(tokens) > 0
    terminals = np.flatnonzero(is_used)
    # The array is not compacted between passes: each symbol is stored at both ends of its token span.
    symbols = (np.cumsum(is_used, dtype=np.int32) - 1).take(tokens)
    is_symbol_start = np.ones(len(tokens), bool)
    sequence_length = len(tokens)
    rules = [np.zeros((0, 2), np.int64)]
    lengths = np.ones(len(terminals), np.int64)
    # Position i is the boundary after token i. Merging symbols on either side never makes the pair across it
    # more frequent, so positions with an infrequent pair are pruned permanently.
    positions = np.arange(max(len(tokens) - 1, 0))
    while True:
        positions, pair_ids, pairs = _frequent_pairs(
            symbols, positions, len(lengths), min_count
        )
        left_lengths, right_lengths = lengths[pairs.T]
        selected = _select_non_overlapping_pairs(
            pair_ids, np.diff(positions) == right_lengths.take(pair_ids[:-1])
        )
        selected_pair_ids = pair_ids.take(selected)
        meets_min_count = (
            np.bincount(selected_pair_ids, minlength=len(pairs)) >= min_count
        )
        selected = selected.compress(meets_min_count.take(selected_pair_ids))

        merge_positions = positions.take(selected)
        merge_pair_ids = pair_ids.take(selected).astype(np.intp)
        new_symbols = (
            len(lengths) - 1 + np.cumsum(meets_min_count, dtype=np.int32)
        ).take(merge_pair_ids)
        symbols[merge_positions - (left_lengths - 1).take(merge_pair_ids)] = symbols[
            merge_positions + right_lengths.take(merge_pair_ids)
        ] = new_symbols
        is_symbol_start[1:][merge_positions] = False
        rules.append(pairs[meets_min_count])
        lengths = np.concatenate(
            [lengths, (left_lengths + right_lengths)[meets_min_count]]
        )
        sequence_length -= len(selected)
        if len(selected) <= min_gain * sequence_length:
            sequence = symbols.compress(is_symbol_start).astype(np.int64)
            return Grammar(
                terminals, np.concatenate(rules), lengths[len(terminals) :], sequence
            )
        positions[selected] = -1
        positions = positions.compress(positions >= 0)


def _frequent_pairs(
    symbols: np.ndarray, places: np.ndarray, n_symbols: int, min_count: int
):
    """Return the ordered positions of frequent pairs, the pair id at each, and the pairs by ascending frequency."""
    symbol_bits = n_symbols.bit_length()
    index_bits = len(places).bit_length()
    if 2 * symbol_bits + index_bits > 63:
        raise ValueError("Too many tokens for one grammar")
    packed = symbols.take(places).astype(np.int64)
    packed <<= symbol_bits
    packed |= symbols[1:].take(places)
    packed <<= index_bits
    packed |= np.arange(len(places))
    packed.sort()
    keys = packed >> index_bits
    group_starts = np.flatnonzero(
        np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]])
    )
    counts = np.diff(group_starts, append=len(keys))
    frequent_groups = np.flatnonzero(counts >= min_count)
    keys = keys[group_starts[frequent_groups]]
    # Break ties by hash. With id order, a repeated run of increasing ids would merge only one pair per pass.
    order = np.argsort(
        counts[frequent_groups] << 32 | (keys * 0x2545F4914F6CDD1D >> 32) & (2**32 - 1),
        kind="stable",
    )
    priority = np.full(len(counts), -1, np.int32)
    priority[frequent_groups[order]] = np.arange(len(order))
    packed &= 2**index_bits - 1
    pair_ids = np.empty(len(places), np.int32)
    pair_ids[packed] = np.repeat(priority, counts)
    frequent_indices = np.flatnonzero(pair_ids >= 0)
    return (
        places.take(frequent_indices),
        pair_ids.take(frequent_indices),
        np.stack(np.divmod(keys[order], 2**symbol_bits), axis=1),
    )


def _select_non_overlapping_pairs(
    pair_ids: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that do not overlap a more frequent pair. Input must be in position order."""
    is_selected = np.ones(len(pair_ids), bool)
    is_selected[:-1] = ~(overlaps_next & (pair_ids[:-1] < pair_ids[1:]))
    is_selected[1:] &= ~(overlaps_next & (pair_ids[:-1] > pair_ids[1:]))
    # Adjacent pairs tie only within a run of the same symbol; select every other pair in the run.
    tie_indices = np.flatnonzero(overlaps_next & is_selected[:-1] & is_selected[1:]) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(tie_indices, prepend=-1) > 1, tie_indices, 0)
    )
    is_selected[tie_indices[(tie_indices - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_selected)
