"""Compute a bin-packing plan from a histogram of piece lengths.

Runtime depends on the capacity rather than the number of pieces: each combination of lengths is
applied as many times as their counts allow in a single step.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

Lengths = tuple[int, ...]


class Pattern(NamedTuple):
    """A layout of (length, copies) entries shared by `n_sequences` sequences."""

    contents: tuple[tuple[int, int], ...]
    n_sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Return packing patterns that use every piece in the histogram `counts` exactly once.

    In descending length order, fill the capacity left by each piece exactly, first with single
    pieces, then pairs, then triples. Pack the remainder with best-fit decreasing. Pairs and
    triples can exhaust the short pieces that best fit needs, so those passes are discarded if they
    increase the total number of sequences.
    """
    if not all(length is not None and 1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must lie between 1 and {capacity}")
    index = _ComplementIndex(counts)
    exact_fits = []
    plans = []
    for find_complements in (index.singles, index.pairs, index.triples):
        for length in reversed(list(index.left)):
            for complement in find_complements(capacity - length):
                if length not in index.left:
                    break
                if count := index.consume((length, *complement)):
                    exact_fits.append(
                        Pattern(tuple(Counter((length, *complement)).items()), count)
                    )
        plans.append(exact_fits + _best_fit_decreasing(index.left, capacity))
    return min(
        reversed(plans), key=lambda plan: sum(pattern.n_sequences for pattern in plan)
    )


class _ComplementIndex:
    """Tracks unpacked piece counts in `left` and indexes combinations of their lengths by sum.

    Pairs for a sum are cached on first lookup and pruned as pieces are consumed. Triples are
    generated from one length plus the pairs for the remaining sum, which avoids cubic memory use.
    """

    def __init__(self, counts: Mapping[int, int]):
        self.left = {
            length: counts[length] for length in sorted(counts) if counts[length]
        }
        self._pairs: dict[int, list[Lengths]] = {}

    def consume(self, lengths: Lengths) -> int:
        """Consume the combination as many times as the remaining pieces allow; return the count."""
        count = min(
            self.left.get(length, 0) // lengths.count(length) for length in lengths
        )
        for length in lengths if count else ():
            self.left[length] -= count
            if not self.left[length]:
                del self.left[length]
        return count

    def singles(self, total: int) -> list[Lengths]:
        return [(total,)] if total in self.left else []

    def pairs(self, total: int) -> list[Lengths]:
        """Return pairs summing to `total`, most balanced first so short pieces are used last."""
        all_pairs = (
            (longer, total - longer) for longer in range(-(-total // 2), total)
        )
        candidates = self._pairs.get(total, all_pairs)
        self._pairs[total] = [
            (a, b) for a, b in candidates if a in self.left and b in self.left
        ]
        return self._pairs[total]

    def triples(self, total: int) -> Iterator[Lengths]:
        for longest in range(-(-total // 3), total - 1):
            if longest in self.left:
                pairs = self.pairs(total - longest)
                yield from ((longest, *pair) for pair in pairs if pair[0] <= longest)


def _best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack with best-fit decreasing, updating sequences with identical contents in bulk."""
    bins: list[tuple[int, Pattern]] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            best_index = bisect_left(bins, (length,))
            fits = best_index < len(bins)
            free_space, pattern = (
                bins.pop(best_index) if fits else (capacity, Pattern((), remaining))
            )
            copies = min(free_space // length, remaining)
            n_used = min(pattern.n_sequences, remaining // copies)
            extended_pattern = Pattern((*pattern.contents, (length, copies)), n_used)
            insort(bins, (free_space - copies * length, extended_pattern))
            if fits and n_used < pattern.n_sequences:
                insort(
                    bins,
                    (
                        free_space,
                        Pattern(pattern.contents, pattern.n_sequences - n_used),
                    ),
                )
            remaining -= n_used * copies
    return [pattern for _, pattern in bins]
