"""Minimum bin slack packing (Gupta and Ho, 1999) over a histogram of item lengths.

Runtime depends on the capacity, which bounds the number of distinct lengths, rather than on the
number of items: each packing pattern is reused for as long as enough items remain.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping


def generate_bin_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (item counts by length) and the number of bins that use it.

    Each pattern starts with the longest remaining item (Fleszar and Hindi, 2002) and adds the items
    that minimize slack. Together, the patterns pack every item exactly once.
    """
    remaining = Counter({length: count for length, count in histogram.items() if count})
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        free_space = capacity - longest
        candidates = (
            lengths[i] for i in reversed(range(bisect_right(lengths, free_space)))
        )
        pattern = closest_subset_sum(
            ((n, remaining[n] - (n == longest)) for n in candidates), free_space
        )
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_bins


def closest_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter[int]:
    """Return the item counts by length with the largest total that fits in `capacity`.

    `length_counts` holds `(length, available)` pairs, and ties favour earlier lengths. Bit s of
    `reachable` is set if some subset sums to s. Binary splitting (chunks of 1, 2, 4 and so on)
    covers every possible count of a length in a few shifts.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, available in length_counts:
        history.append((length, reachable))
        usable = min(available, capacity // length)
        chunk_size = 1
        while usable > 0:
            reachable |= (
                reachable << (min(chunk_size, usable) * length)
            ) & capacity_mask
            usable -= chunk_size
            chunk_size *= 2
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not (prev_reachable >> total) & 1:
            selected[length] += 1
            total -= length
    return selected
