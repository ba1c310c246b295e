"""Find maximal repeats in one bucket of suffixes using an enhanced suffix array and its LCP interval tree."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

# Sentinel left context for a suffix at the start of its text, or an interval whose preceding bytes differ.
LEFT_DIVERSE = -1

Suffix = tuple[bytes, int, int]
"""A tuple of (suffix bytes, preceding byte, caller-assigned id)."""


def common_prefix_length(a: bytes, b: bytes) -> int:
    length = min(len(a), len(b))
    diff_bits = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def maximal_lcp_intervals(
    suffixes: Sequence[Suffix], min_length: int
) -> Iterator[tuple[int, list[Suffix]]]:
    """Yield the length of each maximal repeat of at least ``min_length`` bytes, and the suffixes that start with it.

    Makes one pass over the sorted suffixes, their longest common prefix (LCP) lengths and their
    preceding bytes, keeping a stack of open intervals. A closed interval is right-maximal. It is also
    left-maximal if its suffixes have different preceding bytes, which is propagated up from its
    child intervals.
    """
    suffix_array = sorted(suffixes)
    lcp_array = [common_prefix_length(a[0], b[0]) for a, b in pairwise(suffix_array)]
    stack = [[0, 0, LEFT_DIVERSE]]
    for rank, lcp in enumerate([*lcp_array, 0][: len(suffix_array)]):
        start, left_byte = rank, suffix_array[rank][1]
        while stack[-1][0] > lcp:
            length, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else LEFT_DIVERSE
            if left_byte == LEFT_DIVERSE and length >= min_length:
                yield length, suffix_array[start : rank + 1]
        if stack[-1][0] < lcp:
            stack.append([lcp, start, left_byte])
        elif stack[-1][2] != left_byte:
            stack[-1][2] = LEFT_DIVERSE


def find_branching_suffixes(fragments: Sequence[tuple[bytes, int]]) -> list[Suffix]:
    """Return the suffixes where a maximal repeat can start, given fragments paired with the offset of a shared seed.

    Scanning left from the seed, a repeat starts where two fragments diverge or one of them ends. Each
    such distance is the LCP of two adjacent entries in the sorted, reversed left contexts. At any other
    distance, equal suffixes have the same preceding byte and can be omitted from the suffix array.
    """
    left_contexts = sorted(text[:seed_offset][::-1] for text, seed_offset in fragments)
    distances = {common_prefix_length(a, b) for a, b in pairwise(left_contexts)}
    return [
        (text[start:], text[start - 1] if start else LEFT_DIVERSE, fragment_id)
        for fragment_id, (text, seed_offset) in enumerate(fragments)
        for start in (seed_offset - distance for distance in distances)
        if start >= 0
    ]
