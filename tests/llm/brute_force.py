"""Brute-force reference implementations of the corpus operators."""

import os
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import combinations, groupby

import regex
from tokenizers import Tokenizer


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def find_repeated_positions(
    sequences: Mapping[int, Sequence], window: int
) -> dict[int, set[int]]:
    seen = set()
    repeated_positions = {doc_id: set() for doc_id in sequences}
    for doc_id, items in sorted(sequences.items()):
        for start in range(len(items) - window + 1):
            if items[start : start + window] in seen:
                repeated_positions[doc_id].update(range(start, start + window))
            seen.add(items[start : start + window])
    return repeated_positions


def spans_of(positions: set[int]) -> list[tuple[int, int]]:
    runs = (
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    )
    return [(run[0][1], len(run)) for run in runs]


def maximal_strings(
    texts: Mapping[int, bytes], min_length: int
) -> dict[bytes, list[tuple[int, int]]]:
    substring_index = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for start, end in combinations(range(len(text) + 1), 2):
            if end - start >= min_length:
                substring_index[text[start:end]].append((doc_id, start))

    def is_extendable(occurrences: list[tuple[int, int]], offset: int) -> bool:
        adjacent_bytes = {
            texts[doc_id][max(start + offset, 0) : start + offset + 1]
            for doc_id, start in occurrences
        }
        return len(adjacent_bytes) == 1 and adjacent_bytes != {b""}

    return {
        substring: occurrences
        for substring, occurrences in substring_index.items()
        if len(occurrences) > 1
        and not is_extendable(occurrences, -1)
        and not is_extendable(occurrences, len(substring))
    }


def shingle_set(text: str | None, size: int) -> set:
    words = tuple(word.lower() for word in words_of(text))
    return {
        words[start : start + size]
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    }


def jaccard_links(
    shingle_sets: Mapping[int, set], threshold: float
) -> list[tuple[int, int]]:
    return [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(sorted(shingle_sets.items()), 2)
        if a
        and b
        and Fraction(len(a & b), len(a) + len(b) - len(a & b))
        >= Fraction(str(threshold))
    ]


def roots_of(nodes: Sequence[int], edges: Sequence[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = {
            node: min_root if root == max_root else root for node, root in roots.items()
        }
    return roots


def find_matching_windows(
    text: str | None, item: str | None, window: int, max_substitutions: int
) -> list[tuple]:
    doc_tokens, item_tokens = (
        regex.findall(r"[\p{L}\p{N}]+", (value or "").lower()) for value in (text, item)
    )
    item_vocab = set(item_tokens)
    return [
        (doc_start, item_start, mismatches)
        for doc_start in range(len(doc_tokens) - window + 1)
        if not item_vocab.isdisjoint(
            doc_tokens[doc_start : doc_start + max_substitutions + 1]
        )
        for item_start in range(len(item_tokens) - window + 1)
        if (
            mismatches := sum(
                map(
                    str.__ne__,
                    doc_tokens[doc_start : doc_start + window],
                    item_tokens[item_start:],
                )
            )
        )
        <= max_substitutions
    ]


def load_public_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
