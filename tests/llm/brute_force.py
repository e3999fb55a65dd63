"""Brute-force reference implementations used to verify the operators."""

import re
from itertools import combinations


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}


def near_duplicate_rows(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    """Return ``doc_id, n_shingles, component_id, kept`` rows by comparing all pairs at an 80% Jaccard threshold."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_near_duplicate(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    components = find_connected_components(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_near_duplicate(shingle_sets[a], shingle_sets[b])
        ],
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), component_id, doc_id == component_id)
        for doc_id, component_id in components.items()
    ]


def longest_common_subsequence(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for j, right_item in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_item == right_item
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]
