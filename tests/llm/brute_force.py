"""Brute-force reference implementations of the corpus operators."""

import re

import numpy as np

from tests.llm.samples import fold


def letter_runs(text):
    return re.findall("[A-Za-zÀ-ÿ]+", fold(text))


def variant_groups(counts):
    """Compute the expected ``group_variants`` rows by enumerating every single-character edit of every word."""
    alphabet = set("".join(counts))

    def generate_edits(word):
        for pos in range(len(word) + 1):
            for letter in ("", *alphabet):
                yield word[:pos] + letter + word[pos:]
                yield word[:pos] + letter + word[pos + 1 :]

    neighbors = {
        word: {edit for edit in generate_edits(word) if edit in counts and edit != word}
        for word in counts
    }
    top_neighbor = {
        word: min(edits, key=lambda edit: (-counts[edit], edit))
        for word, edits in neighbors.items()
        if edits
    }
    parents = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def cosine_groups(vectors, min_cosine=0.95):
    """Return each vector's degree and the lowest index in its connected component, using all-pairs cosine similarity."""
    unit_vectors = np.asarray(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    components = np.arange(len(unit_vectors))
    while (
        (min_labels := np.where(adjacency, components, len(unit_vectors)).min(axis=1))
        != components
    ).any():
        components = min_labels
    return adjacency.sum(axis=1) - 1, components
