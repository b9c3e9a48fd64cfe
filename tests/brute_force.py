"""Naive reference implementations of string metrics and k-means, written for readability."""

from functools import cache
from random import Random

import numpy as np


@cache
def lcs_length(x: str, y: str) -> int:
    row = [0] * (len(y) + 1)
    for a in x:
        prev_row, row = row, [0]
        for j, b in enumerate(y):
            row.append(prev_row[j] + 1 if a == b else max(prev_row[j + 1], row[j]))
    return row[-1]


@cache
def edit_distance(x: str, y: str) -> int:
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(y):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def edit_similarity(x: str, y: str) -> float:
    return 1 - edit_distance(x, y) / max(len(x), len(y)) if x and y else 0.0


def indel_similarity(x: str, y: str) -> float:
    return 200 * lcs_length(x, y) / (len(x) + len(y)) if x and y else 0.0


def token_set_score(x: str, y: str) -> float:
    x_tokens = set(x.split())
    y_tokens = set(y.split())
    if not x_tokens or not y_tokens:
        return 0.0
    common = sorted(x_tokens & y_tokens)
    common_text, x_text, y_text = (
        " ".join(tokens)
        for tokens in (
            common,
            common + sorted(x_tokens - y_tokens),
            common + sorted(y_tokens - x_tokens),
        )
    )
    return max(
        indel_similarity(common_text, x_text),
        indel_similarity(common_text, y_text),
        indel_similarity(x_text, y_text),
    )


def add_typos(
    text: str, num_edits: int, rng: Random, alphabet: str = "abcdeilnorst "
) -> str:
    """Return the text with random insertions, deletions and substitutions."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run k-means to convergence and return each point's cluster label and squared distance to its centroid."""
    while True:
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        labels = distances.argmin(axis=1)
        new_centroids = np.array(
            [
                points[labels == i].mean(axis=0) if i in labels else centroid
                for i, centroid in enumerate(centroids)
            ]
        )
        if np.array_equal(new_centroids, centroids):
            return labels, distances.min(axis=1)
        centroids = new_centroids
