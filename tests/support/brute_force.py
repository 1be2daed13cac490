"""Brute-force reference implementations of the operators."""

from collections import Counter
from itertools import combinations


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


def close_pairs(texts) -> list[tuple[str, str, int]]:
    """Return all pairs with an edit distance of at most 2, in code point order."""
    pairs = (
        (a, b) for a, b in combinations(sorted(texts), 2) if abs(len(a) - len(b)) <= 2
    )
    return [
        (*pair, distance) for pair in pairs if (distance := edit_distance(*pair)) <= 2
    ]


def pagerank(weights: dict[tuple[int, int], int], iterations: int) -> dict[int, float]:
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_weights[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def area_under_roc(scores, labels) -> float | None:
    """Return the fraction of correctly ranked positive-negative pairs; None if a class is absent."""
    positive = scores[labels].to_numpy()[:, None]
    negative = scores[~labels].to_numpy()
    if not positive.size or not negative.size:
        return None
    return (positive > negative).mean() + (positive == negative).mean() / 2
