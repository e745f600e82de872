"""Maximal-scoring segments against their recursive definition."""

from __future__ import annotations

import random

from deskpulse.llm.toxicity import maximal_segments


def by_definition(values, start=0):
    """The highest-scoring run, then the same to its left and to its right."""
    runs = [(sum(values[i:j]), i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1)]
    best = max(runs, default=(0, 0, 0))
    if best[0] <= 0:
        return []
    score, i, j = best
    return by_definition(values[:i], start) + [(start + i, start + j, score)] + by_definition(values[j:], start + j)


def test_segments_follow_their_definition():
    rnd = random.Random(3)
    for _ in range(300):
        scores = [(i, rnd.uniform(0.1, 4)) for i in range(24) if rnd.random() < rnd.choice([0.2, 0.5, 0.9])]
        cost = rnd.uniform(0.1, 3)
        values = [-cost] * 24
        for i, score in scores:
            values[i] = score
        found = maximal_segments(scores, cost)
        want = by_definition(values)
        assert [f[:2] for f in found] == [w[:2] for w in want]
        assert all(abs(f[2] - w[2]) < 1e-9 for f, w in zip(found, want, strict=True))


def test_many_separate_segments_take_linear_time():
    # Each word outweighs nothing around it, so every one stays a segment of its own.
    assert len(maximal_segments([(3 * i, 1.0) for i in range(1_000_000)], 1.0)) == 1_000_000
