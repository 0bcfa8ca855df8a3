"""Brute-force reference implementation of the recommender for a single user, in pure Python."""

import math
from collections import Counter
from fractions import Fraction


def count_terms(text: str | None, stop_words: set[str]) -> Counter:
    tokens = [
        token for token in (text or "").lower().split() if token not in stop_words
    ]
    return Counter(tokens) + Counter(map(" ".join, zip(tokens, tokens[1:])))


def to_millionths(value: float) -> int:
    return math.floor(value * 1e6 + 0.5 + 1e-8)


class TasteProfile:
    def __init__(
        self,
        seeds: list[int],
        terms: dict[int, Counter],
        low: int,
        high: int,
        min_neighbors: int = 0,
    ):
        self.seeds = seeds
        self.terms = terms
        self.min_neighbors = min_neighbors
        doc_freqs = Counter(term for seed in seeds for term in terms.get(seed, ()))
        n = len(seeds)
        self.idf = {
            t: math.log((1 + n) / (1 + df)) + 1
            for t, df in doc_freqs.items()
            if low * n <= 100 * df <= high * n
        }

    def vector(self, game_id: int) -> dict[str, float]:
        tfidf = {
            t: tf * self.idf[t]
            for t, tf in self.terms.get(game_id, {}).items()
            if t in self.idf
        }
        return {
            term: weight / math.hypot(*tfidf.values()) for term, weight in tfidf.items()
        }

    def ranked_seeds(self, game_id: int) -> list[tuple[int, int]]:
        """Return the other seeds and their cosine similarity to the game in millionths, most similar first."""
        vector = self.vector(game_id)
        similarities = {
            seed: to_millionths(
                sum(
                    weight * vector.get(term, 0)
                    for term, weight in self.vector(seed).items()
                )
            )
            for seed in self.seeds
            if seed != game_id
        }
        return sorted(similarities.items(), key=lambda pair: (-pair[1], pair[0]))

    def neighbors(self, game_id: int) -> list[tuple[int, int]]:
        ranked = self.ranked_seeds(game_id)
        return ranked[: max(self.min_neighbors, len(ranked) // 10)]

    def score(self, game_id: int) -> tuple[int, int, float | None, str]:
        """Return the neighbor count, the count with positive similarity, the mean similarity and the top five IDs."""
        neighbors = self.neighbors(game_id)
        if not neighbors:
            return 0, 0, 0.0 if self.min_neighbors else None, ""
        scores = [score for _, score in neighbors]
        mean = float(Fraction(sum(scores), len(scores) * 10**6))
        return (
            len(scores),
            sum(score > 0 for score in scores),
            mean,
            ",".join(str(seed) for seed, _ in neighbors[:5]),
        )

    def contributions(self, game_id: int) -> dict[str, float]:
        neighbor_vectors = [self.vector(seed) for seed, _ in self.neighbors(game_id)]
        totals = {
            t: w * sum(vector.get(t, 0) for vector in neighbor_vectors)
            for t, w in self.vector(game_id).items()
        }
        return {
            term: to_millionths(total / len(neighbor_vectors)) / 1e6
            for term, total in totals.items()
            if total
        }
