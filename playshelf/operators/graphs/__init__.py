"""Iterative graph algorithms. Each step is a join and a partial aggregation, so high-degree nodes span tasks."""

MAX_ITERATIONS = 200
