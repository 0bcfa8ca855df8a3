"""Compute similarities between each user's candidates and seeds without shuffling candidate-seed pairs.

A taste's candidates are split into blocks, and each block is paired with the seeds to form a tile. One task
multiplies the tile's two small matrices and keeps only the requested output. The shuffle contains one narrow
row per holding, plus one copy of a game's tokens for each pack of tiles that needs them. A join on terms would
shuffle one row per pair and shared term.
"""

from playshelf.operators.matching.dictionary import GameTexts, TermDictionary
from playshelf.operators.matching.tastes import Matching

__all__ = ["GameTexts", "Matching", "TermDictionary"]
