"""A word table that gives each new word the next number, so that a word is analysed once per task."""

from __future__ import annotations


class Numbering(dict):
    """``numbering[word]`` is the word's number; unseen words get the next one and join ``fresh``."""

    def __init__(self):
        super().__init__()
        self.fresh: list = []

    def __missing__(self, word):
        number = self[word] = len(self)
        self.fresh.append(word)
        return number

    def take_fresh(self) -> list:
        """The words numbered since the last call, in order."""
        out, self.fresh = self.fresh, []
        return out
