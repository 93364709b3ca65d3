"""Remembered results, so that a task works out frequent words once."""

from __future__ import annotations

REMEMBERED = 1_000_000


class Memory(dict):
    """Results of a function; forgets all of them when it is full."""

    def __init__(self, function, worth=lambda key: True):
        super().__init__()
        self.function, self.worth = function, worth

    def __missing__(self, key):
        value = self.function(key)
        if self.worth(key):
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value
