"""A bounded memory of function results."""

from __future__ import annotations

from collections.abc import Callable
from sys import getsizeof

ENTRY = 100  # bytes that a dictionary takes for an entry, besides key and value


class Memo(dict):
    """Remembers ``compute(key)`` for the keys used lately.

    Entries live in two halves of about ``room`` bytes each, keys and values included.  When
    the newer half is full it becomes the older one, and an entry that is used again moves
    back; what has not been used for a while goes.
    """

    def __init__(self, compute: Callable, room: int = 64_000_000):
        super().__init__()
        self.compute, self.room, self.older, self.used = compute, room, {}, 0

    def __reduce__(self):
        return Memo, (self.compute, self.room)

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if self.used >= self.room:
            self.older = dict(self)
            self.clear()
            self.used = 0
        self.used += getsizeof(key) + getsizeof(value) + ENTRY
        self[key] = value
        return value
