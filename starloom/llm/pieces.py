"""Cutting texts where a tokenizer always cuts them, and remembering what it made of the pieces.

A byte-level or word-level tokenizer never joins a character with the white
space after it. So a text can be cut before each run of white space and its
pieces encoded one by one; the ids are the same as for the whole text, and a
word that occurs a million times is encoded once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import filterfalse

# \x1c-\x1f count as white space in Python only, so they may not end a piece here.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

pieces = _PIECE.findall

#: Entries of each of a memo's two halves.
MEMO_ENTRIES = 100_000
MEMO_PIECE_CHARS = 64


class Memo(dict):
    """What ``encode`` returned, by piece.

    Long pieces are not kept. A full memo becomes the older half and a new one
    starts; pieces met again move over, the others go with the next change. So a
    worker's memory stays bounded however many different words it meets, and
    words in use are not encoded again.
    """

    def __init__(self, encode: Callable, known: dict | None = None, entries: int = MEMO_ENTRIES):
        super().__init__(known or {})
        self.encode, self.known, self.entries = encode, known or {}, entries
        self.older: dict = {}

    def _make_room(self) -> None:
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
            self.update(self.known)

    def learn(self, wanted: Iterable, encode_all: Callable[[list], Iterable]) -> None:
        """Remember all of these pieces but the long ones; ``encode_all`` gets the new ones together.

        The memo may outgrow its half by the pieces of one call.
        """
        self._make_room()
        missing = [piece for piece in filterfalse(self.__contains__, set(wanted)) if len(piece) <= MEMO_PIECE_CHARS]
        new = [piece for piece in missing if piece not in self.older]
        self.update((piece, self.older[piece]) for piece in missing if piece in self.older)
        self.update(zip(new, encode_all(new), strict=True))

    def __missing__(self, piece):
        value = self.older.get(piece)
        if value is None:
            value = self.encode(piece)
        if len(piece) <= MEMO_PIECE_CHARS:
            self._make_room()
            self[piece] = value
        return value


_held: tuple[object, object] | None = None


def kept_in_worker(name: object, make: Callable):
    """What ``make`` returned for ``name``, kept by this Python worker from task to task.

    A worker serves many operators in its life but one at a time, so it keeps
    only the latest.
    """
    global _held
    if _held is None or _held[0] != name:
        _held = None
        _held = name, make()
    return _held[1]
