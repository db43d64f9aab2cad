"""A table of distinct words and their token ids, for tokenizers that treat words alone.

Natural text repeats its words, so a task segments each distinct word once and joins
the ids back by position, instead of segmenting every occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

# Documents whose words are looked up together; bounds the lists held at a time.
DOCUMENTS_AT_ONCE = 16


class WordTable:
    """Ids of the distinct words that one task has met.

    ``encode`` turns a list of words into the packed ids of each. The table starts
    afresh once it holds ``limit`` words, which bounds a task's memory; words met
    again after that are segmented again.
    """

    def __init__(self, encode: Callable[[list], Iterable[bytes]], limit: int = 300_000):
        self.encode, self.limit = encode, limit
        self.ids: dict = {}

    def join(self, documents: list[list]) -> Iterator[bytes]:
        """The ids of each document, given as its words in order, as packed integers."""
        for first in range(0, len(documents), DOCUMENTS_AT_ONCE):
            group = documents[first : first + DOCUMENTS_AT_ONCE]
            if len(self.ids) > self.limit:
                self.ids = {}
            # Most words are known; looking them up once is most of the work.
            found = [list(map(self.ids.get, words)) for words in group]
            missing = [[place for place, ids in enumerate(one) if ids is None] for one in found]
            new = list({words[place] for words, places in zip(group, missing, strict=True) for place in places})
            if new:
                self.ids.update(zip(new, self.encode(new), strict=True))
            for words, ids, places in zip(group, found, missing, strict=True):
                for place in places:
                    ids[place] = self.ids[words[place]]
                yield b"".join(ids)
