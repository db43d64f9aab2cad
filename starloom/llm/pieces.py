"""SentencePiece encoding and decoding through a table of distinct words.

SentencePiece writes a marker for every space. Where no piece of a model has a marker
after another character, no piece can cross from one word into the next, and each
marked word has the same pieces wherever it stands. So a task segments each distinct
marked word once and joins the ids back by position; the ids are those of the library
for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from starloom.llm.words import DOCUMENTS_AT_ONCE, WordTable

MARKER = "▁"
_MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


def check_model(model: bytes) -> None:
    """Raise ValueError unless words can be segmented one by one under this model."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(model)
    rules = proto.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("the model rewrites text before it segments it; words can't be segmented one by one")
    if any(re.search(f"[^{MARKER}]{MARKER}", piece.piece) for piece in proto.pieces):
        raise ValueError("the model has pieces that cross from one word into the next")


def marked_words(text: str) -> list[str]:
    """The words of a text, each without the first of the markers before it.

    The library puts one marker before whatever it encodes, so encoding a word of this
    list restores the marked word. An empty string stands for a single closing marker.
    """
    if not text:
        return []
    if text[0] != " " and "  " not in text and MARKER not in text:
        return text.split(" ")
    return [word[1:] for word in _MARKED_WORD.findall(" " + text)]


def encode(text: str | Column, model: bytes) -> Column:
    """Token ids (array of int) of each whole text; a null or empty text has none.

    ``model`` is the content of the model file. No begin or end id is added.
    """
    check_model(model)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        marker = [pieces.piece_to_id(MARKER)]

        def segment(words: list[str]) -> Iterator[bytes]:
            for word, ids in zip(words, pieces.encode(words, num_threads=1), strict=True):
                yield np.array(ids if word else marker, "<i4").tobytes()

        table = WordTable(segment)
        for texts in batches:
            packed, ends = [], [0]
            for first in range(0, len(texts), DOCUMENTS_AT_ONCE):
                some = texts.slice(first, DOCUMENTS_AT_ONCE).to_pylist()
                for document in table.join([marked_words(x or "") for x in some]):
                    packed.append(document)
                    ends.append(ends[-1] + len(document) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))

    return ids(F.col(text) if isinstance(text, str) else text)


def decode(ids: str | Column, model: bytes) -> Column:
    """The text that each array of token ids stands for; null or no ids: empty."""

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pa.array([pieces.decode(x.values.to_numpy().tolist()) if x.is_valid and len(x) else "" for x in batch], pa.string())

    return text(F.col(ids) if isinstance(ids, str) else ids)
