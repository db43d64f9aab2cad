"""Token ids as flat binary files with document offsets, for memory-mapped reading.

A folder of token files holds, per partition,

* ``<name>.ids``: the ids of all its documents, one after another, as little-endian
  unsigned integers of 2 bytes, or of 4 where the vocabulary needs them;
* ``<name>.idx``: little-endian 64-bit integers: the offset in ids of each document
  and of the end, then the key of each document.

and one Parquet table ``parts`` that names the files in order, with their numbers of
documents and ids; prefix sums of these give each file's base. Its rows are what the
folder contains: a task that runs twice leaves a file that no row names.
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.slices import slices

_PART = "part int, name string, documents bigint, ids bigint, width int"
NO_KEY = -(1 << 63)
#: Distinct words that a task keeps with their ids, about 200 bytes each.
TABLE_WORDS = 600_000


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; local and mounted files are memory-mapped."""
    found, inner = fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else os.path.abspath(path))
    return (fs.LocalFileSystem(use_mmap=True) if isinstance(found, fs.LocalFileSystem) else found), inner


# Punctuation that only ever ends a word; apostrophes may be joined to letters.
_MARKS = r"[!-&(-/:-@\[-^`{-~]"
# The alphabets of Latin, Greek and Cyrillic script, where letters are tried.
_ALPHABETS = [*range(0x41, 0x250), *range(0x370, 0x530)]


class WordRules:
    """Where a tokenizer parts words, found by trying it out.

    Words are parted at white space, and before closing punctuation that follows a digit or
    a plain letter: one that stays a single letter when the tokenizer normalises it. Others,
    such as a capital I with a dot, may end in an accent, which joins the punctuation.
    """

    def __init__(self, tokenizer: str):
        self.words = tokenizers.Tokenizer.from_str(tokenizer)
        self.special = [token.content.lower() for token in self.words.get_added_tokens_decoder().values()]
        normalizer, parts = self.words.normalizer, self.words.pre_tokenizer

        def plain(letter: str) -> bool:
            normal = normalizer.normalize_str(letter) if normalizer else letter
            return letter.isalpha() and len(normal) == 1 and normal.isalpha() and parts is not None and len(parts.pre_tokenize_str(normal + normal)) == 1

        letters = re.escape("".join(filter(plain, map(chr, _ALPHABETS))))
        self.plain_word = re.compile(f"[{letters}]+" if letters else r"(?!)")
        self.lowers = normalizer is not None and normalizer.normalize_str(string.ascii_letters) == string.ascii_lowercase * 2
        self.closing = re.compile(rf"({_MARKS}(?<=[0-9{letters}].){_MARKS}*)(?=\s)")
        whole, *alone = (one.ids for one in self.words.encode_batch(["One 2, x.", "One", "2", ",", "x", "."], add_special_tokens=False))
        if whole != [i for ids in alone for i in ids]:
            raise ValueError("the tokenizer's ids of a word depend on what stands beside it")

    def part(self, text: str) -> str:
        """The text with a space before closing punctuation, where the tokenizer parts it too.

        Fewer distinct words are left to encode. A text with special tokens, which may hold
        punctuation, is left as it is.
        """
        lower = text.lower()
        if any(token in lower for token in self.special):
            return text
        if self.lowers and text.isascii():
            text = lower  # as the tokenizer does later; with accents the order of steps matters
        return self.closing.sub(r" \1", text)


class TextIds:
    """Packed ids of whole texts, from a table of the distinct words that one task has met.

    Only the distinct words of some texts together are looked up; Arrow numbers them and
    puts their ids back in place. The table starts afresh once it holds ``limit`` words,
    which bounds a task's memory; words met again after that are encoded again.
    """

    def __init__(self, rules: WordRules, encode: Callable[[list[str]], Iterable[bytes]], limit: int = TABLE_WORDS):
        self.rules, self.encode, self.limit = rules, encode, limit
        self.ids: dict[str, bytes] = {"": b""}

    def join(self, texts: list[str | None]) -> Iterator[memoryview]:
        # All white space of ASCII parts words, and the tokenizer drops it.
        words = pc.ascii_split_whitespace(pa.array([self.rules.part(x or "") for x in texts], pa.large_string()))
        places = pc.list_flatten(words).dictionary_encode()
        if len(self.ids) > self.limit:
            self.ids = {"": b""}
        distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.ids.get, distinct))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(missing, self.encode([distinct[i] for i in missing]), strict=True):
            found[i] = self.ids[distinct[i]] = ids
        joined = pa.array(found, pa.large_binary()).take(places.indices)
        # The ids of all words lie one after another; a text ends where its last word does.
        ends = np.frombuffer(joined.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(joined.buffers()[2] or b"")
        for first, last in zip(ends[:-1], ends[1:], strict=True):
            yield data[first:last]


def _encoder(rules: WordRules, kind: str) -> Callable[[list[str]], Iterable[bytes]]:
    """A function that gives the packed ids of each of some distinct words.

    Where the vocabulary has a mark for the ends of words, words of plain letters are
    encoded many at a time and cut at these marks, which costs half of encoding each alone.
    """
    words, plain = rules.words, rules.plain_word.fullmatch
    mark = getattr(words.model, "end_of_word_suffix", None)
    vocabulary = words.get_vocab()
    closes = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    closes[[i for token, i in vocabulary.items() if mark and token.endswith(mark)]] = True

    def encode(parts: list[str]) -> Iterable[bytes]:
        letters = [x for x in parts if mark and plain(x)]
        lines = [" ".join(letters[i : i + 64]) for i in range(0, len(letters), 64)]
        ids = np.fromiter(chain.from_iterable(x.ids for x in words.encode_batch_fast(lines, add_special_tokens=False)), kind)
        cuts = [0, *((np.flatnonzero(closes[ids]) + 1) * ids.itemsize).tolist()]
        packed = ids.tobytes()
        found = dict(zip(letters, map(packed.__getitem__, map(slice, cuts[:-1], cuts[1:])), strict=True))
        others = [x for x in parts if x not in found]
        for x, one in zip(others, words.encode_batch_fast(others, add_special_tokens=False), strict=True):
            found[x] = np.array(one.ids, kind).tobytes()
        return map(found.__getitem__, parts)

    return encode


def write_token_files(docs: DataFrame, key: str, text: str, tokenizer: str, end_id: int, folder: str) -> None:
    """Tokenize every whole text and write ``folder`` in ascending order of the key.

    ``tokenizer`` is the content of a tokenizers JSON file whose pre-tokenizer drops
    white space, so that words have the same ids wherever they stand; else ValueError. Each document is
    followed by ``end_id``; a null text is empty. Keys are whole numbers, null first;
    rows with equal keys follow their texts' hashes. ``folder`` must be one that all
    executors share.
    """
    size = max(WordRules(tokenizer).words.get_vocab_size(), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        rules = WordRules(tokenizer)
        table = TextIds(rules, _encoder(rules, kind))
        end = np.array([end_id], kind).tobytes()
        store, inner = _folder(folder)
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        keys, ends = [], [0]
        with store.open_output_stream(f"{inner}/{name}.ids") as out:
            for batch in batches:
                keys.append(batch.column(0).fill_null(NO_KEY).to_numpy())
                for first, length in slices(batch.column(1), 8 << 20):
                    for ids in table.join(batch.column(1).slice(first, length).to_pylist()):
                        out.write(ids)
                        out.write(end)
                        ends.append(ends[-1] + len(ids) // len(end) + 1)
        if len(ends) == 1:
            return
        with store.open_output_stream(f"{inner}/{name}.idx") as out:
            out.write(np.array(ends, "<i8").tobytes() + np.concatenate(keys).astype("<i8").tobytes())
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": len(ends) - 1, "ids": ends[-1], "width": len(end)}], pa.schema([("part", pa.int32()), ("name", pa.string()), ("documents", pa.int64()), ("ids", pa.int64()), ("width", pa.int32())]))

    store, inner = _folder(folder)
    store.create_dir(inner, recursive=True)
    order = [F.col("key"), F.xxhash64("text")]
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).cast("string").alias("text"))
    parts = rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(write, _PART)
    parts.write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a folder: key, start (the ids of all documents before
    it), n_tokens, and ids_crc32 over its ids as little-endian 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = _folder(folder)
        for batch in batches:
            for part in batch.to_pylist():
                count = part["documents"]
                with store.open_input_file(f"{inner}/{part['name']}.idx") as index:
                    numbers = np.frombuffer(index.read(), "<i8")
                ends, keys = numbers[: count + 1], numbers[count + 1 :]
                with store.open_input_file(f"{inner}/{part['name']}.ids") as ids:
                    sums = [zlib.crc32(np.frombuffer(ids.read_at((b - a) * part["width"], a * part["width"]), f"<u{part['width']}").astype("<u4")) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                key = pa.array(keys, mask=keys == NO_KEY)
                yield pa.RecordBatch.from_arrays([key, pa.array(ends[:-1] + part["ids_before"]), pa.array(np.diff(ends)), pa.array(sums, pa.int64())], ["key", "start", "n_tokens", "ids_crc32"])

    # One row per file: the window without a key is small whatever the data.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder}/parts").withColumn("ids_before", F.coalesce(F.sum("ids").over(before), F.lit(0)))
    return parts.repartition(max(1, parts.count())).mapInArrow(read, "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
