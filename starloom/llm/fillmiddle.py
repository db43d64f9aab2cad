"""Fill-in-the-middle: texts cut in three and rearranged, so that a model learns to
fill a gap from what stands before and after it.

Texts are cut between units: a run of ASCII letters, or any other single character. All
texts of a slice are split at once into lists of units, which are flattened beside the
number of the text each comes from. The place of a unit in its text tells whether it
belongs to the prefix, the middle or the suffix; each part is then filtered out,
gathered into lists again and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.slices import slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# One unit as bytes of UTF-8: letters, or a first byte with those that continue it.
_UNIT = rb"([A-Za-z]+|[^A-Za-z\x80-\xBF][\x80-\xBF]*)"
# A byte that UTF-8 never uses.
_CUT = b"\xff"
_RESULT = pa.struct([("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])


def _parts(texts: pa.Array, draws: list[np.ndarray]) -> tuple[np.ndarray, list[pa.Array]]:
    """Number of units of each text, and its prefix, middle and suffix."""
    marked = pc.replace_substring_regex(texts.cast(pa.large_binary()), pattern=_UNIT, replacement=rb"\1" + _CUT)
    units = pc.split_pattern(marked, pattern=_CUT)
    # The cut after the last unit leaves one empty piece at the end of every list.
    counts = pc.list_value_length(units).to_numpy().astype(np.int64) - 1
    flat, parents = pc.list_flatten(units), pc.list_parent_indices(units).to_numpy()
    starts = np.r_[0, np.cumsum(counts + 1)]
    ordinals = np.arange(len(flat)) - starts[parents]
    ends = [draw % (counts + 1) for draw in draws]
    role = (ordinals >= np.minimum(*ends)[parents]).astype(np.int8) + (ordinals >= np.maximum(*ends)[parents])
    parts = []
    for wanted in range(3):
        chosen = role == wanted
        sizes = np.bincount(parents[chosen], minlength=len(texts))
        lists = pa.LargeListArray.from_arrays(np.r_[0, np.cumsum(sizes)], flat.filter(pa.array(chosen)))
        parts.append(pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).cast(pa.string()))
    return counts, parts


def rearrange(text: str | Column, cuts: tuple[Column, Column], plain: Column, suffix_first: Column) -> Column:
    """Struct with n (units), form, prefix_chars, middle_chars and output of each text.

    ``cuts`` are two whole numbers of at least 0 drawn for the text: modulo n + 1 they
    give the numbers of units before the middle and before the suffix, in either order.
    Form ``psm`` is prefix, suffix, middle; ``spm``, where ``suffix_first`` is true, is
    suffix, prefix, middle; each part follows its mark. ``plain`` texts stay as they are,
    and so do empty ones (null counts as empty) and those that hold a mark, since they
    could not be restored; they have no numbers of characters. A null draw counts as 0
    or false.
    """

    @F.arrow_udf("n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")
    def rearranged(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            pieces = []
            for first, length in slices(batch[0]):
                texts, one, two, plain, swapped = (x.slice(first, length) for x in batch)
                counts, (prefix, middle, suffix) = _parts(texts, [one.to_numpy(), two.to_numpy()])
                for mark in (PREFIX, SUFFIX, MIDDLE):
                    plain = pc.or_(plain, pc.match_substring(texts, mark))
                plain = pc.or_(plain, pc.equal(texts, ""))
                form = pc.if_else(plain, "plain", pc.if_else(swapped, "spm", "psm"))
                before, after = (pc.binary_join_element_wise(mark, x, "") for mark, x in ((PREFIX, prefix), (SUFFIX, suffix)))
                moved = pc.binary_join_element_wise(pc.if_else(swapped, after, before), pc.if_else(swapped, before, after), MIDDLE, middle, "")
                sizes = [pc.if_else(plain, None, pc.utf8_length(x)).cast(pa.int64()) for x in (prefix, middle)]
                fields = [pa.array(counts), form, *sizes, pc.if_else(plain, texts, moved)]
                pieces.append(pa.StructArray.from_arrays(fields, fields=list(_RESULT)))
            yield pa.concat_arrays(pieces) if pieces else pa.array([], _RESULT)

    text = F.col(text) if isinstance(text, str) else text
    numbers = [F.coalesce(x.cast("bigint"), F.lit(0)) for x in cuts]
    return rearranged(F.coalesce(text, F.lit("")), *numbers, *[F.coalesce(x, F.lit(False)) for x in (plain, suffix_first)])


def restore(output: str | Column, form: str | Column) -> Column:
    """The text that ``rearrange`` was given, from its output and form.

    The text itself holds no mark, so the marks found are those put in.
    """
    output, form = (F.col(x) if isinstance(x, str) else x for x in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )
