"""Rearrange documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from tillsight.llm.common import add_columns, read_table

#: A run of letters A-Z or any other character, on the bytes of UTF-8.
UNIT = rb"[A-Za-z]+|[\x00-\x7F]|[\xC0-\xFF][\x80-\xBF]*"
#: A byte that UTF-8 never uses.
GAP = b"\xff"
#: What stands before the three pieces.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
ANY_MARKER = "<[PSM]>"
#: Bytes of text that are cut up at once.
SLICE = 1_000_000
FIELDS = [StructField("n", LongType()), StructField("form", StringType()), StructField("prefix_chars", LongType()),
          StructField("middle_chars", LongType()), StructField("output", StringType())]


def draws(seed: int, doc_id: int | None) -> tuple[int, int, int, int]:
    """Four numbers below 2 ** 32 that follow from the seed and the id; a missing id counts as empty text."""
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    return struct.unpack(">4I", hashlib.sha256(name.encode()).digest()[:16])


def rearranged(texts: pa.Array, drawn: np.ndarray, plain: int, suffix_first: int) -> list[pa.Array]:
    """The columns ``FIELDS`` for UTF-8 ``texts``, given as binary, and four drawn numbers for each."""
    units = pc.split_pattern(pc.replace_substring_regex(texts, UNIT, b"\\0" + GAP), GAP)  # ends with an empty one
    n = pc.list_value_length(units).to_numpy().astype(np.int64) - 1
    cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1)
    low, high = pa.array(cuts[:, 0]), pa.array(cuts[:, 1])

    parent, flat = pc.list_parent_indices(units), pc.list_flatten(units)
    place = pc.subtract(pa.array(np.arange(len(flat))), units.offsets.cast(pa.int64()).take(parent))
    before, after = pc.less(place, low.take(parent)), pc.greater_equal(place, high.take(parent))

    def piece(role: pa.Array, lengths: np.ndarray) -> pa.Array:
        offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, flat.filter(role)), pa.scalar(b"", flat.type))

    prefix = piece(before, cuts[:, 0])
    middle = piece(pc.invert(pc.or_(before, after)), cuts[:, 1] - cuts[:, 0])
    suffix = piece(after, n + 1 - cuts[:, 1])

    stays = pc.or_(pc.or_(pa.array(n == 0), pc.match_substring_regex(texts, ANY_MARKER)), pa.array(drawn[:, 2] % 100 >= plain))
    swapped = pa.array(drawn[:, 3] % 100 < suffix_first)
    form = pc.if_else(stays, "plain", pc.if_else(swapped, "spm", "psm"))
    mark_p, mark_s, mark_m, nothing = (pa.scalar(x, flat.type) for x in (PREFIX, SUFFIX, MIDDLE, b""))
    output = pc.if_else(stays, texts, pc.if_else(
        swapped, pc.binary_join_element_wise(mark_s, suffix, mark_p, prefix, mark_m, middle, nothing),
        pc.binary_join_element_wise(mark_p, prefix, mark_s, suffix, mark_m, middle, nothing)))
    missing = pa.scalar(None, pa.int64())
    chars = [pc.if_else(stays, missing, pc.utf8_length(x.cast(pa.large_string())).cast(pa.int64())) for x in (prefix, middle)]
    return [pa.array(n), form.cast(pa.string()), *chars, output.cast(pa.large_string()).cast(pa.string())]


def slices(texts: pa.Array) -> Iterator[slice]:
    """Cuts an array into runs of about ``SLICE`` bytes, or single longer texts."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        full = (ends[start - 1] if start else 0) + SLICE
        stop = max(start + 1, int(np.searchsorted(ends, full, "right")))
        yield slice(start, stop)
        start = stop


def fill_in_middle(docs: DataFrame, seed: int = 1, rearrange: int = 90, suffix_first: int = 20) -> DataFrame:
    """``docs`` with (n, form, prefix_chars, middle_chars, output): the text in the order a model is to read it.

    A text is cut into ``n`` units, runs of letters A-Z or single other
    characters, and at two places between them that the seed and doc_id decide.
    ``rearrange`` percent of the texts become prefix, suffix, middle (form
    ``psm``), or suffix, prefix, middle (``spm``) in ``suffix_first`` percent of
    these, each piece behind its marker. The others stay ``plain``, as do empty
    and missing texts and those that contain a marker. Repeated rows give equal
    results, columns of these names are replaced, and no rows give no rows.
    """

    def make():
        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
            drawn = np.array([draws(seed, doc_id) for doc_id in batch.column("doc_id").to_pylist()], np.int64)
            parts = [rearranged(texts[rows], drawn[rows], rearrange, suffix_first) for rows in slices(texts)]
            return [pa.concat_arrays(column) for column in zip(*parts)]

        return compute

    return add_columns(docs, FIELDS, make)


def restored(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    pieces = F.split(output, ANY_MARKER, -1)
    return F.when(form == "plain", output).otherwise(F.concat(
        F.when(form == "psm", F.get(pieces, F.lit(1))).otherwise(F.get(pieces, F.lit(2))), F.get(pieces, F.lit(3)),
        F.when(form == "psm", F.get(pieces, F.lit(2))).otherwise(F.get(pieces, F.lit(1)))))


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How each of ``documents`` was rearranged, with checksums of the result and of the text restored from it."""
    found = fill_in_middle(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
