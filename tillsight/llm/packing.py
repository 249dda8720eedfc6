"""Tokenize documents and pack them into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillsight.llm.common import Memo, read_table
from tillsight.session import materialize

CAPACITY = 2048
#: Id that ends every document.
END = 0
#: Characters that follow a word and never belong to a special token's name.
PUNCTUATION = ".,;:!?#$%&*)]}"
#: Pieces that one task packs together.
GROUP = 20_000
#: Documents whose ids are returned together.
SLICE = 500


@lru_cache(maxsize=1)
def word_encoder(model: str) -> Memo:
    """Maps a word without white space to its ids, as little-endian unsigned 32-bit numbers.

    Gives what the tokenizer described by ``model`` (JSON) gives. Plain letters,
    which its rules neither normalize nor split, go straight to the merges, and
    punctuation after a letter is encoded on its own. The tasks that a Python
    worker runs one after the other share the tokenizer and its known words.
    """
    tokenizer = Tokenizer.from_str(model)
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    merge = tokenizer.model.tokenize

    def encode(word: str) -> bytes:
        if word.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
            lower = word.lower()
            if lower != word and lower.isalpha():
                return known[lower]
            if lower == word:
                spelled = word if word.isascii() else spell(word)[0][0]
                return array("I", [token.id for token in merge(spelled)]).tobytes()
        else:
            head = word.rstrip(PUNCTUATION)
            # A letter like the dotted capital I, whose lower case ends in a mark, holds on to what follows.
            if head[-1:].isalpha() and len(head[-1].lower()) == 1 and len(head) < len(word):
                return known[head] + known[word[len(head):]]
        return np.array(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    known = Memo(encode)
    return known


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each document in pieces of at most ``capacity`` ids.

    Returns (doc_id, piece, start, length, ids), ids as little-endian unsigned
    32-bit numbers. Every document ends with ``END``, so a missing or empty text
    is one piece of length 1. Only documents over ``capacity`` are cut.

    The vocabulary drops white space and no token crosses it, so texts are
    encoded word by word and each word's ids are kept for its next occurrence.
    """
    model = Path(tokenizer_file).read_text()
    schema = StructType([docs.schema["doc_id"], StructField("piece", IntegerType()), StructField("start", LongType()),
                         StructField("length", LongType()), StructField("ids", BinaryType())])
    step = 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_encoder(model)
        end = np.array([END], "<u4").tobytes()
        for batch in (whole.slice(at, SLICE) for whole in batches for at in range(0, whole.num_rows, SLICE)):
            rows, pieces, starts, ids = [], [], [], []
            for row, text in enumerate(batch.column("text")):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                whole = b"".join(map(ids_of.__getitem__, words)) + end
                for piece, start in enumerate(range(0, len(whole), step)):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start // 4)
                    ids.append(whole[start:start + step])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                 pa.array(ids, pa.binary())], schema.fieldNames())

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A bin for each length: longest first, each into the fullest bin that still has room."""
    bins = np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r left
    used = 0
    for item in np.argsort(-lengths, kind="stable"):
        need = int(lengths[item])
        fitting = rooms >> need
        if fitting:
            room = need + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target, used = capacity, used, used + 1
        bins[item] = target
        with_room[room - need].append(target)
        rooms |= 1 << (room - need)
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Improve an assignment by local search until no bin can be emptied.

    The least filled bin gives documents to fuller ones: it moves one or two
    into free room, or exchanges them for a shorter document. Every step raises
    the sum of squared fills, so the search ends; a bin that has given away
    everything is gone. It stops early once the free room of all bins together
    is smaller than a bin, as no assignment could then use fewer.
    """
    bins = bins.copy()
    fill = np.bincount(bins, lengths).astype(np.int64)
    live = fill > 0
    stuck = np.zeros(len(fill), bool)
    while capacity * live.sum() - fill.sum() >= capacity:
        open_bins = np.flatnonzero(live & ~stuck & (fill < capacity))
        if not len(open_bins):
            break
        donor = open_bins[np.argmin(fill[open_bins])]
        if not _give(lengths, bins, fill, donor, capacity):
            stuck[donor] = True
        live[donor] = fill[donor] > 0
    return bins


def _give(lengths: np.ndarray, bins: np.ndarray, fill: np.ndarray, donor: int, capacity: int) -> bool:
    """Apply the step that raises the squared fill most; False if there is none."""
    own = np.flatnonzero(bins == donor)
    underfull = np.flatnonzero((fill < capacity) & (fill > 0))
    underfull = underfull[underfull != donor]
    others = np.flatnonzero((fill[bins] < capacity) & (bins != donor))
    singles = [(item,) for item in own[np.unique(lengths[own], return_index=True)[1]]]
    sums = lengths[own][:, None] + lengths[own][None, :]
    sums[np.tril_indices(len(own))] = 0
    totals, at = np.unique(sums, return_index=True)
    pairs = [(own[k // len(own)], own[k % len(own)]) for total, k in zip(totals, at) if total]
    for choice in (singles, pairs):  # two at once only where one alone helps nowhere
        best = (0, None, None, None)
        for given in choice:
            size = int(lengths[list(given)].sum())
            for returned, where in ((np.zeros(len(underfull), np.int64), underfull), (lengths[others], bins[others])):
                moved = size - returned
                gain = np.where((moved > 0) & (fill[where] + moved <= capacity),
                                moved * (fill[where] - fill[donor] + moved), 0)
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (int(gain[k]), given, where[k], others[k] if where is not underfull else None)
        gained, given, target, back = best
        if gained:
            size = int(lengths[list(given)].sum()) - (int(lengths[back]) if back is not None else 0)
            bins[list(given)] = target
            if back is not None:
                bins[back] = donor
            fill[target] += size
            fill[donor] -= size
            return True
    return False


def pack(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of a place for each.

    Pieces are dealt at random into groups of about ``group``, each packed by one
    task; a group wastes less than a sequence more than one packing of everything
    would. ``length`` must be 1 to ``capacity``. No pieces give no rows.
    """
    pieces = materialize(pieces)
    groups = max(1, -(-pieces.count() // group))
    schema = StructType(pieces.schema.fields + [StructField("sequence_id", LongType()),
                                                StructField("offset", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        lengths = table.column("length").to_numpy().astype(np.int64)
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(lengths[order])
        first = np.r_[True, bins[order][1:] != bins[order][:-1]]
        starts = ends - lengths[order]
        offsets = np.empty(len(order), np.int64)
        offsets[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
        ids = (TaskContext.get().partitionId() << 32) + bins
        yield from table.append_column("sequence_id", pa.array(ids)).append_column(
            "offset", pa.array(offsets)).to_batches()

    return pieces.repartition(groups).mapInArrow(run, schema)


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
