"""Exact duplicates by an index of text digests that documents can join and leave."""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from tillsight.llm.common import add_columns, join_counted, read_table
from tillsight.session import materialize

#: Places in a bucket of the filter.
PLACES = 4
#: Marks moved on at most before a full filter is built anew in twice the size.
MOVES = 200
#: Digests, at most about, in each part of the index.
PART = 20_000
#: Bytes of a digest.
WIDTH = 32
STATE = "part int, digests binary, newest array<bigint>, copies array<bigint>, marks binary, entries binary"


class DigestFilter:
    """Live digests, each with the newest id and the number of its documents.

    A cuckoo filter finds them: a digest leaves a 16-bit mark in one of two
    buckets, and each mark leads to the entry it stands for. A mark that fits is
    only a hint, so the stored digest is compared in full. Where both buckets are
    full, a mark moves on to its other bucket, which follows from the mark alone.
    """

    def __init__(self, digests: bytes = b"", newest=(), copies=(), marks: bytes = b"", entries: bytes = b""):
        self.digests, self.newest, self.copies = bytearray(digests), list(newest), list(copies)
        self.marks, self.entries = array("H", marks or bytes(2 * PLACES)), array("I", entries or bytes(4 * PLACES))

    def home(self, digest: bytes) -> tuple[int, int]:
        """The mark of a digest and the first place of its first bucket."""
        value = int.from_bytes(digest[:8], "little")
        return value & 0xFFFF or 1, (value >> 16) * PLACES % len(self.marks)

    def other(self, mark: int, start: int) -> int:
        """The first place of the other bucket of a mark; applied twice, it leads back."""
        return start ^ mark * 0x5BD1E995 * PLACES % len(self.marks)

    def find(self, digest: bytes) -> int:
        """The place of a live digest, or -1."""
        mark, start = self.home(digest)
        for first in (start, self.other(mark, start)):
            for place in range(first, first + PLACES):
                if self.marks[place] == mark:
                    at = self.entries[place] * WIDTH
                    if self.digests[at:at + WIDTH] == digest:
                        return place
        return -1

    def add(self, digest: bytes, newest: int | None, copies: int) -> None:
        """Count ``copies`` more documents with this digest, the newest of them ``newest``."""
        place = self.find(digest)
        if place >= 0:
            entry = self.entries[place]
            self.copies[entry] += copies
            if newest is not None and (self.newest[entry] is None or newest > self.newest[entry]):
                self.newest[entry] = newest
            return
        self.digests += digest
        self.newest.append(newest)
        self.copies.append(copies)
        if not self.place(len(self.copies) - 1):
            self.rebuild(2 * len(self.marks))

    def discard(self, digest: bytes) -> None:
        """Forget a digest, if it is live, with all its documents."""
        place = self.find(digest)
        if place >= 0:
            self.marks[place] = 0
            self.copies[self.entries[place]] = 0

    def place(self, entry: int) -> bool:
        """Leave the mark of an entry; False if that pushed a mark out for good."""
        mark, start = self.home(self.digests[entry * WIDTH:entry * WIDTH + WIDTH])
        for move in range(MOVES):
            for place in range(start, start + PLACES):
                if not self.marks[place]:
                    self.marks[place], self.entries[place] = mark, entry
                    return True
            if move:
                place = start + (move + entry) % PLACES
                mark, self.marks[place] = self.marks[place], mark
                entry, self.entries[place] = self.entries[place], entry
            start = self.other(mark, start)
        return False

    def rebuild(self, places: int) -> None:
        """Place the stored digests that are live in a filter of the given size, or larger if they do not fit."""
        live = [entry for entry, copies in enumerate(self.copies) if copies]
        self.digests = bytearray().join(self.digests[entry * WIDTH:entry * WIDTH + WIDTH] for entry in live)
        self.newest, self.copies = [self.newest[entry] for entry in live], [self.copies[entry] for entry in live]
        while True:
            self.marks, self.entries = array("H", bytes(2 * places)), array("I", bytes(4 * places))
            if all(map(self.place, range(len(live)))):
                return
            places *= 2

    def state(self) -> tuple:
        return bytes(self.digests), self.newest, self.copies, self.marks.tobytes(), self.entries.tobytes()


def with_digest(docs: DataFrame) -> DataFrame:
    """``docs`` with the SHA-256 of each text in ``digest``, A-Z taken as a-z; a missing text counts as empty."""

    def make():
        return lambda batch: [pa.array(
            [hashlib.sha256((text or b"").lower()).digest() for text in batch.column("text").cast(pa.binary()).to_pylist()],
            pa.binary())]

    return add_columns(docs, [StructField("digest", BinaryType())], make)


def combined(hashed: DataFrame) -> DataFrame:
    """(digest, newest, copies): one row for each digest in a batch, however many copies the batch holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by("digest").aggregate([("doc_id", "max"), ([], "count_all")])
            yield from found.select(["digest", "doc_id_max", "count_all"]).rename_columns(
                ["digest", "newest", "copies"]).to_batches()

    return hashed.select("doc_id", "digest").mapInArrow(run, "digest binary, newest bigint, copies bigint")


def stored(index: DataFrame) -> DataFrame:
    """(digest, newest, copies) of every live digest."""
    at = F.col("at")
    return index.select("digests", F.posexplode(F.arrays_zip("newest", "copies")).alias("at", "entry")).select(
        F.substring("digests", at * WIDTH + 1, F.lit(WIDTH)).alias("digest"), "entry.newest", "entry.copies").where("copies > 0")


def updated(index: DataFrame | None, added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """An index of text digests after documents left it and others joined it.

    ``added`` has (doc_id, digest), ``removed`` the ``digest`` of texts to
    forget, with all their documents; they leave first. Start with None.
    The index is a table with one row for each of its parts, which tasks
    update side by side. Once parts get too large, all stored digests are dealt to
    more of them. A text that fills much of the corpus reaches its part as one
    row for each batch of documents.
    """
    changes = combined(added)
    if removed is not None:
        changes = changes.unionByName(removed.select("digest").distinct().selectExpr(
            "digest", "cast(null as bigint) newest", "0L copies"))
    changes = materialize(changes)
    parts, live = (0, 0) if index is None else index.agg(F.count("*"), F.sum(F.size("copies"))).first()
    live = (live or 0) + changes.count()
    if live > parts * PART:
        if parts:
            changes = changes.unionByName(stored(index).withColumn("copies", -F.col("copies")))
        index = None
        parts = max(-(-2 * live // PART), int(added.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    number = F.pmod(F.xxhash64("digest"), F.lit(parts)).cast("int").alias("part")
    before = index if index is not None else added.sparkSession.range(parts).selectExpr(
        "cast(id as int) part", "binary('') digests", "cast(array() as array<bigint>) newest",
        "cast(array() as array<bigint>) copies", "binary('') marks", "binary('') entries")

    def update(key: tuple, state: pa.Table, rows: pa.Table) -> pa.Table:
        filled = DigestFilter(*(state.column(name)[0].as_py() for name in layout.names[1:]))
        # In this order: digests dealt anew, told by a negative number; those that leave, told by 0; those that join.
        for digest, newest, copies in sorted(zip(*(rows.column(name).to_pylist() for name in ("digest", "newest", "copies"))),
                                             key=lambda row: row[2]):
            if copies:
                filled.add(digest, newest, abs(copies))
            else:
                filled.discard(digest)
        return pa.Table.from_pylist([dict(zip(layout.names, (key[0].as_py(), *filled.state())))], layout)

    layout = pa.schema([("part", pa.int32()), ("digests", pa.binary()), ("newest", pa.list_(pa.int64())),
                        ("copies", pa.list_(pa.int64())), ("marks", pa.binary()), ("entries", pa.binary())])
    return materialize(before.groupBy("part").cogroup(changes.select(number, "digest", "newest", "copies").groupBy("part"))
                       .applyInArrow(update, STATE))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, digest, keep_id, group_size) for every row of (doc_id, text).

    Texts are equal if they are the same after A-Z becomes a-z; of equal texts
    the largest doc_id stays. A missing text equals an empty one. Repeated rows
    count each time, and a row without doc_id never stays in place of another.
    Other columns are ignored, and no rows give no rows.
    """
    hashed = materialize(with_digest(docs.select("doc_id", "text")).drop("text"))
    found = stored(updated(None, hashed)).select(
        "digest", F.col("newest").alias("keep_id"), F.col("copies").alias("group_size"), F.col("copies").alias("n"))
    return join_counted(hashed, found, ["digest"]).select("doc_id", "digest", "keep_id", "group_size")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which of equal ``documents`` stays, with the SHA-256 of each normalised text."""
    return exact_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
