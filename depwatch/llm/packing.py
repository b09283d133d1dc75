"""Packing tokenised documents into training sequences of fixed length.

Every partition packs its documents as they stream by, with a fixed number of
open windows: a piece goes into the open window that it fills best; if it fits
none, the fullest window is emitted and a new one opened.  Memory therefore
stays bounded however large the partition is.  The windows still open at the
end of the partitions are few; they are merged last, cut where needed.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depwatch.llm.storage import stored

END_OF_DOCUMENT = 0
SCHEMA = ("doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, open boolean")
#: Open windows whose leftovers one task merges.
MERGED_WINDOWS = 4096


class TokenEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    ``ranks`` is the path of a byte-level BPE rank file.  ``added`` is that of a
    tokenizer's JSON file, whose added tokens are looked for in texts; without it,
    they are ordinary text.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    #: Runs of white space that are too long for the pattern; but for the last character before a word, one piece.
    LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

    def __init__(self, ranks: str, added: str | None = None):
        with open(ranks, "rb") as lines:
            merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {}
        if added:
            with open(added, encoding="utf-8") as file:
                special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._bpe = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=merges, special_tokens=special)

    def __call__(self, text: str) -> bytes:
        ids, at = [], 0
        for run in self.LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._encode(text[at:run.start()]) + self._bpe._encode_single_piece(text[run.start():end])
            at = end
        return np.array(ids + self._encode(text[at:]), dtype="<u4").tobytes()

    def _encode(self, text: str) -> list[int]:
        return self._bpe.encode(text, allowed_special="all")


class Packer:
    """Best-fit packing with a bounded number of open windows.

    A piece is (doc_id, start, ids as bytes, doc_tokens).  ``full`` holds the
    finished windows until they are taken.
    """

    def __init__(self, length: int, windows: int):
        self.length, self.windows = length, windows
        self.open: list[tuple[int, list[tuple]]] = []  # (tokens, pieces)
        self.full: list[list[tuple]] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        """Cut whole windows off a document and place the rest."""
        total = len(ids) // 4
        for start in range(0, total, self.length):
            piece = (doc, start, ids[4 * start:4 * (start + self.length)], total)
            size = min(self.length, total - start)
            if size == self.length:
                self.full.append([piece])
            else:
                self._place(piece, size)

    def _place(self, piece: tuple, size: int) -> None:
        fits = [(used, k) for k, (used, _) in enumerate(self.open) if used + size <= self.length]
        if fits:
            used, k = max(fits)
            self.open[k][1].append(piece)
            if used + size == self.length:
                self.full.append(self.open.pop(k)[1])
            else:
                self.open[k] = (used + size, self.open[k][1])
            return
        if len(self.open) == self.windows:
            fullest = max(range(len(self.open)), key=lambda k: self.open[k][0])
            self.full.append(self.open.pop(fullest)[1])
        self.open.append((size, [piece]))


def _rows(windows: list[list[tuple]], first_id: int, still_open: bool) -> pa.RecordBatch:
    rows = []
    for k, pieces in enumerate(windows):
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, ids, total, first_id + k, offset, still_open))
            offset += len(ids) // 4
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    names = [part.split()[0] for part in SCHEMA.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def _merged(pieces: list[tuple], length: int) -> Iterator[list[tuple]]:
    """Join pieces end to end into full windows; the last ones are as long as powers of two."""
    left = sum(len(p[2]) // 4 for p in pieces)
    waiting = pieces[::-1]
    while left:
        room = length if left >= length else 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            doc, start, ids, total = waiting.pop()
            taken = min(room, len(ids) // 4)
            window.append((doc, start, ids[:4 * taken], total))
            if 4 * taken < len(ids):
                waiting.append((doc, start + taken, ids[4 * taken:], total))
            room -= taken
        yield window


def pack(docs: DataFrame, ranks: str, length: int = 1024, windows: int = 64, added: str | None = None) -> DataFrame:
    """One row per piece of a document: where it came from and where it lies.

    ``ranks`` is the path of a byte-level BPE rank file that every executor can
    read, ``added`` that of a tokenizer's JSON file with added tokens, if texts are
    to be searched for them.  Returns doc_id, ``start`` (tokens of the document
    before the piece), ``ids`` (the piece's token ids, little-endian unsigned
    32-bit), ``doc_tokens`` (tokens of the document, its end mark included),
    ``sequence_id`` and ``offset`` (place in the sequence, without gaps).

    Sequences hold at most ``length`` tokens and are to be padded to it; only
    the last ones of the merge are shorter, each a power of two long, and need
    no padding.  A null or empty text has one token, its end mark.  Repeated
    rows and null ids are packed like others.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    # Ids stay apart: each task numbers its own sequences, and a merge task follows the others.
    per_task = 1 << 33

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, packer = TokenEncoder(ranks, added), Packer(length, windows)
        following = TaskContext.get().partitionId() * per_task
        end = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc, encoder(text.as_py() or "") + end)
                if len(packer.full) >= 512:
                    yield _rows(packer.full, following, False)
                    following, packer.full = following + len(packer.full), []
        yield _rows(packer.full, following, False)
        yield _rows([w for _, w in packer.open], following + len(packer.full), True)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        pieces = [tuple(r.values())[:4] for batch in batches for r in batch.to_pylist()]
        first = (TaskContext.get().partitionId() + (1 << 29)) * per_task
        yield _rows(list(_merged(pieces, length)), first, False)

    first = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                   .mapInArrow(packed, SCHEMA), "packed")
    left = first.where("open")
    tasks = 1 + left.select("sequence_id").distinct().count() // MERGED_WINDOWS
    rest = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, SCHEMA)
    return first.where("not open").unionByName(stored(rest, "merged")).drop("open")
