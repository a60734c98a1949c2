"""Packing of tokenized documents into training sequences of fixed length."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
KNOWN_WORDS = 400_000


class TokenBytes(dict):
    """Token ids as little-endian 32-bit integers, remembered for each word.

    A token never spans from a word into the space after it, so a text without
    double spaces is the sum of its words, each with the space before it.
    Control tokens, such as one for the end of a text, are listed in the JSON
    file of the same name; where a text holds one as characters, that is its token.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        described = ranks_file.removesuffix(".tiktoken") + ".json"
        self.control = {}
        if os.path.exists(described):
            with open(described, encoding="utf-8") as f:
                self.control = {t["content"]: t["id"].to_bytes(4, "little") for t in json.load(f).get("added_tokens", [])}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.control, key=len, reverse=True))) + ")").split

    def direct(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text).astype("<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = ids = self.direct(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.control):
            return b"".join(self.control.get(part) or self.encode(part) for part in self.split(text) if part)
        if "  " in text or text[-1:] == " ":
            return self.direct(text)
        first, *rest = text.split(" ")
        return self.direct(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=2)
def token_bytes(ranks_file: str) -> TokenBytes:
    return TokenBytes(ranks_file)


class OpenSequences:
    """Best fit over a fixed number of open sequences.

    Bit ``f`` of ``free`` is set while a sequence with ``f`` free tokens is
    open, so the fullest one with room is the lowest set bit from the piece's
    length on.  When too many are open, the fullest closes.
    """

    def __init__(self, size: int, limit: int, first_id: int):
        self.size, self.limit, self.next_id = size, limit, first_id
        self.free, self.by_free, self.open = 0, {}, 0

    def _take(self, free: int) -> int:
        ids = self.by_free[free]
        taken = ids.pop()
        if not ids:
            self.free &= ~(1 << free)
        self.open -= 1
        return taken

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes the piece, and the piece's offset in it."""
        fits = self.free >> length
        if fits:
            free = length + (fits & -fits).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.size, self.next_id
            self.next_id += 1
        if left := free - length:
            self.by_free.setdefault(left, []).append(sequence)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.size - free


def pieces(ids: bytes, size: int) -> Iterator[tuple[int, int]]:
    """(start, length) of each piece: whole sequences, after a shorter first piece if need be."""
    n = len(ids) // 4
    start = 0
    length = (n - 1) % size + 1
    while start < n:
        yield start, length
        start, length = start + length, size


def pack(docs: DataFrame, ranks_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024,
         end_id: int = 2, open_sequences: int = 1024) -> DataFrame:
    """Tokenize every document and pack the pieces into sequences of at most ``size`` tokens.

    Each input partition packs its own documents as they arrive, so nothing is
    shuffled.  Pieces are placed in runs of twice the number of open sequences,
    longest first.  Only documents over ``size`` tokens are cut.  A null text is
    empty and has its end token alone; repeated rows are packed each; a null id stays null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = token_bytes(ranks_file)
        end = end_id.to_bytes(4, "little")
        sequences = OpenSequences(size, open_sequences, TaskContext.get().partitionId() << 32)

        def placed(run: list[list]) -> pa.RecordBatch:
            run.sort(key=lambda p: -p[3])
            for p in run:
                p += sequences.place(p[3])
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*run), types)], names)

        names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
        types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
        waiting: list[list] = []
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                for k, (start, length) in enumerate(pieces(ids, size)):
                    waiting.append([doc, k, start, length, zlib.crc32(ids[4 * start:4 * (start + length)])])
                    if len(waiting) >= 2 * open_sequences:
                        yield placed(waiting)
                        waiting = []
        if waiting:
            yield placed(waiting)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)


def default_ranks() -> str:
    """The byte-level BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
