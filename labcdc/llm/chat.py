"""Conversations as token ids with a mask over what the assistant says."""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A turn is TURN role TEXT text END.  The markers are tokens of their own.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
OPENING = "<|"
FORMATTED = "conv_id long, formatted string, ids array<int>, ends array<int>, loss array<boolean>"
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def escape(text: str) -> str:
    """A text in which no marker can begin; :func:`unescape` gives the text back."""
    return text.replace(OPENING, OPENING + "|")


def unescape(text: str) -> str:
    return text.replace(OPENING + "|", OPENING)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation as one text, and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == "assistant" and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = (t.removesuffix(END).split(TEXT, 1) for t in formatted.split(TURN)[1:])
    return [(unescape(role), unescape(text)) for role, text in turns]


@functools.lru_cache(maxsize=2)
def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def token_loss(spans: list[tuple[int, int]], ends: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the sorted spans.  A token reaches from the end of the one before to its own."""
    if not spans:
        return np.zeros(len(ends), bool)
    starts = np.concatenate([[0], ends[:-1]])
    first, last = np.array(spans).T
    k = np.searchsorted(first, starts, side="right") - 1
    # The later tokens of a character that takes several reach over nothing; they go with the first.
    inside = (k >= 0) & (ends <= last[k])
    empty = starts == ends
    at = np.maximum.accumulate(np.where(empty, 0, np.arange(len(ends))))
    return inside[at]


def format_conversations(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``formatted`` (the rendered text), ``ids`` (its tokens), ``ends``
    (where each token ends in it, in characters) and ``loss`` (whether the
    token belongs to an assistant's text).  Turns are ordered by turn, role and
    text, nulls first; repeated rows are repeated turns; a null role or text is
    empty; rows with a null id form one conversation.
    """
    turns = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_file)
        schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("ids", pa.list_(pa.int32())),
                            ("ends", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                out = []
                for conv, said in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    text, spans = render([(t["role"] or "", t["text"] or "") for t in said])
                    code = tokenizer.encode(text, add_special_tokens=False)
                    ends = np.maximum.accumulate(np.array([e for _, e in code.offsets], np.int32))
                    out.append({"conv_id": conv, "formatted": text, "ids": code.ids, "ends": ends, "loss": token_loss(spans, ends)})
                yield pa.RecordBatch.from_pylist(out, schema)

    return turns.mapInArrow(run, FORMATTED)


def masked_texts(formatted: str, ends: np.ndarray, loss: np.ndarray) -> list[str]:
    """The texts under the mask, unescaped, one for each unbroken run of tokens."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], loss.astype(np.int8), [0]])))
    starts = np.concatenate([[0], ends])
    return [unescape(formatted[starts[a]:starts[b]]) for a, b in edges.reshape(-1, 2)]


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, taken from formatted conversations."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in READ_BACK.split(", ")]
        for batch in batches:
            out = []
            for conv, text, ends, loss in zip(*(batch.column(c) for c in ("conv_id", "formatted", "ends", "loss"))):
                text = text.as_py()
                turns = parse(text)
                said = "".join(masked_texts(text, ends.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)))
                out.append((conv.as_py(), len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                            len(said), hashlib.sha256(said.encode()).hexdigest(), len(text)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return formatted.mapInArrow(run, READ_BACK)


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations with the default tokenizer and read the result back as digests."""
    return read_back(format_conversations(rows, default_tokenizer()))
