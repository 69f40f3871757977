"""Token counts of whole texts by a SentencePiece model."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

#: UTF-8 bytes of text that one call of the encoder gets at most, but for a
#: single segment that has no safe boundary.
BATCH_BYTES = 1 << 20
#: Characters after which a long text is split at the next safe boundary.
SEGMENT_CHARS = 4096
#: The mark that stands for a space in the model's pieces.
SPACE_MARK = "▁"


@lru_cache(maxsize=2)
def _encoder(model_path: str) -> tuple[sentencepiece.SentencePieceProcessor, bool]:
    """The encoder, and whether a text may be split before a space.

    It may when no piece continues from a letter into a space and the encoder
    puts a space before each text by itself: the two parts then have the
    pieces of the whole.
    """
    sp = sentencepiece.SentencePieceProcessor(model_file=model_path)
    inner = re.compile(f"[^{SPACE_MARK}]{SPACE_MARK}")
    closed = not any(inner.search(sp.id_to_piece(i)) for i in range(sp.get_piece_size()))
    return sp, closed and sp.encode("a b") == sp.encode("a") + sp.encode("b")


def segments(text: str, size: int = SEGMENT_CHARS) -> list[str]:
    """``text`` split before single spaces that follow an ASCII letter or
    digit and precede one; that space itself is dropped, as the encoder adds
    one to each segment. Without such a space the text stays whole."""
    found, start = [], 0
    boundary = re.compile(r"(?<=[A-Za-z0-9]) (?=[A-Za-z0-9])")
    while len(text) - start > size and (m := boundary.search(text, start + size)):
        found.append(text[start:m.start()])
        start = m.end()
    return [*found, text[start:]]


def _lengths(parts: list[str], encoder: sentencepiece.SentencePieceProcessor) -> Iterator[int]:
    """Token counts of the parts, encoded in calls of about equal bytes."""
    block, size = [], 0
    for part in parts:
        block.append(part)
        size += len(part.encode())
        if size >= BATCH_BYTES:
            yield from map(len, encoder.encode(block, num_threads=1))
            block, size = [], 0
    if block:
        yield from map(len, encoder.encode(block, num_threads=1))


def count_tokens(docs: DataFrame, model_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """One row per input row: the id, ``n_bytes`` (UTF-8) and ``n_tokens``.

    Tokens are those of the model without begin or end marks. A null text
    counts as empty and has 0 tokens. Repeated rows stay. ``model_path`` must
    be readable on every executor. Only lengths leave the Python workers.
    """
    id_type = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, closed = _encoder(model_path)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            parts = [segments(t) if closed else [t] for t in texts]
            lengths = _lengths([p for own in parts for p in own], encoder)
            counts = [sum(next(lengths) for _ in own) for own in parts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(counts, pa.int64())], names=[id_column, "n_bytes", "n_tokens"])

    return docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {id_type}, n_bytes long, n_tokens long")
