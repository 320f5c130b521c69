"""Split whole columns of text into words without touching single words in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 24


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where each text starts (and the last one ends) in the column's bytes, and these bytes."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None:
        return offsets - offsets[0], np.zeros(0, np.uint8)
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches where needed, so that each holds about ``size`` bytes of text at most, or a single row."""
    for batch in batches:
        offsets, _ = bytes_of(batch[column])
        start = 0
        while start < len(batch):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
            yield batch.slice(start, end - start)
            start = end


def split_words(texts: pa.Array, letters: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of a column in order, as bytes, and for each the number of the text it stands in.

    ``letters`` gives for each of the 256 byte values the byte to write in its place, or 0 if it ends a word.
    """
    offsets, data = bytes_of(texts)
    data = letters[data]
    held = data != 0
    first = held.copy()
    first[1:] &= ~held[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    first[starts] = held[starts]  # words do not run on from one text to the next
    ends = np.append(np.flatnonzero(first[held]), np.count_nonzero(held)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[held])])
    return words, np.searchsorted(offsets[:-1], np.flatnonzero(first), side="right") - 1
