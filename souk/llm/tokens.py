"""Token ids of whole columns of text, equal to encoding each text on its own but many times faster.

BPE tokenizers never join a space to what precedes it, nor a Latin letter to a punctuation mark behind it. A
text's ids are therefore those of its parts between such places. A column is cut into parts at once, each
distinct part is encoded once and remembered, and the ids are put together by array lookups.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from souk.llm.words import blocks, bytes_of

SPACE = ord(" ")
LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
MARK = np.array([32 < b < 127 and not chr(b).isalnum() for b in range(256)])
SEPARATOR = "\1"
AT_ONCE = 50  # new parts in one call; longer texts are slower to encode
BLOCK_BYTES = 1 << 22  # of text in one go; its parts and their places take many times as much memory


class ColumnEncoder:
    """Encodes text columns with a tokenizer file of one of two kinds.

    Byte-level BPE keeps white space: only a space followed by more white space, or by the end, belongs to a
    longer piece, and a text with one is encoded in one go. BPE with word ends drops white space. Texts that
    spell a special token are encoded in one go, too.
    """

    def __init__(self, path: str, remembered: int = 700_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer, self.remembered = Tokenizer.from_file(path), remembered
        self.drops_space = bool(self.tokenizer.model.end_of_word_suffix)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.starts_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.starts_word[[i for token, i in self.tokenizer.get_vocab().items() if token[0] == "Ġ"]] = True
        self.separator = self._ids(SEPARATOR)[0]
        self._forget()

    def _forget(self) -> None:
        self.known, self.pool = {}, np.zeros(0, np.uint32)
        self.start, self.length, self.odd = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _together(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts one after another and the number of each part's ids, from a few calls."""
        end = f" {SEPARATOR} " if self.drops_space else ""
        texts = [end.join(parts[i:i + AT_ONCE]) + end for i in range(0, len(parts), AT_ONCE)]
        found = [np.array(encoded.ids, np.uint32) for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        if self.drops_space:
            return ids[ids != self.separator], np.diff(np.flatnonzero(ids == self.separator), prepend=-1) - 1
        return ids, np.diff(np.flatnonzero(self.starts_word[ids]), append=len(ids))

    def _learn(self, parts: list[bytes]) -> None:
        joined, alone, odd = [], [], set()
        for part in parts:
            text = part.decode("utf-8", "replace")
            if self.drops_space:
                apart = SEPARATOR in text
            elif apart := text[0] != " " or text[1:2].isspace() or len(text) == 1:
                if text[0] == " ":
                    odd.add(part)
            (alone if apart else joined).append((part, text))
        ids, length = self._together([text for _, text in joined])
        single = [np.array(self._ids(text), np.uint32) for _, text in alone]
        length = np.concatenate([length, np.array(list(map(len, single)), np.int64)])
        self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(length) - length])
        self.length = np.concatenate([self.length, length])
        parts = [part for part, _ in joined + alone]
        self.odd = np.concatenate([self.odd, np.array([part in odd for part in parts], bool)])
        self.pool = np.concatenate([self.pool, ids, *single])
        self.known.update(zip(parts, range(len(self.known), len(self.length))))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids end. Nulls count as empty."""
        ids, ends, size = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)], 0
        for block in blocks([pa.record_batch([texts], ["text"])], size=BLOCK_BYTES):
            found, found_ends = self._encoded(block["text"])
            ids.append(found)
            ends.append(found_ends + size)
            size += len(found)
        return np.concatenate(ids), np.concatenate(ends)

    def _encoded(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of one block of texts, and where each text's ids end."""
        if len(self.known) > self.remembered:
            self._forget()
        offsets, data = bytes_of(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        cut = data == SPACE
        cut[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        at = np.flatnonzero(cut)
        parts = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(np.append(at, len(data))), pa.py_buffer(data)])
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        numbers = [*map(self.known.get, distinct)]
        if new := [part for part, number in zip(distinct, numbers) if number is None]:
            self._learn(new)
            numbers = [self.known[part] if number is None else number for part, number in zip(distinct, numbers)]
        part = np.array(numbers, np.int64)[coded.indices.to_numpy()]
        length = self.length[part]
        ends = np.cumsum(length)
        ids = self.pool[np.repeat(self.start[part] - ends + length, length) + np.arange(ends[-1])]
        first = np.searchsorted(at, offsets)  # of each text's parts
        text_ends = np.append(0, ends)[first]
        odd = np.diff(np.append(0, np.cumsum(self.odd[part]))[first]) > 0
        for token in self.special:
            odd |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
        return self._replaced(texts, ids, text_ends, np.flatnonzero(odd)) if odd.any() else (ids, text_ends[1:])

    def _replaced(self, texts: pa.Array, ids: np.ndarray, ends: np.ndarray, odd: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode some texts in one go instead."""
        pieces, done, length = [], 0, np.diff(ends)
        for i in odd:
            whole = np.array(self._ids(texts[int(i)].as_py()), np.uint32)
            pieces += [ids[done:ends[i]], whole]
            done, length[i] = ends[i + 1], len(whole)
        return np.concatenate([*pieces, ids[done:]]), np.cumsum(length)


@lru_cache(maxsize=1)
def encoder(path: str) -> ColumnEncoder:
    """The encoder of a Python worker, which serves one task after another."""
    return ColumnEncoder(path)


def closed(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put ``end_id`` behind each text."""
    return np.insert(ids, ends, end_id), ends + np.arange(1, len(ends) + 1)
