"""Pack documents into training sequences of a fixed length, wasting as little room as possible.

Each task packs its own documents best-fit: a piece goes where it leaves the least room. Sequences that are
full or nearly so are done. The others are then treated as items themselves: the leftovers of several tasks
are packed best-fit together, and those of several such groups again, until one group remains. Token ids are
written once and stay where they are; only the sizes of leftover sequences travel.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.tokens import closed, encoder
from souk.llm.words import blocks
from souk.session import materialize


class OpenSequences:
    """Sequences that still have room, found by how much they have."""

    def __init__(self, length: int):
        self.length, self.by_room, self.rooms, self.held = length, [[] for _ in range(length + 1)], 0, 0

    def add(self, name: int, room: int) -> None:
        if room:
            self.by_room[room].append(name)
            self.rooms |= 1 << room
            self.held += 1

    def place(self, size: int) -> tuple[int, int] | None:
        """Put an item of ``size`` where it leaves the least room: (sequence, place in it), or None if it fits nowhere."""
        fitting = self.rooms >> size
        if not fitting:
            return None
        room = size + (fitting & -fitting).bit_length() - 1
        name = self.by_room[room].pop()
        self.held -= 1
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.add(name, room - size)
        return name, self.length - room

    def keep_emptiest(self, most: int) -> None:
        """Close the fullest sequences until at most ``most`` are open."""
        for room, names in enumerate(self.by_room):
            if self.held <= most:
                return
            closed_here = min(len(names), self.held - most)
            del names[:closed_here]
            self.held -= closed_here
            if closed_here and not names:
                self.rooms ^= 1 << room

    def left(self) -> dict[int, int]:
        """Each open sequence and the room in it."""
        return {name: room for room, names in enumerate(self.by_room) for name in names}


PIECES = "doc_id bigint, piece int, start bigint, length bigint, token_ids binary, sequence_id bigint, offset bigint, room int"


def _packed_by_task(docs: DataFrame, tokenizer: str, length: int, end_id: int, most_open: int) -> DataFrame:
    """Every piece with its ids and its place in one of its task's sequences."""
    def pack(batches):
        encode, left, made = encoder(tokenizer), OpenSequences(length), TaskContext.get().partitionId() << 33
        for batch in blocks(batches):
            ids, ends = closed(*encode(batch["text"]), end_id)
            sizes = np.diff(ends, prepend=0)
            pieces = -(-sizes // length)
            row = np.repeat(np.arange(len(batch)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(length, sizes[row] - piece * length)
            sequence, offset = np.zeros(len(row), np.int64), np.zeros(len(row), np.int64)
            for i in np.argsort(-size, kind="stable"):
                found = left.place(need := int(size[i]))
                if found is None:
                    left.add(made, length - need)
                    found, made = (made, 0), made + 1
                sequence[i], offset[i] = found
            left.keep_emptiest(most_open)
            bounds = np.append(0, np.cumsum(size)) * 4
            token_ids = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds), pa.py_buffer(ids.astype("<u4"))])
            yield pa.record_batch([batch["doc_id"].take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(piece * length), pa.array(size),
                                   token_ids.cast(pa.binary()), pa.array(sequence), pa.array(offset)],
                                  ["doc_id", "piece", "start", "length", "token_ids", "sequence_id", "offset"])

    packed = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECES.removesuffix(", room int"))
    return materialize(packed, "packed-pieces")


def _merged(open_sequences: DataFrame, length: int, spare: int, most_open: int, fan_in: int) -> DataFrame | None:
    """Pack open sequences (sequence_id, size) into each other: (sequence_id, host, shift) of those that move.

    A round packs the leftovers of ``fan_in`` groups of the round before it. It passes on sequences with more
    than ``spare`` free places, the emptiest ``most_open`` of them, so that a group stays small.
    """
    def pack(rows):
        left, result = OpenSequences(length), []
        for name, size in sorted(zip(rows["sequence_id"].tolist(), rows["size"].tolist()), key=lambda item: (-item[1], item[0])):
            found = left.place(size)
            if found is None:
                left.add(name, length - size)
                found = name, 0
            result.append((name, *found))
        left.keep_emptiest(most_open)
        rooms = left.left()
        return pd.DataFrame([(name, host, shift, length - rooms[name] if rooms.get(name, 0) > spare and name == host else None)
                             for name, host, shift in result], columns=["sequence_id", "host", "shift", "size"]).astype({"size": "Int64"})

    last = open_sequences.agg(F.max(F.shiftright("sequence_id", 33))).first()[0]
    groups, rounds = 1, []
    while last is not None and (not rounds or groups <= last):
        groups *= fan_in
        node = F.floor(F.shiftright("sequence_id", 33) / groups)
        rounds.append(materialize(open_sequences.groupBy(node.alias("node")).applyInPandas(
            pack, "sequence_id bigint, host bigint, shift bigint, size bigint"), "merged-sequences"))
        open_sequences = rounds[-1].where("size is not null").select("sequence_id", "size")
    moves = None
    for merged in reversed(rounds):
        moved = merged.where("host <> sequence_id").select("sequence_id", "host", "shift")
        if moves is not None:  # a host may have moved on in a later round
            later = moves.select(F.col("sequence_id").alias("host"), F.col("host").alias("_host"), F.col("shift").alias("_shift"))
            moved = (moved.join(later, "host", "left")
                     .select("sequence_id", F.coalesce("_host", "host").alias("host"), (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift")))
            moved = moved.unionByName(moves)
        moves = moved
    return moves and materialize(moves, "sequence-moves")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, spare: int = 4, most_open: int = 4096,
                   fan_in: int = 16) -> DataFrame:
    """Every document's pieces, their token ids and their places in sequences of at most ``length`` ids.

    ``docs`` has doc_id and text; ``tokenizer`` is the path of a tokenizer file that every executor can read,
    and ``end_id`` follows each document. Only documents longer than a sequence are cut, into pieces of its
    length and a last one that may be shorter. Returns (doc_id, piece, start, length, token_ids, sequence_id,
    offset): ``start`` counts the document's ids before the piece, ``token_ids`` are unsigned 32-bit
    little-endian integers, and the pieces of a sequence follow each other from offset 0 without gaps.

    A sequence is done once it has at most ``spare`` free places. A null text counts as empty and gives one
    piece, the end id. Rows of equal or null doc_id are packed like any others. An empty table gives no rows.
    """
    pieces = _packed_by_task(docs, tokenizer, length, end_id, most_open)
    sizes = pieces.groupBy("sequence_id").agg(F.sum("length").alias("size"))
    moves = _merged(materialize(sizes.where(F.col("size") < length - spare), "open-sequences"), length, spare, most_open, fan_in)
    if moves is None:
        return pieces
    return (pieces.join(moves, "sequence_id", "left")
            .select("doc_id", "piece", "start", "length", "token_ids", F.coalesce("host", "sequence_id").alias("sequence_id"),
                    (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset")))
