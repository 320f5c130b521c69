"""Token ids stored as one wavelet matrix per shard.

A wavelet matrix keeps a sequence of ids as bit planes, most significant first. Each plane is followed by a
stable partition of the sequence into zeros and ones, so counting bits in a plane leads from an id's place
in one plane to its place in the next. That gives access to any token, the number of times an id occurs
before a position (rank) and the position of its k-th occurrence (select), all from the stored planes.

Shards are Parquet files with one row each, written by Spark's own committed writer: the planes, the
document ids and the number of tokens of each document. A lost task rewrites its own files only.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.tokens import closed, encoder
from souk.llm.words import blocks

HEAD = struct.Struct("<QQ")
BLOCK = 512  # bits per entry of a plane's rank directory


class WaveletMatrix:
    """Bit planes with rank and select over one sequence of unsigned ids."""

    def __init__(self, size: int, planes: list[tuple[np.ndarray, np.ndarray]]):
        self.size = size
        self.planes = planes  # (packed bits, ones before each block), most significant plane first
        self.zeros = [size - int(ones[-1]) for _, ones in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        rest, planes = np.asarray(ids, np.uint32), []
        depth = max(1, int(rest.max(initial=0)).bit_length())
        rest = rest.astype(np.uint16 if depth <= 16 else np.uint32)
        for shift in reversed(range(depth)):
            bits = rest & rest.dtype.type(1 << shift) != 0
            packed = np.packbits(bits, bitorder="little")
            counts = np.bitwise_count(np.pad(packed, (0, -len(packed) % (BLOCK // 8)))).reshape(-1, BLOCK // 8)
            ones = np.concatenate([[0], np.cumsum(counts.sum(axis=1, dtype=np.uint32), dtype=np.uint32)]).astype(np.uint32)
            planes.append((packed, ones))
            rest = np.concatenate([rest[~bits], rest[bits]])
        return cls(len(rest), planes)

    def to_bytes(self) -> bytes:
        return b"".join([HEAD.pack(self.size, len(self.planes)), *(x.tobytes() for plane in self.planes for x in plane)])

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        size, depth = HEAD.unpack_from(data)
        packed, blocks, at, planes = -(-size // 8), -(-size // BLOCK) + 1, HEAD.size, []
        for _ in range(depth):
            bits = np.frombuffer(data, np.uint8, packed, at)
            planes.append((bits, np.frombuffer(data, np.uint32, blocks, at + packed)))
            at += packed + 4 * blocks
        return cls(size, planes)

    def _ones(self, plane: int, end: int) -> int:
        """Set bits of a plane before position ``end``."""
        packed, ones = self.planes[plane]
        block, byte = end // BLOCK, end // 8
        count = int(ones[block]) + int(np.bitwise_count(packed[block * (BLOCK // 8):byte]).sum())
        return count + (int(packed[byte]) & (1 << end % 8) - 1).bit_count() if end % 8 else count

    def _find(self, plane: int, bit: int, k: int) -> int:
        """Position of the k-th (from 0) bit of a plane that equals ``bit``."""
        packed, ones = self.planes[plane]
        before = ones if bit else np.arange(len(ones)) * BLOCK - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(packed[block * (BLOCK // 8):(block + 1) * (BLOCK // 8)], bitorder="little")
        return block * BLOCK + int(np.flatnonzero(bits == bit)[k - int(before[block])])

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane, (packed, _) in enumerate(self.planes):
            bit = packed[at // 8] >> at % 8 & 1
            ones = self._ones(plane, at)
            at = self.zeros[plane] + ones if bit else at - ones
            value = value << 1 | int(bit)
        return value

    def _span(self, value: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            bit = value >> len(self.planes) - 1 - plane & 1
            low, high = self._ones(plane, start), self._ones(plane, end)
            start, end = (self.zeros[plane] + low, self.zeros[plane] + high) if bit else (start - low, end - high)
        return start, end

    def rank(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before position ``end`` (by default in the whole sequence)."""
        start, stop = self._span(value, self.size if end is None else end)
        return stop - start

    def select(self, value: int, k: int) -> int:
        """The position of the k-th (from 0) occurrence of an id."""
        start, stop = self._span(value, self.size)
        if not 0 <= k < stop - start:
            raise IndexError(k)
        at = start + k
        for plane in reversed(range(len(self.planes))):
            bit = value >> len(self.planes) - 1 - plane & 1
            at = self._find(plane, bit, at - self.zeros[plane] if bit else at)
        return at

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing the partitions from the last plane up."""
        rest = np.zeros(self.size, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for depth, (packed, _) in enumerate(reversed(self.planes)):
            bits = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
            above = np.empty_like(rest)
            zeros = self.size - int(np.count_nonzero(bits))
            above[~bits], above[bits] = rest[:zeros], rest[zeros:] | rest.dtype.type(1 << depth)
            rest = above
        return rest.astype(np.uint32)


SHARD = "part int, before bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes binary"


def _one_list(parts: list[pa.Array]) -> pa.ListArray:
    """A column of one row that lists all values."""
    values = pa.concat_arrays(parts)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def write_token_shards(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, shard_tokens: int = 1 << 22) -> None:
    """Encode every document and write the ids in ascending doc_id order, one wavelet matrix per file.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every executor can read; ``end_id``
    follows each document. A shard closes once it holds ``shard_tokens`` ids; documents are never split.
    A null text counts as empty, null ids come first, and rows of equal id are ordered by their text.
    """
    def encode(batches):
        part, before, size, encode_texts = TaskContext.get().partitionId(), 0, 0, encoder(tokenizer)
        pieces, lengths, names = [], [], []

        def shard():
            nonlocal before, size, pieces, lengths, names
            row = {"part": pa.array([part], pa.int32()), "before": [before], "n_tokens": [size], "doc_ids": _one_list(names),
                   "lengths": _one_list([pa.array(n) for n in lengths]), "planes": [WaveletMatrix.of(np.concatenate(pieces)).to_bytes()]}
            before, size, pieces, lengths, names = before + size, 0, [], [], []
            return pa.RecordBatch.from_pydict(row)

        for batch in blocks(batches):
            ids, ends = closed(*encode_texts(batch["text"]), end_id)
            ends, first = np.append(0, ends), 0
            while first < len(batch):
                last = min(len(batch), int(np.searchsorted(ends, ends[first] + shard_tokens - size)))
                pieces.append(ids[ends[first]:ends[last]])
                lengths.append(np.diff(ends[first:last + 1]))
                names.append(batch["doc_id"].slice(first, last - first))
                size, first = size + len(pieces[-1]), last
                if size >= shard_tokens:
                    yield shard()
        if size:
            yield shard()

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, SHARD).write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(folder)


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shards with ``start``: how many ids all earlier shards hold.

    Only one number per written partition is summed in order, so that step stays small at any size.
    """
    shards = spark.read.schema(SHARD).parquet(folder)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
               .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")))
    return shards.join(F.broadcast(offsets), "part").withColumn("start", F.col("offset") + F.col("before")).drop("offset")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: doc_id, start (ids before it), n_tokens, and the crc32 of its ids."""
    def decode(batches):
        for batch in batches:
            for start, names, lengths, planes in zip(*batch.columns):
                ids, lengths = WaveletMatrix.from_bytes(planes.as_py()).ids(), lengths.values.to_numpy()
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                yield pa.record_batch([names.values, pa.array(start.as_py() + ends - lengths), pa.array(lengths), pa.array(crcs, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (read_token_shards(spark, folder).select("start", "doc_ids", "lengths", "planes")
            .mapInArrow(decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
