"""Token ids of a corpus as wavelet matrices: compressed files that answer questions in place.

A wavelet matrix stores one bit-plane per bit of the ids. Ranks (how many ones come before a place)
lead from plane to plane, so a token can be read, counted or found without unpacking the rest.
Each shard is one row in a Parquet file of its own; Spark's writer compresses and commits it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.encoding import encoder, slices, tokenizer_file
from claimflow.llm.tables import read
from claimflow.session import fresh_dir

BLOCK = 512
SHARD_SCHEMA = ("part int, shard int, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
                "planes array<binary>, ranks array<binary>")


class WaveletMatrix:
    """A sequence of ids below 2 ** (number of planes)."""

    def __init__(self, n: int, planes: list[bytes], ranks: list[bytes]):
        self.n = n
        self.planes = [np.frombuffer(p, np.uint8) for p in planes]
        self.ranks = [np.frombuffer(r, np.uint32) for r in ranks]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        """Planes from the highest bit down; after each, ids with a 0 there move before the others."""
        planes, ranks = [], []
        for bit in range(bits - 1, -1, -1):
            ones = (ids >> bit & 1).astype(bool)
            packed = np.packbits(ones)
            padded = np.zeros(-(-len(packed) // (BLOCK // 8)) * (BLOCK // 8), np.uint8)
            padded[:len(packed)] = packed
            per_block = np.bitwise_count(padded).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.uint32)
            planes.append(packed.tobytes())
            ranks.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32).tobytes())
            ids = np.concatenate([ids[np.flatnonzero(~ones)], ids[np.flatnonzero(ones)]])
        return cls(len(ids), planes, ranks)

    def _ones(self, plane: int, i: int) -> int:
        """Ones before place i."""
        block, bits = i // BLOCK, self.planes[plane]
        count = int(self.ranks[plane][block]) + int(np.bitwise_count(bits[block * BLOCK // 8:i // 8]).sum())
        return count + (int(bits[i // 8]) >> 8 - i % 8).bit_count() if i % 8 else count

    def _zeros(self, plane: int) -> int:
        return self.n - int(self.ranks[plane][-1])

    def access(self, i: int) -> int:
        """The id at place i."""
        value = 0
        for p, bits in enumerate(self.planes):
            one = int(bits[i // 8]) >> 7 - i % 8 & 1
            i = self._zeros(p) + self._ones(p, i) if one else i - self._ones(p, i)
            value = value << 1 | one
        return value

    def _range(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a value in [start, end) lie after the last plane."""
        for p in range(len(self.planes)):
            a, b = self._ones(p, start), self._ones(p, end)
            if value >> len(self.planes) - 1 - p & 1:
                start, end = self._zeros(p) + a, self._zeros(p) + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        """How often a value occurs in [start, end)."""
        a, b = self._range(value, start, self.n if end is None else end)
        return b - a

    def _select(self, plane: int, one: int, k: int) -> int:
        """The place of the k-th one or zero (from 0) of a plane."""
        ranks = self.ranks[plane].astype(np.int64)
        before = ranks if one else np.arange(len(ranks)) * BLOCK - ranks
        block = int(np.searchsorted(before, k, side="right")) - 1
        bits = np.unpackbits(self.planes[plane][block * BLOCK // 8:(block + 1) * BLOCK // 8])
        return block * BLOCK + int(np.flatnonzero(bits == one)[k - int(before[block])])

    def find(self, value: int, k: int) -> int:
        """The place of the k-th occurrence of a value, from 0."""
        start, end = self._range(value, 0, self.n)
        if not 0 <= k < end - start:
            raise IndexError(f"{value} occurs {end - start} times")
        i = start + k
        for p in range(len(self.planes) - 1, -1, -1):
            one = value >> len(self.planes) - 1 - p & 1
            i = self._select(p, one, i - self._zeros(p) if one else i)
        return i

    def decode(self) -> np.ndarray:
        """All ids, by undoing the planes' moves from the last to the first."""
        ids = np.zeros(self.n, np.uint32)
        for p in range(len(self.planes) - 1, -1, -1):
            ones = np.unpackbits(self.planes[p], count=self.n).astype(bool)
            zeros, moved = self.n - int(ones.sum()), np.empty_like(ids)
            moved[np.flatnonzero(~ones)] = ids[:zeros]
            moved[np.flatnonzero(ones)] = ids[zeros:] | np.uint32(1 << len(self.planes) - 1 - p)
            ids = moved
        return ids


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id",
                       text_col: str = "text", shard_tokens: int = 1 << 20) -> None:
    """Encode documents in ascending id order into shards of about ``shard_tokens`` ids under ``path``.

    ``end_id`` closes each document; a null text is empty. Null ids come first. A document is never split
    over shards. A shard has as many bit-planes as the largest id of the tokenizer, or ``end_id``, needs. Ids that
    aren't whole numbers must be numbered first: ``id_col`` is read as a long.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, tokens_of = TaskContext.get().partitionId(), encoder(tokenizer)
        bits = max(end_id, *tokens_of.tokenizer.get_vocab(with_added_tokens=True).values()).bit_length()
        schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
                            ("planes", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary()))])
        made, ids, tokens, size = 0, [], [], 0

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(b"".join(tokens), np.uint32), bits)
            ends = np.cumsum([len(t) // 4 for t in tokens]).tolist()
            return pa.RecordBatch.from_pylist([{
                "part": part, "shard": made, "n_tokens": matrix.n, "doc_ids": ids, "doc_ends": ends,
                "planes": [p.tobytes() for p in matrix.planes],
                "ranks": [r.tobytes() for r in matrix.ranks]}], schema)
        for batch in batches:
            for some in slices(batch, 1):
                for doc_id, encoded in zip(some.column(0).to_pylist(), tokens_of.encode_closed(some.column(1), end_id)):
                    ids.append(doc_id)
                    tokens.append(encoded)
                    size += len(encoded) // 4
                    if size >= shard_tokens:
                        yield shard()
                        made, ids, tokens, size = made + 1, [], [], 0
        if ids:
            yield shard()
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("maxRecordsPerFile", 1).parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back from their shards: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` is the number of ids of all documents before it. Shards are added up within the part of
    the corpus they were written by, and those parts with each other.
    """
    files = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = files.select("part", "shard", "n_tokens")
    earlier = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total")).withColumn(
        "part_start", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)))
    starts = sizes.withColumn("shard_start", F.coalesce(F.sum("n_tokens").over(
        Window.partitionBy("part").orderBy("shard").rowsBetween(*earlier)), F.lit(0))).drop("n_tokens")

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["planes"], row["ranks"]).decode().tobytes()
                ends = row["doc_ends"]
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(ends), pa.int32()), pa.array([row["shard"]] * len(ends), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(begins, pa.int64()),
                     pa.array([b - a for a, b in zip(begins, ends)], pa.int64()),
                     pa.array([zlib.crc32(ids[4 * a:4 * b]) for a, b in zip(begins, ends)], pa.int64())],
                    ["part", "shard", "doc_id", "begin", "n_tokens", "ids_crc32"])
    docs = files.mapInArrow(documents, "part int, shard int, doc_id long, begin long, n_tokens long, ids_crc32 long")
    return (docs.join(starts, ["part", "shard"]).join(parts, "part")
            .select("doc_id", (F.col("part_start") + F.col("shard_start") + F.col("begin")).alias("start"),
                    "n_tokens", "ids_crc32"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place and checksum in the token files written from the corpus."""
    path = fresh_dir(spark, "token-shards")
    write_token_shards(read(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_shards(spark, path)
