"""Pack documents into training sequences of a fixed length, with as few sequences as possible.

Sequences can hold at most ``capacity`` tokens, so pieces have at most that many distinct lengths.
The plan is made on the table of piece counts by length: it looks for one, two or three lengths
that exactly complete a piece, takes the combination as often as the counts allow, and packs what
is left by best fit. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.encoding import encoder, slices, tokenizer_file
from claimflow.llm.tables import read, running_total, stored, uniform

CAPACITY = 1024


def _exact(counts: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, fewest and longest first."""
    if counts[gap]:
        return (gap,)
    there = counts > 0
    def pair(total: int, most: int) -> tuple[int, int] | None:
        long = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        for a in long[there[long] & there[total - long]].tolist():
            if a != total - a or counts[a] > 1:
                return a, total - a
        return None
    if found := pair(gap, gap):
        return found
    for a in np.flatnonzero(there[:max(gap - 1, 0)])[::-1].tolist():
        if 3 * a < gap:
            break
        counts[a] -= 1
        there[a] = counts[a] > 0
        found = pair(gap - a, a)
        counts[a] += 1
        there[a] = True
        if found:
            return a, *found
    return None


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """How often to build a sequence of which lengths: [(lengths, times), ...]. Uses every piece once.

    Takes time by the number of distinct lengths, not of pieces: every step uses up one length.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan: list[tuple[tuple[int, ...], int]] = []

    def take(lengths: tuple[int, ...]) -> None:
        needs = {x: lengths.count(x) for x in lengths}
        times = min(int(left[x]) // n for x, n in needs.items())
        for x, n in needs.items():
            left[x] -= n * times
        plan.append((lengths, times))

    if left[capacity]:
        take((capacity,))
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            rest = _exact(left, capacity - length)
            left[length] += 1
            if rest is None:
                break
            take((length, *rest))

    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by the room that is left
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            room = min((r for r in open_ if r >= length), default=None)
            if room is None:
                lengths, times = (), n
            else:
                lengths, times = open_[room].pop()
                if not open_[room]:
                    del open_[room]
            used = min(times, n)
            if room is not None and used < times:
                open_.setdefault(room, []).append((lengths, times - used))
            fits = 1 if room is not None else capacity // length
            if fits > 1:  # equal pieces follow each other into a new sequence
                used, extra = divmod(n, fits)
                if extra:
                    open_.setdefault(capacity - extra * length, []).append(((length,) * extra, 1))
                if used:
                    open_.setdefault(capacity - fits * length, []).append(((length,) * fits, used))
                n = 0
                continue
            open_.setdefault((room or capacity) - length, []).append(((*lengths, length), used))
            n -= used
    return plan + [x for found in open_.values() for x in found]


def assign_sequences(pieces: DataFrame, length_col: str, ties: list[str],
                     capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    ``ties`` names columns that tell the pieces of one length apart. The pieces of a length are
    numbered in a random order across many tasks, so a very common length is no burden.
    """
    spark = pieces.sparkSession
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}  # capacity rows at most
    places, sequences, used = [], 0, dict.fromkeys(counts, 0)
    for lengths, times in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + times, sequences, offset))
            used[length] += times
            offset += length
        sequences += times
    places = spark.createDataFrame(
        places, "_length int, _from long, _to long, _sequence long, offset long")
    numbered = running_total(pieces.withColumn("_one", F.lit(1)), length_col, "_one",
                             uniform(*[F.col(c) for c in ties]), ties)
    here = ((F.col(length_col) == F.col("_length")) & (F.col("before") >= F.col("_from"))
            & (F.col("before") < F.col("_to")))
    # The places follow the distinct lengths (a few thousand rows at any input size).
    return (numbered.join(F.broadcast(places), here)
            .withColumn("sequence_id", F.col("_sequence") + F.col("before") - F.col("_from"))
            .drop("_one", "before", "_length", "_from", "_to", "_sequence"))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The token ids of each document, cut where they exceed a sequence.

    Returns ``id_col``, ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32`` and, if
    asked for, ``ids`` (little-endian, unsigned, 16 bits each if the tokenizer's ids fit, else 32). The checksum is that
    of 32-bit ids. ``end_id`` closes each document. Of a long
    document, all pieces but the first are full. A null text is empty and gives one piece.
    """
    rows = docs.select(F.col(id_col).alias(id_col), F.col(text_col).alias("_text"))
    kind = dict(rows.dtypes)[id_col]
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = encoder(tokenizer)
        short = tokens_of.tokenizer.get_vocab_size() <= 1 << 16
        for batch in batches:
            for part in slices(batch, 1):
                at_row, piece, start, length, crc, ids = [], [], [], [], [], []
                for i, tokens in enumerate(tokens_of.encode_closed(part.column(1), end_id)):
                    n = len(tokens) // 4
                    cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        at_row.append(i)
                        piece.append(k)
                        start.append(a)
                        length.append(b - a)
                        crc.append(zlib.crc32(tokens[4 * a:4 * b]))
                        if with_ids:
                            part_ids = np.frombuffer(tokens, "<u4", b - a, 4 * a)
                            ids.append(part_ids.astype("<u2" if short else "<u4").tobytes())
                columns = [part.column(0).take(pa.array(at_row, pa.int64())), pa.array(piece, pa.int32()),
                           *[pa.array(x, pa.int64()) for x in (start, length, crc)]]
                names = [id_col, "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array(ids, pa.binary())], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)
    return rows.mapInArrow(cut, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of ``docs`` with their sequence and the offset in it; see ``token_pieces``.

    Repeated rows are packed each. An empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, id_col, text_col, capacity, with_ids)
                    .withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    # Only numbers and lengths are dealt out to find the places; the ids move once, to meet them.
    places = assign_sequences(pieces.select("_piece", "length"), "length", ["_piece"], capacity).drop("length")
    return pieces.join(places, "_piece").drop("_piece")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return pack(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)
