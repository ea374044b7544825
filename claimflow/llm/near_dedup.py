"""Join near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts with the same n-grams are one text from the start. MinHash values in bands propose groups: the texts
of a band's bucket are compared a few MinHash values at a time, and a pair is dropped as soon as it is
improbable, given the matches so far, that it reaches the threshold. What hangs together after that is
compared in full, every text with every other of its group, on the n-grams themselves. Large buckets and
groups are dealt into blocks; each pair of blocks is compared in a task of its own, which gives back a row
per text and not one per pair.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import connected
from claimflow.llm.tables import read, stored
from claimflow.llm.wordhash import mix_bits, shingles, word_hashes

WORDS = 5
THRESHOLD = 0.8
BANDS = 32
ROWS = 5
STEP = 16
TOLERANCE = 1e-4
#: Most texts, and about the most n-grams, of a block.
BLOCK_TEXTS = 1000
BLOCK_GRAMS = 2_000_000
#: N-grams that more texts of a task share are counted by matrix products, the others pair by pair.
RARE = 16


def _signatures(sets: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values (32 bits) of each set; sets lie one after the other and aren't empty."""
    starts = np.cumsum(counts) - counts
    low, high = sets.astype(np.uint32), (sets >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(counts), n), np.uint32)
    for k in range(n):
        odd = np.uint32(int(mix_bits(np.array([2 * k + 1], np.uint64))[0]) & 0xFFFFFFFF | 1)
        values = (low ^ np.uint32(odd >> 3)) * odd + high
        out[:, k] = np.minimum.reduceat(values ^ (values >> np.uint32(15)), starts)
    return out


def least_matches(threshold: float, n: int, step: int = STEP, tolerance: float = TOLERANCE) -> list[int]:
    """For step, 2 * step, ... n compared values: the fewest matches with which a pair lives on.

    With a uniform prior, the similarity after m matches in k values follows a Beta(m + 1, k - m + 1)
    distribution; its probability to exceed the threshold is that of at most m successes in k + 1 draws.
    """
    bounds = []
    for k in range(step, n + 1, step):
        total, m = 0.0, 0
        while True:
            total += math.comb(k + 1, m) * threshold ** m * (1 - threshold) ** (k + 1 - m)
            if total >= tolerance:
                break
            m += 1
        bounds.append(m)
    return bounds


def ngram_sets(docs: DataFrame, id_col: str, text_col: str, words: int = WORDS, whole: bool = False) -> DataFrame:
    """(id, set_a, set_b, signature): a name for the distinct n-grams of each text, and their MinHash values.

    With ``whole``, the hashes of the n-grams themselves (``grams``) take the signature's place.
    """
    kind = dict(docs.dtypes)[id_col]
    n = BANDS * ROWS

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, counts in word_hashes(batch.column(1)):
                ids = batch.column(0).slice(at, len(counts))
                at += len(counts)
                grams, made = shingles(hashes, counts, words)
                text = np.repeat(np.arange(len(made)), made)
                order = np.lexsort((grams, text))
                grams, text = grams[order], text[order]
                first = np.ones(len(grams), bool)
                first[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
                grams, text = grams[first], text[first]
                sizes = np.bincount(text, minlength=len(made))
                some = np.flatnonzero(sizes)
                if not len(some):
                    continue
                sizes = sizes[some]
                starts = np.cumsum(sizes) - sizes
                names = [np.add.reduceat(mix_bits(grams + np.uint64(salt)), starts).view(np.int64) for salt in (1, 2)]
                if whole:
                    ends, values = np.append(starts, len(grams)), grams.view(np.int64)
                else:
                    ends, values = np.arange(len(some) + 1) * n, _signatures(grams, sizes, n).view(np.int32).ravel()
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(some)), pa.array(names[0]), pa.array(names[1]),
                     pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))],
                    ["id", "set_a", "set_b", column.split()[0]])
    column = "grams array<long>" if whole else "signature array<int>"
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(describe, f"id {kind}, set_a long, set_b long, {column}"))


def _paired_blocks(members: DataFrame, key: list[str], blocks: Column) -> DataFrame:
    """Deal the texts of each key into blocks and repeat them, so that any two blocks meet in one (key, low, high)."""
    return (members.withColumn("block", F.pmod(F.xxhash64("text_id"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other").groupBy(*key, "low", "high"))


def _firsts(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``n`` texts the first one it hangs together with; ``near`` tells which of some texts are near one.

    A text is only compared with those not reached yet.
    """
    firsts, left = np.arange(n), np.arange(n)
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            hit = near(reached.pop(), left)
            firsts[left[hit]] = first
            reached += left[hit].tolist()
            left = left[~hit]
    return firsts


def _probable(texts: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that hold together all texts which may reach the threshold by their signatures."""
    n = BANDS * ROWS
    bounds = least_matches(threshold, n)
    kind = dict(texts.dtypes)["text_id"]
    bands = F.array(*[F.xxhash64(F.lit(k), F.slice("signature", k * ROWS + 1, ROWS)) for k in range(BANDS)])
    keys = texts.select("text_id", F.posexplode(bands).alias("band", "bucket"))
    # Copies with few changes meet in many bands; buckets with the same texts are compared once.
    buckets = (keys.groupBy("band", "bucket").agg(
        F.count("*").alias("n"), F.min("text_id").alias("least"), F.bit_xor(F.xxhash64("text_id")).alias("all"))
        .filter("n > 1").groupBy("n", "least", "all").agg(F.min(F.struct("band", "bucket")).alias("at"))
        .select("at.*", F.ceil(F.col("n") / BLOCK_TEXTS).alias("blocks")))

    def linked(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("text_id").combine_chunks()
        values = np.asarray(table.column("signature").combine_chunks().flatten()).reshape(-1, n)

        def near(one: int, others: np.ndarray) -> np.ndarray:
            left, matches = np.arange(len(others)), np.zeros(len(others), np.int64)
            for k, least in enumerate(bounds):
                part = slice(k * STEP, (k + 1) * STEP)
                matches[left] += (values[others[left], part] == values[one, part]).sum(axis=1)
                left = left[matches[left] >= least]
            alive = np.zeros(len(others), bool)
            alive[left] = True
            return alive
        firsts = _firsts(len(ids), near)
        later = np.flatnonzero(firsts != np.arange(len(ids)))
        return pa.table({"a": ids.take(pa.array(firsts[later])), "b": ids.take(pa.array(later))})

    members = keys.join(buckets, ["band", "bucket"]).join(texts.select("text_id", "signature"), "text_id")
    return _paired_blocks(members, ["band", "bucket"], F.col("blocks")).applyInArrow(linked, f"a {kind}, b {kind}")


def common_grams(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many n-grams each two texts share; the sets lie one after the other. The diagonal has no meaning."""
    n = len(sizes)
    text = np.repeat(np.arange(n), sizes)
    order = np.argsort(grams, kind="stable")
    grams, text = grams[order], text[order]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])[:len(grams)])
    shared_by = np.diff(np.append(starts, len(grams)))
    often = np.repeat(shared_by > RARE, shared_by)
    common = np.zeros((n, n), np.float32)
    rare, of = grams[~often], text[~often]
    for k in range(1, RARE):
        same = np.flatnonzero(rare[k:] == rare[:-k])
        np.add.at(common, (of[same], of[same + k]), np.float32(1))
    common += common.T
    column, of = np.repeat(np.arange((shared_by > RARE).sum()), shared_by[shared_by > RARE]), text[often]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 512):
        a, b = np.searchsorted(column, (first, first + 512))
        held = np.zeros((n, 512), np.float32)
        held[of[a:b], column[a:b] - first] = 1
        common += held @ held.T
    return common


def _verified(grouped: DataFrame, threshold: float) -> DataFrame:
    """Per text and pair of blocks: ``first``, a text it hangs together with, and its ``links``, the texts whose n-grams
    reach the threshold with its own."""
    kind = dict(grouped.dtypes)["text_id"]
    sizes = grouped.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum(F.size("grams")) / BLOCK_GRAMS)).alias("blocks"))

    def compared(table: pa.Table) -> pa.Table:
        ids, sets = table.column("text_id").combine_chunks(), table.column("grams").combine_chunks()
        block, low, high = (np.asarray(table.column(name)) for name in ("block", "low", "high"))
        counts = np.asarray(sets.value_lengths()).astype(np.int64)
        common = common_grams(np.asarray(sets.flatten()), counts)
        near = common >= threshold * (counts[:, None] + counts - common)
        np.fill_diagonal(near, False)
        firsts = _firsts(len(ids), lambda one, others: near[one, others])
        if low[0] < high[0]:  # texts of one block are counted where it meets itself
            near &= block[:, None] != block
        return pa.table({"text_id": ids, "set_a": table.column("set_a"), "set_b": table.column("set_b"),
                         "first": ids.take(pa.array(firsts)), "links": pa.array(near.sum(axis=1).astype(np.int64))})

    return _paired_blocks(grouped.join(sizes, "group"), ["group"], F.col("blocks")).applyInArrow(
        compared, f"text_id {kind}, set_a long, set_b long, first {kind}, links long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS,
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its class of near duplicates and the links found.

    Returns the id, ``class_id`` (the smallest id of the class), ``class_size`` (rows) and ``n_links``: the
    other rows with the same n-grams plus the different texts that reach the threshold with it. A text of fewer than ``words`` words has one n-gram, all of it. Texts without words, and null ones, are
    alone. Rows with a null id are left out, as a link can't name them. Repeated rows count as copies; rows
    with one id and different texts are in one class. An empty table gives an empty result.
    """
    known = docs.filter(F.col(id_col).isNotNull())
    found = stored(ngram_sets(known, id_col, text_col, words), "signatures")
    texts = stored(found.groupBy("set_a", "set_b").agg(
        F.min("id").alias("text_id"), F.count("*").alias("rows"), F.first("signature").alias("signature")), "texts")
    groups = connected(_probable(texts, threshold)).toDF("text_id", "group")
    # Only texts that have a group are read again, for their n-grams.
    grams = ngram_sets(known.select(id_col, text_col).join(groups, F.col(id_col) == F.col("text_id"), "left_semi"),
                       id_col, text_col, words, whole=True).withColumnRenamed("id", "text_id")
    grouped = stored(grams.join(texts.select("text_id", "set_a", "set_b"), ["text_id", "set_a", "set_b"], "left_semi")
                     .dropDuplicates(["set_a", "set_b"]).join(groups, "text_id"), "ngrams")
    links = stored(_verified(grouped, threshold), "near-links")
    classes = connected(links.filter("text_id != first").select(F.col("text_id").alias("a"), F.col("first").alias("b")))
    degree = links.groupBy("set_a", "set_b").agg(F.sum("links").alias("links"))
    named = (texts.drop("signature").join(classes.withColumnRenamed("id", "text_id"), "text_id", "left")
             .join(degree, ["set_a", "set_b"], "left")
             .select("set_a", "set_b", "rows", F.coalesce("component", "text_id").alias("class_id"),
                     F.coalesce("links", F.lit(0)).alias("links")))
    sizes = named.groupBy("class_id").agg(F.sum("rows").alias("class_size"))
    members = (found.select("id", "set_a", "set_b").join(named, ["set_a", "set_b"]).join(sizes, "class_id")
               .select("id", "class_id", "class_size", (F.col("rows") - 1 + F.col("links")).alias("n_links")))
    empty = (known.select(F.col(id_col).alias("id")).filter(
        ~F.coalesce(F.col(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
        .select("id", F.col("id").alias("class_id"), F.lit(1).alias("class_size"), F.lit(0).alias("n_links")))
    return members.unionAll(empty).withColumnRenamed("id", id_col)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each class the row with the smallest id stays.

    Columns stay as they are. Where several rows have that id, one of them stays. Rows with a null id are in no class
    and stay.
    """
    classes = stored(near_duplicates(docs, id_col, text_col, **options).select(F.col(id_col).alias("_id"), "class_id"), "classes")
    others = classes.filter("_id != class_id").select("_id").distinct()
    kept = docs.join(others, docs[id_col] == others._id, "left_anti")
    repeated = stored(classes.filter("_id = class_id").groupBy("_id").count().filter("count > 1").select("_id"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, kept[id_col] == repeated._id, "left_semi").dropDuplicates([id_col])
    return kept.join(repeated, kept[id_col] == repeated._id, "left_anti").unionByName(once)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near duplicates at five words and a similarity of 0.8."""
    return near_duplicates(read(spark, root, "documents"))
