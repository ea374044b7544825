"""Select documents that read like a target corpus, by importance resampling.

Hashed n-gram counts give two generative models: of the target texts and of the raw corpus. The ratio of
the probabilities they give a document is its importance weight. Adding Gumbel noise to the log weights and
keeping the largest draws a sample without replacement with chances by weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.tables import read, stored, uniform
from claimflow.llm.wordhash import mix_bits, word_hashes

BUCKETS = 1 << 16
#: Labelled documents of each class that the target model and the sample size are fitted on, at most.
MOST_LABELLED = 20_000
#: N-grams that a document's mean log ratio stands for: more make the draw follow the weights more closely.
SHARPNESS = 60.0
#: N-grams of ratio 1 that each document has besides its own, since a few n-grams say little.
NEUTRAL = 20


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets of the words and word pairs, their number per text), texts one after the other.

    All pairs of a word with itself share a bucket, so that the models know repetition in any language.
    """
    for hashes, counts in word_hashes(texts, split_symbols=True):
        text = np.repeat(np.arange(len(counts)), counts)
        first, second = hashes[:-1], hashes[1:]
        pairs = np.where(first == second, np.uint64(0), mix_bits(first * np.uint64(3) + second))
        inside = text[1:] == text[:-1]
        both = np.concatenate([hashes, pairs[inside]])
        order = np.argsort(np.concatenate([text, text[1:][inside]]), kind="stable")
        yield (both[order] >> np.uint64(48)).astype(np.int64), counts + np.maximum(counts - 1, 0)


def ngram_counts(docs: DataFrame, text_col: str, group: Column) -> DataFrame:
    """(group, bucket, n) over all documents. Each task adds up its documents before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            groups, at = batch.column(1).to_numpy(zero_copy_only=False), 0
            for buckets, counts in _features(batch.column(0)):
                of = np.repeat(groups[at:at + len(counts)], counts)
                at += len(counts)
                for g in np.unique(of).tolist():
                    totals[g] = totals.get(g, 0) + np.bincount(buckets[of == g], minlength=BUCKETS)
        for g, total in totals.items():
            there = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(there), g, np.int32)), pa.array(there.astype(np.int32)), pa.array(total[there])],
                ["group", "bucket", "n"])
    return (docs.select(F.col(text_col).alias("text"), group.cast("int").alias("group"))
            .mapInArrow(count, "group int, bucket int, n long").groupBy("group", "bucket").agg(F.sum("n").alias("n")))


def log_ratios(counts: DataFrame, target: int) -> np.ndarray:
    """Log of target over raw probability per bucket. The raw model covers all groups."""
    models = np.ones((2, BUCKETS))
    rows = counts.groupBy("bucket").agg(F.sum("n").alias("raw"), F.sum(
        F.when(F.col("group") == target, F.col("n")).otherwise(0)).alias("target")).toPandas()  # BUCKETS rows at most
    models[0, rows["bucket"]] += rows["target"]
    models[1, rows["bucket"]] += rows["raw"]
    # Rare buckets say little: both models lean on the raw frequencies by the weight of a few n-grams.
    target_p, raw_p = models[0] / models[0].sum(), models[1] / models[1].sum()
    lean = 10 / max(models[0].sum(), 1)
    return np.log((target_p + lean * raw_p * BUCKETS / 10) / (raw_p * (1 + lean * BUCKETS / 10)))


def importance(docs: DataFrame, text_col: str, ratios: np.ndarray) -> DataFrame:
    """``docs`` without its text, with ``weight``: the mean log ratio of its n-grams, null if it has none."""
    spark, others = docs.sparkSession, [c for c in docs.columns if c != text_col]
    shared = spark.sparkContext.broadcast(ratios)
    kinds = dict(docs.dtypes)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            means = []
            for buckets, counts in _features(batch.column(0)):
                sums = np.concatenate([[0.0], np.cumsum(shared.value[buckets])])
                ends = np.cumsum(counts)
                means.append(np.where(counts > 0, (sums[ends] - sums[ends - counts]) / (counts + NEUTRAL), np.nan))
            weight = np.concatenate(means) if means else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(weight, mask=np.isnan(weight))],
                                             [*others, "weight"])
    return docs.select(text_col, *others).mapInArrow(
        score, ", ".join([*(f"`{c}` {kinds[c]}" for c in others), "weight double"]))


def cut_for_top(scored: DataFrame, key: str, k: int) -> float:
    """The k-th largest value of ``key``: counts narrow the range down, so that nothing is sorted whole."""
    low, high = scored.agg(F.min(key), F.max(key)).first()
    if k <= 0 or low is None:
        return float("inf")
    while high > low:
        step = (high - low) / 1000
        if low + step == low:
            break
        slot = F.least(F.floor((F.col(key) - low) / step), F.lit(999))
        inside = scored.filter(F.col(key).between(low, high)).groupBy(slot.alias("slot")).agg(
            F.count("*").alias("n"), F.min(key).alias("low"), F.max(key).alias("high")).orderBy(F.desc("slot")).collect()
        for row in inside:  # 1000 rows at most
            if row.n >= k:
                low, high = row.low, row.high
                break
            k -= row.n
        else:
            return low
    return low


def resample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             label_col: str = "quality", seed: int = 29) -> DataFrame:
    """One row per document: ``weight`` (mean log ratio), ``key`` (with Gumbel noise) and ``kept``.

    ``labels`` holds ids with ``label_col`` 1 for documents of the target quality and 0 for others. At most
    MOST_LABELLED of each class, drawn by hash, fit the target model and the number of documents to keep: as many as
    weigh more than the line that best parts the two classes. The raw model and the draw cover all documents. Texts
    without a word have a null weight and aren't kept. Without labels of both classes every other text is kept.
    Rows that repeat an id are judged each.
    """
    place = Window.partitionBy("label").orderBy("draw", "label_id")
    sample = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("label_id"), F.col(label_col).cast("int").alias("label")).distinct()
              .withColumn("draw", F.xxhash64("label_id", F.lit(seed)))
              .withColumn("place", F.row_number().over(place)).filter(F.col("place") <= MOST_LABELLED)
              .groupBy("label_id").agg(F.min("label").alias("label")))
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
             .join(F.broadcast(sample), F.col("id") == F.col("label_id"), "left")  # 2 * MOST_LABELLED rows at most
             .select("id", F.coalesce("label", F.lit(-1)).alias("label"), "text"))
    ratios = log_ratios(ngram_counts(texts, "text", F.col("label")), target=1)
    noise = -F.log(-F.log(F.greatest(uniform(F.col("id"), seed=seed), F.lit(1e-12))))
    scored = stored(importance(texts, "text", ratios).withColumn("key", F.col("weight") * SHARPNESS + noise), "weights")

    known = scored.filter("label >= 0 and weight is not null").select("label", "weight").toPandas()
    line = parting_line(known["weight"].to_numpy(), known["label"].to_numpy())
    cut = cut_for_top(scored.filter("weight is not null"), "key", scored.filter(F.col("weight") >= line).count())
    return scored.select(F.col("id").alias(id_col), "weight", "key",
                         F.coalesce(F.col("key") >= cut, F.lit(False)).alias("kept"))


def parting_line(weights: np.ndarray, labels: np.ndarray) -> float:
    """The weight above which a document counts as good, with the fewest errors relative to each class."""
    good, bad = np.sort(weights[labels == 1]), np.sort(weights[labels == 0])
    if not len(good) or not len(bad):
        return -np.inf
    lines = np.concatenate([good, bad])
    errors = np.searchsorted(good, lines) / len(good) + 1 - np.searchsorted(bad, lines) / len(bad)
    best = lines[errors == errors.min()]
    below = bad[bad < best.min()]
    return float((best.min() + below.max()) / 2) if len(below) else float(best.min())


def keep_selected(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that the sample keeps, with their columns as they are."""
    drawn = resample(docs, labels, id_col, **options).filter("kept").select(F.col(id_col).alias("_id")).distinct()
    return docs.join(drawn, docs[id_col].eqNullSafe(drawn._id), "left_semi")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance weight and whether the sample keeps it."""
    return resample(read(spark, root, "documents"), read(spark, root, "labels"))
