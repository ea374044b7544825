"""Count the tokens of texts, merging only what isn't a token already.

Some strings of a tokenizer's vocabulary come out as one token when they stand alone; others don't, as the merges reach
another split first. Which ones do is proved once, with the tokenizer itself. A piece of text that equals such a string
counts as one; only the other pieces are merged, each distinct one once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.encoding import WordCutter, WordTable, slices, tokenizer_file
from claimflow.llm.tables import read

#: Each Python worker keeps its counters and their words from task to task.
_COUNTERS: dict[str, TokenCounter] = {}


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that the tokenizer file cuts and merges into exactly themselves, white space included."""
    from tokenizers import Tokenizer

    tokenizer, pattern = Tokenizer.from_file(path), WordCutter(path).pattern
    if pattern is None:
        return frozenset()
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    # Ids of incomplete characters decode to a replacement mark, which doesn't encode to them again.
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(text for i, text, x in zip(ids, texts, encoded) if x.ids == [i] and pattern.findall(text) == [text])


class TokenCounter(WordTable):
    """Numbers of tokens of whole texts; ``whole`` are the strings known to be one token."""

    def __init__(self, path: str, whole: frozenset[str]):
        super().__init__(path)
        self.whole = whole

    def ask(self, texts: list[str]) -> list[int]:
        """The number of tokens of any texts."""
        return [len(x.ids) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def learn(self, words: list[str]) -> list[int]:
        """The number of tokens of each word: one for each piece that is a token, and the others' merged ones."""
        cut = [self.cutter.pieces(word) for word in words]
        others = list(set(chain.from_iterable(p for p in cut if p)).difference(self.whole))
        merged = dict(zip(others, self.ask(others)))
        odd = iter(self.ask([word for word, p in zip(words, cut) if p is None]))
        return [next(odd) if p is None else sum(merged.get(piece, 1) for piece in p) for p in cut]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; 0 for a null one."""
        per_text, places, counts = self.look_up(texts)
        before = np.append(0, np.cumsum(np.array(counts, np.int64)[places]))
        return np.diff(before[np.append(0, np.cumsum(per_text))])


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they exceed ``limit``.

    ``tokenizer`` is the path of a file of the tokenizers library whose tokens never reach from a word into the white
    space after it. No begin or end is counted; added tokens inside a text count as the tokenizer takes them. A null
    text is empty and has no token. Repeated rows and null ids are counted each. An empty table gives an empty result.
    """
    # No larger than the vocabulary.
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _COUNTERS:
            _COUNTERS[tokenizer] = TokenCounter(tokenizer, whole.value)
        for batch in batches:
            for part in slices(batch, 1):
                texts = part.column(1)
                n_bytes = texts.cast(pa.binary()).fill_null(b"")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_length(n_bytes).cast(pa.int64()),
                     pa.array(_COUNTERS[tokenizer].count(texts))], ["id", "n_bytes", "n_tokens"])
    return (rows.mapInArrow(counted, f"id {dict(rows.dtypes)['id']}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a sequence of 1024."""
    return count_tokens(read(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))
