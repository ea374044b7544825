"""Turn texts into token ids with a tokenizer file, a distinct word at a time."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: White space besides the space and the line feed, as a class for Arrow's pattern matcher.
_OTHER_SPACES = r"\t\v\f\r\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_UNEVEN = rf"[ \n][ \n]|[{_OTHER_SPACES}]"
_BEFORE_SPACES = re.compile(r"(?<=\S)(?=\s)")
#: Control characters that mark places inside this module, or that only Python takes for white space.
_CONTROLS = r"[\x00\x1c-\x1f]"
#: Latin words: composed in one way only, with the same classes and cases in every Unicode version.
_LATIN = regex.compile("[ \n]?[!-~¡-įı-ɏ]*")
#: How byte-level tokenizers cut texts unless their file says otherwise.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of a worker's remembered words, about, before it starts anew; longer words hardly ever come again.
_MOST_BYTES, _LONG_WORD = 400 << 20, 64
#: Each Python worker keeps its encoders and their words from task to task.
_ENCODERS: dict[str, WordEncoder] = {}


def slices(batch: pa.RecordBatch, column: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` in a text column; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Cut texts before white space: (words per text, each word's place in the list, the distinct words).

    A word comes with all white space before it. The texts aren't null and hold no character 0.
    """
    marked = pc.replace_substring(pc.replace_substring(texts, " ", "\0 "), "\n", "\0\n")
    uneven = pc.match_substring_regex(texts, _UNEVEN)
    if pc.any(uneven).as_py():
        cut = [_BEFORE_SPACES.sub("\0", text) for text in texts.filter(uneven).to_pylist()]
        marked = pc.replace_with_mask(marked, uneven, pa.array(cut, pa.large_string()))
    lists = pc.split_pattern(marked, "\0")
    coded = lists.flatten().dictionary_encode()
    if not len(coded):
        return np.zeros(len(texts), np.int64), np.zeros(0, np.int64), []
    all_ = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
    words = pc.binary_join(all_, pa.scalar("\0", pa.large_string()))[0].as_py().split("\0")
    return (pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64),
            coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), words)


class WordCutter:
    """Cuts Latin words into the pieces that a tokenizer file merges on their own.

    ``pattern`` is None where the file cuts in a way that this class doesn't know.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.lower, self.pattern = False, None
        cut, change = settings.get("pre_tokenizer") or {}, settings.get("normalizer")
        steps = cut.get("pretokenizers", [cut])
        changes = [c["type"] for c in (change or {}).get("normalizers", [change] if change else [])]
        last_is_bytes = steps[-1].get("type") == "ByteLevel" and not steps[-1].get("add_prefix_space")
        if last_is_bytes and len(steps) == 1 and steps[0].get("use_regex", True) and not changes:
            self.pattern = regex.compile(BYTE_LEVEL_PATTERN)
        elif (last_is_bytes and len(steps) == 2 and not steps[1].get("use_regex", True) and steps[0]["type"] == "Split"
              and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
              and changes == ["NFC", "Replace", "Lowercase"] and change["normalizers"][1]["pattern"] == {"Regex": r"\s+"}):
            self.lower, self.pattern = True, regex.compile(steps[0]["pattern"]["Regex"])

    def pieces(self, word: str) -> list[str] | None:
        """The pieces of a word, or None if only the tokenizer itself can tell."""
        if self.pattern is None or not _LATIN.fullmatch(word):
            return None
        return self.pattern.findall(word.lower() if self.lower else word)


class WordTable:
    """Looks up what is known of each distinct word of many texts; ``learn`` finds it out for new ones, ``ask`` with the
    tokenizer alone.

    Texts that hold one of the tokenizer's added tokens, or odd control characters, are each one word, as such a
    token can touch what stands around it. The table starts anew when it has grown to _MOST_BYTES.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cutter = WordCutter(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        # An added token that is looked for in changed text can hide in any text.
        hidden = self.tokenizer.normalizer is not None and any(token.normalized for token in added)
        self.apart = "(?s)." if hidden else "|".join([_CONTROLS, *(re.escape(token.content) for token in added)])
        self.known: dict[str, object] = {}
        self.size = 0

    def learn(self, words: list[str]) -> list:
        """What is to be known of each new word."""
        raise NotImplementedError

    def ask(self, texts: list[str]) -> list:
        """The same for any texts."""
        raise NotImplementedError

    def look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list]:
        """(words per text, each word's place in the list, what is known of the distinct words)."""
        texts = texts.cast(pa.large_string()).fill_null("")
        apart = pc.match_substring_regex(texts, self.apart)
        whole = texts.filter(apart).to_pylist()
        if whole:
            texts = pc.replace_with_mask(texts, apart, pa.array([f"\x1d{i}" for i in range(len(whole))], pa.large_string()))
        per_text, places, words = distinct_words(texts)
        if self.size > _MOST_BYTES:
            self.known, self.size = {}, 0
        found = list(map(self.known.get, words))
        if whole:
            odd = [i for i, word in enumerate(words) if word[:1] == "\x1d"]
            for i, value in zip(odd, self.ask([whole[int(words[i][1:])] for i in odd])):
                found[i] = value
        new = [i for i, value in enumerate(found) if value is None]
        for i, value in zip(new, self.learn([words[i] for i in new])):
            found[i] = value
            if len(words[i]) <= _LONG_WORD:
                self.known[words[i]] = value
                self.size += 200 + 4 * len(words[i])
        return per_text, places, found


class WordEncoder(WordTable):
    """Encodes whole texts; each distinct word, and each distinct piece of it, goes through the tokenizer once.

    The tokenizers meant here never join a word with the white space after it into one token, so a text's ids are those
    of its words, each with the white space before it.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__(path)
        self.merger = Tokenizer(self.tokenizer.model)
        self.merger.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.merged: dict[str, bytes] = {}

    @staticmethod
    def _bytes(tokenizer, texts: list[str]) -> list[bytes]:
        ids = [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = list(accumulate(map(len, ids), initial=0))
        flat = np.fromiter(chain.from_iterable(ids), "<u4", ends[-1]).tobytes()
        return [flat[4 * a:4 * b] for a, b in pairwise(ends)]

    def learn(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        cut = [self.cutter.pieces(word) for word in words]
        if not self.known:
            self.merged = {}
        pieces = list(set(chain.from_iterable(p for p in cut if p)).difference(self.merged))
        self.merged.update(zip(pieces, self._bytes(self.merger, pieces)))
        self.size += 150 * len(pieces) + 5 * sum(map(len, pieces))
        odd = iter(self.ask([word for word, p in zip(words, cut) if p is None]))
        merged = self.merged.__getitem__
        return [next(odd) if p is None else merged(p[0]) if len(p) == 1 else b"".join(map(merged, p)) for p in cut]

    def ask(self, texts: list[str]) -> list[bytes]:
        """The ids of any texts."""
        return self._bytes(self.tokenizer, texts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(the ids of all texts, one text after the other; the number of ids of each). A null text has none."""
        per_text, places, encoded = self.look_up(texts)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        starts, sizes = (np.cumsum(lengths) - lengths)[places], lengths[places]
        ends = np.cumsum(sizes)
        ids = np.frombuffer(b"".join(encoded), "<u4")[np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum())]
        return ids, np.diff(np.append(0, ends)[np.append(0, np.cumsum(per_text))])

    def encode_closed(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """The ids of each text and ``end_id``, as little-endian unsigned 32-bit integers."""
        ids, counts = self.encode(texts)
        ends = np.cumsum(counts)
        flat = np.insert(ids, ends, np.uint32(end_id)).tobytes()
        bounds = np.append(0, 4 * (ends + np.arange(1, len(ends) + 1))).tolist()
        return [flat[a:b] for a, b in pairwise(bounds)]


def encoder(path: str) -> WordEncoder:
    """The worker's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
