import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers, trainers

from claimflow.llm.encoding import WordEncoder, tokenizer_file
from claimflow.llm.packing import pack, plan_sequences
from claimflow.llm.wavelet import WaveletMatrix, read_token_shards, write_token_shards

TEXTS = ["Hello, world's  end\n\n x", None, "", "  ", "it's\t  tab é é ÉCOLE", "<|endoftext|> 12345",
         "a\x1cb !\x1c", "long " * 3000, "nospace" * 400, "日本語 テキスト\r\nok", "x \n", "\n\n\nx"]


def ids(name, text, end):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def encoded(path, texts):
    flat, counts = WordEncoder(path).encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(flat, np.cumsum(counts)[:-1])]


def test_added_tokens_are_encoded_as_the_tokenizer_does(scratch):
    tokenizer = Tokenizer(models.BPE())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.train_from_iterator(["one two end of text"] * 3, trainers.BpeTrainer(
        special_tokens=["<|endoftext|>", AddedToken("<mask>", lstrip=True, special=True)],
        initial_alphabet=pre_tokenizers.ByteLevel.alphabet(), show_progress=False))
    tokenizer.add_tokens(["two words"])
    tokenizer.save(f"{scratch}/tokenizer.json")
    texts = ["one<|endoftext|>two", "one two<|endoftext|>", "a <|endoftext|>, b", "one  <mask> two", "the two words.", *TEXTS]
    plain = Tokenizer.from_file(f"{scratch}/tokenizer.json")
    assert plain.token_to_id("<|endoftext|>") in plain.encode(texts[0]).ids
    assert encoded(f"{scratch}/tokenizer.json", texts) == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_odd_texts_in_many_scripts_get_the_ids_of_a_plain_call(name):
    words = ["DENİZLİ.", "DENİZLİ", "İ!", "ΣΑΣ.", "straße", "ẞ?", "J\u030c", "e\u0301,", "ﬁn", "Ⅷ.", "x²", "½", "日本語。", "한국어",
             "ภาษา", "עברית!", "العربية،", "हिन्दी।", "👩‍👩‍👧", "don't", "DON'T", "'S'll", "a_b", "--", "ǅ", "ªº", "\xad", "1,234.5", "",
             "<|endoftext|>", "x<|startoftext|>y", "\x1d3", "Żółć", "ǰ", "\u200b", "İ" * 70, "ab" * 60]
    gaps = [" ", " ", " ", "\n", "  ", "   ", " \n", "\n\n", "\t", "\r\n", "\xa0", "\u3000", "\x1c", "\x85", "\u2028", "\x0b", "", "\0"]
    draw = random.Random(11)
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(1, 12))) for _ in range(3000)]
    texts += [draw.choice(gaps) + word + "." for word in words]
    plain = Tokenizer.from_file(tokenizer_file(name))
    assert encoded(tokenizer_file(name), texts) == [plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_token_files_hold_ids_of_any_size():
    plain = np.array([70_000, 4464, 1 << 20], np.uint32)
    assert WaveletMatrix.build(plain, int(plain.max()).bit_length()).decode().tolist() == plain.tolist()


def test_token_files_give_back_every_document_in_order(documents, spark, scratch):
    docs = documents(*[(7 * i % 12, t) for i, t in enumerate(TEXTS)])
    path = f"{scratch}/shards"
    write_token_shards(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1, shard_tokens=50)
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in read_token_shards(spark, path).collect()}
    start = 0
    for doc_id, text in sorted((7 * i % 12, t) for i, t in enumerate(TEXTS)):
        want = ids("word_bpe_49k.json", text, 1)
        assert got[doc_id] == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


@pytest.mark.parametrize("n", [1, 7, 512, 513, 3000])
def test_wavelet_matrix_answers_like_the_plain_sequence(n):
    plain = np.random.default_rng(n).integers(0, 40, n).astype(np.uint32)
    matrix = WaveletMatrix.build(plain, 6)
    assert (matrix.decode() == plain).all()
    assert [matrix.access(i) for i in range(0, n, 5)] == plain[::5].tolist()
    for value in range(0, 64, 9):
        places = np.flatnonzero(plain == value)
        assert matrix.count(value) == len(places)
        assert matrix.count(value, n // 3, n // 2) == (plain[n // 3:n // 2] == value).sum()
        assert [matrix.find(value, k) for k in range(len(places))] == places.tolist()
        with pytest.raises(IndexError):
            matrix.find(value, len(places))


def test_packing_loses_nothing_and_leaves_no_gap(documents):
    docs = documents(*enumerate(TEXTS), (0, TEXTS[0]), (None, "null id"))
    sequences, texts = {}, {}
    for r in pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2, with_ids=True).collect():
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert zlib.crc32(np.frombuffer(r.ids, "<u2").astype("<u4").tobytes()) == r.ids_crc32
        texts.setdefault(r.doc_id, {})[r.start] = r
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    for i, text in enumerate(TEXTS):
        pieces = [texts[i][k] for k in sorted(texts[i])]
        assert b"".join(bytes(p.ids) for p in pieces) == ids("byte_bpe_50k.json", text, 2).astype("<u2").tobytes()
        assert [p.piece for p in pieces] == list(range(len(pieces))) and all(p.length == 1024 for p in pieces[1:])
    assert pack(docs.filter("false"), tokenizer_file("byte_bpe_50k.json"), end_id=2).count() == 0


def test_plan_uses_each_piece_once_and_exact_complements_first():
    draw = random.Random(3)
    for _ in range(30):
        counts = {draw.randint(1, 100): draw.randint(1, 50) for _ in range(draw.randint(1, 40))}
        plan = plan_sequences(dict(counts), 100)
        used = {}
        for lengths, times in plan:
            assert sum(lengths) <= 100 and times > 0
            for x in lengths:
                used[x] = used.get(x, 0) + times
        assert used == counts
    assert sum(n for _, n in plan_sequences({60: 5, 40: 5, 50: 4, 70: 1, 20: 1, 10: 1}, 100)) == 8
