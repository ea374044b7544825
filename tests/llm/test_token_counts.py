import random

import pytest
from tokenizers import Tokenizer

from claimflow.llm.encoding import tokenizer_file
from claimflow.llm.token_counts import count_tokens, document_token_counts, whole_tokens

TEXTS = [None, "", " ", "It's  a test.\n\nÉcole", "<|endoftext|>", "a<|endoftext|>b c", "日本語 テキスト", "x" * 5000,
         " \t\r\n", "one two " * 900, "The the THE", "\x1c \0 y"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_are_those_of_the_tokenizer(documents, name):
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choice("ab .,'\n é1İ") for _ in range(60)) for _ in range(200)]
    plain = Tokenizer.from_file(tokenizer_file(name))
    got = {r.doc_id: r for r in count_tokens(documents(*enumerate(texts)), tokenizer_file(name)).collect()}
    for i, text in enumerate(texts):
        n = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 1024)


def test_repeated_rows_null_ids_and_empty_tables(documents):
    path = tokenizer_file("byte_bpe_50k.json")
    docs = documents((1, "a b"), (1, "a b"), (None, "a b"))
    assert sorted(r.n_tokens for r in count_tokens(docs, path).collect()) == [2, 2, 2]
    assert count_tokens(docs.filter("false"), path).count() == 0


def test_only_strings_that_encode_to_themselves_are_whole():
    path = tokenizer_file("byte_bpe_50k.json")
    plain, whole = Tokenizer.from_file(path), whole_tokens(path)
    vocabulary = plain.get_vocab(with_added_tokens=False)
    assert 0 < len(whole) < len(vocabulary)
    assert all(len(x.ids) == 1 for x in plain.encode_batch(sorted(whole), add_special_tokens=False))
    assert " the" in whole and "<|endoftext|>" not in whole


def test_every_document_of_a_corpus_is_counted(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    plain = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    got = {r.doc_id: r.n_tokens for r in document_token_counts(spark, root).collect()}
    assert got == {i: len(plain.encode(text or "", add_special_tokens=False).ids) for i, text in texts.items()}
