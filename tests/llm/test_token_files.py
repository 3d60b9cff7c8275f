"""Token files against the tokenizer itself.  All texts are made up for the tests."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import token_files
from tests.llm.rows import collected, documents, odd_texts

MORE = ["<|endoftext|>a<|startoftext|> b", "It's  we'll THE\x85end", "é ́x ΑΣ Σ İstanbul", "don't 12345 $$$!",
        "L'eau, it's'real 'sALT a.b.C x,̈y ≠", "A|B and <|ENDOFTEXT|> <|endoftext|>'s"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def written(df, vocabulary, path):
    token_files.write_token_files(df, path, vocabulary)
    return token_files.read_token_files(df.sparkSession, path)


def test_round_trip_equals_the_tokenizer(spark, scratch, vocabulary):
    texts = odd_texts() + MORE
    ids = [(5 * i) % len(texts) - 5 for i in range(len(texts))]
    got = written(documents(spark, texts, ids).repartition(3), vocabulary, f"{scratch}/tokens")
    rows = collected(got.withColumn("crc", token_files.ids_checksum("ids")).orderBy("doc_id"))
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    assert [r["doc_id"] for r in rows] == sorted(ids)
    for row, text in zip(rows, [t for _, t in sorted(zip(ids, texts))]):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row["start"], row["n_tokens"], row["ids"]) == (start, len(want), want)
        assert row["crc"] == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_repeated_and_missing_ids_keep_all_rows(spark, scratch, vocabulary):
    df = documents(spark, ["a b", "c", "a b", None, "d e f"], [3, 3, 3, None, None])
    rows = collected(written(df, vocabulary, f"{scratch}/tokens").orderBy("start"))
    assert [r["doc_id"] for r in rows] == [None, None, 3, 3, 3]
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(5)]


def test_memory_of_words_is_bounded(vocabulary, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED", 50)
    with open(vocabulary, encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), 1)
    tokenizer = Tokenizer.from_file(vocabulary)
    for i in range(20):
        text = f"some words {i} and others{i} again"
        assert encoder.encode([text]).to_pylist() == [tokenizer.encode(text, add_special_tokens=False).ids + [1]]
        assert sum(map(len, encoder.known)) <= 50


def test_lookups_reach_the_file_indexes(spark, scratch, vocabulary):
    read = written(documents(spark, ["a"] * 20), vocabulary, f"{scratch}/tokens").where(F.col("doc_id") == 7)
    assert "PushedFilters: [IsNotNull(doc_id), EqualTo(doc_id,7)" in read._jdf.queryExecution().toString()
    assert [r["start"] for r in collected(read)] == [14]


def test_empty_table(spark, scratch, vocabulary):
    assert collected(written(documents(spark, []), vocabulary, f"{scratch}/tokens")) == []
