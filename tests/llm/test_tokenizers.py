import os
import random

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F

from quarry.llm import byte_bpe, token_counts
from quarry.llm.common import text_of
from tests.llm.rows import collected, documents, odd_texts

ODD = odd_texts() + ["don't  stop\n\n  x ", "<|endoftext|><s>", "▁a  ▁", " " * 40 + "z", "　 \x85é́"]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_bytes_round_trip_and_equal_the_library(spark, folder):
    path = os.path.join(folder, "byte_bpe_50k.tiktoken")
    encode, decode = byte_bpe.tokenizer(spark, path)
    encoded = documents(spark, ODD).select("doc_id", encode("text").alias("ids"))
    with open(path, "rb") as f:
        own = byte_bpe.ByteBpe(f.read())
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    for r in collected(encoded.withColumn("back", decode("ids"))):
        text = ODD[r["doc_id"]] or ""
        assert bytes(r["back"]) == text.encode()
        assert np.frombuffer(r["ids"], "<u4").tolist() == library.encode_ordinary(text)


def test_perfect_hash_is_minimal():
    hashes = byte_bpe.mixed(np.arange(5000, dtype=np.uint64))
    assert sorted(byte_bpe.PerfectHash(hashes)(hashes).tolist()) == list(range(5000))


def test_every_prefix_is_counted(spark, folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    count, prefixes, fits = token_counts.prefix_counter(spark, path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = lambda text: len(library.encode(text))
    docs = documents(spark, ODD).select("doc_id", "text", count("text").alias("n"))
    assert all(r["n"] == tokens(r["text"] or "") for r in collected(docs))
    short = docs.where(F.length(text_of()) < 400)
    for r in collected(short.select("text", prefixes("text").alias("p"), fits("text", F.lit(7)).alias("cut"))):
        text = r["text"] or ""
        assert r["p"] == [tokens(text[:n]) for n in range(len(text) + 1)]
        assert tokens(text[:r["cut"]]) <= 7 and (r["cut"] == len(text) or r["p"][r["cut"] + 1] > 7)


def test_random_texts_are_counted_as_by_the_library(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choices(" ab\n the▁ing\x00é東<s>_\t", k=rng.randint(0, 40)))
        assert counter.total(text) == len(library.encode(text))


def test_long_lines_without_spaces_take_bounded_memory(folder):
    path = os.path.join(folder, "piece_bpe_32k.model")
    with open(path, "rb") as f:
        counter = token_counts.PrefixCounter(f.read())
    counter.totals.room = 100_000
    rng = random.Random(6)
    lines = ["".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(500)) for _ in range(400)]  # made-up Chinese
    text = "\n".join(lines)
    assert counter.total(text) == len(sentencepiece.SentencePieceProcessor(model_file=path).encode(text))
    kept = [*counter.totals, *counter.totals.older]
    assert 0 < sum(map(len, kept)) * 2 < 250_000 and not counter.counts
