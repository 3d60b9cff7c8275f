"""Token ids on disk: ORC files in document order that can be read in parallel and in part.

Documents are dealt to files by ranges of ids, sorted, encoded, and written as ORC.  ORC suits
token ids: integers are run-length encoded in each stripe, stripes are read by separate tasks, and
row indexes and Bloom filters on ``doc_id`` tell which parts of a file a lookup can skip.  Each row
holds ``doc_id``, ``part`` (the number of its file), ``at`` (ids before it in the file), ``n_tokens``
and ``ids``.  Readers add the sizes of the earlier files to ``at``, so a document's place in the whole
run of ids is known without reading any ids.

Texts are encoded word by word, which gives the same ids as encoding them whole with a tokenizer that
lower-cases and keeps letters apart from all else; words met before are remembered, up to
``REMEMBERED`` characters.

A null text counts as empty and holds just the end id.  Rows without an id come first, and rows with
the same id follow each other in the order of the table's files.  Other columns are ignored.  An empty
table gives files without rows.  A very long text is encoded by one task, in memory.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.byte_ranges import ragged
from quarry.llm.common import ROW, numbered, text_of

SCHEMA = "doc_id bigint, part int, at bigint, n_tokens bigint, ids array<int>"
END_ID = 1
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 10_000
# Characters of words whose ids a worker remembers, and characters encoded together.
REMEMBERED = 20_000_000
SLICE = 4_000_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class WordEncoder:
    """Ids of texts by a tokenizer that lower-cases and never joins letters with what is no letter.

    So texts are cut at white space and after a letter that punctuation follows, but not at the
    characters of special tokens, and most A-Z are lower-cased at once, unless that would make a
    special token.  This leaves fewer different words.
    """

    def __init__(self, definition: str, end_id: int):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        self.tokenizer, self.end_id = Tokenizer.from_str(definition), end_id
        self.known, self.chars = {}, 0
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cut = np.isin(np.arange(256), [c for c in b".,;:!?\"')" if c not in b"".join(self.special)])
        # Tokens that end a word.
        vocabulary = self.tokenizer.get_vocab()
        suffix = json.loads(definition)["model"]["end_of_word_suffix"]
        self.last = np.zeros(max(vocabulary.values()) + 1, bool)
        self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def learn(self, words: list[str]) -> None:
        """Encode words and remember them; those of letters alone are encoded as one text."""
        plain = [w for w in words if w.isascii() and w.isalpha()]
        [joined] = self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)
        ids = np.array(joined.ids, np.int32)
        stops = (4 * np.flatnonzero(self.last[ids]) + 4).tolist()
        data = ids.tobytes()
        self.known.update(zip(plain, [data[a:b] for a, b in zip([0, *stops], stops)], strict=True))
        others = [w for w in words if not (w.isascii() and w.isalpha())]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = array("i", found.ids).tobytes()

    def ids_of_words(self, words: list[str]) -> list[bytes]:
        found = list(map(self.known.get, words))
        missing = [w for w, ids in zip(words, found) if ids is None]
        if not missing:
            return found
        self.chars += sum(map(len, missing))
        if self.chars > REMEMBERED:
            self.known, missing, self.chars = {}, words, sum(map(len, words))
        self.learn(missing)
        return list(map(self.known.get, words))

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text and the end id."""
        parts = [t.encode() for t in texts]
        raw = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
        space = _SPACE[raw]
        follows = np.concatenate([[True], space[:-1]])
        follows[1:] |= self.cut[raw[1:]] & _LETTER[raw[:-1]]
        starts = np.flatnonzero(follows & ~space)
        sizes = np.add.reduceat(~space, starts, dtype=np.int32) if len(starts) else np.zeros(0, np.int32)
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(sizes, out=offsets[1:])
        data = raw[~space]
        # A letter may form one character with a mark after it, in capitals differently.
        lower = np.where(np.append(data[1:], 32) < 128, _LOWER[data], data)
        if all(data.tobytes().count(token) == lower.tobytes().count(token) for token in self.special):
            data = lower
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        # The end of a text is one more word, whose id is the end id.
        spelt = [*self.ids_of_words(words.dictionary.to_numpy(zero_copy_only=False).tolist()), array("i", [self.end_id]).tobytes()]
        bounds = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in parts]))
        word = np.insert(words.indices.to_numpy(), bounds, len(spelt) - 1)
        sizes = np.array([len(x) // 4 for x in spelt])
        ids = np.frombuffer(b"".join(spelt), np.int32)[ragged((np.cumsum(sizes) - sizes)[word], sizes[word])]
        stops = np.cumsum(sizes[word])[bounds + np.arange(len(texts))]
        return pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(ids))


@functools.lru_cache(maxsize=1)
def word_encoder(definition: str, end_id: int) -> WordEncoder:
    """The encoder of this worker, which keeps its memory of words from task to task."""
    return WordEncoder(definition, end_id)


def _encoded(definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, at = word_encoder(definition, end_id), TaskContext.get().partitionId(), 0

        def rows(doc_ids: list, texts: list[str]) -> pa.RecordBatch:
            nonlocal at
            ids = encoder.encode(texts)
            sizes = np.diff(ids.offsets.to_numpy()).astype(np.int64)
            places = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array(np.full(len(sizes), part, np.int32)), pa.array(places),
                 pa.array(sizes), ids], ["doc_id", "part", "at", "n_tokens", "ids"])

        for batch in batches:
            doc_ids, texts, chars = [], [], 0
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                doc_ids.append(doc_id)
                texts.append(text.as_py())
                chars += len(texts[-1])
                if chars >= SLICE:
                    yield rows(doc_ids, texts)
                    doc_ids, texts, chars = [], [], 0
            if texts:
                yield rows(doc_ids, texts)

    return run


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode ``documents(doc_id, text)`` and write the ids as ORC files in ``path``.

    ``tokenizer`` is the path of a tokenizer's JSON file, read by the Spark driver.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = numbered(documents).select(ROW, F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    # Row identities in the order let rows with the same id be spread over files.
    ordered = rows.repartitionByRange("doc_id", ROW).sortWithinPartitions("doc_id", ROW).select("doc_id", "text")
    (ordered.mapInArrow(_encoded(definition, end_id), SCHEMA).write
     .option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", 0.01).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: ``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before.

    A filter on ``doc_id`` reaches the files' indexes, since the sizes of the files are read apart.
    """
    files = spark.read.schema(SCHEMA).orc(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each file: small enough to go to all tasks, whatever the size of the corpus.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    bases = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return files.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(T.LongType())
def ids_checksum(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return pa.array([zlib.crc32(x.values.to_numpy().astype("<u4").tobytes()) for x in ids], pa.int64())
