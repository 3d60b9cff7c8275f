"""Small document tables that tests build: all texts are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "river stone walks under old bridges while quiet lamps follow seven paths home again Élan naïve 東京".split()


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def odd_texts(seed: int = 7) -> list[str | None]:
    """Null, empty and blank texts, odd white space, repeats and one very long text."""
    rng = random.Random(seed)
    body = sentence(rng, 60)
    return [None, "", " \t\r\n ", "\n\n", "one", "one two three four", body, body, body.replace(" ", "\n"),
            body + " ", body + " extra", sentence(rng, 30), "\x00nul ​ zero width", "ÀÉ É é \U0001F600",
            "a a a a a a a a a a a a a a a a", sentence(rng, 20_000), "x" * 50_000]


def documents(spark, texts, ids=None, source=lambda i: f"s{i % 3}"):
    ids = list(range(len(texts))) if ids is None else ids
    rows = [(d, t, "en", source(i), None if t is None else len(t)) for i, (d, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


def collected(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
