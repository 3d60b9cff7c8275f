import random

import corpus_pipeline
from pyspark.sql import functions as F
from tests.llm.rows import WORDS, collected, documents, odd_texts


def test_steps_keep_clean_documents_once(spark, scratch):
    rng = random.Random(13)
    clean = [" ".join(rng.choice(WORDS) + str(rng.randrange(10 ** 4)) for _ in range(100)) for _ in range(12)]
    near = clean[0].split()
    near[50] = "other"
    texts = clean + [clean[1], " ".join(near), " ".join(w.upper() + "!!" for w in clean[2].split())] + odd_texts()[:5]
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, step in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.stored(step(spark, docs, scratch), name)
        assert docs.columns == columns
    assert sorted(r["doc_id"] for r in collected(docs)) == list(range(12))
    tokens = corpus_pipeline.run(spark, scratch)
    assert tokens.count() > 0 and tokens.where(~F.col("lossless")).count() == 0


def test_empty_table(spark, scratch):
    documents(spark, ["x"]).limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
