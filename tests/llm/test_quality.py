import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import quality
from quarry.sources.tables import read_table
from tests.llm.rows import WORDS, collected, documents, odd_texts, sentence


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    times = Counter(grams)
    covered = {i + k for i, g in enumerate(grams) if times[g] > 1 for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = odd_texts() + ["a\nb\na \na\n\n\n", "# * | <b> & 5% $$"]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 60))) for _ in range(30)]
    rows = collected(quality.assess(documents(spark, texts)))
    for r in rows:
        want = brute(texts[r["doc_id"]])
        assert tuple(r[c] for c in quality.FEATURES[:5]) == want
        assert r["base_failed"] == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r["base_failed"] and r["kept"])


def junk(rng, i):
    words = [rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(60)]
    return [" ".join(w.upper() + "!!" for w in words), " | ".join(words), "### ".join(words)][i % 3]


def test_learns_to_keep_good_documents(spark):
    rng = random.Random(5)
    good = [" ".join(rng.choice(WORDS) + rng.choice("abcdefgh") for _ in range(80)) for _ in range(60)]
    bad = [junk(rng, i) for i in range(30)]
    rows = collected(quality.assess(documents(spark, good + bad)))
    assert all(r["kept"] == (r["doc_id"] < 60) for r in rows)


def test_one_bad_vote_can_be_outvoted(spark):
    rng = random.Random(8)
    clause = lambda n: "".join(rng.choice("天地玄黃宇宙洪荒日月盈昃辰宿列張寒來暑往秋收冬藏") for _ in range(n))
    prose = [" ".join(sentence(rng, 9) + "." for _ in range(8)) for _ in range(60)]
    # Made-up text without spaces between words, so that its words count as too long.
    unspaced = ["\n".join(clause(30) + "，" + clause(12) + "。" for _ in range(15)) for _ in range(20)]
    rows = collected(quality.assess(documents(spark, prose + unspaced + [junk(rng, i) for i in range(30)])))
    assert {r["doc_id"] for r in rows if r["doc_id"] >= 60 and r["kept"]} == set(range(60, 80))
    assert all(r["kept"] for r in rows if r["doc_id"] < 60)


def test_keeps_all_of_a_clean_corpus(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 999)) for _ in range(rng.randint(12, 400))) for _ in range(50)]
    assert quality.keep_good(documents(spark, texts)).count() == 50


def test_filter_keeps_columns_and_repeated_rows(spark):
    text = sentence(random.Random(1), 14) + " and a few more words that differ"
    docs = documents(spark, [text, text, None, ""], [None, None, 3, None]).withColumn("n_words", F.lit("own"))
    left = quality.keep_good(docs)
    assert left.columns == docs.columns and left.count() == 2
    assert {r["n_words"] for r in collected(left)} == {"own"}


def test_empty_table(spark):
    docs = documents(spark, ["x"]).limit(0)
    assert quality.assess(docs).count() == 0 and quality.keep_good(docs).count() == 0


def test_agrees_with_labels(spark, sf001):
    labels = read_table(spark, sf001, "labels")
    verdicts = quality.assess(read_table(spark, sf001, "documents")).join(labels, "doc_id")
    right = F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))
    assert verdicts.agg(right).first()[0] >= 0.95
