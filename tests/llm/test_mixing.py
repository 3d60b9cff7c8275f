import random
import re
from collections import Counter, defaultdict

import pytest

from quarry.llm import mixing
from tests.llm.rows import collected, documents, odd_texts, sentence


def targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    left, open_, out = 1.5 * sum(sizes.values()), set(order), {}
    while open_:
        per = left / sum(weight[s] for s in open_)
        over = {s for s in open_ if per * weight[s] > 2 * sizes[s]}
        if not over:
            return out | {s: per * weight[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(out[s] for s in over)
        open_ -= over
    return out


def test_sources_get_their_targets(spark):
    rng = random.Random(8)
    texts = [sentence(rng, rng.choice([3, 40, 200])) for _ in range(2600)] + odd_texts()
    names = ["hot"] * 2100 + [rng.choice(["a", "b", "É", "z", None]) for _ in range(len(texts) - 2100)]
    docs = documents(spark, texts, source=lambda i: names[i])
    rows = collected(mixing.mix(docs))
    sizes, taken, most = Counter(), Counter(), defaultdict(int)
    for r in rows:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        most[r["source"]] = max(most[r["source"]], r["size"])
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")) and 0 <= r["copies"] <= 2
    want = targets(sizes)
    for r in rows:
        assert r["target"] == pytest.approx(want[r["source"]])
    for source, target in want.items():
        assert abs(taken[source] - target) <= 2 * most[source]
    again = collected(mixing.mix(docs))
    assert sorted((r["doc_id"], r["copies"]) for r in again) == sorted((r["doc_id"], r["copies"]) for r in rows)


def test_balance_keeps_both_totals():
    rng = random.Random(1)
    units = [(rng.random(), rng.randint(1, 500)) for _ in range(400)]
    p = mixing.balance(units, rng, last=False)
    assert sum(0 < x < 1 for x in p) <= 2
    assert sum(p) == pytest.approx(sum(u[0] for u in units))
    assert sum(x * u[1] for x, u in zip(p, units)) == pytest.approx(sum(a * b for a, b in units))


def test_rows_are_repeated(spark):
    docs = documents(spark, ["a b c", "a b c", None, "d"], [1, 1, 2, None])
    taken = collected(mixing.take(docs))
    copies = sum(r["copies"] for r in collected(mixing.mix(docs)))
    assert len(taken) == copies and set(taken[0]) == set(docs.columns)
    assert mixing.take(docs.limit(0)).count() == 0 and mixing.mix(docs.where("text is null")).count() == 1
