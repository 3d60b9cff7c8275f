# Addresses, numbers and secrets here are made up for the tests.
import random
import re

from quarry.llm import personal_data
from tests.llm.rows import collected, documents, odd_texts

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if valid(k, m[0])]


def base(text):
    return [s for s in personal_data.find(text) if s[0] in personal_data.BASE_KINDS]


def test_random_texts_match_the_patterns():
    rng = random.Random(9)
    pieces = ["@", ".", "-", "+", "1", "25", "4111 1111 1111 1111", "a", "bo.x", " ", "(", ")", "300", "é", "%", "+1 (555) 010-2030"]
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(1, 25)))
        assert base(text) == brute(text), text


def test_cued_items():
    text = ('api_key = "k3y0f-made-up-000" see https://bob:pa55@host.example and IBAN: GB82 WEST 1234 5698 7654 32, '
            "IBAN GB00 WEST 1234 5698 7654 32, the token of thanks")
    found = [(k, text[a:b]) for k, a, b in personal_data.find(text) if k not in personal_data.BASE_KINDS]
    assert found == [("login", "bob:pa55"), ("secret", "k3y0f-made-up-000"), ("iban", "GB82 WEST 1234 5698 7654 32")]


def test_columns(spark):
    texts = odd_texts() + ["write to a.b@mail.example.com now"]
    docs = documents(spark, texts).withColumn("found", personal_data.personal_spans("text"))
    rows = collected(docs.select("doc_id", "text", "found", personal_data.masked(docs.text, docs.found).alias("masked")))
    assert all([tuple(s) for s in r["found"]] == list(personal_data.find(r["text"] or "")) for r in rows)
    assert rows[-1]["masked"] == "write to <email> now" and rows[0]["masked"] is None
