"""Decoders agree with plain Python statements of their rules on many generated lines.

The lines are random (fixed seed) mixes of digits, signs, letters, tabs, spaces, commas,
punctuation, carriage returns, non-ASCII letters and numbers beyond INT/BIGINT."""

import random
import re

from pyspark.sql import functions as F

from quarry.functions.people import parse_people
from quarry.functions.text import tokenize
from quarry.functions.timed import decode_timed_lines
from quarry.functions.views import decode_views

PIECES = ["0", "7", "42", "02139", "-5", "-", "+3", "2147483647", "2147483648", "-2147483648",
          "9223372036854775807", "9223372036854775808", "1748822428827", "abc", "hello", "kafé",
          "Ünal", "_x", " ", "  ", "\t", "\r", ",", ", ", ":", " - ", ".", "", "v12", "/a/b?q=1"]


def random_lines(seed, n=2000):
    rng = random.Random(seed)
    return ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 9))) for _ in range(n)]


def fits(text, bits):
    return re.fullmatch(r"-?[0-9]+", text) is not None and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)


def view_rule(line):
    f = line.split("\t")
    if len(f) >= 4 and all(fits(x, 32) for x in f[1:4]):
        return (f[0], int(f[1]), int(f[2]), int(f[3]))
    return None


def jvm_split(line):
    if line == "":
        return [""]
    parts = re.split(r"[^A-Za-z0-9_]+", line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def timed_rule(line):
    t = jvm_split(line)
    if len(t) >= 2 and re.fullmatch(r"[0-9]+", t[0]) and int(t[0]) < 2 ** 63:
        return (int(t[0]), t[1], t[2] if len(t) > 2 else None)
    return None


def person_rule(line):
    f = line.split(",")
    if len(f) >= 2:
        age = f[1].strip(" \t\n\r\x0b\x0c")
        if fits(age, 64):
            return (f[0], int(age))
    return None


def random_view_lines(seed, n=2000):
    rng = random.Random(seed)
    field = ["0", "200", "404", "02139", "-5", "2147483648", "OK", "12a", " 7", "7 ", "7\r", "", "+1"]
    return ["\t".join(["/u" + str(rng.randint(0, 3))] + [rng.choice(field) for _ in range(rng.randint(0, 5))])
            for _ in range(n)]


def test_view_lines(spark):
    lines = random_view_lines(1) + random_lines(1, 200)
    df = spark.createDataFrame([(i, None, ln) for i, ln in enumerate(lines)], "seq long, arrived_at timestamp, line string")
    got = {r.seq: (r.url, r.status, r.zip_code, r.user_id) for r in decode_views(df).collect()}
    want = {i: v for i, ln in enumerate(lines) if (v := view_rule(ln)) is not None}
    assert got == want and len(want) > 30


def test_timed_lines(spark):
    lines = random_lines(2)
    df = spark.createDataFrame([(i, 1, None, ln) for i, ln in enumerate(lines)],
                               "line_id long, channel int, received_at timestamp, line string")
    decoded = decode_timed_lines(df).select("line_id", F.unix_millis("event_time").alias("ms"), "key", "value")
    got = {r.line_id: (r.ms, r.key, r.value) for r in decoded.collect()}
    want = {i: v for i, ln in enumerate(lines) if (v := timed_rule(ln)) is not None}
    assert got.keys() == want.keys() and len(want) > 50
    assert all(got[i][1:] == want[i][1:] for i in want)
    # Millisecond counts a timestamp can hold convert; larger ones give a null time.
    for i, (ms, _, _) in want.items():
        if ms <= 9223372036854775:
            assert got[i][0] == ms
        elif ms > 9223372036854775:
            assert got[i][0] is None


def test_words(spark):
    lines = random_lines(3)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = sorted((r.line_id, r.position, r.word) for r in tokenize(df).collect())
    want = sorted((i, p + 1, w) for i, ln in enumerate(lines) for p, w in enumerate(re.findall(r"[A-Za-z0-9_]+", ln)))
    assert got == want


def test_person_lines(spark):
    lines = random_lines(4)
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {r.line_id: (r.name, r.age) for r in parse_people(df).collect()}
    want = {i: v for i, ln in enumerate(lines) if (v := person_rule(ln)) is not None}
    assert got == want and len(want) > 20
