"""Quality filtering by weak supervision.

Simple rules look at a document and vote: 1 for good, -1 for bad, 0 to abstain.  No rule
decides alone.  Expectation-maximisation estimates from all documents how often each rule
is right, judged by the other rules, and how many documents are good.  A vote counts by how
much more often it is right than a guess, so a rule that calls nearly every text good says
little, and several votes for good can outweigh one for bad.

The estimation needs only how many documents cast each combination of votes, at most
3^rules rows whatever the size of the corpus.  Everything is a DataFrame expression; a
document is never compared with another one.

Defined cases: a null or blank text has no words, fails the base rules and is not kept; an
empty table gives no rows; a document on which every rule
abstains has probability 0.5 and stays.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import SPACE_CHARS, SPACES, let, stored, text_of

GRAM = 5
SYMBOLS = "#*$%&|<>"
FEATURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_lines",
            "n_near_repeats", "n_ends"]
# A mark that ends a sentence: before a space, closing quotes left out, or in scripts without spaces anywhere.
SENTENCE_END = r"""[.?!…](?=["')\]”’]*(?: |$))|[。！？।؟]"""


def _without(text: Column, chars: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), chars, text)


def _covered(starts: Column) -> Column:
    """Number of words in windows of GRAM words that begin at the sorted ``starts``."""
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))

    def add(acc: Column, start: Column) -> Column:
        end = start + F.lit(GRAM)
        return F.struct(end.alias("end"), (acc["total"] + end - F.greatest(start, acc["end"])).alias("total"))

    return F.aggregate(starts, zero, add, lambda acc: acc["total"])


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of GRAM words found twice or more in the same text."""

    def repeated(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            twice = F.filter(s, lambda x, j: same(x, j + 1) | same(x, j - 1))
            return _covered(F.sort_array(F.transform(twice, lambda x: x["i"])))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(placed, starts))

    def windows(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.size(hashes) - F.lit(GRAM - 1))
        return F.transform(first, lambda h, i: F.xxhash64(h, *[F.get(hashes, i + F.lit(k)) for k in range(1, GRAM)]))

    counted = let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: let(windows(hashes), repeated))
    return F.when(F.size(words) > GRAM, counted).otherwise(0).cast("long")


def features(text: Column) -> Column:
    """Struct of the counts in ``FEATURES``, each a BIGINT, from the whole text.

    ``word_chars`` counts the characters in words, ``n_symbols`` the symbols ``#*$%&|<>``,
    ``n_dup_lines`` the lines with a word that equal an earlier line, ``n_marks`` the
    exclamation marks, ``n_lines`` the lines with a word, ``n_near_repeats`` the words that equal
    one of the two words before and ``n_ends`` the ends of sentences.
    """
    line_words = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")
    plain = F.btrim(F.regexp_replace(text, SPACES, " "), F.lit(" "))

    def near_repeats(words: Column) -> Column:
        same = lambda w, i: F.coalesce(F.get(words, i) == w, F.lit(False))
        return F.size(F.filter(words, lambda w, i: same(w, i - 1) | same(w, i - 2)))

    def count(plain: Column) -> Column:
        words = F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))
        length = F.length(plain)
        return let(words, lambda w: let(line_words, lambda lines: F.struct(
            F.size(w).cast("long").alias("n_words"),
            (length - F.greatest(F.size(w) - 1, F.lit(0))).cast("long").alias("word_chars"),
            (length - F.length(_without(plain, SYMBOLS))).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            F.regexp_count(plain, F.lit("[A-Z]")).cast("long").alias("n_upper"),
            (length - F.length(_without(plain, "!"))).cast("long").alias("n_marks"),
            F.size(lines).cast("long").alias("n_lines"),
            near_repeats(w).cast("long").alias("n_near_repeats"),
            F.regexp_count(plain, F.lit(SENTENCE_END)).cast("long").alias("n_ends"))))

    return let(plain, count)


def base_failed() -> Column:
    """Under 10 words, or over 20 % of the words in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def rules() -> dict[str, Column]:
    """The votes, over the feature columns: 1 good, -1 bad, 0 abstain.

    A rule that looks for one kind of junk says nothing about documents without it, so it
    abstains there.  Rules that look for a trait of written text vote for good, whatever the
    others say: lines as long as a paragraph, sentences of usual length, words that change.
    They measure characters where a script may have no spaces between words.
    """
    words, letters = F.nullif(F.col("n_words"), F.lit(0)), F.nullif(F.col("word_chars"), F.lit(0))
    symbols, capitals, marks = F.col("n_symbols") / words, F.col("n_upper") / letters, F.col("n_marks") / words
    repeated, length = F.col("n_repeat_words") / words, F.col("word_chars") / words
    lines, ends = F.nullif(F.col("n_lines"), F.lit(0)), F.nullif(F.col("n_ends"), F.lit(0))
    bad = lambda test: F.when(test, -1).otherwise(0)
    good = lambda test: F.when(test, 1).otherwise(0)
    return {
        "symbols": bad(symbols > 0.2),
        "capitals": bad(capitals > 0.4),
        "exclamations": bad(marks > 0.2),
        "repetition": bad(repeated > 0.2),
        "repeated_lines": bad(F.col("n_dup_lines") / lines > 0.5),
        "length": bad(F.col("n_words") < 10),
        "word_length": bad((length < 1.5) | (length > 20)),
        "line_length": good((F.col("word_chars") / lines).between(20, 500)),
        "sentences": good((F.col("word_chars") / ends).between(15, 300)),
        "variety": good(F.col("n_near_repeats") / words < 0.1),
    }


# Assumed accuracy of a rule before any document is seen.
PRIOR_ACCURACY = 0.9


def _probability(odds: Column) -> Column:
    return 1 / (1 + F.exp(-odds))


@dataclass(frozen=True)
class LabelModel:
    """How often each rule is right when it votes, and the share of good documents."""

    accuracies: dict[str, float]
    good_share: float = 0.5

    def probability(self) -> Column:
        """Probability that a document is good, over its ``vote_<rule>`` columns.

        Each vote counts by the log odds of the rule's accuracy, less those of a guess by the
        share of good documents.  Without any vote it is 0.5.
        """
        guess = math.log(self.good_share / (1 - self.good_share))
        odds = [F.col(f"vote_{rule}") * math.log(a / (1 - a)) - F.abs(f"vote_{rule}") * guess
                for rule, a in self.accuracies.items()]
        return _probability(reduce(Column.__add__, odds, F.lit(0.0)))


def _total(values: Column, amount) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + amount(x))


def _estimate(patterns: Column, n_rules: int, rounds: int, prior_share: float) -> Column:
    """Accuracies and share of good documents by expectation-maximisation over an array of
    ``(n, votes)``, as one expression."""

    def good(model: Column, votes: Column) -> Column:
        share = model["good_share"]
        weigh = lambda a, v: v * F.ln(a / (1 - a)) - F.abs(v) * F.ln(share / (1 - share))
        return _probability(_total(F.zip_with(model["accuracies"], votes, weigh), lambda o: o))

    def mean(right: Column, n: Column, prior: float) -> Column:
        return (right + (1 + prior_share * n) * prior) / (n + 1 + prior_share * n)

    def accuracy(scored: Column, rule: Column) -> Column:
        vote = lambda x: F.get(x["votes"], rule)
        voted = _total(scored, lambda x: F.when(vote(x) != 0, x["n"]).otherwise(0.0))
        right = _total(scored, lambda x: x["n"] * F.when(vote(x) == 1, x["good"])
                       .when(vote(x) == -1, 1 - x["good"]).otherwise(0.0))
        return let(voted, lambda n: mean(right, n, PRIOR_ACCURACY))

    def step(model: Column) -> Column:
        scored = F.transform(patterns, lambda x: F.struct(x["n"].alias("n"), x["votes"].alias("votes"),
                                                          good(model, x["votes"]).alias("good")))
        each_rule = F.sequence(F.lit(0), F.lit(n_rules - 1))
        return let(scored, lambda s: F.struct(
            F.transform(each_rule, lambda rule: accuracy(s, rule)).alias("accuracies"),
            mean(_total(s, lambda x: x["n"] * x["good"]), _total(s, lambda x: x["n"]), 0.5).alias("good_share")))

    start = F.struct(F.array_repeat(F.lit(PRIOR_ACCURACY), n_rules).alias("accuracies"), F.lit(0.5).alias("good_share"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, lambda model, _: step(model))


def fit(votes: DataFrame, names: list[str], rounds: int = 20, prior_share: float = 0.1) -> LabelModel:
    """Estimate a :class:`LabelModel` from a table of ``vote_<rule>`` columns.

    The table is first counted by combination of votes.  ``prior_share`` is the weight of
    the assumed accuracy against a rule's votes.
    """
    combination = F.array(*[F.col(f"vote_{n}") for n in names]).alias("votes")
    counted = votes.groupBy(combination).agg(F.count("*").cast("double").alias("n"))
    row = (counted.agg(F.collect_list(F.struct("n", "votes")).alias("patterns"))
           .select(_estimate(F.col("patterns"), len(names), rounds, prior_share).alias("model")).first())
    return LabelModel(dict(zip(names, row.model.accuracies)), row.model.good_share)


def with_features(documents: DataFrame) -> DataFrame:
    """Add ``_quality``, a struct of the counts."""
    return documents.withColumn("_quality", features(text_of()))


def assess(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, the counts, ``base_failed``, ``probability``, ``kept``.

    A document that fails the base rules is not kept; of the others those stay whose
    probability of being good is at least ``threshold``.
    """
    measured = stored(with_features(documents.select("doc_id", "text")).select("doc_id", "_quality.*"), "features")
    voted = measured.select("*", *[v.alias(f"vote_{n}") for n, v in rules().items()])
    model = fit(voted, list(rules()))
    return (voted.withColumn("probability", model.probability())
            .select("doc_id", *FEATURES, base_failed().alias("base_failed"), "probability",
                    (~base_failed() & (F.col("probability") >= threshold)).alias("kept")))


def keep_good(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that :func:`assess` keeps, with all their columns.

    Counts are stored beside the documents, so texts are read once for them.
    """
    columns = documents.columns
    measured = stored(documents.select(F.struct("*").alias("_doc"), features(text_of()).alias("_quality")), "measured")
    voted = measured.select("_doc", "_quality.*").select("*", *[v.alias(f"vote_{n}") for n, v in rules().items()])
    model = fit(voted, list(rules()))
    good = voted.where(~base_failed() & (model.probability() >= threshold))
    return good.select(*[F.col("_doc").getField(c).alias(c) for c in columns])
