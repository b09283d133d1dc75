"""Phrase mining against a count of every phrase in plain Python; the texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from depwatch.llm import phrases


def plain_collocations(rows, least, explained, top):
    texts, found = defaultdict(list), []
    for lang, text in rows:
        texts[lang or "und"].append("".join(c.lower() if c.isascii() else c for c in text or ""))
    for lang, held in texts.items():
        pieces = [re.findall(r"[^ \t]+", p) for t in held for p in re.split(r"[.,;:!?\n-\r]", t)]
        f = Counter(tuple(p[k:k + size]) for p in pieces for size in (1, 2, 3) for k in range(len(p) - size + 1))
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if not any(100 * b >= explained * a for b in longer):
                cuts = [(10 ** 6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min(cuts)
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        found += [(lang, n, p.decode(), -a, left, right, sum(map(len, pieces)), -score)
                  for n, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def test_collocations_match_plain_counts(spark):
    rng = random.Random(5)
    words = ["new", "York", "city", "Über", "x\x00y", "\xa0", "a", "of", "the", "ha"]
    said = lambda n: "".join(rng.choices(words, [5, 5, 4, 1, 1, 1, 9, 9, 9, 2])[0] + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\x0b"])
                             for _ in range(n))
    rows = [(rng.choice(["en", "en", "en", "de", None]), said(rng.randint(0, 60))) for _ in range(250)]
    rows += [("en", None), ("fr", ""), ("fr", "!?"), ("en", "ha " * 3000), ("und", "new york"), ("de", said(4000))]
    docs = spark.createDataFrame([(*r, "taken") for r in rows], "lang string, text string, first string").repartition(3)
    for least, top in ((10, 2000), (3, 7)):
        got = phrases.collocations(docs, least=least, top=top)
        assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, least, 50, top)


def test_edges_stretch_over_what_is_counted_at_once(monkeypatch):
    texts = [("en", b"a b c a b. " * 40), ("de", b"a b"), ("en", b"c a " * 200)]

    def counted():
        counter, total = phrases.EdgeCounter(), Counter()
        for batch in [*(b for x in texts for b in counter.add(*x)), counter.take()]:
            for *edge, n in zip(*(c.to_pylist() for c in batch.columns)):
                total[tuple(edge)] += n
        return total

    whole = counted()
    monkeypatch.setattr(phrases, "WORDS_AT_ONCE", 17)
    monkeypatch.setattr(phrases, "BYTES_AT_ONCE", 13)
    assert counted() == whole and sum(whole.values()) == 2 * (40 * 5 + 2 + 400)  # each word's edge, and the totals


def test_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "one two"), ("en", None)], "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    from pyspark.sql import functions as F
    a, left, right = 123_456_789_012, 123_456_789_013, 987_654_321_098
    row = spark.range(1).select(phrases._score(F.lit(a), F.lit(left), F.lit(right)).alias("s")).first()
    assert row.s == 10 ** 6 * a * a // (left * right)
