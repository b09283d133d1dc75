"""Corpus operators against brute force, exact round trips and held-out rows, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from depwatch.llm import (html_text, language, licenses, mixing, nearest, packing, quality_classifier, quality_rules,
                          sharding, simhash)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shard string"


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Random words, near copies, exact copies, odd and empty texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(300)]
    made: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 400))) for _ in range(150)]
    for base in made[:30]:
        changed = base.split()
        changed[rng.randrange(len(changed))] = "other"
        made += [" ".join(changed), base]
    return [*made, None, None, "", " \n\t", "ÄÖ ß\x0bx", "one two three", "One TWO three", "x " * 40_000, "*** " * 30,
            "same line\nsame line\n\nsame line"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "xx", [None, "a", "b", "b"][k % 4], 0, "taken name") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


# Near-duplicates


def plain_fingerprint(text: str | None) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64(b" ".join(words[k:k + 4]), seed=42).intdigest() for k in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block_rows", [10_000, 3])
def test_near_duplicate_groups_match_all_pairs(docs, texts, monkeypatch, block_rows):
    monkeypatch.setattr(simhash, "LEAF_ROWS", 8)  # several levels of the trees
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block_rows)
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {k: (f"{p:016x}", g) for k, (p, g) in enumerate(zip(prints, group))}
    assert len(set(group)) < len(texts) - 30


@pytest.mark.parametrize("bits", [1, 4, 5, 8])
def test_trees_bring_every_near_pair_together(bits):
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, bits, replace=False).astype(np.uint64))
                      for _ in left])
    prints = np.concatenate([left, left ^ flips])
    met, copies = np.zeros(len(left), dtype=bool), 0
    for _, row, leaf, home in simhash.Forest(bits, levels=7).shards(prints):
        at = defaultdict(lambda: (set(), set()))
        copies += len(row)
        for r, x, h in zip(row.tolist(), leaf.tolist(), home.tolist()):
            at[x][h].add(r)
        for visitors, homes in at.values():
            met[[r % 3000 for r in homes if (r + 3000) % 6000 in homes or (r + 3000) % 6000 in visitors]] = True
    assert met.all()
    assert bits > 4 or copies == 15 * len(prints)


# Quality rules


def test_rule_counts_match_their_definitions(texts):
    for text in texts:
        words = (text or "").encode().split()
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) for j in range(5) if windows[tuple(words[k:k + 5])] > 1}
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\r\v\f")]
        got = dict(zip(quality_rules.COUNTS, quality_rules.rule_counts(None if text is None else text.encode())))
        assert got["n_words"] == len(words)
        assert got["word_chars"] == sum(len(w.decode()) for w in words)
        assert got["n_symbols"] == sum(c in "#*$%&|<>" for c in text or "")
        assert got["n_dup_lines"] == len(lines) - len(set(lines))
        assert got["n_repeat_words"] == len(repeated)


def test_anomalies_go_and_labelled_good_texts_stay(spark, small_dir, no_docs):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    rows = quality_rules.judge(docs, labels).join(labels, "doc_id").toPandas()
    good = rows[(rows.quality == 1) & ~rows.base_failed]
    assert good.kept.mean() > 0.97
    assert rows[rows.quality == 0].kept.mean() < 0.25
    assert not rows[rows.base_failed].kept.any()
    assert quality_rules.judge(no_docs, labels).count() == 0
    alone = quality_rules.judge(docs, labels.limit(0)).toPandas()
    assert (alone.kept == ~alone.base_failed).all()


def test_repeated_lines_and_odd_words_are_anomalies(spark, data_root):
    # Made-up texts: the same line between different ones, very long words, single letters, and plain prose.
    odd = ["\n".join(f"Point {k} of the list has number {k * k}\nRead more" for k in range(20)),
           " ".join("x" * 60 + str(k) for k in range(60)), " ".join("abcdefghijklmnopqrstuvw"),
           "The boats came back before noon, and the whole village went down to the shore to help with the nets."]
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(-k, t) for k, t in enumerate(odd, 1)], "doc_id long, text string"))
    kept = {r.doc_id: r.kept for r in quality_rules.judge(table, labels).where("doc_id < 0").collect()}
    assert kept == {-1: False, -2: False, -3: False, -4: True}


# Packing


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_ids_are_those_of_the_tokenizer(tokenizer_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    encoder = packing.TokenEncoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken", f"{tokenizer_dir}/byte_bpe_50k.json")
    for text in ("an <|endoftext|>end<|endoftext|>", "a" + " " * 2_000_000 + "b", "\n" * 1_100_000, "x\n" + "\t \n" * 9000 + "y"):
        assert np.frombuffer(encoder(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    ordinary = packing.TokenEncoder(f"{tokenizer_dir}/byte_bpe_50k.tiktoken")("<|endoftext|>")
    assert len(ordinary) > 4


def test_sequences_hold_every_token_once(docs, texts, no_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    ranks = f"{tokenizer_dir}/byte_bpe_50k.tiktoken"
    rows = packing.pack(docs, ranks, length=256, windows=4, added=f"{tokenizer_dir}/byte_bpe_50k.json").toPandas()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows.itertuples():
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, len(ids)))
    for k, text in enumerate(texts):
        want = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert [i for _, ids, _ in sorted(pieces[k]) for i in ids] == want
        assert {p[2] for p in pieces[k]} == {len(want)}
    lengths = []
    for parts in sequences.values():
        end = 0
        for offset, n in sorted(parts):
            assert offset == end
            end += n
        lengths.append(end)
    assert max(lengths) <= 256
    padding = sum(256 - n for n in lengths if n & (n - 1))
    assert padding < 0.05 * sum(lengths)
    assert packing.pack(no_docs, ranks).count() == 0


# Main text of pages


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site name</h1></header><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>
<div class="cookie-notice">We use cookies, fine? Accept them all, please, to go on.</div>
<div class="post"><h2>A   title &amp; more</h2><script>var x = "</p>";</script>
<p>First words, long enough to be prose; they <b>go</b> on, and on,<br>and on.<!-- note --><p>Short.
<ul><li>One<li>Two</ul><p>&Eacute;nd of the text, which is long as well. It has two sentences.</div>
<div class="sidebar"><p>Other stories, which are long. Really, they are, as anyone can see.</p></div>
<div id="comments"><p>I disagree, strongly, with this article. It is bad, very bad.</p></div>
<form>Name <input name=n> <button>Send</button></form><footer>&copy; 2020, all rights.</footer></body></html>"""


def test_article_is_kept_and_furniture_goes(spark):
    want = ("A title & more\nFirst words, long enough to be prose; they go on, and on, and on.\nShort.\nOne\nTwo\n"
            "Énd of the text, which is long as well. It has two sentences.")
    pages = spark.createDataFrame([(1, "u", PAGE), (1, "u", PAGE), (2, None, None), (3, "v", ""), (4, "w", "<p>a<p>b"),
                                   (5, "x", "<" * 5000 + "<a '\"" * 2000)], "page_id long, url string, html string")
    rows = [tuple(r) for r in html_text.extract_main_text(pages).orderBy("page_id").collect()]
    assert rows[:5] == [(1, "u", want, len(want))] * 2 + [(2, None, "", 0), (3, "v", "", 0), (4, "w", "a\nb", 3)]


PROSE = ("The mill was sold last spring, and its owners began to repair the wheel.",
         "They hope to grind again by autumn, if the river, low since May, allows it.")


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', "form", "div"])
@pytest.mark.parametrize("holder", ["article", "main", "section"])
def test_wrappers_of_the_article_are_no_furniture(wrapper, holder):
    page = (f"<body><nav><a href=/>Home</a></nav><{wrapper}><{holder}><h1>Mill</h1><p>{PROSE[0]}<p>{PROSE[1]}</{holder}>"
            f"<div class='sidebar'><p>Other news, in short.</div><div id='comments'><div class='comment'><p>{PROSE[0] * 3}</div>"
            f"</div></{wrapper.split()[0]}><footer>All rights.</footer>")
    assert html_text.main_text(page) == "\n".join(["Mill", *PROSE])


def test_long_reader_comments_are_no_article():
    page = f"<body><div><h1>Mill</h1><p>{PROSE[0]}<p>{PROSE[1]}</div><div id=comments><p>{PROSE[0] * 4}<p>{PROSE[1] * 4}</div>"
    assert html_text.main_text(page) == "\n".join(["Mill", *PROSE])


def test_names_of_elements_do_not_hide_the_article():
    for first in ("<svg-icon name=x></svg-icon>", "<title-bar>", "<select-all/>"):
        assert html_text.main_text(f"{first}<article><h1>Mill</h1><p>{PROSE[0]}<p>{PROSE[1]}</article>") == "\n".join(["Mill", *PROSE[:2]])
    page = (f'<article><h1 id="related-work">Mill</h1><section id="search-algorithms"><h2 class="banner">Wheel</h2><p>{PROSE[0]}</section>'
            f'<p class="banner-image-caption">The mill.</p><p>{PROSE[1]}<div class="related">Read more</div></article>')
    assert html_text.main_text(page) == "\n".join(["Mill", "Wheel", PROSE[0], "The mill.", PROSE[1]])


def test_headings_and_references_stay():
    assert html_text.main_text(f"<div><h1>Mill</h1><p>{PROSE[0] * 4}</p><ul><li>Wheel<li>Roof</ul></div>") == \
        "\n".join(["Mill", PROSE[0] * 4, "Wheel", "Roof"])
    links = "<ul><li><a href=/a>Town archive</a><li><a href=/b>River office</a></ul>"
    between = f"<body><ul class=top><li><a href=/>Home</a></ul><div><p>{PROSE[0]}</p>{links}<p>{PROSE[1]}</p></div>"
    assert html_text.main_text(between) == "\n".join([PROSE[0], "Town archive", "River office", PROSE[1]])
    assert html_text.main_text(f"<article><p>{PROSE[0]}<p>{PROSE[1]}<h2>Sources</h2>{links}</article>") == \
        "\n".join([*PROSE, "Sources", "Town archive", "River office"])


def test_stored_articles_are_complete(spark, small_dir):
    import re
    from html import unescape

    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    for r in html_text.extract_main_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        article = r.html.partition("<article>")[2].partition("</article>")[0]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", "", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)


# Language and quality models


def test_languages_of_held_out_texts(spark, mid_dir, no_docs):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language.learn(docs.where(~held_out))
    rows = language.identify(docs.where(held_out), model).join(docs.select("doc_id", "lang"), "doc_id").toPandas()
    assert (rows.lang_pred == rows.lang).mean() > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !?"), (4, "日本語")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify(odd, model).collect()}
    assert [got[k] for k in (1, 2, 3)] == ["und"] * 3 and got[4] != "und"
    assert language.learn(no_docs) is None and language.identify(odd, None).where("lang_pred != 'und'").isEmpty()


def test_codewords_differ():
    for n in (2, 4, 7, 30):
        codes = language.codewords(n)
        assert min((codes[a] != codes[b]).sum() for a, b in combinations(range(n), 2)) >= (1 if n == 2 else n // 2)


def test_quality_of_held_out_texts(spark, mid_dir, no_docs):
    docs, labels = (spark.read.parquet(f"{mid_dir}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.learn(docs, labels.where(~held_out))
    rows = quality_classifier.score_quality(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    assert ((rows.score >= 0.3) == (rows.quality == 1)).mean() > 0.95
    assert rows.score.between(0, 1).all()
    assert quality_classifier.learn(no_docs, labels) is None
    odd = spark.createDataFrame([(1, None), (1, None), (2, "")], "doc_id long, text string")
    assert len({r.score for r in quality_classifier.score_quality(odd, model).collect()}) == 1


# Vectors


@pytest.mark.parametrize("clustered", [False, True])
def test_nearest_vectors_match_brute_force(spark, clustered, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 50)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 5)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 8)) * (0.02 if clustered else 1)
    if clustered:
        x += rng.normal(size=(6, 8))[np.arange(600) % 6]
    x[100:300] = x[100]  # many ties
    rows = [(k, [float(v) for v in row]) for k, row in enumerate(x)]
    odd = [(1000, None), (1050, [1.0, None] * 4), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").repartition(4)
    whole = np.floor(256 * x).astype(np.int64)
    want = {}
    for q in range(0, 600, 50):
        scores = sorted((-int(whole[q] @ whole[k]), k) for k in range(600) if k != q)[:5]
        want |= {(q, place + 1): (k, -s) for place, (s, k) in enumerate(scores)}
    got = nearest.top_inner_products(table, F.col("vec_id") % 50 == 0, pivots=16).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want and len(got) == len(want)
    few = nearest.top_inner_products(table.where("vec_id < 3 or vec_id >= 1000"), F.col("vec_id") % 50 == 0)
    assert few.count() == 2
    assert nearest.top_inner_products(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    twice = nearest.top_inner_products(table.union(table.where("vec_id = 0")), F.col("vec_id") == 0).collect()
    assert sorted((r["rank"], r.vec_id, r.score) for r in twice) == [(n, *want[0, n]) for n in range(1, 6)]


# Licences


def test_notices_and_inheritance(spark):
    mit = dict(licenses.TEMPLATES)["MIT"]
    files = [("a/LICENSE", mit), ("a/b/x.py", "print(1)"), ("a/b/c/COPYING.txt", "Licensed under CC BY-NC 4.0."),
             ("a/b/c/d/e.txt", None), ("a/b/own.txt", "prose\n" * 50 + "Licensed under the Apache License, Version 2.0."),
             ("z/none.txt", "The driver lost his licence."), ("ab/x", ""), (None, "x"), ("a/b/x.py", "print(1)")]
    rows = licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    got = {r.path: (r.licence, r.found_in) for r in rows}
    assert len(rows) == len(files)
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/x.py": ("MIT", "a/LICENSE"),
                   "a/b/c/COPYING.txt": ("CC-BY-NC-4.0", "a/b/c/COPYING.txt"),
                   "a/b/c/d/e.txt": ("CC-BY-NC-4.0", "a/b/c/COPYING.txt"), "a/b/own.txt": ("Apache-2.0", "a/b/own.txt"),
                   "z/none.txt": (None, None), "ab/x": (None, None), None: (None, None)}
    assert licenses.scan_licences(spark.createDataFrame([], "path string, text string")).count() == 0


GNU_NOTICE = """# This program is free software; you can redistribute it and/or
# modify it under the terms of the GNU {} Public License
# as published by the Free Software Foundation; either version {}
# of the License, or (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_licences_of_one_family_are_told_apart(spark):
    notices = {
        "GPL-2.0": GNU_NOTICE.format("General", 2), "GPL-3.0": GNU_NOTICE.format("General", 3),
        "LGPL-2.1": GNU_NOTICE.format("Lesser General", 2.1), "LGPL-3.0": GNU_NOTICE.format("Lesser General", 3),
        "LGPL-2.0": GNU_NOTICE.format("Library General", 2), "AGPL-3.0": GNU_NOTICE.format("Affero General", 3),
        "BSD-2-Clause": BSD_TEXT, "BSD-3-Clause": BSD_TEXT + THIRD_CLAUSE,
        "MPL-2.0": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the "
                   "MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */",
        "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.", "CC-BY-NC-3.0": "Licensed under CC BY-NC 3.0."}
    files = [*notices.items(), *((f"{k}/{name}", text) for k, (name, text) in enumerate(licenses.TEMPLATES))]
    rows = licenses.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: r.licence for r in rows} == {path: path.rpartition("/")[2] for path, _ in files}


# Mixing


def test_poisson_counts_have_the_right_distribution(spark):
    from math import exp, factorial

    for mean in (0.3, 2.5, 21.0):
        rows = (spark.range(40_000).select(mixing.poisson_count(F.lit(mean), F.col("id"), 1).alias("n"))
                .groupBy("n").count().collect())
        share = {r.n: r["count"] / 40_000 for r in rows}
        assert abs(sum(n * s for n, s in share.items()) - mean) < 4 * (mean / 40_000) ** 0.5
        for n in range(12):
            p = exp(-mean) * mean ** n / factorial(n)
            assert abs(share.get(n, 0) - p) < 5 * (p / 40_000) ** 0.5 + 1e-4


def test_mix_meets_its_weights(spark, no_docs):
    rows = [(k, f"text {k:06d}", None, "big" if k % 10 else "small", 0, "s") for k in range(20_000)]
    docs = spark.createDataFrame([*rows, (-1, None, None, None, 0, "s")], DOCS)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0), (None, 0.0)], "source string, weight double")
    mixed = mixing.mix(docs, weights)
    assert mixed.columns == [*docs.columns, "mix_copy", "mix_order"]
    got = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(got) == {"big", "small"}
    assert abs(got["small"] / 10_000 - 1) < 0.05 and abs(got["big"] / 10_000 - 1) < 0.05
    again = mixing.mix(docs.repartition(7), weights)
    assert mixed.exceptAll(again).isEmpty()
    assert mixing.mix(no_docs, weights).isEmpty()


# Shards


def test_shards_are_contiguous_and_balanced(spark, no_docs):
    rng = random.Random(2)
    rows = [(k % 700, rng.randint(1, 900), "x") for k in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, size long, extra string").repartition(5)
    clashing = table.withColumns({"shard": F.lit("own"), "row": F.lit("own")})
    assert sharding.balanced_shards(clashing, ["doc_id"]).columns == ["doc_id", "size", "extra", "row", "shard", "slot"]
    got = sharding.balanced_shards(table, ["doc_id"], shards=7)
    assert got.columns == ["doc_id", "size", "extra", "shard", "slot"]
    got = got.toPandas().sort_values(["shard", "slot"])
    assert Counter(zip(got.doc_id, got["size"])) == Counter((a, b) for a, b, _ in rows)
    assert got.doc_id.is_monotonic_increasing
    for _, shard in got.groupby("shard"):
        assert shard.slot.tolist() == list(range(len(shard)))
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 900
    assert sharding.balanced_shards(table.limit(0), ["doc_id"]).count() == 0
