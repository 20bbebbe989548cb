"""Collocations against direct counting in plain Python, on texts made up here."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from reelcast.llm import phrases


def expected(rows, least, cover, most):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for k in range(len(words) - size + 1):
                    counts[lang, tuple(words[k : k + size])] += 1
    found = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in found.items():
        held = lambda other: any(other[k : k + len(words)] == words for k in range(len(other) - len(words) + 1))
        if any(o == lang and len(other) > len(words) and 100 * b >= cover * a and held(other) for (o, other), b in found.items()):
            continue
        cuts = [(2_000_000 * a // (counts[lang, words[:k]] + counts[lang, words[k:]]), k) for k in range(1, len(words))]
        score, k = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), counts[lang, words[:k]], counts[lang, words[k:]]))
    ranks, rows = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= most:
            rows.append((lang, ranks[lang], phrase.decode(), -a, l, r, totals[lang], -score))
    return rows


def sentences(seed):
    draw = random.Random(seed)
    words = ["New", "york", "é", "the", "a", "b\x01", "City", "zz"] + [f"w{k}" for k in range(12)]
    rows = []
    for k in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(draw.randrange(40)))
        rows.append((draw.choice(["en", "en", "de", None, ""]), text + "new York city hall " * (k % 3)))
    return rows + [("en", None), (None, ""), ("en", " ...!"), ("xx", "alone")]


@pytest.mark.parametrize("options", [{}, {"shard_words": 50, "range_paths": 4096 * 2}])
def test_collocations_equal_direct_counting(spark, monkeypatch, options):
    rows = sentences(1) + [("en", " ".join(f"w{k % 7} the" for k in range(400_000)))]
    docs = spark.createDataFrame(rows, "lang string, text string").selectExpr("*", "1 as phrase", "2 as count").repartition(3)
    if options:
        rows = rows[:-1]
        docs = docs.where("length(text) < 100000 or text is null")
        monkeypatch.setattr(phrases, "_splits", lambda *_: {"en": [[b"new"], [b"new", b"york"], [b"the", b"w1", b"nothing"], [b"w3"]], "": [[b"a", b"a"]]})
    found = phrases.collocations(docs, least=4, most=40, **options).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected(rows, 4, 80, 40))


def test_ranges_are_cut_from_a_sample(spark):
    docs = spark.createDataFrame([("en", f"{k} {k % 10} {k % 7} x" * 9) for k in range(3000)], "lang string, text string")
    splits = phrases._splits(docs, 4096)["en"]
    assert splits == sorted(splits) and len(splits) > 1


def test_no_texts_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
