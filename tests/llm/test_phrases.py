"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tunelake.llm.phrases import collocations, frequent_phrases, words_per_language

SUPPORT = 4


def plain_collocations(rows, top):
    counts = defaultdict(Counter)
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", text or ""):
            words = re.findall("[^ \t]+", piece.encode().lower().decode())
            for size in range(1, 5):
                counts[lang or "und"].update(" ".join(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, count in counts.items():
        phrases = {p.encode(): n for p, n in count.items() if n >= SUPPORT and " " in p}
        ranked = []
        for phrase, n in phrases.items():
            longer = [m for p, m in phrases.items() if p != phrase and b" " + phrase + b" " in b" " + p + b" "]
            if any(100 * m >= 80 * n for m in longer):
                continue
            words = phrase.decode().split(" ")
            cuts = [(count[" ".join(words[:k])], count[" ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (first, rest) = min((2_000_000 * n // sum(cut), k, cut) for k, cut in enumerate(cuts))
            ranked.append((-score, -n, phrase, first, rest))
        for place, (score, n, phrase, first, rest) in enumerate(sorted(ranked)[:top], 1):
            found.add((lang, place, phrase.decode(), -n, first, rest, -score))
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["New", "new", "york", "São", "paulo", "of", "the", "a b", "\t", "end.", "x,y", "\n", "ÉA"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(120)]
    odd = [None, "", "  ", "...", "aa " * 3000, "one two three four " * 4]
    return [(text, rng.choice(["en", "pt", None])) for text in texts + texts[:20] + odd]


def test_equals_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string").repartition(5)
    # the smallest bitmap marks many phrases by chance, which must not matter
    frequent = frequent_phrases(docs, support=SUPPORT, shards=3, bits=1 << 15)
    assert {tuple(row) for row in collocations(frequent, top=40).collect()} == plain_collocations(rows, 40)


def test_words_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    expected = Counter()
    for text, lang in rows:
        expected[lang or "und"] += len(re.findall("[^ \t.,;:!?\n-\r]+", text or ""))
    assert {row["language"]: row["words"] for row in words_per_language(docs).collect()} == dict(expected)
    assert collocations(frequent_phrases(docs.limit(0))).count() == 0
