"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

from stagewise.llm import collocations as phrases


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def expected(rows, per_language):
    totals, counts = Counter(), defaultdict(Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", lowered(text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    counts[lang][tuple(words[i:i + size])] += 1
    out = []
    for lang, found in counts.items():
        frequent = {p: n for p, n in found.items() if len(p) > 1 and n >= 30}
        around = Counter()
        for p, n in frequent.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    around[p[i:i + size]] = max(around[p[i:i + size]], n)
        ranked = []
        for p, a in frequent.items():
            if around[p] and 100 * around[p] >= 80 * a:
                continue
            score, cut = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, text, l, r) in enumerate(sorted(ranked)[:per_language], 1):
            out.append((lang, rank, text.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def sample():
    rng = random.Random(4)
    fixed = ["new york city hall", "Über alle maßen", "of the", "a b a b a", "x y z"]
    rows = []
    for i in range(500):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else rng.choice("abcdefgh") + rng.choice(["", "", ".", "\t", "\n", "!?"])
                 for _ in range(rng.randrange(30))]
        rows.append((rng.choice(["en", "en", "de", None]), " ".join(parts)))
    return rows + [("en", None), ("en", ""), (None, "..."), ("fr", "seul"), ("en", "of the " * 20_000)] + [("de", "ein satz")] * 40


def test_equals_a_plain_count(spark):
    rows = sample()
    docs = spark.createDataFrame([(*row, 1, "x", 2) for row in rows], "lang string, text string, n int, words string, rank int")
    for per_language in (2000, 7):
        assert sorted(map(tuple, phrases.collocations(docs, per_language).collect())) == expected(rows, per_language)
    assert phrases.collocations(docs.limit(0)).collect() == []


def test_windows_end_where_no_frequent_triple_goes_on(spark):
    # "a b" and "b c" are frequent, "a b c" is not; "p q r s" is frequent as a whole.
    rows = [("en", "a b")] * 40 + [("en", "b c")] * 40 + [("en", f"a b c x{i}") for i in range(5)] + [("en", "p q r s")] * 40
    texts = spark.createDataFrame([(lang, text.encode()) for lang, text in rows], "lang string, text binary")
    count = lambda counts: counts.groupBy("key").sum("n").where("sum(n) >= 30")
    pairs = phrases.frequent_filter(count(phrases.words_and_pairs(texts).where("lang is null")))
    triples = phrases.frequent_filter(count(phrases.likely_triples(texts, pairs)))
    lengths = Counter()
    for row in phrases.longest_windows(texts, pairs, triples).collect():
        lengths[sum(word != 0 for word in row[1:5])] += row.n
    assert lengths == {2: 40 + 40 + 2 * 5 + 40, 3: 40, 4: 40}


def test_slices_hold_all_texts(monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 1)
    assert [len(part) for part in phrases.slices([b"a b", b"", b"c"])] == [1, 2]


def test_scores_stay_exact_beyond_64_bits(spark):
    huge = 4 * 10**18
    counts = spark.createDataFrame([("en", [1], huge), ("en", [2], huge - 1), ("en", [1, 2], huge - 2)],
                                   "lang string, words array<long>, n long")
    row = phrases.scored(counts).first()
    assert row.score == 2_000_000 * (huge - 2) // (2 * huge - 1)
