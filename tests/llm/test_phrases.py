from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from parcelscope.llm import phrases


def brute_force(rows, longest=3, min_count=10, covered_percent=50, top=2000):
    """All phrases counted one by one."""
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang] += len(found)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(found[i:i + n]) for i in range(len(found) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                   if 100 * a >= covered_percent * f[p[i:i + n]]}
        kept = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, rank, p.decode(), -a, l, r, words[lang], -s) for rank, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_up_texts(seed=3, count=300):
    rng = random.Random(seed)
    words = ["New", "york", "City", "the", "a", "é", "ß", "𝒳", "x-y", "of", " "]
    join = lambda: rng.choice([" ", " ", " ", "\t", ", ", ".", "\n", "  "])
    rows = [("".join(rng.choice(words[:rng.randint(2, 11)]) + join() for _ in range(rng.randint(0, 30))), rng.choice(["en", "de", None])) for _ in range(count)]
    return rows + [(None, "en"), ("", None), ("...", "fr"), ("new york city " * 40, "en")] + [("good day sir", "en")] * 12


def test_equals_counting_every_phrase(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, g, "c", 1, 2) for t, g in rows], "text string, lang string, phrase string, f int, w1 int")
    for options in ({}, {"longest": 4, "min_count": 3, "covered_percent": 80, "top": 7}, {"longest": 2}):
        got = sorted(tuple(r) for r in phrases.mine_phrases(docs, **options).collect())
        assert got == brute_force(rows, **options) and len(got) > 10


def test_empty_tables_and_large_counts(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.mine_phrases(docs).count() == 0
    big = 10 ** 13
    value = spark.range(1).select(phrases._product(*(phrases.F.lit(big),) * 2).alias("p")).first()["p"]
    assert int(value) == big * big


def test_windows_of_rare_phrases_are_not_kept(spark):
    rare = [(f"one{i} two{i} three{i} four{i}", "en") for i in range(500)]
    docs = spark.createDataFrame(rare + [("good day sir", "en")] * 12, "text string, lang string")
    windows = phrases.count_windows(docs, "text", "lang", longest=3, min_count=10)
    long = {tuple(r) for r in windows.where("w2 IS NOT NULL").collect()}
    assert long == {("en", "good", "day", "sir", 12), ("en", "day", "sir", None, 12)}
    assert windows.agg({"f": "sum"}).first()[0] == 2000 + 36
