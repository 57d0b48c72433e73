"""Collocations against plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from lexistaff.llm import phrases
from lexistaff.llm.word_trie import WordTrie


def _expected(rows, least, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and n >= least and phrase in (p[:2], p[1:]) and 100 * n >= 50 * a for p, n in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"words_per_pass": 7, "phrases_per_trie": 20}])
def test_collocations_match_plain_counting(spark, limits):
    pick = random.Random(3)
    vocabulary = ["new", "York", "york", "City", "é", "中文", "a b", "the", "of", "x" * 300, *(f"w{i}" for i in range(12))]
    rows = [("".join(pick.choice(vocabulary[: pick.choice([3, 8, 22])]) + pick.choice([" "] * 12 + ["\t", "  ", ". ", ",", "\r\n"]) for _ in range(pick.randrange(90))), pick.choice(["en", "fr", None])) for _ in range(80)]
    rows += [(None, "en"), ("", None), (" .,\n", "de"), ("the the the the " * 9_000, "en"), ("alone", "es")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(5)
    got = phrases.collocations(table, least=6, top=40, **limits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == _expected(rows, 6, 40)


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_trie_counts_phrases_of_large_numbers():
    pick = np.random.default_rng(5)
    words = pick.choice(np.array([0, 1, 2, 255, 256, 70_000, 70_001, 3_000_000]), 20_000).astype(np.uint32)
    runs = Counter(tuple(words[i : i + n].tolist()) + (0,) * (3 - n) for n in (2, 3) for i in range(len(words) - n + 1) if words[i : i + n].all())
    wanted = [p for i, p in enumerate(sorted(runs)) if i % 3 or p[1] == 255]
    assert WordTrie(np.array(wanted, np.uint32)).count(words).tolist() == [runs[p] for p in wanted]
    hub = np.array([(1, i, 0) for i in range(1, 3000)], np.uint32)
    assert WordTrie(hub).count(np.arange(3000, dtype=np.uint32)).tolist() == [0, 1, *[0] * 2997]
