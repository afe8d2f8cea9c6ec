"""Phrase counts and collocations against plain counting."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from loanbook.llm.collocations import PhraseRules, find_collocations
from loanbook.llm.phrase_index import PhraseIndex


def test_index_counts_equal_plain_counts():
    chosen = random.Random(3)
    line = np.array([chosen.choice([0, 1, 1, 2, 2, 3, 4]) for _ in range(400)])
    index = PhraseIndex(line, 4)
    two = index.extend_right(index.words())
    cases = {2: two, 3: index.extend_left(two), 4: index.extend_right(index.extend_left(two))}
    for size, found in cases.items():
        windows = [tuple(line[i : i + size]) for i in range(len(line) - size + 1)]
        expected = Counter(tuple(map(int, w)) for w in windows if 0 not in w)
        assert dict(zip(map(tuple, found.words.tolist()), found.counts.tolist())) == dict(expected)


def test_memory_for_counting_pairs_is_bounded_by_the_words():
    line = np.random.default_rng(5).zipf(1.3, 300_000) % 20_000
    tracemalloc.start()
    index = PhraseIndex(line, 2)
    found = index.extend_right(index.words())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.counts.sum() == np.count_nonzero(line[1:] * line[:-1])
    assert peak < 65 * len(line)


def plain(rows, rules):
    """Every phrase of every text counted in dictionaries."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, rules.longest + 1):
                counts.setdefault(lang or "und", Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= rules.least_uses}
        found = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * b >= rules.absorbed_from * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                for q, b in candidates.items()
            )
            if not inside:
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[: rules.top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("rules", [PhraseRules(), PhraseRules(top=5), PhraseRules(longest=4, least_uses=3, absorbed_from=80)])
def test_collocations_equal_plain_counting(spark, rules):
    chosen = random.Random(7)
    words = ["Loan", "paid", "CAR", "été", "the", "of", "x" * 300, "漢字", "a\x0bb", "due\tdate", "late.", "now,", "end;"]
    rows = [(" ".join(chosen.choices(words, [9, 7, 5, 3, 9, 9, 1, 2, 1, 3, 2, 1, 1], k=60)), chosen.choice(["en", "de", None])) for _ in range(60)]
    rows += [(None, "en"), ("", None), ("  ", "fr"), ("one", "fr"), ("new york city " * 40, "en"), ("new york city " * 40, "en")]
    table = spark.createDataFrame([(k, *row, k) for k, row in enumerate(rows)], "doc_id long, text string, lang string, words int")
    assert sorted(map(tuple, find_collocations(table, rules).collect())) == plain(rows, rules)


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
