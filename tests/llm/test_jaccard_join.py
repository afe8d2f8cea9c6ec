import random
import re
from collections import defaultdict

import numpy as np
import pytest

from loanbook.llm.components import connected_components
from loanbook.llm.jaccard_join import JoinSettings, Signatures, link_sets, near_duplicate_classes


def brute_force(texts, percent, size):
    """Compares every pair."""
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    component = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    return {i: (len(s), component[i]) for i, s in sets.items()}


def made_up_texts():
    """Families of edited copies, a passage that many texts share, short texts and repeated words."""
    pick = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    passage = " ".join(pick.choices(words, k=40))
    texts = [None, "", " \n", "one", "ONE", "one two", "one two ", "two one", "a " * 50, "a " * 70, "Ünï ünï Ünï", "Ünï ünï Ünï"]
    for _ in range(12):
        base = pick.choices(words, k=pick.choice([12, 30, 120, 400]))
        for edits in (0, 0, 1, 1, 2, 4, 8, 12):
            copy = list(base)
            for _ in range(edits):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy))
        texts.append(f"{passage} {' '.join(pick.choices(words, k=20))}")
    order = list(range(len(texts)))
    pick.shuffle(order)
    return [(order[k], text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("settings", [JoinSettings(), JoinSettings(80, 5), JoinSettings(percent=90, task_shingles=600)])
def test_classes_equal_those_of_all_pairs(documents, settings):
    texts = made_up_texts()
    found = near_duplicate_classes(documents(texts), settings).collect()
    assert len(found) == len(texts)
    expected = brute_force(texts, settings.percent, settings.shingle_words)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected


def test_repeated_rows_missing_ids_and_no_rows(documents):
    rows = [(2, "a b c d"), (2, "a b c d"), (None, "a b c d"), (1, "a b c d"), (3, None)]
    found = near_duplicate_classes(documents(rows)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (1, 1), (2, 1), (2, 1), (3, 3)]
    assert near_duplicate_classes(documents([])).count() == 0


def test_similar_sets_share_a_signature():
    pick = np.random.default_rng(3)
    signatures = Signatures(80)
    for _ in range(200):
        tokens = np.unique(pick.integers(0, 2**64, 120, dtype=np.uint64))
        a, b = tokens[:108], tokens[12:]  # 96 of 120 in common
        assert set(signatures.of(a).tolist()) & set(signatures.of(b).tolist())


def test_links_need_the_full_similarity():
    base = np.arange(100, dtype=np.uint64)
    sets = [base, base[:90], base[:89], np.arange(500, 520, dtype=np.uint64), base[:0], base[:0]]
    labels = link_sets(sets, 90)
    assert labels[0] == labels[1] == labels[2]  # the third by way of the second
    assert len({labels[0], *labels[3:]}) == 4
    assert len(set(link_sets([base, base[:89]], 90))) == 2


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(5, k) for k in range(6, 40)] + [(7, 7), (None, 3), (50, 60), (60, 50)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    graph = defaultdict(lambda: None, {**{k: 100 for k in range(100, 141)}, **{k: 5 for k in range(5, 40)}, 50: 50, 60: 50})
    assert found == dict(graph)
