import random
import re

import numpy as np

from loanbook.llm.decontamination import find_contamination, select_minima


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(texts, items):
    """Looks for every run of every item at every place."""
    runs = {}
    for item, text in items:
        found = words(text)
        for k in range(max(1, len(found) - 9) if found else 0):
            runs.setdefault(tuple(found[k : k + 10]), set()).add(item)
    result = {}
    for i, text in texts:
        found, hit, shared = words(text), set(), set()
        for run, names in runs.items():
            for k in range(len(found) - len(run) + 1):
                if tuple(found[k : k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    shared |= names
        result[i] = (len(found), len(hit), sorted(str(x) for x in shared if x is not None), bool(hit))
    return result


def test_runs_equal_those_of_a_full_search(spark, documents):
    pick = random.Random(2)
    vocabulary = ["the", "of", "é", "x1", *(f"w{k}" for k in range(30))]
    items = [(k, " ".join(pick.choices(vocabulary, k=pick.choice([1, 3, 9, 10, 11, 40])))) for k in range(25)]
    items = [(k, t) for k, t in items if len(t.split()) > 2] + [(90, None), (91, ""), (92, "!?"), (None, "no name here at all"), (12, items[3][1])]
    texts = [(0, None), (1, ""), (2, "...")]
    for k in range(3, 60):
        text = pick.choices(vocabulary, k=pick.choice([5, 60]))
        part = words(pick.choice(items)[1])
        first = pick.randint(0, max(0, len(part) - 8))
        at = pick.randint(0, len(text))
        texts.append((k, ", ".join(text[:at] + [w.upper() for w in part[first : first + pick.choice([9, 10, 30])]] + text[at:])))
    benchmark = spark.createDataFrame([(*x, "z") for x in items], "item_id bigint, text string, id string")
    found = find_contamination(documents(texts), benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found} == brute_force(texts, items)
    assert any(r.contaminated for r in found) and not all(r.contaminated for r in found)


def test_without_items_or_documents(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [(r.n_words, r.n_hit) for r in find_contamination(documents([(1, "a b")]), none).collect()] == [(2, 0)]
    assert find_contamination(documents([]), none).count() == 0


def test_equal_runs_select_the_same_gram_even_among_equal_hashes():
    pick = random.Random(5)
    for _ in range(200):
        shared = [pick.randint(0, 3) for _ in range(6)]  # few values, so that many are equal
        texts = [[pick.randint(0, 3) for _ in range(pick.randint(0, 9))] + shared for _ in range(2)]
        places = []
        for text in texts:
            grams = np.array(text, dtype=np.uint64)
            chosen = select_minima(grams, np.arange(len(text) - 5), 6)
            places.append({int(p) - (len(text) - 6) for p in chosen if p >= len(text) - 6})
        assert places[0] & places[1]
