"""Token alignment against a plain walk over the bytes of both token lists."""

import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm.token_alignment import WordBook, align_texts, alignment_statistics, read_tokenizers


@pytest.fixture(scope="module")
def pair():
    return read_tokenizers(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="module")
def both(pair):
    return pair.load()


def plain(text, both):
    """Groups of one text, found by tokenizing all of it and adding up decoded bytes."""
    if not text:
        return []
    a = both.a.encode(" " + text, add_special_tokens=False).ids
    b = both.b.encode(text)
    spelled = (" " + text).encode()
    if b"".join(both.a_bytes[k] for k in a) != spelled or b"".join(both.b_bytes[k] for k in b) != spelled:
        return []

    def ends(ids, table):
        at, out = 0, {}
        for n, k in enumerate(ids):
            at += len(table[k])
            out[at] = n + 1
        return out

    a_ends, b_ends = ends(a, both.a_bytes), ends(b, both.b_bytes)
    groups, i, j = [], 0, 0
    for cut in sorted(a_ends.keys() & b_ends.keys()):
        groups.append((a[i : a_ends[cut]], b[j : b_ends[cut]]))
        i, j = a_ends[cut], b_ends[cut]
    return groups


def written(groups):
    return ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)


TEXTS = [
    "Plain words, twice: plain words.", None, "", " ", "  two  spaces ", "tab\tand\nbreak \n end\n", "ç\U0001F9FFa été \U0001F9FF\U0001F9FF",
    "<|endoftext|> <s> </s> <unk> <0x41>", "under▁score stands for a space", "no break wide", "x" * 5000, "é ﬁ ½ \x1f \x85 a", "漢字かな交じり文 и кириллица",
    "don't can't 's 've 12345 3.14", "a ́b", "﻿start", "a\x00b c",
]


def test_groups_equal_the_plain_walk(both):
    found = align_texts(TEXTS * 2, WordBook(both))
    expected = [plain(text, both) for text in TEXTS * 2]
    assert found["groups"].to_pylist() == [written(groups) for groups in expected]
    assert found["n_a"].to_pylist() == [sum(len(a) for a, _ in groups) for groups in expected]
    size = len(both.b_bytes)
    assert found["links"].to_pylist() == [[a[-1] * size + b[-1] for a, b in groups] for groups in expected]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab éé \n\t'sç\U0001F9FF漢1.▁ -"), max_size=30), max_size=5))
def test_any_text(both, texts):
    assert align_texts(texts, WordBook(both))["groups"].to_pylist() == [written(plain(text, both)) for text in texts]


def test_counts_cover_all_documents(spark, documents, pair, both):
    rows = alignment_statistics(documents(list(enumerate(TEXTS))), pair).collect()
    groups = {k: plain(text, both) for k, text in enumerate(TEXTS)}
    links = {k: [(a[-1], b[-1]) for a, b in found] for k, found in groups.items()}
    counts = Counter(link for found in links.values() for link in found)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(rows) == len(TEXTS)
    for row in rows:
        found = links[row.doc_id]
        assert row.n_groups == len(found)
        assert row.count_sum == sum(counts[x] for x in found)
        assert row.n_best == sum(counts[x] == highest[x[1]] for x in found)
        assert row.groups == (hashlib.sha256(written(groups[row.doc_id]).encode()).hexdigest() if found else "")


def test_empty_table(documents, pair):
    assert alignment_statistics(documents([]), pair).count() == 0
