"""Context-tree scores against a plain recursive tree, and word scores against counted words."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from loanbook.llm.context_tree import DEPTH, score_texts

TEXTS = [
    "The loan was paid. The loan was closed.", None, "", "  \n ", "the car\tis  RED", "été à la mer \U0001F9FF", "the loan is paid",
    "zebra", "aaaaaaaaaaaaaaaa", "the loan was paid", "the loan was paid", "x" * 700, "the car is blue and the loan is late",
]


def tokens(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowered)


def kt(counts, bit):
    return (counts[bit] + 0.5) / (sum(counts) + 1)


class PlainTree:
    """Nodes by context and bits read; each symbol is learned one after another, as the method is usually written."""

    def __init__(self):
        self.counts = defaultdict(lambda: [0, 0])
        self.log_estimate = defaultdict(float)

    @staticmethod
    def decisions(text):
        line = b"\n" * DEPTH + " ".join(tokens(text)).encode() + b"\n"
        for i in range(DEPTH, len(line)):
            bits = f"{line[i]:08b}"
            for k in range(8):
                yield [(line[i - d : i], bits[:k]) for d in range(DEPTH + 1)], int(bits[k])

    def learn(self, text):
        for path, bit in self.decisions(text):
            for node in path:
                self.log_estimate[node] += math.log(kt(self.counts[node], bit))
                self.counts[node][bit] += 1

    def finish(self):
        children = defaultdict(list)
        for context, bits in self.counts:
            if context:
                children[context[1:], bits].append((context, bits))
        self.log_weighted = {}
        for node in sorted(self.counts, key=lambda x: -len(x[0])):
            own = self.log_estimate[node]
            below = sum(self.log_weighted[x] for x in children[node])
            self.log_weighted[node] = own if len(node[0]) == DEPTH else math.log(0.5 * math.exp(own) + 0.5 * math.exp(below))

    def chance(self, path, bit):
        own = kt(self.counts[path[0]], bit)
        if len(path) == 1 or path[1] not in self.log_weighted:
            return own
        stop = 0.5 * math.exp(self.log_estimate[path[0]] - self.log_weighted[path[0]])
        return stop * own + (1 - stop) * self.chance(path[1:], bit)

    def score(self, text):
        return sum(math.log10(self.chance(path, bit)) for path, bit in self.decisions(text))


@pytest.mark.parametrize("table_rows", [1 << 20, 8])
def test_scores_equal_a_plain_tree(documents, table_rows):
    """With room for eight runs and words, nearly all values come by the join."""
    texts = TEXTS[:7] + TEXTS[9:11] if table_rows > 8 else TEXTS[:7]
    learned = {k for k in range(len(texts)) if k not in (4, 6)}
    rows = score_texts(documents(list(enumerate(texts))), ~F.col("doc_id").isin(4, 6), table_rows=table_rows).collect()
    tree = PlainTree()
    for k in learned:
        tree.learn(texts[k])
    tree.finish()
    counts = Counter(x for k in learned for x in [*tokens(texts[k]), None])
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for row in rows:
        words = [*tokens(texts[row.doc_id]), None]
        base = sum(math.log10((counts[x] + 0.1) / (total + 0.1 * (len(counts) + 1))) for x in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(counts[x] > 0 for x in words), total)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(tree.score(texts[row.doc_id]), rel=1e-5)


def test_long_and_repeated_texts_keep_their_rows(documents):
    rows = score_texts(documents([(k // 2, text) for k, text in enumerate(TEXTS)])).collect()
    assert sorted(r.doc_id for r in rows) == [k // 2 for k in range(len(TEXTS))]
    assert all(r.score < 0 and r.bits_per_byte > 0 for r in rows)


def test_empty_table(documents):
    assert score_texts(documents([])).count() == 0


def test_held_out_texts_cost_little_more_than_their_source_gives_away(spark):
    """Made-up words of five syllables out of eight: nearly all are new, but the tree has seen their parts."""
    syllables = ["lo", "an", "car", "ti", "on", "pay", "ment", "re"]
    chosen = random.Random(5)
    texts = [(k, " ".join("".join(chosen.choices(syllables, k=5)) for _ in range(30))) for k in range(200)]
    rows = [
        r for r in score_texts(spark.createDataFrame(texts, "doc_id int, text string")).collect()
        if zlib.crc32(str(r.doc_id).encode()) % 10 == 0
    ]
    source = 15 * 30 / (sum(len(text) + 1 for _, text in texts) / len(texts))  # bits of five choices per word, per byte
    assert rows and all(source < r.bits_per_byte < 1.5 * source for r in rows)
