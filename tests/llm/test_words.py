import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanbook.llm import words as w

LETTERS = st.text(alphabet="aB9 \t\n\v\x1c.,é 語😀-", max_size=40)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), LETTERS), max_size=8), st.integers(1, 60))
def test_words_equal_those_of_a_regular_expression(texts, slice_bytes):
    for table, pattern in (
        (w.SPACED, r"[^\x20\x09-\x0D]+"),
        (w.ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ):
        found = []
        for part in w.text_slices(pa.array(texts, pa.string()), slice_bytes):
            data = w.lower_ascii(part.data)
            part.data = data
            words = w.find_words(part, table)
            spans = [data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)]
            found += [spans[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:])]
        lowered = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
        assert found == [re.findall(pattern, t) for t in lowered]


def test_equal_words_hash_alike_and_others_do_not():
    texts = ["abc " + "x" * 300 + " abcdefghij", "abcdefghij abc abd " + "x" * 300 + " " + "x" * 299, "", None]
    (part,) = w.text_slices(pa.array(texts))
    words = w.find_words(part, w.SPACED)
    a, x, long, *rest = w.hash_spans(part.data, words.starts, words.ends)
    assert [a, x, long] == [rest[1], rest[3], rest[0]]
    assert len({a, x, long, rest[2], rest[4]}) == 5


def test_windows_stay_within_a_text():
    (part,) = w.text_slices(pa.array(["a b c", "b c", "", "a b c d"]))
    words = w.find_words(part, w.SPACED)
    runs = w.hash_windows(w.hash_spans(part.data, words.starts, words.ends), 3)
    assert list(np.flatnonzero(w.whole_windows(words, 3))) == [0, 5, 6]
    assert runs[0] == runs[5] != runs[6]
