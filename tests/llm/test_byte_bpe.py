import hashlib
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from loanbook.llm.byte_bpe import SPLIT_PATTERN, Merges, decode_tokens, encode_texts, read_ranks, token_digests


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_ids_equal_those_of_the_published_encoder_and_decode_to_the_text(documents, ranks):
    texts = [
        "", None, "Hello world, it's  fine\n\n  indented\t!", "naïve café 語言 😀 ñandú", "<|endoftext|>", " ", "a" * 3000,
        "0123456789" * 40, "  x\x85y", "don't DON'T we'll", "tail   ", "=====----#### " * 50,
        "\ua64e\U00013f79x '\U000173da't",  # letters of recent Unicode versions
    ]
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(ranks)}, special_tokens={}
    )
    encoded = encode_texts(documents(list(enumerate(texts))), ranks)
    rows = decode_tokens(encoded, ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.tokens == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    digests = {r.doc_id: r for r in token_digests(decode_tokens(encoded, ranks)).collect()}
    assert digests[0].n_tokens == digests[1].n_tokens == 0
    assert digests[1].ids_sha256 == hashlib.sha256(b"").hexdigest()


def encode(tokens, pieces):
    ids, sizes = Merges(tokens).encode(pa.array(pieces, pa.binary()))
    return [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])]


def test_pieces_are_merged_by_rank_not_from_left_to_right():
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"ab", b"abc"]
    assert encode(tokens, [b"abc", b"abab", b"abcd", b"x"]) == [[258], [257, 257], [258, 100], [120]]
    assert encode(tokens[:258], [b"abc", b"aabc"]) == [[97, 256], [97, 97, 256]]
    # merges turn "abcd" into "a", "bc", "d", but a piece that is a token stays whole
    assert encode([*tokens[:257], b"abcd", b"abcde"], [b"abcd", b"abcda", b"abcde"]) == [[257], [97, 256, 100, 97], [258]]


def test_long_pieces_are_merged_as_short_ones(ranks):
    pick = random.Random(2)
    pieces = ["".join(pick.choices("etaoin shr".replace(" ", ""), k=n)) for n in (513, 2000, 5000)] + ["a" * 3001]
    merges = Merges(ranks)
    ids, sizes = merges.encode(pa.array([x.encode() for x in pieces], pa.binary()))
    encoding = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(ranks)}, special_tokens={})
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [encoding.encode_ordinary(x) for x in pieces]
    start = time.time()
    merges.encode(pa.array([("".join(pick.choices("etaoinshr", k=300_000))).encode()], pa.binary()))
    assert time.time() - start < 30


def test_empty_table(documents, ranks):
    assert decode_tokens(encode_texts(documents([]), ranks), ranks).count() == 0
