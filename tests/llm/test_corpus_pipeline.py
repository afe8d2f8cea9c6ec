"""The stages on small tables with repeated and missing ids. All texts are made up."""

import random

import pytest
import tiktoken

import corpus_pipeline
from loanbook.llm.byte_bpe import SPLIT_PATTERN
from loanbook.llm.jobs import vocabulary

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int, flag int"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ka", "lo", "mi", "tu", "ra"], k=3)) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", None if t is None else len(t), 1) for i, t in rows], SCHEMA)


def kept(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_different_texts_of_one_id_are_kept(spark):
    first, second = (" ".join(f"{x}{k}" for k in range(30)) for x in "ab")
    rows = [(1, first), (1, second), (1, second), (2, "c d e f g h")]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")) == [(1, first), (1, second), (2, "c d e f g h")]


def test_a_text_whose_id_also_stands_on_a_copy_is_kept(spark):
    first, other = words(1, 40), words(2, 40)
    rows = [(5, first), (7, first), (7, other), (None, first + " end"), (None, None), (None, None), (8, "")]
    assert kept(corpus_pipeline.drop_near_duplicates(spark, table(spark, rows), "")) == sorted(
        [(5, first), (7, other), (None, None), (8, "")], key=str
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    passage = words(900, 14)
    docs = [(k, words(k, 50) + (" zork blat zork" if k % 4 == 0 else "")) for k in range(80)]
    docs += [
        (100, words(100, 50)), (100, words(101, 50) + " zork blat zork"),  # one id, one of them toxic
        (None, words(102, 30) + " " + passage + " " + words(103, 30)), (None, words(104, 50)),
        (105, words(1, 50)), (106, words(106, 30) + " mail jo.81@mail7.example.com"), (107, None), (108, ""),
    ]
    table(spark, docs).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(60)], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, passage


def test_rows_that_share_an_id_are_judged_one_by_one(spark, folder):
    root, passage = folder
    docs = spark.read.parquet(f"{root}/documents.parquet")
    harmless = corpus_pipeline.drop_toxic(spark, docs, root)
    assert harmless.schema == docs.schema
    assert not any("zork" in (r.text or "") for r in harmless.collect())
    assert harmless.where("doc_id = 100").count() == 1 and harmless.where("doc_id is null").count() == 2
    clean = corpus_pipeline.drop_contaminated(spark, harmless, root)
    assert clean.count() == harmless.count() - 1 and clean.where("doc_id is null").count() == 1


def test_the_whole_pipeline(spark, folder):
    root, passage = folder
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(found) == {k for k in range(80) if k % 4} | {100, None, 106, 107, 108}  # 105 is a copy of 1
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks={t: k for k, t in enumerate(vocabulary())}, special_tokens={}
    )
    assert encoding.decode(found[1].tokens) == words(1, 50)
    text = encoding.decode(found[106].tokens)
    assert text.startswith(words(106, 30) + " mail ") and "jo.81" not in text and "@" in text
    assert found[107].tokens == found[108].tokens == []
