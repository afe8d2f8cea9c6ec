"""Ready jobs over a folder of tables: each takes ``(spark, root)`` and returns its whole result.

They apply the operators of this package, with production settings, to every row of ``documents`` or ``pages``.
"""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.byte_bpe import decode_tokens, encode_texts, read_ranks, token_digests
from loanbook.llm.capture_index import look_up, write_archives, write_index
from loanbook.llm.collocations import find_collocations
from loanbook.llm.context_tree import held_out as kept_from_training
from loanbook.llm.context_tree import score_texts
from loanbook.llm.decontamination import find_contamination
from loanbook.llm.hilbert_shards import hilbert_shards
from loanbook.llm.jaccard_join import near_duplicate_classes
from loanbook.llm.language_id import fit_language_model, held_out, predict_language
from loanbook.llm.perplexity import assess_quality, fit_perplexity
from loanbook.llm.pseudonyms import pseudonymise_texts
from loanbook.llm.token_alignment import alignment_statistics, read_tokenizers
from loanbook.llm.toxicity import fit_severity, score_severity
from loanbook.storage import shared_folder

#: Used when the environment names no key of its own; pseudonyms made with it can be turned back by anyone.
DEFAULT_KEY = "loanbook"


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def pseudonym_key() -> bytes:
    """The secret of the pseudonyms, from the environment variable PSEUDONYM_KEY."""
    return os.environ.get("PSEUDONYM_KEY", DEFAULT_KEY).encode()


def vocabulary(folder: str | None = None) -> list[bytes]:
    """The tokens of the byte-level vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document, and whether the plain rules and its language's perplexity band keep it."""
    documents = read(spark, root, "documents")
    return assess_quality(documents, fit_perplexity(documents))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by a network that has not seen those marked ``held_out``."""
    documents = read(spark, root, "documents")
    found = predict_language(documents, fit_language_model(documents))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of the token ids of every document, and the digest of what they decode to."""
    ranks = vocabulary()
    return token_digests(decode_tokens(encode_texts(read(spark, root, "documents"), ranks), ranks))


def pseudonyms(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced by format-preserving pseudonyms."""
    return pseudonymise_texts(read(spark, root, "documents"), pseudonym_key())


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page, then looks all of them up again in the capture index and reads their records."""
    pages = read(spark, root, "pages")
    folder = shared_folder(spark, "archives")
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = write_index(write_archives(pages, folder, date), folder)
    return look_up(pages, index, folder).drop("payload").withColumnRenamed("page", "page_id")


def contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and of which items."""
    found = find_contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share at least 90 % of their three-word shingles."""
    return near_duplicate_classes(read(spark, root, "documents"))


def shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in forty shards of equal numbers of rows, along a curve through language, source and size."""
    found = hilbert_shards(read(spark, root, "documents"), shards=40)
    return found.withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")})


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected toxicity severity of every document, by a model fitted on the labelled ones."""
    documents = read(spark, root, "documents")
    return score_severity(documents, fit_severity(documents, read(spark, root, "labels")))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers fall together in every document, and how usual its pairs of tokens are."""
    found = alignment_statistics(read(spark, root, "documents"), read_tokenizers(os.environ["TOKENIZER_DIR"]))
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document by a context tree that has not seen those marked ``held_out``."""
    scored = score_texts(read(spark, root, "documents"))
    return scored.select("doc_id", kept_from_training().alias("held_out"), *scored.columns[1:])


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most faithfully."""
    return find_collocations(read(spark, root, "documents"))
