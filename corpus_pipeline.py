"""Turns raw documents into token ids for training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of tables that
also holds labels and benchmark items, and works on all documents that the step before has kept. :func:`run` writes
each result as Parquet and reads it again as the next step's documents, so that a lost executor never costs more than
the step it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm import jobs
from loanbook.llm.byte_bpe import decode_tokens, encode_texts
from loanbook.llm.decontamination import find_contamination
from loanbook.llm.jaccard_join import JoinSettings, near_duplicate_classes
from loanbook.llm.pseudonyms import with_pseudonyms
from loanbook.llm.toxicity import fit_severity, score_severity
from loanbook.storage import stored

#: Near duplicates share this percentage of their five-word shingles.
NEAR_DUPLICATES = JoinSettings(percent=80, shingle_words=5)


#: Documents are told apart by id and text, so that rows which share an id, or have none, are judged one by one.
KEY = "document key"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _numbered(docs: DataFrame) -> DataFrame:
    """As :func:`_keyed`, but with the id itself as key where no other row has it: ids take far less room than hashes in
    the many tables of a similarity join."""
    again = F.col("`id again`")
    shared = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids").withColumn("id again", F.lit(True))
    own = F.when(again.isNull(), F.col("doc_id").cast("bigint"))
    return docs.join(shared, "doc_id", "left").select(*docs.columns, F.coalesce(own, F.xxhash64("doc_id", "text")).alias(KEY))


def _without(keyed: DataFrame, rejected: DataFrame) -> DataFrame:
    """``keyed`` but for the keys in ``rejected``. They are written first: from the size of their table Spark decides
    whether texts must be shuffled to drop them."""
    return keyed.join(stored(rejected.select(KEY).distinct(), "rejected"), KEY, "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the severity model grades as harmless, null and empty texts among them. Repeated rows
    stay or go together."""
    model = fit_severity(docs, jobs.read(spark, sf_dir, "labels"))
    keyed = _keyed(docs)
    return _without(keyed, score_severity(keyed, model, id_column=KEY).where("toxic"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates, and one of rows with the same id and text.
    Texts without words are no duplicates of each other."""
    keyed = _numbered(docs)
    classes = stored(near_duplicate_classes(keyed, NEAR_DUPLICATES, id_column=KEY), "classes")
    shared = classes.where(F.col("component_id") != F.col(f"`{KEY}`")).select("component_id").distinct()
    members = classes.join(shared, "component_id", "left_semi").join(keyed.select(KEY, "doc_id"), KEY)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.col(f"`{KEY}`"))
    first = members.groupBy("component_id").agg(F.min_by(F.col(f"`{KEY}`"), order).alias("kept"))
    others = members.join(first, "component_id").where(F.col(f"`{KEY}`") != F.col("kept"))
    repeated = stored(classes.groupBy(KEY).count().where("count > 1").select(KEY), "repeated")
    once = keyed.join(repeated, KEY, "left_semi").withColumn("text digest", F.sha2("text", 256))
    once = once.dropDuplicates(["doc_id", "text digest"]).drop("text digest")
    return _without(keyed.join(repeated, KEY, "left_anti").select(once.columns).union(once), others)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents without a passage of a benchmark item, null and empty texts among them. Repeated rows stay or go
    together."""
    keyed = _keyed(docs)
    found = find_contamination(keyed, jobs.read(spark, sf_dir, "benchmark"), id_column=KEY)
    return _without(keyed, found.where("contaminated"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows the new text. A null text stays null, and
    repeated rows stay."""
    replaced = with_pseudonyms(docs, jobs.pseudonym_key())
    length = F.when(F.col("n_chars").isNotNull(), F.length("text")).cast(docs.schema["n_chars"].dataType)
    return replaced.withColumn("n_chars", length)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with digests that show that they decode to its text. A null text has none, and repeated
    rows stay."""
    ranks = jobs.vocabulary()
    decoded = decode_tokens(encode_texts(docs, ranks), ranks).withColumn("ids", F.col("tokens"))
    return jobs.token_digests(decoded).withColumnRenamed("ids", "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents in ``sf_dir`` that pass all stages."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
