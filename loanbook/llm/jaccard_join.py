"""Near-duplicate classes of documents by the Jaccard similarity of their word shingles.

Comparing all pairs is out of reach, so the work is narrowed in three steps:

1. Documents with equal shingle sets form one class and are compared once.
2. Every set gets min-hash signatures, so many that two sets of the wanted similarity have one in common but for a
   chance of 1e-15. Sets that share a signature form a cluster of suspects.
3. Each cluster is searched with inverted lists (T-occurrence search, DivideSkip): the short lists of a set's shingles
   are merged, the long ones are only probed by binary search for the sets the merge brought up.

A cluster too large for one task is cut into chunks, and every pair of chunks is searched by a task of its own.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.arrow_map import column, map_texts
from loanbook.llm.components import connected_components
from loanbook.storage import stored
from loanbook.llm.words import SPACED, Texts, find_words, hash_spans, hash_windows, lower_ascii, mix, text_slices


@dataclass(frozen=True)
class JoinSettings:
    #: Two sets are linked from this Jaccard similarity on, in hundredths.
    percent: int = 90
    #: Words in a shingle.
    shingle_words: int = 3
    #: Shingles that one search task holds at a time, give or take a document.
    task_shingles: int = 1_000_000


def shingle_sets(part: Texts, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text of fewer words has them all as its one shingle."""
    part.data = lower_ascii(part.data)
    words = find_words(part, SPACED)
    hashes = hash_spans(part.data, words.starts, words.ends)
    windows = hash_windows(hashes, shingle_words)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= shingle_words:
            yield np.unique(windows[first : last - shingle_words + 1])
        else:
            yield hash_windows(hashes[first:last], last - first) if last > first else windows[:0]


class Signatures:
    """Min-hash signatures: each combines the smallest values that a few hash functions give the shingles of a set."""

    FUNCTIONS = 4
    CHANCE_OF_MISS = 1e-15

    def __init__(self, percent: int) -> None:
        agree = (percent / 100) ** self.FUNCTIONS
        self.count = math.ceil(math.log(self.CHANCE_OF_MISS) / math.log(1 - agree)) if agree < 1 else 1
        seeds = mix(np.arange(1, self.count * self.FUNCTIONS + 1, dtype=np.uint64))
        self.factors = (seeds | np.uint64(1))[:, None]
        self.places = mix(np.arange(self.count, dtype=np.uint64) + np.uint64(1 << 32))

    def of(self, shingles: np.ndarray) -> np.ndarray:
        step = max(1, 500_000 // len(shingles))
        least = np.concatenate(
            [(self.factors[k : k + step] * shingles).min(axis=1) for k in range(0, len(self.factors), step)]
        ).reshape(self.count, self.FUNCTIONS)
        found = self.places
        for k in range(self.FUNCTIONS):
            found = mix(found ^ least[:, k])
        return found


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label per set: sets have the same one if links of at least this similarity lead from one to the other.

    For each set, every partner shares at least T of its shingles. The shingles' inverted lists are divided: partners
    that stand in none of the short lists miss too many, so only sets from the merged short lists are looked up in the
    long ones. Sets that are already joined are not compared again.
    """
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    if len(sets) < 2:
        return labels
    tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, token, uses = np.unique(tokens, return_inverse=True, return_counts=True)
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    # sets made of common shingles first: they join the most others
    common = np.add.reduceat(np.append(uses[token], 0), bounds[:-1]) / np.maximum(sizes, 1)
    order = np.argsort(-common, kind="stable")
    rank = np.empty(len(sets), dtype=np.int64)
    rank[order] = np.arange(len(sets))
    postings = np.sort(token.astype(np.int64) * len(sets) + rank[owner])  # inverted lists, one after another
    begins = np.concatenate(([0], np.cumsum(uses)))
    holders = postings % len(sets)
    ranked_sizes = sizes[order]
    joined = np.arange(len(sets))  # by rank
    for q in range(1, len(sets)):
        own = token[bounds[order[q]] : bounds[order[q] + 1]]
        size = len(own)
        least = -(-size * percent // 100)
        if not least:
            continue
        own = own[np.argsort(uses[own], kind="stable")]
        n_long = least - 1
        short, long = own[: size - n_long], own[size - n_long :]
        merged = [holders[begins[t] : begins[t + 1]] for t in short.tolist() if uses[t] > 1]
        if not merged:
            continue
        near, counts = np.unique(np.concatenate(merged), return_counts=True)
        keep = (near < q) & (ranked_sizes[near] * 100 >= size * percent) & (ranked_sizes[near] * percent <= size * 100)
        near, counts = near[keep], counts[keep]
        first = np.argsort(-counts, kind="stable")
        near, counts = near[first], counts[first]
        tried = 1
        while len(near):
            fresh = joined[near] != joined[q]
            near, counts = near[fresh], counts[fresh]
            batch, shared = near[:tried], counts[:tried]
            near, counts, tried = near[tried:], counts[tried:], min(256, tried * 4)
            if not len(batch):
                break
            # 100 * shared >= percent * (size + other - shared)
            needed = -(-percent * (size + ranked_sizes[batch]) // (100 + percent))
            for start in range(0, n_long, 64):
                alive = shared + (n_long - start) >= needed
                batch, shared, needed = batch[alive], shared[alive], needed[alive]
                if not len(batch):
                    break
                keys = (long[start : start + 64, None].astype(np.int64) * len(sets) + batch[None, :]).ravel()
                at = np.minimum(np.searchsorted(postings, keys), len(postings) - 1)
                shared = shared + (postings[at] == keys).reshape(-1, len(batch)).sum(axis=0)
            for other in batch[shared >= needed].tolist():
                if joined[other] != joined[q]:
                    joined[joined == joined[other]] = joined[q]
    labels[order] = joined
    return labels


def near_duplicate_classes(
    documents: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: the id, ``n_shingles`` and ``component_id``, the smallest id reachable over links, its own included.

    A text without words has no shingles and is linked with nothing. A row without an id is linked with nothing and
    keeps a null component.
    """
    signatures = Signatures(settings.percent)

    def describe(part: Texts) -> list:
        sets = list(shingle_sets(part, settings.shingle_words))
        return [
            pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]),
            pa.array([signatures.of(s).view(np.int64) if len(s) else None for s in sets], pa.list_(pa.int64())),
        ]

    described = stored(
        map_texts(documents, id_column, text_column, describe, "size bigint, digest binary, signatures array<bigint>")
        .withColumnRenamed(id_column, "id"),
        "shingle-sets",
    )
    known = described.where("id is not null and digest is not null")
    # of equal sets, the one with the smallest id stands for all
    equal = stored(known.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "equal-sets")
    single = known.join(equal, ["digest", "id"], "left_semi")
    parts = single.select("id", F.explode("signatures").alias("part"))
    shared = parts.groupBy("part").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    suspects = parts.join(shared.select("part", "first"), "part").where("id <> first").select("id", "first").distinct()
    clusters = connected_components(suspects).join(known.select("id", "size").distinct(), F.col("node") == F.col("id"))

    links = _search_clusters(documents, clusters.select("id", "size", "component"), settings, id_column, text_column)
    found = connected_components(links)
    classes = (
        equal.join(found, equal["id"] == found["node"], "left")
        .where("copies > 1 or component is not null")
        .select("digest", F.coalesce("component", "id").alias("component"))
    )
    return described.join(classes, "digest", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce(F.when(F.col("id").isNotNull(), F.col("component")), F.col("id")).alias("component_id"),
    )


def _search_clusters(
    documents: DataFrame, clusters: DataFrame, settings: JoinSettings, id_column: str, text_column: str
) -> DataFrame:
    """Links that join the similar sets within each cluster: pairs of ids, one fewer than a group has members."""
    ids = documents.schema[id_column].dataType.simpleString()
    most = settings.task_shingles
    clusters = stored(clusters.withColumnRenamed("component", "cluster"), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.sum("size").alias("total"))
    small = sizes.where(F.col("total") <= most).agg(F.sum("total")).first()[0] or 0
    bins = max(1, 2 * small // most)
    # a chunk has half a task's shingles, as every pair of chunks meets in a task
    chunks = F.when(F.col("total") <= most, 1).otherwise(F.ceil(2 * F.col("total") / most)).cast("int")
    own = F.pmod(F.hash("id"), F.col("chunks"))
    together = F.array(F.struct(
        F.lit(None).cast(ids).alias("cluster"), F.pmod(F.hash("cluster"), F.lit(bins)).alias("a"), F.lit(-1).alias("b")
    ))
    pairs = F.transform(
        F.array_remove(F.sequence(F.lit(0), F.col("chunks") - 1), own),
        lambda other: F.struct(F.col("cluster"), F.least(own, other).alias("a"), F.greatest(own, other).alias("b")),
    )
    places = stored(
        clusters.join(sizes, "cluster").withColumn("chunks", chunks)
        .select(F.col("id").alias("member"), F.when(F.col("chunks") == 1, together).otherwise(pairs).alias("blocks")),
        "blocks",
    )

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        names = table.column("id").combine_chunks()
        sets = [s for part in text_slices(table.column("text")) for s in shingle_sets(part, settings.shingle_words)]
        labels = link_sets(sets, settings.percent)
        _, first, group = np.unique(labels, return_index=True, return_inverse=True)
        linked = np.flatnonzero(first[group] != np.arange(len(labels)))
        return pa.table({"a": names.take(pa.array(linked)), "b": names.take(pa.array(first[group][linked]))})

    return (
        documents.select(column(id_column).alias("id"), column(text_column).cast("string").alias("text"))
        .join(places, F.col("id") == F.col("member"))
        .select("id", "text", F.explode("blocks").alias("block"))
        .groupBy("block")
        .applyInArrow(search, f"a {ids}, b {ids}")
    )
