"""Group near-duplicate documents: SuperMinHash, LSH banding, exact verification and union-find.

1. Each text is sketched once. Exact duplicates are linked by digest, and only one representative
   goes through the remaining steps.
2. Texts that share a signature band fall into the same LSH *bucket* and become candidates.
3. Candidates are compared in *tiles* of bounded size. A task compares a tile's full shingle sets,
   merges them by union-find, and returns one edge per text. Pairs are never materialized.
   - First, each text is assigned to one tile by its *leader*, the smallest id it shares any bucket
     with. This resolves most buckets, and merges the bulk of even a huge group in linear time.
   - Then each bucket that still spans several groups is split into blocks, which are compared
     pairwise. Pairs of blocks within its largest group are skipped. Large buckets, such as those
     from templated text, are first pruned of texts with too many unique shingles to match any
     other. Every candidate is therefore resolved.
4. The edges are merged into connected components across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arpent.errors import InputError
from arpent.llm.frames import (
    with_lookup_columns,
    repartition_and_sort,
    map_rows,
    map_slices,
)
from arpent.llm.shingles import (
    hash_shingles,
    merge_similar,
    encode_shingles,
    split_words,
)
from arpent.llm.superminhash import (
    MAX_SLOTS,
    compute_band_keys,
    compute_signatures,
    choose_band_size,
)
from arpent.llm.text import as_bytes
from arpent.operators.graphs import connected_components
from arpent.operators.scratch import materialize
from arpent.operators.skew import lookup_join

# Fixed overhead added to each text's shingle count. It bounds the number of short texts per block.
_TEXT_WEIGHT = 256
# Defer pairwise comparison while it would shuffle each text more than this many times on average.
_CHEAP_MOVES = 3


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their shingle sets (`shingle_words` consecutive
    words) is at least `threshold`. Bands are sized so that the false negative rate at the threshold
    is at most `miss_chance`. A tile holds at most about twice `block_shingles` shingles.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    signature_slots: int = 160
    miss_chance: float = 1e-5
    block_shingles: int = 60_000

    def exact_threshold(self) -> Fraction:
        """Return the threshold as a fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator()

    def band_slots(self) -> int:
        """Return the number of signature slots per band."""
        return choose_band_size(self.threshold, self.signature_slots, self.miss_chance)


def near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` per row.

    Words are split on ASCII whitespace and have A-Z lowercased. A text shorter than the shingle
    size forms a single shingle. `component_id` is the smallest id in the connected component, and
    the document with that id is marked `kept`.

    Texts that are null or have no words have no shingles and are never linked. Rows that share an
    id are treated as one document, linked through any of its texts. Rows with a null id are never
    linked, have a null component and are kept. Other columns are ignored.
    """
    if not 0 < config.threshold <= 1 or not 0 < config.signature_slots <= MAX_SLOTS:
        raise InputError(
            f"the threshold must be in (0, 1], and the slots from 1 to {MAX_SLOTS}"
        )
    docs = docs.select("text", F.col("doc_id").cast("bigint"))
    sketches = materialize(_compute_sketches(docs, config))
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last"),
            (F.max("n_shingles") + _TEXT_WEIGHT).alias("weight"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    duplicate_digests = representatives.filter(F.col("doc_id") < F.col("last")).select(
        "digest", F.col("doc_id").alias("root")
    )
    exact_duplicates = lookup_join(
        valid_sketches.select("digest", "doc_id"), duplicate_digests, ["digest"]
    )
    edges = _find_near_duplicate_edges(docs, representatives, config).union(
        exact_duplicates.select("doc_id", "root")
    )
    component_id = F.coalesce("smallest", "doc_id")
    return lookup_join(
        sketches.select("doc_id", "n_shingles"),
        _find_component_min_ids(edges),
        ["doc_id"],
        "left",
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` marks `kept`, with their columns unchanged."""
    duplicate_ids = (
        near_duplicate_groups(docs, config).filter(~F.col("kept")).select("doc_id")
    )
    return with_lookup_columns(
        docs,
        materialize(duplicate_ids),
        {"doc_id": F.col("doc_id")},
        {},
        how="left_anti",
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    band_size = config.band_slots()

    def sketch_batch(texts: pa.Array, doc_ids: pa.Array) -> tuple:
        shingle_sets, digests = [], []
        for text in as_bytes(texts):
            words = split_words(text)
            shingle_sets.append(hash_shingles(words, config.shingle_words))
            digests.append(sha256(b" ".join(words)).digest())
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, config.signature_slots), band_size
        )
        return doc_ids, list(map(len, shingle_sets)), digests, list(band_keys)

    schema = {"n_shingles": "bigint", "digest": "binary", "buckets": "array<bigint>"}
    return map_slices(docs, sketch_batch, {"doc_id": "bigint", **schema})


def _find_near_duplicate_edges(
    docs: DataFrame, representatives: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (`doc_id`, `root`) edges that span the connected components of matching candidates."""
    bucket_entries = representatives.select(
        "doc_id", "weight", F.explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(
        bucket_entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
        .filter(F.col("leader") < F.col("last"))
        .drop("last")
    )
    members = materialize(lookup_join(bucket_entries, shared_buckets, ["bucket"]))
    candidates = materialize(
        members.groupBy("doc_id").agg(
            F.min("leader").alias("leader"), F.max("weight").alias("weight")
        )
    )
    texts = materialize(lookup_join(docs, candidates, ["doc_id"]).distinct())
    skewed_leaders = materialize(
        candidates.groupBy("leader")
        .agg(F.ceil(F.sum("weight") / config.block_shingles).alias("n_tiles"))
        .filter(F.col("n_tiles") > 1)
    )

    def verify_by_leader(seed: int, how: str) -> DataFrame:
        salt = F.pmod(F.xxhash64("doc_id", F.lit(seed)), "n_tiles")
        joined = lookup_join(texts, skewed_leaders, ["leader"], how)
        tiled = joined.withColumns(
            {"tile": F.xxhash64("leader", salt), "root": F.col("doc_id")}
        )
        return _verify(tiled, config)

    groups = materialize(verify_by_leader(0, "left"))
    prev_shuffle_cost = float("inf")
    for seed in count(1):
        grouped_members = lookup_join(members, groups, ["doc_id"])
        buckets = materialize(
            _find_unresolved_buckets(grouped_members, config.block_shingles)
        )
        shuffle_cost, total_weight = buckets.agg(F.sum("moves"), F.sum("total")).first()
        is_expensive = shuffle_cost and shuffle_cost > _CHEAP_MOVES * total_weight
        if not is_expensive or shuffle_cost > prev_shuffle_cost / 2:
            break
        # Each tile of a skewed leader formed its own group. Re-salt with a new seed to merge them.
        groups = _merge_components(groups, verify_by_leader(seed, "inner"))
        prev_shuffle_cost = shuffle_cost
    if is_expensive:
        grouped_members = _prune_candidates(grouped_members, buckets, texts, config)
        buckets = materialize(
            _find_unresolved_buckets(grouped_members, config.block_shingles)
        )

    tiles = materialize(_assign_tiles(grouped_members, buckets.drop("moves", "total")))
    tiled_texts = lookup_join(texts, tiles, ["doc_id"]).withColumn(
        "tile", F.explode("tiles")
    )
    return groups.union(_verify(tiled_texts, config)).drop("tile")


def _merge_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `groups` with their roots updated after adding `edges`."""
    min_ids = _find_component_min_ids(groups.union(edges).drop("tile"))
    return materialize(
        lookup_join(groups, min_ids, ["doc_id"], "left").select(
            "tile", "doc_id", F.coalesce("smallest", "root").alias("root")
        )
    )


def _find_unresolved_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return the buckets whose members span both multiple groups and multiple tiles.

    Each row has the bucket's largest group (`major`), the block counts for that group and for the
    rest, the `total` weight, and the weight that pairwise block comparison would shuffle (`moves`).
    """
    groups = members.groupBy("bucket", "root").agg(
        F.sum("weight").alias("weight"),
        F.min("tile").alias("low"),
        F.max("tile").alias("high"),
    )
    largest_group = F.max(F.struct("weight", "root"))
    total_weight = F.sum("weight")
    major_weight = largest_group["weight"]
    minor_weight = total_weight - largest_group["weight"]
    n_major = F.ceil(major_weight / block_weight)
    n_minor = F.ceil(minor_weight / block_weight)
    return (
        groups.groupBy("bucket")
        .agg(
            largest_group["root"].alias("major"),
            n_major.alias("n_major"),
            n_minor.alias("n_minor"),
            total_weight.alias("total"),
            (
                minor_weight * (n_minor + n_major - 1.0)
                + major_weight * n_minor.cast("double")
            ).alias("moves"),
            (F.min("low") < F.max("high")).alias("scattered"),
        )
        .filter(F.col("scattered") & (F.col("n_minor") > 0))
        .drop("scattered")
    )


def _prune_candidates(
    members: DataFrame, buckets: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Drop members of large buckets that cannot reach the threshold with any other member.

    Uses an upper bound on Jaccard similarity: at best, the intersection holds all of a text's
    shared shingles, while the private shingles of both texts still add to the union.
    """
    large_buckets = buckets.filter(F.col("n_minor") + F.col("n_major") > 2).select(
        "bucket"
    )
    large_bucket_members = materialize(lookup_join(members, large_buckets, ["bucket"]))
    member_texts = lookup_join(
        texts, large_bucket_members.select("doc_id").distinct(), ["doc_id"]
    )
    shingle_counts = materialize(
        _count_private_shingles(member_texts, config.shingle_words)
    )
    member_stats = lookup_join(large_bucket_members, shingle_counts, ["doc_id"])
    min_private = materialize(
        member_stats.groupBy("bucket").agg(F.min("n_private").alias("fewest"))
    )
    n_shared = F.col("n_shared")
    threshold = config.exact_threshold()
    union_size = n_shared + F.col("n_private") + F.col("fewest")
    viable_members = lookup_join(member_stats, min_private, ["bucket"]).filter(
        n_shared * threshold.denominator >= union_size * threshold.numerator
    )
    other_members = lookup_join(members, large_buckets, ["bucket"], "left_anti")
    return other_members.unionByName(viable_members.select(*members.columns))


def _count_private_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each document's shingles that are unique within `texts` (`n_private`), and the rest.

    If several texts share an id, the minimum `n_private` and maximum `n_shared` are used, so that
    pruning stays conservative.
    """

    def explode_shingles(texts: pa.Array, *keys: pa.Array) -> tuple:
        shingle_sets = [
            hash_shingles(split_words(text), shingle_words) for text in as_bytes(texts)
        ]
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), list(map(len, shingle_sets))
        )
        return np.concatenate(shingle_sets).view(np.int64), *(
            key.take(row_indices) for key in keys
        )

    keyed_texts = texts.select("text", "doc_id", F.xxhash64("text"))
    schema = dict.fromkeys(["shingle", "doc_id", "variant"], "bigint")
    shingles = map_slices(keyed_texts, explode_shingles, schema)
    private_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("n_texts"), F.min("doc_id"), F.min("variant"))
        .filter(F.col("n_texts") == 1)
        .select("min(doc_id)", "min(variant)", F.lit(1), F.lit(-1))
    )
    return (
        shingles.select(
            "doc_id", "variant", F.lit(0).alias("private"), F.lit(1).alias("shared")
        )
        .union(private_shingles)
        .groupBy("doc_id", "variant")
        .agg(F.sum("private").alias("private"), F.sum("shared").alias("shared"))
        .groupBy("doc_id")
        .agg(F.min("private").alias("n_private"), F.max("shared").alias("n_shared"))
    )


def _assign_tiles(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Assign `tiles` pairing each text's block with others in its bucket, minor blocks first."""
    is_major = F.col("root") == F.col("major")
    doc_hash = F.xxhash64("doc_id")
    n_minor = F.col("n_minor")
    block = F.when(is_major, n_minor + F.pmod(doc_hash, "n_major")).otherwise(
        F.pmod(doc_hash, n_minor)
    )
    n_blocks = F.when(is_major, n_minor).otherwise(n_minor + F.col("n_major"))

    def get_tile_id(other_block: Column) -> Column:
        return F.xxhash64(
            "bucket", F.least(block, other_block), F.greatest(block, other_block)
        )

    tiles = F.transform(
        F.array_remove(F.sequence(F.lit(0), n_blocks - 1), block), get_tile_id
    )
    return lookup_join(members, buckets, ["bucket"]).select(
        "doc_id", "root", tiles.alias("tiles")
    )


def _verify(tiled_texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's `tile`, `doc_id` and new `root`, the smallest linked to it in that tile.

    Texts with the same input `root` are already linked, and are not compared again.
    """
    rows = tiled_texts.select("tile", "doc_id", "root", F.col("text").cast("binary"))

    def verify_partition(records: Iterator[tuple]) -> Iterator[tuple]:
        for tile, members in groupby(records, itemgetter(0)):
            _, doc_ids, input_roots, texts = zip(*members)
            shingle_sets = encode_shingles(texts, config.shingle_words)
            roots = merge_similar(
                shingle_sets, np.array(input_roots), config.exact_threshold()
            )
            yield from ((tile, *edge) for edge in set(zip(doc_ids, roots.tolist())))

    schema = dict.fromkeys(["tile", "doc_id", "root"], "bigint")
    return map_rows(repartition_and_sort(rows, ["tile"]), verify_partition, schema)


def _find_component_min_ids(edges: DataFrame) -> DataFrame:
    """Return the `smallest` id in the component of each `doc_id` that has an edge to another."""
    components = connected_components(edges.toDF("src", "dst"))
    min_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("smallest"))
    )
    return materialize(
        lookup_join(components, min_ids, ["component"]).select(
            F.col("node").alias("doc_id"), "smallest"
        )
    )
