"""Cluster near-duplicates by one-permutation MinHash, LSH banding and star-shaped candidate edges.

1. Documents with identical shingle sets are deduplicated, and each set is bucketed by its sketch.
2. In each bucket, every member is compared with one hub using their full shingle sets. The hub is
   the member with the most collisions across all its buckets, which tends to be the original text.
   Each set therefore has at most one candidate edge per band, regardless of bucket size.
3. A star misses members that are similar to each other but not to their hub, so buckets that still
   span several components get a second pass. Members that share too few shingles with other
   components to reach the threshold are pruned, which removes documents that merely quote the same
   passage. The rest are packed into tiles of bounded size and compared pairwise within a task.

Two sets that share a bucket and meet the similarity threshold always end up in the same cluster.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    pmod,
    struct,
    when,
    xxhash64,
)

from hazeline.llm.documents import (
    DOCUMENT_KEY,
    select_versioned_docs,
    semi_join_findings,
    with_struct_fields,
    anti_join_findings,
)
from hazeline.llm.minhash import ShingleSets
from hazeline.llm.words import build_list_array, map_texts, build_struct_array
from hazeline.operators.components import connected_components, relabel
from hazeline.operators.joins import join_summary
from hazeline.sources.scratch import materialize_as_parquet


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two sets with Jaccard index ``j`` share no bucket with probability ``(1 - j**rows) ** bands``.
    With the defaults, this false negative rate is 5e-6 at the threshold and 5e-8 at 0.8.
    ``tile_shingles`` bounds the work per task and does not affect the result.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 32
    rows: int = 4
    tile_shingles: int = 100_000

    def links(self, overlap, size, other_size):
        """Check if these set sizes and overlap meet the threshold. Accepts arrays or columns."""
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    that are null or have no words match nothing. Rows with a null id also match nothing; they have
    no component and are kept. An id with several different texts can merge those texts' clusters.
    """
    sketches = materialize_as_parquet(_compute_sketches(docs, config), "sketches")
    eligible = sketches.where(col("digest").isNotNull())
    members = materialize_as_parquet(_bucket_members(eligible), "bucket-members")
    candidates = semi_join_findings(
        select_versioned_docs(docs), members.select("doc.*").distinct()
    )
    texts = materialize_as_parquet(
        candidates.select(struct(*DOCUMENT_KEY).alias("doc"), "text"), "candidate-texts"
    )

    star_components = materialize_as_parquet(
        connected_components(_star_edges(members, texts, config)), "components"
    )
    sets = eligible.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    sets = relabel(
        sets.withColumn("component", col("first_id")), "component", star_components
    )
    unresolved = _unresolved_members(members, star_components, texts, config)
    if not unresolved.isEmpty():
        merged_components = connected_components(_tile_edges(unresolved, texts, config))
        sets = relabel(sets, "component", merged_components)

    component_ids = sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    clusters = join_summary(sets, component_ids, ["component"]).select(
        "digest", "component_id"
    )
    ineligible = sketches.where(col("digest").isNull()).withColumn(
        "component_id", col("doc_id")
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id")).alias("kept")
    return (
        eligible.join(clusters, "digest")
        .unionByName(ineligible)
        .select(*DOCUMENT_KEY, "n_shingles", "component_id", is_kept)
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of the documents that ``cluster_near_duplicates`` marks as kept."""
    return anti_join_findings(
        docs, cluster_near_duplicates(docs, config).where(~col("kept"))
    )


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's shingle count, LSH buckets and digest (null if it cannot be matched)."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = ShingleSets.of(texts, config.shingle_words)
        text_indices = np.arange(len(texts)).repeat(config.bands)
        buckets = build_list_array(
            text_indices, sets.buckets(config.bands, config.rows).ravel(), len(texts)
        )
        return build_struct_array(
            n_shingles=sets.sizes, digest=sets.digests(), buckets=buckets
        )

    fields = map_texts(
        sketch_batch, "n_shingles long, digest binary, buckets array<long>", "text"
    )
    is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    sketches = with_struct_fields(select_versioned_docs(docs), fields).drop("text")
    return sketches.withColumn("digest", when(is_eligible, col("digest")))


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the distinct sets in each non-singleton bucket. The lowest ``rank`` is the best hub."""
    representative = F.min(
        struct(struct(*DOCUMENT_KEY).alias("doc"), "n_shingles", "buckets")
    )
    members = (
        sketches.groupBy("digest")
        .agg(representative.alias("set"))
        .select("set.doc", "set.n_shingles", explode("set.buckets").alias("bucket"))
    )
    bucket_sizes = (
        members.groupBy("bucket").agg(count("*").alias("crowd")).where(col("crowd") > 1)
    )
    neg_collisions = F.sum(1 - col("crowd")).over(Window.partitionBy("doc"))
    rank = struct(neg_collisions.alias("isolation"), "doc")
    return join_summary(members, bucket_sizes, ["bucket"]).withColumn("rank", rank)


def _star_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the verified edges ``(a, b)`` between bucket members and their hubs."""

    def verify_pairs(spoke_texts: pa.Array, hub_texts: pa.Array) -> pa.Array:
        encoded = hub_texts.dictionary_encode()
        spoke_sets = ShingleSets.of(spoke_texts, config.shingle_words)
        distinct_hubs = ShingleSets.of(encoded.dictionary, config.shingle_words)
        hub_sets = list(distinct_hubs)
        hub_indices = encoded.indices.to_numpy()
        pairs = zip(spoke_sets, (hub_sets[hub] for hub in hub_indices), strict=True)
        overlaps = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
        )
        return pa.array(
            config.links(overlaps, spoke_sets.sizes, distinct_hubs.sizes[hub_indices])
        )

    hubs = members.groupBy("bucket").agg(
        F.min(struct("rank", "n_shingles")).alias("hub")
    )
    sizes = col("n_shingles"), col("hub.n_shingles")
    candidate_edges = (
        join_summary(members, hubs, ["bucket"])
        .where((col("rank") != col("hub.rank")) & config.links(least(*sizes), *sizes))
        .select("doc", col("hub.rank.doc").alias("hub"))
        .distinct()
    )
    return (
        candidate_edges.join(texts, "doc")
        .join(texts.toDF("hub", "hub_text"), "hub")
        .where(map_texts(verify_pairs, "boolean", "text", "hub_text"))
        .select(col("doc.doc_id").alias("a"), col("hub.doc_id").alias("b"))
    )


def _unresolved_members(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return the members that could still match another component in their bucket.

    ``hub`` is the bucket's best remaining member; ``outsider`` flags members of other components.
    """
    spans_components = F.min("component") != F.max("component")
    large_bucket_members = members.where(col("crowd") > 2).withColumn(
        "component", col("doc.doc_id")
    )
    labelled = relabel(large_bucket_members, "component", components)
    split_buckets = (
        labelled.groupBy("bucket")
        .agg(spans_components.alias("split"))
        .where("split")
        .drop("split")
    )
    pending = materialize_as_parquet(
        join_summary(labelled, split_buckets, ["bucket"]), "split-buckets"
    )

    max_overlap = col("max_overlap")
    size = col("n_shingles")
    bounds = _overlap_bounds(pending, texts, config)
    candidates = pending.join(bounds, "doc").where(
        config.links(max_overlap, size, max_overlap)
    )
    candidates = materialize_as_parquet(candidates, "hopeful-members")
    min_sizes = candidates.groupBy("bucket").agg(F.min(size).alias("smallest"))
    viable = join_summary(candidates, min_sizes, ["bucket"]).where(
        config.links(max_overlap, size, col("smallest"))
    )
    hubs = viable.groupBy("bucket").agg(
        F.min(struct("rank", "component")).alias("hub"), spans_components.alias("split")
    )
    outside_hub_component = col("component") != col("hub.component")
    unresolved = join_summary(viable, hubs.where("split"), ["bucket"])
    return materialize_as_parquet(
        unresolved.withColumn("outsider", outside_hub_component), "unsettled-members"
    )


def _overlap_bounds(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Count each member's shingles that also occur in a member of another component."""

    def list_shingles(batch: pa.Array) -> pa.Array:
        sets = ShingleSets.of(batch, config.shingle_words)
        return pa.ListArray.from_arrays(
            sets.offsets.astype(np.int32), sets.values.view(np.int64)
        )

    shingle = explode(map_texts(list_shingles, "array<long>", "text")).alias("shingle")
    documents = members.select("doc", "component").distinct().join(texts, "doc")
    shingles = documents.select("doc", "component", shingle)
    cross_component = (
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("crossing"))
        .where("crossing")
    )
    shared_shingles = join_summary(
        shingles.drop("component"), cross_component, ["shingle"]
    )
    return shared_shingles.groupBy("doc").agg(count("*").alias("max_overlap"))


def _tile_edges(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges ``(a, b)`` between components, found by comparing tiles.

    The tile of each ``outsider`` member is compared with every tile in that member's bucket.
    """
    # Members with the same best hub share tiles, so they are compared once rather than per band.
    doc_groups = members.groupBy("doc", "component", "n_shingles").agg(
        F.min(struct("hub.rank", "outsider")).alias("home")
    )
    n_tiles = ceil(F.sum("n_shingles") / config.tile_shingles).alias("n_tiles")
    tile = xxhash64("home", pmod(xxhash64("doc"), col("n_tiles"))).alias("tile")
    with_tile_counts = join_summary(
        doc_groups, doc_groups.groupBy("home").agg(n_tiles), ["home"]
    )
    doc_tiles = materialize_as_parquet(
        with_tile_counts.select("doc", "component", tile), "tiles"
    )

    bucket_tiles = members.join(doc_tiles.select("doc", "tile"), "doc").select(
        "bucket", "tile", "outsider"
    )
    probe_tiles = (
        bucket_tiles.where("outsider")
        .select("bucket", col("tile").alias("other"))
        .distinct()
    )
    tile_pairs = (
        join_summary(
            bucket_tiles.select("bucket", "tile").distinct(), probe_tiles, ["bucket"]
        )
        .select(
            least("tile", "other").alias("left"),
            greatest("tile", "other").alias("right"),
        )
        .distinct()
    )
    tile_members = collect_list(struct("component", "text"))
    tiles = doc_tiles.join(texts, "doc").groupBy("tile").agg(tile_members)

    @arrow_udf("array<struct<a: long, b: long>>")
    def compare_tiles(left_tiles: pa.Array, right_tiles: pa.Array) -> pa.Array:
        pairs = zip(left_tiles, right_tiles, strict=True)
        edges = [
            _spanning_edges(left.values, right.values, config) for left, right in pairs
        ]
        return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    for side in ("left", "right"):
        tile_pairs = join_summary(
            tile_pairs, tiles.toDF(side, f"{side}_members"), [side]
        )
    repartitioned = tile_pairs.repartition("left", "right")
    return repartitioned.select(inline(compare_tiles("left_members", "right_members")))


def _spanning_edges(
    hubs: pa.Array, spokes: pa.Array, config: SimilarityConfig
) -> list[tuple[int, int]]:
    """Compare each hub with all spokes and return only the edges that merge two components."""
    components, texts = pa.concat_arrays([hubs, spokes]).flatten()
    labels = np.array(components)
    sets = ShingleSets.of(texts, config.shingle_words)
    shingle_ids = np.unique(sets.values, return_inverse=True)[1]
    spoke_starts = sets.offsets[len(hubs) : -1]
    sizes = sets.sizes
    spoke_shingle_ids = shingle_ids[spoke_starts[0] :]
    edges = []
    for hub in range(len(hubs)):
        hub_mask = np.zeros(len(shingle_ids), np.int32)
        hub_mask[shingle_ids[sets.offsets[hub] : sets.offsets[hub + 1]]] = 1
        overlaps = np.add.reduceat(
            hub_mask[spoke_shingle_ids], spoke_starts - spoke_starts[0]
        )
        matched_labels = labels[len(hubs) :][
            config.links(overlaps, sizes[hub], sizes[len(hubs) :])
        ]
        labels_to_merge = np.setdiff1d(matched_labels, labels[hub])
        edges += [(int(labels[hub]), other) for other in labels_to_merge.tolist()]
        labels[np.isin(labels, labels_to_merge)] = labels[hub]
    return edges
