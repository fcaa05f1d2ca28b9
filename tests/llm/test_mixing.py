"""Test that source mixing meets its targets with whole, shuffled blocks and is reproducible."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from hazeline.llm.mixing import (
    block_texts,
    cycling_weights,
    mix_sources,
    named_weights,
    permute_index,
    sampled_word_counts,
)
from tests.compare import assert_tables_equal, session_settings, collect_sorted_rows
from tests.llm.corpora import documents, with_clashing_columns, words

BLOCK, SHARD = 16, 50
# Document count per source, in code point order with null last.
SOURCE_SIZES = {"B": 150, "a": 40, "b": 2, "é": 9, "🌲": 14, None: 30}


@pytest.fixture(scope="module")
def rows():
    """Build documents in which each word encodes its document ID and position."""
    rng = random.Random(0)
    doc_sources = [
        source for source, count in SOURCE_SIZES.items() for _ in range(count)
    ]
    return [
        (
            doc_id,
            " \n".join(f"{doc_id}:{pos}" for pos in range(rng.randrange(60))),
            source,
        )
        for doc_id, source in enumerate(doc_sources)
    ]


def build_mixture(spark, rows, partitions=3, **options):
    docs = documents(spark, rows, partitions)
    return mix_sources(
        docs, cycling_weights(), block_words=BLOCK, shard_blocks=SHARD, **options
    )


@pytest.fixture(scope="module")
def mixture(spark, rows):
    return build_mixture(spark, rows)


def expected_allocations(sizes: Counter) -> dict:
    weights = dict(zip(SOURCE_SIZES, [1, 2, 3] * 2, strict=True))
    capped = {}
    while True:
        scale = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_meets_source_targets_without_exceeding_document_epoch_limit(rows, mixture):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = expected_allocations(sizes)
    report = sampled_word_counts(mixture).collect()
    assert sum(targets[source] == 3 * sizes[source] for source in SOURCE_SIZES) == 4
    for row in report:
        assert (row.size, row.source_size) == (
            len(words(rows[row.doc_id][1])),
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / row.source_size
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_counts[row.source] += row.taken
    assert len(report) == len(rows)
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_fill_shards_and_match_reported_word_counts(spark, rows, mixture):
    blocks = sorted(block_texts(documents(spark, rows), mixture).collect())
    assert [(b.shard, b.slot) for b in blocks] == [
        divmod(n, SHARD) for n in range(len(blocks))
    ]
    blocks_by_epoch = defaultdict(list)
    for block in blocks:
        assert len(words(block.text)) == block.n_words <= BLOCK
        assert [
            int(line.split(":")[0]) for line in block.text.split("\n")
        ] == block.doc_ids
        assert {rows[doc_id][2] for doc_id in block.doc_ids} == {block.source}
        blocks_by_epoch[block.source, block.epoch].append(words(block.text))
    for epoch_blocks in blocks_by_epoch.values():
        assert sum(len(block) < BLOCK for block in epoch_blocks) <= 1
        assert (
            max(Counter(word for block in epoch_blocks for word in block).values()) == 1
        )

    word_counts = Counter(
        int(word.split(":")[0]) for b in blocks for word in words(b.text)
    )
    assert word_counts == Counter(
        dict(collect_sorted_rows(sampled_word_counts(mixture), "doc_id", "taken"))
    )
    assert all(
        len({b.source for b in blocks[i : i + SHARD]}) >= 5
        for i in range(0, 400, SHARD)
    )


def test_mixture_depends_on_seed_but_not_row_order_or_partitioning(
    spark, rows, mixture
):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_tables_equal(
            build_mixture(spark, rows[::-1], partitions=5).pieces, mixture.pieces
        )
    assert set(build_mixture(spark, rows, seed=1).pieces.collect()) != set(
        mixture.pieces.collect()
    )


def test_permutes_index_ranges_of_any_size(spark):
    sizes_df = spark.createDataFrame([(1,), (2,), (7,), (64,), (1000,)], "size long")
    indices_df = sizes_df.selectExpr("size", "explode(sequence(0, size - 1)) AS n")
    permuted = collect_sorted_rows(
        indices_df.withColumn("to", permute_index(col("n"), col("size"), lit(3)))
    )
    assert sorted((size, dest) for size, _, dest in permuted) == [
        (size, n) for size, n, _ in permuted
    ]
    assert sum(n == dest for _, n, dest in permuted) < 15


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "c", "x"),
        (None, "d e f", "x"),
        (2, None, "x"),
    ]
    rows += [
        (3, "", "hollow"),
        (4, "g " * 100_000, "long"),
        (5, "h i", "unwanted"),
        (6, "j", None),
    ]
    weights = named_weights({"x": 1, "hollow": 5, "long": 1, "unwanted": -1})
    report = sampled_word_counts(
        mix_sources(with_clashing_columns(documents(spark, rows)), weights, share=2)
    )
    assert collect_sorted_rows(report, "doc_id", "size", "taken") == [
        *((None, 3, 9), (1, 1, 3), (1, 2, 6), (2, 0, 0), (3, 0, 0)),
        *((4, 100_000, 200_000), (5, 2, 0), (6, 1, 0)),
    ]
