"""Mix sources by weight into shards of fixed-length blocks. Uses only built-in Spark functions.

1. Each source's documents are shuffled, concatenated and split into blocks of equal length.
2. A source is sampled for every slot of every output shard, giving per-shard counts by source.
   The counts are multinomial, conditioned on each source's quota: independent draws would miss
   the targets through sampling noise and could repeat a small source more often than allowed.
3. A source's n-th draw is mapped to a block by a pseudorandom permutation of its block indices,
   with a new permutation for each epoch. Within an epoch, blocks are sampled without replacement.
4. Slots and blocks are joined by index.

Tokens are words. Only word counts, not text, are shuffled until ``block_texts`` is called.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from hazeline.llm.documents import DOCUMENT_KEY, annotate, select_versioned_docs
from hazeline.llm.expressions import bind, extract_words
from hazeline.operators.joins import join_summary
from hazeline.sources.scratch import materialize_as_parquet

BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
MAX_EPOCHS = 3

_SHUFFLE_ROUNDS = 48
# Shards per chunk in the running total that numbers a source's draws.
_SHARDS_PER_CHUNK = 512


class Mixture(NamedTuple):
    """The metadata of a data mixture, without its text.

    * ``sources``: ``source``, ``source_size``, ``weight`` and ``target``; sizes are in words.
    * ``documents``: ``doc_id``, ``version``, ``source`` and ``size``.
    * ``pieces``: document spans of ``n_words`` words starting at ``first_word``, placed at word
      offset ``at`` in ``slot`` of ``shard``; also ``source``, ``epoch`` and ``block``.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    lookup = map_from_arrays(
        lit(list(weights)), lit([float(w) for w in weights.values()])
    )
    return coalesce(try_element_at(lookup, col("source")), lit(default))


def cycling_weights(cycle: Sequence[float] = (1, 2, 3)) -> Column:
    """Assign the weights in ``cycle`` round-robin to sources in code point order, nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source")))
    return lit([float(weight) for weight in cycle])[(rank - 1) % len(cycle)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> Mixture:
    """Sample ``share`` times the word count of ``docs``, split across sources by ``weight``.

    ``weight`` is evaluated on one row per source, with columns ``source`` and ``source_size``. Each
    target is capped at ``max_epochs`` times the source size, and the excess is redistributed to the
    other sources by weight. Targets are met to the nearest word: the last block of an epoch or
    target may be partial, and all others are full. The result depends only on the rows and the seed.

    A null source is treated like any other, and rows with a null id are included. Null and empty
    texts have no words and are never sampled. A document listed under several sources is assigned
    to the first by name. A null or negative weight is treated as 0.
    """
    if min(max_epochs, block_words, shard_blocks) < 1 or share < 0:
        raise ValueError(
            "epochs and sizes must be positive, and the share not negative"
        )
    size = F.size(extract_words(col("text"))).cast("long").alias("size")
    doc_sizes = select_versioned_docs(docs, "source").select(
        *DOCUMENT_KEY, col("source").cast("string"), size
    )
    documents = materialize_as_parquet(
        doc_sizes.groupBy(*DOCUMENT_KEY, "size").agg(F.min("source").alias("source")),
        "mix-documents",
    )
    sources = materialize_as_parquet(
        _with_quotas(
            _allocate_targets(documents, weight, share, max_epochs), block_words
        ),
        "mix-sources",
    )

    counts = materialize_as_parquet(
        _shard_counts(sources, shard_blocks, seed), "mix-counts"
    )
    # Force a sort-merge join: Spark would estimate the size of the slots from the much smaller
    # counts table and broadcast them.
    slots = _assign_slots(counts, sources, block_words, seed).hint("merge")
    blocks = _pack_blocks(documents, sources, block_words, seed)
    pieces = join_summary(blocks, slots, ["source", "block"])
    words_in_slot = least("n_words", col("slot_words") - col("at"))
    return Mixture(
        sources.select("source", "source_size", "weight", "target"),
        documents,
        pieces.withColumn("n_words", words_in_slot)
        .where(col("n_words") > 0)
        .drop("slot_words"),
    )


def sampled_word_counts(mixture: Mixture) -> DataFrame:
    """Return each document's ``size``, source statistics and words ``taken``, including repeats."""
    sampled = mixture.pieces.select(*DOCUMENT_KEY, "source", "n_words")
    totals = (
        mixture.documents.withColumn("n_words", lit(0))
        .unionByName(sampled, allowMissingColumns=True)
        .groupBy(*DOCUMENT_KEY, "source")
        .agg(F.max("size").alias("size"), F.sum("n_words").alias("taken"))
    )
    return join_summary(totals, mixture.sources, ["source"]).drop("version")


def block_texts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Assemble the mixture as one row per slot, with ``doc_ids``, ``n_words`` and ``text``.

    Words are joined by a space and documents by a line feed.
    """
    slot_keys = ["shard", "slot", "source", "epoch"]
    pieces_by_doc = mixture.pieces.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct(*slot_keys, "at", "first_word", "n_words")).alias("pieces")
    )

    def extract_pieces(words: Column) -> Column:
        def with_text(piece: Column) -> Column:
            start, length = (
                piece[name].cast("int") for name in ("first_word", "n_words")
            )
            return piece.withField(
                "text", array_join(F.slice(words, start + 1, length), " ")
            )

        return transform("pieces", with_text)

    parts = sort_array(collect_set(struct("at", "doc_id", "text")))
    return (
        annotate(select_versioned_docs(docs), pieces_by_doc, how="inner")
        .select("doc_id", inline(bind(extract_words(col("text")), extract_pieces)))
        .groupBy(*slot_keys)
        .agg(parts.alias("parts"), F.max(col("at") + col("n_words")).alias("n_words"))
        .select(
            *slot_keys,
            col("parts.doc_id").alias("doc_ids"),
            "n_words",
            array_join("parts.text", "\n").alias("text"),
        )
    )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size - 1``, seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012). Each round pairs up the
    indices and swaps some pairs, giving an exact permutation of any size without a lookup table.
    """

    def shuffle(params: Column) -> Column:
        def swap_or_not(position: Column, round_number: Column) -> Column:
            pivot = pmod(xxhash64(params["key"], round_number), params["size"])
            partner = pmod(pivot - position, params["size"])
            should_swap = (
                xxhash64(params["key"], round_number, greatest(position, partner)) < 0
            )
            return when(should_swap, partner).otherwise(position)

        rounds = sequence(lit(1), lit(_SHUFFLE_ROUNDS))
        return aggregate(rounds, index.cast("long"), swap_or_not)

    return bind(struct(size.alias("size"), key.alias("key")), shuffle)


def _allocate_targets(
    documents: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Allocate word targets by weighted water-filling, capping each source at its epoch limit.

    Sources are sorted by when they reach their cap. For each, the level (words per unit of weight)
    is computed assuming all earlier sources are capped; the maximum is the true level. The
    unpartitioned windows process only one row per source.
    """
    sources = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    cap = col("source_size") * max_epochs
    all_sources = Window.partitionBy()
    cap_order = Window.orderBy(
        try_divide(cap, col("weight")).asc_nulls_last(), "source"
    )
    allocated = F.sum(cap).over(cap_order) - cap
    remaining_weight = (
        F.sum("weight").over(all_sources)
        - F.sum("weight").over(cap_order)
        + col("weight")
    )
    level = try_divide(
        F.sum("source_size").over(all_sources) * float(share) - allocated,
        remaining_weight,
    )
    return (
        sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("level", when(col("weight") > 0, level).otherwise(0.0))
        .withColumn(
            "target", least(F.max("level").over(all_sources) * col("weight"), cap)
        )
        .drop("level")
    )


def _with_quotas(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word and draw quotas, and its range of tickets (global draw indices)."""
    size = greatest("source_size", lit(1))
    quota = col("words_due")
    draws = _div(quota, size) * col("n_blocks") + _div(
        quota % size + block_words - 1, block_words
    )
    draw_offset = F.sum("draws").over(Window.orderBy("source")) - col("draws")
    return (
        sources.withColumn("words_due", F.round("target").cast("long"))
        .withColumn("n_blocks", _div(size + block_words - 1, block_words))
        .withColumn("draws", draws)
        .withColumn("first_ticket", draw_offset)
    )


def _shard_counts(sources: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Randomly assign tickets to slots and count them by shard and source."""
    active_sources = sources.where(col("draws") > 0)
    n_slots, n_sources = active_sources.agg(
        coalesce(F.sum("draws"), lit(0)), count("*")
    ).first()
    # Bin the range join. With as many bins as sources, each bin overlaps two sources on average.
    bin_width = n_slots // max(n_sources, 1) + 1
    first_ticket = col("first_ticket")
    last_ticket = col("first_ticket") + col("draws") - 1
    bins = sequence(_div(first_ticket, bin_width), _div(last_ticket, bin_width))
    source_bins = active_sources.withColumn("cell", explode(bins))
    tickets = sources.sparkSession.range(n_slots).select(
        _div(col("id"), shard_blocks).alias("shard"),
        permute_index(col("id"), lit(n_slots), lit(seed)).alias("ticket"),
    )
    return (
        tickets.join(source_bins, _div(col("ticket"), bin_width) == col("cell"))
        .where(col("ticket").between(first_ticket, last_ticket))
        .groupBy("shard", "source")
        .count()
    )


def _assign_slots(
    counts: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Return one row per slot, with its assigned block and the maximum words to take from it."""
    offsets = _with_running_total(
        counts, _div(col("shard"), _SHARDS_PER_CHUNK), ["shard"], "count"
    )
    draw_indices = sequence(col("before"), col("before") + col("count") - 1)
    # The counts are small but expensive to process, so set the partition count explicitly rather
    # than letting Spark derive it from the data size.
    n_partitions = counts.sparkSession.sparkContext.defaultParallelism
    by_shard = join_summary(offsets, sources, ["source"]).repartition(
        n_partitions, "shard"
    )
    draws = by_shard.withColumn("draw", explode(draw_indices))

    epoch = _div(col("draw"), col("n_blocks"))
    draw_in_epoch = col("draw") % col("n_blocks")
    # A source's partial block comes last in each epoch, so the word offset of any draw is known.
    n_full_blocks = _div(col("source_size"), block_words)
    shuffled = permute_index(
        draw_in_epoch, n_full_blocks, xxhash64(lit(seed), "source", epoch)
    )
    remaining_words = (
        col("words_due") - epoch * col("source_size") - draw_in_epoch * block_words
    )
    slot_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "source", "draw"), "source", "draw"
    )
    return draws.select(
        "shard",
        (row_number().over(slot_window) - 1).alias("slot"),
        "source",
        epoch.alias("epoch"),
        when(draw_in_epoch < n_full_blocks, shuffled)
        .otherwise(draw_in_epoch)
        .alias("block"),
        least(remaining_words, lit(block_words)).alias("slot_words"),
    )


def _pack_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Pack each source's documents into blocks, returning one row per (block, document) pair."""
    non_empty_docs = documents.where(col("size") > 0)
    source_docs = join_summary(
        non_empty_docs, sources.select("source", "n_documents"), ["source"]
    )
    sort_key = xxhash64(lit(seed), *DOCUMENT_KEY)
    # Using sqrt(n) chunks keeps both the chunk size and the number of chunks small.
    chunk_id = pmod(sort_key, ceil(sqrt("n_documents")))
    doc_offsets = _with_running_total(
        source_docs, chunk_id, [sort_key, *DOCUMENT_KEY], "size"
    )

    doc_start = col("before")
    doc_end = col("before") + col("size")
    block_indices = sequence(
        _div(doc_start, block_words), _div(doc_end - 1, block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return doc_offsets.withColumn("block", explode(block_indices)).select(
        "source",
        "block",
        *DOCUMENT_KEY,
        (piece_start - block_start).alias("at"),
        (piece_start - doc_start).alias("first_word"),
        (least(doc_end, block_start + block_words) - piece_start).alias("n_words"),
    )


def _with_running_total(
    df: DataFrame, chunk_id: Column, order_by: list, value_col: str
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``value_col`` per source, by chunk and then row.

    A large source is never shuffled into a single task; only its per-chunk totals are.
    """
    keys = ["source", "stretch"]
    df = df.withColumn("stretch", chunk_id)
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("total"))
    chunk_offset = F.sum("total").over(
        Window.partitionBy("source").orderBy("stretch")
    ) - col("total")
    row_offset = F.sum(value_col).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    ) - col(value_col)
    joined = join_summary(df, totals.select(*keys, chunk_offset.alias("before")), keys)
    return joined.withColumn("before", col("before") + row_offset).drop("stretch")


def _div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))
