"""Remove duplicate substrings using relative Lempel-Ziv parsing, keeping the first occurrence.

Relative Lempel-Ziv (Kuruppu, Puglisi and Zobel, 2010) greedily factorizes a text against an indexed
reference. Here the reference is all earlier text in the corpus, partitioned into blocks. Parsing
every document against every block would be quadratic, so passages are grouped into blocks by seed.
Identical word windows always share a seed, so passages with different seeds need not be compared.

1. Count the seeds and drop passages whose seed occurs only once, as they cannot have a match.
2. Shuffle the remaining passages to their blocks and factorize each against the passages before it
   in corpus order. Long factors, and long matches across factor boundaries, are duplicate spans.
3. Salt skewed seeds across several blocks. Windows that are new within one of these blocks are then
   compared with the new windows of the others.

An exact duplicate of an earlier document is a single factor, so it is handled before parsing.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    lag,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.documents import (
    DOCUMENT_KEY,
    annotate,
    select_versioned_docs,
    text_column,
)
from hazeline.llm.expressions import or_empty
from hazeline.llm.lempel_ziv import ReferenceBlock
from hazeline.llm.passages import Passages
from hazeline.llm.words import Words, build_list_array, map_texts, build_struct_array
from hazeline.operators.joins import join_summary
from hazeline.sources.scratch import materialize_as_parquet

MIN_WORDS = 20
BLOCK_PASSAGES = 1024

_MAX_LENGTH = 2**31 - 1
_PASSAGES_SCHEMA = (
    "array<struct<seed: long, n_blocks: long, start: long, words: binary>>"
)
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>"
_PARSED_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*DOCUMENT_KEY, "start", "end", "source_id")]
    + [("new_window", pa.binary())]
)


class _Passage(NamedTuple):
    seed: int
    block: int
    doc_id: int
    version: int
    start: int
    n_blocks: int
    words: bytes


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, block_passages: int = BLOCK_PASSAGES
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    An earlier occurrence starts in a document with a smaller id, or at a smaller position in the
    same document, in the original input. Words are split on ASCII whitespace and compared exactly.
    ``block_passages`` is the approximate maximum number of passages per reference block and does
    not affect the result.

    Removes the duplicate words and their trailing whitespace from ``text``. Adds ``n_words``,
    ``n_removed``, ``removed_spans`` (zero-based word offsets, end exclusive) and ``source_ids``
    (documents referenced by the factors). Null text stays null and has no words. Texts shorter than
    ``min_words`` words are never changed, and rows with a null id are neither changed nor compared.
    """
    if min(min_words, block_passages) < 1:
        raise ValueError("min_words and block_passages must be at least 1")
    doc_sources = materialize_as_parquet(_with_source_id(docs), "exact-copies")
    is_original = col("doc_id") == col("source_id")
    full_doc_spans = doc_sources.where(~is_original).withColumns(
        {"start": lit(0), "end": lit(_MAX_LENGTH)}
    )
    passages = _shared_passages(
        docs, doc_sources.where(is_original), min_words, block_passages
    )
    spans = (
        _duplicate_spans(passages, min_words)
        .unionByName(full_doc_spans)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list(struct("start", "end")).alias("spans"),
            sort_array(collect_set("source_id")).alias("source_ids"),
        )
    )

    def build_dedup_result(matches: Column) -> Column:
        result = map_texts(
            partial(_remove_spans, min_words),
            _DEDUP_RESULT_SCHEMA,
            text_column(),
            matches["spans"],
        )
        return result.withField("source_ids", matches["source_ids"])

    source_ids = or_empty(when(col("n_removed") > 0, col("source_ids")))
    return annotate(docs, spans, build_dedup_result).withColumn(
        "source_ids", source_ids
    )


def _with_source_id(docs: DataFrame) -> DataFrame:
    """Map each document key to ``source_id``, the smallest document id with identical text."""
    digest = unhex(sha2("text", 256)).alias("digest")
    digests = (
        select_versioned_docs(docs).dropna().select(*DOCUMENT_KEY, digest).distinct()
    )
    source_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("source_id"))
    return join_summary(digests, source_ids, ["digest"]).drop("digest")


def _shared_passages(
    docs: DataFrame, originals: DataFrame, min_words: int, block_passages: int
) -> DataFrame:
    """Return the passages of ``originals`` that have a repeated seed, each assigned to a block."""
    # Longer seeds match by chance less often, but produce more and shorter passages.
    split_passages = partial(
        Passages.of, window=min_words, seed_words=max(min_words // 3, 1)
    )

    def extract_seeds(texts: pa.Array) -> pa.Array:
        passages = split_passages(Words.of(texts))
        repeat_counts = 1 + passages.periodic
        return build_list_array(
            passages.owners.repeat(repeat_counts),
            passages.seeds.repeat(repeat_counts),
            len(texts),
        )

    def extract_passages(texts: pa.Array, shared_seeds: pa.Array) -> pa.Array:
        words, (seeds, n_blocks) = Words.of(texts), shared_seeds.flatten().flatten()
        passages = split_passages(words)
        seed_indices = pc.index_in(passages.seeds, seeds)
        passages = passages.where(
            seed_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        fields = build_struct_array(
            seed=passages.seeds,
            n_blocks=n_blocks.take(seed_indices.drop_null()),
            start=passages.starts,
            words=passages.texts(words),
        )
        return build_list_array(passages.owners, fields, len(texts))

    seed_list = map_texts(extract_seeds, "array<long>", "text")
    seeds = select_versioned_docs(docs).select(
        "version", explode(seed_list).alias("seed")
    )
    blocks_needed = ceil(col("count") / block_passages).alias("n_blocks")
    repeated_seeds = (
        seeds.groupBy("seed")
        .count()
        .where(col("count") > 1)
        .select("seed", blocks_needed)
    )
    shared_seeds_by_doc = (
        join_summary(seeds, repeated_seeds, ["seed"])
        .groupBy("version")
        .agg(collect_set(struct("seed", "n_blocks")).alias("shared"))
        .join(originals.select(*DOCUMENT_KEY), "version")
    )
    # This join partitions the texts the same way as the final join, so Spark shuffles them once.
    return (
        select_versioned_docs(
            annotate(docs, shared_seeds_by_doc, how="inner"), "shared"
        )
        .select(
            *DOCUMENT_KEY,
            inline(map_texts(extract_passages, _PASSAGES_SCHEMA, "text", "shared")),
        )
        .withColumn("block", pmod(xxhash64(*DOCUMENT_KEY, "start"), col("n_blocks")))
    )


def _duplicate_spans(passages: DataFrame, min_words: int) -> DataFrame:
    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in map(_Passage, *batch.to_pydict().values())
        )
        # Duplicate input rows are adjacent after sorting, so the inner groupby deduplicates them.
        blocks = groupby(
            (row for row, _ in groupby(rows)), lambda row: (row.seed, row.block)
        )
        spans = (span for _, block in blocks for span in _parse_block(block, min_words))
        while chunk := list(islice(spans, 10_000)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), schema=_PARSED_SCHEMA)

    parsed = (
        passages.select(*_Passage._fields)
        .repartition("seed", "block")
        .sortWithinPartitions("seed", "block", *DOCUMENT_KEY, "start")
        .mapInArrow(parse_partition, from_arrow_schema(_PARSED_SCHEMA))
    )
    # Each block emits a word window at most once. Resolved spans are partitioned by document
    # version only to avoid skew on the null key.
    is_resolved = col("new_window").isNull()
    digest_window = Window.partitionBy("new_window", when(is_resolved, col("version")))
    previous_doc_id = lag("doc_id").over(digest_window.orderBy(*DOCUMENT_KEY, "start"))
    return (
        parsed.withColumn("source_id", coalesce("source_id", previous_doc_id))
        .where(col("source_id").isNotNull())
        .drop("new_window")
    )


def _parse_block(passages: Iterable[_Passage], min_words: int) -> Iterator[tuple]:
    """Yield a block's duplicate spans, plus its new windows if the seed has multiple blocks."""
    reference = ReferenceBlock()
    passage_offsets = []
    doc_ids = []
    first_doc_by_text = {}
    for _, _, doc_id, version, start, n_blocks, text in passages:
        words = text.split(b" ")
        if text in first_doc_by_text:
            yield doc_id, version, start, start + len(words), first_doc_by_text[
                text
            ], None
            continue
        first_doc_by_text[text] = doc_id
        ref_range = reference.append(words)
        passage_offsets.append(ref_range.start)
        doc_ids.append(doc_id)

        shift, repeats = start - ref_range.start, list(
            reference.repeats(ref_range, min_words)
        )
        for factor in repeats:
            source_id = doc_ids[bisect_right(passage_offsets, factor.source) - 1]
            yield doc_id, version, factor.start + shift, factor.end + shift, source_id, None
        if n_blocks > 1:
            for pos in range(ref_range.start, ref_range.stop - min_words + 1):
                if not any(
                    factor.start <= pos <= factor.end - min_words for factor in repeats
                ):
                    window = b" ".join(reference.words[pos : pos + min_words])
                    digest = blake2b(window, digest_size=16).digest()
                    yield doc_id, version, pos + shift, pos + shift + min_words, None, digest


def _remove_spans(min_words: int, texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge each text's overlapping or adjacent spans and remove the words they cover."""
    words = Words.of(texts)
    text_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    ends = np.minimum(ends, words.counts[text_indices])
    # Pad each text by one position so that spans from adjacent texts are not merged.
    text_offsets = words.bounds + np.arange(len(texts) + 1)
    start_counts, end_counts = (
        np.bincount(
            (text_offsets[text_indices] + positions)[ends - starts >= min_words],
            minlength=text_offsets[-1],
        )
        for positions in (starts, ends)
    )
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(start_counts - end_counts) > 0, prepend=False)
    )
    text_indices = np.searchsorted(text_offsets, boundaries[0::2], "right") - 1
    starts, ends = (
        boundaries[0::2] - text_offsets[text_indices],
        boundaries[1::2] - text_offsets[text_indices],
    )

    word_starts = np.append(words.starts, len(words.data))
    byte_starts = word_starts[words.bounds[text_indices] + starts]
    byte_ends = np.minimum(
        word_starts[words.bounds[text_indices] + ends],
        words.origins[text_indices + 1] - 1,
    )
    split_points = np.concatenate(
        [words.origins[:-1], words.origins[1:] - 1, byte_starts, byte_ends]
    )
    retained_ranges = np.sort(split_points).reshape(-1, 2)
    segments = pa.array(
        [words.data[start:end] for start, end in retained_ranges.tolist()], pa.binary()
    )
    segment_text_indices = (
        np.searchsorted(words.origins, retained_ranges[:, 0], "right") - 1
    )
    deduped_texts = pc.binary_join(
        build_list_array(segment_text_indices, segments, len(texts)), b""
    ).view(pa.string())
    return build_struct_array(
        text=pc.if_else(texts.is_valid(), deduped_texts, None),
        n_words=words.counts,
        n_removed=np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        removed_spans=build_list_array(
            text_indices, build_struct_array(start=starts, end=ends), len(texts)
        ),
    )
