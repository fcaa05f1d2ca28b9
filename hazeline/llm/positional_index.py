"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document, as in a search engine. Each shard covers a few megabytes of
text and has its own postings, so building the index needs no shuffle, and the postings of even the
most frequent term are distributed as evenly as the corpus.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    inline,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hazeline.llm.documents import DOCUMENT_KEY, select_versioned_docs
from hazeline.llm.expressions import TERM_PATTERN
from hazeline.llm.postings import Postings
from hazeline.llm.words import Words, sizes_to_offsets, build_struct_array, text_slices
from hazeline.operators.joins import join_summary
from hazeline.sources.scratch import materialize_as_parquet

SHARD_BYTES = 8 << 20
BATCH_PHRASES = 200_000

# Sentinel term that never occurs in text. Its postings are the start offsets of the shard's
# documents, and its row holds the document list.
_DOCUMENT_START = ""
_DOCUMENT_ENTRY_TYPE = pa.struct(
    {name: pa.int64() for name in (*DOCUMENT_KEY, "n_words")}
)
_INDEX_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "term": pa.string(),
        "frequency": pa.int64(),
        "postings": pa.binary(),
        "documents": pa.list_(_DOCUMENT_ENTRY_TYPE),
    }
)


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index every term of ``docs``: one row per shard and term, with its positions in the shard.

    Positions are ascending little-endian 32-bit integers. Shard ids derive from the partition id,
    so write the result to a table before searching it, and do not union two such tables.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_ids = count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for shard_slice in text_slices(batch["text"], limit=shard_bytes):
                yield _index_shard(batch[shard_slice], next(shard_ids))

    return select_versioned_docs(docs).mapInArrow(
        index_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``version`` and ``n_words`` for every indexed row."""
    return index.where(col("term") == _DOCUMENT_START).select(inline("documents"))


def find_phrases(
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    batch_phrases: int = BATCH_PHRASES,
) -> DataFrame:
    """Find all in-order matches of each phrase, allowing up to ``slop`` intervening terms.

    ``phrases`` has ``item_id`` and a non-empty array ``terms``. A match is a minimal span: it
    contains the terms and no shorter span within it does. The result has ``doc_id``, ``version``,
    ``start``, ``end`` (zero-based term offsets, end exclusive), ``gaps`` (0 for an exact match)
    and ``item_id``.

    Each phrase is routed only to the shards that contain its rarest term. A task holds one shard's
    postings and at most about ``batch_phrases`` phrases in memory.
    """
    phrases = materialize_as_parquet(
        phrases.select("item_id", "terms").distinct(), "phrases"
    )
    n_batches = phrases.count() // batch_phrases + 1
    phrases = phrases.withColumn("batch", pmod(xxhash64("terms"), lit(n_batches)))
    query_term = explode(array_append("terms", _DOCUMENT_START)).alias("term")
    postings = index.join(
        materialize_as_parquet(
            phrases.select("batch", query_term).distinct(), "vocabulary"
        ),
        "term",
    )

    term_counts = postings.groupBy("batch", "term").agg(
        F.sum("frequency").alias("total")
    )
    rarest_terms = (
        join_summary(
            phrases.withColumn("term", explode("terms")), term_counts, ["batch", "term"]
        )
        .groupBy("batch", "item_id", "terms")
        .agg(
            F.min(struct("total", "term"))["term"].alias("term"),
            F.count("*").alias("known"),
        )
        .where(col("known") == size("terms"))
    )
    term_shards = postings.select("batch", "term", col("shard").alias("visited"))
    routed_phrases = rarest_terms.join(term_shards, ["batch", "term"]).select(
        "visited", col("batch").alias("visitors"), "item_id", "terms"
    )

    def search(shard: pa.Table, shard_phrases: pa.Table) -> pa.Table:
        return _search_shard(shard, shard_phrases, slop)

    item_id_type = phrases.schema["item_id"].dataType.simpleString()
    output_schema = f"doc_id long, version long, start long, end long, gaps long, item_id {item_id_type}"
    postings_by_shard = postings.groupBy("shard", "batch")
    return postings_by_shard.cogroup(
        routed_phrases.groupBy("visited", "visitors")
    ).applyInArrow(search, output_schema)


def _index_shard(docs: pa.RecordBatch, shard_id: int) -> pa.RecordBatch:
    words = Words.of(docs["text"], TERM_PATTERN, lower=True)
    encoded = words.strings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    posting_keys = np.sort(term_ids << 32 | np.arange(len(term_ids)))
    positions = np.concatenate([words.bounds[:-1], posting_keys]).astype("<u4")
    frequencies = np.append(len(docs), np.bincount(term_ids))

    byte_offsets = pa.py_buffer(
        (sizes_to_offsets(frequencies) * positions.itemsize).astype(np.int32)
    )
    n_terms = len(frequencies)
    terms = encoded.dictionary.cast(pa.binary()).view(pa.string())
    doc_entries = build_struct_array(
        doc_id=docs["doc_id"], version=docs["version"], n_words=words.counts
    )
    doc_list_offsets = np.minimum(np.arange(n_terms + 1, dtype=np.int32), 1) * len(docs)
    columns = [
        np.full(n_terms, shard_id),
        pa.concat_arrays([pa.array([_DOCUMENT_START]), terms]),
        frequencies,
        pa.Array.from_buffers(
            pa.binary(), n_terms, [None, byte_offsets, pa.py_buffer(positions)]
        ),
        pa.ListArray.from_arrays(doc_list_offsets, doc_entries),
    ]
    return pa.record_batch(columns, schema=_INDEX_SCHEMA)


def _search_shard(shard: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    positions = np.frombuffer(b"".join(shard["postings"].to_pylist()), "<u4")
    postings = Postings(positions, shard["frequency"].to_numpy())
    term_ids = (
        pc.index_in(pc.list_flatten(phrases["terms"]), shard["term"])
        .fill_null(-1)
        .to_numpy()
    )
    phrase_lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    phrase_idx, first_pos, last_pos = postings.find(term_ids, phrase_lengths, slop).T

    sentinel_idx = pc.index(shard["term"], _DOCUMENT_START).as_py()
    doc_starts = postings.of(sentinel_idx)
    doc_idx, last_doc_idx = (
        np.searchsorted(doc_starts, pos, "right") - 1 for pos in (first_pos, last_pos)
    )
    documents = shard["documents"][sentinel_idx].values.take(doc_idx)
    matches = {
        **{name: documents.field(name) for name in DOCUMENT_KEY},
        "start": first_pos - doc_starts[doc_idx],
        "end": last_pos + 1 - doc_starts[doc_idx],
        "gaps": last_pos + 1 - first_pos - phrase_lengths[phrase_idx],
        "item_id": phrases["item_id"].take(phrase_idx),
    }
    return pa.table(matches).filter(pa.array(doc_idx == last_doc_idx))
