"""A document-partitioned inverted trigram index.

Each index row is a *segment*: a batch of consecutive documents and, for each trigram, a posting list of the positions
of the documents containing it. Postings are co-located with their texts, so building and searching need no shuffle,
and even a common trigram's posting list is bounded by the segment size. The index is an ordinary DataFrame that can
be written out and read back.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    array_union,
    coalesce,
    col,
    inline,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)

from tillhouse.llm.columns import let, text_or_empty
from tillhouse.llm.tasks import ship_package, iter_slices
from tillhouse.llm.trigram_queries import MATCH_ALL, AllOf, Query

DOCS_PER_SEGMENT = 256
SEGMENT_SCHEMA = (
    "documents array<struct<doc_id long, text string>>, postings map<int, array<int>>"
)
TRIGRAM_SPACE_SIZE = 1 << 24


def build_index(docs: DataFrame, trigrams: Collection[int] | None = None) -> DataFrame:
    """Index each row's `doc_id` and full `text`, treating null text as empty.

    A full index supports any query. Restricting it to `trigrams` is much cheaper, but supports only queries
    composed of those trigrams.
    """
    ship_package(docs.sparkSession)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigram_mask = np.zeros(TRIGRAM_SPACE_SIZE, bool)
        trigram_mask[slice(None) if trigrams is None else list(trigrams)] = True
        for batch in batches:
            for offset in range(0, len(batch), DOCS_PER_SEGMENT):
                for chunk in iter_slices(batch.slice(offset, DOCS_PER_SEGMENT)):
                    documents = pa.ListArray.from_arrays(
                        [0, len(chunk)], chunk.to_struct_array()
                    )
                    yield pa.record_batch(
                        {
                            "documents": documents,
                            "postings": _build_postings(chunk["text"], trigram_mask),
                        }
                    )

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(build_segments, SEGMENT_SCHEMA)


def _build_postings(texts: pa.Array, trigram_mask: np.ndarray) -> pa.MapArray:
    entries = []
    for position, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        byte_values = np.frombuffer(text.lower(), np.uint8).astype(np.intp)
        doc_trigrams = byte_values[:-2] << 16 | byte_values[1:-1] << 8 | byte_values[2:]
        entries.append(
            np.unique(doc_trigrams[trigram_mask[doc_trigrams]]) * DOCS_PER_SEGMENT
            + position
        )
    trigrams, positions = np.divmod(np.sort(np.concatenate(entries)), DOCS_PER_SEGMENT)
    keys, offsets = np.unique(trigrams, return_index=True)
    postings = pa.ListArray.from_arrays(
        pa.array(np.append(offsets, len(positions)), pa.int32()),
        pa.array(positions, pa.int32()),
    )
    return pa.MapArray.from_arrays([0, len(keys)], pa.array(keys, pa.int32()), postings)


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return every document's `doc_id` and `text`, with the names of its matching queries in `candidate_for`."""

    def match_queries(hits: Column, position: Column) -> Column:
        names = [
            when(array_contains(hits[query_idx], position), name)
            for query_idx, name in enumerate(queries)
        ]
        return array_compact(array(*names).cast("array<string>"))

    def tag_candidates(hits: Column) -> Column:
        return transform(
            "documents",
            lambda doc, position: doc.withField(
                "candidate_for", match_queries(hits, position)
            ),
        )

    return index.select(
        inline(let(array(*map(_matching_positions, queries.values())), tag_candidates))
    )


def _matching_positions(query: Query) -> Column:
    """Return the positions of the documents in a segment that satisfy the query."""
    if query == MATCH_ALL:
        return sequence(lit(0), size("documents") - 1)
    if isinstance(query, int):
        return coalesce(
            try_element_at("postings", lit(query)), array().cast("array<int>")
        )
    return reduce(
        array_intersect if isinstance(query, AllOf) else array_union,
        map(_matching_positions, query.parts),
    )
