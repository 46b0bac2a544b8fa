"""Reversible line-level deduplication across documents.

A `LineIndex` tracks the exact document frequency of each line and stores the frequent lines in sharded cuckoo
filters. Documents can be inserted and deleted at any time. Source texts are never modified, so a line that falls
back below the frequency threshold is restored by the next `dedup`.

Lines are split on line feeds and compared by a normalized key: leading and trailing ASCII whitespace is stripped
and A-Z is lowercased. Empty keys are never counted or dropped. A key is stored as the first 128 bits of its SHA-256.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    select_keyed_texts,
    let,
    text_or_empty,
    with_struct_fields,
    join_as_struct,
)
from tillhouse.llm.cuckoo import CuckooFilter, FilterFullError, ShardedFilters
from tillhouse.llm.tasks import make_batch_udf, make_scalar_udf
from tillhouse.operators.joins import lookup_join
from tillhouse.session import SHUFFLE_PARTITIONS
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize, materialize_and_measure

LINE_KEY = ("key_high", "key_low")
TABLE_SCHEMAS = {
    "documents": "doc_id long, text_hash long, times long",
    "counts": "key_high long, key_low long, n_docs long",
    "frequent": "key_high long, key_low long",
    "filters": "shard long, content binary",
}
MAX_BROADCAST_BYTES = 64 << 20
MIN_SHARDS = 256


@dataclass(frozen=True)
class LineIndex:
    """Immutable snapshot of the index. Updates return a new snapshot and leave this one valid.

    `documents` and `counts` are append-only logs: updates append signed deltas, and only `save` compacts them.
    `frequent` holds the keys found in at least `min_docs` documents, and `filters` stores the same keys as one
    filter per shard. A task loads all frequent keys of a shard, so choose `shards` to limit each to a few million.
    """

    min_docs: int
    shards: int
    documents: DataFrame
    counts: DataFrame
    frequent: DataFrame
    filters: DataFrame

    @classmethod
    def empty(
        cls, spark: SparkSession, min_docs: int = 10, shards: int | None = None
    ) -> "LineIndex":
        """Create an empty index.

        To scale with the job, `shards` defaults to the number of shuffle partitions, with a minimum of `MIN_SHARDS`.
        """
        if min_docs < 1:
            raise ValueError("A frequent line must be in at least one document")
        shards = shards or max(MIN_SHARDS, int(spark.conf.get(SHUFFLE_PARTITIONS)))
        tables = {
            name: spark.createDataFrame([], schema).limit(0)
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(min_docs, shards, **tables)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LineIndex":
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in TABLE_SCHEMAS.items()
        }
        return cls(**files.read_json(spark, f"{path}/settings.json"), **tables)

    def save(self, path: str) -> None:
        """Write this snapshot to a new directory. Settings are written last, so a partial write cannot be loaded."""
        compacted = replace(
            self, documents=self._members(), counts=self.reference_counts()
        )
        for name in TABLE_SCHEMAS:
            getattr(compacted, name).write.parquet(f"{path}/{name}")
        settings = {"min_docs": self.min_docs, "shards": self.shards}
        files.create_json(self.counts.sparkSession, f"{path}/settings.json", settings)

    def reference_counts(self) -> DataFrame:
        """Return every key found in at least one document, with its document frequency `n_docs`."""
        return _sum_net_counts(self.counts, LINE_KEY, "n_docs")

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Add the lines of `docs` to the index. Idempotent for documents with the same id and text."""
        return self._change(
            lookup_join(
                _compute_line_keys(docs),
                self._members(),
                DOCUMENT_KEY,
                "left_anti",
                match_nulls=True,
            ),
            1,
        )

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Remove the lines of `docs` from the index, matching on id and text. Unindexed documents are ignored."""
        return self._change(
            lookup_join(
                _compute_line_keys(docs),
                self._members(),
                DOCUMENT_KEY,
                "left_semi",
                match_nulls=True,
            ),
            -1,
        )

    def dedup(
        self, docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Drop frequent lines from each `text`, and add `n_lines` (the original line count) and `n_dropped`.

        A null or empty text counts as one empty line and is returned as an empty string. All rows are kept, even if
        no lines remain. Other columns are preserved, but existing `n_lines` and `n_dropped` columns are overwritten.
        """
        joined, match_col = join_as_struct(
            docs, self._frequent_lines(docs, broadcast_bytes), document_key(), "left"
        )
        return with_struct_fields(
            joined, _remove_lines(col(match_col)["dropped"])
        ).drop(match_col)

    def clean(
        self, docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Like `dedup`, but adds no columns and leaves texts without frequent lines unchanged, including nulls."""
        joined, match_col = join_as_struct(
            docs, self._frequent_lines(docs, broadcast_bytes), document_key(), "left"
        )
        cleaned_text = when(
            isnotnull(match_col), _remove_lines(col(match_col)["dropped"])["text"]
        )
        return joined.withColumn("text", coalesce(cleaned_text, "text")).drop(match_col)

    def _members(self) -> DataFrame:
        return _sum_net_counts(self.documents, DOCUMENT_KEY, "times")

    def _shard(self) -> Column:
        return pmod("key_high", lit(self.shards)).alias("shard")

    def _change(self, line_keys: DataFrame, sign: int) -> "LineIndex":
        batch = materialize(line_keys.dropDuplicates(list(DOCUMENT_KEY)))
        exploded_keys = batch.select(inline(arrays_zip(*LINE_KEY)))
        deltas = materialize(
            exploded_keys.groupBy(*LINE_KEY).agg((count("*") * sign).alias("n_docs"))
        )

        prior_counts = _sum_net_counts(
            self.counts.join(deltas, list(LINE_KEY), "left_semi"), LINE_KEY, "n_docs"
        )
        joined = deltas.join(
            prior_counts.withColumnRenamed("n_docs", "before"), list(LINE_KEY), "left"
        ).fillna(0)
        crosses_threshold = (col("before") >= self.min_docs) != (
            col("before") + col("n_docs") >= self.min_docs
        )
        changed_keys = materialize(joined.filter(crosses_threshold).select(*LINE_KEY))
        frequent = (
            self.frequent.union(changed_keys)
            if sign > 0
            else materialize(self.frequent.subtract(changed_keys))
        )
        return replace(
            self,
            documents=self.documents.union(batch.select(*DOCUMENT_KEY, lit(sign))),
            counts=self.counts.union(deltas),
            frequent=frequent,
            filters=self._updated_filters(changed_keys, frequent, sign),
        )

    def _updated_filters(
        self, changed_keys: DataFrame, frequent: DataFrame, sign: int
    ) -> DataFrame:
        """Insert or delete `changed_keys`. A missing or full filter is built from its shard's `frequent` keys."""

        def update_shard(shard: tuple, keys: pa.Table, stored: pa.Table) -> pa.Table:
            content = stored["content"][0].as_py() if len(stored) else None
            return _filter_row(
                shard,
                content
                and _update_filter(content, sorted(keys["key_low"].to_pylist()), sign),
            )

        def build_shard(shard: tuple, keys: pa.Table) -> pa.Table:
            return _filter_row(
                shard, CuckooFilter.of(sorted(keys["key_low"].to_pylist())).to_bytes()
            )

        changes = (
            changed_keys.select(self._shard(), "key_low")
            .groupBy("shard")
            .cogroup(self.filters.groupBy("shard"))
        )
        updated, metrics = materialize_and_measure(
            changes.applyInArrow(update_shard, TABLE_SCHEMAS["filters"]),
            unbuilt=count_if(isnull("content")),
        )
        if not metrics["unbuilt"]:
            return updated
        keys = frequent.select(self._shard(), "key_low").join(
            updated.filter(isnull("content")), "shard", "left_semi"
        )
        rebuilt = keys.groupBy("shard").applyInArrow(
            build_shard, TABLE_SCHEMAS["filters"]
        )
        return materialize(updated.dropna().union(rebuilt))

    def _probe_filters(self, broadcast_bytes: int) -> ShardedFilters:
        """Collect the filters that fit within `broadcast_bytes`, smallest first."""
        sizes = self.filters.select(length("content"), "shard").collect()
        selected_shards = list(
            _select_shards_within_budget(sorted(map(tuple, sizes)), broadcast_bytes)
        )
        contents = dict(
            self.filters.filter(col("shard").isin(selected_shards)).collect()
        )
        empty_shards = set(range(self.shards)) - {shard for _, shard in sizes}
        return ShardedFilters(
            self.shards,
            contents | dict.fromkeys(empty_shards, CuckooFilter.of([]).to_bytes()),
        )

    def _frequent_lines(self, docs: DataFrame, broadcast_bytes: int) -> DataFrame:
        """Return the line numbers to remove, as `dropped`, for each document with frequent lines.

        The broadcast filters rule out most lines map-side. The remaining candidates, including all lines of shards
        whose filters did not fit in the broadcast, are verified by a join against the exact keys.
        """
        spark, shards = docs.sparkSession, self.shards
        filters = spark.sparkContext.broadcast(self._probe_filters(broadcast_bytes))

        def find_candidate_lines(texts: list[bytes | None]) -> list[list[tuple]]:
            lines = [
                (doc_idx, *line)
                for doc_idx, text in enumerate(texts)
                for line in _hash_lines(text)
            ]
            high, low = _split_digests([digest for _, _, digest in lines])
            candidates_by_doc = [[] for _ in texts]
            for hit in np.flatnonzero(filters.value.may_hold(high % shards, low)):
                doc_idx, line_number, _ = lines[hit]
                candidates_by_doc[doc_idx].append((line_number, high[hit], low[hit]))
            return candidates_by_doc

        probe_udf = make_batch_udf(
            spark,
            find_candidate_lines,
            "array<struct<line int, key_high long, key_low long>>",
        )
        candidates = select_keyed_texts(docs).select(
            *DOCUMENT_KEY, inline(probe_udf(col("text").cast("binary")))
        )
        confirmed = lookup_join(candidates, self.frequent, LINE_KEY, "left_semi")
        return materialize(
            confirmed.groupBy(*DOCUMENT_KEY).agg(collect_set("line").alias("dropped"))
        )


def dedup_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Run `LineIndex.dedup` with an index built from `docs` alone."""
    return LineIndex.empty(docs.sparkSession, min_docs).insert(docs).dedup(docs)


def _hash_lines(text: bytes | None) -> Iterator[tuple[int, bytes]]:
    """Yield the line number and key digest of each non-blank line.

    On bytes, `lower` only affects A-Z and `strip` only removes ASCII whitespace.
    """
    for line_number, line in enumerate((text or b"").lower().split(b"\n")):
        if key := line.strip():
            yield line_number, hashlib.sha256(key).digest()[:16]


def _split_digests(digests: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    halves = np.frombuffer(b"".join(digests), "<i8")
    return halves[0::2], halves[1::2]


def _compute_line_keys(docs: DataFrame) -> DataFrame:
    """Return each document's distinct line keys as parallel `key_high` and `key_low` arrays."""

    def get_distinct_keys(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
        return _split_digests(sorted({digest for _, digest in _hash_lines(text)}))

    keys_udf = make_scalar_udf(
        docs.sparkSession,
        get_distinct_keys,
        "key_high array<long>, key_low array<long>",
    )
    return with_struct_fields(
        select_keyed_texts(docs), keys_udf(col("text").cast("binary"))
    ).drop("text")


def _sum_net_counts(
    deltas: DataFrame, keys: tuple[str, ...], count_col: str
) -> DataFrame:
    return (
        deltas.groupBy(*keys)
        .agg(F.sum(count_col).alias(count_col))
        .filter(col(count_col) > 0)
    )


def _update_filter(content: bytes, keys: list[int], sign: int) -> bytes | None:
    """Return the serialized filter with `keys` inserted or deleted, or None if it runs out of capacity."""
    cuckoo_filter = CuckooFilter(content)
    apply_change = cuckoo_filter.insert if sign > 0 else cuckoo_filter.delete
    try:
        for key in keys:
            apply_change(key)
    except FilterFullError:
        return None
    return cuckoo_filter.to_bytes()


def _filter_row(shard: tuple, content: bytes | None) -> pa.Table:
    return pa.table(
        {"shard": [shard[0].as_py()], "content": pa.array([content], pa.binary())}
    )


def _select_shards_within_budget(
    shard_sizes: list[tuple[int, int]], budget: int
) -> Iterator[int]:
    for size, shard in shard_sizes:
        budget -= size
        if budget >= 0:
            yield shard


def _remove_lines(dropped: Column) -> Column:
    dropped_indices = coalesce(dropped, array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), dropped_indices
        )
        return struct(
            concat_ws(
                "\n", transform(retained_indices, lambda idx: get(lines, idx))
            ).alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(dropped_indices).cast("long").alias("n_dropped"),
        )

    return let(split(text_or_empty(), "\n"), build_result)
