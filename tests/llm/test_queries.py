"""Test full-corpus queries against their SQL statements or plain Python reference implementations."""

import hashlib
import struct

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA, collect_sorted_by_id
from tests.support import Result, make_arrow_table, assert_same_result, rows
from tillhouse.llm import queries
from tillhouse.statements import statement

QUERIES_WITH_SQL = [
    queries.minhash_near_dedup,
    queries.quality_cascade,
    queries.shared_line_dedup,
    queries.embedding_near_dedup,
]


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.01")


def sha256(content):
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    assert_same_result(
        Result.of(query(spark, folder)),
        Result.of_sql(connection, statement(query.__name__)),
    )


def test_tokens_match_reference_tokenizer(spark, folder, tokenizer):
    texts = (
        pq.read_table(f"{folder}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    token_ids = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert collect_sorted_by_id(
        queries.section_token_counts(spark, folder), "n_tokens"
    ) == list(map(len, token_ids))
    assert collect_sorted_by_id(
        queries.bpe_round_trip(spark, folder),
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
    ) == [
        (len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text.encode()))
        for text, ids in zip(texts, token_ids)
    ]


def test_scans_hash_basic_spans_and_list_all_spans(spark, tmp_path):
    # The credentials and addresses are fake.
    text = f"192.0.2.1 token={'ab' * 16} xoxb-made-up-token a [at] example.com b@example.com"
    pq.write_table(
        make_arrow_table(DOCUMENT_SCHEMA, [(1, text), (2, None)]),
        tmp_path / "documents.parquet",
    )
    assert rows(queries.secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            sha256(b"assign:10:48,hex:16:48"),
            "assign:10:48,hex:16:48,slack:49:67",
        ),
        (2, 0, 0, 0, sha256(b""), ""),
    ]
    assert rows(queries.personal_data_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            0,
            0,
            sha256(b"email:87:100,ip:0:9"),
            "email:68:86,email:87:100,ip:0:9",
        ),
        (2, 0, 0, 0, 0, sha256(b""), ""),
    ]
