"""Test that prefix encoding produces exactly the same token ids as applying the BPE merges."""

import os
import random
import struct
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_query_plan
from tillhouse.llm import bpe
from tillhouse.llm.prefix_encoder import PrefixEncoder
from tillhouse.llm.settings import tokenizer_path
from tillhouse.llm.vocabulary import Vocabulary

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\n\n",
    "\t",
    "'s",
    "'LL",
    "a",
    "aa",
    "the",
    "é",
    "0",
    "00",
    "=",
    "-",
    "😀",
]
FRAGMENTS += ["<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(tokenizer_path())


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=6), max_size=40).map("".join)
)
def test_encoding_matches_reference_and_round_trips(vocabulary, tokenizer, text):
    ids = vocabulary.encode(text)
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert vocabulary.decode(ids) == text


def test_encoding_matches_reference_across_unicode_planes(vocabulary, tokenizer):
    text = "".join(
        f" a{chr(codepoint)}'s"
        for codepoint in range(0, 0x40000, 37)
        if not 0xD800 <= codepoint <= 0xDFFF
    )
    assert (
        vocabulary.encode(text).tolist()
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_decoding_partial_utf8_sequences_matches_reference(vocabulary, tokenizer):
    for ids in np.random.default_rng(0).integers(0, 300, (200, 6)):
        assert vocabulary.decode(ids) == tokenizer.decode(
            ids.tolist(), skip_special_tokens=False
        )


def test_cache_overflow_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.vocabulary.CACHED_PIECES", 10)
    monkeypatch.setattr("tillhouse.llm.prefix_encoder.MOST_REMEMBERED", 50)
    text = generate_text(0, 300) * 2
    assert (
        Vocabulary.from_file(tokenizer_path()).encode(text).tolist()
        == tokenizer.encode(text).ids
    )


def merge_by_rank(piece: bytes, merges: list[tuple[bytes, bytes]]) -> list[bytes]:
    tokens = [bytes([byte]) for byte in piece]
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(zip(tokens, tokens[1:]))
        if pair in merges
    ]:
        _, i = min(candidates)
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return tokens


@pytest.mark.parametrize("seed", range(20))
def test_random_merges_with_ties_and_unreachable_tokens_match_brute_force(seed):
    rng = random.Random(seed)
    token_to_id = {bytes([byte]): byte for byte in range(256)}
    tokens = [b"a", b"b"]
    merges = []
    while len(merges) < 14:
        left, right = rng.choice(tokens), rng.choice(tokens)
        if left + right not in token_to_id and len(left + right) < 7:
            token_to_id[left + right] = len(token_to_id)
            tokens.append(left + right)
            merges.append((left, right))
    encoder = PrefixEncoder(
        token_to_id, [(token_to_id[left], token_to_id[right]) for left, right in merges]
    )
    for _ in range(60):
        piece = bytes(rng.choices(b"aab", k=rng.randint(0, 24)))
        assert encoder.encode(piece) == [
            token_to_id[token] for token in merge_by_rank(piece, merges)
        ]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_round_trip_without_shuffle(tokenizer, packed):
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(*EDGE_CASE_TEXTS)), tokenizer_path(), packed
    )
    decoded_df = bpe.decode(encoded_df, tokenizer_path())
    assert "Exchange" not in get_query_plan(decoded_df)
    for text, actual in zip(
        EDGE_CASE_TEXTS,
        collect_sorted_by_id(decoded_df, "token_ids", "n_tokens", "decoded", "_record"),
        strict=True,
    ):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert actual == (
            struct.pack(f"<{len(ids)}I", *ids) if packed else ids,
            len(ids),
            text or "",
            "mine",
        )


def test_decode_skips_null_and_unknown_ids():
    token_ids_df = make_df(
        "doc_id long, token_ids array<int>",
        (0, None),
        (1, [64, None, -1, 99_999, 65]),
        (2, []),
    )
    assert collect_sorted_by_id(
        bpe.decode(token_ids_df, tokenizer_path()), "decoded"
    ) == ["", "ab", ""]


def test_encode_preserves_duplicate_rows_and_handles_empty_input():
    assert (
        bpe.encode(
            make_df(DOCUMENT_SCHEMA, (None, "a"), (None, "a")), tokenizer_path()
        ).count()
        == 2
    )
    assert bpe.encode(documents(), tokenizer_path()).collect() == []


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )
