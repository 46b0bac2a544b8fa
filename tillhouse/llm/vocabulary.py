"""Byte-level BPE vocabulary: load a tokenizer file, encode text and decode token ids."""

import json
import re
import struct
from collections.abc import Callable
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillhouse.llm.pieces import PreTokenizer, piece_splitter
from tillhouse.llm.prefix_encoder import PrefixEncoder

TOKEN_ID_DTYPE = np.dtype("<u4")

# Bytes that map to their own code point in a tokenizer file. The rest map to code points from U+0100 upward.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

CACHED_PIECES = 600_000
MAX_CACHED_PIECE_LENGTH = 40


class Vocabulary:
    """A BPE vocabulary: token bytes indexed by id, merge pairs in rank order, and special tokens."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int]],
        special: dict[str, int],
        splitter: PreTokenizer,
    ):
        self.tokens = tokens
        self.merges = merges
        self.special = special
        self.splitter = splitter

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a Hugging Face `tokenizers` JSON file. Raises ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config, path)
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_decoder = {0x100 + index: byte for index, byte in enumerate(non_printable)}
        ids = config["model"]["vocab"]
        special = {token["content"]: token["id"] for token in config["added_tokens"]}
        bytes_by_id = {
            ids[token]: token.translate(byte_decoder).encode("latin-1")
            for token in ids
            if token not in special
        }
        bytes_by_id |= {
            token_id: content.encode() for content, token_id in special.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        tokens = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return cls(
            tokens,
            [(ids[left], ids[right]) for left, right in pairs],
            special,
            piece_splitter(),
        )

    def __reduce__(self):
        """Pickle only the vocabulary definition; each worker builds its own automaton and cache."""
        return Vocabulary, (self.tokens, self.merges, self.special, self.splitter)

    def encode(self, text: str) -> np.ndarray:
        """Encode `text` as token ids. Special tokens that appear in the text map to their own ids."""
        packed, cache = [], _get_piece_cache(self)
        for index, part in enumerate(self._special_token.split(text)):
            if index % 2:
                packed.append(struct.pack("<I", self.special[part]))
            else:
                packed.extend(map(cache.__getitem__, self.splitter.split(part)))
        return np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE)

    def decode(self, ids: np.ndarray) -> str:
        """Decode `ids` to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        token_bytes = self._spellings.take(ids[(ids >= 0) & (ids < len(self.tokens))])
        content = token_bytes.buffers()[2].slice(0, token_bytes.total_values_length)
        return content.to_pybytes().decode(errors="replace")

    @cached_property
    def byte_lengths(self) -> np.ndarray:
        return np.array([len(token) for token in self.tokens])

    @cached_property
    def _spellings(self) -> pa.BinaryArray:
        return pa.array(self.tokens, pa.binary())

    @cached_property
    def _special_token(self) -> re.Pattern:
        longest_first = sorted(self.special, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")


class _PieceCache(dict):
    """Cache of packed token ids for short pieces. Evicts the newer half when full, since common pieces appear early."""

    def __init__(self, encode: Callable[[bytes], list[int]]):
        super().__init__()
        self._encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= MAX_CACHED_PIECE_LENGTH:
            if len(self) >= CACHED_PIECES:
                for _ in range(CACHED_PIECES // 2):
                    self.popitem()
            self[piece] = packed
        return packed


@lru_cache(maxsize=1)
def _get_piece_cache(vocabulary: Vocabulary) -> _PieceCache:
    """Return the piece cache for `vocabulary`. Only the latest is retained, since workers are reused across jobs."""
    special_ids = set(vocabulary.special.values())
    regular_tokens = {
        token: token_id
        for token_id, token in enumerate(vocabulary.tokens)
        if token_id not in special_ids
    }
    return _PieceCache(PrefixEncoder(regular_tokens, vocabulary.merges).encode)


def _check_supported(config: dict, path: str) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
