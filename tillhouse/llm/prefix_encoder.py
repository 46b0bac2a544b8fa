"""Linear-time BPE encoding by dynamic programming over the prefixes of a piece, without applying merges.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Of all tokens ending at a given position, exactly
one is therefore compatible with the last token of the preceding prefix, and it is the last token of the current one.
"""

from collections.abc import Callable
from functools import partial

UNMERGED = NO_TOKEN = -1
# Maximum number of cached states, transitions and pair compatibility checks before all caches are cleared.
MOST_REMEMBERED = 1_000_000


class PrefixEncoder:
    """BPE encoder built from `ids`, a map of byte strings to token ids, and `merges`, token id pairs in rank order.

    An automaton finds the tokens ending at each position. Its state is the longest suffix of the input so far that
    is a prefix of some token. States and pair compatibility checks are computed lazily and cached.
    """

    def __init__(self, ids: dict[bytes, int], merges: list[tuple[int, int]]):
        bytes_by_id = {token: token_bytes for token_bytes, token in ids.items()}
        self._merges = merges
        self._pair_ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._token_ranks = {ids[bytes([byte])]: UNMERGED for byte in range(256)}
        for rank, (left, right) in enumerate(merges):
            # Skip merges whose parts can never be adjacent, since the resulting token is unreachable.
            if (
                left in self._token_ranks
                and right in self._token_ranks
                and self._stay_apart(left, right, rank)
            ):
                self._token_ranks[ids[bytes_by_id[left] + bytes_by_id[right]]] = rank
        self._ids = {bytes_by_id[token]: token for token in self._token_ranks}
        self._lengths = {
            token: len(token_bytes) for token_bytes, token in self._ids.items()
        }
        self._beginnings = {
            token_bytes[:end]
            for token_bytes in self._ids
            for end in range(len(token_bytes) + 1)
        }
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        if self._remembered > MOST_REMEMBERED:
            self._forget()
        transitions, _ = self._states[b""]
        last_tokens = [NO_TOKEN]
        for byte in piece:
            transitions, matches = transitions[byte]
            for token, length, may_follow in matches:
                if may_follow[last_tokens[-length]]:
                    last_tokens.append(token)
                    break
        # Backtrack from the end, using the length of each prefix's last token to find the preceding prefix.
        ids, end = [], len(piece)
        while end:
            ids.append(last_tokens[end])
            end -= self._lengths[last_tokens[end]]
        return ids[::-1]

    def _forget(self) -> None:
        self._remembered = 0
        self._states = self._memo(self._state)
        self._may_follow = self._memo(
            lambda right: self._memo(partial(self._compatible, right=right))
        )

    def _memo(self, function: Callable) -> dict:
        def on_cache_miss(key):
            self._remembered += 1
            return function(key)

        return _MemoCache(on_cache_miss)

    def _state(self, suffix: bytes) -> tuple[dict, list[tuple[int, int, dict]]]:
        """Return the state's transitions by byte and the tokens that `suffix` ends with, longest first."""
        tokens = [
            self._ids[suffix[start:]]
            for start in range(len(suffix))
            if suffix[start:] in self._ids
        ]
        matches = [
            (token, self._lengths[token], self._may_follow[token]) for token in tokens
        ]
        return self._memo(partial(self._next_state, suffix)), matches

    def _next_state(self, suffix: bytes, byte: int) -> tuple:
        suffix += bytes([byte])
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        return self._states[suffix]

    def _compatible(self, left: int, right: int) -> bool:
        return left == NO_TOKEN or self._stay_apart(left, right, len(self._merges))

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge with a rank below `rank_limit` crosses the boundary between the two tokens.

        Undoing the tokens' merges in reverse order visits every pair that was ever adjacent at the boundary.
        Equal-rank merges apply left to right, so a boundary merge takes precedence over one inside the right token.
        """
        while self._pair_ranks.get((left, right), rank_limit) >= rank_limit:
            left_rank = self._token_ranks[left]
            right_rank = self._token_ranks[right]
            if left_rank > right_rank:
                left = self._merges[left_rank][1]
                rank_limit = left_rank
            elif right_rank != UNMERGED:
                right = self._merges[right_rank][0]
                rank_limit = right_rank + 1
            else:
                return True
        return False


class _MemoCache(dict):
    """Dict that memoizes a function. Cache hits avoid a function call, which keeps the inner loop fast."""

    def __init__(self, function: Callable):
        super().__init__()
        self._function = function

    def __missing__(self, key):
        value = self[key] = self._function(key)
        return value
