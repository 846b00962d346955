"""Byte-pair encoding (BPE) in linear time, without replaying merges (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*, meaning that
encoding the pair's concatenated text gives the same two tokens. The encoder greedily picks the longest token compatible
with the previous one and backtracks at dead ends. Each prefix has one valid encoding, so no dead end is visited twice.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import ahocorasick

from panelwright.session import register_module_by_value

register_module_by_value(__name__)

_NONE = -1
_MAX_CACHED_PAIRS = 500_000


class BacktrackingEncoder:
    """BPE encoder over single-character ``symbols``. Token ids are assigned to symbols first, then in merge order."""

    def __init__(self, symbols: Sequence[str], merges: Iterable[tuple[str, str]]):
        self.tokens = list(symbols)
        self._symbol_count = len(symbols)
        self._halves: list[tuple[int, int]] = [(_NONE, _NONE)] * len(symbols)
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {symbol: token_id for token_id, symbol in enumerate(symbols)}
        for left, right in merges:
            pair = vocab.get(left), vocab.get(right)
            # Skip merges of incompatible tokens, since BPE never applies them.
            if None not in pair and self._compatible(*pair):
                self._merged[pair] = vocab[left + right] = len(self.tokens)
                self.tokens.append(left + right)
                self._halves.append(pair)

        def find_longest_prefix(token: str) -> int:
            return next(
                (
                    vocab[token[:end]]
                    for end in range(len(token) - 1, 0, -1)
                    if token[:end] in vocab
                ),
                _NONE,
            )

        self._lengths = [len(token) for token in self.tokens]
        self._shorter = [find_longest_prefix(token) for token in self.tokens]
        self._known_pairs: dict[int, bool] = {}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_id in vocab.items():
            self._automaton.add_word(token, token_id)
        self._automaton.make_automaton()

    def _compatible(self, left: int, right: int) -> bool:
        """Undo merges at the token boundary, latest first, checking that no merge across it would take priority."""
        rank_limit = no_merge_rank = len(self.tokens)
        while self._merged.get((left, right), no_merge_rank) >= rank_limit:
            if left < self._symbol_count > right:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def encode(self, text: str) -> list[int]:
        """Encode ``text`` as token ids. It must contain only known symbols."""
        lengths = self._lengths
        prefix_ids = self._shorter
        pair_cache = self._known_pairs
        vocab_size = len(self.tokens)
        if len(pair_cache) > _MAX_CACHED_PAIRS:
            pair_cache.clear()
        longest_match = [_NONE] * (len(text) + 1)
        for last_index, token in self._automaton.iter(text):
            longest_match[last_index + 1 - lengths[token]] = token

        token_ids = []
        dead_ends = set()
        position = 0
        token = longest_match[0]
        while position < len(text):
            if token == _NONE:
                dead_ends.add(position)
                position -= lengths[token_ids[-1]]
                token = prefix_ids[token_ids.pop()]
                continue
            end = position + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and token_ids:
                pair_key = token_ids[-1] * vocab_size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._compatible(
                        token_ids[-1], token
                    )
            if is_valid:
                token_ids.append(token)
                position, token = end, longest_match[end]
            else:
                token = prefix_ids[token]
        return token_ids
