"""Batch byte-pair encoding (BPE) over a trie, without replaying merges.

Removing the last token of an encoding gives the encoding of the remaining prefix, so it is enough
to store the last token of each prefix. That token is the only one that ends at this position and is
compatible with (does not merge across the boundary with) the preceding token. This state depends
only on the prefix, so a depth-first traversal of a trie computes it once per shared prefix.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

# A trie node maps a symbol to a child node, or directly to a word if no other has that prefix.
Trie = dict[str, "Trie | str"]


class MergeRules:
    """BPE merge rules for a vocabulary. Words and tokens are strings with one character per symbol.

    Args:
        vocab: mapping from token id to token text.
        merges: (left, right, merged) token ids, in rank order.
    """

    def __init__(
        self, vocab: Mapping[int, str], merges: Sequence[tuple[int, int, int]]
    ):
        self._ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self._origins = {
            token: (-1, -1, -1) for token, text in vocab.items() if len(text) == 1
        }
        # Skip unreachable tokens, which earlier merges always prevent from forming.
        for rank, (left, right, merged) in enumerate(merges):
            if left in self._origins and right in self._origins:
                if self._stay_apart(left, right, rank):
                    self._origins[merged] = (rank, left, right)
        self._ids = {vocab[token]: token for token in self._origins}
        self._beginnings = {
            text[:end] for text in self._ids for end in range(len(text) + 1)
        }

    def encode_all(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return each word's token ids. Words must be distinct and not prefixes of one another."""
        is_compatible = cache(self._stay_apart)
        advance = cache(self._advance)
        encodings = {}
        # One state per depth of the current path: (last token, token length, extendable suffix).
        states = [(-1, 0, "")]
        stack = [(0, *branch) for branch in _build_trie(words).items()]
        while stack:
            depth, symbols, node = stack.pop()
            del states[depth + 1 :]
            is_word = isinstance(node, str)
            for symbol in node[depth:] if is_word else symbols:
                suffix, candidates = advance(states[depth][2] + symbol)
                depth += 1
                for token, length in candidates:
                    if length == depth or is_compatible(
                        states[depth - length][0], token
                    ):
                        break
                states.append((token, length, suffix))
            if is_word:
                encodings[node] = _backtrack_tokens(states)
            else:
                stack += [(depth, symbol, child) for symbol, child in node.items()]
        return encodings

    def _advance(self, suffix: str) -> tuple[str, list[tuple[int, int]]]:
        """Return the longest suffix that is a token prefix, and the tokens it ends with."""
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        suffixes = (suffix[start:] for start in range(len(suffix)))
        return suffix, [
            (self._ids[text], len(text)) for text in suffixes if text in self._ids
        ]

    def _stay_apart(self, left: int, right: int, rank_limit: float = math.inf) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the tokens' boundary.

        Undoes the tokens' own merges in reverse order to check every pair that was adjacent at the
        boundary. For merges of equal rank, the leftmost applies first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_end = self._origins[left]
            right_rank, right_start, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_end, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_start, right_rank + 1
            else:
                return True
        return False


def _build_trie(words: Iterable[str]) -> Trie:
    root: Trie = {}
    for word in words:
        node = root
        for depth, symbol in enumerate(word, 1):
            child = node.setdefault(symbol, word)
            if child is word:
                break
            if isinstance(child, str):
                child = node[symbol] = {child[depth]: child}
            node = child
    return root


def _backtrack_tokens(states: list[tuple[int, int, str]]) -> list[int]:
    tokens, depth = [], len(states) - 1
    while depth:
        token, length, _ = states[depth]
        tokens.append(token)
        depth -= length
    return tokens[::-1]
