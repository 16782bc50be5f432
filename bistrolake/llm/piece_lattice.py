"""Batched Viterbi segmentation that reuses computation across words with common prefixes.

In a unigram model, a transition's score is the score of its piece. A BPE model has merge ranks
instead of probabilities, but its output is the unique path on which every pair of adjacent pieces
re-encodes to the same two pieces (van Antwerpen and Neubeck, 2024). A BPE transition therefore
scores 0 if it is valid and negative infinity otherwise.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, lru_cache
from itertools import pairwise

_NEG_INF = -math.inf
# In a unigram model, an out-of-vocabulary character scores this far below the minimum piece score.
_UNKNOWN_PENALTY = 10.0
_CACHED_STEPS = 2**17


class PieceLattice:
    """Segmenter over a scored vocabulary. Out-of-vocabulary characters become their own pieces."""

    def __init__(self, scores: Mapping[str, float], is_bpe: bool) -> None:
        self._scores, self._is_bpe = scores, is_bpe
        self._prefixes = {piece[: n + 1] for piece in scores for n in range(len(piece))}

    def segment(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield `(word, pieces)` for each word, in sorted order.

        Sorting the words is equivalent to a depth-first traversal of their trie. `path` holds one
        state per node from the root down: the forward score, the last piece, and the earliest
        offset at which an incomplete piece may start. Only nodes past the shared prefix are added.
        """
        scores = self._scores
        prefixes = self._prefixes
        score_transition = self._step
        path = [(0.0, "", 0)]
        prev_word = ""
        has_unique_path = self._is_bpe
        for word in sorted(words):
            prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            min_start = path[-1][2]
            for end in range(prefix_len + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                best_score, best_piece = _NEG_INF, ""
                for start in range(min_start, end):
                    piece = word[start:end]
                    if piece in scores or start == end - 1:
                        forward_score, prev_piece, _ = path[start]
                        forward_score += score_transition(prev_piece, piece)
                        if forward_score > best_score:
                            best_score, best_piece = forward_score, piece
                            if has_unique_path:
                                break
                path.append((best_score, best_piece, min_start))

            pieces, end = [], len(word)
            while end:
                pieces.append(path[end][1])
                end -= len(pieces[-1])
            yield word, pieces[::-1]
            prev_word = word

    @cached_property
    def _step(self) -> Callable[[str, str], float]:
        """Transition scorer for `(prev_piece, piece)`; `prev_piece` is empty at a word's start."""
        scores = self._scores
        if not self._is_bpe:
            unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
            return lambda _, piece: scores.get(piece, unknown_score)
        get_merges = lru_cache(_CACHED_STEPS)(self._merges)

        @lru_cache(_CACHED_STEPS)
        def score_bpe_transition(prev_piece: str, piece: str) -> float:
            right = get_merges(piece)
            if right[-1][1] != piece:
                return _NEG_INF
            left = get_merges(prev_piece) if prev_piece else None
            i = 0
            j = 0
            while left:
                (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                    left[i],
                    right[j],
                )
                boundary_score = scores.get(left_symbol + right_symbol, _NEG_INF)
                if boundary_score > left_score and boundary_score >= right_score:
                    return _NEG_INF
                if left_score == right_score == _NEG_INF:
                    break
                i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
            return 0.0

        return score_bpe_transition

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return `(next merge score, first symbol, last symbol)` for each BPE stage of a piece."""
        symbols, stages = list(piece), []
        while True:
            pair_scores = [
                self._scores.get(a + b, _NEG_INF) for a, b in pairwise(symbols)
            ]
            best_score = max(pair_scores, default=_NEG_INF)
            stages.append((best_score, symbols[0], symbols[-1]))
            if best_score == _NEG_INF:
                return stages
            i = pair_scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
