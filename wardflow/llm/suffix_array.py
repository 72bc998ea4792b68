"""A word-level suffix array over one shard of documents."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardflow.llm.ragged import run_start_mask
from wardflow.llm.words import ALPHANUMERIC, Words


@dataclass(frozen=True)
class NumberedTexts:
    """Texts encoded as a single sequence of token ids that index into ``vocabulary``.

    Text ``t`` begins at ``starts[t]`` and ends with a unique negative sentinel, so matches cannot span texts.
    """

    vocabulary: pa.Array
    tokens: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "NumberedTexts":
        words = Words.split(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        text_indices = np.arange(len(texts))
        tokens = np.insert(
            encoded.indices.to_numpy(), words.offsets[1:], -1 - text_indices
        )
        return cls(
            encoded.dictionary, tokens, words.offsets[:-1] + text_indices, words.counts
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each token position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.starts, positions, side="right") - 1
        return text_indices, positions - self.starts[text_indices]

    def tokens_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the tokens with another vocabulary, using -1 for out-of-vocabulary words and sentinels."""
        token_ids = pc.index_in(self.vocabulary, vocabulary).fill_null(-1).to_numpy()
        return np.append(token_ids, -1)[np.maximum(self.tokens, -1)]


@dataclass(frozen=True)
class SuffixArray:
    tokens: np.ndarray
    suffixes: np.ndarray

    @classmethod
    def build(cls, tokens: np.ndarray) -> "SuffixArray":
        """Build the array by prefix doubling, re-sorting only tied suffixes. The last token must be unique."""
        suffixes = np.arange(len(tokens))
        ranks = np.empty(len(tokens), np.int64)
        tied = suffixes.copy()
        keys = tokens.astype(np.int64)
        prefix_length = 1
        while len(tied):
            order = np.argsort(keys)
            suffixes[tied] = sorted_suffixes = suffixes[tied[order]]
            is_run_start = run_start_mask(keys[order])
            ranks[sorted_suffixes] = np.maximum.accumulate(tied * is_run_start)
            still_tied = ~(is_run_start & np.roll(is_run_start, -1))
            tied = tied[still_tied]
            sorted_suffixes = sorted_suffixes[still_tied]
            keys = (
                ranks[sorted_suffixes] * len(tokens)
                + ranks[sorted_suffixes + prefix_length]
            )
            prefix_length *= 2
        return cls(tokens, suffixes)

    def search(
        self, pattern: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Binary-search for all suffixes of ``pattern`` at once, extending the matches by one word per step.

        Yields ``(length, starts, low, high)``: the pattern suffix at each start has a longest common prefix of
        ``length`` words with every suffix in ``suffixes[low:high]``. Negative tokens never match.
        """
        starts = np.flatnonzero(pattern >= 0)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.suffixes))
        length = 0
        while len(starts):
            targets = pattern[starts + length]
            next_low = self._first_not_below(targets, low, high, length)
            next_high = np.where(
                targets < 0,
                next_low,
                self._first_not_below(targets + 1, next_low, high, length),
            )
            for range_start, range_end in (
                ((low, next_low), (next_high, high)) if length else ()
            ):
                match_ended = range_start < range_end
                yield length, starts[match_ended], range_start[match_ended], range_end[
                    match_ended
                ]
            is_active = next_low < next_high
            starts = starts[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            length = length + 1

    def _first_not_below(
        self, targets: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self.tokens[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low
