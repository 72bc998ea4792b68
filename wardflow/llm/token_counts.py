"""Vectorised token counting for byte-level BPE tokenizers.

The distinct pre-tokens of a batch are concatenated into one NumPy array. Each iteration applies the
lowest-ranked merge within every pre-token. Once no merge applies, a pre-token's symbol count is its token count.
The ``tokenizers`` library only normalises and pre-tokenizes, so its Unicode tables define what a letter is. Plain
Latin words take a fast path that bypasses the library, provided a probe confirms that both split them the same way.
"""

import json
import re
import string
from dataclasses import dataclass, replace
from itertools import chain, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import ByteLevel, PreTokenizer

from wardflow.llm.frames import with_text_columns
from wardflow.llm.ragged import lengths_to_offsets, row_sums, run_start_mask, unpack
from wardflow.llm.words import WHITE_SPACE, Words

_NO_MERGE = np.iinfo(np.int32).max
# Larger slices gain more from word deduplication. Texts that cannot be split into words first cost more per byte.
_SLICE_BYTES_BY_WORD = 4 << 20
_SLICE_BYTES_BY_TEXT = 1 << 20

# A plain word consists of ASCII or Latin-1 letters, followed by any punctuation except apostrophes.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MARKS = string.punctuation.replace("'", "")
_PLAIN_WORD_PATTERN = f"^[{_LETTERS}]*[{re.escape(_MARKS)}]*$"

# Byte-level tokenizers map visible bytes to themselves and the rest to code points starting at 256.
_INVISIBLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_UNICODE_TO_BYTE = dict(enumerate(_INVISIBLE_BYTES, start=256))


def with_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``, using a byte-level BPE tokenizer's JSON file.

    No BOS or EOS token is added, nothing is truncated, and a special token that appears in the text counts
    as one token. The file is read once, on the driver. No shuffle is required.

    Null or empty texts have zero tokens, and long texts are counted in full. Rows are counted independently, so
    duplicates are kept and empty input gives empty output. An existing ``n_tokens`` column is replaced; all
    other columns are preserved.
    """
    splitter, merges = load_tokenizer(tokenizer_file)
    slice_bytes = (
        _SLICE_BYTES_BY_WORD if splitter.drops_white_space else _SLICE_BYTES_BY_TEXT
    )
    return with_text_columns(
        docs,
        lambda texts: {"n_tokens": count_tokens(texts, splitter, merges)},
        "n_tokens bigint",
        slice_bytes,
    )


@dataclass(frozen=True)
class Splitter:
    """Preprocessing for BPE: special token matching, normalisation and pre-tokenization."""

    special_pattern: str
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    drops_white_space: bool = False
    splits_plainly: bool = False

    def probed(self) -> "Splitter":
        """Return a copy with the fast-path flags set by probing the tokenizer.

        Checks whether whitespace is only a separator and whether ``_split_plain_words`` matches the tokenizer
        on every supported character.
        """
        whitespace_splits = self.pre_tokens(
            [f"{space}a{space}b" for space in WHITE_SPACE.decode()]
        )
        words = [
            f"a{letter}{letter}{mark}!" for letter, mark in zip(_LETTERS, cycle(_MARKS))
        ]
        plain = list(
            map(
                list,
                zip(
                    *(part.to_pylist() for part in _split_plain_words(pa.array(words))),
                    strict=True,
                ),
            )
        )
        drops_white_space = all(tokens == [b"a", b"b"] for tokens in whitespace_splits)
        return replace(
            self,
            drops_white_space=drops_white_space,
            splits_plainly=self.pre_tokens(words) == plain,
        )

    def pre_tokens(self, chunks: list[str]) -> list[list[bytes]]:
        normalized = (
            map(self.normalizer.normalize_str, chunks) if self.normalizer else chunks
        )
        pre_tokenized = map(self.pre_tokenizer.pre_tokenize_str, normalized)
        return [[_as_bytes(piece) for piece, _ in pieces] for pieces in pre_tokenized]


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules. ``symbols[is_last, byte]`` is the initial symbol ID of a byte."""

    symbols: np.ndarray
    sorted_pairs: np.ndarray
    sorted_ranks: np.ndarray
    merged_by_rank: np.ndarray

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of symbols in each pre-token after applying all merges."""
        content, offsets = unpack(pa.chunked_array([pre_tokens]), np.uint8)
        counts = np.diff(offsets)
        active = np.flatnonzero(counts)
        lengths = counts[active]
        last_idx = offsets[active + 1] - 1
        symbols = self.symbols[0][content]
        symbols[last_idx] = self.symbols[1][content[last_idx]]
        # ranks[i] is the merge rank of symbols i and i + 1.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[last_idx] = _NO_MERGE

        while len(active):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.minimum.reduceat(ranks, starts)
            can_merge = min_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(
                    ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
                )
            )
            symbols[merge_idx] = self.merged_by_rank[ranks[merge_idx]]
            is_new = np.zeros(len(symbols), dtype=bool)
            is_new[merge_idx] = True
            keep = np.repeat(can_merge, lengths)
            keep[merge_idx + 1] = False

            counts[active] = lengths = lengths - np.add.reduceat(is_new, starts)
            active = active[can_merge]
            lengths = lengths[can_merge]
            symbols = symbols[keep]
            ranks = ranks[keep]
            new_idx = np.flatnonzero(is_new[keep])
            stale_idx = np.concatenate([new_idx - 1, new_idx])
            ranks[stale_idx] = self._ranks(
                symbols[stale_idx], symbols.take(stale_idx + 1, mode="wrap")
            )
            ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        return counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pair_keys(left, right)
        idx = np.searchsorted(self.sorted_pairs, pairs)
        return np.where(
            self.sorted_pairs[idx] == pairs, self.sorted_ranks[idx], _NO_MERGE
        )


def load_tokenizer(tokenizer_file: str) -> tuple[Splitter, MergeTable]:
    """Load a tokenizer from JSON. Raises ValueError if vectorised merging cannot reproduce its counts."""
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(options)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")

    vocabulary = model["vocab"]
    suffix = model["end_of_word_suffix"] or ""
    symbols = np.zeros((2, 256), np.int32)
    for character in ByteLevel.alphabet():
        symbols[:, ord(_as_bytes(character))] = (
            vocabulary[character],
            vocabulary[character + suffix],
        )
    rules = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in model["merges"]
    ]
    left, right, merged = np.array(rules, np.int32).reshape(-1, 3).T

    # Merging all occurrences of a pair in one iteration is only safe if it cannot create a lower-ranked pair.
    ranks = np.arange(len(rules))
    creation_ranks = np.full(max(vocabulary.values()) + 1, -1)
    np.maximum.at(creation_ranks, merged, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise ValueError(
            f"{tokenizer_file} ranks a merge before one that makes its parts"
        )

    pairs = np.append(_pair_keys(left, right), np.iinfo(np.int64).max)
    order = np.argsort(pairs).astype(np.int32)
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    splitter = Splitter(
        "|".join(map(re.escape, special_tokens)),
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    return splitter.probed(), MergeTable(symbols, pairs[order], order, merged)


def count_tokens(texts: pa.Array, splitter: Splitter, merges: MergeTable) -> np.ndarray:
    """Return the token count of each text in a batch."""
    texts = texts.fill_null("")
    if not splitter.special_pattern:
        return _count_ordinary_tokens(texts, splitter, merges)
    segments = pc.split_pattern_regex(texts, splitter.special_pattern)
    offsets = segments.offsets.to_numpy()
    return (
        row_sums(_count_ordinary_tokens(segments.flatten(), splitter, merges), offsets)
        + np.diff(offsets)
        - 1
    )


def _count_ordinary_tokens(
    texts: pa.Array, splitter: Splitter, merges: MergeTable
) -> np.ndarray:
    if not splitter.drops_white_space:
        return _count_chunk_tokens(texts, splitter, merges)
    words = Words.split(texts)
    encoded = words.strings().dictionary_encode()
    return row_sums(
        _count_chunk_tokens(encoded.dictionary, splitter, merges)[
            encoded.indices.to_numpy()
        ],
        words.offsets,
    )


def _count_chunk_tokens(
    chunks: pa.Array, splitter: Splitter, merges: MergeTable
) -> np.ndarray:
    is_plain = (
        pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        & splitter.splits_plainly
    )
    fallback = splitter.pre_tokens(chunks.filter(~is_plain).to_pylist())
    parts = [
        *_split_plain_words(chunks.filter(is_plain)),
        pa.array(chain.from_iterable(fallback), pa.large_binary()),
    ]
    chunk_idx = [
        *[np.flatnonzero(is_plain)] * 2,
        np.repeat(np.flatnonzero(~is_plain), list(map(len, fallback))),
    ]
    encoded = pa.concat_arrays(parts).dictionary_encode()
    counts = merges.count(encoded.dictionary)[encoded.indices.to_numpy()]
    return np.bincount(np.concatenate(chunk_idx), counts, len(chunks)).astype(np.int64)


def _split_plain_words(words: pa.Array) -> list[pa.Array]:
    """Split plain words into lowercased letters and trailing punctuation. Either part may be empty."""
    parts = pc.utf8_lower(pc.ascii_rtrim(words, _MARKS)), pc.utf8_ltrim(words, _LETTERS)
    return [part.cast(pa.large_binary()) for part in parts]


def _as_bytes(piece: str) -> bytes:
    return piece.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), starting from the left."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(run_start_mask(positions - index), index, 0)
    )
    return positions[(index - run_start) % 2 == 0]
