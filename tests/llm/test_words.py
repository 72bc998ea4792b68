import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import ascii_lower, split_words
from wardflow.llm.ragged import iter_bounded_slices, pack, unpack
from wardflow.llm.words import ALPHANUMERIC, CASELESS, VERBATIM, Words, hash_windows

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAb1_é\x00\xa0 \t\n", max_size=40) | st.text(), max_size=6
)


@given(TEXTS_STRATEGY)
def test_split_matches_regex_reference(texts):
    expected = {
        VERBATIM: [split_words(text) for text in texts],
        CASELESS: [split_words(ascii_lower(text)) for text in texts],
        ALPHANUMERIC: [
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
            for text in texts
        ],
    }
    for alphabet, expected_words in expected.items():
        words = Words.split(pa.array(["sliced off", *texts], pa.string())[1:], alphabet)
        assert (
            pa.ListArray.from_arrays(words.offsets, words.strings()).to_pylist()
            == expected_words
        )


@given(
    st.lists(
        st.lists(
            st.sampled_from(["aaaaaaaa", "bbbbbbbb", "a", "\x00"]),
            min_size=1,
            max_size=4,
        ).map("".join)
    )
)
def test_word_hashes_match_only_for_equal_words(words):
    hashes = Words.split(pa.array([" ".join(words)])).hashes().tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


@given(st.lists(st.integers(0, 1), max_size=80), st.integers(1, 12))
def test_window_hashes_match_only_for_equal_windows(words, window_size):
    windows = [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]
    hashes = hash_windows(np.array(words, np.uint64), window_size).tolist()
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_unpack_handles_sliced_and_chunked_arrays():
    packed = pack(np.arange(6, dtype=np.int32), np.array([0, 2, 2, 5, 6]))
    values, offsets = unpack(pa.chunked_array([packed[2:], packed[:2]]), np.int32)
    assert (values.tolist(), offsets.tolist()) == ([2, 3, 4, 5, 0, 1], [0, 3, 4, 6, 6])


def test_oversized_row_gets_its_own_slice():
    assert list(iter_bounded_slices(np.array([2, 3, 9, 0, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
