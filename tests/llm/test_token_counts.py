import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import sort_rows, documents, edge_case_rows
from wardflow.llm.jobs import TOKENIZER_NAME, document_token_counts
from wardflow.llm.token_counts import count_tokens, load_tokenizer, with_token_counts

EDGE_CASE_TEXTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'s",
    "'LL",
    "aaaa",
    "!!!",
    "ΟΔΟΣ",
    "İ",
    "12",
]
EDGE_CASE_TEXTS += [
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\xa0",
    "e",
    "\N{COMBINING ACUTE ACCENT}",
    "the",
    "ing",
    "</w>",
]
EDGE_CASE_TEXTS += ["한", "😀", "É", "ß", "×", "_", "."]


def reference_token_counts(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module", params=[TOKENIZER_NAME, "byte_bpe_50k.json"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def test_count_tokens_matches_reference_tokenizer(path):
    components = load_tokenizer(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(max_examples=300, deadline=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_TEXTS) | st.text(max_size=5), max_size=12
            ).map("".join),
            max_size=5,
        )
    )
    def assert_counts_match(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert (
            count_tokens(pa.array(["sliced off", *texts])[1:], *components).tolist()
            == expected
        )

    assert_counts_match()


def test_with_token_counts_handles_edge_cases_and_empty_input(spark, path):
    rows = [
        *edge_case_rows(),
        (1, "".join(random.Random(6).choices("etaoinshr", k=20_000))),
    ]
    expected = zip(
        [doc_id for doc_id, _ in rows],
        reference_token_counts(path, [text for _, text in rows]),
        strict=True,
    )
    counts_df = with_token_counts(documents(spark, rows), path)
    assert sort_rows(counts_df.select("doc_id", "n_tokens")) == sort_rows(expected)
    assert "with.dot" in counts_df.columns
    assert with_token_counts(documents(spark, []), path).collect() == []


def test_load_tokenizer_rejects_out_of_order_merges(path, tmp_path):
    tokenizer_config = json.loads(Path(path).read_text(encoding="utf-8"))
    tokenizer_config["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(tokenizer_config))
    with pytest.raises(ValueError, match="ranks a merge"):
        load_tokenizer(str(tmp_path / "reversed.json"))


def test_document_token_counts_matches_reference_tokenizer(spark, sample, sample_rows):
    ids, texts = zip(*sample_rows, strict=True)
    counts = reference_token_counts(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME), texts
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 2048)
        for doc_id, text, n in zip(ids, texts, counts, strict=True)
    ]
    assert sort_rows(document_token_counts(spark, sample)) == sort_rows(expected)
