from __future__ import annotations

import base64
import hashlib
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from trailhouse.llm import queries, tables
from trailhouse.llm.arrays import StringCache, binary_array, flatten_bytes
from trailhouse.llm.byte_pairs import BytePairTokenizer
from trailhouse.llm.pretokenize import slice_offsets
from trailhouse.llm.tokens import decode_documents, encode_documents

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def standard(ranks_file):
    lines = map(bytes.split, Path(ranks_file).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "standard",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


@pytest.fixture(scope="module")
def coder(ranks_file):
    return BytePairTokenizer.from_file(ranks_file)


@given(
    st.lists(
        st.text("'strevmldS \n\t\xa0\x1c1½.é漢😀", max_size=12), min_size=1, max_size=8
    )
)
@settings(max_examples=400, deadline=None)
def test_pretokenization_matches_reference_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts))
    expected = [
        match.encode()
        for text in texts
        for match in regex.findall(PRETOKENIZE_PATTERN, text)
    ]
    assert binary_array(data, slice_offsets(data, offsets)).to_pylist() == expected


@given(
    st.lists(
        st.text(max_size=40) | st.text("ab= ", max_size=200), min_size=1, max_size=5
    )
)
@settings(deadline=None)
def test_token_ids_match_tiktoken(coder, standard, texts):
    assert coder.encode(pa.array(texts))[
        0
    ].to_pylist() == standard.encode_ordinary_batch(texts, num_threads=1)


def test_unicode_classification_matches_tiktoken(coder, standard):
    text = "".join(
        f"{chr(codepoint)}'s"
        for codepoint in range(0x34000)
        if not 0xD800 <= codepoint < 0xE000
    )
    assert coder.encode(pa.array([text]))[0][0].as_py() == standard.encode_ordinary(
        text
    )


@pytest.mark.parametrize("ids", [[-1], [10**6], [None]])
def test_decode_rejects_out_of_vocabulary_ids(coder, ids):
    with pytest.raises(ValueError, match="vocabulary"):
        coder.decode(pa.array([ids], pa.list_(pa.int32())))


def test_full_cache_recomputes_uncached_values():
    cache_misses = []

    def compute_lengths(strings):
        cache_misses.extend(strings.to_pylist())
        return pa.array(map(len, strings.to_pylist()), pa.int8())

    cache = StringCache(compute_lengths, max_bytes=30)
    for _ in range(2):
        assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
        assert cache(pa.array(["c" * 40, "bb"])).to_pylist() == [40, 2]
    assert cache_misses == ["a", "bb", "c" * 40, "c" * 40]


def test_documents_round_trip_with_offsets(spark, ranks_file, standard):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        "<|endoftext|>",
        " " * 500 + "x",
    ]
    encoded_df = encode_documents(documents(spark, texts), ranks_file)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = standard.encode_ordinary(text or "")
        offsets = list(
            accumulate(map(len, standard.decode_tokens_bytes(ids)), initial=0)
        )
        expected.append((doc_id, ids, offsets[:-1], (text or "").encode()))
    decoded_df = decode_documents(encoded_df, ranks_file, keep_ids=True)
    assert_same_rows(
        decoded_df.select("doc_id", "token_ids", "token_offsets", "decoded"), expected
    )


def test_generated_document_digests_match_reference(spark, data_root, standard):
    expected = []
    for doc_id, text in (
        tables.documents(spark, f"{data_root}/sf0.001")
        .select("doc_id", "text")
        .collect()
    ):
        ids = standard.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(queries.token_round_trip(spark, f"{data_root}/sf0.001"), expected)
