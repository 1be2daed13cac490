"""Tests that byte-pair encoding and decoding match the ``tokenizers`` library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playledger.llm import bpe
from playledger.llm.tokenizer_files import LibraryEncoder, read_tokenizer
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, text


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    return read_tokenizer(request.param)


@pytest.fixture(scope="module")
def coders(definition):
    return (
        Tokenizer.from_str(definition),
        bpe.BytePairCodec(definition),
        LibraryEncoder(definition),
    )


def test_merges_leftmost_lowest_rank_pair_first():
    merges = {(1, 1): (1, 10), (1, 2): (0, 11), (10, 11): (2, 12)}
    assert bpe.merge_symbols([1, 1, 1], merges) == [10, 1]
    assert bpe.merge_symbols([1, 1, 2], merges) == [1, 11]
    assert bpe.merge_symbols([1, 1, 1, 2, 3], merges) == [12, 3]
    assert bpe.merge_symbols([], merges) == []


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text("aeinrst'Σ1!́ \n"), min_size=1, max_size=3))
def test_codec_matches_reference_tokenizer_on_arbitrary_text(coders, texts):
    tokenizer, codec, library_encoder = coders
    expected = [
        tokenizer.encode(doc_text, add_special_tokens=False).ids for doc_text in texts
    ]
    token_ids = codec.ids(pa.array(texts))
    assert (
        token_ids.to_pylist()
        == expected
        == library_encoder.encode(pa.array(texts)).to_arrow().to_pylist()
    )
    assert codec.texts(token_ids).to_pylist() == [
        tokenizer.decode(ids, False) for ids in expected
    ]


def test_round_trip_handles_edge_case_duplicate_and_long_rows(
    spark, definition, coders
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, text(1, 170_000)]),
        (None, "again"),
        (None, "again"),
    ]
    result = bpe.round_trip(make_corpus(spark, rows), definition).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert row.ids == coders[0].encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == coders[0].decode(row.ids, skip_special_tokens=False)


def test_byte_level_round_trip_is_lossless(spark):
    definition = read_tokenizer("byte_bpe_50k.json")
    encoded = bpe.encode(make_corpus(spark, enumerate(EDGE_CASE_TEXTS)), definition)
    decoded = [row.decoded for row in bpe.decode(encoded, definition).collect()]
    assert decoded == [doc_text or "" for doc_text in EDGE_CASE_TEXTS]


def test_null_and_unknown_ids_are_skipped(coders):
    sequences = pa.array([None, [], [None, -1, 0, 10**6]], pa.list_(pa.int32()))
    assert coders[1].texts(sequences).to_pylist() == ["", "", "!"]


def test_empty_input_returns_no_rows(spark):
    assert (
        bpe.round_trip(
            make_corpus(spark, []), read_tokenizer("word_bpe_49k.json")
        ).collect()
        == []
    )


def test_rejects_model_with_dropout(definition):
    config = json.loads(definition)
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.BytePairCodec(json.dumps(config))
