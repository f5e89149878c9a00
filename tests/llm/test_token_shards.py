import io
import os
import zlib
from collections import Counter
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    stored,
    with_conflicting_columns,
)
from tests.support import collect_rows
from yearbook.llm import tokenizing
from yearbook.llm.grammar import compress
from yearbook.llm.jobs import tokenised_documents
from yearbook.llm.token_shards import (
    TokenShard,
    get_default_tokenizer_path,
    read_token_shards,
    shard_bytes,
    write_token_shards,
)
from yearbook.llm.tokenizing import Encoder

TEXT_FRAGMENTS = [
    *"aZ.,!#×÷' \n\t\v1éİΣ\u0301\u00a0\x1c\0😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=200
)


@cache
def tokenizer_and_encoder(name="word_bpe_49k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def compute_reference_token_ids(text, *name):
    return [
        *tokenizer_and_encoder(*name)[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


def build_shard_bytes(ids):
    return shard_bytes(pa.array([7]), np.array([len(ids)]), ids)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@deterministic_settings
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=2), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_tokenizers_library(name, texts):
    ids, token_counts = tokenizer_and_encoder(name)[1].encode(pa.array(texts), 1)
    assert [part.tolist() for part in np.split(ids, np.cumsum(token_counts)[:-1])] == [
        compute_reference_token_ids(text, name) for text in texts
    ]


def test_encoder_evicts_cache_when_over_limit(monkeypatch):
    monkeypatch.setattr(tokenizing, "_MAX_KNOWN_IDS", 10)
    encoder = tokenizer_and_encoder()[1]
    assert encoder.works_by_piece
    for text in (prose(seed, 50) for seed in range(3)):
        assert encoder.encode(pa.array([text]), 1)[
            0
        ].tolist() == compute_reference_token_ids(text)
        assert 0 < len(encoder.known) <= 50


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 400)),
        max_size=8,
    ),
    st.data(),
)
def test_any_range_decodes_to_original_token_ids(runs, data):
    ids = np.array(
        [token for pattern, n_repeats in runs for token in pattern * n_repeats] + [1],
        np.uint32,
    )
    shard = TokenShard(io.BytesIO(build_shard_bytes(ids)))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(shard.read(start, stop), ids[start:stop])
    assert np.array_equal(shard.document(0), ids)


@pytest.mark.parametrize("vocabulary", [500, 200_000])
def test_repeated_sequences_compress_to_nested_rules(vocabulary):
    rng = np.random.default_rng(1)
    ids = np.concatenate(
        [rng.permutation(vocabulary), np.tile(rng.integers(vocabulary, size=300), 4000)]
    )
    grammar, symbols = compress(ids)
    assert len(symbols) < vocabulary + 10_000 and grammar.lengths.max() >= 300
    assert np.array_equal(
        grammar.lengths[len(grammar.terminals) :],
        grammar.lengths[grammar.rules].sum(axis=1),
    )
    assert np.array_equal(grammar.expand(symbols, 0, len(ids)), ids)


def test_range_read_does_not_require_entire_file():
    ids = np.random.default_rng(2).integers(300, size=200_000)
    shard = TokenShard(io.BytesIO(build_shard_bytes(ids)[:-100_000]))
    assert np.array_equal(shard.read(90_000, 90_500), ids[90_000:90_500])
    with pytest.raises(ValueError, match="cut off"):
        shard.document(0)


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, either_size):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        *(prose(seed, seed, 50) for seed in range(200)),
    ]
    rows = [
        *zip(range(150, -150, -1), texts),
        (None, "no id"),
        (3, "shared id"),
        (3, "shared id"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert (
        write_token_shards(
            docs, str(tmp_path), get_default_tokenizer_path(), shard_tokens=2000
        ).count()
        > 8
    )
    actual = read_token_shards(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )
    expected = Counter(
        (doc_id, np.array(compute_reference_token_ids(text), "<u4").tobytes())
        for doc_id, text in rows
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == expected


def test_empty_input(spark, tmp_path):
    assert (
        write_token_shards(
            documents(spark, []), str(tmp_path), get_default_tokenizer_path()
        ).collect()
        == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_sample_round_trips(spark, sample_dir, tmp_path):
    expected, start = [], 0
    for doc_id, text in sorted(stored(sample_dir, "documents", "doc_id", "text")):
        ids = np.array(compute_reference_token_ids(text), "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(collect_rows(tokenised_documents(spark, sample_dir, str(tmp_path))))
        == expected
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.tokens")) < 0.8 * 2 * start
    )
