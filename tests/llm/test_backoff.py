import math
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows
from yearbook.llm.backoff import (
    BLOCK_BYTES,
    KEY_BITS,
    MAX_FANOUT,
    _Route,
    score_documents,
)
from yearbook.llm.jobs import backoff_scores
from yearbook.llm.jobs_sql import BACKOFF_SCORES

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(prose(seed, seed * 3, 20 + seed) for seed in range(60)),
    prose(1, 60_000, 90),
]
ROWS = [*enumerate(TEXTS), (None, "wa wb WC"), (30, "shared id"), (30, "shared id")]


def count_ngrams(text, order):
    words = split_words(lower_ascii(text))
    return Counter(
        tuple(words[end - n : end])
        for end in range(1, len(words) + 1)
        for n in range(min(end, order) + 1)
    )


def compute_reference_scores(rows, corpus, order, leave_out):
    corpus_counts = Counter()
    for _, text in corpus:
        corpus_counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        held_out = count_ngrams(text, order) if leave_out else Counter()

        def score_ngram(ngram):
            if not ngram:
                return 1 / max(1, corpus_counts[()] - held_out[()]), 0
            if corpus_counts[ngram] > held_out[ngram]:
                return (corpus_counts[ngram] - held_out[ngram]) / (
                    corpus_counts[ngram[:-1]] - held_out[ngram[:-1]]
                ), 0
            lower_order_score, n_backoffs = score_ngram(ngram[1:])
            return 0.4 * lower_order_score, n_backoffs + 1

        words = split_words(lower_ascii(text))
        scores = [
            score_ngram(tuple(words[max(0, end - order) : end]))
            for end in range(1, len(words) + 1)
        ]
        log10_score = math.fsum(math.log10(score) for score, _ in scores)
        n_unknown = sum(corpus_counts[word,] == held_out[word,] for word in words)
        perplexity = 10 ** (-log10_score / len(words)) if words else None
        yield doc_id, len(words), sum(
            n_backoffs for _, n_backoffs in scores
        ), n_unknown, log10_score, perplexity


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(3, 2**20), (3, 9000), (1, 9000), (5, 50_000)]
)
def test_leave_one_out_scores_match_reference(spark, order, block_bytes):
    scores = score_documents(
        with_conflicting_columns(documents(spark, ROWS)),
        order=order,
        block_bytes=block_bytes,
    )
    assert_same_rows(
        collect_rows(scores),
        compute_reference_scores(ROWS, ROWS, order, leave_out=True),
    )


@pytest.mark.parametrize("corpus", [ROWS[20:40], []], ids=["some", "none"])
def test_scores_with_separate_training_corpus_match_reference(spark, corpus):
    scores = score_documents(
        documents(spark, ROWS), documents(spark, corpus), block_bytes=20_000
    )
    assert_same_rows(
        collect_rows(scores), compute_reference_scores(ROWS, corpus, 3, leave_out=False)
    )


@pytest.mark.parametrize("leave_out", [True, False])
def test_multi_hop_aggregation_matches_reference(spark, leave_out):
    corpus = ROWS if leave_out else ROWS[20:40]
    training_df = None if leave_out else documents(spark, corpus)
    scores = score_documents(
        documents(spark, ROWS), training_df, block_bytes=12_000, max_fan=3
    )
    assert_same_rows(
        collect_rows(scores), compute_reference_scores(ROWS, corpus, 3, leave_out)
    )


@pytest.mark.parametrize(
    ("corpus_bytes", "hops"), [(1, 1), (10**10, 1), (10**12, 2), (10**14, 3)]
)
def test_fan_in_stays_bounded_as_corpus_grows(corpus_bytes, hops):
    n_blocks = math.ceil(corpus_bytes / BLOCK_BYTES)
    route = _Route.shortest(n_blocks, MAX_FANOUT)
    assert (
        route.hops == hops and route.fan <= MAX_FANOUT and route.fan**hops >= n_blocks
    )
    assert route.fan * route.part_width(1) >= 2**KEY_BITS


def test_score_matches_manual_calculation(spark):
    scores = score_documents(
        documents(spark, [(1, "a b c z")]),
        documents(spark, [(2, "a b d"), (3, "A c b c")]),
    )
    expected = math.log10(2 / 7 * 1 / 2 * (0.4 * 1 / 2) * (0.4**3 / 7))
    assert collect_rows(scores, "n_backoffs", "n_unknown", "log10_score") == [
        (4, 1, pytest.approx(expected))
    ]


def test_empty_input(spark):
    assert score_documents(documents(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(backoff_scores(spark, sample_dir), BACKOFF_SCORES, sample_dir)
