"""Tests for the Katz backoff model against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from playtally.llm import katz, queries, token_ids
from playtally.llm.packets import ReceivedPackets
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_rows,
)

START, END = "start", "end"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.following = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.ngrams(text)):
            for offset in range(order):
                self.following[ngram[offset:-1]][ngram[-1]] += 1
        self.having = Counter(
            (len(context), count)
            for context, counts in self.following.items()
            for count in counts.values()
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def ngrams(self, text: str | None) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(padded[n:] for n in range(self.order))))

    def discount(self, context_len: int, count: int) -> float:
        singletons = self.having[context_len, 1]
        cutoff_mass = 6 * self.having[context_len, 6]
        if count > 5 or cutoff_mass >= singletons:
            return 1
        good_turing_ratio = (
            (count + 1)
            * self.having[context_len, count + 1]
            / (count * self.having[context_len, count])
        )
        discount = (
            round(
                (good_turing_ratio - cutoff_mass / singletons)
                / (1 - cutoff_mass / singletons)
                * katz.ONE
            )
            / katz.ONE
        )
        return discount if 0 < discount < 1 else 1

    def seen(self, context: tuple) -> dict:
        counts = self.following[context]
        discounted = {
            word: n * self.discount(len(context), n) for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        return {word: mass / total for word, mass in discounted.items()}

    def weight(self, context: tuple) -> float:
        seen_probs = self.seen(context)
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word) -> float:
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text: str | None) -> tuple:
        unigrams = self.following[()]
        counts = [unigrams[t] for t in tokenize(text)]
        smoothed_total = unigrams.total() + len(unigrams) + 1
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )
        return len(counts), np.count_nonzero(counts), base_score, score


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, comparing the last two columns (the scores) with a tolerance."""
    assert [row[:-2] for row in actual] == [row[:-2] for row in sort_rows(expected)]
    scores = ([row[-2:] for row in rows] for rows in (actual, sort_rows(expected)))
    np.testing.assert_allclose(*scores, rtol=1e-9)


def test_discounts_match_good_turing_estimates():
    # With k = 2 the cutoff correction is 3 * 10 / 300, so d1 = (2 * 60 / 300 - 0.1) / 0.9.
    discounts = katz.compute_good_turing_discounts([0, 300, 60, 10]) / katz.ONE
    assert discounts == pytest.approx([1, 1 / 3, (0.25 - 0.1) / 0.9, 1], abs=1e-4)
    for sparse_counts in ([0, 0, 0, 0], [0, 9, 0, 0], [0, 1, 5, 9]):
        assert set(katz.compute_good_turing_discounts(sparse_counts)) == {katz.ONE}


@pytest.mark.parametrize("order", [1, 2, 4])
def test_reloaded_model_matches_reference_on_edge_cases(spark, tmp_path, order):
    train_rows = make_edge_case_documents()
    eval_rows = [*make_edge_case_documents(), *make_edge_case_documents(seed=2)]
    model = katz.train(
        documents(spark, train_rows), katz.KatzSettings(order, block_bytes=30_000)
    )
    docs_df = corpora.with_conflicting_columns(documents(spark, eval_rows), "score")
    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    expected = [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows]
    katz.save(model, str(tmp_path))
    loaded_model = katz.load(spark, str(tmp_path))
    scores_df = katz.score(
        docs_df, loaded_model, katz.KatzSettings(passes=2, block_bytes=90_000)
    )
    assert_close(to_sorted_tuples(scores_df), expected)


def test_stored_probabilities_sum_to_one_for_every_context(spark):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, 12, vocabulary=90) for _ in range(60)),
        *["always the same"] * 9,
    ]
    model = katz.train(
        documents(spark, enumerate(texts)), katz.KatzSettings(block_bytes=1000)
    )
    tables = []
    for packets_df, key_width, value_width, _ in model.ngrams:
        records = ReceivedPackets(
            packets_df.toArrow(), key_width + value_width
        ).records.T.tolist()
        tables.append(
            (
                {tuple(r[:key_width]): r[key_width:] for r in records},
                key_width,
                [0] * value_width,
            )
        )
    words = [0, *(word for (word,) in tables[0][0] if word != token_ids.START)]
    for context in [*tables[1][0], (0, 0), (0, words[1])]:
        tokens = [0, 0, *(token for word in words for token in (*context, word))]
        entries = [model.estimates.empty_context]
        for table, key_width, default in tables:
            ngrams = (
                tuple(tokens[max(n + 1 - key_width, 0) : n + 1])
                for n in range(len(tokens))
            )
            entries.append(
                katz.Entry(*np.array([table.get(ngram, default) for ngram in ngrams]).T)
            )
        log_probs = katz.compute_log_probabilities(
            model.estimates, entries, 3, np.arange(4, len(tokens), 3)
        )
        assert math.fsum(10**log_probs) == pytest.approx(1, abs=1e-12)


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = katz.train(documents(spark, []), katz.KatzSettings(order=2))
    assert to_sorted_tuples(katz.score(documents(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0, 0)
    ]


def test_query_excludes_held_out_fold_from_training(spark, small_tables):
    rows = read_rows(small_tables, "documents", "doc_id", "text")
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if doc_id not in held_out_ids], 3
    )
    result = queries.katz_scores(spark, small_tables)
    train_tokens = reference.following[()].total()
    columns = "doc_id held_out train_tokens n_tokens n_known base_score score".split()
    expected = [
        (doc_id, doc_id in held_out_ids, train_tokens, *reference.scores(text))
        for doc_id, text in rows
    ]
    assert_close(to_sorted_tuples(result, *columns), expected)
    score, base_score = (
        result.where("held_out").selectExpr("sum(score)", "sum(base_score)").first()
    )
    assert score > base_score
