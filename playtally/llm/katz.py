"""Distributed training and scoring for an n-gram language model with Katz backoff.

Each text is tokenized into words, with A-Z lowercased, plus an end token; null text is treated as
empty. An observed n-gram's probability is its Good-Turing discounted count divided by its context's
total. The leftover mass is distributed over unseen n-grams in proportion to their probability at the
next lower order. The leftover unigram mass is the unknown-word probability. No n-grams are pruned.

Each order has a table sharded by a hash of the whole n-gram, so very frequent words or bigrams do
not cause skew. Discounted counts are fixed-point integers. Their sums are therefore exact, as is the
normalisation of each backoff weight, which is stored as a fraction.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import astuple, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtally.llm import arrays, packets
from playtally.llm.packets import (
    KeySet,
    ReceivedPackets,
    repartition_by_part,
    apply_per_part,
    cogroup_per_part,
)
from playtally.llm.sharded_table import (
    Table,
    sum_counts_by_key,
    get_lookup_values,
    request_lookup,
    union_replies,
    split_sums_and_replies,
    append_sums_by_key,
)
from playtally.llm.steps import WRITE_OPTIONS, store, stored
from playtally.llm.token_ids import (
    build_vocabulary,
    map_to_vocabulary_ids,
    get_token_positions,
    tokenize_blocks,
    get_block_tokens,
)
from playtally.operators.joins import union_all
from playtally.storage import paths

# Fixed-point representation of a count of 1.
ONE = 1 << 16
# A block has far fewer distinct words than n-grams, so word tables need fewer shards.
BLOCKS_PER_WORD_SHARD = 4
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class KatzSettings:
    order: int = 3
    # Counts above this are considered reliable and are not discounted.
    max_discounted: int = 5
    # Documents are scored in this many passes to reduce peak shuffle data on disk.
    passes: int = 3
    block_bytes: int = 4 << 20


class Entry(NamedTuple):
    """Statistics stored for an n-gram. All fields except ``count`` describe it as a context."""

    count: np.ndarray
    # Total count of the tokens that follow it, and the mass freed by discounting them.
    followers: np.ndarray = 0
    freed: np.ndarray = 0
    # Total discounted count of those same tokens in the backoff context.
    covered: np.ndarray = 0

    def left_over(self) -> np.ndarray:
        """Return the mass reserved for unseen tokens, or one count if discounting freed none."""
        return np.where(self.freed > 0, self.freed, ONE)

    def mass(self) -> np.ndarray:
        return self.followers * ONE - self.freed + self.left_over()

    def at(self, positions: np.ndarray) -> "Entry":
        return Entry(*(field[positions] if np.ndim(field) else field for field in self))


@dataclass(frozen=True)
class BackoffParameters:
    """Model parameters that are small enough to be serialized with each task."""

    # Fixed-point discounts per order, indexed by count; the last also applies to all larger counts.
    discounts: list[np.ndarray]
    empty_context: Entry
    vocabulary_size: int

    @property
    def train_tokens(self) -> int:
        return int(self.empty_context.followers)

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[order - 1].take(counts, mode="clip")


class KatzModel(NamedTuple):
    """The vocabulary (word hash to id), the n-gram tables from unigrams up, and backoff parameters."""

    vocabulary: Table
    ngrams: list[Table]
    estimates: BackoffParameters


class _EncodedCorpus(NamedTuple):
    blocks: DataFrame
    count: int
    vocabulary: Table


def train(docs: DataFrame, settings: KatzSettings = KatzSettings()) -> KatzModel:
    """Train on every ``text``, including duplicates. ``doc_id`` is used only for partitioning.

    With no documents, the model treats every token as the unknown word, with probability 1.
    """
    with _encode_corpus(docs, F.lit(True), settings) as corpus:
        return _fit_model(corpus, settings)[0]


def score(
    docs: DataFrame, model: KatzModel, settings: KatzSettings = KatzSettings()
) -> DataFrame:
    """Score each row of ``docs``, including rows with a null or duplicate ``doc_id``.

    ``score`` is the log10 probability of its ``n_tokens`` tokens, ``n_known`` of which occurred in
    training. ``base_score`` is a baseline from a unigram model with add-one smoothing.
    """
    with _encode_corpus(
        docs, F.lit(False), replace(settings, order=len(model.ngrams)), model
    ) as corpus:
        return _score(corpus, model, settings)


def train_and_score(
    docs: DataFrame, training: Column, settings: KatzSettings = KatzSettings()
) -> tuple[KatzModel, DataFrame]:
    """Train on the rows where ``training`` is true and score all rows, encoding the corpus once."""
    with _encode_corpus(docs, training, settings) as corpus:
        model, top_order_replies = _fit_model(corpus, settings)
        return model, _score(corpus, model, settings, top_order_replies)


def save(model: KatzModel, path: str) -> None:
    """Write a model to a new directory so that it persists after the Spark application ends."""
    tables = [model.vocabulary, *model.ngrams]
    for index, table in enumerate(tables):
        table.rows.write.options(**WRITE_OPTIONS).parquet(f"{path}/table{index}")
    metadata = [astuple(model.estimates), [table[1:] for table in tables]]
    metadata_json = json.dumps(metadata, default=np.ndarray.tolist)
    paths.publish_text(
        model.vocabulary.rows.sparkSession, f"{path}/model.json", metadata_json
    )


def load(spark: SparkSession, path: str) -> KatzModel:
    (discounts, empty_context, vocab_size), layouts = json.loads(
        paths.read_text(spark, f"{path}/model.json")
    )
    tables = []
    for index, (width, values, shards) in enumerate(layouts):
        df = repartition_by_part(spark.read.parquet(f"{path}/table{index}"), shards)
        tables.append(Table(store(df, shards), width, values, shards))
    estimates = BackoffParameters(
        list(map(np.array, discounts)), Entry(*empty_context), vocab_size
    )
    return KatzModel(tables[0], tables[1:], estimates)


@contextmanager
def _encode_corpus(
    docs: DataFrame,
    training: Column,
    settings: KatzSettings,
    model: KatzModel | None = None,
) -> Iterator[_EncodedCorpus]:
    """Encode documents as token ids, using the model's vocabulary or one built from the training rows."""
    num_blocks = packets.get_num_partitions(
        packets.count_text_bytes(docs), settings.block_bytes
    )
    blocks = packets.assign_blocks(
        docs, num_blocks, F.nvl(training, F.lit(False)).alias("training")
    )
    with ExitStack() as stack:
        with stored(
            tokenize_blocks(blocks, max(settings.order - 1, 1)), num_blocks
        ) as tokenized:
            vocabulary = (
                model.vocabulary
                if model
                else build_vocabulary(tokenized, _get_num_shards(1, num_blocks))
            )
            encoded = stack.enter_context(
                stored(map_to_vocabulary_ids(tokenized, vocabulary), num_blocks)
            )
        yield _EncodedCorpus(encoded, num_blocks, vocabulary)


def _get_num_shards(width: int, num_blocks: int) -> int:
    return (
        packets.get_num_partitions(num_blocks, BLOCKS_PER_WORD_SHARD)
        if width == 1
        else num_blocks
    )


def _fit_model(
    corpus: _EncodedCorpus, settings: KatzSettings
) -> tuple[KatzModel, DataFrame]:
    """Return the fitted model and lookup replies with each block's highest-order n-gram counts."""
    order = settings.order
    shards = _get_num_shards(settings.order, corpus.count)
    emitted = apply_per_part(corpus.blocks, partial(_emit_ngrams, order, shards))
    top_table, replies = split_sums_and_replies(
        store(sum_counts_by_key(emitted, order, shards), shards), order, shards
    )
    count_tables = [top_table]
    suffix_counts = []
    order_stacks = []
    context_tables = []
    with ExitStack() as stack:
        for width in range(order - 1, 0, -1):
            shards = _get_num_shards(width, corpus.count)
            emitted = apply_per_part(
                count_tables[0].rows, partial(_emit_suffixes, width, shards)
            )
            order_stacks.insert(0, stack.enter_context(ExitStack()))
            summed = order_stacks[0].enter_context(
                stored(sum_counts_by_key(emitted, width, shards), shards)
            )
            shorter, suffix_replies = split_sums_and_replies(summed, width, shards)
            count_tables, suffix_counts = [shorter, *count_tables], [
                suffix_replies,
                *suffix_counts,
            ]
        estimates = _estimate_discounts(count_tables, settings.max_discounted)
        for order_stack, *tables in zip(
            order_stacks, count_tables, count_tables[1:], suffix_counts
        ):
            with order_stack:
                context_tables.append(_add_context_stats(estimates, *tables))
    return (
        KatzModel(corpus.vocabulary, [*context_tables, top_table], estimates),
        replies,
    )


def _score(
    corpus: _EncodedCorpus,
    model: KatzModel,
    settings: KatzSettings,
    top_order_replies: DataFrame | None = None,
) -> DataFrame:
    """Score the corpus by looking up its n-grams in each table, reusing ``top_order_replies`` if given."""
    num_passes = min(settings.passes, corpus.count)
    values = [table.values for table in model.ngrams]

    def score_pass(pass_index: int) -> DataFrame:
        in_pass = F.col("part") % num_passes == pass_index
        blocks = corpus.blocks.where(in_pass)
        replies = [
            (
                top_order_replies.where(in_pass)
                if top_order_replies is not None and table is model.ngrams[-1]
                else request_lookup(
                    blocks, table, partial(_extract_block_ngrams, table.width)
                )
            )
            for table in model.ngrams
        ]
        score_block = partial(_score_block, model.estimates, values)
        return store(
            cogroup_per_part(blocks, union_replies(replies), score_block, SCORES_SCHEMA)
        )

    return union_all(map(score_pass, range(num_passes)))


def compute_good_turing_discounts(count_of_counts: Sequence[int]) -> np.ndarray:
    """Compute Katz discounts for counts 0 to k + 1 from the number of n-grams with each count.

    A count is left undiscounted if the data are too sparse to give a discount between 0 and 1.
    """
    count_mass = np.asarray(count_of_counts, np.float64) * np.arange(
        len(count_of_counts)
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = count_mass[-1] / count_mass[1]
        discounts = np.rint(
            ONE
            * (count_mass[2:] / count_mass[1:-1] - cutoff_ratio)
            / (1 - cutoff_ratio)
        )
    is_valid = (discounts > 0) & (discounts < ONE) & (cutoff_ratio < 1)
    return np.array([ONE, *np.where(is_valid, discounts, ONE), ONE], np.int64)


def compute_log_probabilities(
    estimates: BackoffParameters,
    entries: Sequence[Entry],
    order: int,
    positions: np.ndarray,
) -> np.ndarray:
    """Compute log10 P(token | previous ``order - 1`` tokens) for the tokens at ``positions``.

    ``entries[n]`` holds the statistics of the n-gram ending at each position, or zeros if unseen.
    """
    context = entries[order - 1].at(positions - 1)
    counts = entries[order].count[positions]
    numerators = np.where(
        counts > 0, estimates.discounted(order, counts), context.left_over()
    )
    log_probs = np.log10(numerators / context.mass())
    if order > 1:
        unseen = np.flatnonzero(counts == 0)
        lower_order_mass = entries[order - 2].at(positions[unseen] - 1).mass()
        log_probs[unseen] -= np.log10(
            (lower_order_mass - context.covered[unseen]) / lower_order_mass
        )
        log_probs[unseen] += compute_log_probabilities(
            estimates, entries, order - 1, positions[unseen]
        )
    return log_probs


def _score_block(
    estimates: BackoffParameters,
    values: Sequence[int],
    _: int,
    block: pa.Table,
    replies: pa.Table,
) -> pa.Table:
    tokens = get_block_tokens(block)
    entries = [estimates.empty_context]
    for table_id, num_fields in enumerate(values):
        entries.append(
            Entry(
                *get_lookup_values(
                    replies, table_id, _extract_ngrams(table_id + 1, tokens), num_fields
                )
            )
        )
    positions, offsets = get_token_positions(tokens)
    unigram_counts = entries[1].count[positions]
    add_one_probs = (unigram_counts + 1) / (
        estimates.train_tokens + estimates.vocabulary_size + 1
    )
    log_probs = compute_log_probabilities(estimates, entries, len(values), positions)
    return pa.table(
        {
            "doc_id": pc.list_flatten(block["doc_ids"]),
            "n_tokens": np.diff(offsets),
            "n_known": arrays.row_sums(unigram_counts > 0, offsets),
            "base_score": arrays.row_sums(np.log10(add_one_probs), offsets),
            "score": arrays.row_sums(log_probs, offsets),
        }
    )


def _extract_ngrams(width: int, tokens: np.ndarray) -> np.ndarray:
    """Return the n-gram ending at each position."""
    return sliding_window_view(np.pad(tokens, (width - 1, 0)), len(tokens))


def _emit_ngrams(order: int, shards: int, part: int, block: pa.Table) -> pa.Table:
    """Emit every n-gram so that each gets a lookup reply, but count only those in training documents."""
    tokens = get_block_tokens(block)
    positions, offsets = get_token_positions(tokens)
    counts = np.zeros_like(tokens)
    ngrams = KeySet(_extract_ngrams(order, tokens))
    counts[positions] = np.repeat(
        pc.list_flatten(block["training"]).to_numpy(), np.diff(offsets)
    )
    return ngrams.packets(part, shards, ngrams.reduce(counts))


def _extract_block_ngrams(width: int, block: pa.Table) -> np.ndarray:
    return _extract_ngrams(width, get_block_tokens(block))


def _emit_suffixes(width: int, shards: int, part: int, longer: pa.Table) -> pa.Table:
    records = ReceivedPackets(longer, width + 2).records
    suffixes = KeySet(records[1:-1])
    return suffixes.packets(part, shards, suffixes.reduce(records[-1]))


def _estimate_discounts(
    count_tables: Sequence[Table], max_discounted: int
) -> BackoffParameters:
    """Estimate the discounts from each order's count-of-counts histogram."""
    count_cap = max_discounted + 2

    def build_histogram(order: int, _: int, shard: pa.Table) -> pa.Table:
        counts = ReceivedPackets(shard, order + 1).records[-1]
        histogram = np.bincount(np.minimum(counts, count_cap), minlength=count_cap + 1)
        stats = np.append(histogram, counts.sum())
        indices = np.arange(count_cap + 2)
        return pa.table(
            {"order": np.full(len(stats), order), "place": indices, "value": stats}
        )

    schema = "order bigint, place bigint, value bigint"
    histograms = union_all(
        apply_per_part(t.rows, partial(build_histogram, t.width), schema)
        for t in count_tables
    )
    # One row per order: a bin for each count below ``count_cap``, an overflow bin, and the sum of counts.
    totals = np.zeros((len(count_tables), count_cap + 2), np.int64)
    for order, index, value in (
        histograms.groupBy("order", "place").sum("value").collect()
    ):
        totals[order - 1, index] = value
    discounts = [compute_good_turing_discounts(row[:count_cap]) for row in totals]
    freed = (ONE - discounts[0]) @ (totals[0, :count_cap] * np.arange(count_cap))
    empty_context = Entry(0, int(totals[0, -1]), int(freed))
    return BackoffParameters(discounts, empty_context, int(totals[0, :-1].sum()))


def _add_context_stats(
    estimates: BackoffParameters,
    shorter: Table,
    longer: Table,
    suffix_counts: DataFrame,
) -> Table:
    """Add context statistics to the ``shorter`` n-grams by aggregating the ``longer`` ones by prefix."""
    width, shards = shorter.width, shorter.shards

    def emit_stats(part: int, shard: pa.Table, replies: pa.Table) -> pa.Table:
        records = ReceivedPackets(shard, width + 2).records
        backoff_counts = KeySet(records[1:-1]).spread(
            ReceivedPackets(replies, 1).records[0]
        )
        counts = records[-1]
        contexts = KeySet(records[:width])
        freed = counts * ONE - estimates.discounted(width + 1, counts)
        covered = estimates.discounted(width, backoff_counts)
        return contexts.packets(
            part, shards, *map(contexts.reduce, (counts, freed, covered))
        )

    def merge_stats(part: int, shard: pa.Table, stats_packets: pa.Table) -> pa.Table:
        counts = ReceivedPackets(shard, width + 1)
        stats = ReceivedPackets(stats_packets, width + 3)
        return packets.make_self_packet(
            append_sums_by_key(counts.records, stats.records, width), part
        )

    entries = cogroup_per_part(
        shorter.rows,
        cogroup_per_part(longer.rows, suffix_counts, emit_stats),
        merge_stats,
    )
    return Table(store(entries, shards), width, len(Entry._fields), shards)
