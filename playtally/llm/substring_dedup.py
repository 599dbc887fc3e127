"""Remove word spans that already occur in an earlier document, using suffix automata.

Candidate duplicate passages are grouped into reference shards (see ``passages``), with one
automaton per shard. Scanning a passage with the automaton gives, at every word, the longest match
in earlier documents. Maximal matches that meet the length threshold are removed.
"""

import pickle
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.llm import arrays
from playtally.llm.passages import (
    MATCHES_SCHEMA,
    RoutingConfig,
    PassageShards,
    remove_matches,
)

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 512 << 10
PASSAGE_WINDOWS = 512
# An automaton has fewer than two states and three transitions per word, so capping the reference
# text also bounds the broadcast size (about ten times this many bytes for prose).
BROADCAST_TEXT_BYTES = 8 << 20


@dataclass
class SuffixAutomaton:
    """Generalized suffix automaton over words that tracks the earliest document of each span."""

    transitions: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])
    earliest: list[int] = field(default_factory=lambda: [0])

    def _new_state(
        self, transitions: dict, link: int, length: int, earliest: int
    ) -> int:
        self.transitions.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        self.earliest.append(earliest)
        return len(self.links) - 1

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return a transition's target state, cloning it if it also represents longer spans."""
        transitions = self.transitions
        links = self.links
        length = self.lengths[state] + 1
        target = transitions[state][word]
        if self.lengths[target] == length:
            return target
        clone_transitions = transitions[target].copy()
        clone = self._new_state(
            clone_transitions, links[target], length, self.earliest[target]
        )
        links[target] = clone
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = links[state]
        return clone

    def add(self, words: Sequence[bytes], doc_id: int) -> None:
        """Add a passage. Passages must be added in ascending ``doc_id`` order."""
        transitions = self.transitions
        links = self.links
        last = 0
        for word in words:
            if word in transitions[last]:
                last = self._solid_target(last, word)
                continue
            state = last
            last = self._new_state({}, 0, self.lengths[last] + 1, doc_id)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = links[state]
            if state >= 0:
                links[last] = self._solid_target(state, word)

    def maximal_matches(
        self, words: Sequence[bytes], before_doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, end, earliest doc id) for maximal matches of at least ``min_words`` words.

        Only documents with an id less than ``before_doc_id`` are matched.
        """
        transitions = self.transitions
        links = self.links
        earliest = self.earliest
        state = match_length = 0
        for position, word in enumerate([*words, None]):
            target = transitions[state].get(word)
            if target is None or earliest[target] >= before_doc_id:
                if match_length >= min_words:
                    yield position - match_length, position, earliest[state]
                while state and (target is None or earliest[target] >= before_doc_id):
                    state = links[state]
                    target = transitions[state].get(word)
                    match_length = self.lengths[state]
                if target is None or earliest[target] >= before_doc_id:
                    continue
            state, match_length = target, match_length + 1


class _WordText:
    def __init__(self, texts: pa.ChunkedArray):
        self._words = arrays.split_words(texts)
        self.offsets = self._words.offsets

    def symbols(self) -> np.ndarray:
        return self._words.hashes()

    def render(self, positions: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
        return self._words.joined(positions, offsets).cast(pa.binary())


def deduplicate_word_spans(
    docs: DataFrame,
    min_words: int = 13,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove every span of ``min_words`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as
    half-open word index ranges, and ``text``, the remaining words joined by single spaces. Words
    are split on ASCII whitespace and compared exactly; a null text has no words. Duplicates within
    a document, or between rows with the same id, are kept. Null ids sort last.

    The automata are broadcast if the reference text fits in ``broadcast_bytes``. Larger inputs must
    not be collected to the driver, so each automaton is then used in the task that builds it.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")

    def find_matches(shards: PassageShards) -> DataFrame:
        if shards.content_bytes <= broadcast_bytes:
            return _match_broadcast(shards.passages, min_words)
        return shards.passages.groupBy("shard").applyInArrow(
            lambda shard: _match_passages(
                _build_automaton(shard), shard.to_pylist(), min_words
            ),
            MATCHES_SCHEMA,
        )

    anchor_length = min_words // 2
    routing = RoutingConfig(
        _WordText, min_words, anchor_length, PASSAGE_WINDOWS, block_bytes, shard_bytes
    )
    return remove_matches(docs, routing, find_matches).select(
        "doc_id",
        F.col("size").alias("n_words"),
        "n_removed",
        "spans",
        F.col("kept").cast("string").alias("text"),
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    automaton = SuffixAutomaton()
    sorted_shard = shard.sort_by("first")
    for content, doc_id in zip(
        sorted_shard["content"].to_pylist(), sorted_shard["first"].to_pylist()
    ):
        automaton.add(content.split(), doc_id)
    return automaton


def _match_passages(
    automaton: SuffixAutomaton, passages: Iterable[dict], min_words: int
) -> pa.Table:
    """Match each passage for its first and last document; the last covers all after the first."""
    passage_ids, spans = [], []
    for row in passages:
        words = row["content"].split()
        for doc_id in {row["first"], row["last"]}:
            for match in automaton.maximal_matches(words, doc_id, min_words):
                passage_ids.append(row["passage"])
                spans.append(match)
    columns = [
        pa.array(passage_ids, pa.binary()),
        *np.array(spans, np.int64).reshape(-1, 3).T,
    ]
    return pa.table(columns, names=["passage", "start", "end", "after"])


def _match_broadcast(passages: DataFrame, min_words: int) -> DataFrame:
    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        serialized = pickle.dumps(vars(_build_automaton(shard)))
        return pa.table({"shard": shard["shard"][:1], "automaton": [serialized]})

    automata_df = passages.groupBy("shard").applyInArrow(
        build_serialized_automaton, "shard bigint, automaton binary"
    )
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for shard_id, shard_rows in groupby(rows, itemgetter("shard")):
            automaton = SuffixAutomaton(
                **pickle.loads(broadcast_automata.value[shard_id])
            )
            yield from _match_passages(automaton, shard_rows, min_words).to_batches()

    return passages.sortWithinPartitions("shard").mapInArrow(
        match_partition, MATCHES_SCHEMA
    )
