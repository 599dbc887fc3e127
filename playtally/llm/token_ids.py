"""Encode blocks of documents as token id sequences, using a sharded vocabulary.

A text's tokens are its ASCII-lowercased words, followed by the empty word as an end token. Each
block is one row with its documents' tokens concatenated, each document padded with start tokens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from playtally.llm import arrays, packets
from playtally.llm.packets import (
    PACKET_SCHEMA,
    KeySet,
    ReceivedPackets,
    make_self_packet,
    apply_per_part,
    cogroup_per_part,
)
from playtally.llm.sharded_table import Table, request_lookup
from playtally.llm.steps import store

# Id 0 is reserved for out-of-vocabulary words.
START, FIRST_WORD = 1, 2
BLOCK_SCHEMA = f"{PACKET_SCHEMA}, doc_ids array<bigint>, training array<boolean>"


def tokenize_blocks(blocks: DataFrame, start_marks: int) -> DataFrame:
    """Tokenize blocks to block-local ids, with each word's hash and training count in ``words``."""
    return apply_per_part(
        blocks, partial(_tokenize_block, start_marks), f"{BLOCK_SCHEMA}, words binary"
    )


def _tokenize_block(start_marks: int, part: int, docs: pa.Table) -> pa.Table:
    words = arrays.split_words(pc.ascii_lower(docs["text"]))
    hashes = arrays.hash_strings(pa.concat_arrays([words.dictionary, pa.array([""])]))
    codes = np.insert(words.codes, words.offsets[1:], len(words.dictionary))
    offsets = words.offsets + np.arange(len(words.offsets))
    training_mask = np.repeat(docs["training"].to_numpy(), np.diff(offsets))
    counts = np.bincount(codes[training_mask], minlength=len(hashes))
    tokens = np.insert(codes + FIRST_WORD, np.repeat(offsets[:-1], start_marks), START)
    list_offsets = np.array([0, docs.num_rows])
    return (
        make_self_packet(tokens[None], part)
        .append_column(
            "doc_ids",
            arrays.build_list_array(
                arrays.combine_chunks(docs["doc_id"]), list_offsets
            ),
        )
        .append_column(
            "training",
            arrays.build_list_array(
                arrays.combine_chunks(docs["training"]), list_offsets
            ),
        )
        .append_column("words", make_self_packet([hashes, counts], part)["payload"])
    )


def _words(block: pa.Table) -> np.ndarray:
    return ReceivedPackets(block, 2, "words").records


def build_vocabulary(blocks: DataFrame, num_shards: int) -> Table:
    """Map each training word's hash to an id. Frequent words get small ids for compact encoding."""

    def emit_word_counts(part: int, block: pa.Table) -> pa.Table:
        hashes, counts = _words(block)
        words = KeySet(hashes[None, counts > 0])
        return words.packets(part, num_shards, words.reduce(counts[counts > 0]))

    def assign_word_ids(shard_id: int, shard_packets: pa.Table) -> pa.Table:
        records = ReceivedPackets(shard_packets, 2).records
        words = KeySet(records[:1])
        ranks = np.argsort(np.argsort(-words.reduce(records[1]), kind="stable"))
        return make_self_packet(
            [*words.keys, FIRST_WORD + ranks * num_shards + shard_id], shard_id
        )

    word_counts = packets.repartition_by_part(
        apply_per_part(blocks.select("part", "sender", "words"), emit_word_counts),
        num_shards,
    )
    return Table(
        store(apply_per_part(word_counts, assign_word_ids), num_shards),
        1,
        1,
        num_shards,
    )


def map_to_vocabulary_ids(blocks: DataFrame, vocabulary: Table) -> DataFrame:
    """Replace the block-local ids from ``tokenize_blocks`` with vocabulary ids."""

    def remap_ids(part: int, block: pa.Table, responses: pa.Table) -> pa.Table:
        vocabulary_ids = KeySet(_words(block)[:1]).spread(
            ReceivedPackets(responses, 1).records[0]
        )
        tokens = np.append(np.arange(FIRST_WORD), vocabulary_ids)[
            get_block_tokens(block)
        ]
        payload = make_self_packet(tokens[None], part)["payload"]
        return block.drop_columns(["payload", "words"]).add_column(
            2, "payload", payload
        )

    dictionaries = blocks.select("part", "sender", "words")
    responses = request_lookup(
        dictionaries, vocabulary, lambda block: _words(block)[:1]
    )
    return cogroup_per_part(blocks, responses, remap_ids, BLOCK_SCHEMA)


def get_block_tokens(block: pa.Table) -> np.ndarray:
    return ReceivedPackets(block, 1).records[0]


def get_token_positions(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of non-start tokens and the document offsets into those positions."""
    positions = np.flatnonzero(tokens != START)
    return positions, np.append(
        np.flatnonzero(tokens[positions - 1] == START), len(positions)
    )
