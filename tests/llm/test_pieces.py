"""Test encoding, token spans and decoding against the sentencepiece library."""

import hashlib
import os
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import sentencepiece_model_pb2, sentencepiece_pb2

from playtally.llm import pieces, queries
from playtally.llm.piece_model import PieceModel
from playtally.llm.tables import TOKENIZER_FILE
from tests.compare import to_sorted_tuples
from tests.llm import corpora
from tests.llm.corpora import documents, sort_rows, make_edge_case_documents, read_rows

# Plain characters mixed with ones that standard normalisation composes, expands, deletes or maps to spaces.
EDGE_CASE_STRINGS = [
    *"aeinthTHE  .1\n\t\x00\x01é日語",
    "\N{COMBINING ACUTE ACCENT}",
    "\N{COMBINING DOT BELOW}",
    "\N{DIAERESIS}",
    "\N{LATIN SMALL LIGATURE FFI}",
    "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    "\N{HALFWIDTH KATAKANA LETTER KA}",
    "\N{HALFWIDTH KATAKANA VOICED SOUND MARK}",
    "\N{SQUARE CORPORATION}",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}",
    "\N{LOWER ONE EIGHTH BLOCK}",
    "\N{REPLACEMENT CHARACTER}",
    "\N{BANJO}",
    "<s>",
    "<0x41>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_STRINGS)).map("".join) | st.text(), min_size=1
)
# (normalisation rule name, add_dummy_prefix, remove_extra_whitespaces)
VARIANTS = [
    ("", True, False),
    ("nmt_nfkc", True, True),
    ("nfkc_cf", False, False),
    ("", False, True),
]


def load_standard_model() -> sentencepiece_model_pb2.ModelProto:
    content = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_bytes()
    return sentencepiece_model_pb2.ModelProto.FromString(content)


@cache
def variant(rules: str, add_prefix: bool, squeeze: bool) -> tuple:
    """Return (reference, model, encoder, decoder) for the standard vocabulary and given normalisation."""
    proto = load_standard_model()
    if rules:
        normalizer = sentencepiece.SentencePieceNormalizer(rule_name=rules)
        proto.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
    proto.normalizer_spec.escape_whitespaces = True
    proto.normalizer_spec.add_dummy_prefix = add_prefix
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    model = PieceModel.parse(proto.SerializeToString())
    reference = sentencepiece.SentencePieceProcessor(
        model_proto=proto.SerializeToString()
    )
    return reference, model, pieces.Encoder(model, False, False), pieces.Decoder(model)


def encode_with_sentencepiece(processor, text: str) -> list[tuple]:
    encoded = processor.encode(text, out_type="serialized_proto")
    tokens = sentencepiece_pb2.SentencePieceText.FromString(encoded).pieces
    return [(token.id, token.begin, token.end) for token in tokens]


@pytest.mark.parametrize("choice", VARIANTS)
@given(TEXTS)
@settings(deadline=None, max_examples=150)
def test_ids_spans_and_decoded_text_match_sentencepiece(choice, texts):
    reference, _, encoder, decoder = variant(*choice)
    columns = encoder(pa.array(texts))
    actual = [
        list(zip(*row)) for row in zip(*(column.to_pylist() for column in columns))
    ]
    assert actual == [encode_with_sentencepiece(reference, text) for text in texts]
    assert decoder(columns[0]).to_pylist() == [
        reference.decode(reference.encode(t)) for t in texts
    ]


def test_encoding_long_words_matches_sentencepiece():
    reference, _, encoder, _ = variant(*VARIANTS[0])
    long_word = "".join(random.Random(1).choices("theraino\N{BANJO}", k=50_000))
    texts = [
        long_word,
        "a" * 9999,
        " " * 999 + "x",
        *(long_word[:n] for n in range(60, 70)),
    ]
    assert encoder(pa.array(texts))[0].to_pylist() == reference.encode(texts)


@given(st.lists(st.integers(3, 300) | st.sampled_from([0, 28705])))
@settings(deadline=None)
def test_decoding_arbitrary_ids_matches_sentencepiece(ids):
    reference, _, _, decoder = variant(*VARIANTS[0])
    assert decoder(pa.array([[1, *ids, 2]])).to_pylist() == [
        reference.decode([1, *ids, 2])
    ]


def test_handles_nulls_out_of_range_ids_and_invalid_utf8():
    reference, _, encoder, decoder = variant(*VARIANTS[0])
    decoded = decoder(pa.array([None, [], [None, -1, 10**6]])).to_pylist()
    assert decoded == ["", "", reference.decode([0, 0, 0])]
    # Simulate corrupt input with an invalid UTF-8 byte.
    ids = encoder(pa.array([b"a\xffb"]))[0].to_pylist()
    assert ids == [reference.encode("a\N{REPLACEMENT CHARACTER}b")]


def test_edge_case_documents_round_trip_with_contiguous_spans(spark):
    reference, model, _, _ = variant(*VARIANTS[0])
    docs_df = corpora.with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "ids", "decoded"
    )
    result = pieces.decode(
        pieces.encode(docs_df, model, add_start=True), model
    ).toArrow()
    assert to_sorted_tuples(result, "doc_id", "text") == sort_rows(
        make_edge_case_documents()
    )
    assert corpora.conflicting_columns_preserved(result)
    for row in result.to_pylist():
        text = row["text"] or ""
        assert row["ids"] == reference.encode(text, add_bos=True, add_eos=True)
        assert [*row["starts"], len(text.encode())] == [0, *row["ends"]]
        assert row["decoded"] == text


def test_rejects_non_bpe_model():
    proto = load_standard_model()
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    with pytest.raises(ValueError, match="must be a BPE model"):
        PieceModel.parse(proto.SerializeToString())


def test_round_trip_query_digests_match_sentencepiece(spark, medium_tables):
    def compute_digests(text: str) -> tuple:
        ids = reference.encode(text, add_eos=True)
        results = (" ".join(map(str, ids)), reference.decode(ids))
        return len(ids), *(
            hashlib.sha256(result.encode()).hexdigest() for result in results
        )

    reference = variant(*VARIANTS[0])[0]
    rows = read_rows(medium_tables, "documents", "doc_id", "text")
    expected = sort_rows((doc_id, *compute_digests(text)) for doc_id, text in rows)
    assert (
        to_sorted_tuples(queries.sentencepiece_round_trip(spark, medium_tables))
        == expected
    )
