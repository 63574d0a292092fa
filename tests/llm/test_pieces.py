"""Tests that token IDs and decoded text match SentencePiece for BPE and unigram models."""

import os
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from gridframe.llm.pieces import DEFAULT_MODEL, PieceModel
from gridframe.runtime import create_local_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_text
from tests.support.tables import collect_sorted_rows


@pytest.fixture(scope="module")
def bpe_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def unigram_model() -> bytes:
    """Return a serialized, hand-built unigram model without byte fallback pieces."""
    model, rng = ModelProto(), Random(0)
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    syllables = SYLLABLES["aa"]
    for piece in [
        "▁",
        *sorted({*"".join(syllables)}),
        *syllables,
        "▁ka",
        "alo",
        "▁mi",
        "omin",
    ]:
        model.pieces.add(piece=piece, score=-rng.uniform(2, 9))
    return model.SerializeToString()


@pytest.mark.parametrize("kind", ["bpe_model", "unigram_model"])
def test_encode_and_decode_match_sentencepiece(spark, request, kind):
    serialized = request.getfixturevalue(kind)
    rng = Random(0)
    reference = SentencePieceProcessor(model_proto=serialized)
    model = PieceModel(serialized)
    pieces = [reference.id_to_piece(n).replace("▁", " ") for n in range(len(reference))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 300, language) for language in SYLLABLES),
        *("".join(rng.choices(pieces, k=40)) for _ in range(300)),
        *("".join(rng.choices("ab =-.e", k=60)) for _ in range(300)),
        *(" " * n + "=" * n for n in range(40)),
        "<s> stays text, but ▁ is a space",
    ]

    decoded_df = model.decode(
        model.encode(documents(spark, texts).selectExpr("*", "'clash' AS ids"))
    )

    ids = reference.encode([text or "" for text in texts])
    expected = [
        (n, ids[n], len(ids[n]), decoded_text, decoded_text == (texts[n] or ""))
        for n, decoded_text in enumerate(map(reference.decode, ids))
    ]
    assert (
        collect_sorted_rows(
            decoded_df, "doc_id", "ids", "n_tokens", "decoded", "round_trips"
        )
        == expected
    )


def test_very_long_texts_and_words_round_trip(spark):
    texts = [generate_text(Random(0), 300_000), "lo" * 100_000]
    encoded_df = PieceModel.load().encode(documents(spark, texts))
    assert collect_sorted_rows(encoded_df, "round_trips") == [(True,)] * 2


def test_decode_handles_null_control_and_invalid_ids(spark):
    rows = [(0, None), (1, [1, 2]), (2, [-1, None, 10**6]), (3, [3 + 0xFF])]
    decoded_df = PieceModel.load().decode(
        create_local_dataframe(spark, rows, "id int, ids array<int>")
    )
    assert [text for _, text in collect_sorted_rows(decoded_df, "id", "decoded")] == [
        "",
        "",
        "⁇  ⁇  ⁇ ",
        "�",
    ]
