"""Tests for lattice tokenization against the SentencePiece library, and for lossless round trips through Spark."""

import os
import random
import struct
from functools import cache
from itertools import product

import numpy as np
import pytest
import sentencepiece
from hypothesis import given
from hypothesis import strategies as st

from solarcast.llm.piece_lattice import AhoCorasickAutomaton, Segmenter
from solarcast.llm.piece_vocabulary import Vocabulary
from solarcast.llm.queries import DEFAULT_PIECE_MODEL, piece_encoding, read_vocabulary
from solarcast.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.made_up_corpus import (
    EDGE_CASE_ROWS,
    documents,
    sorted_rows,
    hypothesis_settings,
    load_sample_rows,
)

FRAGMENTS = [
    *"aeiost   \n\t.,(=-_é語😀\x00",
    "the",
    "ing",
    "tion",
    " " * 9,
    "====",
    "привет",
    "Über",
    "12",
]
CHARACTERS = st.characters(codec="utf-8", exclude_characters="▁")

vocabulary = cache(read_vocabulary)


@cache
def encoders() -> tuple[Segmenter, sentencepiece.SentencePieceProcessor]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL)
    return Segmenter(vocabulary()), sentencepiece.SentencePieceProcessor(
        model_file=path
    )


def encode_to_ids(segmenter: Segmenter, texts: list[str]) -> list[list[int]]:
    return [np.frombuffer(ids, np.int32).tolist() for ids in segmenter.encode(texts)]


def build_unigram_model(
    pieces: list[tuple[str, float, int]], remove_extra_whitespaces: bool
) -> bytes:
    """Serialize (text, score, type) pieces as a SentencePiece unigram model, encoding each protobuf field by hand."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    piece_fields = (
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    return (
        b"".join(piece_fields)
        + encode_field(2, b"\x18\x01")
        + encode_field(3, bytes([0x20, remove_extra_whitespaces]))
    )


@hypothesis_settings
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS) | CHARACTERS).map("".join)))
def test_bpe_ids_match_sentencepiece(texts):
    segmenter, reference = encoders()
    assert encode_to_ids(segmenter, texts) == [reference.encode(text) for text in texts]


@pytest.mark.parametrize(
    ("across_words", "squeeze_spaces"), [([], False), (["a▁b"], True)]
)
def test_unigram_ids_match_sentencepiece(tmp_path, across_words, squeeze_spaces):
    rng = random.Random(4)
    piece_texts = [
        "".join(letters)
        for letters in product(["", "▁"], "abc", ["", *"abc"], ["", "a"])
    ]
    pieces = [
        (text, -rng.uniform(1, 9), 1)
        for text in ["▁", "xa", *sorted(set(piece_texts)), *across_words]
    ]
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model([("<unk>", 0, 2), ("<s>", 0, 3), *pieces], squeeze_spaces)
    )
    texts = ["".join(rng.choices("aabbcc  x", k=size % 30)) for size in range(400)]
    reference = sentencepiece.SentencePieceProcessor(model_file=str(path))
    for text, ids in zip(
        texts, encode_to_ids(Segmenter(Vocabulary.load(str(path))), texts)
    ):
        # Ignore order: permutations of the same pieces have equal scores, so floating-point rounding breaks the tie.
        assert sorted(ids) == sorted(reference.encode(text))
        assert reference.decode(ids) == reference.decode(reference.encode(text))


def test_rejects_models_with_user_defined_pieces(tmp_path):
    (tmp_path / "own.model").write_bytes(
        build_unigram_model([("<unk>", 0, 2), ("<sep>", 0, 4)], False)
    )
    with pytest.raises(ValueError, match="user-defined"):
        Vocabulary.load(str(tmp_path / "own.model"))


def test_output_links_list_all_suffix_matches_longest_first():
    automaton = AhoCorasickAutomaton(["he", "she", "e", "ashen"])
    state = 0
    matches = []
    for character in "aashe":
        state = automaton.step(state, character)
    while state := automaton.output[state]:
        matches.append(automaton.piece[state])
    assert matches == ["she", "he", "e"]


def test_edge_case_rows_round_trip(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "  two spaces before, a mark ▁ and <s> inside, and one after "),
    ]
    encoded = encode_pieces(documents(spark, rows), vocabulary(), "label")
    decoded = decode_pieces(encoded.withColumnRenamed("label", "a.b"), vocabulary())
    expected = sorted_rows((doc_id, "extra", text or "") for doc_id, text in rows)
    assert sorted_rows(decoded.drop("piece_ids").collect()) == expected
    assert decode_pieces(
        encode_pieces(documents(spark, []), vocabulary()), vocabulary()
    ).isEmpty()


def test_decode_handles_null_control_and_invalid_ids(spark):
    the_id = vocabulary().ids[" the"]
    lead_byte_id = vocabulary().byte_ids[0xC3]
    rows = [
        (None, "old"),
        ([], "old"),
        ([1, the_id, the_id, 2], "old"),
        ([the_id, None, -1, 10**6], None),
        ([lead_byte_id], None),
    ]
    decoded = decode_pieces(
        spark.createDataFrame(rows, "piece_ids array<int>, text string"), vocabulary()
    )
    assert [row.text for row in decoded.collect()] == [
        "",
        "",
        "the the",
        "the ⁇  ⁇  ⁇ ",
        "�",
    ]


def test_job_ids_match_sentencepiece(spark, sample_dir):
    expected = [
        (doc_id, encoders()[1].encode(text))
        for doc_id, text in load_sample_rows(sample_dir)
    ]
    actual = piece_encoding(spark, sample_dir).collect()
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    )
