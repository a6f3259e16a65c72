"""Identifiers and counts equal those of the tokenizers' own libraries."""

from __future__ import annotations

import os

import sentencepiece
import tokenizers

from ratebook.llm import pieces, token_counts
from tests.llm.samples import ODD_TEXTS, frame, prose

TEXTS = [*ODD_TEXTS, *(prose(i, 300) for i in range(20)), ODD_TEXTS[7]]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_piece_ids_and_decoding_match_the_library(spark):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = pieces.decode(pieces.encode(frame(spark, TEXTS), model), model).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = library.encode(row.text or "", add_eos=True)
        assert row.ids == ids
        assert row.decoded == library.decode(ids)
        assert row.score == "kept"


def test_decoding_identifiers_that_are_no_text(spark):
    model = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    broken = [[library.piece_to_id("<0xE6>"), 2], [], None]
    rows = pieces.decode(spark.createDataFrame([(x,) for x in broken], "ids array<int>"), model).collect()
    assert [r.decoded for r in rows] == [library.decode(broken[0]), "", ""]


def test_token_counts_match_the_library(spark):
    path = vocabulary("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for row in token_counts.count_tokens(frame(spark, TEXTS), path).collect():
        assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False).ids)


def test_tables_without_rows(spark):
    empty = frame(spark, [])
    model = vocabulary("piece_bpe_32k.model")
    assert pieces.decode(pieces.encode(empty, model), model).count() == 0
    assert token_counts.count_tokens(empty, vocabulary("byte_bpe_50k.json")).count() == 0
