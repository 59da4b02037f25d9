import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelspark.llm.common import tokenizer_file
from reelspark.llm.packing import complete_bins, pack, word_encoder

PATH = tokenizer_file(None, "word_bpe_49k.json") if "TOKENIZER_DIR" in os.environ else ""

# Made up for the test: signs that tokenizers, Python and Unicode treat differently.
ODD_TEXTS = ["", " ", "a\x1cb", "Σ ΣΑΣ.", "<|endoftext|> <|ENDOFTEXT|>", "DON'T, x's!!", "İ! ½, 12.5%", "a b\xa0c", "été "]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(PATH)


def test_word_encoder_gives_the_ids_of_the_whole_text(tokenizer):
    encoder = word_encoder(open(PATH, encoding="utf-8").read())
    for text in [*ODD_TEXTS, " ".join(ODD_TEXTS)]:
        assert encoder.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30), max_size=12))
def test_every_piece_is_packed_once_and_fits(counts):
    left = dict(counts)
    packing = complete_bins(counts, 50)
    for items, times in packing:
        assert sum(items) <= 50 and times > 0
        for x in items:
            left[x] -= times
    assert not any(left.values())
    total = sum(x * n for x, n in counts.items())
    assert sum(n for _, n in packing) <= max(1, 2 * total // 50 + 1) or not counts


def test_search_beats_best_fit():
    # Best fit fills 6+3 and 5+4; the two perfect fillings are 6+4 and 5+3+2.
    assert sum(n for _, n in complete_bins({6: 1, 5: 1, 4: 1, 3: 1, 2: 1}, 10)) == 2


def test_pieces_rebuild_the_documents(spark, tokenizer):
    texts = [*ODD_TEXTS, None, "la la land " * 400, "la la land " * 400, "x"]
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, length int, rank int")
    rows = pack(docs, PATH, length=64).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == doc_id]
        assert own.piece.tolist() == list(range(-(-len(ids) // 64)))
        for r in own.itertuples():
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
            assert r.length == min(64, len(ids) - r.start)
    placed = rows.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 64


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0
