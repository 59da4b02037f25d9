import os

from tokenizers import Tokenizer, models, pre_tokenizers

from reelspark.llm.common import tokenizer_file
from reelspark.llm.token_counts import PieceCounts, count_tokens, read_vocabulary

# Made up for the test: characters that the vocabulary lacks, runs of spaces, names of special pieces.
ODD_TEXTS = ["", " ", "a", "  two  spaces   three ", "line\n\n end\r\n\tx", "\U0001f600\u0378\U0001f600 z", "<s> <0x41> x",
             "antidisestablishmentarianism" * 20, "▁ ▁▁a", "naïve Straße — 12.5%", "aaaa" * 50]


def test_counts_equal_the_unigram_tokenizer(spark):
    vocabulary = read_vocabulary(tokenizer_file(None, "piece_bpe_32k.model"))
    tokenizer = Tokenizer(models.Unigram(list(vocabulary), unk_id=0, byte_fallback=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=False)
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    texts = [*ODD_TEXTS, *(r["text"] for r in docs.select("text").limit(60).collect())]
    rows = spark.createDataFrame([(k, t, 5) for k, t in enumerate([*texts, None])], "doc_id long, text string, n_tokens int")
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(rows, vocabulary).collect()}
    for k, text in enumerate(texts):
        own = text if not text.startswith("▁") else None  # the tokenizer adds no second mark there
        if own is not None:
            assert counts[k] == len(tokenizer.encode(own, add_special_tokens=False).ids), text[:50]
    assert counts[len(texts)] == 0


def test_of_equal_scores_the_longest_last_piece_stays():
    pieces = {"▁": -1.0, "a": -1.0, "b": -1.0, "ab": -2.0, "▁a": -2.0, "▁ab": -3.0}
    vocabulary = [("<unk>", 0.0), *pieces.items(), *((f"<0x{b:02X}>", 0.0) for b in range(256))]
    tokenizer = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    counts = PieceCounts(tuple(vocabulary))
    for text in ("ab", "aab", "abab", "ba", "b a ab"):
        assert counts.count(text) == len(tokenizer.encode("▁" + text.replace(" ", "▁")).ids)
