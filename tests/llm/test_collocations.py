import random
import re
from collections import Counter

import pandas as pd
import pytest

from reelspark.llm import collocations as C
from reelspark.llm.common import ASCII_LOWER


def plain_collocations(rows, least, longest, percent, top):
    """Brute force over all phrases of all texts."""
    counts = Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(ASCII_LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(longest + 1):
                for k in range(len(words) - max(size, 1) + 1):
                    counts[lang or "und", tuple(words[k:k + size])] += 1
    often = {(lang, p): a for (lang, p), a in counts.items() if len(p) > 1 and a >= least}
    parts = {(lang, p[i:j]) for (lang, p), b in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
             if j - i < len(p) and 100 * b >= percent * often[lang, p[i:j]]}
    found = []
    for (lang, p), a in often.items():
        n = counts[lang, ()]
        cut = min((1000 * a * n // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p)))
        if (lang, p) not in parts:
            found.append((lang, -cut[0], -a, " ".join(p).encode(), counts[lang, p[:cut[1]]], counts[lang, p[cut[1]:]], n))
    out, rank = [], Counter()
    for lang, score, a, phrase, left, right, n in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            out.append((lang, rank[lang], phrase.decode(), -a, left, right, n, -score))
    return out


def made_up_texts():
    """Few words, so that phrases of all lengths repeat; with phrases over signs, odd spaces, capitals and other scripts."""
    rng, rows = random.Random(3), []
    for k in range(900):
        words = [rng.choice(["a", "b", "New", "york", "É", "é", "x" * 300, "語", "\x1c", "c"]) for _ in range(rng.randrange(30))]
        if k % 3 == 0:
            words += ["The", "quick  brown", "fox\tjumps"] * 2
        rows.append((rng.choice([" ", " ", ", ", "\n"]).join(words), rng.choice(["en", "en", "fr", None])))
    return [*rows, (None, "en"), ("", None), (" . ", "de"), ("a " * 70_000, "fr"), *rows[:50]]


@pytest.mark.parametrize(("least", "longest", "percent", "top"), [(20, 5, 100, 2000), (60, 3, 80, 7)])
def test_collocations_equal_brute_force(spark, least, longest, percent, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(5)
    found = C.collocations(docs, least, longest, percent, top).orderBy("lang", "rank").collect()
    want = plain_collocations(rows, least, longest, percent, top)
    assert [tuple(r) for r in found] == want and len(want) > 15


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    monkeypatch.setattr(C, "CHUNK", 50)
    text = "one two three, four five. " * 20 + "no end " * 40
    batch = pd.DataFrame({"text": [text, "six seven", text], "language": [1, 2, 1]})
    sizes = [(len(words.number), rows[words.text].tolist()) for _, words, rows in C.chunks(batch)]
    assert sum(n for n, _ in sizes) == 2 * 180 + 2 and len(sizes) > 10
    assert {row for _, rows in sizes for row in rows} == {0, 1, 2}
    assert all(b"," not in p[:1] for p in C.parts(text.encode())) and b"no end no end" in list(C.parts(text.encode()))[-1]


def test_a_crowded_set_changes_no_count(spark):
    docs = spark.createDataFrame([(t, lang) for t, lang in made_up_texts()], "text string, lang string")
    full, small = ({(r["lang"], r["phrase"], r["n"]) for r in C.frequent_phrases(docs, 40, 4, bits=bits).collect()} for bits in (23, 6))
    assert full == small


def test_scores_are_exact_beyond_64_bits(spark):
    big = 9_007_199_254_740_993
    rows = [("en", "", 0, 3 * big), ("en", "a", 1, big), ("en", "b", 1, big - 2), ("en", "a b", 2, big - 4)]
    found = C.scored(spark.createDataFrame(rows, "lang string, phrase string, size int, n long"), 100).first()
    assert found["score"] == 1000 * (big - 4) * 3 * big // (big * (big - 2))


def test_no_documents(spark):
    assert C.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
