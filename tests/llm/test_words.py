import random

from reelspark.llm.words import SLICE, distinct_words


def test_distinct_words_equal_those_of_plain_python():
    rng = random.Random(3)  # made-up texts, one of them longer than what is looked at together
    texts = ["".join(rng.choices("aAbé \n\t\x0b ", k=k)) for k in (0, 1, 7, 500, 2 * SLICE, 40)]
    texts = [*texts, None, "  ", "\ud800 x"]
    words = [(t or "").encode("utf-8", "replace").lower().split() for t in texts]
    flat = [w for own in words for w in own]
    names, which, sizes = distinct_words(texts)
    assert sizes.tolist() == [len(own) for own in words]
    first = list(dict.fromkeys(flat))
    assert len(set(names.tolist())) == len(first) and [first[k] for k in which] == flat
    assert [len(x) for x in distinct_words([])] == [0, 0, 0]
