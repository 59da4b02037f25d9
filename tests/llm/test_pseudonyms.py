import re
import time

import pytest

from reelspark.llm.pseudonyms import Permutation, Pseudonymizer, luhn, pseudonymize, session_key

# Invented values in the formats of personal data.
VALUES = {
    "email": ["an.42@mail8.example.com", "Jo+x@example.org"],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "phone": ["+1 (988) 555-2485", "(017) 555-7713", "+44 20 7946 0958", "212-555-0187"],
    "day": ["1984-02-29", "31/12/1999", "01.02.2003"],
    "social": ["123-45-6789"],
    "address": ["42.144.35.254", "1.2.3.4"],
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
}
INVALID = ["4111111111111112", "1999-02-30", "300.1.2.3", "000-12-3456", "DE88370400440532013000", "version 4.0.",
           "04dbebab91ab85687d33eeaaf9ac699e1188f962", "12:30", "1.5", "3.14.15"]


def shape(text):
    return re.sub(r"[A-Z]", "A", re.sub(r"[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("kind", VALUES)
def test_values_change_within_their_format(kind):
    own, other = Pseudonymizer("k"), Pseudonymizer("l")
    for value in VALUES[kind]:
        for text in (value, f"see {value}.", f"({value})", f"{value}### x", f"a\n{value}, {value}"):
            new, kinds = own.replace(text)
            assert set(kinds) == {kind} and value not in new, text
            if kind != "address":
                assert shape(new) == shape(text)
        new = own.replace(value)[0]
        assert own.replace(new)[1] == [kind]  # it is valid again
        assert own.replace(f"x {value}")[0] == f"x {new}" and other.replace(value)[0] != new


def test_equal_values_stay_linked_across_spellings():
    own = Pseudonymizer("k")
    digits = {re.sub(r"\D", "", own.replace(v)[0]) for v in ("4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111")}
    assert len(digits) == 1 and luhn(min(digits)[:-1]) == int(min(digits)[-1])


def test_other_numbers_stay():
    for text in INVALID:
        assert Pseudonymizer("k").replace(text) == (text, [])
    both = "+1 (269) 555-3296 4524132264652876 27.65.93.188"
    assert Pseudonymizer("k").replace(both)[1][0] == "phone" and len(Pseudonymizer("k").replace(both)[1]) >= 2


def test_permutation_is_one_to_one():
    permute = Permutation(b"k")
    for size in (1, 2, 10, 999):
        assert sorted(permute(k, size, "x") for k in range(size)) == list(range(size))


def test_names_in_every_script_are_replaced():
    # Invented addresses.
    own = Pseudonymizer("k")
    for name in ("иван", "Ζωή.7", "josé", "李伟", "अमित", "a_b"):
        new, kinds = own.replace(f"to {name}@mail.example.com, x")
        changed = new[3:].split("@")[0]
        assert kinds == ["email"] and new.endswith("@mail.example.com, x") and len(changed) == len(name)
        assert not any(a == b for a, b in zip(name, changed) if a not in "._") or changed != name
        assert own.replace(new)[1] == ["email"]
    two = own.replace("a.b@c.example.com-d.e@f.example.com")
    assert two[1] == ["email", "email"]


def test_time_grows_with_the_length_of_a_text():
    own, start = Pseudonymizer("k"), time.monotonic()
    for text in ("1" + "a" * 1_000_000, "0f" * 500_000, "@" * 500_000, "a@" * 300_000, "x@" + "a." * 400_000 + "1", "9-" * 400_000):
        assert own.replace(text)[1] == []
    assert own.replace("b" * 300_000 + "@example.com")[1] == ["email"]
    assert time.monotonic() - start < 20


def test_the_session_draws_a_key_unless_one_is_set(spark):
    name = "spark.reelspark.pseudonymKey"
    before = spark.conf.get(name, None)
    spark.conf.unset(name)
    drawn = session_key(spark)
    assert len(drawn) == 64 and session_key(spark) == drawn
    spark.conf.set(name, "own")
    assert session_key(spark) == "own"
    spark.conf.set(name, before) if before else spark.conf.unset(name)


def test_rows(spark):
    rows = [(1, "mail an.42@example.com", "a"), (1, "mail an.42@example.com", "a"), (None, None, None), (3, "", "b"), (4, "x " * 60_000 + "1.2.3.4", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kinds string")
    out = pseudonymize(docs, "k").collect()
    assert [r["pii_kinds"] for r in out] == [["email"], ["email"], [], [], ["address"]]
    assert out[0] == out[1] and out[2]["text"] is None and out[3]["text"] == "" and out[0]["kinds"] == "a"
    assert pseudonymize(docs.limit(0), "k").count() == 0
