"""Personal data: plain finds against the bare patterns, and learned ones on texts labelled by how they
were made. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from reelstat.llm import personal_data
from reelstat.llm.personal_data import Span

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind, said):
    digits = [int(d) for d in re.findall("[0-9]", said)]
    if kind == "ip":
        return all(int(p) <= 255 for p in said.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def bare_patterns(text):
    return [Span(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if fits(kind, m[0])]


def test_plain_finds_equal_the_bare_patterns():
    rng = random.Random(5)
    parts = ["@", "a", "b.c", ".", "-", " ", "+", "1", "25", "255", "256.1", "0007", "4111 1111", "1111-1111", "(", ")", "é", "٣", "\n", "x@y.z"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(20000)]
    for text in [*texts, "a@b.c.d@e.f", "a@@b.c", "1.2.3.4.5.6.7.8", "4111111111111111", "+1 (202) 555-0100 ext"]:
        assert personal_data.plain_spans(text) == bare_patterns(text), text


def test_long_runs_are_read_once():
    text = "a" * 300_000 + " " + "7" * 300_000 + "@" * 1000
    assert personal_data.plain_spans(text) == []
    assert personal_data.proposals(text, []) == []


def made_up_documents(n, seed):
    """Texts with one thing each that is personal data, or only looks like it."""
    rng = random.Random(seed)

    def digits(k):
        return "".join(rng.choices("0123456789", k=k))

    given, family = ["Maria", "John", "Pierre", "Ursula", "David", "Carmen"], ["Oakfield", "Brunner", "Lemaire", "Castilla"]
    words = "walks under the grey sky while rain falls on quiet fields and people talk about plain things".split()
    for i in range(n):
        makes = [
            (True, lambda: f"please call {rng.choice(['me', 'us'])} phone (0{digits(3)}) {digits(3)}-{digits(4)}"),
            (True, lambda: f"write an email to {rng.choice('abcdef')}{digits(2)} [at] mail [dot] example [dot] org"),
            (True, lambda: f"this was said by dear {rng.choice(given)} {rng.choice(family)}"),
            (True, lambda: f"reach it at +1 (202) 555-{digits(4)}"),
            (False, lambda: f"see the order {digits(3)} {digits(4)} {digits(3)}"),
            (False, lambda: f"on the date 2019-0{rng.randint(1, 9)}-1{digits(1)}"),
            (False, lambda: f"stands in the museum Old {rng.choice(['Stone', 'River', 'Garden'])}"),
            (False, lambda: "nothing at all"),
        ]
        personal, make = makes[i % len(makes)]
        yield i, " ".join(rng.choices(words, k=8) + [make()] + rng.choices(words, k=8)), personal


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(i, t) for i, t, _ in made_up_documents(800, 1)]
    return personal_data.fit(spark.createDataFrame([*rows, (None, None), (1, "")], "doc_id bigint, text string"))


def test_held_out_texts_are_told_apart(classifier):
    wrong = [(t, personal_data.find_spans(t, classifier)[1]) for _, t, personal in made_up_documents(400, 2) if bool(personal_data.find_spans(t, classifier)[1]) != personal]
    assert len(wrong) <= 8, wrong[:5]


def test_documents_are_scanned_and_redacted(spark, classifier):
    text = "é write to jo.doe@mail.example.com or 10.0.0.1, card 4111 1111 1111 1111"
    df = spark.createDataFrame([(1, text, "x"), (2, None, "x"), (3, "", "x"), (4, "plain words", "x"), (4, "plain words", "x")], "doc_id bigint, text string, spans string")
    rows = {r.doc_id: r for r in personal_data.scan_documents(df, classifier).collect()}
    assert (rows[1].n_email, rows[1].n_ip, rows[1].n_card, rows[1].n_phone) == (1, 1, 1, 0)
    assert rows[1].base == "email:11:34,ip:38:46,card:53:72" and all(rows[i].spans == "" for i in (2, 3, 4))
    clean = personal_data.redact_documents(df, classifier)
    assert clean.columns == df.columns
    assert sorted(r.text or "" for r in clean.collect()) == ["", "", "plain words", "plain words", "é write to [email] or [ip], card [card]"]


def test_reliable_labelers_outweigh_a_random_one():
    rng = random.Random(1)
    counts, truth = {}, {}
    for _ in range(5000):
        y = rng.random() < 0.3
        said = "".join(str(int(y == (rng.random() < right))) for right in (0.9, 0.85, 0.5, 0.9))
        counts["loose", said] = counts.get(("loose", said), 0) + 1
        truth["loose", said] = truth.get(("loose", said), 0) + y
    likely, rates = personal_data.likelihoods(counts)
    assert rates[1][0] > 0.8 > 0.65 > rates[1][2]
    assert sum((p > 0.5) * (counts[k] - truth[k]) + (p <= 0.5) * truth[k] for k, p in likely.items()) < 0.08 * 5000


def test_no_documents_teach_nothing(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    untaught = personal_data.fit(empty)
    assert personal_data.scan_documents(empty, untaught).count() == 0
