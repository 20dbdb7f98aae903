"""Corpus operations against plain Python versions, on small made-up rows with odd ones among them:
nulls, empty and very long texts, repeated rows, ties, empty tables and clashing column names.
All names, chat turns and credentials here are invented for the tests."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstat.llm import chat_format, jaccard_join, language_id, metric_search, mixing, pieces, projection_forest, secrets, substring_dedup, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id bigint, text string, lang string, source string, tile string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 4 else None, "x") for i, t in enumerate(texts)], DOCUMENT)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeéß", k=5)) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 90))) for _ in range(40)]
    near = [" ".join(w if rng.random() > 0.02 else "changed" for w in t.split()) for t in base[:15]]
    passage = " ".join(rng.choices(words, k=25))
    shared = [f"{t}\n{passage}\t{t[:50]}" for t in base[20:30]]
    odd = [None, "", "  \n", "One", "one", "a b c d", "A B C D", "same word " * 3000, base[0], base[0].upper()]
    return base + near + shared + odd


def test_chat_turns_are_read_back(spark):
    turns = [(1, 1, "assistant", "</s>"), (1, 0, "user", "[INST] <|im_end|>"), (1, 2, "assistant", "<\\/s>"), (1, 2, "assistant", None), (2, None, None, "x")]
    df = spark.createDataFrame([(*t, "y") for t in turns], "conv_id bigint, turn bigint, role string, text string, formatted string")
    made = chat_format.format_conversations(df)
    found = {r.conv_id: r for r in made.select("*", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", "[INST] <|im_end|>"), ("assistant", "</s>"), ("assistant", ""), ("assistant", "<\\/s>")]
    assert found[1].formatted.count(chat_format.START) == 2
    assert "".join(s.text for s in found[1].segments) == found[1].formatted
    assert [tuple(t) for t in found[2].turns] == [("", "x")]
    assert made.limit(0).count() == 0


def test_conversation_digests_equal_plain_ones(spark):
    rng = random.Random(8)
    words = ["</s>", "[INST]", chat_format.START, chat_format.END, "<|im_next|>", "<|im_sep|>", "\\", "é𝄞", "\n", "", "yes", None]
    chats = {}
    for conv in range(40):
        for turn in range(rng.randint(1, 9)):
            parts = rng.choices(words, k=rng.randint(1, 4))
            text = None if None in parts else " ".join(parts)
            chats.setdefault(conv, []).append((turn, rng.choice(["user", "assistant", "system"]), text))
    rows = [(conv, *turn) for conv, turns in chats.items() for turn in turns]
    rng.shuffle(rows)
    found = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    want = {}
    for conv, turns in chats.items():
        learned = "".join(text or "" for _, role, text in turns if role == "assistant")
        listed = "".join(f"{role}\n{text or ''}\n" for _, role, text in turns)
        want[conv] = (len(turns), hashlib.sha256(listed.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == want


def test_mix_meets_its_targets(spark, texts):
    docs = documents(spark, texts)
    rows = mixing.mix(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    targets = {r.source: (r.source_size, r.target) for r in rows}
    assert sum(t for _, t in targets.values()) == pytest.approx(1.5 * sum(s for s, _ in targets.values()))
    assert all(t <= 2 * s for s, t in targets.values()) and all(r.taken <= 2 * r["size"] for r in rows)
    assert sorted(rows, key=str) == sorted(mixing.mix(docs.repartition(3)).collect(), key=str)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_columns_named_like_helpers_keep_their_values(spark):
    docs = documents(spark, ["some words here", "more of them"] * 20).withColumn("lang", F.lit("aa"))
    helpers = ("mix_source", "mix_rate", "mix_copy", "mix_copy_", "_copy", "lang_pred", "score", "language", "Language_Score")
    docs = docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in helpers})
    for kept in (mixing.mixed_documents(docs), language_id.in_a_known_language(docs, language_id.fit(docs))):
        rows = kept.collect()
        assert rows and kept.columns == docs.columns
        assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in helpers)


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = []
    for t in texts:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for i, x in enumerate(sets):
        for j in range(i):
            if x and sets[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = jaccard_join.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.near_duplicates(documents(spark, texts).limit(0)).count() == 0


def test_large_meetings_are_compared_two_blocks_at_a_time(spark, texts):
    # 300 classes of their own and a group of 100 share one anchor.
    rows = [(1, 20, True, i, 500, min(i, 300)) for i in range(400)]
    meetings = spark.createDataFrame(rows, "anchor bigint, band int, own boolean, node bigint, n_shingles bigint, group bigint")
    tiles = {}
    for r in jaccard_join._tiles(meetings, 80, 40, visits=True).collect():
        tiles.setdefault(r.tile, []).append(r)
    assert max(map(len, tiles.values())) < 3 * 40
    met = [frozenset((a.node, b.node)) for t in tiles.values() for i, a in enumerate(t) for b in t[:i] if a.group != b.group and (a.side == 0 or a.side != b.side)]
    assert len(met) == len(set(met)) == 300 * 299 // 2 + 300 * 100
    docs = documents(spark, texts)
    assert sorted(jaccard_join.near_duplicates(docs, block_rows=3).collect()) == sorted(jaccard_join.near_duplicates(docs).collect())


def test_repeated_passages_equal_brute_force(spark, texts):
    seen, want = set(), {}
    for i, t in enumerate(texts):
        w, gone = WORD.findall(t or ""), set()
        for s in range(len(w) - 19):
            window = tuple(w[s : s + 20])
            gone |= set(range(s, s + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in substring_dedup.without_repeats(documents(spark, texts)).collect()} == want
    assert substring_dedup.without_repeats(documents(spark, texts).limit(0)).count() == 0


def test_pieces_take_the_best_path_and_read_back(spark, texts):
    letters = ["▁", *"abcde", "ab", "abc", "de", "▁ab", "cde"]
    scores = [-3.0] * 6 + [-3.5, -7.0, -2.0, -4.0, -5.5]
    n = len(letters)
    vocabulary = pieces.PieceVocabulary(letters, list(range(n)), scores, list(range(n, n + 256)), [p.replace("▁", " ").encode() for p in letters] + [bytes([b]) for b in range(256)])
    score = dict(zip(letters, scores))

    def splits(word):
        heads = [p for p in letters if word.startswith(p)]
        return [[p, *rest] for p in heads for rest in splits(word[len(p) :])] if word else [[]]

    for word in ("abcde", "deabc", "cdecdeab"):
        best = max(sum(score[p] for p in split) for split in splits("▁" + word))
        assert sum(scores[i] for i in vocabulary.encode([word])[0]) == best
    odd = [*texts, "▁", " a  ▁b ", "e" * 5000, "𝄞\x00"]
    docs = documents(spark, odd).withColumn("token_ids", F.lit("clash"))
    found = pieces.decoded(pieces.encoded(docs, vocabulary), vocabulary).collect()
    assert {r.doc_id: r.decoded_text for r in found} == {i: t or "" for i, t in enumerate(odd)}
    at_once = pieces.encoded(docs.withColumn("decoded_text", F.lit("clash")), vocabulary, read_back=True)
    assert sorted(at_once.select(*found[0].__fields__).collect()) == sorted(found)


def test_words_without_spaces_take_the_best_path_too():
    rng = random.Random(5)
    letters = "abcdefgh"
    names = ["▁", *letters, *{"".join(rng.choices(letters, k=n)) for n in (2, 2, 2, 3, 3, 4) for _ in range(4)}]
    scores = [-rng.uniform(2, 9) for _ in names]
    n = len(names)
    vocabulary = pieces.PieceVocabulary(names, list(range(n)), scores, list(range(n, n + 256)), [p.replace("▁", " ").encode() for p in names] + [bytes([b]) for b in range(256)])
    words = ["".join(rng.choices(letters, k=k)) for k in (1, 7, 23, 24, 25, 60, 61, 300, 2000)]
    for word, ids in zip(words, vocabulary.encode(words)):
        best = [0.0]
        for end in range(1, len(word) + 2):
            best.append(max(best[end - len(p)] + s for p, s in zip(names, scores) if ("▁" + word)[:end].endswith(p)))
        assert sum(scores[i] for i in ids) == pytest.approx(best[-1]) and vocabulary.decode(ids) == word


def test_secrets_are_found_through_layers(spark):
    wrapped = base64.b64encode(gzip.compress(b"my password=hunter2secret ok")).decode()
    text = f"é token: abcdef {wrapped} api%5Fkey%3Dabcdefg AKIA{'Q' * 16} {'0f' * 12} token=abc"
    base, every = secrets.find_secrets(text)
    assert [text[a:b] for a, b, _ in base] == ["token: abcdef", "AKIA" + "Q" * 16, "0f" * 12]
    assert [text[a:b] for a, b, _ in set(every) - set(base)] and {wrapped, "api%5Fkey%3Dabcdefg"} <= {text[a:b] for a, b, _ in every}
    docs = documents(spark, [text, None, "", "clean words"])
    assert [r.n_assign for r in secrets.scan_documents(docs).orderBy("doc_id").collect()] == [1, 0, 0, 0]
    left = [r.text for r in secrets.redact_documents(docs).orderBy("doc_id").collect()]
    assert "abcdef" not in left[0] and wrapped not in left[0] and left[1:] == [None, "", "clean words"]


def _run_end(text, at, allowed):
    while at < len(text) and text[at] in allowed:
        at += 1
    return at


def _plain_secrets(text):
    """Secrets that ``text`` shows as they are, found one character at a time."""
    digits, upper = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def assigned(at):
        for name in ("password", "passwd", "secret", "token", "api_key", "apikey"):
            if text[at : at + len(name)].isascii() and text[at : at + len(name)].lower() == name:
                at += len(name)
                at = _run_end(text, at + (text[at : at + 1] in ("'", '"')), " ")
                if text[at : at + 1] not in (":", "="):
                    return None
                at = _run_end(text, at + 1, " ")
                at += text[at : at + 1] in ("'", '"')
                end = _run_end(text, at, digits + upper + upper.lower() + "+/_.=-")
                return (end, end - at >= 6) if end > at else None

    def access(at):
        end = _run_end(text, at + 4, digits + upper)
        return (end, end - at >= 20) if text.startswith("AKIA", at) and end > at + 4 else None

    def hexadecimal(at):
        end = _run_end(text, at, digits + "abcdef")
        return (end, end - at >= 24) if end > at else None

    found = []
    for order, (kind, match) in enumerate([("assign", assigned), ("access", access), ("hex", hexadecimal)]):
        at = 0
        while at < len(text):
            hit = match(at)
            if hit and hit[1]:
                found.append((at, order, f"{kind}:{at}:{hit[0]}"))
            at = hit[0] if hit else at + 1
    return [name for _, _, name in sorted(found)]


def test_plain_secrets_equal_a_character_wise_search(spark):
    rng = random.Random(9)
    parts = ["password", "PassWD", "secret", "to\u212aen", "Token", "api_key", "APIKEY", "=", ":", "==", " ", "  ", "'", '"', "hunter2", "x", "é", "𝄞", "\n", "AKIA", "AKIAAKIA", "0A1B2C3D4E5F6G7H", "0123456789ab", "deadbeef", "f" * 24]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(4000)] + [None, ""]
    rows = secrets.scan_documents(documents(spark, texts)).collect()
    assert {r.doc_id: r.base for r in rows} == {i: ",".join(_plain_secrets(t or "")) for i, t in enumerate(texts)}
    for r in rows:
        kinds = [find.split(":")[0] for find in r.base.split(",")]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(kinds.count(k) for k in ("assign", "access", "hex"))
        assert set(r.base.split(",")) <= set(r.spans.split(","))
    assert sum(r.n_assign for r in rows) > 100 and sum(r.n_access for r in rows) > 100 and sum(r.n_hex for r in rows) > 100


def test_every_copy_of_a_wrapped_secret_is_found():
    # The password is made up for the test.
    wrapped = base64.b64encode(b"my password=hunter2secret ok").decode()
    escaped = "%70assword=hunter2secret"
    assert secrets.redacted(f"a {wrapped} b {wrapped} c") == "a [assign] b [assign] c"
    assert secrets.redacted(f"a {escaped} b {escaped} c {wrapped}") == "a [assign] b [assign] c [assign]"


@pytest.mark.parametrize("odd", ["\u00a0", "\ufeff", "\u200d", "\x1b[31m", "\x00"])
def test_odd_characters_do_not_hide_wrapped_secrets(odd):
    # The password and the broken bytes are made up for the test.
    wrapped = base64.b64encode(f"{odd}my password=hunter2secret ok".encode()).decode()
    assert secrets.redacted(f"a {wrapped} b") == "a [assign] b"


def test_broken_bytes_do_not_hide_wrapped_secrets():
    # The password and the broken bytes are made up for the test.
    wrapped = base64.b64encode(b"\xe9t\xe9 password=hunter2secret ok").decode()
    assert secrets.redacted(f"a {wrapped} b") == "a [assign] b"
    escaped = "".join(f"%{byte:02X}" for byte in b"password=hunter2secret")
    assert secrets.redacted(f"a %E9%FF{escaped}%C3 b") == "a %E9%FF[assign]%C3 b"
    assert secrets.redacted("a \\ud83d\\u0070assword=hunter2secret b") == "a \\ud83d[assign] b"


def test_compression_is_undone_to_the_end():
    # The password is made up for the test.
    secret = b"my password=hunter2secret ok"
    cases = [
        gzip.compress(zlib.compress(gzip.compress(secret))),
        gzip.compress(b"first") + gzip.compress(secret),
        gzip.compress(secret[:8]) + gzip.compress(secret[8:]),
        gzip.compress(b"first") + gzip.compress(gzip.compress(secret)),
        gzip.compress(secret)[:-6],
    ]
    for data in cases:
        assert secrets.redacted(f"a {base64.b64encode(data).decode()} b") == "a [assign] b"


def test_little_memory_is_needed_for_texts_that_inflate_a_lot():
    # The password is made up for the test.
    zeros = zlib.compressobj()
    data = b"".join([*(zeros.compress(bytes(1 << 20)) for _ in range(100)), zeros.compress(b"password=hunter2secret"), zeros.flush()])
    text = f"a {base64.b64encode(gzip.compress(data)).decode()} b"
    tracemalloc.start()
    try:
        assert secrets.redacted(text) == "a [assign] b"
        assert tracemalloc.get_traced_memory()[1] < 50e6
    finally:
        tracemalloc.stop()


def test_secrets_across_windows_of_inflated_text_are_found():
    # The text and the password are made up for the test.
    window = secrets._WINDOW_BYTES
    for before in (window - 12, window - 3, 3 * window - 9):
        for filler in (b"a, ", b"word\n"):
            data = (filler * before)[:before] + b" password=hunter2secret, " + filler * 9
            assert secrets.redacted(f"a {base64.b64encode(zlib.compress(data)).decode()} b") == "a [assign] b"


def test_wrapped_secrets_are_found_over_lines_and_after_paths():
    # The text and the password are made up for the test.
    rng = random.Random(4)
    filler = " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60)).encode()
    for data in (filler[:50] + b" password=hunter2secret " + filler, gzip.compress(filler + b" password=hunter2secret")):
        code = base64.b64encode(data).decode()
        for width in (64, 76):
            for gap in ("\n", "\r\n", "\n  ", "\\n"):
                lines = gap.join(code[i : i + width] for i in range(0, len(code), width))
                assert secrets.redacted(f"see config:\n{lines}\n\nregards") == "see config:\n[assign]\n\nregards"
                assert secrets.redacted(f"the config\n{lines} regards") == "the config\n[assign] regards"
    for before in ("example.com/a/", "example.com/ab/", "x-", "some_", "/abc/"):
        for data in (b"my password=hunter2secret ok", gzip.compress(b"my password=hunter2secret ok")):
            assert secrets.redacted(f"{before}{base64.b64encode(data).decode()} b") == f"{before}[assign] b"


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 8)).astype(np.float32)
    x = np.concatenate([x, x[:20] + 0.05 * rng.normal(size=(20, 8)).astype(np.float32), x[:5]])
    rows = [(i, v.tolist(), i % 2 if i < 60 else (i - 60) % 20 % 2, "z") for i, v in enumerate(x)]
    odd = [(900, None, 0, "z"), (901, [0.0] * 8, 0, "z"), (902, [float("nan")] * 8, 0, "z"), (903, [None] * 8, 0, "z"), (904, x[0].tolist(), None, "z")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int, node string")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(x), dtype=bool)
    found = {r.vec_id: r for r in projection_forest.near_duplicate_vectors(df).collect()}
    assert [found[i].n_links for i in range(len(x))] == near.sum(axis=1).tolist()
    assert all(found[i].kept and not found[i].n_links for i in range(900, 905)) and len(found) == len(rows) + 5


@pytest.mark.parametrize("size", [16, 768])
def test_trees_split_and_keep_links_at_any_dimension(spark, monkeypatch, size):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(1500, size))
    x = np.concatenate([x, x[:500] + 0.3 * rng.normal(size=(500, size))])
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<double>, label int")
    monkeypatch.setattr(projection_forest, "LEAF_ROWS", 250)
    classes = df.select(F.col("vec_id").alias("node"), F.lit("one").alias("space"), F.col("embedding").alias("vector"))
    leaves = [r["count"] for r in projection_forest._leaves(classes, projection_forest.TREES).groupBy("leaf").count().collect()]
    assert max(leaves) < 600 and len(leaves) > 4 * projection_forest.TREES
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = ((unit @ unit.T >= 0.93) & ~np.eye(len(x), dtype=bool)).sum(axis=1)
    found = np.array([r.n_links for r in projection_forest.near_duplicate_vectors(df).orderBy("vec_id").collect()])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 500


@pytest.mark.parametrize("coalescing", ["true", "false"])
def test_best_matches_equal_brute_force(spark, monkeypatch, coalescing):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 8)).astype(np.float32)
    x[50:80] = x[:30]  # ties
    rows = [(i, v.tolist(), "z") for i, v in enumerate(x)]
    odd = [(900, None, "z"), (901, [float("nan")] * 8, "z"), (902, [None] * 8, "z"), (None, x[0].tolist(), "z")]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, tree string")
    monkeypatch.setattr(metric_search, "TREE_ROWS", 40)
    monkeypatch.setattr(metric_search, "QUERY_ROWS", 5)
    monkeypatch.setattr(metric_search, "PAGE_ROWS", 15)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalescing)
    try:
        found = sorted(map(tuple, metric_search.top_k(df, F.col("vec_id") % 10 == 0, k=4).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    whole = np.floor(1024 * x.astype(float)).astype(int)
    want = []
    for q in range(0, 300, 10):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(300) if i != q)[:4]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert found == want
    assert metric_search.top_k(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_archives_are_read_back(spark, scratch):
    long = "<p>é</p>" * 40
    pages = spark.createDataFrame([(3, "http://a.example/x y\r\n", long), (1, None, long), (2, "u", None), (4, "u", "short"), (5, "u", "short")], "page_id bigint, url string, html string")
    warc.write_pages(pages, f"{scratch}/pages")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_pages(spark, f"{scratch}/pages").collect()}
    n = len(long.encode())
    assert found == {1: (n, "response", None), 3: (n, "revisit", 1), 2: (0, "response", None), 4: (5, "response", None), 5: (5, "response", None)}


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    sounds = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(30)), lang) for i in range(300) for lang in ["aa" if i % 2 else "bb"]]
    df = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !", "bb")], "doc_id bigint, text string, lang string").withColumn("score", F.lit(1))
    found = language_id.identified(df, language_id.fit(df)).withColumn("held", language_id.is_held_out(F.col("doc_id"))).collect()
    held = [r.lang == r.lang_pred for r in found if r.held and r.doc_id < 900]
    assert len(held) > 30 and sum(held) >= 0.95 * len(held)
    assert {r.lang_pred for r in found if r.doc_id >= 900} == {"und"}
    assert {r.lang_pred for r in language_id.identified(df, language_id.fit(df.limit(0))).collect()} == {"und"}


def test_documents_stay_when_no_language_is_known(spark):
    docs = documents(spark, ["some words", "é", "12 !", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.in_a_known_language(docs, language_id.fit(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [0, 1]
