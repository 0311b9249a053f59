"""Quality rules, near duplicates, secrets and the pipeline against brute force and worked cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketframe.llm import near_duplicates, quality, secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}" for i in range(4000)]


def frame(spark, texts, first=0):
    return spark.createDataFrame([(first + i, t, "en", "s", None if t is None else len(t))
                                  for i, t in enumerate(texts)], SCHEMA)


def measured(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    covered = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), sum(map((text or "").count, "#*$%&|<>")),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measurements_equal_brute_force(spark):
    source = random.Random(3)
    texts = [None, "", " \n\t", "a", "a a a a a", "a b c a b c", " ", "x\x1cy"]
    texts += ["".join(source.choices(["a ", "b ", "c ", "é\n", "\n", "#", "\r", "a b c "], k=n))
              for n in range(1, 60)]
    rows = quality.with_ledger(frame(spark, texts)).select("doc.doc_id", "ledger.*").collect()
    for r in rows:
        assert measured(texts[r.doc_id]) == (
            r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert len(rows) == len(texts)


def test_policies_and_ablations_read_the_same_bits(spark):
    clean = " ".join(WORDS[:80])
    texts = [clean, "short", " ".join(["again"] * 80), " ".join(w + "###" for w in WORDS[:80])]
    ledger = quality.with_ledger(frame(spark, texts))
    kept = ledger.select("doc.doc_id", quality.passes(quality.BASE), quality.passes(quality.STRICT))
    assert sorted(map(tuple, kept.collect())) == [
        (0, True, True), (1, False, False), (2, False, False), (3, True, False)]
    report = {r.rule: (r.n_failed, r.n_only_this) for r in quality.ablation_report(ledger).collect()}
    assert report["symbols"] == (1, 1) and report["too_few_words"] == (1, 1)
    assert [r.doc_id for r in quality.keep_good(frame(spark, texts)).collect()] == [0]


def brute_groups(texts: list[str | None], words: int, percent: int) -> list[int]:
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.fixture
def copies() -> list[str | None]:
    source, texts = random.Random(8), [None, "", "one", "ONE", "one two", " \n"]
    for _ in range(12):
        base = source.choices(WORDS, k=source.choice((5, 40, 150)))
        for edits in (0, 0, 1, 3, 8, 20):
            copy = base.copy()
            for at in source.choices(range(len(copy)), k=edits):
                copy[at] = source.choice(WORDS)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("block", [1000, 7])
def test_near_duplicates_equal_brute_force(spark, copies, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", block)  # small blocks: families are split
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(frame(spark, copies), 4).collect()}
    expected = brute_groups(copies, 4, 80)
    assert [got[i].component_id for i in range(len(copies))] == expected
    assert [got[i].kept for i in range(len(copies))] == [g == i for i, g in enumerate(expected)]


def test_near_duplicates_of_no_rows(spark):
    none = frame(spark, ["a"]).where("doc_id < 0")
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_secrets_of_each_kind(spark):
    # All credentials here are made up for the test.
    key, digest = "AKIA" + "ABCDEFGH12345678", "0123456789abcdef" * 2
    text = f"é Token = \"abcdef\" {key} {digest} password=abc pwd: zH8$kq1!mP0w pwd: something"
    spans = secrets.find_secrets(text)
    assert [(kind, text[a:b]) for kind, a, b in spans] == [
        ("assign", 'Token = "abcdef'), ("access", key), ("hex", digest), ("guess", "zH8$kq1!mP0w")]
    assert secrets.mask(f"a {key} b") == "a [secret] b"
    docs = frame(spark, [None, "", f"x {key}"])
    rows = {r.doc_id: r for r in secrets.mask_secrets(docs).collect()}
    assert (rows[0].text, rows[1].text, rows[2].text, rows[2].n_chars) == (None, "", "x [secret]", 10)
    assert [len(r.spans) for r in secrets.scan_secrets(docs).orderBy("doc_id").collect()] == [0, 0, 1]


@pytest.mark.parametrize("name", [
    "aws_secret_access_key=", "DB_PASS=", "MYSQL_PWD=", "ssh_private_key=", "passwd: ", "api_key: ",
    "db2pass=", "x-auth: ", "SECRET_KEY = ", "dbPassword: "])
def test_credential_names_inside_longer_names(name):
    # The credential is made up for the test.
    assert secrets.mask(f"{name}p!9kQz2$Lm end") == f"{name}[secret] end"
    assert secrets.find_secrets("bypass: p!9kQz2$Lm") == []


def test_values_that_fixed_patterns_find_in_part_are_masked_whole():
    # The credentials are made up for the test.
    text = "password: hunter2!Zx9$kQ end"
    assert secrets.find_secrets(text) == [("assign", 0, 17), ("guess", 10, 24)]
    assert secrets.mask(text) == "[secret] end"
    assert secrets.find_secrets("password: x8Fk2pQz9Lm end") == [("assign", 0, 21)]


def test_known_patterns_take_few_guesses():
    weak = ("summer2019", "qwerty12345", "hunter2hunter2", "P@ssword", "20240131", "aaaaaaaaaaaa")
    assert all(secrets.guess_bits(value) < secrets.SECRET_BITS for value in weak)
    assert secrets.guess_bits("x8F!k2pQz9") >= secrets.SECRET_BITS


def test_only_known_words_are_cheap():
    # The credentials are made up for the test.
    for text in ("pwd: qzvkwpxjtbnmrlfh", "Bearer hwmzkqtrvbxjplnd", "db://me:kvqzjwxrtbpm@host"):
        assert [kind for kind, *_ in secrets.find_secrets(text)] == ["guess"]
    assert secrets.find_secrets("pwd: something, login: elephantgarden") == []
    assert 25_000 < len(secrets.ranked_words()) < 30_000


@pytest.mark.parametrize(("text", "value"), [
    # The credentials are made up for the test.
    ("pwd: zH8$kq1@mP0w.", "zH8$kq1@mP0w"), ("pwd: z,H8;k<q1>mP0w, then", "z,H8;k<q1>mP0w"),
    ("pwd='zH8\"kq1@mP0w,' x", "zH8\"kq1@mP0w,"), ("<b>pwd: zH8$kq1@mP0w</b>", "zH8$kq1@mP0w"),
    ("Pwd=zH8$kq1@mP0w;User ID=me", "zH8$kq1@mP0w"), ("login: pwd: zH8$kq1@mP0w", "zH8$kq1@mP0w"),
    ("db://me:zH8$kq1,mP0w@host/x@y", "zH8$kq1,mP0w"), ("db://:zH8$kq1@mP0w@host", "zH8$kq1@mP0w"),
    ("http://host:8080/a/long/path/Q7x$z", None), ("Pwd=guest;Database=production", None)])
def test_values_reach_to_their_end(text, value):
    assert [text[a:b] for _, a, b in secrets.find_secrets(text)] == ([value] if value else [])


def test_random_values_of_eight_characters_stand_out():
    # All credentials here are made up for the test.
    source = random.Random(41)
    mixed = "".join(map(chr, range(33, 127)))
    values = ["".join(source.choices(mixed, k=8)) for _ in range(500)]
    assert sum(secrets.guess_bits(value) >= secrets.SECRET_BITS for value in values) >= 450
    made = ("rainbow7 Tiger123 flower88 N1rvana1 qazwsx12 marina95 Pokemon! barney01 yellow99 c00kies! "
            "Phoenix3 asdf1234 falcon21 Matthew5 silver07 gandalf1 bigdaddy Scooter2 01021990 Monday1!").split()
    assert [v for v in made if secrets.guess_bits(v) >= secrets.SECRET_BITS] == []
    assert secrets.mask("pwd: xK9!mQ2$ end") == "pwd: [secret] end"


def test_long_values_are_judged_in_little_time():
    # Made-up values: a single repeat is easy to guess, mixed characters are not.
    assert secrets.find_secrets("pwd: " + "z" * 200_000) == []
    mixed = "x8F!k2pQz9" * 5 + "Zq!7" * 20_000
    assert secrets.find_secrets("pwd: " + mixed) == [("guess", 5, 5 + len(mixed))]


def test_guesses_equal_the_cheapest_of_all_segmentations():
    words, source = {"tree": 3, "house": 40, "eagle": 500}, random.Random(6)

    def cheapest(value: str, start: int = 0, tried: bool = False) -> float:
        if start == len(value):
            return 0.0
        costs = [bits + cheapest(value, end) for end, bits in secrets._segments(value, start, words)]
        if not tried:
            costs += [bits + cheapest(value, end, True)
                      for end, bits in secrets._tried_bits(value, start, math.inf)]
        return min(costs, default=math.inf)

    parts = ["tree", "House", "1999", "qwe", "aa", "x", "K", "7", "!", "eagle"]
    for _ in range(60):
        value = "".join(source.choices(parts, k=source.randint(1, 4)))
        assert secrets.guess_bits(value, words=words) == pytest.approx(cheapest(value))


def test_passwords_after_long_user_names_are_found():
    url = f"https://{'u' * 70}:x8F!k2pQz9@host.example/path"
    assert [url[a:b] for _, a, b in secrets.find_secrets(url)] == ["x8F!k2pQz9"]


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    clean = [" ".join(WORDS[at:at + 90]) for at in range(0, 900, 90)]
    docs = frame(spark, [*clean, clean[0] + " tail", "short", None])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(range(len(clean)))
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 2048
