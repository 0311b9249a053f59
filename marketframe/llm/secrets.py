"""Secret scans: fixed credential patterns, and other credential values that are hard to guess.

A value that stands where a credential is expected, as in ``pwd: ...``, counts as a secret when it
would take many guesses. The fewest guesses come from dynamic programming over all ways to cut the
value into words, dates, repeats, keyboard walks and characters tried one by one.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_right
from functools import lru_cache
from math import inf, log2
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from marketframe.llm.batches import slices, tokenizer_file

#: Kinds of fixed patterns in their order, with the least length of the group that decides.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 24),
}
GUESSED = "guess"
KINDS = (*PATTERNS, GUESSED)
#: Names of credentials. Short ones begin a word or follow a sign or digit, as in DB_PASS; long ones
#: may end any name.
NAME = (r"(?:password|passwd|secret|token|(?:api|private|access|secret)[ _-]?key"
        r"|(?<![a-z])(?:pwd|pass|passcode|passphrase|credentials?|auth|login))")
#: Where a credential is expected though no fixed pattern applies; the last group is its value. It
#: ends at white space or its closing quote. Without an opening one, a quote ends it unless a letter or
#: digit follows, and so do a tag and the next field, as in ``pwd=...;host=...``. In a URL it ends at
#: the last @ before the path; a port is no value.
CONTEXT = re.compile(
    rf"""(?:{NAME}["']?(?:\s*[:=]\s*|\sis\s)(?!["']?{NAME}["']?\s*[:=])|\bbearer\s)"""
    r"""(?:(["'])(?:bearer\s|basic\s)?((?:(?!\1)\S)++)"""
    r"""|(?:bearer\s|basic\s)?((?:[^\s"'<,;&]|["'](?=[a-z0-9])|[,;&](?![a-z_][a-z_\x20]{1,30}[=:])"""
    r"""|<(?!/[a-z]|(?:a|b|br|code|div|em|i|li|p|span|strong|td|tr)[\s/>]))++))"""
    r"""|://[^\s/:@]*+:(?!\d{1,5}(?:[/?#\s]|\Z))([^\s"'<>@]+(?:@[^\s"'<>/@]+(?=@))*)""",
    re.ASCII | re.IGNORECASE)
#: What may follow a value directly, and punctuation that otherwise isn't part of its end.
CLOSING, TRAILING = frozenset("\"'@"), ".,;:)]}>"
#: A value that takes at least 2 to this power guesses is a secret. That is just above eight letters of
#: one case, which may be an unknown word. Nine in ten random values of eight letters, digits and signs
#: take more guesses, and few that people make up do.
SECRET_BITS = 38.0

#: Frequent parts of passwords, the most frequent first.
COMMON_WORDS = (
    "password", "admin", "welcome", "letmein", "login", "secret", "dragon", "monkey", "master",
    "football", "baseball", "sunshine", "princess", "shadow", "superman", "iloveyou", "trustno",
    "hello", "freedom", "whatever", "changeme", "default", "example", "test", "user", "root",
    "guest", "pass", "love", "summer", "winter", "spring", "autumn", "company", "server",
)
LOOKALIKES = str.maketrans("013457@$!", "oleastasi")
WALKS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz",
         "1qaz2wsx3edc4rfv5tgb6yhn7ujm", "1q2w3e4r5t6y7u8i9o0p")
STEPS = {a + b for row in WALKS for a, b in zip(row, row[1:], strict=False)}
STEPS |= {step[::-1] for step in STEPS}
DATE = re.compile(r"(?:(?:19|20)\d\d[-/.]?[01]?\d[-/.]?[0-3]?\d|[0-3]?\d[-/.]?[01]?\d[-/.]?(?:19|20)\d\d"
                  r"|(?:19|20)\d\d)")
REPEAT = re.compile(r"(.{1,8}?)\1+", re.DOTALL)
#: Bits for a date, and for where a keyboard walk starts.
DATE_BITS, WALK_BITS = 15.2, 6.0
#: The vocabulary whose whole words are the word list, and the lengths of words that count.
WORD_FILE, WORD_LENGTHS = "word_bpe_49k.json", range(4, 17)


@lru_cache(maxsize=1)
def ranked_words() -> dict[str, int]:
    """About 28,000 English words by rank, the most frequent first.

    They are the pieces that end a word in a vocabulary file, which lists frequent pieces first.
    """
    model = json.loads(tokenizer_file(WORD_FILE))["model"]
    pieces, suffix = model["vocab"], model["end_of_word_suffix"]
    ends = (piece.removesuffix(suffix) for piece in sorted(pieces, key=pieces.get)
            if piece.endswith(suffix))
    words = (end for end in ends if len(end) in WORD_LENGTHS and end.isascii() and end.isalpha())
    return {word: rank for rank, word in enumerate(words, 1)}


def _class_size(character: str) -> int:
    """How many characters the class has: digits, capitals, other letters or signs."""
    if character.isdigit():
        return 10
    return 26 if character.isalpha() else 33


def _tried_bits(value: str, start: int, enough: float):
    """Ends and costs of the spans from ``start`` whose characters are tried one by one.

    Each character may be of any class that the span mixes. The last span takes ``enough`` bits.
    """
    classes, size = set(), 0
    for end in range(start + 1, len(value) + 1):
        character = value[end - 1]
        kind = (_class_size(character), character.isupper())
        if kind not in classes:
            classes.add(kind)
            size += kind[0]
        bits = (end - start) * log2(size)
        yield end, bits
        if bits >= enough:
            return


def _segments(value: str, start: int, words: dict[str, int]):
    """Ends and costs of the known patterns that begin at ``start``."""
    plain = value[start:start + WORD_LENGTHS[-1]].lower().translate(LOOKALIKES)
    for rank, word in enumerate(COMMON_WORDS):
        if plain.startswith(word):
            changed = value[start:start + len(word)] != word
            yield start + len(word), log2(rank + 2) + changed
    for length in WORD_LENGTHS[:max(0, len(plain) - WORD_LENGTHS[0] + 1)]:
        if rank := words.get(plain[:length]):
            changed = value[start:start + length] != plain[:length]
            yield start + length, log2(rank + 1) + changed
    if date := DATE.match(value, start):
        yield date.end(), DATE_BITS
    end = start + 1
    while end < len(value) and value[end - 1:end + 1].lower() in STEPS:
        end += 1
    if end - start >= 3:
        yield end, WALK_BITS + log2(end - start)
    if repeat := REPEAT.match(value, start):
        block = repeat[1]
        *_, (_, bits) = _tried_bits(block, 0, inf)
        yield repeat.end(), bits + log2((repeat.end() - start) / len(block))


def guess_bits(value: str, enough: float = inf, words: dict[str, int] | None = None) -> float:
    """Base-2 logarithm of the guesses that the cheapest segmentation of ``value`` takes.

    Segmentations are not followed beyond ``enough`` bits, which keeps long values cheap; the
    result is then at least that much. ``words`` holds the ranks of known words (default:
    ``ranked_words``).
    """
    words = ranked_words() if words is None else words
    # Two spans of tried characters never meet, or each could pass for one of fewer classes.
    known = [0.0, *[inf] * len(value)]
    best = known.copy()
    for start in range(len(value)):
        if best[start] < enough:
            for end, bits in _segments(value, start, words):
                known[end] = min(known[end], best[start] + bits)
                best[end] = min(best[end], known[end])
        if known[start] < enough:
            for end, bits in _tried_bits(value, start, enough - known[start]):
                best[end] = min(best[end], known[start] + bits)
    return best[-1]


def find_secrets(text: str, words: dict[str, int] | None = None) -> list[tuple[str, int, int]]:
    """Kind, start and end (exclusive, in code points) of all secrets of a text, by start.

    The kinds of PATTERNS come first where starts are equal. A guessed value is left out if their
    spans cover all of it.
    """
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [(kind, *match.span()) for match in pattern.finditer(text)
                  if match.end(group) - match.start(group) >= least]
    known: list[list[int]] = []
    for start, end in sorted((start, end) for _, start, end in found):
        if known and start <= known[-1][1]:
            known[-1][1] = max(known[-1][1], end)
        else:
            known.append([start, end])
    for match in CONTEXT.finditer(text):
        start, end = match.span(match.lastindex)
        if text[end:end + 1] not in CLOSING:
            end = start + len(text[start:end].rstrip(TRAILING))
        before = bisect_right(known, start, key=itemgetter(0))
        covered = before > 0 and known[before - 1][1] >= end
        if not covered and guess_bits(text[start:end], SECRET_BITS, words) >= SECRET_BITS:
            found.append((GUESSED, start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All secrets of every whole text: ``key`` and ``spans``, an array of kind, start and end.

    A null or empty text has none. Null keys and repeated rows are kept as they are.
    """
    source = docs.select(docs[key].alias(key), docs[text].alias("_text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    words = ranked_words()  # read here, so executors need no file

    def run(batches):
        for batch in slices(batches, "_text"):
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True))
                      for s in find_secrets(t or "", words)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(span))],
                                             names=[key, "spans"])

    kind = source.schema[0].dataType.simpleString()
    return source.mapInArrow(
        run, f"`{key}` {kind}, spans array<struct<kind:string,start:long,end:long>>")


def mask(text: str, label: str = "[secret]", words: dict[str, int] | None = None) -> str:
    """The text with ``label`` in place of every secret; overlapping ones get one label."""
    parts, at = [], 0
    for _, start, end in find_secrets(text, words):
        if start >= at:
            parts += [text[at:start], label]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text", length: str = "n_chars") -> DataFrame:
    """The documents with all secrets masked; ``length``, if there is one, follows the new text.

    All rows and columns stay, and so does a null text with its length.
    """
    at = docs.columns.index(text)
    size = docs.columns.index(length) if length in docs.columns else None
    words = ranked_words()  # read here, so executors need no file

    def run(batches):
        for batch in slices(batches, text):
            columns, old = list(batch.columns), batch.column(at).to_pylist()
            new = [t if t is None else mask(t, words=words) for t in old]
            columns[at] = pa.array(new, pa.string())
            if size is not None:
                was = columns[size].to_pylist()
                columns[size] = pa.array([n if t is None else len(t)
                                          for t, n in zip(new, was, strict=True)], columns[size].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
