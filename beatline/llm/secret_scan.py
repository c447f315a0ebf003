"""Secrets in text: fixed patterns plus a linear-chain conditional random field.

The patterns find credentials of known form.  The random field learns from
those finds what a secret looks like and where it stands, and tags further
ones: tokens are marked as the beginning, the inside or the outside of a secret
by their shape, their neighbours, the words before them and features of the
file.

Tokens can be part of a secret in a long run of key characters that holds a
digit, and in any run right behind a word that introduces secrets; every other
token is outside by definition.  The chain therefore falls apart into short
independent chains, and decoding each by Viterbi decodes the whole text exactly.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from beatline.llm.text import bounded_sample, documents, map_texts

# The patterns of known credentials, in the order that breaks ties of position,
# with the group that holds the secret and its least length.
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        6,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
# The same in one pattern for Spark's filter.
ANY_FIND = "|".join(
    [
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}""",
        "AKIA[A-Z0-9]{16}",
        "[0-9a-f]{24}",
    ]
)
TAGGED = "tagged"
KINDS = [*PATTERNS, TAGGED]

# Training also sees each find rewritten: another way to introduce a secret,
# with a secret over another alphabet, and harmless strings that hold digits.
LEADS = ["pwd ", "credential=", "Authorization: Bearer ", "passphrase = ", 'private_key: "', "auth: ", "password is "]
ALPHABETS = [string.ascii_letters + string.digits, string.hexdigits, string.ascii_letters + string.digits + "-_."]
HARMLESS = ["on 0000-00-00T00:00:00 ", "build_0.0.0-rc00 ", "see example.org/page/0000.html ", "file report_0000_final.txt "]

# Harmless text behind words that can introduce a secret; {} is a word of the text itself.
PLAIN_LEADS = ["password {} ", "the secret {} ", "a token {} ", "login {}-{} ", "passphrase is {} ", "auth {}, "]

_RUN = re.compile(r"[A-Za-z0-9+/_.=~-]{12,}")
# A word that introduces secrets, and the run behind it, of whatever characters.
_LED = re.compile(
    r"""(?:passwords?|passwd|passphrase|passcode|pwd|secret|token|credentials?|[_\x20-]key|auth|authorization|bearer|login)
    ["']?(?:\x20?[:=]+\x20?|\x20(?:is|was):?\x20|\x20)["']?(?=([^\s"'`,;<>()]{4,}))""",
    re.IGNORECASE | re.VERBOSE,
)
# One of these stands in every match of _LED; looking for them is far faster.
_STEMS = ["pass", "pwd", "secret", "token", "credential", "key", "auth", "bearer", "login"]
_PLAIN_WORD = re.compile(r"[^\W\d_]{3,}")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
_WORD = re.compile(r"\w+|[^\w\s]")

OUTSIDE, BEGIN, INSIDE = range(3)
# Characters of a tagged secret, at least.
SHORTEST = 4
BUCKETS = 1 << 14
# Bounds of what the random field learns from.
SAMPLE_DOCS = 1_500
SAMPLE_CHAINS = 3_000
LONGEST_CHAIN = 24
CHAINS_PER_TEXT = 200
FINDS_PER_TEXT = 20
# Features of a token; the last CONTEXT of them are about the words before the run.
FEATURES, CONTEXT = 12, 4
# Bounds of memory for one run: tokens scored at once, and tokens whose features are remembered.
PIECE_TOKENS = 1 << 14
REMEMBERED = 1 << 12

Span = tuple[int, int, str]

SPANS = T.ArrayType(
    T.StructType(
        [T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
    )
)


def pattern_spans(text: str) -> list[tuple[int, int, str, int]]:
    """(start, end, kind, start of the secret itself) of every pattern match."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        if kind == "assign" and "=" not in text and ":" not in text:
            continue
        for m in pattern.finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), m.end(), kind, m.start(group)))
    return found


def _shape(token: str) -> str:
    """Length band, character classes, how often they change, share of digits."""
    if len(token) == 1 and not token.isalnum():
        return token
    classes = ["d" if c.isdigit() else "u" if c.isupper() else "l" for c in token]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    digits = classes.count("d") * 4 // len(classes)
    return f"{min(len(token), 40) // 4}{''.join(sorted(set(classes)))}{min(changes, 12) // 3}{digits}"


def _bucket(name: str) -> int:
    return zlib.crc32(name.encode()) % (BUCKETS - 1) + 1


@dataclass
class Chain:
    """One run of key characters, which tokens fill without gaps."""

    text: str
    start: int
    end: int
    file: str

    def tokens(self) -> Iterator[tuple[int, int]]:
        return (m.span() for m in _TOKEN.finditer(self.text, self.start, self.end))

    def features(self) -> Iterator[list[int]]:
        """The feature buckets of each token, in order; only a few tokens are held at a time."""
        text, start, end = self.text, self.start, self.end
        before = [w.lower() for w in _WORD.findall(text[max(0, start - 40) : start])[-3:]]
        before = ["-"] * (3 - len(before)) + before
        around = [f"after {text[end : end + 1]}", f"file {self.file}", f"before {before[2]}"]
        around += [f"before2 {before[1]} {before[2]}", f"near {before[0]}", f"near {before[1]}"]
        same, size = [_bucket(n) for n in around], min(end - start, 64) // 8
        known: dict[tuple, list[int]] = {}
        left, token, shape = "<", None, ""
        for a, b in chain(self.tokens(), [(end, end)]):
            right = _shape(text[a:b]) if a < end else ">"
            if token is not None:
                key = (left, token, right)
                if key not in known:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    names = [
                        f"shape {shape}",
                        f"left {left} {shape[:1]}",
                        f"right {right} {shape[:1]}",
                        f"hex {not set(token) - set('0123456789abcdefABCDEF')} {min(len(token), 40) // 8}",
                        f"word {token.lower() if len(token) < 12 and not _DIGIT.search(token) else ''}",
                        f"at {left == '<'} {right == '>'} {size}",
                    ]
                    known[key] = [_bucket(n) for n in names] + same
                yield known[key]
                left = shape
            token, shape = text[a:b], right


def chains(text: str) -> list[Chain]:
    """Every run of characters that could hold a secret."""
    found = [m.span() for m in _RUN.finditer(text) if _DIGIT.search(m.group())]
    lower = text.lower()
    if any(stem in lower for stem in _STEMS):
        found += [m.span(1) for m in _LED.finditer(text)]
    if not found:
        return []
    runs: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if runs and a < runs[-1][1]:
            a, b = runs[-1][0], max(b, runs.pop()[1])
        runs.append((a, b))
    marks = sum(map(text.count, "={};<>")) * 200 // len(text)
    file = f"{min(marks, 5)} {min(len(runs), 8) // 3}"
    return [Chain(text, a, b, file) for a, b in runs]


@dataclass
class SecretTagger:
    """Weights of the random field: emissions per feature bucket, transitions."""

    emission: np.ndarray
    transition: np.ndarray

    def spans(self, text: str) -> list[Span]:
        """The secrets that Viterbi decoding finds in a text."""
        found = []
        for run in chains(text):
            labels = self._decode(self._scores(run))
            if not any(labels):
                continue
            at = None
            for (a, b), label in zip(chain(run.tokens(), [(0, 0)]), chain(labels, [OUTSIDE])):
                if label != INSIDE and at is not None:
                    if last - at >= SHORTEST:
                        found.append((at, last, TAGGED))
                    at = None
                if label == BEGIN:
                    at = a
                last = b
        return found

    def _scores(self, run: Chain) -> Iterator[list[float]]:
        """Scores of the three labels for each token, computed piece by piece."""
        rows = run.features()
        while piece := list(islice(rows, PIECE_TOKENS)):
            yield from self.emission[np.array(piece)].sum(axis=1).tolist()

    def _decode(self, scores: Iterable[Sequence[float]]) -> bytes:
        """The best labels.  Of a token seen, only one byte stays: where its three best paths came from."""
        (oo, ob, _), (bo, bb, bi), (io, ib, ii) = self.transition.tolist()
        rows = iter(scores)
        first = next(rows)
        outside, begin, inside = (float(m + s) for m, s in zip(self.transition[OUTSIDE], first))
        back = bytearray()
        for to_outside, to_begin, to_inside in rows:
            o, from_o = max((outside + oo, 0), (begin + bo, -1), (inside + io, -2))
            b, from_b = max((outside + ob, 0), (begin + bb, -1), (inside + ib, -2))
            i, from_i = max((begin + bi, -1), (inside + ii, -2))
            outside, begin, inside = o + to_outside, b + to_begin, i + to_inside
            back.append(-from_o - 4 * from_b - 16 * from_i)
        label = -max((outside + oo, 0), (begin + bo, -1), (inside + io, -2))[1]
        labels = bytearray([label])
        for step in reversed(back):
            label = step >> 2 * label & 3
            labels.append(label)
        labels.reverse()
        return bytes(labels)


# What the random field learns from: the features of each token, and its labels.
Example = tuple[list[list[int]], list[int]]


def labelled_chains(text: str, secrets: list[tuple[int, int]]) -> list[Example]:
    """Chains of a text, unless very long, with the labels that known secrets give their tokens."""
    out, runs = [], chains(text)
    secrets = sorted(secrets)
    starts = [a for a, _ in secrets]
    for run in runs[:: len(runs) // CHAINS_PER_TEXT + 1]:
        tokens = list(islice(run.tokens(), LONGEST_CHAIN + 1))
        if len(tokens) > LONGEST_CHAIN:
            continue
        labels = []
        # Patterns overlap at most once per kind, so few finds before a token can reach it.
        for a, b in tokens:
            near = secrets[max(0, bisect_left(starts, b) - len(PATTERNS)) : bisect_left(starts, b)]
            secret = next((s for s in near if a < s[1]), None)
            if secret is None:
                labels.append(OUTSIDE)
            else:
                going_on = labels and labels[-1] != OUTSIDE and a > secret[0]
                labels.append(INSIDE if going_on else BEGIN)
        out.append((list(run.features()), labels))
    return out


def examples(text: str) -> list[Example]:
    """What one text teaches: its own chains, and rewritten ones for some of its finds.

    A text without finds gets its rewritten ones at a word's beginning, so there
    is always something to learn from.
    """
    finds = pattern_spans(text)
    out = labelled_chains(text, [(secret, end) for _, end, _, secret in finds])
    if not finds:
        at = text.find(" ", zlib.crc32(text.encode()) % (len(text) or 1)) + 1
        finds = [(at, at, TAGGED, at)]
    for start, end, _, secret in finds[:: len(finds) // FINDS_PER_TEXT + 1]:
        draw = random.Random(zlib.crc32(text[secret : end + 20].encode()))
        before, after = text[max(0, start - 60) : start], text[end : end + 20]
        for lead in draw.sample(LEADS, 2):
            alphabet = draw.choice(ALPHABETS)
            new = "".join(draw.choices(alphabet, k=draw.randint(14, 44)))
            at = len(before) + len(lead)
            out += labelled_chains(before + lead + new + " " + after, [(at, at + len(new))])
        words = _PLAIN_WORD.findall(before + " " + after) or ["word"]
        phrase = draw.choice("-_.").join(draw.choices(words, k=draw.randint(3, 5)))
        short = "".join(draw.choices(string.ascii_letters + string.digits * 3 + "!&@#$", k=draw.randint(7, 13)))
        numbered = draw.choice(words) + "".join(draw.choices(string.digits, k=draw.randint(1, 4)))
        for new in [phrase, short, numbered]:
            lead = draw.choice(LEADS)
            if new == phrase and lead.strip('" ')[-1] in "=:":
                # Behind a sign, one word is enough.
                new = draw.choice([phrase, draw.choice(words)])
            at = len(before) + len(lead)
            out += labelled_chains(before + lead + new + " " + after, [(at, at + len(new))])
        for plain in draw.sample(PLAIN_LEADS, 2):
            out += labelled_chains(before + plain.format(*draw.choices(words, k=2)) + after, [])
        for plain in draw.sample(HARMLESS, 2):
            plain = re.sub("0", lambda _: draw.choice(string.digits), plain)
            out += labelled_chains(before + plain + after, [])
    return out


def fit_tagger(learned: list[Example], steps: int = 60, decay: float = 2e-3) -> SecretTagger:
    """Maximise the conditional likelihood of the labels, all chains at once.

    Each chain is seen twice, the second time without the words before it, so
    that a secret's own shape can carry the decision.
    """
    transition = np.zeros((3, 3))
    transition[OUTSIDE, INSIDE] = -1e4
    emission = np.zeros((BUCKETS, 3))
    if not any(any(labels) for _, labels in learned):
        emission[:, OUTSIDE] = 1.0
        return SecretTagger(emission, transition)
    n, longest = len(learned), max(len(labels) for _, labels in learned)
    features = np.zeros((2 * n, longest, FEATURES), dtype=np.int32)
    gold = np.full((2 * n, longest), -1)
    for k, (rows, labels) in enumerate(learned):
        features[k, : len(rows)] = features[n + k, : len(rows)] = rows
        gold[k, : len(rows)] = gold[n + k, : len(rows)] = labels
    features[n:, :, -CONTEXT:] = 0
    real = gold >= 0
    truth = np.eye(3)[np.maximum(gold, 0)] * real[..., None]
    squares, moves = np.full_like(emission, 1e-8), np.full_like(transition, 1e-8)
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    pairs[OUTSIDE] += truth[:, 0].sum(axis=0)
    ends = truth[np.arange(2 * n), real.sum(axis=1) - 1].sum(axis=0)
    pairs[:, OUTSIDE] += ends
    for _ in range(steps):
        expected, expected_pairs = _marginals(emission[features].sum(axis=2), transition, real)
        wrong = (truth - expected)[real]
        ids = features[real]
        slope = np.stack(
            [np.bincount(ids.ravel(), np.repeat(wrong[:, j], ids.shape[1]), BUCKETS) for j in range(3)], axis=1
        )
        slope -= decay * len(wrong) / 100 * emission
        slope[0] = 0
        squares += slope**2
        emission += 0.3 * slope / np.sqrt(squares)
        turn = pairs - expected_pairs
        turn[OUTSIDE, INSIDE] = 0
        moves += turn**2
        transition += 0.3 * turn / np.sqrt(moves)
    return SecretTagger(emission, transition)


def _marginals(scores: np.ndarray, transition: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected labels and label pairs by forward and backward sums, for all chains."""

    def logsum(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))

    n, steps, _ = scores.shape
    ahead = np.zeros_like(scores)
    ahead[:, 0] = transition[OUTSIDE] + scores[:, 0]
    for t in range(1, steps):
        moved = logsum(ahead[:, t - 1, :, None] + transition, 1) + scores[:, t]
        ahead[:, t] = np.where(real[:, t, None], moved, ahead[:, t - 1])
    total = logsum(ahead[:, -1] + transition[:, OUTSIDE], 1)
    behind = np.zeros_like(scores)
    behind[:, -1] = transition[:, OUTSIDE]
    pairs = np.zeros((3, 3))
    for t in range(steps - 2, -1, -1):
        onward = scores[:, t + 1] + behind[:, t + 1]
        moved = logsum(transition + onward[:, None, :], 2)
        behind[:, t] = np.where(real[:, t + 1, None], moved, behind[:, t + 1])
        joint = np.exp(ahead[:, t, :, None] + transition + onward[:, None, :] - total[:, None, None])
        pairs += joint[real[:, t + 1]].sum(axis=0)
    marginal = np.exp(ahead + behind - total[:, None, None]) * real[..., None]
    pairs[OUTSIDE] += marginal[:, 0].sum(axis=0)
    last = real.sum(axis=1) - 1
    pairs[:, OUTSIDE] += marginal[np.arange(n), last].sum(axis=0)
    return marginal, pairs


def train_tagger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> SecretTagger:
    """Fit the random field on about SAMPLE_DOCS documents with pattern finds, however
    rare these are, and as many of all documents.

    At most SAMPLE_CHAINS chains reach the driver.  Without any text the tagger
    adds nothing to the patterns.
    """
    kind = T.ArrayType(T.ArrayType(T.IntegerType()))

    def work(texts: list[str | None]) -> list[pa.Array]:
        # One flat list per chain: its labels, then the features of each token.
        rows = [[labels + [i for r in rows for i in r] for rows, labels in examples(t or "")] for t in texts]
        return [pa.array(rows, type=pa.list_(pa.list_(pa.int32())))]

    texts = docs.select(id_col, text_col).filter(F.length(text_col) > 0)
    telling = texts.filter(F.col(text_col).rlike(ANY_FIND))
    sample = bounded_sample(telling, id_col, SAMPLE_DOCS).unionAll(bounded_sample(texts, id_col, SAMPLE_DOCS))
    flat = map_texts(sample, [id_col], text_col, [T.StructField("chains", kind)], work)
    chosen = flat.select(id_col, F.explode("chains").alias("chain")).orderBy(F.xxhash64(id_col, "chain")).limit(SAMPLE_CHAINS)
    learned = []
    for row in chosen.collect():
        size = len(row.chain) // (1 + FEATURES)
        ids = np.array(row.chain[size:]).reshape(size, FEATURES)
        learned.append((ids.tolist(), row.chain[:size]))
    return fit_tagger(learned)


def text_spans(text: str | None, tagger: SecretTagger) -> list[Span]:
    """All secrets of a text by start, then kind: pattern finds, and tagged ones apart from them."""
    if not text:
        return []
    known = sorted((a, b, kind) for a, b, kind, _ in pattern_spans(text))
    starts = [a for a, _, _ in known]
    # How far the finds up to each one reach.
    reach = [0, *accumulate((b for _, b, _ in known), max)]
    more = [s for s in tagger.spans(text) if reach[bisect_left(starts, s[1])] <= s[0]]
    return sorted(known + more, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(
    docs: DataFrame, tagger: SecretTagger | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Spans of secrets in every whole text.

    Output: id, `spans` (array of kind, start, end in characters, end
    exclusive; empty for a null or empty text).  Without a `tagger` one is
    trained on the documents themselves.  Repeated rows are scanned each; an
    empty table gives no rows.  Time grows in proportion to the text, and a long
    run of key characters is decoded piece by piece.
    """
    tagger = tagger or train_tagger(docs, id_col, text_col)

    def work(texts: list[str | None]) -> list[pa.Array]:
        spans = [[{"kind": k, "start": a, "end": b} for a, b, k in text_spans(t, tagger)] for t in texts]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(spans, type=pa.list_(kind))]

    return map_texts(docs, [id_col], text_col, [T.StructField("spans", SPANS)], work)


def redact_secrets(docs: DataFrame, tagger: SecretTagger, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by `mark`."""

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        parts, at = [], 0
        for a, b, _ in text_spans(text, tagger):
            if a >= at:
                parts += [text[at:a], mark]
            at = max(at, b)
        return "".join([*parts, text[at:]]) if parts else text

    rest = [c for c in docs.columns if c != text_col]
    fields = [T.StructField(text_col, T.StringType())]

    def work(texts: list[str | None]) -> list[pa.Array]:
        return [pa.array([clean(t) for t in texts], type=pa.string())]

    return map_texts(docs, rest, text_col, fields, work).select(*docs.columns)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: finds per pattern, a digest of them, and all spans."""
    found = find_secrets(documents(spark, sf_dir))
    known = F.filter("spans", lambda s: s["kind"] != TAGGED)
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
