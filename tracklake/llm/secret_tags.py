"""Secret spans: fixed patterns, extended by a conditional random field.

Three patterns find credentials with a fixed form.  A linear-chain
conditional random field then tags every token of a text as the beginning of a
secret, its inside, or outside, from the token's shape, its neighbours and the
file it stands in, and adds what the patterns miss: short values beside a
credential's name, keys broken over several tokens, keys of unlisted services.

Tokens are runs of the characters that keys are written in.  Every token is
scored, a whole text at a time.  Where a token's score for outside is so high
that no neighbour can outweigh it, the chain falls apart, so Viterbi decoding
only runs between such tokens; the result is the best path of the whole
document.  The field is trained on the patterns' own findings in a sample of
documents, and on altered copies of them that the patterns miss: under another
name, of few letters, or unnamed.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.batches import map_texts

KINDS = ("assign", "access", "hex", "tagged")
# Expected number of documents whose tokens train the field.
SAMPLE_DOCS = 4000
# Longest stretch used in training; decoding has no limit.
TRAIN_TOKENS = 24

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_UNPLAIN = re.compile(r"[0-9]|[a-z][A-Z]")
_TOKEN_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-")
_NAMES = re.compile(r"pass|pwd|secret|token|key(?!word|board|note)|auth(?!or(?!i[sz]))|cred|bearer|private|login", re.I | re.A)
_LOWER_NAMES = re.compile(_NAMES.pattern.encode())
_ASSIGNS = re.compile(rb"""[=:][ "']*""")
_OUTSIDE, _BEGIN, _INSIDE = range(3)
# The features and the tags of neighbouring tokens.
Example = tuple[tuple[int, ...], tuple[int, ...]]
# How far before a token its neighbours count, in characters.
_REACH = 40

# A token's features are one number: from the lowest bit on, its shape, its surroundings and its first characters.
_LENGTHS = (3, 7, 11, 15, 19, 31, 63, 1 << 62)
_DIGIT, _UPPER, _HEX_LOWER, _LOWER, _SIGN, _MIXED = (1 << i for i in range(6))
_VARIED = 1 << 9
_SHAPE_BITS = 10
_NAMED, _ASSIGNED, _QUOTED, _NEXT_NAMED, _NEXT_BLANK, _FILE_NAMES, _FILE_CODE = (1 << i for i in range(7))
_START_BIT = _SHAPE_BITS + 7

# One bit per character, to tell which ones a token has; + counts as -, and / as _.
_BITS = np.zeros(256, np.uint64)
_BITS[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_")] = np.uint64(1) << np.arange(64, dtype=np.uint64)
_BITS[list(b"+/")] = _BITS[list(b"-_")]
_IN_TOKEN = _BITS != 0
_CLASSES = {
    kind: np.bitwise_or.reduce(_BITS[list(chars)])
    for kind, chars in {
        _DIGIT: b"0123456789", _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", _HEX_LOWER: b"abcdef", _LOWER: b"ghijklmnopqrstuvwxyz", _SIGN: b"-_",
    }.items()
}
_BLANK = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_QUOTE = np.isin(np.arange(256), list(b"\"'"))
# Names of credentials that the patterns don't list.
_OTHER_NAMES = ("pwd", "pass", "auth", "login", "private_key", "credential", "bearer", "password")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """Return (start, end, kind) of the fixed patterns, ends exclusive."""
    found = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _characters(text: str) -> bytes:
    """Return one byte per code point; those outside ASCII are no part of any token."""
    return text.encode("ascii", "replace")


def stretches(text: str) -> Iterator[np.ndarray]:
    """Yield the (start, end) rows of all tokens; they are one stretch, and a text without tokens has none."""
    inside = np.zeros(len(text) + 2, bool)
    inside[1:-1] = _IN_TOKEN[np.frombuffer(_characters(text), np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    if edges.size:
        yield edges.reshape(-1, 2)


def features(text: str, run: np.ndarray, file: int) -> np.ndarray:
    """Return each token's features as a number: shape, neighbouring tokens and file."""
    raw = _characters(text)
    chars = np.frombuffer(raw + b"\n" * 4, np.uint8)
    start, end = run[:, 0], run[:, 1]
    size = end - start
    seen = np.bitwise_or.reduceat(_BITS[chars], start)
    codes = np.searchsorted(_LENGTHS, size) << 6
    for kind, members in _CLASSES.items():
        codes |= np.where(seen & members, kind, 0)
    codes |= np.where(np.bitwise_count(seen & _CLASSES[_UPPER]) > 1, _MIXED, 0)
    codes |= np.where(np.bitwise_count(seen) > np.minimum(size, 16) // 2, _VARIED, 0)

    around = np.full(len(run), file)
    if names := [m.start() for m in _LOWER_NAMES.finditer(raw.lower())]:
        named = np.zeros(len(run), bool)
        named[np.searchsorted(start, names, "right") - 1] = True
        for back in (1, 2):
            around[back:] |= np.where(named[:-back] & (start[back:] - end[:-back] < _REACH), _NAMED, 0)
        around[:-1] |= np.where(named[1:] & (start[1:] - end[:-1] < _REACH), _NEXT_NAMED, 0)
    if signs := [m.end() for m in _ASSIGNS.finditer(raw)]:
        around |= np.where(np.isin(start, signs), _ASSIGNED, 0)
    around |= np.where(_QUOTE[chars[start - 1]], _QUOTED, 0)
    around |= np.where(_BLANK[chars[end]], _NEXT_BLANK, 0)
    codes |= around << _SHAPE_BITS

    # Words are too many to know each by its beginning.
    keys = np.flatnonzero(codes & (_DIGIT | _SIGN))
    for i in range(4):
        codes[keys] |= np.where(i < size[keys], chars[start[keys] + i].astype(np.int64), 0) << (_START_BIT + 8 * i)
    return codes


@lru_cache(1 << _SHAPE_BITS)
def _shape_names(code: int) -> tuple[str, ...]:
    kinds = {"digit": _DIGIT, "upper": _UPPER, "lower": _HEX_LOWER | _LOWER, "sign": _SIGN}
    form = "+".join(k for k, bits in kinds.items() if code & bits)
    if code & _HEX_LOWER and not code & (_UPPER | _LOWER | _SIGN):
        form = "hexadecimal"
    length = str(_LENGTHS[code >> 6 & 7])
    # The patterns only know long values, so the length of letters alone would teach that short ones are harmless.
    if not code & (_DIGIT | _SIGN):
        length = "any"
        if form == "upper+lower" and code & _MIXED:
            form = "mixed"
    return f"form {form}", f"length {length}", f"form {form} length {length}", f"varied {bool(code & _VARIED)}"


@lru_cache(1 << 7)
def _around_names(code: int) -> tuple[str, ...]:
    named = bool(code & _NAMED)
    return (
        f"named {named}", f"named {named} assigned {bool(code & _ASSIGNED)}", f"quoted {bool(code & _QUOTED)}",
        f"next named {bool(code & _NEXT_NAMED)}", f"next {bool(code & _NEXT_BLANK)}",
        f"file names {bool(code & _FILE_NAMES)}", f"file code {bool(code & _FILE_CODE)}",
    )


def feature_names(code: int) -> list[str]:
    """Return the names of a token's features."""
    start = (code >> _START_BIT).to_bytes(4, "little").rstrip(b"\0").decode()
    around = code >> _SHAPE_BITS & (1 << _START_BIT - _SHAPE_BITS) - 1
    return [*_shape_names(code & (1 << _SHAPE_BITS) - 1), *_around_names(around), f"starts {start}"]


def file_features(text: str) -> int:
    """Return features of the whole document."""
    names = _LOWER_NAMES.search(_characters(text).lower())
    return (_FILE_NAMES if names else 0) | (_FILE_CODE if text.count("=") + text.count("{") > 3 else 0)


class SecretField:
    """Weights of the field: per feature and tag, and per pair of tags."""

    def __init__(self, weights: dict[str, list[float]], moves: list[list[float]]):
        self.weights, self.moves = weights, moves
        self._shapes = np.array([self._sum(_shape_names(i)) for i in range(1 << _SHAPE_BITS)], float)
        self._around = np.array([self._sum(_around_names(i)) for i in range(1 << _START_BIT - _SHAPE_BITS)], float)
        starts = sorted((int.from_bytes(f[7:].encode(), "little"), w) for f, w in weights.items() if f.startswith("starts "))
        self._starts = np.array([s for s, _ in starts] or [-1])
        self._start_weights = np.array([w for _, w in starts] or [[0.0] * 3], float)
        # What the moves can lose at most when a secret's token becomes outside: before a
        # token that stays as it is, and before an inside that must then begin a secret.
        m = np.zeros((4, 4))
        m[:3, :3] = moves
        secret, any_tag = (_BEGIN, _INSIDE), range(4)
        came = {t: max(m[p, t] - m[p, _OUTSIDE] for p in any_tag) for t in secret}
        self._lost = max(came[t] + m[t, n] - m[_OUTSIDE, n] for t in secret for n in (_OUTSIDE, _BEGIN, 3))
        self._lost_inside = max(came[t] + m[t, _INSIDE] - m[_OUTSIDE, _BEGIN] + m[_INSIDE, x] - m[_BEGIN, x] for t in secret for x in any_tag)

    def _sum(self, row: Iterable[str]) -> list[float]:
        known = [w for w in map(self.weights.get, row) if w]
        return [sum(w[t] for w in known) for t in range(3)]

    def tag(self, rows: list[list[str]]) -> list[int]:
        """Return the best tags of one stretch, given its tokens' features by name."""
        return self._decode([self._sum(row) for row in rows], [0.0, 0.0, -1e9], [0.0] * 3)

    def _decode(self, emitted: list[list[float]], first: list[float], last: list[float]) -> list[int]:
        """Return the best tags by Viterbi decoding, with scores for the first and the last token's tag."""
        best, back = [first[t] + emitted[0][t] for t in range(3)], []
        for own in emitted[1:]:
            came = [max(range(3), key=lambda s, t=t: best[s] + self.moves[s][t]) for t in range(3)]
            best = [best[came[t]] + self.moves[came[t]][t] + own[t] for t in range(3)]
            back.append(came)
        tag = max(range(3), key=lambda t: best[t] + last[t])
        tags = [tag]
        for came in reversed(back):
            tag = came[tag]
            tags.append(tag)
        return tags[::-1]

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Return every token's score per tag."""
        emitted = self._shapes[codes & (1 << _SHAPE_BITS) - 1]
        emitted += self._around[codes >> _SHAPE_BITS & (1 << _START_BIT - _SHAPE_BITS) - 1]
        starts = codes >> _START_BIT
        place = np.minimum(np.searchsorted(self._starts, starts), len(self._starts) - 1)
        known = np.flatnonzero(self._starts[place] == starts)
        emitted[known] += self._start_weights[place[known]]
        return emitted

    def secrets(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the first and last token of each secret on the best path of a stretch."""
        emitted = self.scores(codes)
        lead = emitted[:, _OUTSIDE] - np.maximum(emitted[:, _BEGIN], emitted[:, _INSIDE])
        rest = np.append(emitted[1:, _INSIDE] - emitted[1:, _BEGIN], -np.inf)
        # The margin is for rounding.
        unsure = np.zeros(len(codes) + 2, bool)
        unsure[1:-1] = lead <= np.maximum(self._lost, self._lost_inside + rest) + 1e-6
        for a, b in np.flatnonzero(unsure[1:] != unsure[:-1]).reshape(-1, 2).tolist():
            first = self.moves[_OUTSIDE] if a else [0.0, 0.0, -1e9]
            last = [m[_OUTSIDE] for m in self.moves] if b < len(codes) else [0.0] * 3
            tags = self._decode(emitted[a:b].tolist(), first, last)
            for i, tag in enumerate(tags):
                if tag == _BEGIN:
                    after = next((j for j in range(i + 1, len(tags)) if tags[j] != _INSIDE), len(tags))
                    yield a + i, a + after - 1

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Return the tagged secrets of a text."""
        return [
            (int(run[a, 0]), int(run[b, 1]), "tagged")
            for run in stretches(text)
            for a, b in self.secrets(features(text, run, file_features(text)))
        ]


def fit(examples: Iterable[Example] | dict[Example, int], steps: int = 150, decay: float = 1.0) -> SecretField:
    """Train the field on (features, tags) stretches, or on how often each occurs, by maximum likelihood.

    Secrets are rare, so examples with one are weighted by the number of other
    tokens to each secret: a missed one costs as much as many false alarms.
    Without examples every token is outside.
    """
    counts = Counter(examples)
    secrets = sum(n * tags.count(_BEGIN) for (_, tags), n in counts.items())
    others = sum(n * len(tags) for (_, tags), n in counts.items() if _BEGIN not in tags)
    weight = max(1.0, others / max(1, secrets))
    names: dict[str, int] = {}
    groups: dict[int, list] = {}
    for (codes, tags), times in counts.items():
        coded = [[names.setdefault(f, len(names)) for f in feature_names(code)] for code in codes]
        groups.setdefault(len(tags), []).append((coded, tags, times * weight if _BEGIN in tags else float(times)))
    data = [tuple(map(np.array, zip(*g))) for g in groups.values()]
    weights = np.zeros((len(names) + 1, 3))
    moves = np.zeros((3, 3))
    barred = np.zeros((3, 3))
    barred[_OUTSIDE, _INSIDE] = -1e9
    first = np.array([0.0, 0.0, -1e9])
    params, means, squares = [weights, moves], [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        slopes = [decay * weights, decay * moves]
        for coded, tags, times in data:
            emitted = weights[coded].sum(2)
            near, far = _expectations(emitted, moves + barred, first, times)
            near = (near - np.eye(3)[tags]) * times[:, None, None]
            for k in range(coded.shape[2]):
                for t in range(3):
                    slopes[0][:, t] += np.bincount(coded[:, :, k].ravel(), near[:, :, t].ravel(), len(weights))
            seen = np.zeros((3, 3))
            np.add.at(seen, (tags[:, :-1].ravel(), tags[:, 1:].ravel()), np.repeat(times, tags.shape[1] - 1))
            slopes[1] += far - seen
        for i, slope in enumerate(slopes):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope**2
            params[i] -= 0.1 * (means[i] / (1 - 0.9**step)) / (np.sqrt(squares[i] / (1 - 0.99**step)) + 1e-8)
    if not data:
        moves[:] = 0
    return SecretField({f: weights[i].tolist() for f, i in names.items()}, (moves + barred).tolist())


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


def _expectations(emitted: np.ndarray, moves: np.ndarray, first: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities per token, and expected counts of tag pairs over all occurrences."""
    n, size, _ = emitted.shape
    ahead, behind = np.empty_like(emitted), np.zeros_like(emitted)
    ahead[:, 0] = emitted[:, 0] + first
    for i in range(1, size):
        ahead[:, i] = _sum_exp(ahead[:, i - 1, :, None] + moves, 1) + emitted[:, i]
    for i in range(size - 2, -1, -1):
        behind[:, i] = _sum_exp(moves + (emitted[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
    whole = _sum_exp(ahead[:, -1], 1)[:, None, None]
    pairs = np.zeros((3, 3))
    for i in range(size - 1):
        pair = np.exp(ahead[:, i, :, None] + moves + (emitted[:, i + 1] + behind[:, i + 1])[:, None, :] - whole)
        pairs += np.tensordot(times, pair, 1)
    return np.exp(ahead + behind - whole), pairs


def examples(text: str) -> Iterator[Example]:
    """Yield training stretches of a text, tagged by the fixed patterns.

    All tokens are in them.  The chain is cut between any two ordinary words, so
    that most words are short examples, which occur often; and where it is long.
    A secret that goes on behind a cut begins anew there.

    Where a credential's name assigns a value that the patterns miss, nobody
    knows whether it is a secret, so such stretches teach nothing.
    """
    # A credential's name is part of the pattern's span, but not of the secret.
    found = pattern_spans(text)
    spans = [(_ASSIGN.match(text, a).start(2) if kind == "assign" else a, b) for a, b, kind in found]
    file = file_features(text)
    yield from _tagged(text, spans, file)
    for start, _, kind in found:
        if kind == "assign":
            for copy, span in _altered(text, _ASSIGN.match(text, start)):
                yield from _tagged(copy, [span], file)


def _altered(text: str, hit: re.Match) -> Iterator[tuple[str, tuple[int, int]]]:
    """Yield a hit's surroundings with the secret's form changed, and where it then stands.

    Once a few letters stand under another name, once the value has no name.
    The value's checksum decides on names, length and capitals.
    """
    value, draw = hit[2], zlib.crc32(hit[2].encode())
    # The nearest words, without any other secret.
    before = " ".join(w for w in text[max(0, hit.start() - 30) : hit.start()].split(" ")[1:] if not _UNPLAIN.search(w))
    after = " ".join(w for w in text[hit.end() : hit.end() + 30].split(" ")[:-1] if not _UNPLAIN.search(w))
    letters = "".join(chr(97 + (ord(c) * 7 + i * draw) % 26) for i, c in enumerate(value[: 6 + draw % 11]))
    named = f"{before} {_OTHER_NAMES[draw // 11 % len(_OTHER_NAMES)]}{text[hit.end(1) : hit.start(2)]}"
    yield f"{named}{letters.upper() if draw % 3 == 0 else letters} {after}", (len(named), len(named) + len(letters))
    if _UNPLAIN.search(value):
        # Many services begin their keys with a few letters of their own.
        value = f"{letters[:3]}_{value}" if draw % 2 else value
        yield f"{before} {value} {after}", (len(before) + 1, len(before) + 1 + len(value))


def _tagged(text: str, spans: list[tuple[int, int]], file: int) -> Iterator[Example]:
    for run in stretches(text):
        codes = features(text, run, file)
        tags = np.full(len(run), _OUTSIDE)
        # Where spans overlap, the first one counts.
        for start, end in reversed(spans):
            first, behind = np.searchsorted(run[:, 1], start, "right"), np.searchsorted(run[:, 0], end)
            tags[first:behind] = _INSIDE
            tags[first : min(first + 1, behind)] = _BEGIN
        around = codes >> _SHAPE_BITS & (_NAMED | _ASSIGNED)
        unknown = ((tags == _OUTSIDE) & (around == _NAMED | _ASSIGNED)).tolist()
        word = (tags == _OUTSIDE) & (around == 0) & (codes & (_DIGIT | _SIGN | _MIXED) == 0)
        cuts = [0, *(np.flatnonzero(word[1:] & word[:-1]) + 1).tolist(), len(run)]
        codes, tags = codes.tolist(), tags.tolist()
        for a, b in zip(cuts, cuts[1:]):
            for cut in range(a, b, TRAIN_TOKENS):
                part = slice(cut, min(b, cut + TRAIN_TOKENS))
                if True not in unknown[part]:
                    yield tuple(codes[part]), tuple(tags[part])


def train(docs: DataFrame, id_col: str = "doc_id", text: str = "text", sample_docs: int = SAMPLE_DOCS) -> SecretField:
    """Fit the field on about ``sample_docs`` documents, chosen by a hash."""
    share = sample_docs / max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64(id_col, F.lit("secrets")), F.lit(1_000_000)) < int(1_000_000 * share) + 1)

    def run(texts: list[bytes]) -> list:
        return [[[json.dumps(e) for e in examples(t.decode(errors="replace"))] for t in texts]]

    # Each text gives many examples, so few are taken at once.
    taught = map_texts(chosen, text, [], "found array<string>", run, batch_bytes=1 << 20)
    counts = taught.select(F.explode("found").alias("example")).groupBy("example").count().collect()
    # The sums must not depend on the order of arrival.
    return fit({tuple(map(tuple, json.loads(r.example))): r["count"] for r in sorted(counts)})


def _told(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, field: SecretField, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Return id, n_assign, n_access, n_hex, base_sha256 and spans per row.

    ``spans`` joins ``kind:start:end`` in code points by start; the patterns'
    spans are all there, and the parts of tagged ones outside them are added.
    ``base_sha256`` digests the patterns' part.  Null and empty texts have no
    spans; repeated rows are each returned.  Bytes that aren't UTF-8 count as
    replacement characters.
    """
    shipped = docs.sparkSession.sparkContext.broadcast((field.weights, field.moves))

    def run(texts: list[bytes]) -> list:
        tagger = SecretField(*shipped.value)
        rows = []
        for raw in texts:
            content = raw.decode(errors="replace")
            base = pattern_spans(content)
            tagged = tagger.spans(content)
            added = _apart(content, tagged, base)
            every = sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))
            counts = [sum(s[2] == k for s in base) for k in KINDS[:3]]
            rows.append((*counts, hashlib.sha256(_told(base).encode()).hexdigest(), _told(every)))
        return [list(c) for c in zip(*rows)]

    return map_texts(docs, text, [id_col], "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string", run)


def _apart(text: str, tagged: list[tuple[int, int, str]], base: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """Return the parts of tagged spans outside all base spans; both are in order."""
    parts, i, reach = [], 0, 0
    for start, end, kind in tagged:
        while i < len(base) and base[i][0] < end:
            parts.append((max(start, reach), base[i][0], kind))
            reach = max(reach, base[i][1])
            i += 1
        parts.append((max(start, reach), end, kind))
    # What is left between two base spans may be a mere separator.
    return [p for p in parts if any(c in _TOKEN_CHARS for c in text[p[0] : p[1]])]
