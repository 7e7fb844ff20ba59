"""Log-likelihood of whole texts under a gated recurrent language model.

A document is its lower-cased words and one end token.  The model reads
symbols: the most frequent words stand for themselves, any other word for its
form (the alphabet, the length and the ending it is written with).  A gated
recurrent unit predicts the next symbol through a class-factored softmax,
first the class and then the word in it, so no step normalises over the
whole vocabulary.  A word that is only known by its form adds its share of
that form's occurrences, taken from counts over the whole training corpus.

Training runs in numpy, by backpropagation truncated to a window of steps.  A
bounded sample gives the first weights.  Then every partition of the whole
training corpus goes on from shared weights, which are averaged by the number
of tokens after each round.  Scoring carries the state from window to window until the
document ends, so the likelihood is that of the complete document.  Texts are
laid end to end in lanes that advance together, which keeps a step's matrix
products large whatever the texts' lengths are.

The corpus counts also give a plain unigram score as a baseline.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tracklake.llm.batches import map_texts
from tracklake.sinks.staging import stage

HIDDEN = 24
CLASS_WORDS = 32
CLASSES = 32
# Words whose counts every task holds; counts of rarer ones are joined.
COMMON_WORDS = 1 << 18
# Expected number of documents that the first recurrent weights are trained on.
SAMPLE_DOCS = 2500
# Learning rate of each round over all training documents.
ROUND_RATES = (0.005, 0.0017)
# Most lanes that a round trains together; wide steps cost less for each token.
ROUND_LANES = 256
# Tokens that each lane should have, so that a small part is still updated often.
LANE_TOKENS = 2048
# Tokens that a task lays out at once in a round; a longer text is alone.
ROUND_TOKENS = 2_000_000
# Tasks that add up the partitions' weights, so the driver gets few of them.
MERGES = 16
LANES = 512
WINDOW = 64
# Symbols scored together, two bytes each; more of them fill the lanes beside a long text.
SCORED_BYTES = 8 << 20
# Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 400_000

END = b""
_HEAD = CLASSES * CLASS_WORDS
_SCRIPTS = [(b"\xc3\xa4", b"\xc3\xb6", b"\xc3\xbc", b"\xc3\x9f"), (b"\xc3\xb1", b"\xc3\xad", b"\xc3\xb3", b"\xc3\xa1"), (b"\xc3\xa9", b"\xc3\xa8", b"\xc3\xaa", b"\xc3\xa7")]
FORMS = 30
# Symbols: common words by rank, then forms, then the start of a document.
_START = _HEAD + FORMS


def form_of(word: bytes) -> int:
    """Number of a word's form, from 0 to FORMS - 1."""
    if word.isascii():
        script = 0 if word.isalpha() or word[:-1].isalpha() else 1
    else:
        script = next((i for i, s in enumerate(_SCRIPTS, 2) if any(c in word for c in s)), 4)
    ending = 0 if word[-1] >= 97 else 1
    return (script * 3 + min(2, len(word) // 6)) * 2 + ending


def tokens(text: bytes) -> list[bytes]:
    """Lower-case A-Z, cut at ASCII white space, and close with the end token."""
    words = text.lower().split()
    words.append(END)
    return words


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return (word, n, form, hash) over all texts, the end token as an empty word.

    Tasks pass on partial counts of a bounded number of words at a time.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(columns, ["word", "n"])

        for batch in batches:
            for value in batch.column(0).cast(pa.binary()).to_pylist():
                counts.update(tokens(value or b""))
                if len(counts) > HELD_WORDS:
                    yield flush()
        if counts:
            yield flush()

    def describe(words: list[bytes]) -> list:
        forms = [form_of(w) if w else 0 for w in words]
        return [forms, _hashes(words)]

    partial = docs.select(text).mapInArrow(count, "word binary, n bigint")
    totals = partial.groupBy("word").agg(F.sum("n").alias("n"))
    return map_texts(totals, "word", ["word", "n"], "form int, hash bigint", describe)


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


@dataclass
class Vocabulary:
    """The common words by falling count, and totals of the whole corpus."""

    words: list[bytes]
    counts: np.ndarray
    forms: np.ndarray
    form_tokens: np.ndarray  # tokens of each form that aren't symbols of their own
    form_words: np.ndarray  # distinct words of them
    n_tokens: int
    n_distinct: int

    def prepare(self) -> None:
        """Build the look-up tables, once per task."""
        size = len(self.words)
        self.rank = dict(zip(self.words, range(size)))
        symbols = np.where(np.arange(size) < _HEAD, np.arange(size), _HEAD + self.forms)
        self.symbols = np.append(symbols, 0).astype(np.int32)
        self.logs = np.append(np.log10(self.counts + 1.0), 0.0)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return symbols, log10(count + 1) or 0, and the places of uncommon words."""
        rank = np.fromiter(map(self.rank.get, words, repeat(-1)), np.int32, len(words))
        symbols, places = self.symbols[rank], np.flatnonzero(rank < 0)
        symbols[places] = [_HEAD + form_of(words[i]) if words[i] else 0 for i in places.tolist()]
        return symbols, self.logs[rank], places


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Build the vocabulary from landed corpus counts.

    The driver gets the COMMON_WORDS most frequent words and one row per
    form, however large the corpus is.
    """
    # Eight ranges of counts to a doubling tell which words can be among the most frequent.
    size = F.floor(8 * F.log2("n"))
    least = held = 0
    for r in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        least, held = r["size"], held + r["count"]
        if held >= COMMON_WORDS:
            break
    common = counts.where(size >= least).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "n", "form").toArrow()
    n, forms = common["n"].to_numpy().astype(np.int64), common["form"].to_numpy().astype(np.int64)
    form_tokens, form_words = np.zeros(FORMS), np.zeros(FORMS)
    for r in counts.groupBy("form").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        form_tokens[r.form], form_words[r.form] = r.n, r.words
    total, distinct = int(form_tokens.sum()), int(form_words.sum())
    form_tokens -= np.bincount(forms[:_HEAD], n[:_HEAD], FORMS)
    form_words -= np.bincount(forms[:_HEAD], minlength=FORMS)
    return Vocabulary(common["word"].to_pylist(), n, forms, form_tokens, form_words, total, distinct)


class Lanes:
    """Symbol sequences laid end to end in lanes of about equal length.

    Whole texts keep to one lane each.  With ``even`` the lanes are equal
    cuts of one stream, so a long text runs on in the next lane, where it
    starts from an empty state: no lane waits for it.
    """

    def __init__(self, texts: list[np.ndarray], lanes: int, even: bool = False):
        if even:
            order = list(range(len(texts)))
        else:
            lanes = max(1, min(lanes, len(texts)))
            filled = [(0, i) for i in range(lanes)]
            held: list[list[int]] = [[] for _ in range(lanes)]
            for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
                size, lane = heapq.heappop(filled)
                held[lane].append(i)
                heapq.heappush(filled, (size + len(texts[i]), lane))
            held.sort(key=lambda ids: -sum(len(texts[i]) for i in ids))
            order = [i for ids in held for i in ids]
        self.targets = np.concatenate([texts[i] for i in order])
        self.owner = np.repeat(order, [len(texts[i]) for i in order])
        self.inputs = np.append(_START, self.targets[:-1])
        self.inputs[np.cumsum([0] + [len(texts[i]) for i in order[:-1]])] = _START
        if even:
            cuts = np.arange(lanes + 1) * len(self.targets) // lanes
            self.sizes = np.sort(np.diff(cuts))[::-1]
        else:
            self.sizes = np.array([sum(len(texts[i]) for i in ids) for ids in held])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def windows(self, steps: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (places, valid), each steps x lanes; lanes that ended are left out."""
        for first in range(0, int(self.sizes[0]), steps):
            active = int((self.sizes > first).sum())
            at = first + np.arange(min(steps, int(self.sizes[0]) - first))[:, None]
            yield np.minimum(self.starts[:active] + at, len(self.targets) - 1), at < self.sizes[:active]


class RecurrentModel:
    """A gated recurrent unit with a class-factored output, in numpy."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.w = weights
        self.rooms: dict[str, np.ndarray] = {}

    def room(self, name: str, *shape: int) -> np.ndarray:
        """Return an array to write to, which the next call for ``name`` gives out again.

        A window's arrays are large enough that the system would map and clear
        fresh memory for each of them.
        """
        size = math.prod(shape)
        if name not in self.rooms or self.rooms[name].size < size:
            self.rooms[name] = np.empty(size, np.float32)
        return self.rooms[name][:size].reshape(shape)

    @classmethod
    def start(cls, frequency: np.ndarray, hidden: int = HIDDEN, seed: int = 1) -> RecurrentModel:
        """Return an untrained model that predicts symbols by their frequency."""
        random = np.random.default_rng(seed)
        share = np.log(frequency + 0.1)
        words = share[:_HEAD].reshape(CLASSES, CLASS_WORDS)
        sums = np.log(np.exp(words).sum(1))
        scale = hidden**-0.5
        made = {
            "read": random.normal(0, 0.3, (_START + 1, 3 * hidden)),
            "keep": random.normal(0, scale, (hidden, 3 * hidden)),
            "class": np.zeros((hidden, CLASSES + FORMS)),
            "class_bias": np.concatenate([sums, share[_HEAD:_START]]),
            "word": np.zeros((CLASSES, hidden, CLASS_WORDS)),
            "word_bias": words - sums[:, None],
        }
        return cls({k: v.astype(np.float32) for k, v in made.items()})

    def run(self, inputs: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
        """Advance all lanes over a window; return the states, steps x lanes x hidden.

        The next call overwrites the states, so copy those to go on from.
        ``trace`` receives the gates and the new states of all steps, and what
        the old states gave to the new ones.  Halved gate weights turn the
        sigmoids into plain tangents.
        """
        steps, lanes = inputs.shape
        size = state.shape[1]
        halves = np.float32([0.5, 0.5, 1])[:, None, None]
        # One contiguous array each for the reset gate, the update gate and the new state.
        read, keep = [np.stack(np.split(self.w[k], 3, axis=1)) * halves for k in ("read", "keep")]
        read = [np.take(r, inputs, axis=0, out=self.room(f"read{i}", steps, lanes, size), mode="clip") for i, r in enumerate(read)]
        states = self.room("states", steps, lanes, size)
        begins = inputs == _START
        some = begins.any(axis=1).tolist()
        held = 1 if trace is None else steps
        kept, given = self.room("gates", 3, held, lanes, size), self.room("given", held, lanes, size)
        for t in range(steps):
            if some[t]:
                state = np.where(begins[t][:, None], np.float32(0), state)
            at = t % held
            own = kept[:, at]
            np.matmul(state, keep, out=own)
            gates, (reset, update, new) = own[:2], own
            reset += read[0][t]
            update += read[1][t]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            if trace is not None:
                given[at] = new
            new *= reset
            new += read[2][t]
            np.tanh(new, out=new)
            state = np.subtract(state, new, out=states[t])
            state *= update
            state += new
        if trace is not None:
            trace += [*kept, given]
        return states

    def predict(self, states: np.ndarray, targets: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Return each target's log-probability, and the states' slopes if asked.

        The probability is normalised over the classes, then over the words of
        the target's class.
        """
        kind = np.where(targets < _HEAD, targets // CLASS_WORDS, targets - _HEAD + CLASSES).astype(np.int16)
        order = np.argsort(kind, kind="stable")
        states = np.take(states, order, axis=0, out=self.room("ordered", *states.shape), mode="clip")
        kind, word = kind[order], targets[order] % CLASS_WORDS
        rows = np.arange(len(targets))
        back = None

        def normalise(own: np.ndarray, chosen: np.ndarray, weights: np.ndarray, bias: np.ndarray, name: str, at: int | slice) -> np.ndarray:
            # The states lie between -1 and 1, so the exponentials can't overflow.
            values = np.matmul(own, weights, out=self.room("values", len(own), weights.shape[1]))
            values += bias
            found = values[rows[: len(own)], chosen]
            sums = np.exp(values, out=values) @ np.ones(values.shape[1], np.float32)
            if slopes is not None:
                values *= (1 / sums)[:, None]
                values[rows[: len(own)], chosen] -= 1
                slopes[name][at], slopes[name + "_bias"][at] = own.T @ values, np.ones(len(own), np.float32) @ values
                return found - np.log(sums), np.matmul(values, weights.T, out=self.room(f"{name} slopes", *own.shape))
            return found - np.log(sums), None

        if slopes is not None:
            slopes |= {k: np.zeros_like(self.w[k]) for k in ("class", "class_bias", "word", "word_bias")}
        logs, back = normalise(states, kind, self.w["class"], self.w["class_bias"], "class", slice(None))
        ends = np.searchsorted(kind, np.arange(CLASSES + 1))
        for c, (a, b) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist())):
            if a < b:
                own, more = normalise(states[a:b], word[a:b], self.w["word"][c], self.w["word_bias"][c], "word", c)
                logs[a:b] += own
                if back is not None:
                    back[a:b] += more
        out = np.empty_like(logs)
        out[order] = logs
        if back is not None:
            place = np.empty_like(order)
            place[order] = rows
            back = np.take(back, place, axis=0, out=self.room("back", *back.shape), mode="clip")
        return out, back

    def slopes(self, inputs: np.ndarray, targets: np.ndarray, valid: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Backpropagate one window; return slopes, the last state and the loss."""
        trace: list = []
        states = self.run(inputs, state, trace)
        reset, update, new, given = trace
        found: dict = {}
        size = state.shape[1]
        at = np.flatnonzero(valid)
        rows = states.reshape(-1, size)
        logs, back = self.predict(rows if len(at) == len(rows) else rows[at], targets[valid], found)
        if len(at) == len(rows):
            above = back.reshape(states.shape)
        else:
            above = np.zeros_like(states)
            above.reshape(-1, size)[at] = back
        begins = inputs == _START
        before = np.concatenate([state[None], states[:-1]], out=self.room("before", *states.shape))
        before[begins] = 0
        # What a state's slope is multiplied by on its way into each gate:
        # (1 - update) (1 - new^2), given reset (1 - reset) and (before - new) update (1 - update).
        rest = np.subtract(1, update, out=self.room("rest", *states.shape))
        to_update = np.subtract(before, new, out=self.room("to_update", *states.shape))
        to_update *= update
        to_update *= rest
        to_new = np.multiply(new, new, out=new)
        np.subtract(1, to_new, out=to_new)
        to_new *= rest
        to_reset = np.multiply(given, reset, out=given)
        to_reset *= np.subtract(1, reset, out=rest)
        keep = np.stack(np.split(self.w["keep"], 3, axis=1)).transpose(0, 2, 1).copy()
        kept = self.room("kept", 3, *states.shape)
        carried = np.zeros_like(states[0])
        for t in range(len(inputs) - 1, -1, -1):
            total = above[t]
            total += carried
            own = kept[:, t]
            to_new[t] *= total
            np.multiply(to_new[t], to_reset[t], out=own[0])
            np.multiply(total, to_update[t], out=own[1])
            np.multiply(to_new[t], reset[t], out=own[2])
            carried = (own @ keep).sum(0)
            carried += total * update[t]
            carried[begins[t]] = 0
        flat = before.reshape(-1, size).T
        found["keep"] = np.concatenate([flat @ k.reshape(-1, size) for k in kept], axis=1)
        found["read"] = np.zeros_like(self.w["read"])
        order = at[np.argsort(inputs[valid].astype(np.int16), kind="stable")]
        symbols, firsts = np.unique(inputs.reshape(-1)[order], return_index=True)
        if len(symbols):
            room = self.room("ordered", len(order), size)
            sums = [
                np.add.reduceat(np.take(x.reshape(-1, size), order, axis=0, out=room, mode="clip"), firsts)
                for x in (kept[0], kept[1], to_new)
            ]
            found["read"][symbols] = np.concatenate(sums, axis=1)
        return {k: v / max(1, len(logs)) for k, v in found.items()}, states[-1].copy(), float(-logs.mean()) if len(logs) else 0.0

    def fit(
        self, texts: list[np.ndarray], epochs: int = 2, updates: int = 400, rate: float = 0.01, lanes: int = 96, steps: int = 32
    ) -> None:
        """Train on symbol sequences; the slopes stop at a window's start.

        Few texts are gone through more than ``epochs`` times, until the
        weights have had about ``updates`` updates.
        """
        if not texts:
            return
        laid = Lanes(texts, max(1, min(lanes, sum(map(len, texts)) // steps)), even=True)
        windows = -(-int(laid.sizes[0]) // steps)
        epochs = max(epochs, -(-updates // windows))
        windows *= epochs
        means = {k: np.zeros_like(v) for k, v in self.w.items()}
        squares = {k: np.zeros_like(v) for k, v in self.w.items()}
        done = 0
        for _ in range(epochs):
            state = np.zeros((len(laid.sizes), self.w["keep"].shape[0]), np.float32)
            for places, valid in laid.windows(steps):
                found, state, _ = self.slopes(laid.inputs[places], laid.targets[places], valid, state[: places.shape[1]])
                done += 1
                pace = rate * (1 - done / (windows + 1))
                for k, slope in found.items():
                    means[k] += 0.1 * (slope - means[k])
                    squares[k] += 0.01 * (slope**2 - squares[k])
                    self.w[k] -= pace * (means[k] / (1 - 0.9**done)) / (np.sqrt(squares[k] / (1 - 0.99**done)) + 1e-6)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return each symbol sequence's natural log-probability."""
        laid = Lanes(texts, LANES)
        totals = np.zeros(len(texts))
        state = np.zeros((len(laid.sizes), self.w["keep"].shape[0]), np.float32)
        for places, valid in laid.windows(WINDOW):
            states = self.run(laid.inputs[places], state[: places.shape[1]])
            state = states[-1].copy()
            at = places[valid]
            totals += np.bincount(laid.owner[at], self.predict(states[valid], laid.targets[at])[0], len(texts))
        return totals


def _train_round(encoded: DataFrame, weights: dict[str, np.ndarray], rate: float) -> dict[str, np.ndarray]:
    """Train on every row of ``encoded``, each partition from the same weights.

    Returns the partitions' weights averaged by their numbers of tokens.
    """
    shipped = encoded.sparkSession.sparkContext.broadcast(weights)
    fields = "part int, tokens bigint, weights binary"

    def row(part: int, tokens: int, flat: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array([part], pa.int32()), pa.array([tokens], pa.int64()), pa.array([flat.tobytes()], pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["part", "tokens", "weights"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RecurrentModel({k: v.copy() for k, v in shipped.value.items()})
        texts: list[np.ndarray] = []
        size = total = 0

        def fit(texts: list[np.ndarray], size: int) -> None:
            lanes = min(ROUND_LANES, max(8, size // LANE_TOKENS))
            model.fit(texts, epochs=1, updates=1, rate=rate, lanes=lanes)

        for batch in batches:
            for value in batch.column(0).to_pylist():
                symbols = np.frombuffer(value, np.int16).astype(np.int32)
                if texts and size + len(symbols) > ROUND_TOKENS:
                    fit(texts, size)
                    texts, size = [], 0
                texts.append(symbols)
                size += len(symbols)
                total += len(symbols)
        if texts:
            fit(texts, size)
            flat = np.concatenate([v.ravel() for v in model.w.values()]).astype(np.float64)
            yield row(TaskContext.get().partitionId(), total, flat * total)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, total, sums = -1, 0, 0.0
        for batch in batches:
            for part, tokens, flat in zip(*(c.to_pylist() for c in batch.columns)):
                total, sums = total + tokens, sums + np.frombuffer(flat)
        if total:
            yield row(part, total, sums)

    # Sums in a fixed order give the same weights each time.
    learned = encoded.select("symbols").mapInArrow(learn, fields).repartition(MERGES, "part").sortWithinPartitions("part")
    merged = learned.mapInArrow(merge, fields).collect()
    if not merged:
        return weights
    mean = sum(np.frombuffer(r.weights) for r in merged) / sum(r.tokens for r in merged)
    parts = np.split(mean.astype(np.float32), np.cumsum([v.size for v in weights.values()])[:-1])
    return {k: part.reshape(v.shape) for (k, v), part in zip(weights.items(), parts)}


def encode_texts(docs: DataFrame, known: Vocabulary, training: Column | None = None, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Write every text as symbols, beside what the counts alone say of it.

    Returns id, learn (``training``, false where null; all rows by default),
    n_tokens, n_known and base (common words' number and log10 counts), share
    (log10 of the words' shares of their forms), rare (hashes of the other
    words), symbols and _row, which tells repeated rows apart.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(known)
    by_form = np.log10(known.form_tokens + known.form_words + 1)

    def encode(texts: list[bytes]) -> list:
        known = shipped.value
        if not hasattr(known, "rank"):
            known.prepare()
        rows = []
        for text in texts:
            words = tokens(text)
            symbols, logs, places = known.look_up(words)
            formed = np.flatnonzero(symbols >= _HEAD)
            share = logs[formed].sum() - by_form[symbols[formed] - _HEAD].sum()
            rare = _hashes([words[i] for i in places.tolist()])
            rows.append((len(words), len(words) - len(places), logs.sum(), share, rare, symbols.astype(np.int16).tobytes()))
        return list(zip(*rows))

    learn = F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    chosen = docs.select(F.col(id_col), F.col(text).alias("_text"), learn.alias("learn"))
    fields = "n_tokens bigint, n_known bigint, base double, share double, rare array<bigint>, symbols binary"
    made = map_texts(chosen, "_text", [id_col, "learn"], fields, encode)
    return stage(made.withColumn("_row", F.monotonically_increasing_id()), "text-symbols")


def train(encoded: DataFrame, known: Vocabulary, id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> RecurrentModel:
    """Train the recurrent weights on all encoded texts to learn from.

    About ``sample_docs`` of them, chosen by a hash, give the weights that the
    rounds over the whole corpus start from.
    """
    frequency = np.zeros(_START)
    frequency[: len(known.words[:_HEAD])] = known.counts[:_HEAD]
    frequency[_HEAD:] = known.form_tokens
    model = RecurrentModel.start(frequency)
    n_docs = known.counts[known.words.index(END)] if END in known.words else 0
    share = int(1_000_000 * sample_docs / max(1, n_docs)) + 1
    learned = encoded.where("learn").select(id_col, "symbols")
    chosen = learned.where(F.pmod(F.xxhash64(id_col, F.lit("language")), F.lit(1_000_000)) < share)
    model.fit([np.frombuffer(r.symbols, np.int16).astype(np.int32) for r in chosen.orderBy(id_col, "symbols").collect()])
    for rate in ROUND_RATES:
        model = RecurrentModel(_train_round(learned, model.w, rate))
    return model


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text, learning from the rows where ``training`` holds.

    Returns id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed unigram) and score (the model), both log10 of the
    text's probability.  Null and empty texts are one end token, and a text of
    any length is scored to its end.  Repeated rows are each returned.
    Without training rows both scores are defined: every symbol is equally
    likely.
    """
    counts = stage(count_words(docs.where(training), text), "word-counts")
    known = vocabulary(counts)
    encoded = encode_texts(docs, known, training, id_col, text)
    shipped = docs.sparkSession.sparkContext.broadcast(train(encoded, known, id_col).w)

    def run(texts: list[bytes]) -> list:
        return [RecurrentModel(shipped.value).score([np.frombuffer(t, np.int16).astype(np.int32) for t in texts]) / np.log(10)]

    kept = [id_col, "_row", "n_tokens", "n_known", "base", "share"]
    scored = map_texts(encoded, "symbols", kept, "score double", run, SCORED_BYTES)
    scored = stage(scored.withColumn("score", F.col("score") + F.col("share")), "text-scores")
    # A word that training never saw adds log10(0 + 1) = 0, so an inner join will do.
    found = (
        encoded.select("_row", F.explode("rare").alias("hash"))
        .join(counts.select("hash", "n"), "hash")
        .groupBy("_row")
        .agg(F.sum(F.log10(F.col("n") + 1.0)).alias("_logs"), F.count("*").alias("_seen"))
    )
    logs, seen = F.coalesce("_logs", F.lit(0.0)), F.coalesce("_seen", F.lit(0))
    return scored.join(found, "_row", "left").select(
        id_col,
        "n_tokens",
        (F.col("n_known") + seen).alias("n_known"),
        F.lit(known.n_tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(known.n_tokens + known.n_distinct + 1))).alias("base_score"),
        (F.col("score") + logs).alias("score"),
    )
