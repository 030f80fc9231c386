"""Toxicity of documents: a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters the network by a vector of its whole form and the
mean vector of its 4-byte character sequences, both learned with the network, and by what its form and its sequences
tell of the toxic class in the labelled rows: the log-odds of the word and the strongest of its 4- and 7-byte
sequences, word edges included. One recurrent pass runs forward and one backward, attention weighs the words of the
window, and a linear layer gives the window's margin. A document is as toxic as its most toxic window, so every window is scored.

Training is numpy throughout, on a bounded sample (`max_rows`, `max_chars`): each pass scores all
windows of the sample and learns from the strongest window of each document. Scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberline.llm.common import hash_words, held_out, mix, read_table
from timberline.llm.quality_classifier import labelled_sample, logistic_curve

WINDOW = 32
STEP = 24
HIDDEN = 8
#: Learned vectors of words and sequences: their length, and the bits of their table places.
VECTOR = 6
VECTOR_BITS = 16
#: Learning rate of the vectors against that of the weights: a vector is seldom seen, so its steps are longer.
VECTOR_PACE = 25
TABLE_BITS = 18
#: Labelled rows that the network is fitted on, at most, half of each class, and the characters learned from each.
#: Longer texts are learned from pieces spread evenly over the whole text.
MAX_ROWS = 6_000
MAX_CHARS = 20_000
PIECES = 10
#: Texts and windows handled at once.
TEXTS = 400
BATCH = 4096
_NARROW = np.uint64(TABLE_BITS - VECTOR_BITS)

#: Letters in lower case; bytes of other alphabets stay, all other bytes part words.
_FOLD = bytes(b | 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass
class Words:
    """The words of several texts: for each the number of its form, and where each text's words begin."""

    form: np.ndarray
    begin: np.ndarray
    word: np.ndarray  # table places, one for each form
    grams: list[tuple[np.ndarray, np.ndarray]]  # for 4 and 7 bytes: table places, and where each form's begin


def read_words(texts: list[str | None]) -> Words:
    datas = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer((b" " + b" ".join(datas) + b" " * 8).translate(_FOLD), np.uint8)
    hashes, starts, lengths = hash_words(data)
    known, at, form = np.unique(hashes, return_index=True, return_inverse=True)
    begin = np.searchsorted(starts, np.cumsum([1, *(len(d) + 1 for d in datas)]))
    shift = np.uint64(64 - TABLE_BITS)
    grams = []
    for size in (4, 7):
        count = np.maximum(lengths[at] + 3 - size, 1)
        first = np.cumsum(count) - count
        place = np.arange(count.sum()) - np.repeat(first, count) + np.repeat(starts[at] - 1, count)
        packed = np.zeros(len(place), np.uint64)
        for k in range(size):
            packed = packed << np.uint64(8) | data[place + k]
        grams.append((mix(packed + np.uint64(size)) >> shift, first))
    return Words(form, begin, known >> shift, grams)


def sequences(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vector places of the 4-byte sequences of chosen forms, where each form's begin, and how many it has."""
    grams, first = words.grams[0]
    count = np.diff(np.append(first, len(grams)))[chosen]
    begin = np.cumsum(count) - count
    return grams[np.repeat(first[chosen] - begin, count) + np.arange(count.sum())] >> _NARROW, begin, count


def log_odds(counts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Log-odds of the toxic class as far as they are certain: two standard errors nearer to 0.

    From counts of documents of each class; ten more, dealt as the classes are, keep rare words near 0.
    """
    p, q = (counts[k] + 10 * rows[k] / rows.sum() for k in (1, 0))
    odds = np.log(p / rows[1]) - np.log(q / rows[0])
    return (np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt(1 / p + 1 / q), 0)).astype(np.float32)


def class_evidence(texts: list[str], y: np.ndarray) -> np.ndarray:
    """Log-odds tables of whole words, 4-byte and 7-byte sequences, counted once for each document."""
    counts = np.zeros((3, 2, 1 << TABLE_BITS))
    for text, label in zip(texts, y):
        words = read_words([text])
        for table, places in enumerate([words.word, *(g for g, _ in words.grams)]):
            counts[table, int(label), np.unique(places)] += 1
    rows = np.array([(y == 0).sum(), (y == 1).sum()])
    return np.stack([log_odds(c, rows) for c in counts])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Weights of both passes (input, recurrent, bias), of the attention and of the output."""

    evidence: np.ndarray
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    vectors: np.ndarray | None = None  # of words and of 4-byte sequences
    moved: np.ndarray | None = None  # how much each of them has moved, which slows its next steps
    slope: float = 1.0
    shift: float = 0.0

    def start(self, seed: int = 5) -> None:
        order = np.random.default_rng(seed)
        shapes = {"in": (3 + 2 * VECTOR, 3 * HIDDEN), "rec": (HIDDEN, 3 * HIDDEN), "bias": (3 * HIDDEN,)}
        for way in ("f", "b"):
            for name, shape in shapes.items():
                self.weights[f"{name}_{way}"] = (order.normal(size=shape) * (0 if name == "bias" else 0.5)).astype(np.float32)
        self.weights["attend"] = (order.normal(size=2 * HIDDEN) * 0.3).astype(np.float32)
        self.weights["out"] = (order.normal(size=2 * HIDDEN) * 0.3).astype(np.float32)
        self.weights["out_bias"] = np.zeros(1, np.float32)
        self.vectors = (order.normal(size=(2, 1 << VECTOR_BITS, VECTOR)) * 0.1).astype(np.float32)
        self.moved = np.full((2, 1 << VECTOR_BITS, 1), 1e-8, np.float32)

    def inputs(self, words: Words) -> np.ndarray:
        """Three log-odds and two learned vectors for each form, and a last row of zeros for places beyond a short text."""
        columns = [self.evidence[0][words.word]]
        columns += [np.maximum.reduceat(self.evidence[k][g], first) if len(first) else np.zeros(0) for k, (g, first) in enumerate(words.grams, 1)]
        known = np.column_stack([np.column_stack(columns), *self.learned(words)])
        return np.vstack([known, np.zeros(known.shape[1])]).astype(np.float32)

    def learned(self, words: Words, chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The vectors of chosen forms, or of all, and the mean vectors of their 4-byte sequences."""
        chosen = np.arange(len(words.word)) if chosen is None else chosen
        places, begin, count = sequences(words, chosen)
        means = np.add.reduceat(self.vectors[1][places], begin) / count[:, None] if len(begin) else np.zeros((0, VECTOR))
        return self.vectors[0][words.word[chosen] >> _NARROW], means

    def move_vectors(self, words: Words, chosen: np.ndarray, change: np.ndarray, rate: float) -> None:
        """One step of the vectors of chosen forms, against the gradient of their inputs."""
        places, _, count = sequences(words, chosen)
        of_sequences = np.repeat(change[:, VECTOR:] / count[:, None], count, axis=0)
        for k, (moving, steps) in enumerate([(words.word[chosen] >> _NARROW, change[:, :VECTOR]), (places, of_sequences)]):
            at, to = np.unique(moving, return_inverse=True)
            total = np.zeros((len(at), VECTOR), np.float32)
            np.add.at(total, to, steps)
            self.moved[k][at] += np.square(total).mean(axis=1, keepdims=True)
            self.vectors[k][at] -= rate * total / np.sqrt(self.moved[k][at])

    def recur(self, way: str, gates: np.ndarray, forms: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each word, for forms of shape (words, windows)."""
        rec, h = self.weights[f"rec_{way}"], np.zeros((forms.shape[1], HIDDEN), np.float32)
        out = np.empty((*forms.shape, HIDDEN), np.float32)
        for t in range(len(forms)) if way == "f" else reversed(range(len(forms))):
            x, own = gates[forms[t]], h @ rec
            zr = _sigmoid(x[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            n = np.tanh(x[:, 2 * HIDDEN :] + r * own[:, 2 * HIDDEN :])
            if keep is not None:
                keep.append((t, h, z, r, n, own[:, 2 * HIDDEN :]))
            h = out[t] = n + z * (h - n)
        return out

    def pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Margin of each window, with the attention on its words and the pooled states."""
        attention = np.where(real, states @ self.weights["attend"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tw,twh->wh", attention, states)
        return pooled @ self.weights["out"] + self.weights["out_bias"], attention, pooled

    def windows(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Forms of all windows as (words, windows), and the text of each; a text without words has one."""
        sizes = np.diff(words.begin)
        count = np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1
        text = np.repeat(np.arange(len(sizes)), count)
        number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        start = np.minimum(number * STEP, np.maximum(sizes[text] - WINDOW, 0))
        place = start + np.arange(WINDOW)[:, None]
        forms = np.append(words.form, len(words.word))[np.minimum(words.begin[text] + place, len(words.form))]
        return np.where(place < sizes[text], forms, len(words.word)), text

    def margins(self, words: Words, forms: np.ndarray) -> np.ndarray:
        x, blank = self.inputs(words), len(words.word)
        gates = {way: x @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"] for way in "fb"}
        out = []
        for first in range(0, forms.shape[1], BATCH):
            part = forms[:, first : first + BATCH]
            states = np.concatenate([self.recur(way, gates[way], part) for way in "fb"], axis=2)
            out.append(self.pool(states, part < blank)[0])
        return np.concatenate(out)

    def strongest(self, texts: list[str | None]) -> np.ndarray:
        """The margin of each text's most toxic window."""
        out = []
        for first in range(0, len(texts), TEXTS):
            words = read_words(texts[first : first + TEXTS])
            forms, text = self.windows(words)
            out.append(np.maximum.reduceat(self.margins(words, forms), np.searchsorted(text, np.arange(text[-1] + 1))))
        return np.concatenate(out) if out else np.zeros(0)

    def gradient(self, x: np.ndarray, forms: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss over windows with labels y, by weight; `x` is that of the inputs."""
        w, kept, states = self.weights, {"f": [], "b": []}, []
        for way in "fb":
            gates = x @ w[f"in_{way}"] + w[f"bias_{way}"]
            states.append(self.recur(way, gates, forms, kept[way]))
        states = np.concatenate(states, axis=2)
        margin, attention, pooled = self.pool(states, forms < len(x) - 1)
        error = ((_sigmoid(margin) - y) / len(y)).astype(np.float32)
        grad = {"out": error @ pooled, "out_bias": error.sum(keepdims=True)}
        from_pool = error[:, None] * w["out"]
        lean = attention * np.einsum("twh,wh->tw", states - pooled, from_pool)
        grad["attend"] = np.einsum("tw,twh->h", lean, states)
        into = np.zeros((*forms.shape, x.shape[1]), np.result_type(x))
        from_states = attention[:, :, None] * from_pool + lean[:, :, None] * w["attend"]
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            rec, back = w[f"rec_{way}"], 0
            total = {name: np.zeros_like(w[f"{name}_{way}"]) for name in ("in", "rec", "bias")}
            for t, h, z, r, n, own in reversed(kept[way]):
                dh = from_states[t][:, part] + back
                dn = dh * (1 - z) * (1 - n * n)
                dz, dr = dh * (h - n) * z * (1 - z), dn * own * r * (1 - r)
                inner, outer = np.concatenate([dz, dr, dn * r], axis=1), np.concatenate([dz, dr, dn], axis=1)
                total["rec"] += h.T @ inner
                total["in"] += x[forms[t]].T @ outer
                into[t] += outer @ w[f"in_{way}"].T
                total["bias"] += outer.sum(axis=0)
                back = dh * z + inner @ rec.T
            grad |= {f"{name}_{way}": value for name, value in total.items()}
        grad["x"] = np.zeros_like(x)
        np.add.at(grad["x"], forms.ravel(), into.reshape(-1, x.shape[1]))
        return grad


def fit(texts: list[str], y: np.ndarray, passes: int = 12, seed: int = 5) -> Network | None:
    """A network fitted to labels 0 and 1, or None without texts of both classes."""
    if len(set(y.tolist())) < 2:
        return None
    test = np.arange(len(y)) % 5 == 0 if min((y == 0).sum(), (y == 1).sum()) >= 50 else np.zeros(len(y), bool)
    own = [t for t, k in zip(texts, test) if not k]
    half = np.arange(len(own)) % 2 == 0
    labels = y[~test]
    # A training text is read by the evidence of the other half of the texts, new ones by what both halves agree on.
    other = [class_evidence([t for t, k in zip(own, half) if k == side], labels[half == side]) for side in (False, True)]
    agreed = np.where(other[0] * other[1] > 0, np.sign(other[0]) * np.minimum(*np.abs(other)), 0).astype(np.float32)
    net = Network(agreed)
    net.start(seed)
    parts = []
    for first in range(0, len(own), TEXTS):
        for side in (True, False):
            chosen = [i for i in range(first, min(first + TEXTS, len(own))) if half[i] == side]
            if chosen:
                words = read_words([own[i] for i in chosen])
                parts.append((words, other[0] if side else other[1], *net.windows(words), labels[chosen]))
    order, moments, step = np.random.default_rng(seed), {}, 0
    for number in range(passes):
        rate = 0.02 if number < passes * 2 / 3 else 0.005
        for k in order.permutation(len(parts)):
            words, evidence, forms, text, label = parts[k]
            x = Network(evidence, vectors=net.vectors).inputs(words)
            heads = np.searchsorted(text, np.arange(len(label)))
            gates = {way: x @ net.weights[f"in_{way}"] + net.weights[f"bias_{way}"] for way in "fb"}
            margin = np.concatenate(
                [
                    net.pool(np.concatenate([net.recur(way, gates[way], p) for way in "fb"], axis=2), p < len(x) - 1)[0]
                    for p in (forms[:, i : i + BATCH] for i in range(0, forms.shape[1], BATCH))
                ]
            )
            ranked = np.lexsort((-margin, text))
            top = ranked[heads]
            read = np.setdiff1d(forms[:, top], [len(words.word)])
            for _ in range(4):
                step += 1
                grad = net.gradient(x, forms[:, top], label.astype(np.float32))
                net.move_vectors(words, read, grad.pop("x")[read, 3:], VECTOR_PACE * rate)
                x[read, 3:] = np.column_stack(net.learned(words, read))
                for name, g in grad.items():
                    m, v = moments.get(name, (0, 0))
                    m, v = moments[name] = (0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g)
                    net.weights[name] -= (rate * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    shown = [t for t, k in zip(texts, test) if k] or own
    net.slope, net.shift = logistic_curve(net.strongest(shown), np.where(y[test] if test.any() else labels, 1, -1))
    return net


def fit_on_labels(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS, max_chars: int = MAX_CHARS) -> Network | None:
    """Fits the network on a bounded sample of the labelled documents."""
    rows = labelled_sample(docs, labels, "toxic", max_rows)
    start = lambda k: (F.length("text") * k / PIECES).cast("int") + 1
    pieces = F.transform(F.sequence(F.lit(0), F.lit(PIECES - 1)), lambda k: F.substring("text", start(k), F.lit(max_chars // PIECES)))
    rows = rows.withColumn("text", F.when(F.length("text") > max_chars, F.concat_ws(" ", pieces)).otherwise(F.col("text"))).collect()
    rows.sort(key=lambda r: (str(r["_id"])[::-1], r["text"] or ""))
    return fit([r["text"] for r in rows], np.array([r["_label"] for r in rows], int))


def score(docs: DataFrame, net: Network | None, text: str = "text", into: str = "score") -> DataFrame:
    """Adds the probability that a text is toxic. A null text scores as an empty one; without a network all score 0."""
    if net is None:
        return docs.withColumn(into, F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        for texts in batches:
            margin = fitted.slope * fitted.strongest(texts.tolist()) + fitted.shift
            yield pd.Series(_sigmoid(np.clip(margin, -30, 30)).astype(float))

    return docs.withColumn(into, probability(F.col(text).cast("string")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a network that never saw the held-out third of the ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    net = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return score(docs, net).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
