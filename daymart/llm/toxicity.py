"""Toxic language by a support vector machine on a subsequence string kernel.

Two words are alike as far as they share subsequences of three characters, each
weighted down for every character that its occurrence skips. So "id-iot",
"idiiot" and an insult with a new ending stay close to the insult.

The kernel is approximated from landmark words (Nystroem), and a linear support
vector machine is trained on that. Its decision is a fixed weight per
subsequence, so a word is scored by adding up the weights of its subsequences.
Only whole documents carry labels: the words that explain most toxic documents and hardly any
clean one start the training, which then goes on with the most toxic word of every document. A
document's score is that of its most toxic word, as a probability."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import remembered

#: Weight of each skipped character, and the longest stretch that a subsequence spans.
DECAY, SPAN = 0.75, 7

#: Subsequences are told apart by a hash of this many values.
DIMENSIONS = 1 << 15

#: Most labelled documents used for training, toxic and clean.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1000, 2500

LANDMARKS = 160

#: Words scored at once; each takes about a kilobyte meanwhile.
TOGETHER = 20_000

#: Word scores remembered by one Python worker (about 200 bytes each).
REMEMBERED = 400_000

#: Characters of text whose words are held at once; they take about ten times as many bytes.
LOT = 4_000_000

#: Single letters set apart by spaces, read as one word.
SPELLED = re.compile(r"(?<!\S)(?:[^\W\d_] ){2,}[^\W\d_](?!\S)")


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Index of the word, hash of the subsequence and weight, for each way to
    skip. Marks at both ends of a word count as characters; marks of punctuation around it don't."""
    joined = "\n".join(f"^{w.strip(_EDGES) or w}$" for w in words)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    ends = points == 10
    word = np.cumsum(ends)
    for last in range(2, SPAN):
        for middle in range(1, last):
            if len(points) <= last:
                continue
            a, b, c = points[:-last], points[middle : middle - last], points[last:]
            whole = word[:-last] == word[last:]
            whole &= a != 10
            mix = (a * np.uint64(0x9E3779B97F4A7C15) + b) * np.uint64(0xBF58476D1CE4E5B9) + c
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) >> np.uint64(49)
            yield word[:-last][whole], mix[whole].astype(np.int64), DECAY ** (last - 2)


_EDGES = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum())


def vectors(words: list[str]) -> np.ndarray:
    """The words' subsequence weights, each row of length one, as a dense matrix (for few words)."""
    out, norm = np.zeros((len(words), DIMENSIONS), np.float32), lengths(words)
    for word, at, weight in subsequences(words):
        np.add.at(out, (word, at), np.float32(weight))
    out /= norm[:, None]
    return out


def lengths(words: list[str]) -> np.ndarray:
    total = np.zeros(len(words))
    for word, _, weight in subsequences(words):
        total += weight**2 * np.bincount(word, minlength=len(words))
    return np.sqrt(np.maximum(total, 1e-9))


def projected(words: list[str], onto: np.ndarray) -> np.ndarray:
    """Inner products of the words with the columns of ``onto`` (subsequences by columns)."""
    if len(words) > 1000:
        return np.concatenate([projected(words[i : i + 1000], onto) for i in range(0, len(words), 1000)])
    out = np.zeros((len(words), onto.shape[1]), np.float32)
    for word, at, weight in subsequences(words):
        if len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            out[word[first]] += weight * np.add.reduceat(onto[at], first, axis=0)
    return out / lengths(words)[:, None]


@dataclass(frozen=True)
class Model:
    """``weights`` per subsequence, and what turns a document's highest word score into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        if len(words) > TOGETHER:
            return np.concatenate([self.word_scores(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)])
        total = np.zeros(len(words))
        for word, at, weight in subsequences(words):
            total += weight * np.bincount(word, self.weights[at], minlength=len(words))
        return total / lengths(words) + self.bias

    def probability(self, highest: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * highest + self.shift, -50, 50)))


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, spelled-out ones joined."""
    text = (text or "").lower()
    found = set(text.split())
    found.update(m.replace(" ", "") for m in SPELLED.findall(text))
    return found


def support_vectors(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Weights (the last one the bias) of a linear machine with squared hinge loss, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)]).astype(np.float64)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        s = x[inside] * weight[inside, None]
        new = np.linalg.solve(s.T @ x[inside] + ridge * np.eye(len(w)), s.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def starting_words(documents: list[set[str]], toxic: np.ndarray, most: int = 200) -> list[str]:
    """Words that explain the toxic documents: again and again the one in most toxic
    documents that fewer than two chosen words explain, if it is in at least
    three of them and clean documents rarely have it."""
    left = [words for words, t in zip(documents, toxic) if t]
    held = {w: n for w, n in Counter(w for words in left for w in words).items() if n >= 3}
    clean = Counter(w for words, t in zip(documents, toxic) if not t for w in words if w in held)
    ratio = toxic.sum() / max(1, (~toxic).sum())
    rare = {w for w, n in held.items() if clean[w] * ratio <= 0.02 * n}
    left, chosen = [(words & rare, 2) for words in left], []
    while len(chosen) < most:
        counts = Counter(w for words, _ in left for w in words)
        if not counts or (best := max(counts.items(), key=lambda c: (c[1], c[0])))[1] < 3:
            break
        chosen.append(best[0])
        left = [(words - {best[0]}, need - (best[0] in words)) for words, need in left]
        left = [(words, need) for words, need in left if need]
    return chosen


def disguised(words: Iterable[str]) -> list[str]:
    """Each word with a character put between two of its letters, with a letter doubled, and spaced out by marks."""
    return [v for w in words if len(w) > 3 for i in (len(w) // 2,) for v in (f"{w[:i]}*{w[i:]}", f"{w[:i]}{w[i - 1]}{w[i:]}", f"{w[:1]}x{w[1:]}", "-".join(w))]


def trained(documents: list[set[str]], toxic: np.ndarray, turns: int = 3, seed: int = 5) -> Model | None:
    """A model from documents (their distinct words) and their labels; None if
    the labels are all alike or no word sets toxic documents apart."""
    start = starting_words(documents, toxic) if toxic.any() and not toxic.all() else []
    if not start:
        return None
    rng = np.random.default_rng(seed)
    clean_words = sorted(set().union(*(d for d, t in zip(documents, toxic) if not t)))
    sample = [clean_words[i] for i in rng.permutation(len(clean_words))[:7000]]
    bad, good = dict.fromkeys(start), dict.fromkeys(sample)
    everything = sorted(set().union(*documents))
    place = {w: i for i, w in enumerate(everything)}
    in_order = [np.fromiter((place[w] for w in d), np.int64, len(d)) for d in documents]
    for _ in range(turns):
        marks = list(bad)[: LANDMARKS // 2]
        marks += [w for w in good if w not in bad][: LANDMARKS - len(marks)]
        landmarks = vectors(marks).T
        values, axes = np.linalg.eigh(landmarks.T @ landmarks + 1e-6 * np.eye(len(marks)))
        root = axes / np.sqrt(np.maximum(values, 1e-6)) @ axes.T
        positive = [*bad, *disguised(bad)]
        words = positive + [w for w in good if w not in bad]
        y = np.where(np.arange(len(words)) < len(positive), 1.0, -1.0)
        share = np.where(y > 0, 0.5 / max(1, len(positive)), 0.5 / max(1, len(words) - len(positive))) * len(words)
        w = support_vectors(projected(words, np.ascontiguousarray(landmarks)) @ root, y, share)
        model = Model((landmarks @ (root @ w[:-1])).astype(np.float32), float(w[-1]), 1.0, 0.0)
        scores = model.word_scores(everything)
        highest = np.full(len(documents), -2.0)
        for i, at in enumerate(in_order):
            if len(at):
                top = at[scores[at].argmax()]
                highest[i] = scores[top]
                if not toxic[i]:
                    good[everything[top]] = None
                elif scores[top] > 0:
                    bad.setdefault(everything[top])
    slope, shift = logistic(highest, toxic)
    return Model(model.weights, model.bias, slope, shift)


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through 0/1 outcomes, held back a little where they separate."""
    design, at = np.stack([x, np.ones(len(x))], axis=1), np.zeros(2)
    held = np.array([0.1, 1e-6])

    def loss(at: np.ndarray) -> float:
        z = design @ at
        return float((np.logaddexp(0, z) - y * z).sum() + (held * at**2).sum() / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ at, -50, 50)))
        gradient = design.T @ (p - y) + held * at
        bend = (design * (p * (1 - p))[:, None]).T @ design + np.diag(held)
        step, size = np.linalg.solve(bend, gradient), 1.0
        while size > 1e-4 and loss(at - size * step) > loss(at):
            size /= 2
        at = at - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(at[0]), float(at[1])


def fitted(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", toxic: str = "toxic") -> Model | None:
    """Train on a sample of the labelled documents: the first by a hash of their
    key, at most :data:`TOXIC_SAMPLE` toxic and :data:`CLEAN_SAMPLE` clean ones. Labels other than 0 and 1 are ignored."""
    marked = labels.where(F.col(key).isNotNull() & F.col(toxic).isin(0, 1)).select(F.col(key).alias("key"), F.col(toxic).alias("toxic"))
    some = [marked.where(F.col("toxic") == t).orderBy(F.xxhash64("key"), "key").limit(n) for t, n in ((1, TOXIC_SAMPLE), (0, CLEAN_SAMPLE))]
    chosen = F.broadcast(some[0].union(some[1]))  # the sample's bound is the broadcast's
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(chosen, "key").repartition(1).sortWithinPartitions("key", "text")
    found = rows.select("text", "toxic").mapInPandas(train, "weights binary, bias double, slope double, shift double").collect()
    return Model(np.frombuffer(found[0]["weights"], np.float32), *found[0][1:]) if found else None


def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The model of all rows of one task, whose number is bounded; nothing if there is none. This takes
    some hundred megabytes, which a worker gives back sooner than the driver."""
    one: dict[str, str] = {}  # a word that many documents have is held once
    documents, toxic = [], []
    for rows in batches:
        documents += [{one.setdefault(w, w) for w in words_of(t)} for t in rows["text"]]
        toxic += rows["toxic"].tolist()
    model = trained(documents, np.array(toxic) == 1) if documents else None
    if model:
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": model.bias, "slope": model.slope, "shift": model.shift})


def lots(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in lots of about :data:`LOT` characters; a longer text is one of its own."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text or "") > LOT:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text or "")
    if some:
        yield some


def scorer(model: Model | None) -> Column:
    """A function of a text column: how likely the text is toxic, 0 to 1. A
    text without words scores as one with nothing toxic in it; without a model every score is 0."""
    if model is None:
        return lambda text: F.lit(0.0)
    name = str(hash((model.weights.tobytes(), model.bias)))

    def highest(texts: list[str | None]) -> list[float]:
        known = remembered(f"word scores of {name}", dict)
        held = [words_of(t) for t in texts]
        new = list(set().union(*held).difference(known))
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set().union(*held))
        known.update(zip(new, model.word_scores(new).tolist()))
        return [max(map(known.__getitem__, w), default=-2.0) for w in held]

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = [x for some in lots(texts) for x in highest(some)]
            yield pd.Series(model.probability(np.array(found, float)))

    return score


def fold(key: str = "doc_id", folds: int = 4) -> Column:
    """A document's fold, from the CRC-32 of its key as text; NULL keys are in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds, F.lit(0))


def scored(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", held_fold: int = 2, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from ``threshold``
    on; columns of these names are replaced). Labels of the held-out fold are never used."""
    model = fitted(docs.where(fold(key) != held_fold), labels.where(fold(key) != held_fold), text, key)
    out = docs.withColumns({"held_out": fold(key) == held_fold, "score": scorer(model)(F.col(text))})
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
