"""Score texts for insults with a subsequence string kernel, tolerant of gaps and inserted characters.

The kernel of two words counts the groups of three characters that both have in
the same order, also with other characters between them; each character of gap
halves a group's weight.  A support vector machine is trained on Nyström
features of the kernel: the similarities to a few landmark words.  Because the
kernel is a sum over character groups, the trained function collapses to one
weight per group, which scores a word in a single pass.  A text's score
comes from its five most toxic words.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topicfolio.llm.tasks import map_batches

#: Toxic and other labelled texts that the model is trained on, at most.
TRAIN_TEXTS = {1: 600, 0: 1800}
#: Words that the kernel machine is trained on, at most for each class.
TRAIN_WORDS = 2000
LANDMARKS = 192
#: Characters that a group of three may span.
SPAN = 5
DECAY = 0.5
#: Character groups are hashed into so many weights.
BUCKETS = 1 << 16
#: Longer words count by their best piece of this many characters.
PIECE = 24
#: A text's words that count for its score, and the value of each one that it lacks.
TOP_WORDS = 5
NO_WORD = -1.5
EDGES = ".,;:!?\"'()[]{}<>*#$%&|_-"

_STEPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def text_units(text: str | None) -> set[str]:
    """The distinct lower-case words of a text; single characters in a row also count as one word."""
    found = set()
    for word in {*(words := (text or "").lower().split())}:
        word = word.strip(EDGES)
        if len(word) > PIECE:
            found.update(word[k : k + PIECE] for k in range(0, len(word) - PIECE // 2, PIECE // 2))
        elif len(word) > 2:
            found.add(word)
    run = []
    for word in [*words, ""]:
        if len(word) == 1:
            run.append(word)
            continue
        if len(run) > 3:
            joined = "".join(run)
            found.update(joined[k : k + PIECE] for k in range(0, len(joined), PIECE // 2))
        run.clear()
    return found


def _groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the buckets of its character groups and their weights, scaled to length one."""
    width = PIECE + 2
    codes = np.zeros((len(words), width), np.uint64)
    for k, word in enumerate(words):
        codes[k, : len(word) + 2] = np.frombuffer(f"^{word}$".encode("utf-32-le"), np.uint32)
    buckets, weights = [], []
    for a, b, weight in _STEPS:
        first, second, third = codes[:, : width - b], codes[:, a : width - b + a], codes[:, b:]
        mixed = (first * np.uint64(0x9E3779B1) + second) * np.uint64(0x85EBCA77) + third
        mixed = (mixed * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - BUCKETS.bit_length() + 1)
        buckets.append(mixed.astype(np.int32))
        weights.append(np.where(third > 0, np.float32(weight), np.float32(0)))
    groups, values = np.concatenate(buckets, axis=1), np.concatenate(weights, axis=1)
    return groups, values / np.maximum(np.sqrt((values**2).sum(axis=1, keepdims=True)), 1e-9)


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per character group, and those of a text's most toxic words in its score."""

    weights: np.ndarray
    bias: float
    slopes: np.ndarray
    shift: float

    def word_values(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0, np.float32)
        groups, values = _groups(words)
        return (self.weights[groups] * values).sum(axis=1) + self.bias

    def score(self, values: list[float]) -> float:
        """The score of a text whose words have these values."""
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(self.slopes @ _highest(values)) + self.shift))))


def _highest(values: list[float]) -> np.ndarray:
    return np.array([*heapq.nlargest(TOP_WORDS, values), *[NO_WORD] * TOP_WORDS][:TOP_WORDS])


def _insults(texts: list[set[str]], toxic: np.ndarray) -> list[str]:
    """Words that explain why texts are labelled toxic, those that explain most first.

    A word's evidence is the log-likelihood ratio of its texts' labels against
    the overall share.  Each round takes the best words and sets aside the texts
    that have one, so words that only lie beside an insult, as in copies of one
    toxic text, aren't taken.
    """
    clean = Counter(w for t, bad in zip(texts, toxic) if not bad for w in t)
    left = [t for t, bad in zip(texts, toxic) if bad]
    share, enough = toxic.mean(), math.log(len(clean) + 1) + 3

    def evidence(n: int, others: int) -> float:
        rate = n / (n + others)
        if rate <= share:
            return 0.0
        return n * math.log(rate / share) + (others * math.log((1 - rate) / (1 - share)) if others else 0.0)

    found = []
    while left:
        counts = Counter(w for t in left for w in t)
        ranked = sorted(((evidence(n, clean[w]), w) for w, n in counts.items() if n > 2), reverse=True)
        if not ranked or ranked[0][0] < enough:
            break
        taken = {w for value, w in ranked[:100] if value >= max(enough, 0.5 * ranked[0][0])}
        found += [w for _, w in ranked if w in taken]
        left = [t for t in left if not taken & t]
    return found


def _fit_machine(features: np.ndarray, target: np.ndarray, texts: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps.

    Both classes weigh the same, and a word by the root of its number of ``texts``.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    share = np.sqrt(texts)
    for own in (target > 0, target < 0):
        share[own] /= 2 * share[own].sum()
    ridge = penalty * np.eye(x.shape[1]) * np.r_[np.full(x.shape[1] - 1, 1.0), 1e-3]
    w, active = np.zeros(x.shape[1]), np.ones(len(x), bool)
    for _ in range(50):
        part = x[active] * share[active, None]
        w = np.linalg.solve(part.T @ x[active] + ridge, part.T @ target[active])
        now = target * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Learn from labelled texts which words are insults; a few dozen toxic texts are enough to begin with.

    Without texts of both classes every score is the share of toxic ones.
    """
    labels = np.array(toxic, bool)
    same: dict[str, str] = {}  # one copy of each word
    sets = [{same.setdefault(w, w) for w in text_units(t)} for t in texts]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    insults = _insults(sets, labels)[:TRAIN_WORDS] if labels.any() else []
    counts = Counter(w for t, bad in zip(sets, labels) if not bad for w in t)
    clean = [w for w in sorted(counts, key=lambda w: (-counts[w], w)) if w not in {*insults}]
    if not insults or not clean:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 0.0, np.zeros(TOP_WORDS), math.log(share / (1 - share)))
    counts.update(w for t, bad in zip(sets, labels) if bad for w in t & {*insults})
    rng = np.random.default_rng(7)
    others = clean[: TRAIN_WORDS // 2] + [clean[k] for k in rng.permutation(len(clean))[: TRAIN_WORDS // 2]]
    model, hard = None, clean[: LANDMARKS // 4]
    for _ in range(4):  # then with the clean words that looked most like insults
        marks = list(dict.fromkeys([*insults[: LANDMARKS // 2], *hard[: LANDMARKS // 2]]))
        words = list(dict.fromkeys([*insults, *others]))
        model = _on_landmarks(marks, words, {*insults}, np.array([counts[w] for w in words], float))
        values = np.concatenate([model.word_values(clean[k : k + 4000]) for k in range(0, len(clean), 4000)])
        hard = [clean[k] for k in np.argsort(-values)[: TRAIN_WORDS // 4]]
        others += hard
    best = np.stack([_highest(model.word_values(sorted(t)).tolist()) for t in sets])
    *slopes, shift = _logistic(best, labels)
    return ToxicityModel(model.weights, model.bias, np.array(slopes), float(shift))


def _dense(words: list[str], table: np.ndarray) -> np.ndarray:
    """Kernel values of words against the landmarks, whose groups are the columns of ``table``."""
    found = []
    for first in range(0, len(words), 2000):
        groups, values = _groups(words[first : first + 2000])
        found += [values[k] @ table[groups[k]] for k in range(len(groups))]
    return np.stack(found)


def _on_landmarks(marks: list[str], words: list[str], insults: set[str], texts: np.ndarray) -> ToxicityModel:
    groups, values = _groups(marks)
    table = np.zeros((BUCKETS, len(marks)), np.float32)
    for k in range(len(marks)):
        np.add.at(table[:, k], groups[k], values[k])
    size, axes = np.linalg.eigh(_dense(marks, table).astype(float) + 1e-6 * np.eye(len(marks)))
    root = axes / np.sqrt(np.maximum(size, 1e-6))  # landmark similarities times this are the Nyström features
    target = np.array([1.0 if w in insults else -1.0 for w in words])
    w = _fit_machine(_dense(words, table) @ root, target, texts)
    return ToxicityModel(table @ (root @ w[:-1]).astype(np.float32), float(w[-1]), np.zeros(TOP_WORDS), 0.0)


def _logistic(best: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slopes and shift of the logistic curve that fits the labels, by damped Newton steps."""
    x = np.hstack([best, np.ones((len(best), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w)), x.T @ (labels - p) - 1e-2 * w)
        w = w + step * min(1.0, 2 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> tuple[list, list]:
    """Up to ``TRAIN_TEXTS`` texts of either class, picked by a hash of the key, with their labels."""
    known = labels.where("toxic is not null").groupBy(key).agg(F.max("toxic").alias("toxic"))
    picked = None
    for label, most in TRAIN_TEXTS.items():
        part = known.where(F.col("toxic") == label).orderBy(F.xxhash64(key), key).limit(most)
        picked = part if picked is None else picked.unionByName(part)
    rows = docs.select(F.col(key), F.col(text).alias("text")).join(picked, key).orderBy(key).select("text", "toxic").collect()
    return [r[0] for r in rows], [r[1] for r in rows]


def with_scores(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The columns of ``docs`` in ``row`` with ``score``, 0 to 1; NULL and empty texts get the lowest score."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model, known = sent.value, {}
        for batch in batches:
            scores = []
            for text in batch.column(1):
                units = text_units(text.as_py())
                if new := [u for u in units if u not in known]:
                    if len(known) > 500_000:
                        known.clear()
                        new = list(units)
                    known.update(zip(new, model.word_values(new).tolist()))
                scores.append(model.score([known[u] for u in units]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["row", "score"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("text"))
    return map_batches(rows, score, T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType())]))
