"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels. Words, and beginnings of words, that occur
mostly in toxic training documents become cues, graded by how strongly they do.
A cue word in a toxic training document is a toxic token, every other token is
clean; a two-state chain is fitted to these token labels. Forward-backward
marginals then tag the tokens of any text: its score is the highest marginal,
its spans are the runs of tokens at 0.5 or more.

A null or empty text, or one without cues, scores what a cue-free token scores
(near 0) and has no spans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalis.llm.storage import stored

_TOKEN = re.compile(r"[^\W_]+")

# Beginnings of words that can be cues, in characters, beside the whole word.
PREFIXES = range(3, 9)
# Evidence (log-likelihood ratio over chance) that a cue needs, and its grades:
# how many times (as a logarithm) it is likelier in toxic documents.
LEAST_EVIDENCE = 10.0
GRADES = (1.5, 2.5, 3.5, 4.5, 5.5)

# Tokens on either side of a cue in training windows; marginals of cues further
# apart than GAPS tokens do not affect each other.
CONTEXT = 5
GAPS = 64
KEPT_WORDS = 300_000


def features(word: str) -> list[str]:
    """The word itself (marked by a full stop) and its beginnings."""
    word = word.lower()
    return [word + ".", *(word[:n] for n in PREFIXES if n <= len(word))]


class CueGrades(dict):
    """Grade of each word: 0 for none, else 1 to len(GRADES) by its strongest feature."""

    def __init__(self, cues: dict[str, int]):
        self.cues = cues

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[word] = grade = max(self.cues.get(f, 0) for f in features(word))
        return grade


@dataclass
class ToxicityModel:
    """Cues and the chain's weights: ``emission`` per grade and ``step`` per pair of states."""

    cues: dict[str, int]
    emission: np.ndarray
    step: np.ndarray

    def __post_init__(self):
        self.grades = CueGrades(self.cues)
        clean = np.exp(self.step + [0.0, self.emission[0]])
        self.gap = [np.eye(2)]
        for _ in range(GAPS):
            m = self.gap[-1] @ clean
            self.gap.append(m / m.max())

    def __reduce__(self):
        return ToxicityModel, (self.cues, self.emission, self.step)

    def marginals(self, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the cue tokens, and the chance of each to be toxic.

        Tokens between cues are passed over at once by powers of the same step.
        """
        at = np.flatnonzero(grades)
        weight = np.exp(np.minimum(self.emission[grades[at]], 30.0)).tolist()
        before = np.minimum(np.diff(at, prepend=-1) - 1, GAPS).tolist()
        after = before[1:] + [min(int(grades.size - at[-1]) - 1, GAPS)] if at.size else []
        step = np.exp(self.step)
        forward, state = [], np.array([1.0, 0.0])
        for w, g in zip(weight, before):
            state = state @ self.gap[g] @ step * (1.0, w)
            state /= state.sum()
            forward.append(state)
        backward, state = [], np.ones(2)
        for k in range(len(after) - 1, -1, -1):
            state = self.gap[after[k]] @ (state if k == len(after) - 1 else step @ (state * (1.0, weight[k + 1])))
            state /= state.sum()
            backward.append(state)
        both = np.array(forward).reshape(-1, 2) * np.array(backward[::-1]).reshape(-1, 2)
        return at, both[:, 1] / both.sum(1)

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """Score of a text and its toxic spans as character offsets, end excluded."""
        words = _TOKEN.findall(text or "")
        grades = np.fromiter(map(self.grades.__getitem__, words), np.int8, len(words))
        if not grades.any():
            return float(1 / (1 + np.exp(-self.emission[0]))) if words else 0.0, []
        at, chance = self.marginals(grades)
        toxic = set(at[chance >= 0.5].tolist())
        spans: list[tuple[int, int]] = []
        if toxic:
            for i, m in enumerate(_TOKEN.finditer(text)):
                if i in toxic:
                    if i - 1 in toxic:
                        spans[-1] = (spans[-1][0], m.end())
                    else:
                        spans.append(m.span())
        return float(chance.max()), spans


def fit_chain(windows: np.ndarray, labels: np.ndarray, times: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights that make the token labels likeliest.

    Rows of ``windows`` are sequences of grades that occur ``times`` often.
    Gradient steps on the regularised conditional likelihood; expected counts
    come from forward-backward over all windows at once.
    """
    n_grades = len(GRADES) + 1
    n, length = windows.shape
    theta, mean, square = np.zeros(n_grades + 3), np.zeros(n_grades + 3), np.zeros(n_grades + 3)
    pairs = [times @ ((labels[:, :-1] == a) & (labels[:, 1:] == b)).sum(1) for a, b in ((0, 1), (1, 0), (1, 1))]
    seen = np.concatenate([np.bincount(windows.ravel(), (labels * times[:, None]).ravel(), n_grades), pairs])
    for i in range(1, rounds + 1):
        step = np.exp(np.array([[0.0, theta[-3]], [theta[-2], theta[-1]]]))
        emit = np.stack([np.ones((n, length)), np.exp(theta[:n_grades])[windows]], 2)
        forward, backward = np.empty((length, n, 2)), np.ones((length, n, 2))
        forward[0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
        for t in range(1, length):
            forward[t] = forward[t - 1] @ step * emit[:, t]
            forward[t] /= forward[t].sum(1, keepdims=True)
        for t in range(length - 2, -1, -1):
            backward[t] = (backward[t + 1] * emit[:, t + 1]) @ step.T
            backward[t] /= backward[t].sum(1, keepdims=True)
        both = forward * backward
        token = (both[..., 1] / both.sum(2)).T
        edge = forward[:-1, :, :, None] * step * (backward[1:] * emit.transpose(1, 0, 2)[1:])[:, :, None, :]
        edge = (edge / edge.sum((2, 3), keepdims=True) * times[:, None, None]).sum((0, 1))
        expected = np.concatenate([np.bincount(windows.ravel(), (token * times[:, None]).ravel(), n_grades), [edge[0, 1], edge[1, 0], edge[1, 1]]])
        gradient = (seen - expected) / times.sum() - 1e-3 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return theta[:n_grades], np.array([[0.0, theta[-3]], [theta[-2], theta[-1]]])


def grade_cues(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, int]:
    """Cues and their grades from (feature, toxic documents, clean documents)."""
    cues = {}
    share = toxic / max(1, toxic + clean)
    for feature, a, b in counts:
        here = a / (a + b)
        if here <= share:
            continue
        evidence = a * np.log(here / share) + (b * np.log((1 - here) / (1 - share)) if b else 0)
        odds = np.log((a + 0.5) / (b + 0.5)) - np.log((toxic + 0.5) / (clean + 0.5))
        if evidence >= LEAST_EVIDENCE and odds >= GRADES[0]:
            cues[feature] = int(np.searchsorted(GRADES, odds, side="right"))
    return cues


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 12_000) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    At most about ``sample_rows`` labelled documents are read, picked by a hash
    of doc_id. Rows without a label teach nothing; without any toxic or any
    clean document every text scores near 0.
    """
    labels = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample_rows / max(1, labels.count()))
    picked = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    # The sample's bound is the broadcast's: 16 bytes a row.
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = Counter()
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].astype(int)):
                documents[toxic] += 1
                found[toxic].update({f for w in {w.lower() for w in _TOKEN.findall(text)} for f in features(w)})
        names = list(found[0].keys() | found[1].keys())
        yield pd.DataFrame({"feature": [None, *names],
                            "toxic": [documents[1], *map(found[1].__getitem__, names)],
                            "clean": [documents[0], *map(found[0].__getitem__, names)]})

    counts = sample.mapInPandas(count, "feature string, toxic bigint, clean bigint").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = stored(counts)
    toxic, clean = (counts.where("feature is null").select("toxic", "clean").first() or (0, 0))
    # A feature of fewer than 3 toxic documents, or one whose share of them is not well
    # above its share of the clean ones, cannot be a cue.
    likelier = (F.col("toxic") + 0.5) * (clean + 0.5) >= (F.col("clean") + 0.5) * (toxic + 0.5) * float(np.exp(GRADES[0]))
    rows = [tuple(r) for r in counts.where("feature is not null and toxic >= 3").where(likelier).collect()] if toxic and clean else []
    cues = grade_cues(rows, toxic, clean)
    # What the cues would be without the document at hand, so that the chain
    # learns how far to trust a cue in texts it was not drawn from.
    without = {1: grade_cues([(f, a - 1, b) for f, a, b in rows], toxic - 1, clean),
               0: grade_cues([(f, a, b - 1) for f, a, b in rows if b], toxic, clean - 1)}

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        graded = {toxic: CueGrades(c) for toxic, c in without.items()}
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"].astype(int)):
                own = np.fromiter(map(graded[toxic].__getitem__, _TOKEN.findall(text)), np.int8)
                own = np.pad(own, CONTEXT)
                cue = np.flatnonzero(own)
                # The first cue of each stretch stands for it, and a text without cues gives one window.
                first = cue[np.diff(cue, prepend=-CONTEXT) >= CONTEXT] if cue.size else [CONTEXT]
                out += [(toxic, own[max(0, a - CONTEXT):][:2 * CONTEXT].tobytes()) for a in first]
            yield pd.DataFrame(out, columns=["toxic", "grades"])

    rows = sample.mapInPandas(windows, "toxic int, grades binary").groupBy("toxic", "grades").count().collect()
    seen = [(t, np.frombuffer(bytes(g), np.int8), c) for t, g, c in rows if len(g) == 2 * CONTEXT]
    grades = np.array([g for _, g, _ in seen], np.int64).reshape(-1, 2 * CONTEXT)
    toxic_rows = np.array([t for t, _, _ in seen], np.int64).reshape(-1, 1)
    if not cues:
        return ToxicityModel({}, np.full(len(GRADES) + 1, -8.0), np.zeros((2, 2)))
    emission, step = fit_chain(grades, (grades > 0) * toxic_rows, np.array([c for _, _, c in seen], float))
    return ToxicityModel(cues, emission, step)


def is_toxic(text: Column, model: ToxicityModel) -> Column:
    """Whether a text scores 0.5 or more; false for a null text."""
    return F.pandas_udf(lambda texts: pd.Series([model.score(t)[0] >= 0.5 for t in texts], dtype=bool), "boolean")(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score, predicted and toxic_spans of every row of ``docs``, from its whole text."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.score(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].to_numpy(), "score": [s for s, _ in found],
                "predicted": [int(s >= 0.5) for s, _ in found],
                "toxic_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in found]})

    return docs.select("doc_id", "text").mapInPandas(
        score, "doc_id bigint, score double, predicted int, toxic_spans array<struct<start:int,end:int>>")
