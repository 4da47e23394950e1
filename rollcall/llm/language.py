"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text in stretches of ``STRETCH`` bytes, from both ends at
once, and gives every byte a probability for each language. A text's
probabilities are the means over all its bytes. Training is backpropagation
through time in numpy, on stretches of a bounded sample of labelled texts.

A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.hashing import pieces

STRETCH = 128
UNITS = 8

# Bytes that the network reads side by side; the arrays of a step then stay in the processor's cache.
PIECE_BYTES = 1 << 18

# Bounds of the training sample: texts per language, and characters taken from each.
SAMPLE_TEXTS = 1500
SAMPLE_CHARACTERS = 64
STEPS = 250
BATCH = 128

UNDETERMINED = "und"
PREDICTION = "struct<lang:string,score:double>"

Weights = dict[str, np.ndarray]


def read(w: Weights, data: np.ndarray, real: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
    """States of one direction as (time, units, texts).

    ``data`` and ``real`` are (time, texts); ``real`` is 0 beyond a text's end.
    Work arrays are reused, as fresh ones cost more than the arithmetic.
    """
    inputs, gates, candidate = w[f"in_{side}"], w[f"gates_{side}"], w[f"new_{side}"]
    units, texts = len(candidate), data.shape[1]
    out = np.empty((len(data), units, texts), np.float32)
    x, both = np.empty((3 * units, texts), np.float32), np.empty((2 * units, texts), np.float32)
    new, kept = np.empty((units, texts), np.float32), np.empty((units, texts), np.float32)
    update, reset = both[:units], both[units:]
    state = np.zeros((units, texts), np.float32)
    for t in range(len(data)) if side == "forward" else range(len(data) - 1, -1, -1):
        np.take(inputs, data[t], axis=1, mode="clip", out=x)
        np.matmul(gates, state, out=both)
        both += x[: 2 * units]
        both *= 0.5  # the logistic function, by way of tanh
        np.tanh(both, out=both)
        both *= 0.5
        both += 0.5
        np.multiply(reset, state, out=kept)
        np.matmul(candidate, kept, out=new)
        new += x[2 * units :]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((t, state, update.copy(), reset.copy(), kept.copy(), new.copy()))
        after = out[t]
        np.subtract(state, new, out=after)
        after *= update
        after += new
        after *= real[t]
        state = after
    return out


def probabilities(w: Weights, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
    """(time, languages, texts): the probability of each language at each byte."""
    units = forward.shape[1]
    scores = np.matmul(w["out"][:, :units], forward)
    scores += np.matmul(w["out"][:, units:], backward)
    scores += w["bias"][:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def gradients(w: Weights, data: np.ndarray, real: np.ndarray, label: np.ndarray) -> Weights:
    """Backpropagation through time of the mean cross-entropy over all real bytes."""
    steps = {"forward": [], "backward": []}
    states = {side: read(w, data, real, side, kept) for side, kept in steps.items()}
    error = probabilities(w, states["forward"], states["backward"])
    error[:, label, np.arange(len(label))] -= 1
    error *= real[:, None] / real.sum()
    units = states["forward"].shape[1]
    both = np.concatenate([states["forward"], states["backward"]], axis=1)
    grads = {"out": np.matmul(error, both.transpose(0, 2, 1)).sum(axis=0), "bias": error.sum(axis=(0, 2))}
    into = np.matmul(w["out"].T, error)
    for side, part in (("forward", into[:, :units]), ("backward", into[:, units:])):
        gates, candidate = np.zeros_like(w[f"gates_{side}"]), np.zeros_like(w[f"new_{side}"])
        at_input = np.empty((len(data), 3 * units, data.shape[1]), np.float32)
        carried = np.zeros_like(part[0])
        for t, state, update, reset, kept, new in reversed(steps[side]):
            d = (carried + part[t]) * real[t]
            d_new = d * (1 - update) * (1 - new * new)
            d_kept = w[f"new_{side}"].T @ d_new
            d_gates = np.concatenate([d * (state - new) * update * (1 - update), d_kept * state * reset * (1 - reset)])
            candidate += d_new @ kept.T
            gates += d_gates @ state.T
            at_input[t, : 2 * units], at_input[t, 2 * units :] = d_gates, d_new
            carried = d * update + d_kept * reset + w[f"gates_{side}"].T @ d_gates
        inputs = [np.bincount(data.ravel(), at_input[:, k].ravel(), 256) for k in range(3 * units)]
        grads |= {f"in_{side}": np.array(inputs), f"gates_{side}": gates, f"new_{side}": candidate}
    return grads


def stretches(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut to columns of ``size`` bytes: (bytes, which are real, row of each column)."""
    count = -(-np.diff(offsets) // size)
    row = np.repeat(np.arange(len(count)), count)
    start = offsets[row] + size * (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count))
    at = start + np.arange(size)[:, None]
    real = at < offsets[row + 1]
    return data[np.where(real, at, 0)], real.astype(np.float32), row


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: Weights

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], steps: int = STEPS, units: int = UNITS, seed: int = 7) -> LanguageModel:
        languages = sorted(set(langs))
        rng = np.random.default_rng(seed)
        shapes = {"out": (len(languages), 2 * units), "bias": (len(languages),)}
        for side in ("forward", "backward"):
            shapes |= {f"in_{side}": (3 * units, 256), f"gates_{side}": (2 * units, units), f"new_{side}": (units, units)}
        w = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
        if not languages:
            return cls(languages, w)
        raw = [t.encode() for t in texts]
        labels = np.array([languages.index(x) for x in langs])
        of_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = np.array([rng.choice(of_language[k]) for k in rng.integers(len(languages), size=BATCH)])
            rows = [raw[k] for k in pick]
            offsets = np.cumsum([0, *map(len, rows)])
            data, real, row = stretches(np.frombuffer(b"".join(rows), np.uint8), offsets, SAMPLE_CHARACTERS)
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in gradients(w, data, real, labels[pick][row]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
        return cls(languages, {k: v.astype(np.float32) for k, v in w.items()})

    def document_probabilities(self, column: pa.Array) -> np.ndarray:
        """One row per text: the mean of its bytes' probabilities; zeros for an empty text."""
        out = [np.zeros((0, len(self.languages)))]
        for _, _, data, offsets in pieces(column, PIECE_BYTES):
            total = np.zeros((len(offsets) - 1, len(self.languages)))
            if len(data) and self.languages:
                columns, real, row = stretches(data, offsets, STRETCH)
                p = probabilities(self.weights, read(self.weights, columns, real, "forward"), read(self.weights, columns, real, "backward"))
                p *= real[:, None]
                np.add.at(total, row, p.sum(axis=0).T)
            out.append(total / np.maximum(np.diff(offsets), 1)[:, None])
        return np.concatenate(out)


def train_language_model(labelled: DataFrame, text_col: str, lang_col: str, sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit a model on a piece of at most ``sample_texts`` texts per language.

    The texts of a language are dealt to that many buckets by hash, and each gives the text with the lowest hash. So
    copies count once, and each task picks from its own texts before any are moved, however large a language is.
    """
    text, order = F.col(text_col), F.xxhash64(text_col, lang_col)
    place = F.pmod(order, F.greatest(F.length(text) - SAMPLE_CHARACTERS, F.lit(0)) + 1).cast("int") + 1
    rows = labelled.where(text.rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), order.alias("order"), F.substring(text, place, F.lit(SAMPLE_CHARACTERS)).alias("piece")
    )
    picked = rows.groupBy("lang", F.pmod("order", F.lit(sample_texts))).agg(F.min_by("piece", "order").alias("piece"))
    sample = sorted((r["lang"], r["piece"]) for r in picked.collect())
    return LanguageModel.fit([piece for _, piece in sample], [lang for lang, _ in sample])


def identify_language(text: Column, model: LanguageModel) -> Column:
    """(lang, score) of every text; the score is the mean probability of that language."""

    @F.arrow_udf(PREDICTION)
    def predict(column: pa.Array) -> pa.Array:
        p = model.document_probabilities(column)
        names = pa.array([*model.languages, UNDETERMINED], pa.string())
        best = p.argmax(axis=1) if model.languages else np.zeros(len(p), np.int64)
        score = p.max(axis=1) if model.languages else np.zeros(len(p))
        return pa.StructArray.from_arrays([names.take(pa.array(best)), pa.array(np.clip(score, 0.0, 1.0))], names=["lang", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)
