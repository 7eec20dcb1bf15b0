"""Document quality by attention over passages, learned from document labels.

Each document is a bag of passages of some hundred words.  A small network encodes every passage, a gated
attention weighs them, and the weighted mean gives the document's score.  Labels are needed for whole
documents only; the weights tell which passages decided.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.workspace import ship_package

PASSAGE_WORDS = 128
#: Groups of bytes whose shares describe a passage; bytes in no group count as the last one.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r", b".", b",", b"!", b"?", b"'\"", b"-_", b"*", b"#", b"$", b"%", b"&", b"@", b"/\\:", b"()[]{}", b"<>=+|~^`;", bytes(range(128, 256))]
_GROUP_OF = np.array([next((i for i, group in enumerate(BYTE_GROUPS) if byte in group), len(BYTE_GROUPS)) for byte in range(256)])
FEATURES = len(BYTE_GROUPS) + 1 + 6


def passage_features(text: str | None) -> np.ndarray:
    """One row per passage: shares of byte groups, and how long, varied and repetitive its words are.

    A blank or null text is one passage of zeros.
    """
    words = (text or "").split(" ")
    rows = []
    for start in range(0, len(words), PASSAGE_WORDS):
        part = words[start : start + PASSAGE_WORDS]
        data = np.frombuffer(" ".join(part).encode("utf-8", "replace"), dtype=np.uint8)
        shares = np.bincount(_GROUP_OF[data], minlength=len(BYTE_GROUPS) + 1) / max(len(data), 1)
        distinct = len(set(part))
        again = sum(map(str.__eq__, part, part[1:]))
        starts = len({word[:3] for word in part})
        rows.append([*np.sqrt(shares), np.log1p(len(data)) / 7, np.log1p(len(data) / len(part)) / 3, distinct / len(part), again / len(part), starts / len(part), np.log1p(len(part)) / 5])
    return np.array(rows) if text and text.strip() else np.zeros((1, FEATURES))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over encoded passages.  Without both labels to learn from, every score is the mean label."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray
    constant: float | None = None

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the documents whose passages begin at ``starts``, with all steps on the way."""
        w, bag = self.weights, np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(rows)]))
        inputs = (rows - self.mean) / self.spread
        encoded = np.tanh(inputs @ w["encode"] + w["encode_0"])
        view, gate = np.tanh(encoded @ w["view"]), _sigmoid(encoded @ w["gate"])
        energy = (view * gate) @ w["attend"]
        power = np.exp(energy - np.maximum.reduceat(energy, starts)[bag])
        attention = power / np.add.reduceat(power, starts)[bag]
        mean = np.add.reduceat(attention[:, None] * encoded, starts, axis=0)
        return {"bag": bag, "inputs": inputs, "encoded": encoded, "view": view, "gate": gate, "attention": attention, "mean": mean, "score": _sigmoid(mean @ w["out"] + w["out_0"])}

    def scores(self, bags: list[np.ndarray]) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(bags), self.constant)
        sizes = np.array([len(bag) for bag in bags])
        return self.forward(np.concatenate(bags), np.cumsum(sizes) - sizes)["score"]

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, s = self.weights, self.forward(rows, starts)
        error = (s["score"] - labels) / len(labels)
        to_mean = (error[:, None] * w["out"])[s["bag"]]
        pull = (to_mean * s["encoded"]).sum(axis=1)
        energy = s["attention"] * (pull - np.add.reduceat(s["attention"] * pull, starts)[s["bag"]])
        both = energy[:, None] * w["attend"]
        view, gate = both * s["gate"] * (1 - s["view"] ** 2), both * s["view"] * s["gate"] * (1 - s["gate"])
        encoded = (s["attention"][:, None] * to_mean + view @ w["view"].T + gate @ w["gate"].T) * (1 - s["encoded"] ** 2)
        return {
            "encode": s["inputs"].T @ encoded, "encode_0": encoded.sum(axis=0), "view": s["encoded"].T @ view, "gate": s["encoded"].T @ gate,
            "attend": (s["view"] * s["gate"]).T @ energy, "out": s["mean"].T @ error, "out_0": np.array(error.sum()),
        }


def learn(bags: list[np.ndarray], labels: np.ndarray, width: int = 24, epochs: int = 30, batch: int = 64, rate: float = 0.005) -> AttentionModel:
    """Fit the model with Adam, always in the same order."""
    rows = np.concatenate(bags) if bags else np.zeros((1, FEATURES))
    draw = np.random.default_rng(0)
    shapes = {"encode": (FEATURES, width), "encode_0": (width,), "view": (width, 12), "gate": (width, 12), "attend": (12,), "out": (width,), "out_0": ()}
    weights = {name: draw.standard_normal(shape) / np.sqrt(shape[0]) if len(shape) == 2 or name in ("attend", "out") else np.zeros(shape) for name, shape in shapes.items()}
    model = AttentionModel(weights, rows.mean(axis=0), rows.std(axis=0) + 0.01)
    if len(set(labels.tolist())) < 2:
        model.constant = float(labels[0]) if len(labels) else 0.5
        return model
    first, second, step = {n: np.zeros(s) for n, s in shapes.items()}, {n: np.zeros(s) for n, s in shapes.items()}, 0
    for epoch in range(epochs):
        order = draw.permutation(len(bags))
        for start in range(0, len(bags), batch):
            chosen = order[start : start + batch]
            sizes = np.array([len(bags[i]) for i in chosen])
            step += 1
            for name, gradient in model.gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum(sizes) - sizes, labels[chosen]).items():
                first[name] = 0.9 * first[name] + 0.1 * gradient
                second[name] = 0.999 * second[name] + 0.001 * gradient**2
                pace = rate * (1 - epoch / epochs) + rate / 20
                weights[name] = weights[name] - pace * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
    return model


def held_out(doc_id: Column) -> Column:
    """Documents never learned from: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> AttentionModel:
    """Learn from at most ``sample`` labelled documents outside the held-out fifth, chosen by a hash of their ids.

    Conflicting or repeated labels of a document count by their mean, rounded.  Only the chosen documents'
    passage features, some numbers per 128 words, come to the driver.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.round(F.avg("quality")).alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    chosen = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(known), "doc_id")

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [passage_features(text).astype(np.float32).tobytes() for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy(), "quality": frame["quality"].to_numpy(), "rows": rows})

    fetched = chosen.mapInPandas(run, "doc_id long, quality double, rows binary").toPandas().sort_values(["doc_id", "rows"])
    bags = [np.frombuffer(row, dtype=np.float32).reshape(-1, FEATURES).astype(float) for row in fetched["rows"]]
    return learn(bags, fetched["quality"].to_numpy(dtype=float))


def quality_score(model: AttentionModel, text: Column) -> Column:
    """The score of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.scores([passage_features(text) for text in texts.iloc[start : start + 500]]) for start in range(0, len(texts), 500)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return score(text.cast("string"))


def score_quality(docs: DataFrame, model: AttentionModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score, predicted (1 if score >= ``threshold``).

    Only the text enters the score.  Null and blank texts are scored as one empty passage.  Ids, nulls and
    repeated rows pass through; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that a model learned from ``labels`` scores at ``threshold`` or more, columns unchanged."""
    return docs.where(quality_score(fit_quality(docs, labels), F.col("text")) >= threshold)
