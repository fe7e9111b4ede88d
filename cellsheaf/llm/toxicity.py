"""Toxicity of texts by a linear softmax over averaged subword embeddings.

Every run of 3 to 5 bytes of a lower-cased word, its borders included, has a place in a table of embeddings. A text is
the average of its different runs' embeddings, and a linear softmax on that average gives the score. Embeddings and softmax are
trained together, so a misspelling that no training text holds still scores by the runs that it shares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellsheaf.llm.common import slices, texts_of

SIZES = (3, 4, 5)
BITS, WIDTH = 18, 4
#: Training texts of each label at most; the model has 2 ** BITS * WIDTH weights however many texts there are.
TEXTS_OF_LABEL = 2500
EPOCHS, RATE, TEXTS_AT_ONCE = 10, 1.0, 48
#: Averages count so many neutral runs besides a text's own: a few odd runs don't decide on a short text.
NEUTRAL_RUNS = 100
#: Squared gradients that each embedding starts with: those of rare runs move little.
CAUTION = 1e-4
#: Every fifth labelled document is held out.
FOLDS = 5


def runs_of(text: str) -> np.ndarray:
    """The embedding place of each subword run of a text. Digits and punctuation part words like white space does."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    code = np.where(letter, data, 32).astype(np.uint32)
    ends = np.cumsum(~letter, dtype=np.int32)  # borders up to each byte
    found, hashed = [], code.copy()
    for size in range(2, max(SIZES) + 1):
        if len(code) < size:
            break
        hashed = hashed[:-1] * np.uint32(16777619) + code[size - 1:]
        if size in SIZES:  # borders may be its first and last byte only
            inside = ends[size - 2:-1] == ends[:len(code) - size + 1]
            found.append((hashed[inside] * np.uint32(2654435761)) >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def bag_of(text: str) -> np.ndarray:
    """The different runs of a text: a word repeated over and over says no more than the word."""
    seen = np.zeros(1 << BITS, bool)
    seen[runs_of(text)] = True
    return np.flatnonzero(seen)


def train(texts: list[str], labels: list[int], seed: int = 7) -> np.ndarray:
    """Fits embeddings and softmax together by adaptive gradient steps on the log loss.

    Returns for each place the difference that it makes to the log odds, with the bias last: the average is linear in
    the embeddings, so these sums score exactly as the model does. The rarer label weighs more, by the root of its rarity.
    """
    rng = np.random.default_rng(seed)
    size = 1 << BITS
    embeddings = np.zeros((size, WIDTH), np.float32)
    softmax = np.zeros((WIDTH + 1, 2), np.float32)
    softmax[:WIDTH, 1] = rng.normal(0, 1, WIDTH)
    softmax[:, 0] = -softmax[:, 1]
    seen_e, seen_s = np.full((size, 1), CAUTION, np.float32), np.full_like(softmax, 1e-2)
    y = np.array(labels)
    weight = np.sqrt(len(y) / 2 / np.maximum(1, np.bincount(y, minlength=2)))[y].astype(np.float32)
    batches = []
    order = rng.permutation(len(y))
    for start in range(0, len(y), TEXTS_AT_ONCE):
        own = order[start:start + TEXTS_AT_ONCE]
        bags = [bag_of(texts[i]) for i in own]
        shares = np.array([1 / (len(b) + NEUTRAL_RUNS) for b in bags], np.float32)
        batches.append((own, np.concatenate(bags).astype(np.int32), [len(b) for b in bags], shares))
    for epoch in range(EPOCHS):
        rate = np.float32(RATE * (1 - epoch / EPOCHS))
        for k in rng.permutation(len(batches)):
            own, places, sizes, shares = batches[k]
            text = np.repeat(np.arange(len(own)), sizes)
            mean = np.ones((len(own), WIDTH + 1), np.float32)
            for d in range(WIDTH):
                mean[:, d] = np.bincount(text, embeddings[places, d], len(own)) * shares
            logits = mean @ softmax
            p = np.exp(logits - logits.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(own)), y[own]] -= 1
            p *= weight[own, None]
            step = mean.T @ p / len(own)
            back = p @ softmax[:WIDTH].T * shares[:, None]
            change = np.stack([np.bincount(places, back[text, d], size) for d in range(WIDTH)], axis=1).astype(np.float32)
            seen_e += (change ** 2).mean(axis=1, keepdims=True)
            embeddings -= rate * change / np.sqrt(seen_e)
            seen_s += step ** 2
            softmax -= rate * step / np.sqrt(seen_s)
    odds = softmax[:, 1] - softmax[:, 0]
    return np.append(embeddings @ odds[:WIDTH], odds[WIDTH]).astype(np.float32)


#: Score of all texts if there is nothing to learn from.
UNTAUGHT = 0.01


def score(text: str, odds: np.ndarray) -> float:
    """Probability of label 1; a text without letters has the bias alone."""
    bag = bag_of(text)
    logit = float(odds[-1]) + float(odds[bag].sum(dtype=np.float64)) / (len(bag) + NEUTRAL_RUNS)
    return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def held_out(key: str = "doc_id"):
    return F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS == 0


def fit(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Weights fitted to the texts of at most ``TEXTS_OF_LABEL`` documents of each label, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``. Held-out documents, rows without a label and labelled ids without a text
    are left out. Texts of one label alone, or none, teach nothing: every text then scores ``UNTAUGHT`` and none is toxic.
    """
    usable = labels.select("doc_id", "toxic").where(~held_out())
    chosen = [usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS_OF_LABEL) for value in (0, 1)]
    # at most 2 * TEXTS_OF_LABEL rows, so this side is small whatever the tables hold
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").where("text is not null")
    rows = rows.select("doc_id", "text", "toxic").toArrow().sort_by("doc_id")
    if len(set(rows["toxic"].to_pylist())) < 2:
        return np.append(np.zeros(1 << BITS), np.log(UNTAUGHT / (1 - UNTAUGHT))).astype(np.float32)
    return train(texts_of(rows["text"]), rows["toxic"].to_pylist())


def toxicity_scores(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row; a null text counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(odds)  # a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 4 << 20):
            scores = [score(x, model.value) for x in texts_of(b.column("text"))]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, score double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def drop_toxic(docs: DataFrame, odds: np.ndarray) -> DataFrame:
    """The rows whose text scores below one half, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(odds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches, "text", 4 << 20):
            yield b.filter(pa.array([score(x, model.value) < 0.5 for x in texts_of(b.column("text"))], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
