"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the average of the vectors of itself and its character n-grams, so a misspelling
or an inflection that no labelled text holds still lies near the word it comes
from.  Every two neighbouring words are averaged and go through a linear
softmax; vectors and softmax are fitted together.  A text is as toxic as its
worst window, which keeps one insult visible in a long text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.language import fold
from propensia.llm.words import Words, folded_words, gram_keys, letters, mix, slices, windows_of

ORDERS = (3, 4, 5)
BUCKETS = 1 << 19
DIMENSIONS = 4
SAMPLE_OF_CLASS = 1500      # labelled texts of each class that the model is fitted on, at most
LEAST_TEXTS = 3             # an n-gram in fewer of the sampled texts says nothing about others
STEPS = 40
RATE = 0.3


def word_grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and their n-grams, and the word of each; n-grams include the word's edges."""
    points, word = letters(vocabulary, with_digits=True)
    after = np.append(32, points[:-1])
    places = np.flatnonzero((points != 32) | (after != 32))
    grams = windows_of(points, max(ORDERS))[places]
    keys = [gram_keys(grams[:, -n:]) % np.uint64(BUCKETS) for n in ORDERS]
    # A word as a whole is the sum of its n-grams' hashes, which leaves out marks around it.
    size, full = len(vocabulary), gram_keys(grams)
    own = np.zeros(size, np.uint64)
    np.add.at(own, word[places], full)
    keys.append(mix(own) % np.uint64(BUCKETS))
    return np.concatenate(keys).astype(np.int64), np.concatenate([np.tile(word[places], len(ORDERS)), np.arange(size)])


def _neighbours(words: Words) -> np.ndarray:
    """The other word of the window that starts at each word: the next one, or the one before at a text's end."""
    other = np.arange(1, len(words.codes) + 1)
    last = words.offsets[1:][words.counts > 0] - 1
    other[last] = np.maximum(last - 1, words.offsets[:-1][words.counts > 0])
    return other


def _mean(values: np.ndarray, groups: np.ndarray, size: int) -> np.ndarray:
    n = np.maximum(np.bincount(groups, minlength=size), 1)
    return np.stack([np.bincount(groups, weights=v, minlength=size) / n for v in values.T], axis=1)


class ToxicityModel:
    """``weight`` of each n-gram bucket after the softmax is folded in, and the scale of scores."""

    def __init__(self, weight: np.ndarray, scale: tuple[float, float]):
        self.weight, self.scale = weight, scale

    def worst(self, texts: pa.Array) -> np.ndarray:
        """The largest window value of each text; 0 without words."""
        words = folded_words(texts)
        out = np.full(len(texts), -np.inf)
        if len(words.codes):
            bucket, word = word_grams(words.vocabulary)
            by_word = _mean(self.weight[bucket][:, None], word, len(words.vocabulary))[:, 0]
            value = by_word[words.codes]
            np.maximum.at(out, words.rows, (value + value[_neighbours(words)]) / 2)
        return np.where(np.isfinite(out), out, 0.0)

    def score(self, texts: pa.Array) -> np.ndarray:
        slope, offset = self.scale
        return 1 / (1 + np.exp(-np.clip(slope * self.worst(texts) + offset, -30, 30)))


def fit_toxicity_model(texts: pa.Array, toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax by Adam on three quarters of the texts, and the scale of scores on the rest.

    At first every window has its text's label.  Later only the worst window of a
    toxic text counts as toxic, and its other windows don't count.  Without labels
    of both classes every text gets the same score: 1/3 without any label.
    """
    rng = np.random.default_rng(seed)
    toxic = np.asarray(toxic, float)
    held = np.arange(len(toxic)) % 4 == 3
    words = folded_words(texts.filter(pa.array(~held)))
    label = toxic[~held]
    if not len(words.codes) or len(np.unique(label)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), (0.0, float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 2)))))
    bucket, word = word_grams(words.vocabulary)
    other, text = _neighbours(words), words.rows
    size, windows = len(words.vocabulary), len(text)
    pairs = np.unique(words.rows * np.int64(size) + words.codes)
    texts_of = np.bincount(bucket, weights=np.bincount(pairs % size, minlength=size)[word], minlength=BUCKETS)
    known = texts_of >= LEAST_TEXTS
    grams_of = np.maximum(np.bincount(word, minlength=size), 1)
    target = label[text]
    bucket, word = bucket[known[bucket]], word[known[bucket]]
    vectors = (rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)) * known[:, None]).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    for step in range(1, STEPS + 1):
        by_word = np.stack([np.bincount(word, weights=v[bucket], minlength=size) for v in vectors.T], axis=1) / grams_of[:, None]
        bags = by_word[words.codes]
        bags = (bags + bags[other]) / 2
        value = (bags @ softmax + bias) @ [-1, 1]
        p = 1 / (1 + np.exp(-np.clip(value, -30, 30)))
        weight = np.ones(windows)
        if step > STEPS * 3 // 4:
            worst = np.full(len(label), -np.inf)
            np.maximum.at(worst, text, value)
            weight = np.where(target == 1, value == worst[text], 1.0)
        weight = np.where(target == 1, weight / max(weight[target == 1].sum(), 1), weight / max(weight[target == 0].sum(), 1))
        error = weight * (p - target)
        both = np.stack([-error, error], axis=1)
        back = both @ softmax.T / 2
        to_word = np.stack([np.bincount(words.codes, weights=b, minlength=size) + np.bincount(words.codes[other], weights=b, minlength=size)
                            for b in back.T], axis=1) / grams_of[:, None]
        to_gram = np.stack([np.bincount(bucket, weights=b, minlength=BUCKETS) for b in to_word[word].T], axis=1)
        for x, slope, (first, second) in zip((vectors, softmax, bias), (to_gram, bags.T @ both, both.sum(axis=0)), moments):
            first += 0.1 * (slope - first)
            second += 0.001 * (slope ** 2 - second)
            x -= RATE * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    model = ToxicityModel(vectors @ softmax @ [-1, 1], (1.0, 0.0))
    return ToxicityModel(model.weight, _fitted_scale(model.worst(texts.filter(pa.array(held))), toxic[held]))


def _fitted_scale(value: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the values, both classes weighing the same."""
    if len(np.unique(label)) < 2:
        return 1.0, 0.0
    spread = max(value.std(), 1e-6)
    x = np.stack([(value - value.mean()) / spread, np.ones(len(value))], axis=1)
    weight = np.where(label == 1, 0.5 / label.sum(), 0.5 / (1 - label).sum())
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        w -= np.linalg.solve(curve, x.T @ (weight * (p - label)) + 1e-3 * w)
    return float(w[0] / spread), float(w[1] - w[0] * value.mean() / spread)


def labelled_sample(docs: DataFrame, labels: DataFrame, of_class: int = SAMPLE_OF_CLASS) -> DataFrame:
    """``text, toxic`` of up to ``of_class`` labelled texts of each class, chosen by hashed id."""
    labels = labels.select("doc_id", "toxic").where("toxic in (0, 1)")
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(of_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").select("text", "toxic")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """One row per document: ``doc_id, score`` from the text alone; null and empty texts are scored like harmless ones, and an empty table gives an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)    # one number per bucket

    def run(batches):
        for batch in slices(batches, most_bytes=16 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(batch.column("text")))],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score of every document, learnt from four fifths of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    sample = labelled_sample(docs, labels).toPandas()
    model = fit_toxicity_model(pa.array(sample["text"], pa.string()), sample["toxic"].to_numpy())
    return (score_toxicity(docs, model)
            .select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
