"""Language identification by interpolated Kneser-Ney character models.

Each language has a model of characters given the four before them, within
words.  The n-grams are counted over all labelled texts in one pass.  A text gets the
language with the lowest cross-entropy per character.  It is rejected if even
that one lies far above what texts of its length in that language show.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.words import folded_words, gram_keys, letters, slices, windows_of
from propensia.session import Scratch

ORDER = 5
DEVIATIONS = 6.0            # a text further above the mean is rejected
LEAST_TEXTS = 30            # a language with fewer measured texts shares the spread of all languages
UNKNOWN = "und"
SLICE = 2 << 20             # bytes of text at a time; the arrays over them take about 40 times as much


class CharacterModel:
    """One language: for each order, sorted hashes of n-grams and of contexts with their terms.

    The probability of a character is the discounted share of its n-gram in the
    context, plus the context's back-off weight times the probability one order below.
    Lower orders count in how many contexts an n-gram stands, not how often.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        self.floor = 1 / (len(np.unique(grams[:, -1])) + 1)
        for order in range(grams.shape[1], 0, -1):
            keys, first, inverse = np.unique(gram_keys(grams), return_index=True, return_inverse=True)
            counts = np.bincount(inverse, weights=counts)
            grams = grams[first]
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
            contexts, place = np.unique(gram_keys(grams[:, :-1]), return_inverse=True)
            total = np.bincount(place, weights=counts)
            share = np.maximum(counts - discount, 0) / total[place]
            back_off = 1 - np.bincount(place, weights=share)
            self.levels.append((keys, share.astype(np.float32), contexts, back_off.astype(np.float32)))
            grams, counts = grams[:, 1:], np.ones(len(grams))

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Of the last character of each row given the ones before."""
        p = np.full(len(grams), self.floor)
        for order, (keys, share, contexts, back_off) in enumerate(reversed(self.levels), 1):
            own = grams[:, grams.shape[1] - order:]
            p = _looked_up(keys, share, gram_keys(own), 0) + p * _looked_up(contexts, back_off, gram_keys(own[:, :-1]), 1)
        return np.log(p)


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def _grams(vocabulary: pa.Array):
    """Distinct n-grams of a vocabulary, and for each place that counts its word and n-gram.

    Letters count, and the space after a letter, which ends a word.
    """
    points, word = letters(vocabulary)
    after = np.append(32, points[:-1])
    places = np.flatnonzero((points != 32) | (after != 32))
    grams = windows_of(points, ORDER)[places]
    _, first, inverse = np.unique(gram_keys(grams), return_index=True, return_inverse=True)
    return grams[first], word[places], inverse, points[places] != 32


def _counted(batches):
    """N-grams of each language, counted apart for two halves of the texts: ``(lang, gram, n0, n1)``."""
    for batch in slices(batches, most_bytes=SLICE):
        words = folded_words(batch.column("text"))
        if not len(words.codes):
            continue
        grams, word, inverse, _ = _grams(words.vocabulary)
        texts = np.ascontiguousarray(grams).view(f"<U{ORDER}").ravel()
        langs = batch.column("lang").dictionary_encode()
        own = langs.indices.to_numpy(zero_copy_only=False)[words.rows]
        half = batch.column("half").to_numpy(zero_copy_only=False)[words.rows]
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            n = []
            for k in (0, 1):
                uses = np.bincount(words.codes[(own == i) & (half == k)], minlength=len(words.vocabulary))
                n.append(np.bincount(inverse, weights=uses[word], minlength=len(grams)).astype(np.int64))
            seen = n[0] + n[1] > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * seen.sum(), pa.string()), pa.array(texts[seen].tolist(), pa.string()), *(pa.array(x[seen]) for x in n)],
                names=["lang", "gram", "n0", "n1"])


def cross_entropies(texts: pa.Array, models: list[CharacterModel]) -> tuple[np.ndarray, np.ndarray]:
    """Per text and model the nats per character, and the number of letters of each text."""
    words = folded_words(texts)
    size = len(words.vocabulary)
    if not len(words.codes):
        return np.zeros((len(texts), len(models))), np.zeros(len(texts))
    grams, word, inverse, letter = _grams(words.vocabulary)

    def by_text(weights):
        return np.bincount(words.rows, weights=np.bincount(word, weights=weights, minlength=size)[words.codes],
                           minlength=len(texts))

    places = np.maximum(by_text(np.ones(len(word))), 1)
    return (np.stack([-by_text(m.log_probability(grams)[inverse]) / places for m in models], axis=1),
            by_text(letter.astype(float)))


class LanguageModel:
    """Character models of all languages with the cross-entropies that are usual for each."""

    def __init__(self, langs: list[str], models: list[CharacterModel]):
        self.langs, self.models = langs, models
        self.mean = np.zeros(len(langs))
        self.spread = np.tile([np.inf, 0.0], (len(langs), 1))

    def calibrate(self, usual: pd.DataFrame) -> None:
        """Take over the usual cross-entropies: ``lang, texts, mean, constant, share``.

        The variance is a constant plus a share that falls with the length.  Languages with
        few texts get the variance of all texts, and those with none the mean of all too.
        """
        if usual.empty:
            return
        pooled = np.average(usual[["mean", "constant", "share"]], axis=0, weights=usual["texts"])
        own = usual.set_index("lang")
        for i, lang in enumerate(self.langs):
            mean, constant, share = pooled
            if lang in own.index:
                mean = own.at[lang, "mean"]
                if own.at[lang, "texts"] >= LEAST_TEXTS:
                    constant, share = own.loc[lang, ["constant", "share"]]
            self.mean[i], self.spread[i] = mean, (max(constant, 0.01), share)

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether it is accepted, for each text."""
        entropy, n = cross_entropies(texts, self.models)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(best)), best]
        odds = np.exp(-(entropy - lowest[:, None]) * np.minimum(n, 50)[:, None])
        limit = self.mean[best] + DEVIATIONS * np.sqrt(self.spread[best, 0] + self.spread[best, 1] / np.maximum(n, 1))
        some = n > 0
        names = [self.langs[i] if ok else UNKNOWN for i, ok in zip(best, some)]
        return names, np.where(some, 1 / odds.sum(axis=1), 0.0), some & (lowest <= limit)


def _usual_entropies(labelled: DataFrame, halves: dict[str, list[CharacterModel | None]]) -> pd.DataFrame:
    """Per language the mean and variance of its texts' cross-entropy, each text measured by the model of the other half."""
    shared = labelled.sparkSession.sparkContext.broadcast(halves)

    def measured(batches):
        for batch in slices(batches, most_bytes=SLICE):
            groups = pa.Table.from_batches([batch]).group_by(["lang", "half"]).aggregate([("text", "list")])
            for lang, half, texts in zip(*(groups.column(c).to_pylist() for c in ("lang", "half", "text_list"))):
                model = shared.value.get(lang, (None, None))[1 - half]
                if model is not None:
                    entropy, n = cross_entropies(pa.array(texts, pa.string()), [model])
                    some = n > 0
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * some.sum(), pa.string()), pa.array(entropy[some, 0]), pa.array(n[some])],
                                                     names=["lang", "entropy", "n"])

    texts = Scratch(labelled.sparkSession, "language").keep(
        labelled.select("text", "lang", "half").mapInArrow(measured, "lang string, entropy double, n double"))
    means = texts.groupBy("lang").agg((F.sum(F.col("entropy") * F.col("n")) / F.sum("n")).alias("mean"),
                                      F.percentile_approx("n", 0.5).alias("median"))
    square = (F.col("entropy") - F.col("mean")) ** 2
    return (texts.join(F.broadcast(means), "lang")      # one row per language
            .groupBy("lang").agg(F.count("*").alias("texts"), F.first("mean").alias("mean"),
                                 F.avg(F.when(F.col("n") >= F.col("median"), square)).alias("constant"),
                                 F.avg(square * F.col("n")).alias("share")).toPandas())


def fit_language_model(labelled: DataFrame) -> LanguageModel | None:
    """Learn from ``doc_id, text, lang``; rows without text or lang are left out. None if none is left.

    All texts are counted and measured, and the models keep every n-gram, so their size grows
    with the number of distinct n-grams; the driver and each Python worker hold them in memory.
    """
    labelled = (labelled.select("text", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int").alias("half"))
                .where("text is not null and lang is not null"))
    counted = (labelled.mapInArrow(_counted, "lang string, gram string, n0 long, n1 long")
               .groupBy("lang", "gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1")).toArrow())
    if not counted.num_rows:
        return None
    langs, models, halves = sorted(pc.unique(counted["lang"]).to_pylist()), [], {}
    for lang in langs:
        own = counted.filter(pc.equal(counted["lang"], lang))
        points = np.frombuffer("".join(own["gram"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, ORDER)
        n = [own[c].to_numpy().astype(float) for c in ("n0", "n1")]
        models.append(CharacterModel(points, n[0] + n[1]))
        halves[lang] = [CharacterModel(points[x > 0], x[x > 0]) if x.any() else None for x in n]
    model = LanguageModel(langs, models)
    model.calibrate(_usual_entropies(labelled, halves))
    return model


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """One row per document: ``doc_id, lang_pred, score, accepted``, from the text alone.

    A text without a letter (null and empty ones too) gets ``und``, score 0 and isn't
    accepted; so does every text if there is no model.  Texts in a language that
    none was learnt for keep their nearest language but aren't accepted.
    """
    if model is None:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, most_bytes=SLICE):
            names, score, accepted = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(accepted)],
                                             names=["doc_id", "lang_pred", "score", "accepted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def accepted_documents(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The rows of ``docs`` whose text's language is recognised; no column changes and nothing is shuffled."""
    if model is None:
        return docs.limit(0)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in slices(batches, most_bytes=SLICE):
            yield batch.filter(pa.array(shared.value.predict(batch.column("text"))[2]))

    return docs.mapInArrow(run, docs.schema)


def fold(doc_id: str, folds: int) -> Column:
    """A fixed fold of each id, for holding rows out."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the labelled ones; the rest are held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    held_out = fold("doc_id", 3) == 1
    model = fit_language_model(docs.where(~held_out))
    return (identify_language(docs, model)
            .select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "accepted"))
