"""Toxicity scores: boosted trees over a few dense features of a text, with
scores calibrated to probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.staging import keep

#: Labelled documents that lexicon and trees are learned from, at most.
TRAINING_DOCS = 20_000
#: Words that the lexicon holds at most.
LEXICON_WORDS = 2_000
#: Letters after which inflected words are cut to stems. Stems end in an asterisk.
STEMS = (4, 5, 6)
#: Number of toxic texts with a word times its weight, below which the word may be there by chance.
EVIDENCE = 15.0
#: Tokens whose weights a worker remembers.
REMEMBERED_WORDS = 500_000
#: Second-person words of the larger European languages.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu te toi ton ta tes vous votre "
                          "tú ti tus usted ustedes".split())
#: Words on each side within which a second-person word is near a listed one.
NEAR = 4
#: Signs and digits that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oleastasi")

FEATURES = ["hits", "density", "strongest", "total", "near_you", "capitals", "punctuation", "disguised", "words"]

_SIGNS = re.compile(r"[^\w]|_")
_EDGE = ".,;:?\"'()[]{}<>|*#%&-_"


class Lexicon(dict):
    """Words and stems that toxic texts use more than others, with their
    weights. Looking up what stands between two spaces of a text gives its
    weight, 0 for what is not listed; workers remember what they looked up."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __reduce__(self):
        return Lexicon, (self.weights,)

    def of_word(self, word: str) -> float:
        return max(self.weights.get(form, 0.0) for form in forms(word))

    def __missing__(self, token: str) -> float:
        word = token.lower().strip(_EDGE)
        weight = self.of_word(word)
        if not weight and not word.isalpha():
            weight = self.of_word(_undisguised(word))
        if len(self) < REMEMBERED_WORDS:
            self[token] = weight
        return weight


def words_of(text: str) -> list[str]:
    return [w for w in (x.strip(_EDGE) for x in text.lower().split()) if w]


def forms(word: str) -> list[str]:
    return [word, *(f"{word[:n]}*" for n in STEMS if len(word) > n)]


def _undisguised(word: str) -> str:
    return _SIGNS.sub("", word.translate(DISGUISES))


def describe(text: str, lexicon: Lexicon) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    tokens = text.split()
    found = [(i, w) for i, w in enumerate(map(lexicon.__getitem__, tokens)) if w]
    near = disguised = 0
    for i, _ in found:
        around = {x.lower().strip(_EDGE) for x in tokens[max(0, i - NEAR):i + NEAR + 1]}
        near += not SECOND_PERSON.isdisjoint(around)
        disguised += not lexicon.of_word(tokens[i].lower().strip(_EDGE))
    n, size = max(1, len(tokens)), max(1, len(text))
    return [float(len(found)), len(found) / n, max((w for _, w in found), default=0.0), sum(w for _, w in found),
            near / n, sum(map(str.isupper, tokens)) / n, (text.count("!") + text.count("?")) / size,
            disguised / n, math.log1p(len(tokens))]


def learn_lexicon(labelled: DataFrame, size: int = LEXICON_WORDS) -> Lexicon:
    """The ``size`` words and stems whose presence tells most for a toxic text,
    from ``labelled`` (``text, label``). Each document counts a word once. A
    word's weight is the logarithm of its smoothed rate in toxic texts over
    that in others; words with a weight under 1 or little ``EVIDENCE`` are
    left out."""
    docs = dict(labelled.groupBy("label").count().collect())
    toxic, clean = docs.get(1, 0), docs.get(0, 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update({f for w in set(words_of(text or "")) for f in forms(w)})
            yield pd.DataFrame([(w, seen[1][w], seen[0][w]) for w in seen[0].keys() | seen[1].keys()],
                               columns=["word", "toxic", "clean"])

    total = (labelled.select("text", "label").mapInPandas(count, "word string, toxic long, clean long")
             .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic >= 3"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rows = (total.withColumn("weight", weight).where((F.col("weight") >= 1) & (F.col("weight") * F.col("toxic") >= EVIDENCE))
            .orderBy(F.desc(F.col("weight") * F.col("toxic")), "word").limit(size).collect())
    return Lexicon({r["word"]: r["weight"] for r in rows})


def _with_features(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t or "", lexicon) for t in texts])

    described = df.withColumn("_f", features("text")).drop("text")
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        described.select("*", *[F.col("_f")[i].alias(n) for i, n in enumerate(FEATURES)])).drop("_f", *FEATURES)


class ToxicityModel:
    """A lexicon, the trees over it, and the calibration of their scores."""

    def __init__(self, lexicon: Lexicon, trees, calibration):
        self.lexicon, self.trees, self.calibration = lexicon, trees, calibration

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) of every
        row of ``docs`` (``doc_id, text``); a null text counts as empty."""
        described = _with_features(docs.select("doc_id", "text"), self.lexicon)
        if self.trees is None:
            return described.select("doc_id", F.lit(0.0).alias("score"))
        raw = self.trees.transform(described).withColumn("margin", vector_to_array("rawPrediction")[1])
        # isotonic steps have ties; the margin keeps their order without leaving the step
        return self.calibration.transform(raw).select(
            "doc_id", F.least(F.lit(1.0), F.greatest(F.lit(0.0), 0.999 * F.col("calibrated")
                      + 0.001 / (1 + F.exp(-F.col("margin"))))).alias("score"))


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from the texts of ``docs`` (``doc_id, text``) that ``labels``
    (``doc_id, toxic``) marks, or from about ``most`` of them if there are
    more, chosen by a hash of the id.

    Rows with a null id or label don't count; a document with several labels
    counts as toxic if one says so. The lexicon and the trees come from half
    of the documents each, so that the trees see how the lexicon does on new
    texts; the calibration is fitted where the trees were not. Without labels
    of both kinds every score is 0.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label"))
    share = min(1.0, most / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    # at most about `most` rows of 12 bytes, whatever the size of the corpus
    rows = keep(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                .withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5))), "labelled")
    if rows.select("label").distinct().count() < 2:
        return ToxicityModel(Lexicon({}), None, None)
    lexicon = learn_lexicon(rows.where("fold < 2"))
    described = _with_features(rows, lexicon).cache()
    trees = GBTClassifier(maxDepth=3, maxIter=20, seed=1).fit(described.where("fold IN (2, 3)"))
    held = trees.transform(described.where("fold = 4")).select(
        "label", vector_to_array("rawPrediction")[1].alias("margin"))
    calibration = IsotonicRegression(labelCol="label", featuresCol="margin", predictionCol="calibrated").fit(held)
    described.unpersist()
    return ToxicityModel(lexicon, trees, calibration)
