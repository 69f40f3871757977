"""Language identification with hyperdimensional letter-n-gram profiles.

Every letter has a random vector of +1 and -1. The vectors of three letters in
a row, permuted by their place, are multiplied into an n-gram vector, and a
text is the sum of its n-gram vectors. Texts of one language point in similar
directions, so a text belongs to the language whose summed profile has the
largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of all vectors.
DIMENSIONS = 1024
#: Codes that letters are mapped to: 0 for what stands between words, 1-26 for
#: a-z, the others shared by all further letters.
CODES = 128
#: Documents per language that profiles are learned from, at most.
TRAINING_DOCS = 4000
#: Bytes of UTF-32 text that are encoded at once.
BLOCK_CHARS = 1 << 18
#: Documents that are encoded together.
BLOCK_DOCS = 256
#: N-grams whose vectors are held at once.
BLOCK_GRAMS = 2048
UNKNOWN = "und"


def _letter_codes(points: Iterable[int]) -> np.ndarray:
    """The code of each character, given by its number. Case is ignored."""
    codes = []
    for letter in map(chr, points):
        low = ord(letter.lower()[0])
        codes.append(0 if not letter.isalpha() else low - 96 if 97 <= low <= 122 else 27 + low % (CODES - 27))
    return np.array(codes, np.uint8)


class Encoder:
    """Turns texts into sums of n-gram vectors."""

    def __init__(self, dimensions: int = DIMENSIONS, seed: int = 7):
        letters = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (CODES, dimensions))
        self.codes = _letter_codes(range(0x10000))
        self.letters = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]
        self.dimensions = dimensions

    def grams(self, text: str) -> tuple[np.ndarray, np.ndarray, int]:
        """The text's different n-grams that hold a letter, how often each
        occurs, and the number of letters. Long texts are read in blocks."""
        total = np.zeros(0, np.int64), np.zeros(0, np.int64)
        n_letters = 0
        for start in range(0, len(text), BLOCK_CHARS):
            block = text[max(0, start - 2):start + BLOCK_CHARS]
            points = np.frombuffer(block.encode("utf-32-le", "surrogatepass"), np.uint32)
            c = self.codes[np.minimum(points, 0xFFFF)].astype(np.int64)
            if len(rare := np.flatnonzero(points > 0xFFFF)):
                different, at = np.unique(points[rare], return_inverse=True)
                c[rare] = _letter_codes(different.tolist())[at]
            n_letters += int(np.count_nonzero(c[min(start, 2):]))
            if not start:
                c = np.concatenate([[0], c])
            if start + BLOCK_CHARS >= len(text):
                c = np.concatenate([c, [0]])
            code = (c[:-2] * CODES + c[1:-1]) * CODES + c[2:]
            # n-grams across a gap of several separators say nothing of the language
            code = code[c[1:-1] > 0] if len(c) > 2 else code
            grams, counts = np.unique(np.concatenate([code, np.repeat(*total)]) if start else code, return_counts=True)
            total = grams, counts
        return *total, n_letters

    def vectors(self, grams: np.ndarray) -> np.ndarray:
        """The n-gram vectors: the product of the three letters' vectors."""
        a, b, c = self.letters
        return a[grams // CODES ** 2] * b[grams // CODES % CODES] * c[grams % CODES]

    def encode(self, texts: list[str | None]) -> np.ndarray:
        """A unit vector for each text, or zeros for a text without letters.
        Each n-gram's vector is made once for all texts of the block."""
        found = [self.grams(text or "") for text in texts]
        all_ = np.unique(np.concatenate([grams for grams, _, _ in found]))
        sums = np.zeros((len(texts), self.dimensions), np.float32)
        for start in range(0, len(all_), BLOCK_GRAMS):
            own = all_[start:start + BLOCK_GRAMS]
            table = np.zeros((len(texts), len(own)), np.float32)
            for row, (grams, counts, n) in zip(table, found):
                if n:
                    first, end = np.searchsorted(grams, [own[0], own[-1] + 1])
                    row[np.searchsorted(own, grams[first:end])] = counts[first:end]
            sums += table @ self.vectors(own).astype(np.float32)
        return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)


def held_out(column: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``part`` when divided by
    ``parts``: a split that is the same in every run and on every machine."""
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % parts == part, F.lit(False))


def learn_profiles(docs: DataFrame, per_language: int = TRAINING_DOCS) -> dict[str, np.ndarray]:
    """A unit vector for each value of ``lang`` in ``docs`` (``doc_id, text,
    lang``), learned from about ``per_language`` documents of each language or
    from all if there are fewer. Rows without text or language don't count;
    a language whose texts have no letters gets no vector.

    The documents are chosen by a hash of their id. Each task adds up its own
    documents; what reaches the driver is a vector per language and task group.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = known.groupBy("lang").count().collect()
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["count"]))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sums = Encoder(), {}
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                vectors = encoder.encode(part.column(1).to_pylist())
                for lang, vector in zip(part.column(0).to_pylist(), vectors):
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                          pa.array([list(v) for v in sums.values()], pa.list_(pa.float64()))],
                                         names=["lang", "vector"])

    parts = chosen.select("lang", "text").mapInArrow(add_up, "lang string, vector array<double>")
    total = (parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("v"))
             .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("pos", "v"))).alias("v"))
             .select("lang", F.col("v.v").alias("v")).orderBy("lang").collect())
    return {r["lang"]: np.array(r["v"]) / np.linalg.norm(r["v"]) for r in total if any(r["v"])}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred``, the language whose profile is
    nearest to the text, and ``score``, its cosine (0 to 1).

    A null text, one without a letter and an empty set of profiles give
    ``und`` and 0. Ties go to the first language by name. Only ``text`` is
    looked at. Columns of these two names in ``docs`` are replaced.
    """
    names = sorted(profiles)
    table = np.array([profiles[n] for n in names], np.float32)

    @F.arrow_udf("lang_pred string, score double")
    def predict(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder()
        for texts in parts:
            langs, scores = [], []
            for start in range(0, len(texts), BLOCK_DOCS):
                vectors = encoder.encode(texts.slice(start, BLOCK_DOCS).to_pylist())
                for vector in vectors:
                    known = names and vector.any()
                    cosines = table @ vector if known else np.zeros(1)
                    langs.append(names[int(np.argmax(cosines))] if known else UNKNOWN)
                    scores.append(float(np.clip(cosines.max(), 0, 1)))
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").withColumn("_found", predict("text"))
            .select("*", "_found.lang_pred", "_found.score").drop("_found"))
