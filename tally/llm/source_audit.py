"""How the wording of a corpus's sources differs, language by language.

The vocabulary of a language is built first: all terms that enough of its documents
have. Texts are then run through it to count its terms in each source. The counts,
smoothed and in billionths, are compared term by term by chi-square distances.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.llm.hashing import mixed, place_hashes, text_bytes, word_places
from tally.llm.staging import freed_shuffles, keep
from tally.llm.vocabulary import Transducer

#: Terms are made of ASCII letters and all characters beyond ASCII.
IN_TERM = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
#: Terms of one transducer, about, and bytes of transducers that are sent to the executors at once.
TRANSDUCER_TERMS, BROADCAST_BYTES = 1_000_000, 256 << 20
#: Bytes of texts whose terms are counted together, but for longer texts.
BLOCK_BYTES = 4 << 20
#: Shares are counted in parts of this.
PARTS = 1_000_000_000
#: Numbers of a table of terms and sources that are compared at once.
TABLE_CELLS = 1 << 20


def shares(counts: np.ndarray, total) -> np.ndarray:
    """1 + floor(PARTS * (counts + 1) / total), in whole numbers throughout."""
    whole, rest = np.divmod(counts + 1, total)
    for _ in range(3):  # PARTS is 1000 ** 3; the product with all of it could exceed 64 bits
        digits, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digits
    return whole + 1


def distances(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The different words of each source in blocks of ``lang, source, text`` rows: language and source of each
    (as numbers, with the names), the bytes of the texts, where the word starts and ends, how
    often it occurs and in how many documents."""
    _, offsets = text_bytes(batch.column(2))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        langs, sources, texts = (batch.column(i).slice(first, last - first) for i in range(3))
        langs, sources = langs.dictionary_encode(), sources.dictionary_encode()
        lang, source = langs.indices.to_numpy().astype(np.int64), sources.indices.to_numpy().astype(np.int64)
        data, at = text_bytes(texts)
        data = LOWER[data]
        starts, ends = word_places(data, at, IN_TERM)
        doc = np.searchsorted(at, starts, "right") - 1
        group = (lang * len(sources.dictionary) + source)[doc].astype(np.uint64)
        word = place_hashes(data, starts, ends) + mixed(group + np.uint64(1))
        order = np.argsort(word, kind="stable")  # documents stay in order
        word, doc = word[order], doc[order]
        edge = np.ones(min(1, len(word)), bool)
        new = np.concatenate([edge, word[1:] != word[:-1]])
        again = ~new & np.concatenate([~edge, doc[1:] == doc[:-1]])
        one = np.flatnonzero(new)
        n = np.diff(np.append(one, len(word)))
        docs = n - (np.add.reduceat(again, one, dtype=np.int64) if len(one) else n)
        yield (langs.dictionary, sources.dictionary, lang, source), data, doc[one], starts[order[one]], ends[order[one]], n, docs
        first = last


def _vocabularies(docs: DataFrame, least_docs: int) -> list[list[tuple[str, int, Transducer]]]:
    """The transducers (with language and first ordinal) of all languages, in lots that can be sent at once."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (langs, _, lang, _), data, doc, starts, ends, _, n in _blocks(batch):
                raw = data.tobytes()
                terms = pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())
                yield pa.RecordBatch.from_arrays([langs.take(pa.array(lang[doc])), terms.cast(pa.string()), pa.array(n)], names=["lang", "term", "n"])

    terms = keep(docs.select("lang", F.lit("").alias("source"), "text").mapInArrow(words, "lang string, term string, n long")
                 .groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least_docs).select("lang", "term"), "terms")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = {}
        for batch in batches:
            for lang, term in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                held.setdefault(lang, []).append(term)
        for lang, own in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([own[0]], pa.binary()), pa.array([pickle.dumps(Transducer.of_terms(own))], pa.binary())],
                                             names=["lang", "first", "transducer"])

    parts = -(-terms.count() // TRANSDUCER_TERMS) or 1
    built = keep(terms.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
                 .mapInArrow(build, "lang string, first binary, transducer binary"), "transducers")
    lots, size, before = [[]], 0, {}
    for lang, first, packed in built.orderBy("lang", "first").toLocalIterator():
        if size + len(packed) > BROADCAST_BYTES and lots[-1]:
            lots.append([])
            size = 0
        own = pickle.loads(packed)
        lots[-1].append((lang, before.get(lang, 0), own))
        before[lang] = before.get(lang, 0) + own.size
        size += len(packed)
    return lots


def _counts(docs: DataFrame, lot: list[tuple[str, int, Transducer]]) -> DataFrame:
    """``lang, source, ordinal, n`` of the terms of ``lot``, and a row with
    ordinal -1 and nothing counted for each source."""
    sent = docs.sparkSession.sparkContext.broadcast(lot)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (langs, sources, lang, source), data, doc, starts, ends, n, _ in _blocks(batch):
                names, ordinal = langs.to_pylist(), np.full(len(doc), -1)
                for name, first, transducer in sent.value:
                    if name in names:
                        own = np.flatnonzero((lang[doc] == names.index(name)) & (ordinal < 0))
                        found = transducer.ordinals(data, starts[own], ends[own])
                        ordinal[own[found >= 0]] = found[found >= 0] + first
                known = ordinal >= 0
                groups = np.unique(np.stack([lang, source]), axis=1)
                rows = [np.concatenate([x, y]) for x, y in zip(groups, (lang[doc[known]], source[doc[known]]))]
                empty = np.zeros(groups.shape[1], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(rows[0])), sources.take(pa.array(rows[1])), pa.array(np.concatenate([empty - 1, ordinal[known]])),
                     pa.array(np.concatenate([empty, n[known]]))], names=["lang", "source", "ordinal", "n"])

    return (docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, ordinal long, n long")
            .groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))


def _compared(counts: DataFrame, totals: dict[str, tuple[list[str], np.ndarray, int]]) -> DataFrame:
    """``lang, source, item, ordinal, value``: for each two sources the sum of distances
    over some of the terms (``item`` is the other source), and each term that a source
    has more often than its language (by ``ordinal``)."""
    sent = counts.sparkSession.sparkContext.broadcast(totals)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}

        def rows(lang, source, item, ordinal, value) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([lang] * len(value), pa.string()), source, item, pa.array(ordinal, pa.int64()), pa.array(value, pa.int64())],
                                              names=["lang", "source", "item", "ordinal", "value"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            for lang in table["lang"].unique().to_pylist():
                sources, total, size = sent.value[lang]
                names = pa.array(sources)
                own = table.filter(pc.equal(table["lang"], lang))
                step = max(1, TABLE_CELLS // len(sources))
                for start in range(0, len(own), step):
                    part = own.slice(start, step).combine_chunks()
                    terms = part["sources"].combine_chunks()
                    count = np.zeros((len(part), len(sources)), np.int64)
                    cells = terms.flatten()
                    count[np.repeat(np.arange(len(part)), pc.list_value_length(terms).to_numpy()),
                          pc.index_in(cells.field("source"), names).to_numpy()] = cells.field("n").to_numpy()
                    p = shares(count, total + size)
                    q = shares(count.sum(axis=1, keepdims=True), total.sum() + size)
                    row, column = np.nonzero((count > 0) & (p > q))
                    value = distances(p, q)[row, column]
                    yield rows(lang, names.take(pa.array(column)), pa.nulls(len(value), pa.string()), part["ordinal"].to_numpy()[row], value)
                    known = sums.setdefault(lang, np.zeros((len(sources),) * 2, np.int64))
                    for i in range(len(sources)):
                        known[i] += distances(p[:, [i]], p).sum(axis=0)
        for lang, known in sums.items():
            names = pa.array(sent.value[lang][0])
            a, b = np.nonzero(~np.eye(len(known), dtype=bool))
            yield rows(lang, names.take(pa.array(a)), names.take(pa.array(b)), np.full(len(a), None), known[a, b])

    return (counts.groupBy("lang", "ordinal").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
            .mapInArrow(run, "lang string, source string, item string, ordinal long, value long"))


def audit_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare the sources of each language by the terms that they use.

    ``docs`` has ``lang``, ``source`` and ``text``; null counts as ''. Terms are runs
    of letters and characters beyond ASCII, with A-Z as a-z. Those count that
    ``least_docs`` documents of the language have. A term's share in a source is
    p = 1 + floor(10^9 (count + 1) / (sum of counts + number of terms)), and two shares
    differ by floor((p - q)^2 / q).

    Returns ``lang, source, part, item, value, rank``. Part 'pair' has a row for
    each other source ``item`` of the language, with the sum of the differences of
    all terms. Part 'term' has the ``most_terms`` terms that are more frequent in the source
    than in its whole language, with their difference to it. Ranks count from 1 for each source and part,
    largest value first, ties in the order of the items' bytes. Sources without terms, empty texts
    and languages without vocabulary take part in the pairs. Repeated rows count each. An
    empty table gives no rows.

    The totals of the sources pass through the driver; the result has a row for each
    two sources, so there are far fewer of them than it could hold. Vocabularies of more than
    ``BROADCAST_BYTES`` are counted in several runs over the texts.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    by_source = Window.partitionBy("lang", "source")
    with freed_shuffles(docs.sparkSession):
        lots = _vocabularies(docs, least_docs)
        counts = None
        for lot in lots:
            own = keep(_counts(docs, lot), "counts")
            counts = own if counts is None else counts.unionByName(own.where("ordinal >= 0"))
        groups = counts.groupBy("lang", "source").agg(F.sum("n").alias("n"))
        sizes: dict[str, int] = {}
        for lot in lots:
            for lang, _, own in lot:
                sizes[lang] = sizes.get(lang, 0) + own.size
        totals: dict[str, tuple] = {}
        for lang, source, n in groups.orderBy("lang", "source").collect():
            sources, known, _ = totals.setdefault(lang, ([], [], 0))
            sources.append(source)
            known.append(n)
        totals = {lang: (sources, np.array(n, np.int64), sizes.get(lang, 0)) for lang, (sources, n, _) in totals.items()}
        found = keep(_compared(counts.where("ordinal >= 0"), totals), "compared")
        order = F.row_number().over(by_source.orderBy(F.desc("value"), "ordinal"))
        top = keep(found.where("item IS NULL").withColumn("rank", order).where(F.col("rank") <= most_terms), "terms")

    other = groups.select("lang", F.col("source").alias("item"))
    sums = found.where("item IS NOT NULL").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (groups.select("lang", "source").join(other, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
             .withColumn("value", F.coalesce("value", F.lit(0))).withColumn("rank", F.row_number().over(by_source.orderBy(F.desc("value"), "item"))))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    result = pairs.withColumn("part", F.lit("pair")).select(columns)
    for lot in lots:
        result = result.unionByName(_with_terms(top, lot).withColumn("part", F.lit("term")).select(columns))
    return result


def _with_terms(top: DataFrame, lot: list[tuple[str, int, Transducer]]) -> DataFrame:
    """The rows whose ordinals are in ``lot``, with their terms as ``item``."""
    sent = top.sparkSession.sparkContext.broadcast(lot)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, terms = [], []
            for i, (lang, ordinal) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                for name, first, transducer in sent.value:
                    if name == lang and first <= ordinal < first + transducer.size:
                        rows.append(i)
                        terms.append(transducer.term(ordinal - first).decode("utf-8", "replace"))
            own = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([own.column(0), own.column(1), pa.array(terms, pa.string()), own.column(3), own.column(4)],
                                             names=["lang", "source", "item", "value", "rank"])

    return top.select("lang", "source", "ordinal", "value", "rank").mapInArrow(run, "lang string, source string, item string, value long, rank int")
