"""Removal of passages that repeat across documents.

Exact copies are found by runs of words of one length, which may begin and end anywhere in a
line. The runs looked up are chosen by their own words, so both copies of a passage choose
the same ones; from there a copy reaches as far as its words equal those of the first.

Near copies are found by paragraphs: texts cut at line breaks, and inside lines after
sentences chosen by their own last words. Paragraphs meet in MinHash buckets, are confirmed
by exact Jaccard similarity and clustered. Later copies go where they are long enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import byte_slices, staged
from tillroll.llm.components import connected_components
from tillroll.llm.minhash import Banding, bucket_links, jaccard_links, shared_buckets
from tillroll.llm.words import hash_words, mix, range_hashes

# 8 bands of 2 minima: paragraphs of similarity 0.8 share a band with probability 0.9997.
BANDING = Banding(bands=8, rows=2, seed=23)
SHINGLE = 5
# Paragraphs with fewer shingles can only reach a similarity of 0.8 by being equal.
LEAST_SHINGLES = 4
# Of this many neighbouring runs of words at least one is looked up.
WINDOW = 16
# Bits per repeated key in the filter of them, and the most bits it may have: 128 MB. Beyond
# that it lets more other keys pass, which costs time and disk but changes no result.
KEY_BITS, MOST_BITS = 16, 30
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ENDS = np.isin(np.arange(256), list(b".!?"))


@dataclass
class Words:
    """Words of several texts: hash, text and byte range in it.

    `sentence` and `paragraph` tell whether one ends with the word.
    """

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence: np.ndarray
    paragraph: np.ndarray

    def place(self, words: np.ndarray) -> np.ndarray:
        """Position of each of these words in its own text."""
        return (words - np.searchsorted(self.text, self.text[words])).astype(np.int32)


@dataclass
class Paragraphs:
    """Paragraphs of several texts: word range and hash of the words."""

    words: np.ndarray
    bounds: np.ndarray
    whole: np.ndarray


def read_words(texts: list[bytes | None]) -> Words:
    data = b"\n".join(t or b"" for t in texts)
    raw = np.frombuffer(data, np.uint8)
    words, starts, ends = hash_words(data)
    sizes = np.cumsum([0] + [len(t or b"") + 1 for t in texts])
    text = np.searchsorted(sizes, starts, "right") - 1
    lines = np.concatenate(([0], np.cumsum(raw == 10)))
    line = np.ones(len(words), bool)  # whether a line ends with this word
    line[:-1] = lines[starts[1:]] > lines[ends[:-1]]
    sentence = _ENDS[raw[ends - 1]]
    before = np.zeros(len(words), np.uint64)  # 0 at the start of each text
    before[1:] = np.where(text[1:] == text[:-1], words[:-1], np.uint64(0))
    context = mix(words + before * np.uint64(3))
    chosen = sentence & (context % np.uint64(2) == 0)
    chosen |= context % np.uint64(128) == 0  # for text without sentence ends
    return Words(words, text, starts - sizes[text], ends - sizes[text], line | sentence, line | chosen)


def cut_paragraphs(words: Words) -> Paragraphs:
    bounds = np.concatenate(([0], np.flatnonzero(words.paragraph) + 1))
    return Paragraphs(words.hashes, bounds, range_hashes(words.hashes, bounds[:-1], bounds[1:]))


def choose_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the runs of `size` words that are looked up.

    These are the runs that begin a sentence, and those with the least hash among some
    WINDOW neighbours in their text. A copied passage of size + WINDOW - 1 words or more
    therefore always holds one that its other copies choose too.
    """
    n = len(words.hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    hashes = range_hashes(words.hashes, at, at + size)
    chosen = np.concatenate(([True], words.sentence[:n - 1]))
    if n >= WINDOW:
        windows = np.lib.stride_tricks.sliding_window_view
        least = windows(hashes, WINDOW).min(axis=1)
        least[words.text[:len(least)] != words.text[size + WINDOW - 2:]] = 0  # crosses texts
        edge = np.zeros(WINDOW - 1, np.uint64)
        chosen |= windows(np.concatenate((edge, least, edge)), WINDOW).max(axis=1) == hashes
    at = np.flatnonzero(chosen & (words.text[:n] == words.text[size - 1:]))
    return at, ~hashes[at]  # apart from the hashes of paragraphs


def _shingles(p: Paragraphs) -> tuple[np.ndarray, np.ndarray]:
    """Shingles within paragraphs, in order, and how many each paragraph has."""
    at = np.arange(len(p.words) - SHINGLE + 1) if len(p.words) >= SHINGLE else np.zeros(0, np.int64)
    owner = np.repeat(np.arange(len(p.whole)), np.diff(p.bounds))
    at = at[owner[at] == owner[at + SHINGLE - 1]] if len(at) else at
    return range_hashes(p.words, at, at + SHINGLE), np.bincount(owner[at], minlength=len(p.whole))


def _band_keys(p: Paragraphs) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Paragraphs with enough shingles, their bucket keys, and all shingles with bounds."""
    shingles, counts = _shingles(p)
    ends = np.cumsum(counts)
    own = np.flatnonzero(counts >= LEAST_SHINGLES)
    sets = [shingles[a:b] for a, b in zip((ends - counts)[own].tolist(), ends[own].tolist(), strict=True)]
    keys = BANDING.keys(BANDING.minima(sets)) if sets else np.zeros((0, BANDING.bands), np.int64)
    return own, keys, shingles, np.concatenate(([0], ends))


def _keys(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """(key, value) rows; a key that meets two values belongs to passages with a partner."""
    for batch in batches:
        for part in byte_slices(batch, "text"):
            words = read_words(part.column("text").to_pylist())
            p = cut_paragraphs(words)
            own, bands, *_ = _band_keys(p)
            runs, hashes = choose_runs(words, least_words)
            first = np.concatenate((p.bounds[:-1], runs))
            ids = part.column("doc_id").to_numpy().astype(np.uint64)
            place = mix(ids[words.text[first]] * np.uint64(0x9E3779B97F4A7C15)
                        + words.start[first].astype(np.uint64))
            keys = np.concatenate((p.whole.view(np.int64), hashes.view(np.int64), bands.ravel()))
            values = np.concatenate((place, np.repeat(p.whole[own], BANDING.bands))).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(values)], names=["key", "value"])


def _key_filter(keys: DataFrame) -> np.ndarray:
    """Two bits per hashed key, built by Spark; its length is a power of two and follows theirs."""
    size = min(max((KEY_BITS * keys.count()).bit_length(), 10), MOST_BITS)
    last = (1 << size) - 1
    bits = keys.select(F.explode(F.expr(f"array(key & {last}, shiftright(key, 32) & {last})")).alias("bit"))
    words = bits.groupBy(F.expr("bit div 32").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 32 as int)))").alias("bits")).toArrow()
    out = np.zeros(1 << (size - 5), np.uint32)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out


def _in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    found, last = np.ones(keys.shape, bool), len(bits) * 32 - 1
    for at in (keys, keys >> 32):
        at = at & last
        found &= (bits[at >> 5] >> (at & 31).astype(np.uint32)) & 1 == 1
    return found


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside give back their shuffle files as they end."""
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def repeated_pieces(docs: DataFrame, least_words: int = 20, percent: int = 80) -> DataFrame:
    """Runs of words and paragraphs with an earlier copy in another place.

    Returns doc_id, at (position of the first word), words (their number), run (whether it is
    one) and the place of the first copy, first_doc and first_at. Runs of `least_words` words
    are copies if their words are equal, paragraphs also if their sets of 5-word shingles
    overlap by `percent` or more, directly or through others; the copy with the least
    (doc_id, at) is the first and is not returned.

    Only hashes of all pieces are shuffled. A filter of the keys that occurred twice then
    tells a second pass over the texts which pieces to send in full.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    with _shuffles_freed(docs.sparkSession):
        met = staged(texts.mapInArrow(lambda b: _keys(b, least_words), "key long, value long").groupBy("key").agg(
            F.min("value").alias("low"), F.max("value").alias("high")).where("low != high").select("key"), "repeated-keys")
        twice = docs.sparkSession.sparkContext.broadcast(_key_filter(met))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                words = read_words(part.column("text").to_pylist())
                p = cut_paragraphs(words)
                own, bands, shingles, at = _band_keys(p)
                banded = np.zeros(len(p.whole), bool)
                keys = [None] * len(p.whole)
                hits = _in_filter(twice.value, bands)
                for i in np.flatnonzero(hits.any(axis=1)).tolist():
                    keys[own[i]] = bands[i][hits[i]]
                    banded[own[i]] = True
                rows = np.flatnonzero(_in_filter(twice.value, p.whole.view(np.int64)) | banded)
                runs, hashes = choose_runs(words, least_words)
                met_runs = _in_filter(twice.value, hashes.view(np.int64))
                runs, hashes = runs[met_runs], hashes[met_runs]
                first = np.concatenate((p.bounds[rows], runs))
                size = np.concatenate((np.diff(p.bounds)[rows], np.full(len(runs), least_words)))
                ids = part.column("doc_id").to_numpy()
                none = [None] * len(runs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[words.text[first]]), pa.array(words.place(first)), pa.array(size.astype(np.int32)),
                     pa.array(np.arange(len(first)) >= len(rows)),
                     pa.array(np.concatenate((p.whole[rows], hashes)).view(np.int64)),
                     pa.array([keys[r] for r in rows] + none, pa.list_(pa.int64())),
                     pa.array([np.unique(shingles[at[r]:at[r + 1]]).tobytes() if banded[r] else None
                               for r in rows] + none, pa.binary())],
                    names=["doc_id", "at", "words", "run", "id", "keys", "payload"])

    sent = staged(texts.mapInArrow(
        send, "doc_id long, at int, words int, run boolean, id long, keys array<long>, payload binary"), "pieces")
    distinct = staged(sent.where("payload is not null").groupBy("id").agg(
        F.first("keys").alias("keys"), F.first("payload").alias("payload")), "distinct-paragraphs")
    members = distinct.select(F.explode("keys").alias("key"), "id")
    links = bucket_links(members, shared_buckets(members), distinct.select("id", "payload"),
                         jaccard_links(percent))
    clusters = connected_components(links)
    placed = (sent.select("doc_id", "at", "words", "run", "id").join(clusters, "id", "left")
              .withColumn("cluster", F.coalesce("component", "id")))
    # Written first, so that the join below meets it by a shuffle that can split a hot cluster.
    first = staged(placed.groupBy("cluster").agg(F.min(F.struct("doc_id", "at")).alias("first"),
                                                 F.count("*").alias("n")).where("n > 1"), "first-copies")
    return (placed.select("doc_id", "at", "words", "run", "cluster").join(first, "cluster")
            .where("doc_id != first.doc_id or at != first.at")
            .select("doc_id", "at", "words", "run", F.col("first.doc_id").alias("first_doc"),
                    F.col("first.at").alias("first_at")))


def joined_runs(copies: DataFrame) -> DataFrame:
    """Copied runs of each document that touch or overlap, joined into spans of words.

    Returns doc_id, start, end, and for the ends of the span the places (doc, at) in the first
    copies where the words go on: `before` is the word after those to compare, `after` the
    first of them.
    """
    order = Window.partitionBy("doc_id").orderBy("at")
    opens = F.coalesce(F.col("at") > F.lag(F.col("at") + F.col("words")).over(order), F.lit(True))
    return (copies.where("run").withColumn("opens", opens.cast("int"))
            .withColumn("span", F.sum("opens").over(order)).groupBy("doc_id", "span")
            .agg(F.min("at").alias("start"), F.max(F.col("at") + F.col("words")).alias("end"),
                 F.expr("min_by(struct(first_doc as doc, first_at as at), at)").alias("before"),
                 F.expr("max_by(struct(first_doc as doc, first_at + words as at), at)").alias("after"))
            .drop("span"))


def span_edges(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """The ends of all spans with the words that follow there in the first copy.

    Returns doc_id, edge (word position), ahead (whether the words come after it) and context:
    short hashes of up to WINDOW words, the nearest first. Only the texts of first copies are
    read, once each, and every place in them is looked up once.
    """
    edges = staged(spans.select("doc_id", F.explode(F.expr(
        "array(named_struct('edge', start, 'ahead', false, 'place', before),"
        " named_struct('edge', end, 'ahead', true, 'place', after))")).alias("e"))
        .select("doc_id", "e.edge", "e.ahead", "e.place.doc", "e.place.at"), "edges")
    wanted = edges.groupBy("doc").agg(F.collect_set(F.struct("at", "ahead")).alias("places"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                words = read_words(part.column("text").to_pylist())
                hashes = words.hashes.astype(np.uint32)
                spans = np.searchsorted(words.text, np.arange(part.num_rows + 1))
                places = part.column("places")
                at, ahead = (np.asarray(c) for c in places.flatten().flatten())
                text = np.repeat(np.arange(part.num_rows), places.value_lengths().to_numpy())
                found = []
                for t, a, forward in zip(text.tolist(), at.tolist(), ahead.tolist(), strict=True):
                    own = hashes[spans[t]:spans[t + 1]]
                    found.append((own[a:a + WINDOW] if forward else own[max(a - WINDOW, 0):a][::-1]).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc").take(pa.array(text)), pa.array(at), pa.array(ahead), pa.array(found, pa.binary())],
                    names=["doc", "at", "ahead", "context"])

    contexts = texts.join(wanted, texts["doc_id"] == wanted["doc"]).select("doc", "text", "places").mapInArrow(
        look, "doc long, at int, ahead boolean, context binary")
    return edges.join(contexts, ["doc", "at", "ahead"]).select("doc_id", "edge", "ahead", "context")


def _equal_words(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two sequences share from their beginning."""
    n = min(len(a), len(b))
    return int(np.argmin(np.append(a[:n] == b[:n], False)))


def _covered(n: int, first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which of `n` words the pieces cover; one more entry stands for the text's end."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, first + size, -1)
    return np.cumsum(steps) > 0


def _copied_words(hashes: np.ndarray, spans: list[tuple], edges: list[tuple]) -> np.ndarray:
    """Which words of a text are copies: those in spans, and beyond their edges those that the
    first copy has there too.
    """
    start, size = np.array([(s["start"], s["end"] - s["start"]) for s in spans], np.int64).T
    copied = _covered(len(hashes), start, size)[:-1]
    for edge in edges:
        at, context = edge["edge"], np.frombuffer(edge["context"], np.uint32)
        if edge["ahead"]:
            copied[at:at + _equal_words(hashes[at:at + WINDOW], context)] = True
        else:
            copied[at - _equal_words(hashes[max(at - WINDOW, 0):at][::-1], context):at] = True
    return copied


def _cut_out(texts: list[bytes | None], spans: list, edges: list, least_words: int):
    """Each text without its copied passages, and the byte ranges that went."""
    words = read_words(texts)
    hashes = words.hashes.astype(np.uint32)
    bounds = np.searchsorted(words.text, np.arange(len(texts) + 1))
    for i, text in enumerate(texts):
        removed: list[tuple[int, int]] = []
        if spans[i]:
            own = slice(bounds[i], bounds[i + 1])
            start, end = words.start[own], words.end[own]
            copied = _copied_words(hashes[own], spans[i], edges[i] or [])
            ends = np.flatnonzero(np.diff(np.concatenate(([0], copied, [0]))))
            removed = [(int(start[a]), int(end[b - 1])) for a, b in zip(ends[::2], ends[1::2], strict=True)
                       if b - a >= least_words]
        if removed:
            keep, at = [], 0
            for a, b in removed:
                keep.append(text[at:a])
                at = b
            text = b"".join([*keep, text[at:]])
        yield text, removed


def drop_repeated_passages(docs: DataFrame, least_words: int = 20, percent: int = 80) -> DataFrame:
    """Cut later copies of passages out of whole texts; every row stays.

    Needs a unique doc_id and text; other columns pass through. A passage copied word for word
    goes whole, wherever in a line it is, if it has WINDOW - 1 words more than `least_words`,
    or begins with a sentence and has `least_words`; shorter ones mostly do. Neighbouring
    near copies of paragraphs go if they have `least_words` words together, so shared short
    lines (a licence note, a greeting) stay. Adds `removed`, the byte ranges [start, end) cut out of the original
    text (a column of that name is replaced). Text that only repeats is left empty; null
    and empty texts stay as they are.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    with _shuffles_freed(docs.sparkSession):
        copies = staged(repeated_pieces(docs, least_words, percent), "copies")
        runs = staged(joined_runs(copies), "copied-runs")
        edges = span_edges(texts, runs).groupBy("doc_id").agg(
            F.collect_list(F.struct("edge", "ahead", "context")).alias("edges"))
        spans = runs.select("doc_id", "start", "end").union(
            copies.where("not run").select("doc_id", "at", F.expr("at + words")))
        found = staged(spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
                       .join(edges, "doc_id", "left").select(F.col("doc_id").alias("__doc"), F.struct(
                           "spans", "edges").alias("__copies")), "found")
    kept = [c for c in docs.columns if c not in ("text", "removed")]
    marked = docs.select(*kept, F.col("text").cast("binary").alias("text")).join(
        found, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                copied = [c or {"spans": [], "edges": []} for c in part.column("__copies").to_pylist()]
                texts, removed = zip(*_cut_out(
                    part.column("text").to_pylist(), [c["spans"] for c in copied],
                    [c["edges"] for c in copied], least_words), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in kept), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array([[{"start": a, "end": b} for a, b in r] for r in removed],
                              pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                    names=[*kept, "text", "removed"])

    schema = docs.select(*kept, "text", F.expr(
        "cast(array() as array<struct<start:long,end:long>>)").alias("removed")).schema
    return marked.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with later copies of repeated passages cut out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_passages(docs).select(
        "doc_id", "text", "removed", F.size("removed").cast("long").alias("n_removed"))
