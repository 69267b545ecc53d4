"""Language of documents from a linear-chain conditional random field over their words.

Every word gets a score per language from its affixes, its byte n-grams and
the word itself (the lexicon), all as hashed features; learned transition
scores link neighbouring words. Forward-backward gives each word's language
probabilities, so text that switches languages is labelled word by word, and a
document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admart.llm.spans import PIECE_BYTES, Piece, byte_set, find_spans, hash_spans, mix, pieces

UNKNOWN = "und"
#: Labelled documents that the model is fitted to, and characters used of each, in so many stretches spread over it.
SAMPLE_DOCS = 1600
SAMPLE_CHARS = 2000
STRETCHES = 8
#: Documents of each language that the sample has room for, however many languages there are.
LANGUAGE_DOCS = 25
#: Hashed feature weights per language.
SLOTS = 1 << 16
#: Words per lane of the forward-backward pass.
LANE = 64
#: Languages up to which lanes pay; their step matrices grow with the square of the number.
LANE_LANGUAGES = 16
#: Languages up to which a piece of text has its usual size; with more it is smaller.
PIECE_LANGUAGES = 64

_UPPER = np.arange(256)
_UPPER[65:91] += 32
_LETTER = byte_set(bytes(range(97, 123)) + bytes(range(65, 91)) + bytes(range(128, 256)))


@dataclass
class Model:
    """Feature weights (slots x languages), transition scores and the languages in order."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(piece: Piece) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, first, doc): feature slots of all words in order, each word's first one, and its text."""
    data = _UPPER[piece.data].astype(np.uint64)
    words = find_spans(piece, _LETTER[piece.data])
    size = words.end - words.start
    if not len(size):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words.doc
    first = np.cumsum(size) - size
    at = np.arange(int(size.sum())) - np.repeat(first, size) + np.repeat(words.start, size)
    # Each letter with its neighbours; a word's ends are marked, so that the outer ones are affixes.
    here, before, after = data[at], np.r_[np.uint64(0), data[at[:-1]]], np.r_[data[at[1:]], np.uint64(0)]
    before[first] = 1
    after[first + size - 1] = 2
    grams = mix(here | before << np.uint64(8) | after << np.uint64(16))
    third = np.minimum(words.start + 2, words.end - 1), np.maximum(words.end - 3, words.start)
    prefix = data[words.start] | data[third[0]] << np.uint64(8) | data[np.minimum(words.start + 1, words.end - 1)] << np.uint64(16)
    suffix = data[words.end - 1] | data[third[1]] << np.uint64(8) | data[np.maximum(words.end - 2, words.start)] << np.uint64(16)
    tail = np.stack([hash_spans(piece.data, words, _UPPER), mix(prefix | np.uint64(1 << 40)), mix(suffix | np.uint64(1 << 41))], 1)
    slots = np.insert(grams, np.repeat(first + size, 3), tail.ravel())
    return (slots >> np.uint64(48)).astype(np.int64), first + 3 * np.arange(len(first)), words.doc


def emissions(weights: np.ndarray, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each word's score per language: the mean weight of its features times the root of their number."""
    if not len(first):
        return np.zeros((0, weights.shape[1]), np.float32)
    count = np.diff(np.r_[first, len(features)])[:, None]
    return np.add.reduceat(weights[features], first, axis=0) / np.sqrt(count)


def marginals(scores: np.ndarray, transitions: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Each word's language probabilities given its whole text.

    Texts are cut into lanes of ``LANE`` words that advance side by side.
    Every lane's product of step matrices first carries the messages from lane
    to lane, so the result is that of one pass over each whole text.
    """
    n, k = scores.shape
    if not n:
        return np.zeros((0, k))
    begin = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    size = np.diff(np.r_[begin, n])
    if k > LANE_LANGUAGES:
        return _marginals_by_text(scores, transitions, begin, size)
    lanes = -(-size // LANE)
    lane0 = np.cumsum(lanes) - lanes
    within = np.arange(n) - np.repeat(begin, size)
    lane, step = np.repeat(lane0, size) + within // LANE, within % LANE
    total = int(lanes.sum())
    factor = np.ones((LANE, total, k))
    factor[step, lane] = np.exp(scores - scores.max(1, keepdims=True))
    real = np.zeros((LANE, total, 1), bool)
    real[step, lane] = True
    move = np.exp(transitions - transitions.max())

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(x.sum(axis=tuple(range(1, x.ndim)), keepdims=True), 1e-300)

    starts = np.zeros((total, 1), bool)
    starts[lane0] = True  # nothing leads to a text's first word
    through = np.broadcast_to(np.eye(k), (total, k, k))
    for t in range(LANE):
        come = np.where(starts[:, :, None], through, through @ move) if t == 0 else through @ move
        through = np.where(real[t][:, :, None], scaled(come * factor[t][:, None, :]), through)
    enter, leave = np.full((total, k), 1 / k), np.full((total, k), 1 / k)
    for i in range(1, int(lanes.max())):
        now = lane0[lanes > i] + i
        enter[now] = scaled(np.einsum("lk,lkj->lj", enter[now - 1], through[now - 1]))
        back = (lane0 + lanes)[lanes > i] - i
        leave[back - 1] = scaled(np.einsum("lkj,lj->lk", through[back], leave[back]))
    forward = np.empty((LANE, total, k))
    message = enter
    for t in range(LANE):
        come = np.where(starts, message, message @ move) if t == 0 else message @ move
        message = np.where(real[t], scaled(come * factor[t]), message)
        forward[t] = message
    message = leave
    for t in reversed(range(LANE)):
        forward[t] *= message
        message = np.where(real[t], scaled((factor[t] * message) @ move.T), message)
    found = forward[step, lane]
    return found / found.sum(1, keepdims=True)


def _marginals_by_text(scores: np.ndarray, transitions: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The same with texts side by side, word by word; takes each text's first word and number of words."""
    factor, move = np.exp(scores - scores.max(1, keepdims=True)), np.exp(transitions - transitions.max())
    longest_first = np.argsort(-size, kind="stable")
    begin, size = begin[longest_first], size[longest_first]
    # Texts that have a word at each step.
    running = np.searchsorted(-size, -np.arange(size[0]), "left")

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / np.maximum(x.sum(1, keepdims=True), 1e-300)

    found = np.empty(scores.shape)
    message = found[begin] = scaled(factor[begin])
    for t in range(1, size[0]):
        at = begin[: running[t]] + t
        message = found[at] = scaled((message[: len(at)] @ move) * factor[at])
    message = np.full((len(begin), scores.shape[1]), 1 / scores.shape[1])
    for t in reversed(range(size[0])):
        at = begin[: running[t]] + t
        found[at] *= message[: len(at)]
        message[: len(at)] = scaled((factor[at] * message[: len(at)]) @ move.T)
    return found / found.sum(1, keepdims=True)


def fit(texts: list[bytes], labels: list[str], rounds: int = 3, seed: int = 3) -> Model:
    """Fit the field to texts of known language by stochastic gradient steps.

    Half of the training sequences are spliced from texts of different
    languages, so that transitions learn that a text may switch.
    """
    languages = sorted(set(labels))
    k, rng = len(languages), np.random.default_rng(seed)
    model = Model(languages, np.zeros((SLOTS, k), np.float32), np.zeros((k, k)))
    if k < 2:
        return model
    piece = Piece(0, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    features, first, doc = word_features(piece)
    truth = np.array([languages.index(x) for x in labels])[doc]
    after = np.r_[first[1:], len(features)]
    runs = [np.arange(a, min(a + 24, b)) for a0, b in _stretches(doc) for a in range(a0, b, 24)]
    speed_w, speed_t = np.full((SLOTS, k), 1e-3, np.float32), np.full((k, k), 1e-3)
    for _ in range(rounds):
        order = rng.permutation(len(runs))
        for at in range(0, len(order), 256):
            chosen = [runs[i] for i in order[at : at + 256]]
            words = np.concatenate(chosen)
            # Runs 0 and 1 are one text, 2 and 3 two texts, and so on in fours.
            text = np.repeat([i if i % 4 > 1 else i - i % 4 for i in range(len(chosen))], list(map(len, chosen)))
            counts = after[words] - first[words]
            slots = features[np.repeat(first[words] - (np.cumsum(counts) - counts), counts) + np.arange(int(counts.sum()))]
            begins = np.cumsum(counts) - counts
            found = marginals(emissions(model.weights, slots, begins), model.transitions, text)
            error = found.copy()
            error[np.arange(len(words)), truth[words]] -= 1
            spread = np.repeat(error / np.sqrt(counts)[:, None], counts, axis=0)
            step = np.stack([np.bincount(slots, spread[:, j], SLOTS) for j in range(k)], 1).astype(np.float32)
            speed_w += step * step
            model.weights -= 0.5 * step / np.sqrt(speed_w)
            joined = np.flatnonzero(text[1:] == text[:-1])
            seen = np.zeros((k, k))
            np.add.at(seen, (truth[words[joined]], truth[words[joined + 1]]), 1)
            step = found[joined].T @ found[joined + 1] - seen
            speed_t += step * step
            model.transitions -= 0.1 * step / np.sqrt(speed_t)
    return model


def _stretches(doc: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1], True]) if len(doc) else [0]
    return list(zip(edges[:-1], edges[1:], strict=True))


def spread_sample(text: Column) -> Column:
    """A text of up to ``SAMPLE_CHARS`` characters as it is, else stretches from its start to its end, without the words they cut."""
    size = SAMPLE_CHARS // STRETCHES
    step = (F.char_length(text) - size) / (STRETCHES - 1)
    part = lambda i: F.substring(text, F.floor(i * step).cast("int") + 1, F.lit(size))
    parts = F.transform(F.sequence(F.lit(0), F.lit(STRETCHES - 1)), lambda i: F.regexp_replace(part(i), r"^\S*\s|\s\S*$", ""))
    return F.when(F.char_length(text) <= SAMPLE_CHARS, text).otherwise(F.array_join(parts, " "))


def learn(labelled: DataFrame) -> Model:
    """Fit a model to a bounded sample of the rows whose ``text`` and ``lang`` are set.

    The sample takes about as many documents of each language as of any
    other, ``SAMPLE_DOCS`` in all or ``LANGUAGE_DOCS`` for each language if
    that is more, chosen by a hash of their text, and takes copies of one text
    once. Every language that has labelled rows is learned.
    """
    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).where("text is not null and lang is not null")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return Model([], np.zeros((SLOTS, 0), np.float32), np.zeros((0, 0)))
    weight = F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair])[F.col("lang")]
    draw = F.xxhash64("text").bitwiseAND((1 << 52) - 1).cast("double") * weight
    drawn = rows.withColumn("draw", draw).where("draw is not null")
    last = drawn.select("draw").distinct().orderBy("draw").limit(max(SAMPLE_DOCS, LANGUAGE_DOCS * len(sizes))).agg(F.max("draw")).first()[0]
    chosen = drawn.where(F.col("draw") <= last).select(spread_sample(F.col("text")).alias("text"), "lang", "draw")
    sample = chosen.groupBy("draw").agg(F.min_by("text", "lang").alias("text"), F.min("lang").alias("lang")).orderBy("draw").collect()
    return fit([r.text.encode() for r in sample], [r.lang for r in sample])


def has_letters(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def languages(text: Column, model: Model, spark: SparkSession) -> Column:
    """A struct (lang, score) for each text; only the texts are sent to Python, other columns stay where they are."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def label(texts: pa.Array) -> pa.Array:
        field = shared.value
        most_bytes = PIECE_BYTES * PIECE_LANGUAGES // max(PIECE_LANGUAGES, len(field.languages))
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        for piece in pieces(texts, most_bytes) if field.languages else ():
            features, first, doc = word_features(piece)
            found = marginals(emissions(field.weights, features, first), field.transitions, doc)
            n = len(piece.bounds) - 1
            share = np.stack([np.bincount(doc, found[:, j], n) for j in range(len(field.languages))], 1)
            words = share.sum(1)
            rows = slice(piece.first_row, piece.first_row + n)
            best[rows] = np.where(words > 0, share.argmax(1), -1)
            score[rows] = np.clip(share.max(1) / np.maximum(words, 1e-9), 0, 1)
        names = pa.array([field.languages[i] if i >= 0 else UNKNOWN for i in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(score)], ["lang", "score"])

    return label(text.cast("string").cast("binary"))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the text's words in that language, to the given columns.

    A text that is null or has no letters, and any text when nothing was
    learned, is ``und`` with score 0. Only the text decides. Columns of those
    names that were there before are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*names, has_letters(F.col("text")).alias("_letters"), languages(F.col("text"), model, docs.sparkSession).alias("_found"))
    return found.select(
        *names,
        F.when(F.col("_letters"), F.col("_found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("_found.score")).otherwise(0.0).alias("score"),
    )


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, then predict every document's language."""
    return predict(docs, learn(docs.where(~held_out(F.col("doc_id")))))


def keep_identified(docs: DataFrame, least_share: float = 0.0) -> DataFrame:
    """Documents with a known language that holds at least ``least_share`` of their words; rows and columns as given."""
    found = languages(F.col("text"), learn(docs.where(~held_out(F.col("doc_id")))), docs.sparkSession)
    return docs.where(has_letters(F.col("text")) & (found["lang"] != UNKNOWN) & (found["score"] >= least_share))
