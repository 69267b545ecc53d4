"""Token ids of documents in compressed binary files, and reading them back.

The file format holds chunks of whole documents. A chunk's ids are cut into
blocks of ``BLOCK`` ids; every block of 32-bit ids is transposed so that all
lowest bytes come first, then all second bytes and so on, and each such plane
is compressed with zstandard. High bytes of ids hardly vary, so their planes
nearly vanish. Beside the planes a chunk stores its index: the documents with
their lengths and where the chunk starts, so any document can be read without
the chunks before it. Spark writes the chunks as rows of Parquet files, which
makes a failed or repeated task harmless and works in any store.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from admart.llm.spans import pieces

#: Ids in a block.
BLOCK = 1 << 16
#: Bytes of an id, and so planes of a block.
PLANES = 4
#: Words whose ids a worker remembers, the first it meets; others are encoded again for each piece of text.
#: They take about 200 bytes each.
KNOWN_WORDS = 800_000

#: Small letters that never combine with each other, and marks that may follow a word.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"
PLAIN_WORD = re.compile(f"([{LETTERS}]*)([{re.escape(MARKS)}]*)")

CHUNK_SCHEMA = "part int, start_in_part long, n_ids long, doc_ids array<long>, lengths array<long>, planes array<binary>"


class WordEncoder:
    """Ids of texts, encoding each distinct word once.

    For tokenizers that lower-case texts, drop white space and never join
    words across it, so that a text's ids are those of its words in a row.
    If the tokenizer also keeps letters in a row together and apart from marks
    after them, words of letters go straight to its model, which takes less
    than half the time.
    """

    def __init__(self, tokenizer_json: str, most_known: int = KNOWN_WORDS):
        self.tokenizer, self.most_known = Tokenizer.from_str(tokenizer_json), most_known
        self.model = self.tokenizer.model
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[bytes, bytes] = {}
        self.letters = {ord(c): "".join(self.model_input(c)) for c in LETTERS}
        self.direct = (
            self.model_input(LETTERS) == [LETTERS.translate(self.letters)]
            and all(self.model_input(f"a{m}") == self.model_input("a") + self.model_input(m) for m in MARKS)
            and not any(PLAIN_WORD.fullmatch(s.decode()) for s in self.special)
        )

    def model_input(self, text: str) -> list[str]:
        """The strings that the tokenizer makes of a text for its model."""
        normalizer, parts = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [p for p, _ in parts.pre_tokenize_str(text)] if parts else [text]

    def ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words."""
        if not self.direct:
            return self.line_ids(words)
        parts = {w: PLAIN_WORD.fullmatch(w.decode()) for w in words}
        found = self.line_ids(list({m[2].encode() if m else w for w, m in parts.items()} - {b""}))
        for word, match in parts.items():
            if match:
                stem = match[1].encode()
                ids = self.known.get(stem) or found.get(stem)
                if ids is None:
                    coded = [t.id for t in self.model.tokenize(match[1].translate(self.letters))]
                    ids = found[stem] = struct.pack(f"<{len(coded)}I", *coded)
                if match[2]:
                    found[word] = ids + found[match[2].encode()]
        return found

    def line_ids(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Ids of distinct words, encoded as lines of many words and parted where the words start."""
        found = {}
        lines = [words[at : at + 500] for at in range(0, len(words), 500)]
        texts = [[w.decode() for w in line] for line in lines]
        for line, text, coded in zip(lines, texts, self.tokenizer.encode_batch([" ".join(t) for t in texts], add_special_tokens=False), strict=True):
            starts = np.cumsum([0, *(len(w) + 1 for w in text)])
            begins = np.fromiter((o[0] for o in coded.offsets), np.int64, len(coded.offsets))
            cuts = (np.searchsorted(begins, starts) * PLANES).tolist()
            ids = np.array(coded.ids, "<u4").tobytes()
            found.update((w, ids[a:b]) for w, a, b in zip(line, cuts, cuts[1:]))
        return found

    def words(self, text: bytes) -> list[bytes]:
        """A text's words in lower case; where a special token may stand, its case tells, so it is kept."""
        lower = text.lower()
        return (text if any(s in lower for s in self.special) else lower).split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        words = list(map(self.words, texts))
        new = self.ids(list(set().union(*words).difference(self.known)))
        if len(self.known) + len(new) <= self.most_known:
            self.known.update(new)
            new = {}
        known = self.known
        return [b"".join([known.get(x) or new.get(x, b"") for x in w]) for w in words] if new else [b"".join(map(known.__getitem__, w)) for w in words]


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str, most_known: int) -> WordEncoder:
    """One encoder per worker, so that its words stay known from task to task."""
    return WordEncoder(tokenizer_json, most_known)


def pack(ids: bytes) -> list[bytes]:
    """Compressed byte planes of 32-bit ids, block after block."""
    compress = zstandard.ZstdCompressor(level=1).compress
    table = np.frombuffer(ids, np.uint8).reshape(-1, PLANES)
    return [compress(np.ascontiguousarray(table[at : at + BLOCK, p])) for at in range(0, len(table), BLOCK) for p in range(PLANES)]


def unpack(planes: list[bytes]) -> bytes:
    """The ids that ``pack`` was given."""
    expand = zstandard.ZstdDecompressor().decompress
    blocks = [np.stack([np.frombuffer(expand(p), np.uint8) for p in planes[at : at + PLANES]], 1) for at in range(0, len(planes), PLANES)]
    return b"".join(b.tobytes() for b in blocks)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, order: list[str] | None = None, known_words: int = KNOWN_WORDS) -> None:
    """Encode every document, append ``end_id`` and write the ids in the order of ``order`` (``doc_id`` if not given).

    A null text counts as empty, a null id comes first, and repeated ids are
    ordered by text. ``path`` must not exist yet. Fewer ``known_words`` save
    memory in every worker and take more time.
    """
    order = order or ["doc_id"]
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = word_encoder(shared.value, known_words), TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in pieces(batch["text"]):
                data, bounds = piece.data.tobytes(), piece.bounds.tolist()
                ids = [x + end for x in encoder.encode([data[a:b] for a, b in zip(bounds, bounds[1:])])]
                lengths = [len(x) // PLANES for x in ids]
                doc_ids = batch["doc_id"].slice(piece.first_row, len(ids)).to_pylist()
                row = [part, start, sum(lengths), doc_ids, lengths, pack(b"".join(ids))]
                start += row[2]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    names = ["part", "start_in_part", "n_ids", "doc_ids", "lengths", "planes"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
    text = F.col("text").cast("string")
    keys = [F.col(c).alias(f"_order{i}") for i, c in enumerate(order)]
    rows = docs.select(*keys, F.col("doc_id").cast("long").alias("doc_id"), text.cast("binary").alias("text"))
    places = [f"_order{i}" for i in range(len(order))]
    ordered = rows.repartitionByRange(*places).sortWithinPartitions(*places, "text").select("doc_id", "text")
    ordered.mapInArrow(chunks, CHUNK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) per document: its place among all ids and its ids as little-endian 32-bit integers."""
    chunks = spark.read.schema(CHUNK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One short row per file written, so the ids need not be shuffled to it.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, start, _, doc_ids, lengths, planes = (c[row] for c in batch.columns)
                ends = np.cumsum(lengths.values.to_numpy())
                starts = ends - lengths.values.to_numpy()
                offsets = pa.py_buffer((np.r_[0, ends] * PLANES).astype(np.int32))
                ids = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(unpack(planes.as_py()))])
                columns = [pa.array(np.full(len(ends), part.as_py(), np.int32)), doc_ids.values, pa.array(starts + start.as_py()), lengths.values, ids]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "ids"])

    found = chunks.mapInArrow(documents, "part int, doc_id long, start long, n_tokens long, ids binary")
    return found.join(F.broadcast(parts), "part").select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "ids")
