"""SentencePiece encoding and decoding with the ``tokenizers`` library as its engine.

The model file is read directly: pieces with their scores and kinds, normaliser rules, marker and
byte-fallback settings. From these an equal tokenizer is rebuilt for unigram and for BPE models.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers

MARK = "▁"  # stands for a space within pieces
# The kinds of pieces and models in the file format.
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
UNIGRAM, BPE = 1, 2
# Text that is encoded at once; a longer text goes alone.
BYTES_AT_ONCE = 1 << 19


@dataclass
class PieceModel:
    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    escape_spaces: bool = True

    @property
    def unknown(self) -> int:
        return next(i for i, p in enumerate(self.pieces) if p[2] == UNKNOWN)


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The (number, value) fields of a protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (data[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if data[at - 1] < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 2: 0, 5: 4}[key & 7] or number()
            yield key >> 3, data[at:at + size]
            at += size


def parse_model(data: bytes) -> PieceModel:
    """Read a serialised SentencePiece model."""
    model = PieceModel()
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            model.pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0],
                                 piece.get(3, 1)))
        elif number == 2:
            trainer = dict(_fields(value))
            model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
        elif number == 3:
            rules = dict(_fields(value))
            model.charsmap = rules.get(2, b"")
            model.dummy_prefix, model.squeeze_spaces, model.escape_spaces = (bool(rules.get(k, 1)) for k in (3, 4, 5))
    if model.kind not in (UNIGRAM, BPE):
        raise ValueError("only unigram and BPE models can be rebuilt")
    return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """The pairs that join into each piece; better-scored pieces first."""
    rank = {p: i for i, (p, _, kind) in enumerate(model.pieces) if kind not in (UNKNOWN, CONTROL, BYTE)}
    pairs = [(-model.pieces[i][1], rank[p[:k]], rank[p[k:]], p[:k], p[k:]) for p, i in rank.items()
             for k in range(1, len(p)) if p[:k] in rank and p[k:] in rank]
    return [pair[3:] for pair in sorted(pairs)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizer that gives the same ids as the model."""
    if model.kind == BPE:
        engine = models.BPE({p: i for i, (p, _, _) in enumerate(model.pieces)}, _merges(model), fuse_unk=True,
                            unk_token=model.pieces[model.unknown][0], byte_fallback=model.byte_fallback)
    else:
        engine = models.Unigram([(p, s) for p, s, _ in model.pieces], model.unknown, model.byte_fallback)
    tokenizer = Tokenizer(engine)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.escape_spaces:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    tokenizer.add_tokens([AddedToken(p, normalized=False) for p, _, kind in model.pieces if kind == USER_DEFINED])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(),
        *([decoders.Strip(" ", 1, 0)] if model.dummy_prefix else [])])
    return tokenizer


class PieceEncoder:
    """Encodes columns of texts, each distinct word once.

    If no piece has a marker behind another character, no piece spans two words, and a text's ids
    are those of its words in a row. Models without this property, and those with pieces that users
    defined, encode whole texts.
    """

    WORDS_KEPT = 100_000
    BREAK = "\x00"

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.by_word = model.escape_spaces and not any(
            kind == USER_DEFINED or kind != CONTROL and MARK in p.lstrip(MARK) for p, _, kind in model.pieces)
        self.word = build_tokenizer(model)
        self.word.normalizer = normalizers.Sequence([])
        self.plain = not (model.charsmap or model.squeeze_spaces)
        self.prefix = MARK if model.dummy_prefix else ""
        self.known: dict[str, bytes] = {}

    @cached_property
    def whole(self) -> Tokenizer:
        return build_tokenizer(self.model)

    def encode(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text; null and empty texts have none."""
        texts = texts.fill_null("")
        if not self.by_word or pc.any(pc.match_substring(texts, self.BREAK)).as_py():
            found = self.whole.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
            return pa.array([e.ids if n else [] for e, n in zip(found, pc.binary_length(texts).to_pylist())],
                            pa.list_(pa.int32()))
        if not self.plain:
            texts = pa.array([self.whole.normalizer.normalize_str(t).replace(MARK, " ").removeprefix(
                " " * bool(self.prefix)) for t in texts.to_pylist()], texts.type)
        marked = pc.replace_substring(texts, " ", self.BREAK + MARK)
        marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", pc.binary_join_element_wise(self.prefix, marked, ""))
        while pc.any(pc.match_substring(marked, MARK + self.BREAK + MARK)).as_py():  # a run of spaces stays together
            marked = pc.replace_substring(marked, MARK + self.BREAK + MARK, MARK + MARK)
        words = pc.split_pattern(marked, self.BREAK)
        coded = words.flatten().dictionary_encode()
        ids = self._word_ids(coded.dictionary.to_pylist())
        word = coded.indices.to_numpy()
        size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first = np.cumsum(size) - size
        ends = np.cumsum(size[word])
        at = np.repeat(first[word] - ends + size[word], size[word]) + np.arange(ends[-1] if len(ends) else 0)
        flat = np.frombuffer(b"".join(ids), np.int32)[at]
        bounds = np.append(0, ends)[words.offsets.to_numpy() - words.offsets[0].as_py()]
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat))

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word as 32-bit numbers."""
        if len(self.known) > self.WORDS_KEPT:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        for k in range(0, len(new), 10_000):
            some = new[k:k + 10_000]
            found = self.word.encode_batch_fast(some, add_special_tokens=False)
            self.known.update(zip(some, (array("i", e.ids).tobytes() for e in found)))
        return [self.known[w] for w in words]


_made: dict[tuple, object] = {}


def _for_worker(kind: type, shared):
    """One encoder or decoder per worker process and model."""
    key = kind.__name__, hash(shared.value)
    if key not in _made:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        _made[key] = kind(parse_model(shared.value))
    return _made[key]


def _parts(batch: pa.RecordBatch, name: str, most: int) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose list or text column ``name`` holds about ``most`` items or bytes, and one row at least."""
    column = batch.column(name)
    size = pc.binary_length(column) if pa.types.is_string(column.type) else pc.list_value_length(column)
    ends = np.cumsum(size.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(ends, (ends[row - 1] if row else 0) + most, "right")))
        yield batch.slice(row, end - row)
        row = end


def _with(docs: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*docs.schema.fields, StructField(name, kind)])


def read_model(spark, path: str) -> bytes:
    """The bytes of a model file in any store that Spark can read."""
    local = path.removeprefix("file://")
    if os.path.exists(local):
        with open(local, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def encode(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "pieces") -> DataFrame:
    """Add the piece ids of every whole text. A null text gives null, an empty one no ids.

    An existing column named ``ids_col`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _for_worker(PieceEncoder, shared)
        for batch in batches:
            for part in _parts(batch, text_col, BYTES_AT_ONCE):
                texts = part.column(text_col)
                ids = encoder.encode(texts)
                if texts.null_count:
                    ids = pc.if_else(texts.is_valid(), ids, None)
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, ids_col])

    return docs.mapInArrow(run, _with(docs, ids_col, ArrayType(IntegerType())))


class PieceDecoder:
    """Joins pieces; lists with bytes of multi-byte characters go to the engine's decoder."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        byte = [int(p[1:-1], 16) if kind == BYTE else -1 for p, _, kind in model.pieces]
        self.text = pa.array([chr(b) if 0 <= b < 128 else p.replace(MARK, " ") for b, (p, _, _) in zip(byte, model.pieces)])
        self.hard = np.asarray(byte) >= 128
        self.prefix = model.dummy_prefix

    @cached_property
    def whole(self) -> Tokenizer:
        return build_tokenizer(self.model)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The text of each list of ids; null and empty lists are empty texts."""
        flat = ids.flatten()
        bounds = np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)))
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self.text.take(flat)), "")
        if self.prefix:
            texts = pc.replace_substring_regex(texts, r"\A ", "")
        hard = np.unique(np.searchsorted(bounds, np.flatnonzero(self.hard[flat.to_numpy()]), "right") - 1)
        if len(hard):
            mask = np.zeros(len(ids), bool)
            mask[hard] = True
            found = self.whole.decode_batch(ids.take(pa.array(hard)).to_pylist(), skip_special_tokens=False)
            texts = pc.replace_with_mask(texts, pa.array(mask), pa.array(found, texts.type))
        return texts


def decode(docs: DataFrame, model: bytes, ids_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """Add the text of every id list, replacing ``text_col``. A null list gives null."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _for_worker(PieceDecoder, shared)
        for batch in batches:
            for part in _parts(batch, ids_col, BYTES_AT_ONCE // 4):
                ids = part.column(ids_col)
                texts = decoder.decode(ids)
                if ids.null_count:
                    texts = pc.if_else(ids.is_valid(), texts, None)
                yield pa.RecordBatch.from_arrays([*part.columns, texts], [*part.schema.names, text_col])

    return docs.mapInArrow(run, _with(docs, text_col, StringType()))


def default_model(spark) -> bytes:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return read_model(spark, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_pieces(spark, base: str) -> DataFrame:
    """Every document's piece ids, their number, and whether decoding them gives the text back."""
    model = default_model(spark)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, model)
    restored = decode(coded.withColumnRenamed("text", "original"), model)
    return restored.select("doc_id", "pieces", F.size("pieces").alias("n_pieces"),
                           F.col("text").eqNullSafe(F.col("original")).alias("restored"))
