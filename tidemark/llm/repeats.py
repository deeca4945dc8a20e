"""Repeated passages: every long string that also starts earlier in the corpus is removed, exactly.

A window is a string of the length that counts as a repeat. Windows are keyed by the least hash of the
short strings inside them, so equal windows have equal keys, and neighbours mostly share theirs: a
*span* is a stretch of windows with one key. Equal spans count once. Where one key has several
different spans, their text goes to an index of that key: a run-compressed Burrows-Wheeler transform
that keeps the suffix positions at the ends of its runs. Streaming over the text, these samples give
each position's longest match with its neighbour in suffix order, hence all equal windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.bytes import mix, slices
from tidemark.session import materialize

# Bytes of text that are cut into spans at once; more fit no cache.
PIECE = 1 << 15
# Bytes of text that a task indexes together, about; keys are never divided.
INDEX_BYTES = 1 << 17
# Different spans of one key that are indexed in one task; the windows of busier keys are spread by content.
CROWD = 4096

_FACTOR = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_END = 0xFF  # never part of UTF-8
# Low bits of a short string's hash that give way to its place in the piece.
_PLACE = np.uint64((1 << 17) - 1)


class SpanFinder:
    """Cuts texts into spans of windows that share their key."""

    def __init__(self, length: int) -> None:
        self.length, self.short = length, max(1, length // 3)
        self.shorts = length - self.short + 1  # short strings in a window
        self.most = self.shorts  # windows in a span: as many as hold one short string
        powers = lambda f: np.multiply.accumulate(np.concatenate(
            [[np.uint64(1)], np.full(PIECE + length, np.uint64(f))]))
        self.up, self.down = powers(_FACTOR), powers(_INVERSE)

    def find(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """For all texts of a slice: each span's first window, number of windows, key, content hash, and
        whether a window may repeat inside it."""
        parts = [self._piece(data[k:k + PIECE + self.length - 1], offsets - k, k) for k in range(0, max(1, len(data)), PIECE)]
        return tuple(np.concatenate(p) for p in zip(*parts))

    def windows(self, data: np.ndarray) -> np.ndarray:
        """Hashes of all windows of at most a piece."""
        sums = self._sums(data)
        return mix((sums[self.length:] - sums[:-self.length]) * self.down[:len(sums) - self.length])

    def _sums(self, data: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.up[:len(data)], out=sums[1:])
        return sums

    def _piece(self, data: np.ndarray, offsets: np.ndarray, shift: int) -> tuple[np.ndarray, ...]:
        n = len(data) - self.length + 1
        if n <= 0:
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
        sums = self._sums(data)
        short = (sums[self.short:] - sums[:-self.short]) * self.down[:len(data) - self.short + 1]
        short ^= short >> np.uint64(29)
        short *= np.uint64(_FACTOR)
        short &= ~_PLACE
        short |= np.arange(len(short), dtype=np.uint64)
        least, width = short, 1
        while 2 * width <= self.shorts:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:n], least[self.shorts - width:][:n])
        key = least & ~_PLACE

        # Windows that begin in the last bytes of a text would reach into the next one.
        inside = np.ones(n + 1, bool)
        inside[n] = False
        for k in range(1, self.length):
            ends = offsets[1:] - k
            inside[ends[(ends >= 0) & (ends < n)]] = False
        new = np.ones(n, bool)
        new[1:] = (key[1:] != key[:-1]) | ~inside[:n - 1]
        new &= inside[:n]
        start = np.flatnonzero(new)
        stop = np.flatnonzero(inside[:n] & ~(inside[1:] & ~np.append(new[1:], False)))
        if not len(start):
            return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
        pieces = (stop - start) // self.most + 1
        first = np.repeat(start, pieces)
        first += self.most * (np.arange(len(first)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        count = np.minimum(np.repeat(stop, pieces) - first + 1, self.most)
        content = mix((sums[first + count + self.length - 1] - sums[first]) * self.down[first] + count.astype(np.uint64))
        # A window that repeats inside a span takes the least short string with it.
        loops = least[first] != least[first + count - 1]
        return first + shift, count, key[first], content, loops


def _suffix_order(text: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """All suffixes in order, and the ranks of their first 8, 16, 32, ... bytes."""
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    word = np.zeros(n, np.uint64)
    for k in range(8):
        word = word << np.uint64(8) | padded[k:k + n]
    ranks, length = [np.unique(word, return_inverse=True)[1]], 8
    while (top := int(ranks[-1].max()) + 1) < n:
        after = np.zeros(n, np.int64)
        after[:max(0, n - length)] = ranks[-1][length:] + 1
        ranks.append(np.unique(ranks[-1] * (top + 1) + after, return_inverse=True)[1])
        length *= 2
    order = np.empty(n, np.int64)
    order[ranks[-1]] = np.arange(n)
    return order, ranks


def _common(ranks: list[np.ndarray], text: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` have in common."""
    a, b, found = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    n = len(text)
    for level in range(len(ranks) - 1, -1, -1):
        open_ends = (a < n) & (b < n)
        same = np.zeros(len(a), bool)
        same[open_ends] = ranks[level][a[open_ends]] == ranks[level][b[open_ends]]
        for x in (a, b, found):
            x[same] += 8 << level
    for _ in range(7):
        same = np.flatnonzero((a < n) & (b < n))
        same = same[text[a[same]] == text[b[same]]]
        stop = np.ones(len(a), bool)
        stop[same] = False
        a[stop] = n
        for x in (a, b, found):
            x[same] += 1
    return found


class RunIndex:
    """A run-compressed Burrows-Wheeler transform, reduced to the suffix positions where its runs begin.

    At a run's beginning, ``place`` is the position in the text, ``before`` the position of the suffix
    ahead of it in order (the end of the run before), and ``match`` how much they have in common. Inside
    a run, a position's match is that of the position before it, less one.
    """

    def __init__(self, text: np.ndarray) -> None:
        order, ranks = _suffix_order(text)
        last = text[order - 1].astype(np.int16)
        last[order == 0] = 256
        runs = np.flatnonzero(np.diff(last, prepend=-1))
        place, before = order[runs], order[runs - 1]
        match = _common(ranks, text, place, before)
        match[runs == 0] = 0
        by_place = np.argsort(place)
        self.place, self.before, self.match = place[by_place], before[by_place], match[by_place]
        self.size = len(text)

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For every position, in the order of the text: a matching position, and the length of the match."""
        runs = np.diff(np.append(self.place, self.size))
        ahead = np.arange(self.size) - np.repeat(self.place, runs)
        return np.repeat(self.before, runs) + ahead, np.repeat(self.match, runs) - ahead


def first_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes have not begun earlier in the list."""
    text = np.frombuffer(b"".join(t + bytes([_END]) for t in texts), np.uint8)
    other, match = RunIndex(text).matches()
    group = np.where(match >= length, other, np.arange(len(text)))
    while not np.array_equal(group, up := group[group]):
        group = up
    sizes = np.asarray([len(t) + 1 for t in texts])
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(text))
    windows = np.flatnonzero(left > length)
    first = np.empty(len(text), np.int64)
    first[group[windows[::-1]]] = windows[::-1]  # the smallest is written last
    new = np.zeros(len(text), bool)
    new[windows] = first[group[windows]] == windows
    return [new[e - s:e - length] for s, e in zip(sizes, np.cumsum(sizes))]


def _tag(content: np.ndarray, row: np.ndarray) -> np.ndarray:
    """One hash for a span's content and its text's row."""
    return content ^ mix(row.astype(np.uint64) + np.uint64(1))


def _list_tags(column: pa.Array) -> np.ndarray:
    """The same hash for every entry of a column of span lists."""
    row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    return _tag(column.flatten().to_numpy().view(np.uint64), row)


def _keyer(length: int) -> Callable:
    """Each document's spans, equal ones once."""
    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(length)
        for batch in batches:
            for row, data, offsets in slices(batch.column("text"), PIECE):
                start, _, key, content, loops = finder.find(data, offsets)
                doc = row + np.searchsorted(offsets, start, "right") - 1
                first = np.unique(_tag(content, doc), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").take(pa.array(doc[first])), pa.array(key[first].view(np.int64)),
                     pa.array(content[first].view(np.int64)), pa.array(loops[first])], ["doc", "key", "span", "loops"])
    return spans


def _sorter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that aren't simply new, from one range of all spans sorted by key, span and document.

    ``crowd`` is 0 for a span that an earlier document holds, and else the number of different spans that
    share its key. The first and the last key of a range may go on in others, so they count as crowded.
    """
    names = ["key", "span", "doc", "loops"]

    def judge(held: list[np.ndarray], edge: bool) -> pa.RecordBatch:
        key, span, doc, loops = held
        new_key = np.append(True, key[1:] != key[:-1])
        new_span = new_key | np.append(True, span[1:] != span[:-1])
        group = np.cumsum(new_key) - 1
        crowd = np.bincount(group, new_span).astype(np.int64)[group]
        if edge:
            crowd[group == 0] = CROWD + 1
        asked = ~new_span | (crowd > 1) | loops
        return pa.RecordBatch.from_arrays(
            [pa.array(x[asked]) for x in (doc, span, np.where(new_span, crowd, 0))], ["doc", "span", "crowd"])

    held, edge = None, True
    for batch in batches:
        if not len(batch):
            continue
        new = [batch.column(c).to_numpy(zero_copy_only=False) for c in names]
        held = new if held is None else [np.concatenate(pair) for pair in zip(held, new)]
        last = int(np.searchsorted(held[0], held[0][-1]))  # the last key may go on in the next batch
        if last:
            yield judge([x[:last] for x in held], edge)
            held, edge = [x[last:] for x in held], False
    if held is not None:
        yield judge(held, True)


def _cutter(length: int) -> Callable:
    """The text of each document's open spans, each where it first stands."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(length)
        for batch in batches:
            wanted, crowd = _list_tags(batch.column("open")), batch.column("crowd").flatten().to_numpy()
            order = np.argsort(wanted)
            wanted, crowd = wanted[order], crowd[order]
            for row, data, offsets in slices(batch.column("text"), PIECE):
                start, count, key, content, _ = finder.find(data, offsets)
                doc = np.searchsorted(offsets, start, "right") - 1
                tag, first = np.unique(_tag(content, row + doc), return_index=True)
                at = np.minimum(np.searchsorted(wanted, tag), len(wanted) - 1)
                hit = wanted[at] == tag
                at, first = at[hit], first[hit]
                text = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[first].view(np.int64)), pa.array(crowd[at]), batch.column("doc").take(pa.array(row + doc[first])),
                     pa.array(start[first] - offsets[doc[first]]),
                     pa.array([text[a:a + c + length - 1] for a, c in zip(start[first].tolist(), count[first].tolist())], pa.binary())],
                    ["key", "crowd", "doc", "at", "text"])
    return cut


def _indexer(length: int) -> Callable:
    """Ranges of windows that also begin earlier, from span texts sorted by key."""
    def judge(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc", "ascending"), ("at", "ascending")])
        new = first_windows(rows.column("text").to_pylist(), length)
        sizes = np.asarray([len(x) for x in new])
        row = np.repeat(np.arange(len(new)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        again = ~np.concatenate(new)
        before = np.append(False, again[:-1]) & (place > 0)
        after = np.append(again[1:], False) & (place < sizes[row] - 1)
        first, last = np.flatnonzero(again & ~before), np.flatnonzero(again & ~after)
        of = row[first]
        return pa.RecordBatch.from_arrays(
            [pa.array(rows.column("doc").to_numpy()[of]), pa.array(rows.column("at").to_numpy()[of] + place[first]),
             pa.array(last - first + 1)], ["doc", "at", "count"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            key = batch.column("key").to_numpy()
            total = np.cumsum([0, *pc.binary_length(batch.column("text")).to_pylist()]).tolist()
            begins = np.flatnonzero(np.append(key[0] != last, key[1:] != key[:-1])).tolist()
            start = 0
            for begin in begins:
                if size + total[begin] - total[start] >= INDEX_BYTES:
                    yield judge(pa.Table.from_batches([*held, batch.slice(start, begin - start)]))
                    held, size, start = [], 0, begin
            held.append(batch.slice(start))
            size, last = size + total[-1] - total[start], key[-1]
        if held:
            yield judge(pa.Table.from_batches(held))
    return index


def _spreader(length: int) -> Callable:
    """Every window of a span by itself."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(length)
        for batch in batches:
            for row, data, offsets in slices(batch.column("text"), PIECE):
                found = finder.windows(data)
                start = np.arange(len(found))
                text = np.searchsorted(offsets, start, "right") - 1
                whole = start + length <= offsets[text + 1]
                start, text = start[whole], text[whole]
                of = pa.array(row + text)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key").take(of), pa.array(found[start].view(np.int64)), batch.column("doc").take(of),
                     pa.array(batch.column("at").to_numpy()[row + text] + start - offsets[text])], ["key", "window", "doc", "at"])
    return spread


def _remover(length: int) -> Callable:
    """Removes all bytes of repeated windows."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SpanFinder(length)
        for batch in batches:
            later = np.sort(_list_tags(batch.column("later")))
            judged_row = np.repeat(np.arange(len(batch)), batch.column("at").value_lengths().fill_null(0).to_numpy())
            judged = [batch.column(c).flatten().to_numpy() for c in ("at", "count", "sign")]
            for row, data, offsets in slices(batch.column("text"), PIECE):
                start, count, _, content, _ = finder.find(data, offsets)
                tag, first = np.unique(_tag(content, row + np.searchsorted(offsets, start, "right") - 1), return_index=True)
                again = np.ones(len(start), bool)
                again[first] = np.searchsorted(later, tag, "right") > np.searchsorted(later, tag)
                mine = slice(*np.searchsorted(judged_row, [row, row + len(offsets) - 1]))
                at, windows, sign = (x[mine] for x in judged)
                # Add up at every byte whether the window that begins there is repeated.
                change = np.zeros(len(data) + 1, np.int64)
                for a, n, by in ((start[again], count[again], 1), (offsets[judged_row[mine] - row] + at, windows, sign)):
                    np.add.at(change, a, by)
                    np.add.at(change, a + n, -by)
                going = np.flatnonzero(np.cumsum(change[:-1]))
                change[:] = 0
                change[going] += 1
                change[going + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                begins = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])[:len(gone)]))
                ends = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False)[:len(gone)])) + 1
                of = np.searchsorted(offsets, begins, "right") - 1
                lists = pa.array(np.searchsorted(begins, offsets).astype(np.int32))
                removed = pa.ListArray.from_arrays(lists, pa.StructArray.from_arrays(
                    [pa.array(begins - offsets[of]), pa.array(ends - offsets[of])], ["start", "end"]))
                kept_ends = np.concatenate([[0], np.cumsum(~gone)])[offsets]
                kept = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [
                    None, pa.py_buffer(kept_ends.astype(np.int64).tobytes()), pa.py_buffer(data[~gone].tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(offsets) - 1), pa.array(np.diff(offsets)), removed, kept.cast(pa.binary())],
                    ["id", "n_bytes", "removed", "kept"])
    return remove


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``doc``, a number that says which row comes first: the id, unless ids are repeated or null."""
    if docs.groupBy("id").count().where("count > 1 or id is null").isEmpty():
        return docs.withColumn("doc", F.col("id"))
    place = ["id", F.xxhash64("text")]
    return materialize(docs.repartitionByRange(*place).sortWithinPartitions(*place).withColumn(
        "doc", F.monotonically_increasing_id()), "numbered-texts")


def remove_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a row with a smaller id, or further ahead in the same text; overlaps count. Returns,
    for each row, the id, ``n_bytes`` of its text in UTF-8, ``removed`` (an array of ``start`` and ``end``,
    in bytes) and ``kept``, the remaining bytes; a cut may fall inside a character.

    A null text is empty. Null ids come first, and rows that share an id are ordered by a hash of their
    text, so of repeated rows one keeps its text. Other columns are ignored.
    """
    docs = _numbered(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    spans = docs.mapInArrow(_keyer(length), "doc long, key long, span long, loops boolean")
    place = ["key", "span", "doc"]  # unique, so the ranges are even however often a span stands in the corpus
    judged = spans.repartitionByRange(*place).sortWithinPartitions(*place).select("key", "span", "doc", "loops").mapInArrow(
        _sorter, "doc long, span long, crowd long")
    lists = materialize(judged.groupBy("doc").agg(
        F.collect_list(F.expr("if(crowd = 0, span, null)")).alias("later"),
        F.collect_list(F.expr("if(crowd > 0, struct(span, crowd), null)")).alias("open")), "span-lists")
    texts = materialize(
        docs.join(lists.where("size(open) > 0"), "doc").select("doc", "text", F.col("open.span").alias("open"), F.col("open.crowd").alias("crowd"))
        .mapInArrow(_cutter(length), "key long, crowd long, doc long, at long, text binary"), "span-texts")
    repeated = texts.where(F.col("crowd") <= CROWD).repartition("key").sortWithinPartitions("key").mapInArrow(
        _indexer(length), "doc long, at long, count long").withColumn("sign", F.lit(1).cast("long"))
    # Of a crowded key, all windows go but for the first of each content.
    crowded = texts.where(F.col("crowd") > CROWD)
    spread = crowded.mapInArrow(_spreader(length), "key long, window long, doc long, at long")
    new = spread.groupBy("key", "window").agg(F.min(F.struct("doc", "at")).alias("first")).selectExpr(
        "first.doc", "first.at", "1L as count", "-1L as sign")
    every = crowded.selectExpr("doc", "at", f"octet_length(text) - {length - 1}L as count", "1L as sign")
    ranges = repeated.unionByName(new).unionByName(every).groupBy("doc").agg(
        F.collect_list(F.struct("at", "count", "sign")).alias("ranges"))
    return docs.join(lists.where("size(later) > 0").select("doc", "later"), "doc", "left").join(ranges, "doc", "left").select(
        "id", "text", "later", "ranges.at", "ranges.count", "ranges.sign").mapInArrow(
        _remover(length), "id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)


def repeated_passages(spark, base: str) -> DataFrame:
    """How much of each document repeats strings of a hundred bytes, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{base}/documents.parquet"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
