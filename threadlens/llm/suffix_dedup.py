"""Remove passages that already occurred earlier in the corpus, byte for byte.

The index is a logarithmic family of sparse suffix arrays. In every window of ``length``
bytes, the ``k`` bytes with the smallest hash are its anchor, so equal windows have equal
anchors at the same place. A suffix array holds one entry for each anchor and the stretch of
windows around it, in the order of the text hashes of both: equal passages stand side by
side, each with the place where it first occurred.

Documents come in batches by id. A batch is sorted and merge-scanned with the levels of
the index; its new entries become a level, and levels of equal size merge into one of twice
the size. A stretch equal to an earlier one is removed whole. Where only the anchor is equal,
as at the ends of a repeated passage, the stretch is searched again with longer anchors, at
last with each window on its own, so the result is exact.

Defined cases: a null or empty text has no bytes; rows with the same id are separate
documents; null ids come first; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.common import new_folder, remove_folder, store, when_done

# Bytes hashed at a time; a place within them fits in _PLACE_BITS.
_CHUNK_BYTES = 1 << 20
_PLACE_BITS = np.uint64(22)
_BASE = 0x9E3779B97F4A7C15
_SPAN_BITS = 8
ENTRY = "key long, block long, doc long, row long, place long"
FIRST, PARTIAL, REPEATED = range(3)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


class AnchorFinder:
    """Finds the stretches of windows that share an anchor of ``k`` bytes."""

    def __init__(self, k: int, length: int) -> None:
        self.k, self.length = k, length
        self.powers = self.inverses = np.ones(0, np.uint64)

    def _reserve(self, size: int) -> None:
        if len(self.powers) <= size:
            steps = np.full((2, size + 1), _BASE, np.uint64)
            steps[1] = pow(_BASE, -1, 1 << 64)
            steps[:, 0] = 1
            self.powers, self.inverses = np.cumprod(steps, axis=1)

    def stretches(self, pieces: list[bytes]) -> tuple[np.ndarray, ...]:
        """Piece, first window, number of windows, anchor hash and text hash of each stretch."""
        k, length, data = self.k, self.length, np.frombuffer(b"".join(pieces), np.uint8)
        size = len(data)
        self._reserve(size)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:size], out=sums[1:])
        hashes = _mixed((sums[k:] - sums[:-k]) * self.inverses[:size - k + 1])
        places = np.arange(len(hashes), dtype=np.uint64)
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | places
        wide, span = length - k + 1, 1
        while 2 * span <= wide:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if span < wide:
            least = np.minimum(least[:span - wide], least[wide - span:])
        anchors = (least & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
        ends = np.cumsum([len(p) for p in pieces])
        piece = np.repeat(np.arange(len(pieces)), np.diff(np.append(0, ends)))[:len(anchors)]
        whole = np.arange(len(anchors)) + length <= ends[piece]
        opens = np.append(True, (anchors[1:] != anchors[:-1]) | (piece[1:] != piece[:-1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(opens)
        count = np.diff(np.append(first, len(anchors)))
        first, count = first[whole[first]], count[whole[first]]
        text = (sums[first + count - 1 + length] - sums[first]) * self.inverses[first]
        shift = (anchors[first] - first).astype(np.uint64) << np.uint64(32)
        return (piece[first], first - (ends - [len(p) for p in pieces])[piece[first]], count,
                hashes[anchors[first]].view(np.int64),
                _mixed(text + _mixed(shift + count.astype(np.uint64))).view(np.int64))


def _entries(k: int, length: int):
    """Index entries of texts, or of the ``stretches`` of them that are given."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = AnchorFinder(k, length)
        pieces, owners, used = [], [], 0

        def flush() -> pd.DataFrame:
            piece, first, count, key, block = finder.stretches(pieces)
            doc, row, start = np.array(owners, np.int64).T[:, piece]
            return pd.DataFrame({"key": key, "block": block, "doc": doc, "row": row,
                                 "place": (start + first) << _SPAN_BITS | count})

        for batch in batches:
            given = batch["stretches"] if "stretches" in batch else [None] * len(batch)
            for doc, row, text, own in zip(batch["doc"], batch["row"], batch["text"], given):
                data = text.encode("utf-8", "replace")
                if own is None:
                    cuts = [(at, min(_CHUNK_BYTES, len(data) - at)) for at in range(0, len(data), _CHUNK_BYTES)]
                else:
                    cuts = [(int(p) >> _SPAN_BITS, int(p) & ((1 << _SPAN_BITS) - 1)) for p in own]
                for at, windows in cuts:
                    piece = data[at:at + windows + length - 1]
                    if len(piece) >= length:
                        pieces.append(piece)
                        owners.append((doc, row, at))
                        used += len(piece)
                    if used >= _CHUNK_BYTES:
                        yield flush()
                        pieces, owners, used = [], [], 0
        if pieces:
            yield flush()
    return find


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Judge sorted entries: the first of its text or repeated, and whether its anchor has other texts.

    Holds one batch and the last first entry, so a very common passage needs no more memory.
    """
    held, known = None, True
    for batch in batches:
        if not len(batch):
            continue
        if held is not None:
            batch = pd.concat([held, batch], ignore_index=True)
        key, block = batch["key"].to_numpy(), batch["block"].to_numpy()
        same_key = np.append(False, key[1:] == key[:-1])
        repeated = same_key & np.append(False, block[1:] == block[:-1])
        first = np.flatnonzero(~repeated)
        partial = same_key[first] | np.append(same_key[first][1:], False)
        partial[0] |= held is not None and known
        kind = np.full(len(batch), REPEATED, np.int32)
        kind[first] = np.where(partial, PARTIAL, FIRST)
        last = first[-1]
        ready = np.arange(len(batch)) != last
        yield batch.assign(kind=kind)[ready]
        held, known = batch.iloc[[last]], bool(partial[-1])
    if held is not None:
        yield held.assign(kind=np.int32(PARTIAL if known else FIRST))


def judged(entries: DataFrame) -> DataFrame:
    """Entries with their ``kind``: FIRST, PARTIAL (only its anchor occurs elsewhere) or REPEATED."""
    return (entries.repartition("key").sortWithinPartitions("key", "block", "doc", "row", "place")
            .mapInPandas(_scan, ENTRY + ", kind int"))


class LevelledIndex:
    """Suffix arrays of all batches so far; sizes double from level to level."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.levels: list[tuple[int, str, DataFrame]] = []

    def scan(self, entries: DataFrame) -> DataFrame:
        """Judge a batch by merging it with every level."""
        for *_, level in self.levels:
            entries = entries.unionByName(level)
        return judged(entries)

    def add(self, entries: DataFrame) -> None:
        """Take in the first entries of a batch; equal levels merge."""
        size, merged = 1, []
        while self.levels and self.levels[-1][0] == size:
            _, folder, level = self.levels.pop()
            merged.append(folder)
            entries = entries.unionByName(level)
            size *= 2
        folder = new_folder(self.spark, "suffix-array")
        self.levels.append((size, folder, store(entries.sortWithinPartitions("key", "block"), "", folder)))
        for old in merged:
            remove_folder(self.spark, old)

    def close(self) -> None:
        """Remove the levels' files."""
        while self.levels:
            remove_folder(self.spark, self.levels.pop()[1])


def _spans(data: bytes, places: np.ndarray, length: int, whole_characters: bool) -> list[tuple[int, int]]:
    """The runs of bytes that repeated stretches cover; on request without parts of characters."""
    places = np.sort(places)
    start = places >> _SPAN_BITS
    end = np.maximum.accumulate(start + (places & ((1 << _SPAN_BITS) - 1)) - 1 + length)
    opens = np.flatnonzero(np.append(True, start[1:] > end[:-1]))
    runs = zip(start[opens].tolist(), end[np.append(opens[1:] - 1, len(end) - 1)].tolist())
    if not whole_characters:
        return list(runs)
    inside = lambda at: at < len(data) and data[at] & 0xC0 == 0x80
    out = []
    for low, high in runs:
        while inside(low):
            low += 1
        while inside(high):
            high -= 1
        out.append((low, high))
    return out


def _cut(length: int, keep: list[str], whole_characters: bool):
    """Texts without the bytes that their repeated stretches cover."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, places in zip(batch["text"], batch["places"]):
                data = (text or "").encode("utf-8", "replace")
                own = [] if places is None or not len(places) else _spans(data, places, length, whole_characters)
                edges = [0, *(at for span in own for at in span), len(data)]
                sizes.append(len(data))
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if own else data)
                spans.append([{"start": a, "end": b} for a, b in own])
            yield batch[keep].assign(n_bytes=sizes, spans=spans, kept=kept)
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100,
                   anchor_bytes: int = 32, batches: int = 2, buckets: int | None = None,
                   keep: list[str] | None = None, whole_characters: bool = False) -> DataFrame:
    """Each document without the passages of ``length`` bytes or more that occurred earlier.

    Returns the columns in ``keep`` (``id_col`` by default), ``n_bytes``, ``spans`` (start and end of each removed run of bytes)
    and ``kept`` (the remaining bytes). "Earlier" means in a document with a smaller id, or
    further ahead in the same one. Ids are whole numbers; ``length`` is at most 255.
    ``batches`` is the number of steps in which the index grows; the result is the same.
    With ``whole_characters`` a character that is only partly covered stays.
    """
    spark = docs.sparkSession
    table = f"passages_{uuid.uuid4().hex}"
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keep = keep or [id_col]
    names = [f"kept{k}" for k in range(len(keep))]
    (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                 F.col(text_col).cast("string").alias("text"),
                 *[F.col(c).alias(n) for c, n in zip(keep, names)])
     .withColumn("row", F.monotonically_increasing_id())
     .write.bucketBy(buckets, "row").option("compression", "zstd")
     .option("path", new_folder(spark, "passages")).saveAsTable(table))
    when_done(lambda: spark.sql(f"DROP TABLE IF EXISTS {table}"))
    texts = spark.table(table)
    long_enough = texts.where(F.octet_length("text") >= length)

    marks = [n / batches for n in range(1, batches)]
    cuts = texts.agg(F.percentile_approx("doc", F.array(*map(F.lit, marks)), 1000)).first()[0] if marks else None
    edges = [None, *sorted(set(cuts or [])), None]
    index, found = LevelledIndex(spark), []
    for low, high in zip(edges[:-1], edges[1:]):
        batch = long_enough
        batch = batch if low is None else batch.where(F.col("doc") > low)
        batch = batch if high is None else batch.where(F.col("doc") <= high)
        entries = batch.select("doc", "row", "text").mapInPandas(_entries(anchor_bytes, length), ENTRY)
        result = index.scan(entries)
        folder = new_folder(spark, "judged-passages")
        if high is not None:
            result = store(result, "", folder)
            is_new = F.lit(True) if low is None else F.col("doc") > low
            index.add(result.where((F.col("kind") != REPEATED) & is_new).drop("kind"))
        found.append(store(result.where(F.col("kind") != FIRST).select("doc", "row", "place", "kind"), "passages"))
        remove_folder(spark, folder)
    index.close()

    repeated = []
    for k in (length - 7, length):
        of_kind = lambda kind: [part.where(F.col("kind") == kind) for part in found]
        repeated += of_kind(REPEATED)
        partial = _union(of_kind(PARTIAL)).groupBy("row").agg(F.collect_set("place").alias("stretches"))
        entries = (long_enough.join(partial.hint("shuffle_hash"), "row")
                   .select("doc", "row", "text", "stretches").mapInPandas(_entries(k, length), ENTRY))
        found = [store(judged(entries).where(F.col("kind") != FIRST).select("doc", "row", "place", "kind"), "passages")]
    repeated += [part.where(F.col("kind") == REPEATED) for part in found]
    places = _union(repeated).groupBy("row").agg(F.collect_list("place").alias("places"))
    kinds = [f"{n} {docs.schema[c].dataType.simpleString()}" for c, n in zip(keep, names)]
    return (texts.join(places.hint("shuffle_hash"), "row", "left").select(*names, "text", "places")
            .mapInPandas(_cut(length, names, whole_characters), ", ".join(
                [*kinds, "n_bytes long", "spans array<struct<start: long, end: long>>", "kept binary"]))
            .withColumnsRenamed(dict(zip(names, keep))))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole
