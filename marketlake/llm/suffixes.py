"""Removal of passages that occur more than once, by suffix arrays.

A passage of ``LENGTH`` bytes belongs to the smallest hash among its groups of ``GRAM`` bytes.
Equal passages have the same one, wherever they stand. So each text falls into segments, runs of
passages with the same smallest hash, and only segments whose hash is chosen at two places can
hold a repeat. Each different segment of these is sorted once, with the number of its places.
Where very many different segments share a hash, as near copies of one passage do, they are cut
further, into runs of passages with the same bytes around that group.

The suffix arrays are built in two stages: suffixes smaller than their successors are sorted
directly, and scans over the buckets of first bytes bring the others into order. Common prefixes
of neighbours then show which passages are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.llm.common import columns_of, documents, land

LENGTH = 200
GRAM = 32
WIDTH = LENGTH - GRAM + 1  # groups in a passage
BASE = 0x9E3779B97F4A7C15
# Bytes of segments that are sorted together; a larger group of one hash is cut further.
SORTED_BYTES = 1 << 20
# How many bytes fewer than a passage has, plus one, must be equal after each further cut.
CUTS = (32, 8, 1)
# Two hashes that tell rows apart.
MARKS = ["mark", "second_mark"]

_powers = np.ones((2, 1), dtype=np.uint64)


def _base_powers(n: int) -> np.ndarray:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        factors = np.empty((2, 2 * n), dtype=np.uint64)
        factors[0], factors[1] = BASE, pow(BASE, -1, 1 << 64)
        factors[:, 0] = 1
        _powers = np.multiply.accumulate(factors, axis=1)
    return _powers


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` values in a row."""
    padded = np.resize(values, -(-len(values) // width) * width)
    padded[len(values) :] = values[-1]
    rows = padded.reshape(-1, width)
    ahead = pick.accumulate(rows, axis=1).ravel()
    behind = pick.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    full = len(values) - width + 1
    return pick(behind[:full], ahead[width - 1 : width - 1 + full])


def window_hashes(text: bytes, width: int) -> np.ndarray:
    """The hash of each ``width`` bytes in a row."""
    b = np.frombuffer(text, dtype=np.uint8)
    up, down = _base_powers(len(b) + 1)
    sums = np.zeros(len(b) + 1, dtype=np.uint64)
    np.cumsum((b + np.uint64(1)) * up[: len(b)], out=sums[1:])
    hashes = (sums[width:] - sums[:-width]) * down[: len(b) - width + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def smallest_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each group of ``GRAM`` bytes, and the smallest one of each passage; empty for short texts."""
    if len(text) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    grams = window_hashes(text, GRAM)
    return grams, _sliding(np.minimum, grams, WIDTH)


def chosen_hashes(text: bytes) -> np.ndarray:
    """The hash of each group that is the smallest of some passage, once for each place of the group."""
    grams, least = smallest_hashes(text)
    if not len(least):
        return least.view(np.int64)
    edge = np.zeros(WIDTH - 1, dtype=np.uint64)
    highest = _sliding(np.maximum, np.concatenate([edge, least, edge]), WIDTH)  # of the passages around a group
    return grams[grams == highest].view(np.int64)


def equal_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal keys; runs are cut after ``WIDTH`` keys."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    count = np.diff(np.append(first, len(keys)))
    parts = -(-count // WIDTH)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(first, parts) + within * WIDTH
    return first, np.diff(np.append(first, len(keys)))


def segment_starts(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments of a text: smallest hash, first passage start and number of passages."""
    least = smallest_hashes(text)[1].view(np.int64)
    first, count = equal_runs(least)
    return least[first], first, count


def finer_starts(segment: bytes, cut: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A segment's runs of passages with the same core: hash of the core, first passage start and number of passages.

    A passage's core has ``cut`` - 1 bytes less. Where it starts depends on the place of the smallest
    hash in the passage, so that neighbouring passages share it and equal ones have the same.
    """
    grams, least = smallest_hashes(segment)
    start = np.arange(len(least))
    chosen = np.flatnonzero(grams == least[0])
    core = start + (chosen[np.searchsorted(chosen, start)] - start) % cut
    keys = window_hashes(segment, LENGTH - cut + 1)[core].view(np.int64)
    first, count = equal_runs(keys)
    return keys[first], first, count


def sort_suffixes(text: bytes, begins: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The first ``counts`` suffixes of each segment ``begins``..``ends`` in the order of their first ``LENGTH`` bytes."""
    b = np.frombuffer(text, dtype=np.uint8)
    place = np.arange(len(b))
    rises = np.zeros(len(b), dtype=np.int8)
    rises[:-1] = np.sign(b[1:].astype(np.int16) - b[:-1])
    rises[ends - 1] = -1  # the end of a segment is smaller than any byte
    told = np.minimum.accumulate(np.where(rises != 0, place, len(b))[::-1])[::-1]
    smaller = rises[told] > 0  # than its successor

    # a suffix is brought into order by its successor, so each segment goes on to a directly sorted one
    following = np.minimum.accumulate(np.where(smaller, place, len(b))[::-1])[::-1]
    stops = np.minimum(following[begins + counts - 1], ends)
    used = np.zeros(len(b) + 1, dtype=np.int32)
    np.add.at(used, begins, 1)
    np.add.at(used, np.minimum(stops + 1, ends), -1)
    used = np.cumsum(used[:-1]) > 0
    direct = np.array(sorted(np.flatnonzero(used & smaller).tolist(), key=lambda i: text[i : i + LENGTH]), dtype=np.int64)
    direct_bucket = np.searchsorted(b[direct], np.arange(257))
    induced = used & ~smaller
    opening = np.zeros(len(b) + 1, dtype=bool)
    opening[begins] = True

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]

    def bring(after: np.ndarray) -> np.ndarray:
        """The suffixes before those of ``after`` that are ordered by them."""
        before = after[~opening[after]] - 1
        return before[induced[before]]

    def put(before: np.ndarray) -> None:
        first = b[before]
        order = np.argsort(first, kind="stable")
        cuts = np.flatnonzero(np.diff(first[order])) + 1
        for part in np.split(before[order], cuts):
            if len(part):
                waiting[b[part[0]]].append(part)

    last = ends[stops == ends] - 1
    put(last[induced[last]])
    out = []
    for byte in range(256):
        fronts = [np.concatenate(waiting[byte])] if waiting[byte] else []
        while fronts and len(fronts[-1]):
            before = bring(fronts[-1])
            fronts.append(before[b[before] == byte])
        bucket = np.concatenate([*fronts, direct[direct_bucket[byte] : direct_bucket[byte + 1]]]).astype(np.int64)
        if len(bucket):
            before = bring(bucket)
            put(before[b[before] > byte])
            out.append(bucket)
    order = np.concatenate(out) if out else np.empty(0, np.int64)
    wanted = np.zeros(len(b) + 1, dtype=np.int32)
    np.add.at(wanted, begins, 1)
    np.add.at(wanted, begins + counts, -1)
    return order[np.cumsum(wanted[:-1])[order] > 0]


def common_prefixes(text: bytes, order: np.ndarray) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, up to ``LENGTH`` bytes, in steps of eight."""
    b = np.frombuffer(text + bytes(8), dtype=np.uint8)
    words = np.zeros(len(text) + 1, dtype=np.uint64)
    for i in range(8):
        words |= b[i : i + len(words)].astype(np.uint64) << np.uint64(8 * i)
    out = np.zeros(len(order), dtype=np.int64)
    same = np.arange(1, len(order))
    for depth in range(0, LENGTH, 8):
        same = same[words[order[same] + depth] == words[order[same - 1] + depth]]
        out[same] = depth + 8
    return out


def repeated_passages(segments: list[bytes], places: np.ndarray) -> list[np.ndarray]:
    """For each segment, which of its passages start at more than one place."""
    ends = np.cumsum([len(s) for s in segments])
    begins = np.concatenate([[0], ends[:-1]])
    counts = ends - begins - LENGTH + 1
    text = b"".join(segments)
    order = sort_suffixes(text, begins, ends, counts)
    own = places[np.searchsorted(ends, order, side="right")]
    first = np.flatnonzero(common_prefixes(text, order) < LENGTH)
    total = np.add.reduceat(own, first) if len(first) else own
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order] = np.repeat(total > 1, np.diff(np.append(first, len(order))))
    return [repeated[a : a + n] for a, n in zip(begins.tolist(), counts.tolist(), strict=True)]


def flag_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [chosen_hashes(t.as_py()) for t in batch.column(0)]
        least, times = np.unique(np.concatenate([*found, np.empty(0, np.int64)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(least), pa.array(times)], ["least", "times"])


def content_hashes(text: bytes, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each segment."""
    from xxhash import xxh3_64_intdigest

    ends = (first + count + LENGTH - 1).tolist()
    return np.array([xxh3_64_intdigest(text[a:z]) for a, z in zip(first.tolist(), ends, strict=True)], dtype=np.uint64).view(np.int64)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns: list[list[np.ndarray]] = [[] for _ in range(5)]
        for row, text in enumerate(batch.column("bytes")):
            text = text.as_py()
            least, first, count = segment_starts(text)
            for column, values in zip(columns, (np.full(len(first), row), least, content_hashes(text, first, count), first, count), strict=True):
                column.append(values)
        row, *found = [pa.array(np.concatenate([*c, np.empty(0, np.int64)]).astype(np.int64)) for c in columns]
        yield pa.RecordBatch.from_arrays([*(batch.column(m).take(row) for m in MARKS), *found], [*MARKS, "least", "content", "first", "passages"])


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py()
            for s in wanted.as_py():
                rows.append((s["least"], s["content"], s["places"], text[s["first"] : s["first"] + s["passages"] + LENGTH - 1]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["least", "content", "places", "segment"])


def _cut_finer(cut: int):
    """Cut segments into runs of passages with the same core; ``whole`` names the segment that a run is from."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for least, content, places, segment in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                keys, first, count = finer_starts(segment, cut)
                found = zip(keys.tolist(), content_hashes(segment, first, count).tolist(), first.tolist(), count.tolist(), strict=True)
                rows += [(least, content, a, key, own, places, segment[a : a + n + LENGTH - 1]) for key, own, a, n in found]
            if rows:
                names = ["whole_least", "whole_content", "first", "least", "content", "places", "segment"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)

    return pieces


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort segments, which arrive in the order of their smallest hash, in groups of whole hashes."""
    held: list[tuple[int, int, int, bytes]] = []
    size = 0

    def flush() -> pa.RecordBatch:
        flags = repeated_passages([h[3] for h in held], np.array([h[2] for h in held]))
        rows = [(h[0], h[1], a, z + LENGTH - 1) for h, f in zip(held, flags, strict=True) for a, z in zip(*map(np.ndarray.tolist, flag_runs(f)), strict=True)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["least", "content", "begin", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if held and row[:2] == held[-1][:2]:
                continue  # cut out of another row with the same text
            if size > SORTED_BYTES and row[0] != held[-1][0]:
                yield flush()
                held, size = [], 0
            held.append(row)
            size += len(row[3])
    if held:
        yield flush()


def repeats_in(segments: DataFrame, cuts: tuple[int, ...] = CUTS) -> DataFrame:
    """The repeated runs of bytes, ``begin`` to ``end``, in each segment, named by ``least`` and ``content``.

    Takes these two, ``places`` and the ``segment`` itself. Segments with the same ``least`` are
    sorted together, if they are few; more are cut finer by each of ``cuts`` in turn. After the
    last one, only equal passages are left together.
    """
    found = "least long, content long, begin long, end long"
    large = segments.groupBy("least").agg(F.sum(F.length("segment")).alias("size")).where(F.col("size") > SORTED_BYTES)
    large = land(large.select("least"), "large-groups") if cuts else None
    divided = large is not None and not large.isEmpty()
    small = segments.join(large, "least", "left_anti").select(segments.columns) if divided else segments
    repeats = land(small.repartition("least").sortWithinPartitions("least", "content").mapInArrow(_find_repeats, found), "repeats")
    if not divided:
        return repeats
    schema = "whole_least long, whole_content long, first long, least long, content long, places long, segment binary"
    pieces = segments.join(large, "least", "left_semi").select(segments.columns).mapInArrow(_cut_finer(cuts[0]), schema)
    pieces = land(pieces, "pieces")
    different = pieces.groupBy("least", "content").agg(F.sum("places").alias("places"), F.first("segment").alias("segment"))
    inner = pieces.drop("places", "segment").join(repeats_in(land(different, "different-pieces"), cuts[1:]), ["least", "content"])
    return repeats.union(inner.select("whole_least", "whole_content", F.col("first") + F.col("begin"), F.col("first") + F.col("end")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """For each text with repeated passages, its ``MARKS`` and the ``spans`` of bytes that they cover (may overlap).

    ``docs`` has ``MARKS``, which tell rows apart, and ``bytes``. Rows with the same marks hold the
    same text; each counts as a place of its own.
    """
    texts = docs.where(F.length("bytes") >= LENGTH)
    hashes = texts.select("bytes").mapInArrow(_hashes, "least long, times long")
    shared = land(hashes.groupBy("least").agg(F.sum("times").alias("times")).where("times > 1").select("least"), "hashes")
    schema = "mark long, second_mark long, least long, content long, first long, passages long"
    segments = texts.select(*MARKS, "bytes").mapInArrow(_segments, schema)
    segments = land(segments.join(shared, "least"), "segments")
    different = segments.groupBy("least", "content").agg(
        F.count("*").alias("places"), F.min(F.struct(*MARKS, "first", "passages")).alias("one")
    )
    wanted = different.groupBy(*[F.col(f"one.{m}") for m in MARKS]).agg(
        F.collect_list(F.struct("least", "content", "places", "one.first", "one.passages")).alias("wanted")
    )
    held = texts.select(*MARKS, "bytes").join(wanted.hint("shuffle_hash"), MARKS).select("bytes", "wanted")
    held = land(held.mapInArrow(_cut_out, "least long, content long, places long, segment binary"), "different-segments")
    spans = segments.join(repeats_in(held), ["least", "content"])
    span = F.struct((F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end"))
    return spans.groupBy(*MARKS).agg(F.collect_set(span).alias("spans"))


def _trim(columns: int):
    """Replace the last two columns, bytes and spans, by the kept bytes and the merged spans."""

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, merged = [], []
            for text, spans in zip(batch.column(columns), batch.column(columns + 1), strict=True):
                text, runs = text.as_py(), []
                for begin, end in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                    if runs and begin <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"begin": begin, "end": end})
                borders = [0, *(x for r in runs for x in (r["begin"], r["end"])), len(text)]
                kept.append(b"".join(text[a:z] for a, z in zip(borders[::2], borders[1::2], strict=True)))
                merged.append(runs)
            span = pa.struct([("begin", pa.int64()), ("end", pa.int64())])
            arrays = [*batch.columns[:columns], pa.array(kept, pa.binary()), pa.array(merged, pa.list_(span))]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:columns], "kept", "spans"])

    return trim


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``doc``, with the ``kept`` bytes of its text and the removed ``spans``.

    Takes ``doc_id`` and ``text`` among any other columns. A byte goes if it is in a passage of
    ``LENGTH`` bytes that also starts anywhere else, in the same text or another. Null counts as
    empty. All copies of a passage go, also those in repeated rows.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    marks = [F.xxhash64("doc_id", "text").alias(MARKS[0]), F.xxhash64("text", "doc_id").alias(MARKS[1])]
    rows = docs.select(F.struct(*columns_of(docs, "text")).alias("doc"), *marks, text.alias("bytes"))
    spans = repeated_spans(rows.select(*MARKS, "bytes"))
    joined = rows.join(spans.hint("shuffle_hash"), MARKS, "left").select("doc", "bytes", "spans")
    spans = T.ArrayType(T.StructType().add("begin", "long").add("end", "long"))
    return joined.mapInArrow(_trim(1), T.StructType([joined.schema["doc"]]).add("kept", "binary").add("spans", spans))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from the texts; characters that a cut divides go, too."""

    @F.udf("string", useArrow=True)
    def decode(kept: bytes) -> str:
        return bytes(kept).decode("utf-8", "ignore")

    found = remove_repeats(docs)
    return found.select(*[decode("kept").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def trim_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every document."""
    found = remove_repeats(documents(spark, table_dir).select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(
        "doc.doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
