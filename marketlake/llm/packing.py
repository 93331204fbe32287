"""Order-preserving packing of tokenised documents into fixed-length sequences.

The token stream keeps the order of the documents. Dynamic programming chooses where sequences
end: at the end of a document for free, at the end of a sentence for a small penalty, elsewhere
for a larger one. It minimises padding plus penalties. The best earlier end within one sequence
length comes from a monotone queue, so each possible end costs constant time.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from marketlake.llm.common import documents

END_OF_DOCUMENT = 1
SENTENCE_PENALTY = 2.0
INSIDE_PENALTY = 6.0
# What byte-level tokenizers take apart before they join bytes: contractions, letters, digits, marks, white space.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# Bytes that their own Latin-1 character stands for in the tokenizer's file; the others have characters from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
# Within a long sentence, a sequence may end after every so many tokens.
STRIDE = 64
# Tokens that are planned together; all but the last sequence of a plan are final.
PLANNED_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@cache
def tokenizer(path: str):
    """The byte-level tokenizer of a JSON file in a fast and a robust form, and which ids can end a sentence."""
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    robust = Tokenizer.from_file(path)
    special = {token.content: i for i, token in robust.get_added_tokens_decoder().items()}
    hidden = [b for b in range(256) if b not in VISIBLE]
    byte = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in robust.get_vocab().items() if token not in special}
    ends = np.zeros(robust.get_vocab_size() + 1, dtype=bool)
    ends[[i for token, i in ranks.items() if token[-1:] in b".!?\n"]] = True
    return Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special), robust, ends


def token_ids(text: str, path: str) -> np.ndarray:
    """Token ids of a whole text."""
    fast, robust, _ = tokenizer(path)
    try:
        return fast.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # it can't look past about a million blanks in a row
        return np.array(robust.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def choose_ends(ends: np.ndarray, penalty: np.ndarray, longest: int = 2048) -> list[int]:
    """The ends of sequences that cover the tokens up to ``ends[-1]`` at the least cost.

    ``ends`` are the possible ends in ascending order, at most ``longest`` apart, and ``penalty``
    what each costs. A sequence costs its padding up to ``longest``; one as long as a power of two
    needs none, which is used where the tokens run out.
    """
    points = np.concatenate([[0], ends])
    exact: dict[int, list[int]] = {}
    tail = int(np.searchsorted(points, points[-1] - longest))
    size = 1
    while size < longest:
        at = np.searchsorted(points, points[tail:] - size)
        for j in np.flatnonzero(points[at] == points[tail:] - size).tolist():
            exact.setdefault(tail + j, []).append(int(at[j]))
        size *= 2
    place = points.tolist()
    cost, back = [0.0] * len(place), [0] * len(place)
    queue = deque([(0.0, 0)])  # cost plus place of earlier ends, ascending
    extra = [0.0, *penalty.tolist()]
    for j in range(1, len(place)):
        here = place[j]
        while place[queue[0][1]] < here - longest:
            queue.popleft()
        best, i = queue[0]
        best += longest - here
        for e in exact.get(j, ()):
            if cost[e] < best:
                best, i = cost[e], e
        cost[j], back[j] = best + extra[j], i
        key = cost[j] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    chosen, j = [], len(place) - 1
    while j:
        chosen.append(place[j])
        j = back[j]
    return chosen[::-1]


def possible_ends(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, with their penalties."""
    penalty = np.full(len(ids) + 1, np.inf)
    penalty[STRIDE::STRIDE] = INSIDE_PENALTY
    penalty[np.flatnonzero(sentence_ends[ids]) + 1] = SENTENCE_PENALTY
    penalty[document_ends] = 0
    penalty[0] = np.inf
    ends = np.flatnonzero(np.isfinite(penalty))
    return ends, penalty[ends]


def pack(docs: DataFrame, tokenizer_path: str, longest: int = 2048) -> DataFrame:
    """Pack the documents of each partition, in their order, into sequences of at most ``longest`` tokens.

    Takes ``doc_id`` and ``text`` (null counts as empty); each document gets an end token. Returns
    one row per piece of a document: its ``start`` and ``length`` in the document's
    ``doc_tokens`` ids, their checksum, and its place: ``sequence_id`` and ``offset``. Every token
    is in exactly one piece. Rows that repeat an id are packed as documents of their own. The
    ids of sequences depend on the partitions, so read ``docs`` from a stored table.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sentence_ends = tokenizer(tokenizer_path)[2]
        sequence = TaskContext.get().partitionId() << 32
        waiting: list[tuple[int | None, int, int, np.ndarray]] = []  # id, start, tokens of the document, ids

        def flush(final: bool) -> pa.RecordBatch:
            nonlocal waiting, sequence
            ids = np.concatenate([w[3] for w in waiting])
            borders = np.cumsum([len(w[3]) for w in waiting])
            whole = [w[1] + len(w[3]) == w[2] for w in waiting]
            chosen = choose_ends(*possible_ends(ids, borders[whole], sentence_ends), longest)
            if not final and len(chosen) > 1:
                chosen.pop()
            rows, rest, first, cut = [], [], 0, 0
            at = 0  # the next sequence end
            for (doc, start, total, own), border in zip(waiting, borders.tolist(), strict=True):
                first = border - len(own)
                while first < border and at < len(chosen):
                    last = min(border, chosen[at])
                    begin = start + first - (border - len(own))
                    rows.append((doc, begin, last - first, crc32(ids[first:last].astype("<u4").tobytes()), total, sequence, first - cut))
                    first = last
                    if last == chosen[at]:
                        cut, at, sequence = last, at + 1, sequence + 1
                if first < border:
                    rest.append((doc, start + first - (border - len(own)), total, ids[first:border]))
            waiting = rest
            columns = list(zip(*rows, strict=True))
            names = [c.split()[0] for c in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        held = 0
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = np.append(token_ids(text.as_py() or "", tokenizer_path), np.uint32(END_OF_DOCUMENT))
                for start in range(0, len(ids), PLANNED_TOKENS):
                    part = ids[start : start + PLANNED_TOKENS]
                    waiting.append((doc.as_py(), start, len(ids), part))
                    held += len(part)
                    if held >= PLANNED_TOKENS:
                        yield flush(final=False)
                        held = sum(len(w[3]) for w in waiting)
        if waiting:
            yield flush(final=True)

    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(plan, PIECES)


def pack_documents(spark: SparkSession, table_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents; the tokenizer comes from ``tokenizer_dir`` or the folder in ``TOKENIZER_DIR``."""
    return pack(documents(spark, table_dir), byte_tokenizer(tokenizer_dir))


def byte_tokenizer(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
