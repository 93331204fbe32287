"""Operators over whole corpora against brute force, on small made-up documents with odd rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from marketlake.llm import mixing, packing, simhash, suffixes, vectors
from marketlake.llm.common import run_stages
from marketlake.llm.components import connected_components
from marketlake.workspace import shared_dir

SCHEMA = "doc_id long, text string, source string, mark string, spans string"


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, shared passages, periodic and very long texts, nulls, and columns with clashing names."""
    random = np.random.default_rng(3)
    words = np.array(["".join(random.choice(list("abcdeüñ"), 5)) for _ in range(900)])
    texts = [" ".join(random.choice(words, n)) for n in random.integers(1, 250, 60)]
    passage = " ".join(random.choice(words, 60))
    texts += [texts[7]] * 5 + [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(6)]
    texts += ["ab, " * 300, "x" * 199, "x" * 200, "x" * 201, None, "", "  ", texts[40] + "\n\n tail  ", " ".join(random.choice(words, 20_000))]
    data = [(i, t, f"s{i % 3}" if i % 7 else None, "m", "s") for i, t in enumerate(texts)]
    data += [data[3], data[3], (None, texts[5], "s1", None, None), (None, None, None, None, None)]
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_all_operators_take_an_empty_table(empty):
    assert simhash.near_duplicates(empty).count() == 0
    assert simhash.keep_one_of_each(empty).count() == 0
    assert mixing.take_mix(empty).count() == 0
    assert suffixes.without_repeats(empty).count() == 0
    assert packing.pack(empty, packing.byte_tokenizer()).count() == 0


def check_repeats(docs):
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    times = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    want = Counter()
    for doc, t in texts:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - 199):
            if times[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[doc, bytes(np.frombuffer(t, np.uint8)[~gone])] += 1
    found = suffixes.remove_repeats(docs).collect()
    assert Counter((r.doc.doc_id, bytes(r.kept)) for r in found) == want


def test_repeated_passages_match_brute_force(docs):
    check_repeats(docs)
    assert suffixes.without_repeats(docs).columns == docs.columns


def test_repeats_among_many_near_copies_match_brute_force(spark, docs, monkeypatch):
    random = np.random.default_rng(8)
    passage = random.choice(list("abcdefgh "), 420)
    copies = []
    for i in range(600):
        copy = passage.copy()
        copy[random.integers(0, 420, i % 4)] = "Z"
        copies.append((1000 + i, "".join(copy[random.integers(0, 60) :]) + str(i)))
    copies += [(2000 + i, " " * int(n)) for i, n in enumerate(random.integers(150, 5000, 20))]
    monkeypatch.setattr(suffixes, "SORTED_BYTES", 3000)
    check_repeats(docs.select("doc_id", "text").union(spark.createDataFrame(copies, "doc_id long, text string")))


def test_finer_groups_of_near_copies_are_small():
    random = np.random.default_rng(9)
    passage = random.integers(97, 123, 368).astype(np.uint8)
    segments = set()
    for _ in range(3000):
        copy = passage.copy()
        copy[random.integers(0, 368, 3)] = random.integers(65, 91, 3)
        text = copy.tobytes()
        segments |= {(int(h), text[a : a + n + 199]) for h, a, n in zip(*suffixes.segment_starts(text), strict=True)}
    whole = Counter(h for h, _ in segments).most_common(1)[0]
    finer = defaultdict(set)
    for h, segment in segments:
        if h == whole[0]:
            for key, a, n in zip(*suffixes.finer_starts(segment, 8), strict=True):
                finer[int(key)].add(segment[a : a + n + 199])
    assert max(map(len, finer.values())) < whole[1] / 10


def test_every_near_fingerprint_is_linked(spark):
    random = np.random.default_rng(4)
    centres = random.integers(-(2**63), 2**63 - 1, 300)
    prints = list(centres)
    for p in centres[:200]:
        for _ in range(3):
            for bit in random.choice(64, random.integers(1, 5), replace=False):
                p ^= np.array(1 << int(bit), np.uint64).view(np.int64)
            prints.append(p)
    prints = np.unique(np.array(prints, dtype=np.int64))

    def groups(links):
        root = {int(p): int(p) for p in prints}

        def top(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return {p: top(p) for p in root}

    near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 3
    want = groups([(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near), strict=True) if i < j])
    table = spark.createDataFrame([(int(p),) for p in prints], "print long")
    for most_rows in (20_000, 2):  # the second splits every shared cell
        links = simhash.near_links(table, most_rows)
        assert groups([tuple(r) for r in links.collect()]) == want
    found = {r.node: r.component for r in connected_components(simhash.near_links(table)).collect()}
    assert found == {p: g for p, g in want.items() if p in found}
    assert set(found) == {p for p, g in want.items() if list(want.values()).count(g) > 1}


def test_no_large_cell_is_compared_whole(spark, monkeypatch):
    # all fingerprints one or two bits from the same one
    flips = np.unique([1 << i | 1 << j for i in range(40) for j in range(40)])
    table = spark.createDataFrame([(int(p),) for p in flips ^ 0x123456789ABCDEF], "print long")
    dealt, by_cell = [], simhash._by_cell
    monkeypatch.setattr(simhash, "_by_cell", lambda cells: dealt.append(cells) or by_cell(cells))
    links = simhash.near_links(table, 100)
    assert dealt[-1].groupBy("cell").count().agg({"count": "max"}).first()[0] <= 100
    groups = connected_components(links)
    assert groups.count() == len(flips) and groups.select("component").distinct().count() == 1


def test_fingerprints_follow_their_definition(docs):
    from xxhash import xxh64_intdigest

    for r in simhash.near_duplicates(docs).join(docs.where("doc_id < 70"), "doc_id").collect():
        words = (r.text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))
        assert r.fingerprint == f"{bits:016x}"


def test_groups_match_brute_force(docs):
    rows = simhash.near_duplicates(docs).collect()
    prints = [int(r.fingerprint, 16) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in set(group)}
    assert [r.component_id for r in rows] == [smallest[g] for g in group]
    assert len(set(group)) < len(rows) - 5


def test_one_copy_stays(docs):
    kept = [r.doc_id for r in simhash.keep_one_of_each(docs).collect()]
    assert 7 in kept and not set(range(60, 65)) & set(kept)
    assert kept.count(3) == 1 and kept.count(None) == 2


def test_mix_meets_targets(docs):
    found = mixing.mix_sources(docs).collect()
    assert len(found) == docs.count()
    taken, target = defaultdict(int), {}
    for r in found:
        assert 0 <= r.taken <= 3 * r.size and sum(r.copies) == r.taken
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    for size, words in taken.items():
        assert abs(words - target[size]) <= max(64, 0.02 * target[size])
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter(map(str, again)) == Counter(map(str, found))
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg({"doc_id": "count"}).first()[0] > 0
    words = mixed.select(mixing.word_count(mixed.text).alias("n")).agg({"n": "sum"}).first()[0]
    assert words == sum(r.taken for r in found)


def test_targets_share_out_all_words(docs):
    found = dict({(r.source_size, r.target) for r in mixing.mix_sources(docs).collect()})
    sizes = defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += len((r.text or "").encode().split())
    weight = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while free:
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in over} if over else share
        rest -= sum(3 * sizes[s] for s in over)
        free = free - over if over else set()
    assert found == pytest.approx({sizes[s]: target[s] for s in sizes})


def test_stages_take_any_column_names(spark, docs):
    for c in ("kept_id", "extra col", "a.b", "a`b"):
        docs = docs.withColumn(c, docs.source)
    for stage in (simhash.keep_one_of_each, suffixes.without_repeats, mixing.take_mix):
        found = stage(docs)
        assert found.columns == docs.columns and found.count() > 40
    assert packing.pack(docs, packing.byte_tokenizer()).count() > 60


def test_every_stretch_of_the_mix_has_the_target_shares(spark):
    data = [(i, f"w{i} " * 40, "abc"[i % 3], None, None) for i in range(1500)]
    order = [(r.doc_id, r.source) for r in mixing.take_mix(spark.createDataFrame(data, SCHEMA).repartition(3)).collect()]
    whole = Counter(source for _, source in order)
    for start in range(0, len(order) - 150, 50):
        stretch = Counter(source for _, source in order[start : start + 150])
        assert all(abs(stretch[s] / 150 - n / len(order)) < 0.06 for s, n in whole.items())
    last = {}
    for place, (doc, _) in enumerate(order):
        assert place - last.get(doc, -len(order)) > 500
        last[doc] = place
    assert len(last) < len(order)


def test_token_ids_equal_those_of_the_tokenizer_file():
    from tokenizers import Tokenizer

    path = packing.byte_tokenizer()
    whole = Tokenizer.from_file(path)
    odd = ["", " ", "\n\n a  b\t", "it's 12.5\u00a0% 中文 e\u0301!", "a <|endoftext|> b", "é" * 5000, " " * 1_100_000 + "x"]
    for text in odd:
        assert packing.token_ids(text, path).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_packing_holds_every_token_once(docs):
    from tokenizers import Tokenizer

    path = packing.byte_tokenizer()
    whole = Tokenizer.from_file(path)
    pieces = packing.pack(docs.where("doc_id <> 3"), path).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for r in docs.where("doc_id <> 3").collect():
        ids, at = np.array([*whole.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for p in sorted(by_doc[r.doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    padding = 0
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in parts])
        assert [p.offset for p in parts] == [0, *ends[:-1]] and ends[-1] <= 2048
        padding += 0 if ends[-1] & (ends[-1] - 1) == 0 else 2048 - ends[-1]
    assert padding < 0.02 * sum(p.length for p in pieces)


def test_chosen_ends_cost_least():
    random = np.random.default_rng(5)
    for _ in range(20):
        ends = np.unique(np.append(random.integers(1, 60, 25), 60))
        ends = np.unique(np.append(ends, np.arange(7, 60, 7)))
        penalty = random.integers(0, 4, len(ends)).astype(float)
        longest, price = 16, dict(zip(ends.tolist(), penalty.tolist(), strict=True))

        def cost(begin: int, end: int) -> float:
            size = end - begin
            unpadded = size & (size - 1) == 0 and end >= 60 - longest  # a power of two, where the tokens run out
            return price[end] + (0 if unpadded else longest - size)

        best = {0: 0.0}
        for e in price:
            best[e] = min(best[b] + cost(b, e) for b in best if 0 < e - b <= longest)
        chosen = packing.choose_ends(ends, penalty, longest)
        assert chosen[-1] == 60 and sum(cost(b, e) for b, e in zip([0, *chosen], chosen, strict=False)) == best[60]


def test_best_candidates_keep_ties_by_id():
    best = vectors.TopK(2, 2, np.int64)
    best.add(np.array([0, 0, 0, 1]), np.array([9, 4, 7, 1]), np.array([5, 5, 6, 2]))
    best.add(np.array([0]), np.array([3]), np.array([5]))
    assert best.id.tolist() == [7, 3, 1] and best.least.tolist() == [5, -np.inf]


def test_tokenizer_folder_comes_from_the_environment():
    assert packing.byte_tokenizer().startswith(os.environ["TOKENIZER_DIR"])


def test_stages_leave_only_the_last_result(spark, docs):
    def folders():
        return set(os.listdir(shared_dir(spark).removeprefix("file:")))

    before = folders()
    stages = [("near", simhash.keep_one_of_each), ("passages", suffixes.without_repeats), ("mix", mixing.take_mix)]
    found = run_stages(docs, stages)
    assert [name.split("-")[0] for name in folders() - before] == ["mix"]
    assert found.columns == docs.columns and found.count() > 0
