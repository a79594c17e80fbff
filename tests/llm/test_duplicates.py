"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import hashlib
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from typestats.llm.chunks import drop_repeated_passages
from typestats.llm.exact import drop_exact_copies, exact_groups
from typestats.llm.fingerprint import PIECE, combine, fingerprint
from typestats.llm.neardup import drop_near_copies, linked_rows, near_duplicates
from typestats.llm.passages import OPEN, _packed, pack_numbers, remove_repeated_passages, unpack_numbers


def _largest(ids):
    return max((i for i in ids if i is not None), default=None)


def _expected_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    return Counter(
        (i, _largest(ids), len(ids), i == _largest(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    )


def test_exact_groups(docs, no_docs, odd_rows):
    assert Counter(map(tuple, exact_groups(docs).collect())) == _expected_groups(odd_rows)
    assert exact_groups(no_docs).count() == 0


def test_equal_fingerprints_are_told_apart_by_their_bytes(docs, odd_rows):
    groups = exact_groups(docs, fingerprints=lambda text: F.length(text).cast("long") * 0, slice_rows=2)
    assert Counter(map(tuple, groups.collect())) == _expected_groups(odd_rows)


def test_fingerprints_combine():
    data = bytes(range(256)) * 30
    for cut in (0, 1, 1000, len(data)):
        assert combine(fingerprint(data[:cut]), fingerprint(data[cut:]), len(data) - cut) == fingerprint(data)


def test_long_texts_are_hashed_in_pieces():
    data = np.random.default_rng(3).bytes(2 * PIECE + 77)
    text = data + bytes(40 * PIECE)
    tracemalloc.start()
    whole = fingerprint(text)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 16 * PIECE
    value = 0
    for byte in data[: 3 * 1024]:
        value = (value * 1000003 + byte) % 2147483647
    assert fingerprint(data[: 3 * 1024])[0] == value
    assert whole == combine(fingerprint(data), (0, 0), 40 * PIECE)


def _joined(n, links):
    """For each row the first row that links lead to."""
    group = list(range(n))
    for a, b in links:
        old, new = max(group[a], group[b]), min(group[a], group[b])
        group = [new if g == old else g for g in group]
    return group


def test_comparing_rarest_shingles_loses_no_link():
    pick = np.random.default_rng(1)
    for _ in range(60):
        bases = [pick.choice(60, pick.integers(1, 30), replace=False) for _ in range(4)]
        sets = []
        for _ in range(12):
            numbers = bases[pick.integers(4)].copy()
            changed = pick.random(len(numbers)) < pick.choice([0, 0.05, 0.12, 0.3])
            numbers[changed] = pick.integers(60, 99, changed.sum())
            sets.append(np.unique(numbers).astype(np.uint64))
        for apart in (None, pick.integers(0, 2, 12)):
            for percent in (50, 80, 100):
                links = [
                    (a, b)
                    for a in range(12)
                    for b in range(a)
                    if (apart is None or apart[a] != apart[b])
                    and 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
                ]
                assert _joined(12, linked_rows(sets, apart, percent)) == _joined(12, links)


def _shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_duplicates(docs, no_docs, odd_rows):
    sets = [(r[0], _shingles(r[1], 4)) for r in odd_rows]
    component = {i: i for i, _ in sets}
    for _ in sets:  # as many passes as the longest chain can need
        for a, x in sets:
            for b, y in sets:
                if a is not None and b is not None and x and 100 * len(x & y) >= 80 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    expected = Counter((i, len(s), component[i]) for i, s in sets)
    found = near_duplicates(docs, shingle_words=4)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == expected
    assert near_duplicates(no_docs).count() == 0


def test_texts_that_share_a_doc_id(spark, no_docs, odd_rows):
    one, other = odd_rows[0][1], odd_rows[3][1]
    texts = [(1, one), (2, one + " end"), (2, ""), (2, None), (3, other), (4, other + " end"), (4, one), (5, None), (7, "a b"), (7, "a b")]
    rows = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts], no_docs.schema)
    found = Counter((r["doc_id"], r["component_id"]) for r in near_duplicates(rows).collect())
    assert found == Counter({(1, 1): 1, (2, 1): 3, (3, 1): 1, (4, 1): 2, (5, 5): 1, (7, 7): 2})
    exact = drop_exact_copies(rows)
    assert Counter(r["text"] or "" for r in exact.collect()) == Counter({t or "" for _, t in texts})
    assert max(r["doc_id"] for r in exact.where(F.col("text") == one).collect()) == 4
    near = [r["text"] for r in drop_near_copies(rows.where("text <> ''")).collect()]
    assert len(near) == 3 and sorted(t[:9] for t in near) == sorted([one[:9], other[:9], "a b"])


def test_dropping_copies_keeps_all_columns(docs):
    for kept in (drop_exact_copies(docs), drop_near_copies(docs)):
        assert kept.schema == docs.schema
        ids = {r["doc_id"] for r in kept.collect()}
        assert {4, 5, 12} <= ids and len(ids & {1, 2, 3}) <= 2


def _expected_removal(rows, length):
    texts = {(r[0], (r[1] or "").encode()) for r in rows}
    holders = {}
    for i, text in sorted((i, t) for i, t in texts if i is not None):
        for p in range(len(text) - length + 1):
            holders.setdefault(text[p : p + length], i)
    out = {}
    for i, text in texts:
        gone = [False] * len(text)
        for p in range(len(text) - length + 1) if i is not None else ():
            if holders[text[p : p + length]] < i:
                gone[p : p + length] = [True] * length
        out[i, text] = bytes(b for b, g in zip(text, gone, strict=True) if not g), sum(gone)
    return Counter((r[0], *out[r[0], (r[1] or "").encode()]) for r in rows)


def test_repeated_passages_are_removed_to_the_byte(docs, no_docs, odd_rows):
    for length in (50, 21):
        found = remove_repeated_passages(docs, length).collect()
        removed = Counter((r["doc_id"], bytes(r["kept_bytes"]), sum(s["end"] - s["start"] for s in r["spans"])) for r in found)
        assert removed == _expected_removal(odd_rows, length)
    assert remove_repeated_passages(no_docs).count() == 0


def test_repeats_are_found_across_tasks_and_far_doc_ids(spark, no_docs, odd_rows):
    ids = [-(2**63), -5, 0, 7, 2**40, 2**63 - 1]
    texts = [odd_rows[n][1] for n in (0, 3, 4, 0, 1, 4)]
    rows = [(i, t, "en", "s", 1) for i, t in zip(ids, texts, strict=True)]
    found = remove_repeated_passages(spark.createDataFrame(rows, no_docs.schema).repartition(6)).collect()
    removed = Counter((r["doc_id"], bytes(r["kept_bytes"]), sum(s["end"] - s["start"] for s in r["spans"])) for r in found)
    assert removed == _expected_removal(rows, 50)


def test_texts_are_shuffled_once_to_remove_passages(docs):
    removed = remove_repeated_passages(docs)
    removed.collect()
    plan = removed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "ReusedExchange" in plan


def test_blocks_take_few_bytes_on_their_way_to_other_tasks():
    pick = np.random.default_rng(5)
    anchor = np.sort(pick.integers(0, 2**64, 500_000, np.uint64))
    digest = anchor >> np.uint64(50) << np.uint64(50) | pick.integers(0, 2**48, len(anchor), np.uint64)
    packed = _packed(OPEN, anchor, digest, pick.integers(10**12, 10**12 + 50_000, len(anchor)))
    assert packed.nbytes < 14 * len(anchor)


def test_packed_numbers_come_back():
    small, large = np.array([0, 3, 255, 7], np.uint64), np.array([2**64 - 1, 0, 1], np.uint64)
    packed = pa.concat_arrays([pack_numbers(small, np.array([0, 3])), pack_numbers(large, np.array([0])), pack_numbers(small[:1], np.array([0]))])
    assert unpack_numbers(packed, np.array([3, 1, 3, 1])).tolist() == [*small.tolist(), *large.tolist(), 0]


def test_chunks_find_a_passage_wherever_it_stands(spark, docs, no_docs, odd_rows):
    found = drop_repeated_passages(docs).collect()
    assert len(found) == len(odd_rows)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[3]["n_removed"] == by_id[3]["n_bytes"]
    assert by_id[12]["n_removed"] == 0 and by_id[4]["n_removed"] == 0
    assert by_id[5]["n_removed"] > 300  # both times, after a different start
    assert drop_repeated_passages(no_docs).count() == 0


def test_texts_of_one_doc_id_keep_what_only_they_hold(spark, no_docs, odd_rows):
    shared, one, other = odd_rows[0][1], odd_rows[3][1], odd_rows[-1][1]
    texts = [(1, shared), (2, other), (2, one + shared), (2, one + shared), (None, one[:90])]
    found = drop_repeated_passages(spark.createDataFrame([(i, t, "en", "s", 1) for i, t in texts], no_docs.schema)).collect()
    kept = Counter((r["doc_id"], r["text"]) for r in found)
    assert kept[1, shared] == 1 and kept[2, other] == 1 and kept[None, one[:90]] == 1
    (cut,) = [text for (_, text), n in kept.items() if n == 2]
    assert cut.startswith(one) and len(cut) < len(one) + 200
