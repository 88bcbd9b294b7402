"""Removal of repeated strings and passages, and near copies, against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from basketry.llm import byte_dedup, components, near_dedup, substrings, suffixes
from tests.llm.conftest import sentence


@settings(max_examples=200, deadline=None)
@given(st.binary(min_size=1, max_size=80) | st.text("ab", min_size=1, max_size=80).map(str.encode))
def test_suffix_array_is_sorted_with_right_prefixes(data):
    letters = np.frombuffer(data, np.uint8)
    order = suffixes.suffix_array(letters, 96)
    # zeros compare like the end of the text within a word of eight bytes
    if 0 not in data:
        assert order.tolist() == sorted(range(len(data)), key=lambda i: data[i:])
    shared = suffixes.common_prefixes(letters, order, 20)
    for k in range(1, len(order)):
        a, b = data[order[k - 1] :], data[order[k] :]
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[k] == min(20, same)


def test_repeated_strings_are_cut_everywhere(docs, texts, no_docs):
    length = 50
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[j : j + length] for d in data.values() for j in range(len(d) - length + 1))
    got = {r.doc_id: r for r in byte_dedup.remove_repeated_strings(docs, length, 16).collect()}
    assert set(got) == set(data)
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for j in range(len(d) - length + 1):
            if seen[d[j : j + length]] > 1:
                gone[j : j + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = int(np.count_nonzero(gone[:-1] & ~np.concatenate(([False], gone[:-2]))) if d else 0)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(d), int(gone.sum()), runs, kept)
    assert byte_dedup.remove_repeated_strings(no_docs).count() == 0


def test_passages_are_cut_after_their_first_document(docs, texts, no_docs):
    for window in (4, 13, 30):
        words = {i: (t or "").encode().split() for i, t in texts}
        first: dict = {}
        for i, w in words.items():
            for j in range(len(w) - window + 1):
                key = tuple(w[j : j + window])
                first[key] = min(first.get(key, i), i)
        got = {r.doc_id: r for r in substrings.remove_repeated_passages(docs, window).collect()}
        for i, w in words.items():
            stay = [True] * len(w)
            for j in range(len(w) - window + 1):
                if first[tuple(w[j : j + window])] < i:
                    stay[j : j + window] = [False] * window
            assert got[i].kept_text == b" ".join(x for x, s in zip(w, stay) if s).decode()
            assert (got[i].n_words, got[i].n_removed) == (len(w), stay.count(False))
    assert substrings.remove_repeated_passages(no_docs).count() == 0


def test_near_copies_match_all_pairs(docs, texts, no_docs):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset([tuple(w)] if w else [])
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_single_links_among_many_edited_copies(spark):
    """1,500 edited copies of one text, of which only ten pairs are similar enough."""
    rng = random.Random(5)
    page = sentence(9, 240).split()

    def edited(words, edits):
        words = list(words)
        for place in rng.sample(range(len(words)), edits):
            words[place] = f"x{rng.getrandbits(40)}"  # made up for the test
        return words

    pages = [edited(page, 16) for _ in range(1490)]
    pages += [edited(pages[97 * k], 10) for k in range(10)]
    sets = [set(zip(w, w[1:])) for w in pages]
    shingles = {x: k for k, x in enumerate(set().union(*sets))}
    held = np.zeros((len(sets), len(shingles)), np.float32)
    for row, found in enumerate(sets):
        held[row, [shingles[x] for x in found]] = 1
    both, size = held @ held.T, held.sum(axis=1)
    alike = np.argwhere(np.triu(100 * both >= 80 * (size[:, None] + size[None, :] - both), 1))
    assert {(97 * k, 1490 + k) for k in range(10)} == {tuple(x) for x in alike.tolist()}
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(pages)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(docs, width=2).collect()}
    assert got == {i: i for i in range(1490)} | {b: a for a, b in alike.tolist()}


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 199), (199, 200), (None, 3)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {199: 199, 200: 199}
