"""Fingerprints and groups against plain versions that compare all pairs."""

import random

import numpy as np
import xxhash

from quarry.llm.simhash import _smallest_linked, bucket_links, close_pairs, simhash_groups, text_fingerprint


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _groups(values):
    """Smallest index reachable for each value, comparing all pairs."""
    label = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= 2 and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return label


def test_groups_of_texts(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    long = rng.choices(words, k=900)
    texts = [None, "", "\t\n", "One two", "one  TWO", "a b c", "été noir Été", "x" * 9000]
    texts += [" ".join([*long[:i], "new", *long[i:]]) for i in range(0, 900, 12)]
    texts += [" ".join(rng.choices(words, k=20)) for _ in range(60)]
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "only here", "x", 1), rows[5]], "doc_id long, text string, bits string, a int")
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows) + 2
    by_id = {r.doc_id: (r.fingerprint, r.component_id) for r in got}
    prints = [_fingerprint(text) for text in texts]
    assert [by_id[i] for i in range(len(texts))] == [(f"{p:016x}", g) for p, g in zip(prints, _groups(prints))]
    assert by_id[None][1] is None
    assert simhash_groups(docs.limit(0)).collect() == []


def test_votes_of_a_long_text_are_counted_in_parts():
    text = " ".join(str(i * i) for i in range(40_000))
    assert text_fingerprint(text) % 2**64 == _fingerprint(text)


def test_bit_sliced_comparison_of_a_full_bucket():
    rng = random.Random(9)
    mask = 2**64 - 1 - 0xFF00FF
    bits = np.array(sorted(rng.sample([a << 16 | b for a in range(256) for b in range(256)], 900)), np.uint64)
    a, b = bucket_links(np.full(900, mask, np.uint64), bits, 2)
    place = {int(value): i for i, value in enumerate(bits)}
    label = _smallest_linked(900, np.array([place[int(x)] for x in a]), np.array([place[int(x)] for x in b]))
    assert label.tolist() == _groups([int(x) for x in bits]) and len(a) < 900


def test_pairs_within_each_radius():
    rng = random.Random(2)
    values = [rng.getrandbits(5) for _ in range(150)]
    planes = np.packbits([[v >> bit & 1 for v in values] + [0] * 42 for bit in range(5)], axis=1, bitorder="little").view(np.uint64)
    after = np.arange(149, -1, -1)
    for radius in (1, 2, 3):
        got = {(int(i), int(j)) for a, b in close_pairs(planes, after, radius) for i, j in zip(a, b)}
        assert got == {(i, j) for j in range(150) for i in range(j) if (values[i] ^ values[j]).bit_count() <= radius}
