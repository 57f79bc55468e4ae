"""Fingerprint groups against a comparison of all pairs."""

import random

import numpy as np
import xxhash

from starledger.llm import simhash

SCHEMA = "doc_id long, text string, print int, row_key string"


def plain_fingerprint(text, size=3):
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = [b" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=3):
    """Smallest index reachable from each print by steps of at most ``distance`` bits."""
    root = list(range(len(prints)))
    for _ in prints:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints[:i]):
                if (a ^ b).bit_count() <= distance and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
        if not changed:
            break
    return root


def test_every_pair_in_reach_meets_at_an_anchor():
    pick = random.Random(3)
    for _ in range(300):
        half = pick.getrandbits(32)
        other = half ^ (1 << pick.randrange(32)) if pick.random() < 0.9 else half
        row, anchor, home = simhash.anchors(np.array([half, other], np.uint64))
        at_home = anchor[(row == 0) & home]
        assert len(at_home) == 1 and at_home[0] in anchor[row == 1]
        assert len(anchor[row == 1]) <= 17


def test_links_connect_what_is_near(spark):
    pick = random.Random(5)
    prints = [pick.getrandbits(64) for _ in range(20)]
    for _ in range(100):
        near = pick.choice(prints)
        for bit in pick.sample(range(64), pick.randint(1, 5)):
            near ^= 1 << bit
        prints.append(near)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    number = {p: i for i, p in enumerate(signed)}
    found = list(range(len(prints)))
    for _ in prints:
        for a, b in links:
            assert (a ^ b) & 0xFFFFFFFFFFFFFFFF  # never with itself
            found[number[a]] = found[number[b]] = min(found[number[a]], found[number[b]])
    assert found == components(prints)


def test_groups_and_the_one_that_stays(spark):
    pick = random.Random(1)
    long = " ".join(pick.choices("abcdefghij", k=4000))
    texts = [(5, long), (3, long + " z"), (9, None), (8, ""), (8, " \n"), (7, "One two"), (7, "one TWO"), (None, "solo"), (5, long), (2, "other text here")]
    docs = spark.createDataFrame([(*t, 1, "k") for t in texts], SCHEMA)
    found = simhash.near_duplicate_groups(docs).collect()
    assert len(found) == len(texts)
    groups = {(r.doc_id, int(r.fingerprint, 16)): r.component_id for r in found}
    prints = [plain_fingerprint(t) for _, t in texts]
    root = components(prints)
    for (name, _), number, own in zip(texts, prints, root):
        ids = [t[0] for t, r in zip(texts, root) if r == own and t[0] is not None]
        assert groups[name, number] == min(ids, default=None)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(root))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicate_groups(docs).collect() == []
    assert simhash.keep_one_of_each_group(docs).collect() == []
