import random

import pytest
import xxhash

from grantlake.llm import simhash
from grantlake.llm.components import connected_components


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(nodes, linked):
    """Smallest member reachable, by plain search."""
    out = {}
    for start in sorted(nodes):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in out:
                out[at] = start
                todo += [x for x in nodes if x not in out and linked(at, x)]
    return out


@pytest.mark.parametrize("text", ["", None, "  \n", "One", "one TWO", "É É a\x0bb\tc d", "a b c a b c a b c", "x y z   w"])
def test_fingerprint_matches_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)]
    base = [rng.choice(vocabulary) for _ in range(400)]
    texts = [None, "", "   ", "one"] + [" ".join(rng.choices(vocabulary, k=30)) for _ in range(20)]
    for _ in range(40):  # made-up near copies of one long text
        copy = list(base)
        copy[rng.randrange(400)] = "changed"
        texts.append(" ".join(copy))
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(3, "one", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    want = groups_by_hand(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {r.doc_id: (r.bits % (1 << 64), r.component_id) for r in got} == {i: (prints[i], want[i]) for i in prints}
    assert len(set(want.values())) < len(want) - 10


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("long_list", [1, 1000])
def test_links_connect_the_same_groups_as_all_pairs(spark, distance, long_list):
    rng = random.Random(distance)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for p in list(prints):
        for _ in range(30):
            p ^= 1 << rng.randrange(64)
            prints.add(p)
            prints.add(p ^ 3 << rng.randrange(62))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "bits long"), distance, long_list)
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = groups_by_hand(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance)
    assert {p: got.get(p, p) for p in signed} == want


def test_fingerprints_that_share_only_some_bytes_are_not_linked(spark):
    prints = [0x0102030405060708, 0x0102030411121314, 0x1112131405060708, 0x0102030405060709]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "bits long"))
    assert [tuple(r) for r in links.collect()] == [(prints[0], prints[3])]


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 200), (301, 300), (300, 301)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {300: 300, 301: 300}
