from itertools import combinations

from xxhash import xxh64_intdigest

from metriclake.llm.components import connected_components
from metriclake.llm.simhash import close_fingerprints, fingerprint, simhash_groups


def plain_fingerprint(text):
    """The definition of the fingerprint, word by word and bit by bit."""
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components_of(nodes, links):
    """Smallest reachable node, by plain search."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


TEXTS = [
    None, "", " \n\t ", "One", "one two", "ONE two THREE", "a b c d", "a b c d", "É É é é Ω", "x " * 500,
    "the quick brown fox jumps over the lazy dog " * 20,
    "the quick brown fox jumps over the lazy dog " * 20 + "end",
    "the\u00a0quick brown\x0bfox\x0cjumps",
]


def test_fingerprint_follows_its_definition():
    for text in TEXTS:
        assert fingerprint(text.encode() if text else None) == plain_fingerprint(text)


def test_groups_match_all_pairs(spark):
    rows = [(i, t, "extra") for i, t in enumerate(TEXTS)] + [(3, "One", None), (None, "a b c d", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = [tuple(r) for r in simhash_groups(df).collect()]
    prints = [plain_fingerprint(t) for _, t, _ in rows]
    links = [(a, b) for a, b in combinations(sorted(set(prints)), 2) if (a ^ b).bit_count() <= 2]
    root = components_of(set(prints), links)
    first = {}
    for (i, _, _), p in zip(rows, prints, strict=True):
        if i is not None:
            first[root[p]] = min(i, first.get(root[p], i))
    expected = [(i, p - (p >> 63 << 64), first[root[p]]) for (i, _, _), p in zip(rows, prints, strict=True)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_links_join_fingerprints_within_two_bits_only(spark):
    near = [0, 0b11, 0b1111, 1 << 63, 0b111111, 0b111111 << 20, 0b111 << 30]
    df = spark.createDataFrame([(n - (n >> 63 << 64),) for n in near], "fingerprint long")
    found = {r.node: r.component for r in connected_components(close_fingerprints(df)).collect()}
    signed = [n - (n >> 63 << 64) for n in near]
    links = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    expected = components_of(signed, links)
    assert {n: found.get(n, n) for n in signed} == expected


def test_components_of_a_chain_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (2, 1)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert {got.get(i, i) for i in range(41)} == {0}
    assert {got.get(i, i) for i in range(100, 160)} == {100}
    assert connected_components(df.where("a < 0")).count() == 0


def test_empty_table(spark):
    assert simhash_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
