"""Spelling groups, contamination and prefix tries against plain versions of the same rules, on small rows made for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from bahi.llm import contamination, prefix_trie, spelling
from bahi.llm.words import run_hashes


def one_edit(word: str, letters: str) -> set[str]:
    """All words one inserted, deleted or replaced letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return found - {word}


def test_words_are_letter_runs(spark):
    rows = spark.createDataFrame([("Don't ÀÉx×y, Straße2go ЖЖ ŒA",), (None,), ("",)], "text string")
    assert [r[0] for r in rows.select(spelling.text_words(F.col("text"))).collect()] == [["don", "t", "ÀÉx×y", "straße", "go", "a"], [], []]


@pytest.mark.parametrize("alphabet", ["ab", "abcdefgé"])
def test_spelling_groups_match_brute_force(spark, alphabet):
    rng = random.Random(len(alphabet))
    known = ["".join(rng.choices(alphabet, k=rng.randrange(5, 9))) for _ in range(120)]
    counts = Counter({w: rng.choice((2, 3, 4, 6, 8, 16, 50)) for w in known})
    for word in known[:60]:
        counts[rng.choice(sorted(one_edit(word, alphabet)))] += 3
    counts |= {"abbabbabb": 400, "abbabbabba": 100, "abbabbabbab": 20}  # a chain of forms
    rows = [(w, "x") for w, n in counts.items() for _ in range(n)] + [(None, "x"), ("abba", "x"), ("", "x")]
    frequent = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    forms, near = {}, {}
    for word, n in frequent.items():
        near[word] = one_edit(word, alphabet) & frequent.keys()
        best = min(near[word], key=lambda w: (-frequent[w], w), default=None)
        forms[word] = best if best and frequent[best] >= 2 * n else None
    expected = set()
    for word, n in frequent.items():
        root = word
        while forms[root]:
            root = forms[root]
        expected.add((word, forms[word], root, n, len(near[word]), frequent.get(forms[word])))
    # A column of another use may bear the name of an output column.
    got = spelling.spelling_groups(spark.createDataFrame(rows, "word string, form string")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(f and forms[f] for f in forms.values())


def test_no_words_give_no_groups(spark):
    assert spelling.spelling_groups(spark.createDataFrame([(None,), ("ab",)], "word string")).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_short_texts_are_looked_through_together_and_apart():
    groups = list(contamination.together(["a B", None, "", "c a b c", "x" * 70_000, "b"]))
    assert [len(group) for group in groups] == [4, 1, 1]
    ab, bc = run_hashes(contamination._words("a b c")[3], 2).view(np.int64)
    wanted = np.sort([ab, bc])
    found = Counter(wanted[contamination.shingles_found(groups[0], wanted, [2])].tolist())
    assert found == {ab: 2, bc: 1}  # the "b" and "c" of neighbouring texts make no shingle
    windows = contamination.Windows([{"words": b"b c", "length": 2, "shingles": [bc], "item": "7"}], {})
    assert windows.search(groups[0]) == [(2, [], set()), (0, [], set()), (0, [], set()), (4, [(2, 4)], {"7"})]


def test_contamination_matches_brute_force(spark):
    rng = random.Random(4)

    def prose(words):
        return " ".join(rng.choice(("a", "B", "c1", "dé", "e")) for _ in range(words))

    items = {i: prose(rng.choice((1, 2, 3, 5, 7, 12))) for i in range(30)} | {90: "", 91: None, 92: "!?", 93: "only-Here x"}
    texts = [prose(rng.randrange(80)) for _ in range(60)] + ["", None, "only. here\nX", "here x only", items[5].upper(), prose(30_000)]
    docs = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 1), (None, texts[4], 1)]
    windows = defaultdict(set)
    for item, text in items.items():
        words = WORD.findall((text or "").lower())
        length = min(4, len(words))
        for k in range(len(words) - length + 1 if length else 0):
            windows[tuple(words[k:k + length])].add(str(item))
    expected = Counter()
    for doc, text, _ in docs:
        words = WORD.findall((text or "").lower())
        hit, found = set(), set()
        for length in range(1, 5):
            for k in range(len(words) - length + 1):
                if holders := windows.get(tuple(words[k:k + length])):
                    hit.update(range(k, k + length))
                    found |= holders
        expected[doc, len(words), len(hit), ",".join(sorted(found))] += 1
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words int")
    bench = spark.createDataFrame([*items.items(), (None, "a"), (5, items[5])], "item_id long, text string")
    for block in (contamination.BLOCK, 17):  # in one pass, and in many
        rows = contamination.find_items(table, bench, window=4, block=block).collect()
        got = Counter((r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), ",".join(r["items"])) for r in rows)
        assert got == expected
    nothing = contamination.find_items(table, bench.where("false")).collect()
    assert len(nothing) == len(docs) and not any(r["spans"] or r["items"] for r in nothing)
    assert contamination.find_items(table.where("false"), bench).count() == 0


def test_trie_matches_brute_force(spark):
    rng = random.Random(6)
    talks = {0: [], 1: [("user", "hi")], 2: [("user", "hi"), ("assistant", "")]}  # made-up chat turns
    for conv in range(3, 60):
        shared = talks[rng.randrange(conv)]
        talks[conv] = shared[:rng.randrange(len(shared) + 1)] + [(rng.choice("ua"), rng.choice("xyé")) for _ in range(rng.choice((0, 1, 5, 9, 30)))]
    talks |= {70: talks[59][:8], 71: talks[59][:16], 72: [("u", "z" * 100_000)] * 3}
    rows = [(c, None if i == 0 else i, role or None, text or None, 7) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(None, 1, "u", "lost", 7)], "conv_id long, turn long, role string, text string, depth long")
    trie = prefix_trie.build_trie(table, spark.createDataFrame([(c,) for c in [*talks, 1, None]], "conv_id long"))

    members, children, leaves, saved = defaultdict(list), Counter(), Counter(), Counter()
    for conv in sorted(talks):
        for depth in range(len(talks[conv]) + 1):
            members[tuple(talks[conv][:depth])].append(conv)
    children.update(p[:-1] for p in members if p)
    for prefix, convs in members.items():
        for depth in range(len(prefix) + 1):
            leaves[prefix[:depth]] += not children[prefix]
            saved[prefix[:depth]] += (len(convs) - 1) * len(prefix[-1][1].encode()) if prefix else 0
    expected = {(m[0], len(p), members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p]) for p, m in members.items()}
    nodes = trie.nodes.collect()
    assert len(nodes) == len(expected) and {tuple(r)[1:] for r in nodes} == expected
    ends = defaultdict(list)
    for conv, turns in sorted(talks.items()):
        ends[members[tuple(turns)][0], len(turns)].append(str(conv))
    names = {bytes(r["node"]): (r["conv_id"], r["depth"]) for r in nodes}
    digests = {names[bytes(r["node"])]: r["sha256"] for r in prefix_trie.digest_lists(trie.ends, "node", "conv_id").collect()}
    assert digests == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in ends.items()}


def test_no_conversations_give_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(empty).nodes.count() == 0
