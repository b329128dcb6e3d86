"""The conversation trie and the ranked search against plain versions of what they return."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from revlens.llm import conversation_trie, lexical_search

CONVERSATIONS = "conv_id bigint, turns array<struct<role: string, text: string>>, key string"


def plain_trie(conversations):
    """The trie's rows by walking every opening of every conversation."""
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
        ends[path].append(conv_id)

    def below(path):
        return [path, *(node for child in children[path] for node in below(child))]

    rows = []
    for path in list(members):
        subtree = below(path)
        saved = sum((len(members[p]) - 1) * len(p[-1][1]) for p in subtree if p)
        listed = ",".join(map(str, sorted(ends.get(path, []))))
        rows.append(
            (
                min(members[path]), len(path), min(members[path[:-1]]) if path else -1, len(members[path]), len(children[path]),
                sum(not children[p] for p in subtree), saved, hashlib.sha256(listed.encode()).hexdigest(),
            )
        )
    return sorted(rows)


@pytest.mark.parametrize("shard_turns", [1 << 15, 40, 1])
def test_trie_equals_plain_walk(spark, shard_turns):
    # All turns here are made up for the test.
    rng = random.Random(6)
    said = [("user", "hi"), ("user", "héllo 😀"), ("bot", "hi"), (None, "hi"), ("user", None), ("user", "")]
    conversations = [(i * 3, [rng.choice(said) for _ in range(rng.choice([0, 1, 2, 3, 3, 9]))]) for i in range(150)]
    conversations += [(1000, None), (1001, []), (1002, conversations[1][1]), (1003, [("user", "hi")] * 60), (1003, [("user", "hi")])]
    table = spark.createDataFrame([(c, t, "x") for c, t in [*conversations, (None, [("user", "hi")])]], CONVERSATIONS).repartition(5)
    found = conversation_trie.prefix_trie(table, shard_turns).collect()
    got = sorted(tuple(-1 if v is None else v for v in row) for row in found)
    assert got == plain_trie(conversations)


def test_trie_of_no_conversations_is_empty(spark):
    assert conversation_trie.prefix_trie(spark.createDataFrame([], CONVERSATIONS)).count() == 0


def plain_search(docs, queries, most):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc, Counter(words(text))) for doc, text in docs if doc is not None and words(text)]
    total, holding = sum(sum(c.values()) for _, c in counts), Counter(term for _, c in counts for term in c)
    asked, rows = defaultdict(list), []
    for query, text in queries:
        asked[query] += words(text)
    for query, terms in asked.items():
        scores = []
        for doc, own in counts:
            measure = 75 + 25 * sum(own.values()) * len(counts) // total
            weight = lambda t: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * measure)) for t in terms), doc))
        rows += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1)]
    return sorted(rows)


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(8)
    some = [f"word{i}" for i in range(60)] + ["Émile", "naïve", "漢字", "x9"]
    text = lambda n: rng.choice([" ", "-", "\x00", " "]).join(rng.choices(some, weights=[1 / (i + 1) for i in range(64)], k=n))
    docs = [(i, text(rng.choice([1, 5, 30, 200]))) for i in range(400)]
    docs += [(500, docs[3][1]), (501, docs[3][1].upper()), (502, None), (503, " - "), (504, "word9 " * 50_000)]
    queries = [(i, text(rng.choice([1, 3, 12]))) for i in range(30)] + [(3, "word1 word1"), (40, None), (41, "unknown"), (42, "word9")]
    table = spark.createDataFrame([(d, t, 1) for d, t in [*docs, (None, "word9")]], "doc_id bigint, text string, score int")
    asked = spark.createDataFrame([(q, t, 1) for q, t in queries], "query_id bigint, text string, rank int")
    found = lexical_search.search(table.repartition(4), asked, most=7).collect()
    assert sorted(tuple(row) for row in found) == plain_search(docs, queries, 7)


def test_search_of_nothing_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id bigint, text string")
    queries = spark.createDataFrame([(1, "word")], "query_id bigint, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
    assert lexical_search.search(docs, queries).count() == 1
