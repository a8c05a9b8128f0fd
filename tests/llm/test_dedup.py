import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from inkstone.llm.components import connected_components
from inkstone.llm.exact_dedup import exact_duplicates
from inkstone.llm.simhash import bucket_masks, fingerprint, links_in_groups, near_duplicates, near_links
from inkstone.llm.storage import Workspace
from inkstone.llm.substring_dedup import remove_repeated_passages, repeated_spans

SPACE = r"[\x20\x09-\x0D]"


def test_exact_duplicates_match_brute_force(odd_documents, no_documents):
    rows = [(r.doc_id, r.text or "") for r in odd_documents.collect()]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(SPACE, "", text), []).append((-len(text), doc_id))
    found = {r.doc_id: r for r in exact_duplicates(odd_documents, salts=3).collect()}
    assert len(found) == len(rows)
    for content, members in groups.items():
        for _, doc_id in members:
            row = found[doc_id]
            assert row.keep_id == min(members)[1] and row.group_size == len(members)
            assert row.kept == (doc_id == row.keep_id) and row.text_sha256 == hashlib.sha256(content.encode()).hexdigest()
    assert exact_duplicates(no_documents).count() == 0


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_hand(values, max_bits=4):
    root = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if (values[i] ^ values[j]).bit_count() <= max_bits and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def test_near_duplicates_match_brute_force(spark, odd_documents, no_documents):
    random.seed(5)
    base = [random.choice("abcdefghij") * 3 for _ in range(300)]
    texts = [r.text for r in odd_documents.orderBy("doc_id").collect()]
    for _ in range(60):
        copy = base[:]
        copy[random.randrange(300)] = "changed"
        texts.append(" ".join(copy))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_duplicates(frame).collect()}
    prints = [slow_fingerprint(t) for t in texts]
    roots = components_by_hand(prints)
    assert len(set(roots)) < len(texts) - 20
    for i in range(len(texts)):
        assert (found[i].fingerprint, found[i].component_id) == (f"{prints[i]:016x}", roots[i])
    assert near_duplicates(no_documents).count() == 0


def test_long_texts_are_hashed_in_parts():
    text = " ".join(str(i * 7919 % 1000) for i in range(40_000))
    assert fingerprint(text.encode()) == slow_fingerprint(text)


def test_links_connect_every_pair_within_reach():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 20, dtype=np.uint64)
    bits = np.unique(np.concatenate([c ^ (np.uint64(1) << rng.integers(0, 64, 30).astype(np.uint64)) for c in centres]))
    a, b = links_in_groups(bits, np.array([0]))
    assert np.all(np.bitwise_count(a ^ b) <= 4)
    expected = components_by_hand([int(x) for x in bits])
    assert len(a) == len(bits) - len(set(expected))


def test_bucket_keys_are_not_broadcast(spark):
    folder = Workspace(spark, "test").store(spark.range(3000).select((F.col("id") * 37).alias("bits")))
    links = near_links(folder)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    assert links.where("a <> b").count() > 0


def test_masks_cover_every_pair_within_reach():
    random.seed(2)
    masks = bucket_masks(4)
    for _ in range(2000):
        change = sum(1 << b for b in random.sample(range(64), 4))
        assert any(change & mask == 0 for mask in masks)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(edges, Workspace(spark, "test")).collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def remaining(rows, window):
    first, words_of = {}, {}
    for doc_id, text in sorted(rows):
        words = words_of[doc_id] = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), doc_id)
    result = {}
    for doc_id, words in words_of.items():
        gone = {j for k in range(len(words) - window + 1) if first[tuple(words[k : k + window])] < doc_id for j in range(k, k + window)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        result[doc_id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return result


def repeating_rows():
    random.seed(3)
    shared = [random.choice("abcdefgh") for _ in range(60)]
    rows = []
    for i in range(150):
        words = [random.choice("abcdefgh") for _ in range(random.randrange(40))]
        if i % 3 == 0:
            k = random.randrange(40)
            words += shared[k : k + random.randrange(3, 30)] + [random.choice("xyz")]
        rows.append((i, "\t".join(["a"] * random.randrange(100) if i % 50 == 0 else words)))
    return [*rows, (900, None), (901, "")]


def test_repeated_passages_match_brute_force(spark, odd_documents, no_documents):
    rows = repeating_rows()
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window=6).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == remaining(rows, 6)
    odd = remove_repeated_passages(odd_documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in odd} == remaining([(r.doc_id, r.text) for r in odd_documents.collect()], 50)
    assert remove_repeated_passages(no_documents).count() == 0


def test_crowded_anchors_give_the_same_spans(spark):
    frame = spark.createDataFrame(repeating_rows(), "doc_id long, text string")
    covered = lambda cap: {(r.doc_id, i) for r in repeated_spans(frame, 6, cap).collect() for i in range(r["from"], r["to"])}
    assert covered(1) == covered(10_000) != set()
