"""Token alignment against groups and counts worked out by hand from the tokenizers' own output."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from inkstone.llm.alignment import ByteTokens, align_tokenizers, byte_letters

#: Made up for the tests: characters that tokenizers treat differently, names of special tokens, runs of spaces.
PARTS = ["the ", "anchor", " ", "  ", "\n\n", "\t", "é", "中文", "😀", "½", "▁", "<|endoftext|>", "</s>", "it's", " 1999", "...", "ß", "\x00"]


def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def by_hand(texts):
    byte_path, piece_path = paths()
    a = Tokenizer.from_file(byte_path)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    octets = {letter: octet for octet, letter in byte_letters().items()}
    pairs, rows = Counter(), []
    for text in texts:
        sides = []
        if text:
            found = a.encode(" " + text, add_special_tokens=False)
            sides.append([(i, bytes(octets[c] for c in t)) for i, t in zip(found.ids, found.tokens)])
            sides.append([(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                          for i in b.encode(text)])
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
            rows.append(None)
            continue
        ends = []
        for side in sides:
            at, places = 0, {}
            for number, (_, content) in enumerate(side):
                at += len(content)
                places[at] = number
            ends.append(places)
        groups, links, last = [], [], (-1, -1)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            upto = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(str(i) for i, _ in side[p + 1 : q + 1]) for side, p, q in zip(sides, last, upto)))
            links.append((sides[0][upto[0]][0], sides[1][upto[1]][0]))
            last = upto
        pairs.update(links)
        rows.append((len(sides[0]), len(sides[1]), groups, links))
    highest = Counter()
    for (_, second), count in pairs.items():
        highest[second] = max(highest[second], count)
    return [
        (0, 0, 0, 0, 0, 0, "") if row is None else
        (row[0], row[1], len(row[2]), len(row[3]), sum(pairs[p] == highest[p[1]] for p in row[3]), sum(pairs[p] for p in row[3]),
         hashlib.sha256(";".join(row[2]).encode()).hexdigest())
        for row in rows
    ]


def test_groups_and_counts_match_those_made_by_hand(spark):
    rng = random.Random(5)
    texts = [None, "", "▁", " ", "word", "word"] + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in align_tokenizers(docs, *paths()).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)


def test_odd_and_missing_documents(odd_documents, no_documents):
    assert align_tokenizers(odd_documents, *paths()).count() == odd_documents.count()
    assert align_tokenizers(no_documents, *paths()).collect() == []


def test_merging_by_rank_gives_the_ids_of_the_tokenizer():
    with open(paths()[0], "rb") as file:
        tokens = ByteTokens(file.read())
    rng = random.Random(7)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS + list("abcdeghrst"), k=rng.randint(1, 20)))
        assert tokens.encode(text).tolist() == tokens.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(tokens.encode(" " * 3_000_000 + "x")) > 1
