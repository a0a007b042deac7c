"""Token alignment against a plain Python version that compares all tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from fleetstats.llm import token_alignment as alignment

SCHEMA = "doc_id long, text string, block string, pairs string"


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def spans(ids, data):
    at, out = 0, []
    for i in ids:
        out.append((at, at + len(data[i]), i))
        at += len(data[i])
    return out


def expected(docs, paths):
    byte_level = Tokenizer.from_file(paths[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    files = alignment.read_tokenizers(*paths)
    data_a = alignment.ByteLevelTokens(files[0]).data
    data_b = alignment.PieceTokens(files[1]).data
    rows, links = [], []
    for doc_id, text, *_ in docs:
        a = spans(byte_level.encode(f" {text}", add_special_tokens=False).ids, data_a) if text else []
        b = spans(pieces.encode(text), data_b) if text else []
        whole = f" {text}".encode()
        if not text or any(b"".join(data[i] for *_, i in side) != whole
                           for side, data in ((a, data_a), (b, data_b))):
            a = b = []
        found = [(i, j) for s, e, i in a for t, u, j in b if s < u and t < e]
        cuts = sorted({e for _, e, _ in a} & {e for _, e, _ in b})
        groups = ";".join("|".join(",".join(str(i) for _, e, i in side if low < e <= high)
                                   for side in (a, b)) for low, high in zip([0, *cuts], cuts))
        links.append(found)
        rows.append((doc_id, len(a), len(b), len(cuts), len(found),
                     hashlib.sha256(groups.encode()).hexdigest() if groups else ""))
    total = Counter(pair for found in links for pair in found)
    most = Counter()
    for (_, j), n in total.items():
        most[j] = max(most[j], n)
    return sorted((r + (sum(total[p] == most[p[1]] for p in found), sum(total[p] for p in found))
                   for r, found in zip(rows, links)), key=repr)


def test_alignment_matches_all_pairs(spark, paths):
    rng = random.Random(5)
    words = ["the", "Größe", "data,", "日本語", "😀", "tokenization", "<|endoftext|>", "</s>", "x\ty", "42"]
    docs = [(i, rng.choice([" ", "  ", "\n"]).join(rng.choices(words, k=rng.randint(1, 25))), "x", "y")
            for i in range(60)]
    docs += [(100, None, "x", "y"), (101, "", None, None), (102, " ", "x", "y"), (None, "the data", "x", "y"),
             (103, "the data", "x", "y"), (103, "the data", "x", "y"), (104, "a▁b", "x", "y"),
             (105, "\x00\r\n half ½ ﬁ", "x", "y")]
    frame = spark.createDataFrame(docs, SCHEMA)
    files = alignment.read_tokenizers(*paths)
    got = alignment.align_tokens(frame, files)
    want = expected(docs, paths)
    assert sorted(map(tuple, got.collect()), key=repr) == want
    grouped = alignment.token_groups(frame, files)
    assert {hashlib.sha256(r["token_groups"].encode()).hexdigest() if r["token_groups"] else ""
            for r in grouped.collect()} == {r[5] for r in want}
    assert alignment.align_tokens(frame.limit(0), files).count() == 0


def test_parts_and_long_texts(paths):
    aligner = alignment.Aligner(*alignment.read_tokenizers(*paths))
    texts = ["word " * 50_000, " " * 300_000 + "end", "the data", "a" * 100_000] * 2
    rows = alignment.align_block(aligner, list(range(len(texts))), texts)
    assert len(rows) == len(texts) + 1
    assert rows["groups_sha256"][:4].tolist() == rows["groups_sha256"][4:8].tolist()
    assert (rows["n_a"][:8] > 0).all()
