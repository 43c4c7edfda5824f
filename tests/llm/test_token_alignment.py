"""Token alignment against the tokenizers' own output, and the perfect hash."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from crease.llm import token_alignment
from crease.llm.perfect_hash import numbers, perfect_hash

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = (os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model"))
SCHEMA = "doc_id long, text string, row string, shard string"

# Made-up texts with odd spaces, marks, scripts and special tokens.
TEXTS = [
    None, "", " ", "\n", "word", "two words", "  lead and trail  ", "a\n\n b\t\tc \n", "It's don't WE'LL 12,345.67!!",
    "<|endoftext|> and </s> <unk>", "日本語 テキスト مرحبا été", "wide space   　 x \n y", "under▁score ▁", "tab\there",
    "nul\x00byte \x1c sep\x85next", "🙂🙂 👩‍👩‍👧 é", "two words", "    four\n        eight spaces", "x" * 3000, "ﬁ ½ Ａ ①",
]


def plain_alignment(texts):
    """The documented result, token by token."""
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(x): x for x in shown} | {chr(256 + k): x for k, x in enumerate(x for x in range(256) if x not in shown)}
    found, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a_ids = a.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(None)
            continue
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        links = [
            (i, j) for i, ae, ab in zip(a_ids, a_ends, a_bytes) for j, be, bb in zip(b_ids, b_ends, b_bytes)
            if ae - len(ab) < be and be - len(bb) < ae
        ]
        groups, last = [], 0
        for end in sorted({*a_ends} & {*b_ends}):
            sides = [[str(i) for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))]
            groups.append("|".join(map(",".join, sides)))
            last = end
        found.append((len(a_ids), len(b_ids), groups, links))
        counts.update({*links})
    best = {}
    for (i, _), n in counts.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (0,) * 6 + ("",) if x is None else (
            x[0], x[1], len(x[2]), len(x[3]), sum(counts[p] == best[p[0]] for p in x[3]), sum(counts[p] for p in x[3]),
            hashlib.sha256(";".join(x[2]).encode()).hexdigest(),
        )
        for x in found
    ]


@pytest.mark.parametrize("held", [token_alignment.HELD_PAIRS, 40])
def test_alignment_equals_the_tokenizers_own(spark, monkeypatch, held):
    if held == 40:
        monkeypatch.setattr(token_alignment, "_SHARD_PAIRS", 40)
    docs = spark.createDataFrame([(k, x, "r", "s") for k, x in enumerate(TEXTS)] + [(4, "word", "r", "s")], SCHEMA).repartition(3)
    got = token_alignment.aligned_documents(docs, *FILES, held_pairs=held).collect()
    want = plain_alignment([*TEXTS, "word"])
    assert sorted(tuple(r) for r in got) == sorted((k, *x) for k, x in zip([*range(len(TEXTS)), 4], want))
    assert token_alignment.aligned_documents(docs.limit(0), *FILES).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 100_000])
def test_perfect_hash_has_no_gaps(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 62, n))
    function = perfect_hash(keys)
    assert sorted(numbers(function, keys).tolist()) == list(range(len(keys)))
    assert numbers(function, keys + 1).max(initial=-1) < max(1, len(keys))


def test_stored_encodings_are_smaller_than_their_texts(spark):
    # Made-up text of few words in random order.
    text = " ".join(f"w{k}" for k in np.random.default_rng(1).integers(10, 60, 50_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = docs.mapInArrow(token_alignment._encoder(FILES), token_alignment._ENCODED_SCHEMA).first()
    assert sum(len(row[name]) for name in token_alignment._STORED) < len(text) / 2
