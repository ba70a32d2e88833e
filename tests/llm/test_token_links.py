"""Aligned tokens of two vocabularies, compared with a plain alignment of one text at a time."""

import os
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from hearthmart.llm.packing import pack_documents
from hearthmart.llm.perfect_hash import PerfectHash
from hearthmart.llm.token_links import byte_tokens, count_token_links, piece_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = ["The quick brown fox, the quick brown fox.", "naïve façade — 東京 🙂 \n\n\tdef f(x): return x", None, "", " ",
         "  two  spaces ", "ends in <|endoftext|> and <s>", "a▁b", "The quick brown fox, the quick brown fox.",
         "x" * 3000, " " * 60_000 + "end", "tab\tand\r\nline", "\x00\x01 control"]


def plain(texts):
    """Token counts, groups and links of each text by walking both token lists."""
    a_model = Tokenizer.from_file(FILES[0])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a_bytes, b_bytes = byte_tokens(FILES[0]), piece_tokens(b_model)
    results = []
    for text in texts:
        raw = (" " + text).encode() if text else b""
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(a_bytes[i] for i in a) != raw or b"".join(b_bytes[i] for i in b) != raw:
            a, b = [], []
        ends_a = dict(zip(np.cumsum([len(a_bytes[i]) for i in a]).tolist(), range(1, len(a) + 1)))
        ends_b = dict(zip(np.cumsum([len(b_bytes[i]) for i in b]).tolist(), range(1, len(b) + 1)))
        groups, i, j = [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append((a[i:ends_a[end]], b[j:ends_b[end]]))
            i, j = ends_a[end], ends_b[end]
        results.append((len(a), len(b), groups))
    return results


def test_alignment_equals_a_plain_one(spark):
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_a string")
    rows = {r["doc_id"]: r for r in count_token_links(docs.repartition(3), *FILES).collect()}
    expected = plain(TEXTS)
    counts = Counter((a[-1], b[-1]) for *_, groups in expected for a, b in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    for i, (n_a, n_b, groups) in enumerate(expected):
        links = [(a[-1], b[-1]) for a, b in groups]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        best = sum(counts[p] == most[p[1]] for p in links)
        assert tuple(rows[i])[1:] == (n_a, n_b, len(groups), len(links), best, sum(counts[p] for p in links), written)
    assert count_token_links(docs.limit(0), *FILES).count() == 0


def test_perfect_hash_gives_every_key_its_own_slot():
    keys = np.random.default_rng(3).choice(1 << 40, 20_000, replace=False)
    slots = PerfectHash(keys[:10_000])
    assert sorted(slots.slots(keys[:10_000])) == list(range(10_000))
    assert (slots.slots(keys[10_000:]) == -1).all()
    assert len(PerfectHash(keys[:0]).slots(keys[:5])) == 5


def test_very_long_blank_runs_are_packed(spark):
    docs = spark.createDataFrame([(1, " " * 1_000_000)], "doc_id long, text string")
    assert pack_documents(docs, FILES[0]).agg({"length": "sum"}).first()[0] == 1_000_001
