"""Every column of the corpus jobs, compared with plain Python over a small folder of made-up tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from hearthmart.llm import queries
from tests.llm import test_passages, test_token_links, test_vector_codes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents():
    """Made-up texts with copies, near copies, passages in common, personal data, nulls and blanks."""
    rng = np.random.default_rng(3)
    words = [f"{a}{b}" for a in ("Ba", "do", "mé", "lu", "ti") for b in ("ran", "sol", "vek", "p", "ner", "gil", "東")]
    texts = [" ".join(rng.choice(words, rng.integers(5, 120))) for _ in range(60)]
    texts += [texts[0]] * 6 + [texts[1].upper(), texts[2] + " end", "\n" + texts[3] + "\t", " ".join(texts[4:9])]
    texts += [None, "", " \n ", "one", "two words", "a\x00b", "ends in <|endoftext|>", "long " * 3000,
              "write to ann@example.com or ann@example.com, from 10.0.0.7 or 10.0.0.256",
              "call +1 (555) 010-9999 and pay with 4111 1111 1111 1111", "é 🙂 bob@example.org +49 30 1234567"]
    return [(i, t, ["en", "de", None][i % 3], ["b", "a", None, "c", "B"][min(i % 11, 4)], len(t or ""), "mine")
            for i, t in enumerate(texts)]


def vectors():
    """Made-up vectors with copies, near copies and ones that can't be compared."""
    rng = np.random.default_rng(8)
    x = rng.normal(0, 0.3, (260, 16)).astype(np.float32)
    x[200:240] = x[:40] + rng.normal(0, 0.01, (40, 16))
    x[240:] = x[0]
    odd = [None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v.tolist(), None if i % 7 == 3 else i % 2) for i, v in enumerate(x)]
    return rows + [(len(rows) + i, v, 0) for i, v in enumerate(odd)]


def components(n, links):
    """The smallest member of each position's component."""
    root = list(range(n))
    for _ in range(n):
        before = list(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = documents()
    pages = [(0, "u0", "<html><body><nav>Home</nav><article><p>First &amp; best  part of it.</p><p>Second part, é.</p></article></body></html>"),
             (1, "u1", None), (2, None, ""), (2, None, "")]
    labels = [(d[0], None, int("sol" in (d[1] or ""))) for d in docs if d[0] % 5]
    for name, rows, schema in (
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long, size string"),
            ("embeddings", vectors(), "vec_id long, embedding array<float>, label int"),
            ("pages", pages, "page_id long, url string, html string"),
            ("labels", labels, "doc_id long, quality int, toxic int")):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{path}/{name}.parquet")
    return path


def by_id(df, key="doc_id"):
    rows = df.collect()
    found = {r[key]: r.asDict() for r in rows}
    assert len(found) == len(rows)
    return found


def test_document_shards(spark, folder):
    rows, docs = by_id(queries.document_shards(spark, folder)), documents()
    assert rows.keys() == {d[0] for d in docs}
    shards, homes = {}, {}
    for i, text, *_ in docs:
        r, raw = rows[i], (text or "").encode()
        assert (r["size"], r["law"], r["grown_shard"]) == (len(raw) + 16, "bytes", None)
        assert r["text_crc32"] == (None if text is None else zlib.crc32(raw))
        shards.setdefault(r["shard"], []).append(r["slot"])
        homes.setdefault(text, set()).add(r["shard"])
    assert all(sorted(slots) == list(range(len(slots))) and 0 <= s < 40 for s, slots in shards.items())
    mean = sum(r["size"] for r in rows.values()) / 40
    copies = Counter(d[1] for d in docs)
    assert all(len(homes[t]) == 1 for t, n in copies.items() if n * (len((t or "").encode()) + 16) <= mean)


def test_source_mix(spark, folder):
    rows, docs = by_id(queries.source_mix(spark, folder)), documents()
    sizes = {i: len(WORD.findall(t or "")) for i, t, *_ in docs}
    held, taken = Counter(), Counter()
    for i, _, _, source, *_ in docs:
        held[source] += sizes[i]
        taken[source] += rows[i]["taken"]
    names = sorted(held, key=lambda s: (s is None, s or ""))
    weights, wanted = {s: i % 3 + 1 for i, s in enumerate(names)}, {}
    while True:
        free = [s for s in names if s not in wanted]
        share = (sum(held.values()) - sum(wanted.values())) / sum(weights[s] for s in free)
        over = [s for s in free if share * weights[s] > 3 * held[s]]
        wanted |= {s: 3 * held[s] for s in over} if over else {s: share * weights[s] for s in free}
        if not over:
            break
    for i, _, _, source, *_ in docs:
        assert (rows[i]["size"], rows[i]["source_size"]) == (sizes[i], held[source])
        assert rows[i]["target"] == pytest.approx(wanted[source]) and rows[i]["taken"] <= 3 * sizes[i]
    assert all(abs(taken[s] - wanted[s]) <= 3 * 128 for s in names)
    assert by_id(queries.source_mix(spark, folder)) == rows


def test_simhash_groups(spark, folder):
    rows, docs, prints = by_id(queries.simhash_groups(spark, folder)), documents(), []
    for _, text, *_ in docs:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    links = [(a, b) for a in range(len(docs)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = {d[0]: (f"{p:016x}", c) for d, p, c in zip(docs, prints, components(len(docs), links))}
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in rows.items()} == expected


def test_packed_pieces(spark, folder):
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = {}, {}
    for r in queries.packed_pieces(spark, folder).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text, *_ in documents():
        ids, at = [*model.encode(text or "", add_special_tokens=False).ids, 0], 0
        for n, r in enumerate(sorted(pieces.pop(i), key=lambda r: r["piece"])):
            part = np.array(ids[at:at + r["length"]], "<u4").tobytes()
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(part))
            at += r["length"]
        assert at == len(ids) and (n == 0 or len(ids) > 2048)
    assert not pieces
    for spans in places.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 2048
    total = sum(length for spans in places.values() for _, length in spans)
    assert len(places) <= -(-total // 2048) + 1


def test_personal_data(spark, folder):
    rows = by_id(queries.personal_data(spark, folder))
    kinds = ("email", "ip", "card", "phone")
    # The made-up texts with personal data: what stands where was read off by eye.
    expected = {"write to": [("email", "ann@example.com"), ("email", "ann@example.com"), ("ip", "10.0.0.7")],
                "call +1": [("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")],
                "é 🙂": [("email", "bob@example.org"), ("phone", "+49 30 1234567")]}
    for i, text, *_ in documents():
        values = next((v for start, v in expected.items() if (text or "").startswith(start)), [])
        at, spans = Counter(), []
        for kind, value in values:
            start = text.index(value, at[kind])
            at[kind] = start + len(value)
            spans.append(f"{kind}:{start}:{at[kind]}")
        assert [rows[i][f"n_{k}"] for k in kinds] == [sum(v[0] == k for v in values) for k in kinds]
        assert rows[i]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [s for s in rows[i]["spans"].split(",") if s.split(":")[0] in kinds] == spans


def test_embedding_duplicates_and_neighbours(spark, folder):
    made = vectors()
    usable = [i for i, v, _ in made if i < 260]
    x = np.array([made[i][1] for i in usable])
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    label = [made[i][2] for i in usable]
    links = [(a, b) for a in usable for b in usable if a != b and label[a] is not None and label[a] == label[b] and unit[a] @ unit[b] >= 0.98]
    degree, smallest = Counter(a for a, _ in links), components(len(made), links)
    rows = by_id(queries.embedding_duplicates(spark, folder), "vec_id")
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in rows.items()} == {
        i: (degree[i], smallest[i], smallest[i] == i) for i, *_ in made}

    lists = {}
    for r in queries.embedding_neighbours(spark, folder).collect():
        lists.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert lists.keys() == {i for i in usable if i % 20 == 0}
    hits = 0
    for q, found in lists.items():
        found.sort()
        assert [r for r, *_ in found] == list(range(1, 21)) and q not in {i for _, i, _ in found}
        assert [(-s, i) for _, i, s in found] == sorted((-s, i) for _, i, s in found)
        assert [s for *_, s in found] == pytest.approx([x[q] @ x[i] for _, i, _ in found], abs=1e-12)
        true = sorted((i for i in usable if i != q), key=lambda i: (-round(float(x[q] @ x[i]), 12), i))[:20]
        hits += len({i for _, i, _ in found} & set(true))
    assert hits >= 0.9 * 20 * len(lists)


def test_page_texts(spark, folder):
    rows = sorted((r["page_id"], r["url"], r["text"], r["n_chars"]) for r in queries.page_texts(spark, folder).collect() if r["url"])
    text = "First & best part of it.\nSecond part, é."
    assert rows == [(0, "u0", text, len(text)), (1, "u1", "", 0)]
    assert queries.page_texts(spark, folder).where("url is null and text = '' and n_chars = 0").count() == 2


def test_unrepeated_bytes(spark, folder):
    rows, docs = by_id(queries.unrepeated_bytes(spark, folder)), documents()
    for (i, text, *_), (kept, n, runs) in zip(docs, test_passages.plain([d[1] for d in docs], 200)):
        assert (rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"]) == (len((text or "").encode()), n, runs)
        assert rows[i]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_embedding_codes(spark, folder):
    rows, made = by_id(queries.embedding_codes(spark, folder), "vec_id"), vectors()
    expected, books = test_vector_codes.plain([(i, v) for i, v, _ in made], 8, 16, 6)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    lost = Counter()
    for i, _, error in expected:
        lost[made[i][2]] += error
    assert {i: tuple(r.values())[1:] for i, r in rows.items()} == {
        i: ("".join(f"{c:02x}" for c in code), error, lost[made[i][2]], digest) for i, code, error in expected}


def test_token_alignment(spark, folder):
    rows, docs = by_id(queries.token_alignment(spark, folder)), documents()
    for (i, *_), (n_a, n_b, groups) in zip(docs, test_token_links.plain([d[1] for d in docs])):
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        digest = hashlib.sha256(written.encode()).hexdigest() if written else ""
        assert (rows[i]["n_a"], rows[i]["n_b"], rows[i]["n_groups"], rows[i]["groups_sha256"]) == (n_a, n_b, len(groups), digest)
