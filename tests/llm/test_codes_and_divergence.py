"""Vector codes, byte-level BPE and the source audit against plain versions.  All rows here are made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import zstandard

from foldwise.llm import byte_pieces, jobs
from foldwise.llm.divergence import divergence
from foldwise.llm.vector_codes import vector_codes

NAN, INF = float("nan"), float("inf")


def save(df, folder, name):
    df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """``{id: (code, error)}`` and the codebooks' digest by the definition, one vector after another."""
    kept = {i: [math.floor(256 * x) for x in v] for i, v, _ in sorted(rows)
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // parts
    cut = {i: [v[p * width:(p + 1) * width] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in list(cut)[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(books[p]))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in cut.values():
            for p, part in enumerate(v):
                members[p, nearest(part, p)[1]].append(part)
        for (p, e), own in members.items():
            books[p][e] = [sum(x) // len(own) for x in zip(*own)]
    found = {i: [nearest(part, p) for p, part in enumerate(v)] for i, v in cut.items()}
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {i: ([e for _, e in v], sum(d for d, _ in v)) for i, v in found.items()}, digest


def test_vector_codes_match_plain_version(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i * 3 % 401, [rng.gauss(0, 0.3) for _ in range(32)], rng.choice([1, 1, 1, 2, None])) for i in range(300)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(40)]
    rows += [(2000, None, 1), (2001, [NAN] * 32, 1), (2002, [INF] * 32, None), (2003, [None] * 32, 2), (2004, [0.0] * 32, 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    rows = [tuple(r) for r in df.collect()]  # as stored in single precision
    found = jobs.compress_vectors(spark, save(df, tmp_path, "embeddings")).collect()
    expected, digest = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error) for r in found} == {
        i: ("".join(f"{e:02x}" for e in code), error) for i, (code, error) in expected.items()}
    label = {i: own for i, _, own in rows}
    sums = Counter()
    for i, (_, error) in expected.items():
        sums[label[i]] += error
    assert all(r.label_error == sums[label[r.vec_id]] and r.codebooks_sha256 == digest for r in found)


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<double>, label string, id string, code int"
    assert vector_codes(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, [0.5] * 3, "a", "x", 1), (1, [0.5] * 3, "a", "x", 1), (None, [0.25] * 5, None, None, None), (3, [], "a", "", 0),
            (4, [1e300], "a", "", 0)]
    found = vector_codes(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.id or 0, r.error) for r in found) == [(0, 0), (1, 0), (1, 0), (3, 0)]


TEXTS = [None, "", " ", "\n\n \t", "It's we'll DON'T they've", "a   b\n\n  c   d\u0085e\x1cf", "naïve café №12 ½ 日本語 テスト",
         "x" * 30_000, "  " * 500 + "end", "<|endoftext|> 12345 ..!?", "same", "same", "é ​᠎👩‍👩‍👧 ퟿", "it's " * 2000]


def test_byte_pieces_equal_the_tokenizers_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(byte_pieces, "STRETCH", 50)
    monkeypatch.setattr(byte_pieces, "BLOCK", 2000)
    rng = random.Random(2)
    signs = "ab 's'S1²٣\n\t  .,-ßЖ漢　!"
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "id", 3) for i, t in enumerate(texts)], "doc_id long, text string, id string, block int")
    found = {r.doc_id: r for r in jobs.encode_bytes(spark, save(docs.repartition(3), tmp_path, "documents")).collect()}
    own = tiktoken.Encoding("own", pat_str=byte_pieces.WORDS, special_tokens={}, mergeable_ranks=byte_pieces.token_bytes(jobs.byte_ranks()))
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = own.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids), repr(text)
        assert found[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_word_positions_are_packed_whole_and_small():
    drawn = np.exp(np.random.default_rng(3).uniform(0, 12.5, 300_000)).astype(np.int64) - 1  # few words are common, most are rare
    for numbers in (drawn, np.array([0, 191, 192, 447, 448, 16_319, 16_320, 2 ** 31 - 1]), np.array([], np.int64)):
        assert byte_pieces.unpacked(byte_pieces.packed(numbers)).tolist() == numbers.tolist()
    planes = zstandard.compress(drawn.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 9)
    assert len(byte_pieces.packed(drawn)) < 0.97 * len(planes)


def test_ids_without_a_token_decode_to_null(spark):
    rows = [(1, [0, 1]), (2, [0, 60_000]), (3, None), (4, [])]
    found = byte_pieces.byte_decoded(spark.createDataFrame(rows, "id long, ids array<int>"), jobs.byte_ranks()).collect()
    assert [None if r["bytes"] is None else bytes(r["bytes"]) for r in found] == [b'!"', None, b"", b""]


def plain_divergence(rows, top, least):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}
        common = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(common[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > common[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("wide", [1, 512])
def test_divergence_matches_plain_version(spark, monkeypatch, wide):
    from foldwise.llm import divergence as module
    monkeypatch.setattr(module, "WIDE", wide)
    rng = random.Random(wide)
    words = ["The", "the", "É", "é", "naïve", "x1y", "日本", "a-b", "𝒳"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)]
    rows = []
    for _ in range(500):
        lang, source = rng.choice(["en", "en", "de", None, "xx"]), rng.choice(["web", "web", "web", "news", "", None, "wiki"])
        start = len(source or "") * 9
        rows.append((lang, source, " ".join(rng.choices(words[start:start + 70], k=rng.randrange(60))) if lang != "xx" else "!"))
    rows += [("en", "silent", None), ("en", "silent", ""), ("en", "é", "the the")]
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "lang string, source string, text string, term string, n int")
    found = sorted(tuple(r) for r in divergence(docs.repartition(4), top=7, least_docs=10).collect())
    assert found == plain_divergence(rows, 7, 10)


def test_divergence_of_an_empty_table(spark):
    assert divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_token_folder_is_a_setting():
    assert jobs.byte_ranks().startswith(os.environ["TOKENIZER_DIR"])
