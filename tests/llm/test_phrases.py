"""Collocations, whitening and balanced packing against brute force, over rows made up for the tests."""

import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from posledger.llm import balancing, collocations, whitening
from tests.conftest import duck_views
from tests.helpers import assert_same_rows


def counted(texts):
    """Occurrences of all phrases of up to five words, and of all words, by language."""
    found, totals = Counter(), Counter()
    for lang, text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", lower):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    return found, totals


def strongest(texts, least, top):
    found, n = counted(texts)
    found = {p: a for p, a in found.items() if a >= least}
    rows = []
    for (lang, words), a in found.items():
        if len(words) == 1 or any(o == lang and b >= a and len(w) > len(words) and
                                  any(w[i:i + len(words)] == words for i in range(len(w))) for (o, w), b in found.items()):
            continue
        score, _, left, right = min((1000 * a * n[lang] // (found[lang, words[:k]] * found[lang, words[k:]]), k,
                                     found[lang, words[:k]], found[lang, words[k:]]) for k in range(1, len(words)))
        rows.append((lang, -score, -a, " ".join(words).encode(), left, right, n[lang]))
    rows.sort()
    ranked = [(r, 1 + sum(o[0] == r[0] for o in rows[:i])) for i, r in enumerate(rows)]
    return [(r[0], rank, r[3].decode(), -r[2], r[4], r[5], r[6], -r[1]) for r, rank in ranked if rank <= top]


def test_collocations_match_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    words = ["New", "york", "Östlich", "the", "a", "x", "sea side", "𝄞", "don't"]
    texts = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", "\n", " ", " "])
                                                      for _ in range(rng.randrange(60)))) for _ in range(60)]
    texts += [("en", None), ("en", ""), (None, " .,.\n "), ("und", "new york the a"), ("en", "x " * 400), ("en", "x " * 400)]
    docs = spark.createDataFrame([(*t, 1, "clash") for t in texts], "lang string, text string, a int, phrase string").repartition(3)
    for slice_words, part_bytes in ((1 << 20, 1 << 22), (50, 20)):
        monkeypatch.setattr(collocations, "BYTES_PER_PART", part_bytes)
        monkeypatch.setattr(collocations, "WORDS_PER_SLICE", slice_words)
        found = sorted(map(tuple, collocations.collocations(docs, min_count=4, top=50).collect()))
        assert found == sorted(strongest(texts, 4, 50))
    assert collocations.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_match_reference_sql(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    con = duck_views(base)
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{base}/documents.parquet')")
    assert_same_rows(collocations.run_collocations(spark, base), con.sql(collocations.COLLOCATIONS_SQL))


def test_whitened_values(spark):
    rng = np.random.default_rng(6)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors[50:150] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(None, vectors[1].tolist(), 1)]
    odd = [(900, None, 1), (901, [None] + [1.0] * 5, 1), (902, [float("inf")] * 6, 1), (903, [float("nan")] * 6, 1),
           (904, [1.0] * 9, 1), (905, [], 1), (906, [1e30] * 6, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, n int").repartition(4)
    found = {(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}
    assert len(found) == 4 * 301
    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    for component in range(1, 5):
        own = np.array([found[i, component].whitened for i in range(300)])
        expected = (x - fitted.mean(0)) @ axes[:, -component] / np.sqrt(values[-component])
        assert min(abs(own - expected).max(), abs(own + expected).max()) < 1e-9
        assert found[None, component].whitened == own[1]
        assert abs(found[0, component].explained - values[-component] / values.sum()) < 1e-12
    distance = ((len(fitted) * x - fitted.sum(0)) ** 2).sum(1)
    assert [found[i, 1].deviation for i in range(300)] == distance.tolist()
    assert all(r.n == len(fitted) and r.identity_error < 1e-9 for r in found.values())
    assert whitening.whiten(table.limit(0)).count() == whitening.whiten(table.where("vec_id = 3")).count() == 0


def test_windows_differ_little():
    rng = np.random.default_rng(7)
    lengths = rng.integers(1, 1000, 400)
    loads = np.bincount(balancing.differencing(lengths, 90), lengths, 90)
    assert loads.max() - loads.min() < 200 < np.bincount(np.arange(400) % 90, lengths, 90).std() * 2
    assert sorted(np.bincount(balancing.differencing(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4])) == [14, 16]
    # A full example by hand: 5+3, 4+4 and 8 fill three windows of 8.
    assert np.bincount(balancing.near_equal_windows(np.array([8, 5, 4, 4, 3]), 8), [8, 5, 4, 4, 3]).tolist() == [8, 8, 8]


@pytest.mark.parametrize("group", [2000, 7])
def test_balanced_sequences_hold_every_token_once(spark, monkeypatch, group):
    monkeypatch.setattr(balancing, "DOCUMENTS_PER_GROUP", group)
    rng = random.Random(8)
    texts = [" ".join(rng.choice(["river", "Stone,", "größer", "42", "\n"]) for _ in range(rng.randrange(90))) for _ in range(80)]
    texts += [None, "", "x" * 5000, "word " * 3000, "a <|endoftext|> b", texts[0], texts[0]]
    rows = [(i, t, 1, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int, ids string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts]
    found = balancing.balance(docs, size=64).collect()
    seen, sequences = Counter(), {}
    for r in found:
        part = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert len(part) == r.length > 0 and crc32(part.tobytes()) == r.ids_crc32 and r.doc_tokens == len(ids[r.doc_id])
        seen.update((r.doc_id, r.start + i) for i in range(r.length))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert set(seen.values()) == {1} and len(seen) == sum(map(len, ids))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and end.bit_count() == 1
    again = spark.createDataFrame([(None, "a", 1, "")] * 3, docs.schema)
    assert sum(r.length for r in balancing.balance(again).collect()) == 6
    assert balancing.balance(docs.limit(0)).count() == 0
