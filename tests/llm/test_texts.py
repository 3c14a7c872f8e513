"""Operators on documents against brute force, over small rows made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from posledger.llm import ngram, packing, pieces, quality, simhash, toxicity

SCHEMA = "doc_id long, text string, score string, component long"
WORDS = "river stone cloud paper green window seven market small engine tower silver morning winter".split()


def made_up(n=60, seed=1):
    """Texts of random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    say = lambda k: " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(k))
    texts = [say(rng.randrange(1, 120)) for _ in range(n)]
    passage = say(40)
    texts += [texts[0], texts[0], texts[1] + " end", "Start " + passage, passage + " stop", "ä" * 70 + passage, "ä" * 80]
    own = say(30)
    texts += [None, "", " \n\t", "one", "two words", "a" * 3000, "a " * 500, "x" * 49]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)]
    return rows + [rows[5], (None, texts[2], None, None), (None, None, None, None), (None, own + " " + own, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def components(prints, near):
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if near(prints[i], prints[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_near_duplicates_match_all_pairs(docs, none):
    rows = made_up()
    prints = [simhash.fingerprint((t or "").encode()) for _, t, *_ in rows]
    group = components(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], f"{p:016x}", first[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    assert simhash.near_duplicates(none).count() == 0


def test_one_document_of_each_group_stays(docs):
    left = [r.doc_id for r in simhash.without_near_duplicates(docs).collect()]
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None}
    assert sorted(i for i in left if i is not None) == sorted(set(groups.values()))


def test_fingerprint_by_definition():
    words = "the river Runs to the sea".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(4)]
    expected = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 2)
    assert simhash.fingerprint(b"The river\tRuns to\n the SEA") == expected


@pytest.mark.parametrize("blocks", [6, 16])
def test_buckets_and_trees_lose_no_link(blocks):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 8, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 2), dtype=np.uint64)
    prints = np.unique(rng.choice(centres, 400) ^ flips[:, 0] ^ flips[:, 1])
    keys = simhash.bucket_keys(prints, blocks, 3)
    order = np.argsort(keys.ravel(), kind="stable")
    a, b = simhash.bucket_links(keys.ravel()[order], np.repeat(prints, keys.shape[1])[order], 3)
    assert (np.bitwise_count(a ^ b) <= 3).all()
    place = {p: i for i, p in enumerate(prints.tolist())}
    linked = {frozenset((place[x], place[y])) for x, y in zip(a.tolist(), b.tolist())}
    order = list(range(len(prints)))
    found = components(order, lambda i, j: frozenset((i, j)) in linked)
    assert found == components(order, lambda i, j: (int(prints[i]) ^ int(prints[j])).bit_count() <= 3)


def test_statistics_and_rules(spark, docs, none):
    for r in quality.text_statistics(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert quality.text_statistics(none).count() == 0
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice(WORDS) + str(rng.randrange(10 ** 6)) + ("$#" if i % 4 == 0 else "ab") for _ in range(80)))
            for i in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 4 != 0).cast("int").alias("quality"))
    rules = quality.learn_quality_rules(texts, labels)
    assert len(rules) == 1 and "symbol_share >=" in str(rules[0][0])
    kept = quality.apply_quality_rules(texts, rules).where("kept")
    assert {r.doc_id for r in kept.collect()} == {i for i in range(400) if i % 4}
    assert quality.learn_quality_rules(texts, labels.limit(0)) == []


def test_disguised_words_are_restored():
    counts = np.zeros(toxicity.LETTERS ** 3)
    for word in ["idiot", "loser", "moron", "little", "allow"] * 20:
        code = toxicity._LETTER[np.frombuffer(b"  " + word.encode() + b" ", np.uint8)]
        np.add.at(counts, (code[:-2] * toxicity.LETTERS + code[1:-1]) * toxicity.LETTERS + code[2:], 1)
    model = toxicity.ToxicityModel(toxicity.LetterModel(counts), {"idiot"[:5]: 4.0, "loser": 3.0, "moron": 2.0})
    for text, evidence in {"1d10t": 4, "id-iot": 4, "an i d i o t": 4, "MOOOORON": 2, "l0ser!!": 3, "ldlot": 0, "": 0}.items():
        assert model.evidence(text.encode(), model.scanner()) == evidence, text


def test_toxicity_learns_and_keeps_clean(spark, none):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(60)) + (" grubble" * 2 if i % 5 == 0 else ""), "x")
            for i in range(300)] + [(None, None, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, evidence string")
    labels = texts.select("doc_id", (F.col("doc_id") % 5 == 0).cast("int").alias("toxic"))
    left = toxicity.without_toxic(texts, labels)
    assert left.columns == texts.columns
    assert {r.doc_id for r in left.collect()} == {i for i in range(300) if i % 5} | {None}
    assert toxicity.toxicity_scores(none, toxicity.learn_toxicity(none, labels.limit(0))).count() == 0


def test_ngram_probabilities_sum_to_one(docs, none):
    model = ngram.learn_ngrams(docs)
    tokens = [ngram.words((t or "").encode()) for _, t, *_ in made_up()]
    assert model.tokens == sum(map(len, tokens)) and model.words == len(np.unique(np.concatenate(tokens)))
    first = tokens[0][0]
    known = np.unique(np.concatenate(tokens))
    asked = np.stack([np.full(len(known), first), known, np.full(len(known), ngram.END)], 1)
    after = 10 ** model.log_probabilities(asked.ravel())[1].reshape(-1, 3)[:, 1]
    unseen = 10 ** model.log_probabilities(np.array([first, 12345, 2], np.uint64))[1][1]
    assert after.sum() + unseen == pytest.approx(1)
    assert ngram.score_texts(docs, model).count() == len(made_up())
    assert ngram.score_texts(docs, ngram.learn_ngrams(none)).where("score is null or isnan(score)").count() == 0


def brute_force_scores(texts):
    """Base score, known tokens and score of each text under a model of all of them, from plain dictionaries."""
    sentences = [[*(t or "").lower().split(), "</s>"] for t in texts]
    triples, seen = Counter(), Counter(w for s in sentences for w in s)
    pairs = Counter()
    for s in sentences:
        pairs["<s>", s[0]] += 1
        triples.update(zip(["<s>", *s], s, s[1:]))
    pairs.update((b, c) for _, b, c in triples)
    singles = Counter(b for _, b in pairs)

    def level(counts):
        times = Counter(counts.values())
        taken = ngram.discounts([times[i] for i in (1, 2, 3, 4)])
        after = {}
        for key, n in counts.items():
            total, mass = after.get(key[:-1], (0, 0))
            after[key[:-1]] = total + n, mass + taken[min(n, 3)]

        def chance(key, lower):
            if key[:-1] not in after:
                return lower
            total, mass = after[key[:-1]]
            n = counts.get(key, 0)
            return (n - taken[min(n, 3)] + mass * lower) / total
        return chance

    one, two, three = level({(w,): n for w, n in singles.items()}), level(pairs), level(triples)

    def score(s):
        total = 0
        for i, w in enumerate(s):
            p = two((s[i - 1] if i else "<s>", w), one((w,), 1 / (len(seen) + 1)))
            total += np.log10(three((s[i - 2] if i > 1 else "<s>", s[i - 1], w), p) if i else p)
        return total

    return score, lambda s: sum(np.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for w in s), lambda s: sum(w in seen for w in s)


@pytest.mark.parametrize("per_bucket", [ngram.TOKENS_PER_BUCKET, 100])
def test_ngram_scores_match_a_plain_model(docs, monkeypatch, per_bucket):
    monkeypatch.setattr(ngram, "TOKENS_PER_BUCKET", per_bucket)
    score, base, known = brute_force_scores([t for _, t, *_ in made_up()])
    model = ngram.learn_ngrams(docs)
    assert per_bucket > 100 or len(model.layout.frequent) and model.layout.spread.max() > 1
    for texts in (docs.select("doc_id", "text"), docs.selectExpr("doc_id", "concat('New ', reverse(text), ' ', text) AS text")):
        rows = {(r.doc_id, r.text): r for r in texts.join(ngram.score_texts(texts, model), "doc_id").collect()}
        assert len(rows) > 70
        for (_, text), r in rows.items():
            s = [*(text or "").lower().split(), "</s>"]
            assert (r.n_tokens, r.n_known) == (len(s), known(s))
            assert r.base_score == pytest.approx(base(s)) and r.score == pytest.approx(score(s))


def test_large_counts_are_kept_whole(tmp_path):
    keys = np.sort(np.random.default_rng(1).integers(0, 2**63, 1000).astype(np.uint64) * np.uint64(2))
    counts = np.arange(1000) * 2**33
    ngram._save(str(tmp_path), "pair", 0, keys, counts, counts % 300)
    model = ngram.NgramModel(str(tmp_path), ngram.Layout(1, keys[:0], keys[:0]), *[0] * 3, *[None] * 5)
    found = model._find("pair", np.zeros(1001, np.int64), np.r_[keys, keys[0] + np.uint64(2**40)], 2)
    assert found.tolist() == [*map(list, zip(counts.tolist(), (counts % 300).tolist())), [0, 0]]


def test_packing_keeps_every_token(docs, none):
    from collections import defaultdict
    path = packing.tokenizer_path()
    rows = packing.pack(docs, size=64).collect()
    size = lambda t: len(packing.token_ids(t or "", path)) // 4 + 1
    assert sum(r.length for r in rows) == sum(size(t) for _, t, *_ in made_up())
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= sum(r.length for r in rows) / 64 * 1.02 + 1
    assert packing.pack(none).count() == 0


def test_token_ids_match_the_tokenizer():
    import os

    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["", " ", "a  b", " a b ", "it's\n\n ok", "x  y", "äöü 12,5 | --", "tab\t here", "a b\n", "<|endoftext|>", "a <|endoftext|> b", "\x1c a"]:
        ids = np.frombuffer(packing.token_ids(text, packing.tokenizer_path()), "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_pieces_are_the_best_and_decode(docs, none):
    encoded = pieces.encode(docs)
    texts = Counter((i, t or "") for i, t, *_ in made_up())
    assert Counter((r.doc_id, r.text) for r in pieces.decode(encoded).collect()) == texts
    assert pieces.encode(none).count() == 0
    vocabulary = pieces.Vocabulary(pieces.model_path())
    score = {}
    for size, (_, scores, ids) in vocabulary.by_length.items():
        score.update({vocabulary.pieces[i]: s for i, s in zip(ids.tolist(), scores.tolist())})

    def best(word):
        found = [0.0]
        for end in range(1, len(word) + 1):
            found.append(max([found[end - 1] + vocabulary.unknown, *[found[a] + score[word[a:end]] for a in range(end) if word[a:end] in score]]))
        return found[-1]

    for word in ["▁morning", "▁unbelievable", "▁ab☃cd"]:
        ids = vocabulary.best_pieces([word])[0]
        total = sum(score[vocabulary.pieces[i]] if i in vocabulary.pieces else vocabulary.unknown / 3 for i in ids)
        assert total == pytest.approx(best(word))
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.model_path())
    assert library.decode(vocabulary.encode(["good morning"])[0]) == "good morning"


def test_small_buckets_change_no_scores(docs, monkeypatch, tmp_path):
    rows = lambda model: sorted((r.doc_id or -1, round(r.score, 6)) for r in ngram.score_texts(docs, model).collect())
    whole = rows(ngram.learn_ngrams(docs))
    monkeypatch.setattr(ngram, "TOKENS_PER_BUCKET", 10)
    model = ngram.learn_ngrams(docs, folder=str(tmp_path / "model"))
    assert model.layout.buckets > 128
    assert len(list((tmp_path / "model").iterdir())) <= 5 * 6 * 64
    assert rows(model) == whole
