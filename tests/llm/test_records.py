"""Archives, vectors and conversations against brute force, over rows made up for the tests."""

import random
from itertools import product

import numpy as np
from pyspark.sql import functions as F

from posledger.llm import chat, neighbours, warc


def test_archives_resolve_revisits(spark):
    page, other = "<p>é</p>\r\n\r\n" * 200, "x" * 1000
    rows = [(1, "http://a", page, 1), (2, "http://b/ c\n", page, 1), (3, None, page, 1), (4, "u", "short", 1), (5, "u", "short", 1),
            (6, "u", None, 1), (7, "u", "", 1), (8, "u", other, 1), (8, "u", other, 1), (None, "u", page, 1)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest int")
    found = sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_pages(pages).collect())
    size = len(page.encode())
    assert found == [(0, size, "revisit", 3), (1, size, "revisit", 3), (2, size, "revisit", 3), (3, size, "response", None),
                     (4, 5, "response", None), (5, 5, "response", None), (6, 0, "response", None), (7, 0, "response", None),
                     (8, 1000, "response", None), (8, 1000, "response", None)]
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(5000, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(5000, None, "x"), (5001, [0.0] * 24, "x"), (5002, [None] + [1.0] * 23, "x"), (5003, [float("nan")] * 24, "x"), (5004, [1.0] * 25, "x"), (None, [1.0] * 24, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string").repartition(4)
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("id") % 50 == 0, k=10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert len(found) == 100
    exact, hits = vectors.astype(float), 0
    for query, own in found.items():
        score = exact @ exact[query]
        score[query] = -np.inf
        best = np.lexsort((np.arange(5000), -np.round(score, 9)))[:10]
        hits += len({v for v, _ in own.values()} & set(best.tolist()))
        assert sorted(own) == list(range(1, 11)) and all(abs(s - score[v]) < 1e-9 for v, s in own.values())
    assert hits >= 0.9 * 1000
    assert neighbours.nearest_neighbours(table.limit(0), F.col("id") % 50 == 0).count() == 0


def cheapest(roles):
    """The lowest cost over all ways to place the turns."""
    best = chat.NEVER
    for way in product(*[chat.MOVES[r if r in chat.ROLES else None] for r in roles]):
        state, cost = chat.START, 0.0
        for before, after, price, _ in way:
            if before != state:
                break
            state, cost = after, cost + price
        else:
            best = min(best, cost + chat.ENDINGS[state][0])
    return best


def test_role_repair_is_cheapest_and_crosses_slices(spark):
    for roles in [["user", "user", "assistant"], ["assistant", None], ["system", "system", "user"], ["user", "robot", "system"]]:
        cost = sum(min(p for b, a, p, h in chat.MOVES[r if r in chat.ROLES else None] if (b, a, h) == step)
                   for r, step in zip(roles, chat.repair(roles)))
        assert cost + chat.ENDINGS[chat.repair(roles)[-1][1]][0] == cheapest(roles)
    rng = random.Random(4)  # turns made up for the test, with wrong and missing roles
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "bot"]), f"t{t}", 1)
            for c, n in ((1, 300), (2, 3), (None, 5)) for t in range(n)] + [(3, None, "user", None, 1)] * 2
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, place int")
    texts = []
    for slices in (1, 6):
        found = sorted(chat.format_conversations(turns, slices).collect(), key=lambda r: r.place)
        assert len(found) == len(rows)
        texts.append({c: "".join(r.rendered for r in found if r.conv_id == c) for c in (1, 2, 3, None)})
    roles = {c: [r.split("\n")[0] for r in t.split("<|im_start|>")[1:]] for c, t in texts[1].items()}
    for own in roles.values():
        own = own[1:] if own[0] == "system" else own
        assert own == ["user", "assistant"] * (len(own) // 2)
    assert {c: t.count("<|im_start|>") == t.count("<|im_end|>") for c, t in texts[1].items()} == dict.fromkeys(texts[1], True)
    assert chat.format_conversations(turns.limit(0)).count() == 0
