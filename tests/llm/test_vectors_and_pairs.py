"""Nearest vectors against brute force, and preference pairs on conversations made up for the tests."""

import numpy as np

from codeweave.llm import neighbours, preferences


def test_neighbours_reach_recall_and_exact_scores(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, size=(3000, 1))).astype(np.float32)
    vectors[100:400] = vectors[99]
    odd = [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [float("inf")] * 24), (9004, [None] * 24), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd + [(0, vectors[0].tolist())]
    found = {}
    for r in neighbours.neighbour_report(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    exact = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, hit in found.items():
        hit.sort()
        assert [rank for rank, _, _ in hit] == list(range(1, 21)) and query not in [i for _, i, _ in hit]
        assert all(abs(score - exact[query, i]) < 1e-9 for _, i, score in hit)
        scores = np.round(exact[query], 9)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        hits += len(set(best) & {i for _, i, _ in hit})
    assert hits >= 0.9 * 20 * len(found)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>")
    assert [(r.rank, r.vec_id) for r in neighbours.neighbour_report(few).orderBy("rank").collect()] == [(1, 2), (2, 1)]
    assert neighbours.neighbour_report(few.limit(0)).count() == 0


def test_pairs_share_a_prompt_and_mask_the_assistant(spark):
    a, b = [("system", "s"), ("user", "hi")], [("assistant", "good"), ("user", "why"), ("assistant", None)]
    rows = [(1, a + b, a + [("assistant", "bad")]), (2, a, a), (3, None, b), (4, [], [])]
    turns = "array<struct<role:string,text:string>>"
    got = {r.pair_id: r for r in preferences.format_pairs(spark.createDataFrame(rows, f"pair_id long, chosen {turns}, rejected {turns}")).collect()}
    first = got[1]
    assert first.n_common_turns == 2 and first.prompt == "<|start|>system\ns<|end|>\n<|start|>user\nhi<|end|>\n"
    learned = lambda text, mask: [text[m.start: m.start + m.length] for m in mask]
    assert learned(first.chosen_completion, first.chosen_mask) == ["good<|end|>\n", "<|end|>\n"]
    assert learned(first.rejected_completion, first.rejected_mask) == ["bad<|end|>\n"]
    assert (got[2].chosen_completion, got[2].n_common_turns) == ("", 2)
    assert got[3].prompt == "" and got[3].chosen_mask == [] and got[4].rejected_completion == ""
