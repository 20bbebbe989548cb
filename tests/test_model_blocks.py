"""Small worked examples of the metric and model building blocks."""

from __future__ import annotations

import math

from reelcast.operators import models


def test_fm_pairwise_example(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (1, [3.0, 4.0]), (1, [5.0, 6.0]), (2, [1.0, 1.0]), (3, None)],
                               "list_id long, f array<double>")
    got = {r.list_id: (r.term, r.n_factored) for r in models.fm_pairwise(df, "list_id", "f").collect()}
    assert got == {1: (67.0, 3), 2: (0.0, 1), 3: (0.0, 0)}


def test_dice_uses_given_statistics(spark):
    df = spark.createDataFrame([(1, [0.0, 2.0]), (2, None)], "id long, v array<double>")
    out = {r.id: r.v for r in models.dice(df, "v", [0.0, 0.0], [1.0, 1.0], out_type="double").collect()}
    assert out[2] is None
    assert out[1][0] == 0.0
    assert abs(out[1][1] - 2.0 / (1 + math.exp(-2.0 / math.sqrt(1 + 1e-8)))) < 1e-12


def test_generation_reports_a_failing_batch(spark):
    from reelcast.operators.generation import generate

    prompts = spark.createDataFrame([(1, "1. a\n2. b"), (2, "1. c")], "list_id long, prompt string")

    def broken():
        def run(texts, settings):
            raise RuntimeError("backend down")  # made up for the test
        return run

    ok = {r.list_id: r for r in generate(prompts, "list_id").collect()}
    assert ok[1].reply == "[1, 2]" and ok[2].reply == "[1]" and ok[1].error is None
    bad = generate(prompts, "list_id", make_backend=broken).collect()
    assert all(r.reply is None and "backend down" in r.error for r in bad)


def test_replies_to_long_lists_stay_whole_and_cut_ones_are_marked(spark):
    from reelcast.operators.generation import generate

    prompts = spark.createDataFrame([(n, "\n".join(f"{k}. m" for k in range(1, n + 1))) for n in (3, 400)], "list_id long, prompt string")
    whole = {r.list_id: r for r in generate(prompts, "list_id").collect()}
    assert whole[400].reply == str([*range(1, 401)]) and not whole[400].truncated and not whole[3].truncated
    short = {r.list_id: r.truncated for r in generate(prompts, "list_id", max_tokens=20).collect()}
    assert short == {3: False, 400: True}
