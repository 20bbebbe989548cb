"""Operators on document texts against direct versions in plain Python, on small and odd rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from reelcast.llm import exact_dedup, language_id, line_dedup, mixing, quality, sentencepiece_codec, superminhash, text_arrays, token_counts
from reelcast.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(1, None), (2, ""), (3, "   "), (4, "one"), (5, "One"), (6, "a b c"), (7, "A B C"), (8, "123 ..."), (9, "é\n\nÉ"), (10, "word " * 30_000)]


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def similar_groups(texts, size, percent):
    """Smallest id that links lead to, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = WORD.findall(lowered(text))
        sets[i] = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies(seed, families=4, copies=14, words=60):
    draw = random.Random(seed)
    texts = {}
    for _ in range(families):
        base = [f"w{draw.randrange(400)}" for _ in range(words)]
        for _ in range(copies):
            text = list(base)
            for _ in range(draw.randrange(4)):
                text[draw.randrange(words)] = f"x{draw.randrange(9999)}"
            texts[len(texts) + 100] = " ".join(text)
    return texts


def test_near_copies_match_all_pairs(spark):
    texts = dict(ODD) | near_copies(2)
    found = superminhash.link_near_copies(frame(spark, list(texts.items())).selectExpr("*", "1 as n", "2 as id"), percent=85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == similar_groups(texts, 5, 85)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_signatures_estimate_similarity():
    draw = np.random.default_rng(7)
    for n in (1, 40, 5000):
        pool = draw.integers(0, 1 << 63, 2 * n, np.uint64)
        sets = [pool[:n], pool[: n + n // 2], pool[n:], pool[:n][::-1]]
        a, b, c, again = superminhash.signatures(sets)
        assert (a == again).all() and (a == c).mean() < 0.05
        assert abs((a == b).mean() - n / (n + n // 2)) < 0.13


def test_blocks_of_a_band_return_every_group(spark):
    """With room for few shingles a block, one band is compared in many tasks."""
    sets = {k: list(range(k // 10 * 1000, k // 10 * 1000 + 40 + k % 10)) for k in range(60)}
    members = frame(spark, [(1, k, 1 << 18, k) for k in sets], "band long, id long, n long, `group` long")
    held = frame(spark, [(k, s) for k, s in sets.items()], "id long, items array<long>")
    links = superminhash._links_in_blocks(members, held, 80).collect()
    roots = dict(zip(*(x.tolist() for x in superminhash.spanning_links(np.array([r["a"] for r in links]), np.array([r["b"] for r in links])))))
    assert {k: roots.get(k, k) for k in sets} == {k: k // 10 * 10 for k in sets}


def test_exact_copies_match_grouping(spark):
    rows = ODD + [(20, "one"), (21, "É\n\né")]
    got = {r["doc_id"]: r for r in exact_dedup.find_copies(frame(spark, rows).selectExpr("*", "1 as key"), capacity=2).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        same = [j for j, other in rows if lowered(other) == lowered(text)]
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(same), len(same), i == max(same))
        assert got[i]["text_sha256"] == hashlib.sha256(lowered(text).encode()).hexdigest()


def test_directory_splits_overfull_buckets_only():
    buckets = exact_dedup.split_directory({0: 5, 1: 5, 2: 1, 3: 1}, capacity=5, max_depth=2)
    assert buckets[2] == buckets[3] and len({buckets[0], buckets[1], buckets[2]}) == 3


def test_repeated_passages_go_but_first_and_rest_stay(spark):
    passage = " ".join(f"p{k}" for k in range(60))
    rows = [(1, f"first\n{passage}\nend"), (2, f"{passage}\nown words"), (3, f"tail\n{passage}"), (4, passage), (5, None), (6, ""), (7, "end\n"), (8, "end\n")]
    docs = frame(spark, [(i, t, "kept") for i, t in rows], "doc_id long, text string, start string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeats(docs).collect()}
    assert got == {1: rows[0][1], 2: "own words", 3: "tail", 4: "", 5: None, 6: "", 7: "end\n", 8: "end\n"}


def test_passages_of_short_lines_are_found_at_any_place(spark):
    draw = random.Random(3)
    shared = [f"line {draw.random()}" for _ in range(40)]
    texts = [(k, "\n".join([f"own {k} {j}" for j in range(k)] + shared + [f"end {k}"])) for k in range(1, 6)]
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeats(frame(spark, texts)).collect()}
    assert got[1] == texts[0][1]
    for k in range(2, 6):
        assert got[k].split("\n") == [f"own {k} {j}" for j in range(k)] + [f"end {k}"]


def test_passages_of_few_lines_are_cut_whole(spark):
    """Each passage has over fifty words, on lines of fewer, and stands in two texts between other lines."""
    draw = random.Random(4)
    rows, left = [], {}
    for k in range(60):
        lines = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(draw.choice((1, 19, 49)))) for _ in range(draw.choice((1, 3, 6)))]
        lines.insert(draw.randrange(len(lines) + 1), " ".join(f"w{draw.randrange(10**6)}" for _ in range(49)))
        lines.append(f"the last {k}")
        for i in (k, k + 100):
            rows.append((i, "\n".join([f"before {i}", *lines, f"after {i}"])))
            left[i] = rows[-1][1] if i < 100 else f"before {i}\nafter {i}"
    assert {r["doc_id"]: r["text"] for r in line_dedup.remove_repeats(frame(spark, rows)).collect()} == left


def test_first_occurrence_stays_whole_where_a_text_repeats_itself(spark):
    line = " ".join(f"w{k}" for k in range(30))
    got = line_dedup.remove_repeats(frame(spark, [(1, "\n".join([line] * 5)), (2, f"own\n\n{line}\n{line}")])).collect()
    assert {r["doc_id"]: r["text"] for r in got} == {1: f"{line}\n{line}", 2: "own\n"}


def test_language_of_held_out_and_odd_texts(spark, small):
    docs = read_table(spark, small, "documents", "doc_id", "text", "lang")
    profiles = language_id.fit_profiles(docs.where("doc_id % 2 = 0"))
    found = language_id.identify(docs.where("doc_id % 2 = 1"), profiles).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.95 * len(found)
    odd = {r["doc_id"]: r for r in language_id.identify(frame(spark, ODD).selectExpr("*", "'x' as score"), profiles).collect()}
    assert {i for i in odd if odd[i]["lang_pred"] == "und"} == {1, 2, 3, 8}
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    none = language_id.fit_profiles(docs.where("false"))
    assert {r["lang_pred"] for r in language_id.identify(frame(spark, ODD), none).collect()} == {"und"}


def test_quality_of_held_out_texts(spark, small):
    rows = read_table(spark, small, "documents", "doc_id", "text").join(read_table(spark, small, "labels"), "doc_id")
    model = quality.fit_neighbours(rows.where("doc_id % 3 != 0"))
    found = quality.score_quality(rows.where("doc_id % 3 = 0"), model).collect()
    assert sum(r["quality"] == r["predicted"] for r in found) >= 0.85 * len(found)
    assert all(0 <= r["score"] <= 1 for r in quality.score_quality(frame(spark, ODD), model).collect())
    none = quality.fit_neighbours(rows.where("false"))
    assert {r["score"] for r in quality.score_quality(frame(spark, ODD), none).collect()} == {0.5}


@pytest.mark.parametrize("block_tokens", [3, 1 << 20])
def test_token_counts_survive_any_block_size(spark, tmp_path, block_tokens):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoding = token_counts.load_encoding(ranks)
    rows = ODD[:-1] + [(30, "a few more words " * 9)]
    written = token_counts.write_token_files(frame(spark, rows).repartition(2), str(tmp_path), ranks)
    counts = written.join(token_counts.scan_token_files(spark, str(tmp_path), block_tokens=block_tokens), ["file", "document"])
    assert {r["doc_id"]: r["n_tokens"] for r in counts.collect()} == {i: len(encoding.encode_ordinary(t or "")) for i, t in rows}


def test_encoding_equals_the_model_and_decodes_back(spark):
    model = sentencepiece_codec.model_path()
    codec = sentencepiece_codec.load_codec(model)
    draw = random.Random(5)
    rows = ODD[:-1] + [(40, "".join(draw.choice("abcdethe") for _ in range(900))), (41, "the cat  sat\n" * 60), (42, "日本語テキスト" * 40), (43, "a" * 300)]
    encoded = sentencepiece_codec.encode_texts(frame(spark, rows), model, chunk_chars=50)
    got = {r["doc_id"]: r for r in sentencepiece_codec.decode_ids(encoded, model).collect()}
    assert {i: r["ids"] for i, r in got.items()} == {i: codec.model.encode(t or "") for i, t in rows}
    assert {i: r["decoded"] for i, r in got.items()} == {i: t or "" for i, t in rows}


def test_mix_follows_weights_and_hands_shortages_to_siblings_first(spark):
    rows = [(k, "a", "x", "s1", 10) for k in range(100)] + [(k, "a", "x", "s2", 10) for k in range(100, 110)]
    rows += [(k, "a", "y", "s3", 10) for k in range(110, 210)] + [(k, "b", None, "s4", 10) for k in range(210, 410)] + [(500, "b", None, "s4", None)]
    docs = frame(spark, rows, "doc_id long, domain string, lang string, source string, tokens long")
    found = mixing.mix_sources(docs, docs["tokens"], weights={}, budget_share=0.5, epochs=1).collect()
    assert len(found) == len(rows) and {r["copies"] for r in found} == {0, 1}
    given = {s: sum(r["tokens"] * r["copies"] for r in found if r["source"] == s) for s in ("s1", "s2", "s3", "s4")}
    # of 2050 tokens each domain gets 1025, each language of a 512; s2 lacks 156, which s1 gets
    assert given["s2"] == 100 and all(abs(given[s] - t) <= 10 for s, t in (("s1", 412), ("s3", 512), ("s4", 1025)))
    again = mixing.mix_sources(docs, docs["tokens"], weights={}, budget_share=3.0, epochs=4).collect()
    assert {r["copies"] for r in again if r["source"] == "s2"} == {4}


def test_mix_counts_tokens_of_texts_without_blanks(spark, tmp_path):
    rows = [(k, "日本語テキスト" * 40, "ja", "s1") for k in range(20)] + [(k, "some words " * 40, "en", "s2") for k in range(20, 40)]
    frame(spark, rows, "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    encoding = token_counts.load_encoding(token_counts.ranks_path())
    got = {r["doc_id"]: r["tokens"] for r in mixing.mix_documents(spark, str(tmp_path)).collect()}
    assert got == {i: len(encoding.encode_ordinary(t)) for i, t, *_ in rows}


def test_long_texts_are_read_in_pieces_without_a_trace(monkeypatch):
    """What the pieces of a text give is what the whole text gives."""
    draw = random.Random(8)
    lines = [" ".join(draw.choice(["the", "A", "b", "é", "word", "w" * 90]) for _ in range(draw.choice((0, 1, 3, 30, 80)))) for _ in range(900)]
    data = np.frombuffer("\n".join(lines).encode(), np.uint8)
    whole = np.array([0, len(data)])
    runs = [sorted(zip(*(x.tolist() for x in line_dedup.line_runs(data, whole))))]
    sets, counts, share = text_arrays._long_shingles(data, 4), language_id.ngram_counts(data, whole), quality._repeat_share(data, whole)
    cut = text_arrays.pieces
    monkeypatch.setattr(line_dedup, "pieces", lambda d, is_end: cut(d, is_end, 3000))
    runs.append(sorted(x for found in line_dedup._long_line_runs(data) for x in zip(*(c.tolist() for c in found))))
    assert runs[0] == runs[1]
    monkeypatch.setattr(text_arrays, "pieces", lambda d: cut(d, limit=500))
    monkeypatch.setattr(language_id, "_PIECE", 700)
    monkeypatch.setattr(quality, "_PIECE", 700)
    assert np.array_equal(sets, text_arrays._long_shingles(data, 4))
    assert all(np.array_equal(a, b) for a, b in zip(counts, language_id.ngram_counts(data, whole)))
    assert np.array_equal(share, quality._repeat_share(data, whole))
