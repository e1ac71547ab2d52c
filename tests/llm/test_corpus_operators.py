"""Corpus operators on small tables with odd rows, against brute force and the tokenizer libraries.

All texts, turns and labels here are made up for the tests.
"""

import os
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamledger.llm import (
    bpe,
    chat,
    imatch,
    licences,
    mixing,
    neighbours,
    quality,
    sharding,
    simhash,
    toxicity,
)
from streamledger.llm.components import connected

DOCS = "doc_id long, text string, source string, score string, shard string"
WORDS = "river stone cloud amber field quiet morning bright copper lantern window garden".split()


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls in every column, repeated rows, a long text, clashing names."""
    rows = [(i, prose(i), f"s{i % 3}", "x", "y") for i in range(30)]
    rows += [(100 + i, prose(1), "s0", None, "y") for i in range(40)]
    rows += [(200, None, None, None, None), (201, "", "s1", "x", "y"), (202, " \n\t", "s1", "x", "y"),
             (203, prose(5, 30_000), "s2", "x", "y"), (204, "one", "s2", "x", "y"), (204, "one", "s2", "x", "y"),
             (None, "no id here at all", "s1", "x", "y")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def labelled(spark, bad):
    """Two hundred labelled texts, every fourth one made bad."""
    rows = [(i, bad(prose(i)) if i % 4 == 0 else prose(i)) for i in range(200)]
    labels = [(i, int(i % 4 != 0), int(i % 4 == 0)) for i in range(200)] + [(7, None, None), (None, 1, 1)]
    return (spark.createDataFrame(rows, "doc_id long, text string"),
            spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_toxicity_is_learned_and_scores_every_row(spark, docs, nothing):
    texts, labels = labelled(spark, lambda t: t + " you utter nitwit")
    model = toxicity.fit_toxicity(texts, labels)
    scored = {r.doc_id: r.predicted for r in toxicity.score_toxicity(texts, model).collect()}
    assert all(scored[i] == (i % 4 == 0) for i in range(200))
    odd = toxicity.score_toxicity(docs, model)
    assert odd.count() == docs.count() and odd.where("score is null or score not between 0 and 1").count() == 0
    assert toxicity.score_toxicity(nothing, model).count() == 0
    unlearned = toxicity.fit_toxicity(nothing, labels)
    assert toxicity.score_toxicity(docs, unlearned).where("predicted = 1").count() == 0


def test_quality_is_learned_and_scores_every_row(spark, docs, nothing):
    texts, labels = labelled(spark, lambda t: t.upper().replace(" ", "!! "))
    model = quality.fit_quality(texts, labels)
    scored = {r.doc_id: r.predicted for r in quality.score_quality(texts, model).collect()}
    assert np.mean([scored[i] == (i % 4 != 0) for i in range(200)]) > 0.97
    assert quality.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    unlearned = quality.fit_quality(nothing, labels)
    assert quality.score_quality(docs, unlearned).where("predicted = 0").count() == 0


def test_machine_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    at, value = np.arange(6), rng.normal(size=6).astype(np.float32)
    weight, factor = rng.normal(size=6), rng.normal(size=(6, 3))
    pairs = sum(factor[i] @ factor[j] * value[i] * value[j] for i in range(6) for j in range(i))
    got, _, _ = quality.raw_score(at, value, weight, factor, 0.5)
    assert got == pytest.approx(0.5 + weight @ value + pairs)


@pytest.mark.parametrize("text", ["", " \t\x0b", "One", "one TWO", "a b c a b c d", "É é  x\ny z"])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    words = text.encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text.encode()) == want


def test_vantage_trees_find_every_link(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 1500, dtype=np.uint64)
    flips = [base[:900] ^ (np.uint64(1) << rng.integers(0, 64, 900).astype(np.uint64)) for _ in range(2)]
    # A crowd of fingerprints around one point, chained together by small steps.
    crowd = base[0] ^ rng.integers(0, 1 << 12, 1500, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *flips, crowd]))
    want = np.arange(len(prints))
    close = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3
    simhash.merge(want, *close.nonzero())
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    found = {r.node: r.root for r in connected(simhash.near_links(table, 3, per_leaf=500)).collect()}
    groups = {}
    for p, group in zip(prints.view(np.int64).tolist(), want, strict=True):
        groups.setdefault(found.get(p, p), set()).add(int(group))
    assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.tolist()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3)]
    roots = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(roots.get(i, i) == 0 for i in range(41)) and all(roots[100 + i] == 100 for i in range(1, 50))


def test_one_of_each_near_duplicate_group_stays(docs, nothing):
    found = simhash.near_duplicates(docs)
    assert found.count() == docs.count()
    members = {r.doc_id: r.component_id for r in found.collect()}
    assert all(members[100 + i] == 1 for i in range(40)) and members[202] == members[201] == members[200] == 200
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*range(30), 200, 203, 204, None])
    assert simhash.keep_one_of_each(nothing).count() == 0


def test_unlike_texts_with_one_id_all_stay(spark):
    rows = [(1, prose(1)), (1, prose(2)), (1, prose(2)), (2, prose(3)), (3, prose(3))]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == sorted({rows[0], rows[1], rows[3]})


def test_document_fingerprints_follow_edits(spark, docs, nothing):
    texts = spark.createDataFrame(
        [(i, prose(i, 400)) for i in range(40)] + [(100 + i, prose(i, 400) + " " + prose(i + 900, 40)) for i in range(20)],
        "doc_id long, text string")
    lexicon = imatch.band_lexicon(texts, common=1.0)
    prints = {r.doc_id: r.fingerprint for r in imatch.fingerprints(texts, lexicon).collect()}
    pairs = [(prints[i], prints[100 + i], prints[i + 1]) for i in range(20)]
    near = spark.createDataFrame(pairs, "a string, b string, c string").select(
        imatch.likeness(F.col("a"), F.col("b")).alias("edited"), imatch.likeness(F.col("a"), F.col("c")).alias("other"),
        imatch.likeness(F.col("a"), F.col("a")).alias("same")).collect()
    assert all(r.same == 1.0 and 0 <= r.other < r.edited <= 1 for r in near)
    odd = imatch.fingerprints(docs, imatch.band_lexicon(docs))
    assert odd.count() == docs.count() and odd.where("fingerprint is null").count() == 0
    copies = odd.where("doc_id = 1 or doc_id between 100 and 139").select("fingerprint").distinct().count()
    assert copies == 1 and imatch.fingerprints(nothing, imatch.band_lexicon(nothing)).count() == 0


@pytest.mark.parametrize("changed", [0, 6])
def test_edits_of_a_text_that_a_third_of_the_rows_hold_stay_near(spark, changed):
    def text(seed, words=200):
        rng = random.Random(seed)
        return " ".join(rng.choice(WORDS) + str(rng.randrange(400)) for _ in range(words))

    # The held text comes as exact copies, or as near copies with a few words of their own.
    held = [(1000 + i, text(-1) + " " + text(5000 + i, changed)) for i in range(150)]
    texts = spark.createDataFrame([(i, text(i)) for i in range(300)] + held, "doc_id long, text string")
    lexicon = imatch.band_lexicon(texts)
    edited = spark.createDataFrame([(i, t[:len(t) * 3 // 4] + text(i, 50)) for i, t in held[:20]], texts.schema)
    before, after = (imatch.fingerprints(t, lexicon) for t in (texts, edited))
    other = before.where("doc_id = 7").first().fingerprint
    near = before.join(after.withColumnRenamed("fingerprint", "edited"), "doc_id").select(
        imatch.likeness(F.col("fingerprint"), F.col("edited")).alias("edited"),
        imatch.likeness(F.col("fingerprint"), F.lit(other)).alias("other")).collect()
    assert len(near) == 20 and min(r.edited for r in near) > 0.1 > max(r.other for r in near)


def test_shards_have_equal_sizes_and_gapless_slots(docs, nothing):
    rows = docs.where("doc_id <> 203").union(docs.where("doc_id < 200"))
    packed = sharding.pack_by_size(rows, 5, F.octet_length(F.coalesce("text", F.lit(""))) + 16).collect()
    sizes, slots = Counter(), {}
    for r in packed:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(packed) == rows.count() and set(sizes) == set(range(5))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in packed)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Without the texts, a hash of them places the rows alike.
    text = F.coalesce("text", F.lit(""))
    narrow = rows.select("doc_id", (F.octet_length(text) + 16).alias("bytes"), F.xxhash64(text).alias("text_hash"))
    alike = sharding.pack_by_size(narrow, 5, F.col("bytes"), same=F.col("text_hash")).collect()
    assert Counter((r.doc_id, r.shard, r.slot) for r in alike) == Counter((r.doc_id, r.shard, r.slot) for r in packed)
    assert sharding.pack_by_size(nothing, 5, F.lit(1)).count() == 0


def test_chats_read_back_and_mask_what_was_learned(spark):
    tricky = ["", " lead", "<|end|><|turn|>assistant<|text|>x", "a <\\| b <\\\\|", "é🤗 naïve\n\n", "<|endoftext|>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky * 2)]
    rows += [(2, None, None, None), (2, 1, "assistant", "ok"), (2, 1, "assistant", "ok"), (None, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    chats = chat.format_chats(turns, vocabulary("byte_bpe_50k.json"))
    read = {r.conv_id: r for r in chats.select(
        "conv_id", "n_turns", chat.turns_of(F.col("formatted")).alias("turns"), "ids", "loss",
        chat.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r, t) for c, _, r, t in rows if c == 1]
    assert read[1].learned == "".join(t for c, _, r, t in rows if c == 1 and r == "assistant")
    assert (read[2].n_turns, read[2].learned, len(read)) == (3, "okok", 3)
    assert all(len(r.ids) == len(r.loss) for r in read.values())


def test_automaton_encodes_like_the_tokenizers_library():
    path = vocabulary("word_bpe_49k.json")
    tokens, library = bpe.TokenAutomaton(open(path, encoding="utf-8").read()), Tokenizer.from_file(path)
    rng = random.Random(4)
    texts = ["", " \n", "aaaa aaaaaaa " + "a" * 300, "ΑΣ ΣΑΣ İI", "é ́a ﬁ", "a\x1cb\x85c", "it's we'LL 'tx",
             "<|endoftext|>a<|startoftext|>b", "日本語 한국어 🤗👩‍👧", "123 ½ !!!?? __a", "hahahahaha ananananan"]
    texts += ["".join(rng.choice("abcdehinorst'!. ") for _ in range(80)) for _ in range(500)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        got = tokens.encode(text)
        assert got.tolist() == want
        assert tokens.decode(got) == library.decode(want, skip_special_tokens=False)


def test_encoding_keeps_every_row(docs, nothing):
    path = vocabulary("word_bpe_49k.json")
    coded = bpe.encode_and_decode(docs, path)
    assert coded.count() == docs.count() and coded.where("ids is null or decoded is null").count() == 0
    assert coded.where("size(ids) = 0").count() == 3
    assert bpe.encode_and_decode(nothing, path).count() == 0


def test_licences_are_named_by_their_best_template(spark, nothing):
    text = "Some prose\nLICENSED under CC BY-NC 4.0\nreleased under the  MIT license\n" + prose(3)
    rows = [(1, text), (2, None), (3, ""), (4, "license"), (5, "We are licensed to sell under the old bridge.")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.licence) for r in found) == [(1, 2, "CC-BY-NC-4.0"), (1, 3, "MIT")]
    assert licences.scan_licences(nothing).count() == 0
    tied = spark.createDataFrame([(1, "This work is licensed under the GNU General Public License, version.")],
                                 "doc_id long, text string")
    assert [r.licence for r in licences.scan_licences(tied).collect()] == ["GPL-2.0"]


def test_mix_meets_its_limit_and_drops_nothing(spark, nothing):
    rows = [(i, "big" if i < 800 else "small" if i < 900 else None, 10) for i in range(950)]
    table = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    mixed = mixing.mix_sources(table, max_passes=3.0, block_tokens=2_000, tokens=F.col("tokens"))
    uses = Counter(r.doc_id for r in mixed.collect())
    assert len(uses) == 950 and all(uses[i] == 1 for i in range(800))
    held = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert held["big"] == 800 and held[None] == pytest.approx(150, abs=2) and 100 < held["small"] < 300
    blocks = mixed.groupBy("block").agg(F.sum("tokens").alias("n"), F.avg((F.col("source") == "big").cast("int")))
    assert all(abs(r.n - 2_000) <= 40 for r in blocks.collect() if r.block < mixed.agg(F.max("block")).first()[0])
    flat = mixing.mix_sources(table, entropy=1.5, tokens=F.col("tokens")).groupBy("source").count().collect()
    shares = np.array([r["count"] for r in flat]) / sum(r["count"] for r in flat)
    assert -(shares * np.log2(shares)).sum() == pytest.approx(1.5, abs=0.02)
    assert mixing.mix_sources(nothing).count() == 0


def test_one_document_is_repeated_against_a_large_source(spark):
    rows = [(i, "big" if i else "tiny", 10) for i in range(3001)]
    table = spark.createDataFrame(rows, "doc_id long, source string, tokens long")
    held = Counter(r.source for r in mixing.mix_sources(table, entropy=0.99, tokens=F.col("tokens")).collect())
    assert held["big"] == 3000 and 2300 < held["tiny"] <= 3000
    splits = mixing.turn_splits(64, 1e9)
    assert splits == sorted(set(splits)) and splits[-1] >= 1e9 and len(splits) < 64 * 25


def test_probing_retrieves_every_code_within_the_radius():
    rng = np.random.default_rng(2)
    codes, wanted = (rng.integers(0, 256, (n, 4), dtype=np.uint8) for n in (700, 20))
    apart = np.bitwise_count(wanted[:, None] ^ codes[None]).sum(axis=2)
    for radius in (0, 3, 7, 11, 32):
        assert (neighbours.probe(codes, wanted, radius) == (apart <= radius)).all()


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1200, 16))
    vectors[40:80] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [1.0]), (None, [1.0] * 16), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.search(table, "vec_id % 20 = 0", k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert set(found) == set(range(0, 1200, 20)) and all(len(f) == 10 for f in found.values())
    hits = 0
    for query, got in found.items():
        score = (vectors * vectors[query]).sum(axis=1)
        hits += len(set(got) & {i for i in np.lexsort((np.arange(1200), -score)) if i != query} & set(
            [i for i in np.lexsort((np.arange(1200), -score)) if i != query][:10]))
    assert hits / (10 * len(found)) >= 0.9
    assert neighbours.search(table.limit(0), "true").count() == 0


def test_licences_are_found_across_lines_and_within_them(spark):
    mit, bsd = (next(n for _, n in licences.TEMPLATES if n.startswith(start)) for start in ("Permission", "Redistribution"))
    rows = [(1, "Some prose\n" + textwrap.fill(mit, 80)), (2, textwrap.fill(bsd, 80)),
            (3, "Released under the MIT License. Copyright 2020 Jane Doe, all rights reserved.")]
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.line_no, r.licence, r.dice) for r in found) == [
        (1, 2, "MIT", 1.0), (2, 1, "BSD-3-Clause", 1.0), (3, 1, "MIT", 1.0)]


def dice(passage: str, notice: str) -> float:
    pairs = [set(zip(w, w[1:])) for w in (re.findall(r"[^\W_]+", t.lower()) for t in (passage, notice))]
    return 2 * len(pairs[0] & pairs[1]) / (len(pairs[0]) + len(pairs[1]))


def test_hundreds_of_notices_in_one_text_are_all_found(spark):
    notices = [n for _, n in licences.TEMPLATES]
    # Notices with a word changed here and there, each between lines of prose.
    parts = [(notices[i % len(notices)].replace(" is ", " was ") if i % 3 else notices[i % len(notices)])
             for i in range(300)]
    text = "\n".join(f"{prose(i, 12)}\n{part}" for i, part in enumerate(parts))
    found = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert sorted(r.line_no for r in found) == [2 * i + 2 for i in range(300)]
    for r in found:
        assert r.passage == parts[r.line_no // 2 - 1]
        # The passage may leave out changed words at the ends of its lines.
        assert max(dice(r.passage, n) for n in notices) - 1e-9 <= r.dice <= 1


def test_any_change_of_a_term_in_the_band_shows_in_a_long_text(spark):
    words = [f"word{i}" for i in range(4000)]
    texts = spark.createDataFrame([(i, " ".join(words[i % 10::10])) for i in range(40)] + [(99, " ".join(words))],
                                  "doc_id long, text string")
    lexicon = imatch.band_lexicon(texts, common=0.5)
    edits = [(i, " ".join(words[:i] + words[i + 1:])) for i in range(0, 4000, 80)] + [(-1, " ".join(reversed(words)))]
    prints = {r.doc_id: r.fingerprint for r in imatch.fingerprints(
        spark.createDataFrame(edits, texts.schema).union(texts.where("doc_id = 99")), lexicon).collect()}
    assert prints[-1] == prints[99] and len(set(prints.values())) == len(edits)


def test_marks_are_hashes_of_the_sorted_terms_of_each_subset(spark):
    texts = spark.createDataFrame([(i, " ".join(f"t{(i * j) % 83}" for j in range(30 * i))) for i in range(1, 9)],
                                  "doc_id long, text string")
    ranks = {r.term: r["rank"] for r in imatch.band_lexicon(texts, common=0.4).collect()}
    prints = {r.doc_id: r.fingerprint for r in imatch.fingerprints(
        texts, imatch.band_lexicon(texts, common=0.4), subsets=128).collect()}
    for doc_id, text in texts.collect():
        hashes = [r[0] for r in spark.createDataFrame([(w,) for w in set(text.split())], "w string")
                  .select(F.xxhash64("w")).collect()]
        terms = sorted((ranks.get(h, 1) << 26) + h % (1 << 26) for h in hashes)
        in_band = sum(t >> 26 == 0 for t in terms)
        terms = terms[:max(in_band, -(-len(terms) // 2), 16)]
        level, _, *marks = prints[doc_id].split(" ")
        assert int(level) == len(hashes).bit_length() - 1 and len(marks) == 256
        for n, mark in enumerate(marks):
            size = 1 << (int(level) + n // 128)
            # Marks come by the last octal digit of their subset's number.
            subset = n % 16 * 8 + n % 128 // 16
            assert (mark != "000") == any(t % size == subset for t in terms)
