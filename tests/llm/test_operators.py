"""The training-data operators against brute force, public tokenizers and held-out labels.

All texts, labels and vectors are made up for the tests.
"""

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from requestlens.llm import (
    byte_bpe,
    cover_tree,
    fingerprints,
    language_id,
    language_model,
    packing,
    quality,
    sharding,
    simhash_dedup,
    toxicity,
    vector_dedup,
)
from requestlens.llm.tables import labelled_sample, local_groups

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"
ODD = [None, "", " ", "\n\t", "a", "x" * 30_000, "naïve Ünï ǰ J̌", "don't  stop\x85now\x1c!", "<|endoftext|> A b", "日本語のテキスト", "12 34", "!?"]


def made_up_texts(n, seed=1, words=None):
    draw = random.Random(seed)
    words = words or ["stone", "river", "cloud", "amber", "tiger", "lemon", "quiet", "maple", "ocean", "ember", "the", "of"]
    return [" ".join(draw.choice(words) + draw.choice(["", "s", "ed"]) for _ in range(draw.randint(1, 80))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base = made_up_texts(60)
    return [*ODD, *base, *base[:10], base[0] + " end"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None, None, "clash") for i, t in enumerate(texts)] + [(3, "repeated id", None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(70)] + [(None, 1, 1), (5, None, None)], "doc_id long, quality int, toxic int")


def test_next_document_and_equal_fingerprints(spark, texts, empty):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in fingerprints.edit_sensitivity(docs).collect()}
    plain = [t or "" for t in texts]
    for i, text in enumerate(plain):
        half = len(text) // 2
        edited = text[: len(text) - half] + plain[i - 1][:half]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].n_chars == len(text) and 0 <= found[i].near_edited <= 1
    assert found[len(ODD)].fingerprint == found[len(ODD) + 60].fingerprint
    assert fingerprints.edit_sensitivity(empty).count() == 0


def test_neighbours_are_found_across_blocks(spark):
    rows = spark.range(500).select((F.col("id") * 7).alias("k"), F.col("id").cast("string").alias("v"))
    found = fingerprints.with_next_row(rows, "k", ["v"], rows_per_block=9).collect()
    assert len(found) == 500 and all(int(r.next_v) == (int(r.v) - 1) % 500 for r in found)


def test_syncmers_by_brute_force(spark):
    rule = fingerprints.Syncmers(k=5, s=2, size=1000)
    rows = [(t,) for t in made_up_texts(20, 3)]
    df = fingerprints.add_fingerprint(spark.createDataFrame(rows, "t string"), "t", "f", rule)
    tokens = F.transform(F.regexp_extract_all("t", F.lit(r"\S{1,8}"), F.lit(0)), lambda x: F.xxhash64(x))
    pairs = F.transform(tokens, lambda x, i: F.xxhash64(x, F.get(tokens, i + 1)))
    for r in df.select("f", F.size(tokens).alias("n"), pairs.alias("p")).collect():
        runs = [r.p[i : i + 4] for i in range(r.n - 4)]
        chosen = {tuple(x) for x in runs if min(x) in (x[0], x[-1])}
        assert len(r.f) == len(chosen) or r.n < 5


def test_anchors_locate_a_changed_passage_of_a_long_text(spark):
    words = [f"w{i}" for i in range(20_000)]
    changed = [*words[:9000], *[f"v{i}" for i in range(50)], *words[9050:]]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed))], "doc_id long, text string")
    one, two = fingerprints.edit_sensitivity(docs).orderBy("doc_id").collect()
    assert 0.99 < one.near_next < 1 and one.near_next == two.near_next
    hashes = [{r.fingerprint[i : i + 8] for i in range(0, len(r.fingerprint), 8)} for r in (one, two)]
    assert np.isclose(one.near_next, len(hashes[0] & hashes[1]) / len(hashes[0] | hashes[1]))
    differing = {tuple(a) for a in one.anchors} ^ {tuple(a) for a in two.anchors}
    assert len(differing) > 30 and all(8996 < at < 9050 for at, _ in differing)


def test_unspaced_texts_keep_their_anchors_when_shifted(spark):
    draw = random.Random(8)
    text = "".join(chr(draw.randrange(0x4E00, 0x9FA5)) for _ in range(400)) + "𠀀𠀁𠀂" * 5
    rows = [(0, text), *[(i, "前" * i + text) for i in range(1, 8)]]
    df = fingerprints.add_anchors(spark.createDataFrame(rows, "shift int, t string"), "t", "a")
    found = {r.shift: {(at - r.shift, h) for at, h in r.a} for r in df.collect()}
    assert len(found[0]) > 200 and all(found[0] <= found[i] for i in found)


def test_shards_are_minimal_whole_and_gapless(spark, docs, empty):
    rows = sharding.shard_documents(docs, 5).collect()
    assert len(rows) == docs.count() and {r.shard for r in rows} <= set(range(5))
    by_text = {}
    for r in rows:
        by_text.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(empty, 5).count() == 0


def test_smallest_largest_shard_by_brute_force(spark):
    groups = spark.range(300).select(F.xxhash64("id").alias("text_hash"), (F.col("id") % 37 * 11 + 5).alias("bytes"))
    sizes = [r.bytes for r in groups.orderBy("text_hash").collect()]

    def shards_needed(capacity):
        used, room = 1, capacity
        for size in sizes:
            if size > room:
                used, room = used + 1, capacity
            room -= size
        return used

    best = next(c for c in range(max(sizes), sum(sizes)) if shards_needed(c) <= 7)
    cuts = sharding.minimax_cuts(groups, 7)
    shard = sum(((F.col("text_hash") > c).cast("int") for c in cuts), F.lit(0))
    assert groups.groupBy(shard).agg(F.sum("bytes").alias("b")).agg(F.max("b")).first()[0] == best


def test_cover_tree_pairs_by_brute_force():
    draw = np.random.default_rng(2)
    a = np.repeat(draw.normal(size=(40, 8)), 5, axis=0) + draw.normal(0, 0.12, (200, 8))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    for b, same in ((a, True), (a[50:150], False)):
        i, j = cover_tree.close_pairs(a, b, 0.93, same)
        expected = {(x, y) for x, y in np.argwhere(a @ b.T >= 0.93).tolist() if not same or x != y}
        assert len(i) == len(expected) and set(zip(i.tolist(), j.tolist(), strict=True)) == expected


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 20, "rows_per_pivot": 15}])
def test_vector_groups_by_brute_force(spark, sizes):
    draw = np.random.default_rng(4)
    vectors = np.repeat(draw.normal(size=(30, 6)), 4, axis=0) + draw.normal(0, 0.15, (120, 6))
    vectors[7] = vectors[6]
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(200 + i, v, 1) for i, v in enumerate(odd)] + [(300, vectors[0].tolist(), None)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(df, **sizes).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    lowest = np.arange(120)
    for _ in range(120):
        lowest = np.array([lowest[n].min() for n in near])
    for i in range(120):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (near[i].sum() - 1, lowest[i], lowest[i] == i)
    assert all(found[i].n_links == 0 and found[i].kept for i in found if i >= 200)
    assert vector_dedup.near_duplicate_vectors(df.limit(0)).count() == 0


def test_quality_and_toxicity_learn_and_take_odd_rows(spark, docs, empty, labels):
    clean, junk = made_up_texts(200), [t.replace(" ", " ### ") for t in made_up_texts(200, 2)]
    features = np.array([quality.text_features(t.encode()) for t in clean + junk])
    truth = np.repeat([1, 0], 200)
    model = quality.fit(features[::2], truth[::2], rounds=30)
    assert ((model.score(features[1::2]) >= 0.5) == truth[1::2]).mean() > 0.97
    rude = [t + " nasty brute " + t for t in made_up_texts(200, 5)]
    toxic = toxicity.fit([*clean[::2], *rude[::2]], np.repeat([0, 1], 100))
    assert np.mean([toxic.score(t) >= 0.5 for t in rude[1::2]]) > 0.97
    assert np.mean([toxic.score(t) >= 0.5 for t in clean[1::2]]) < 0.03
    for score in (quality.score_quality, toxicity.score_toxicity):
        rows = score(docs, labels).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert score(docs, labels.limit(0)).count() == docs.count()
        assert score(empty, labels).count() == 0


def test_labelled_sample_holds_the_lowest_hashes(spark):
    ids = spark.range(6000).select(F.col("id").alias("doc_id"))
    documents = ids.withColumn("text", F.col("doc_id").cast("string"))
    found = labelled_sample(documents, ids.withColumn("quality", F.lit(1)), "quality", 300).collect()
    lowest = ids.orderBy(F.xxhash64("doc_id")).limit(300).collect()
    assert {r.text for r in found} == {str(r.doc_id) for r in lowest} and len(found) == 300


def test_toxicity_keeps_the_share_of_toxic_labels(spark):
    rows = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("nothing tells these apart").alias("text"))
    labels = rows.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias("toxic"))
    for rows_per_class in (30, 600):
        assert abs(toxicity.train(rows, labels, rows_per_class).score("nothing") - 0.1) < 0.03


def test_packing_keeps_every_token(docs, texts, empty):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack_documents(docs.where("score is not null"), capacity=256, most_open=4).collect()
    whole, places = {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        whole[r.doc_id] = whole.get(r.doc_id, []) + np.frombuffer(r.tokens, "<u4").tolist()
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        assert whole[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert packing.pack_documents(empty).count() == 0


def test_byte_bpe_equals_the_public_library(docs, texts, empty):
    import tiktoken

    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    public = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = docs.where("score is not null").select("doc_id", byte_bpe.encode("text").alias("ids"))
    rows = rows.withColumn("back", byte_bpe.decode("ids")).collect()
    for r in rows:
        assert r.ids == public.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.back).decode() == (texts[r.doc_id] or "")
    assert byte_bpe.encoding_round_trip(empty).count() == 0


def test_language_model_counts_and_beats_them(docs, empty):
    rows = language_model.score_held_out_fold(docs).collect()

    def held(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    words = {(r.doc_id, r.text): language_model.words_of((r.text or "").encode()) for r in docs.collect()}
    counts = {}
    for (i, _), own in words.items():
        for w in own if not held(i) else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    log = {w: np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for own in words.values() for w in own}
    expected = sorted((i, len(w), sum(map(log.__getitem__, w))) for (i, _), w in words.items())
    found = sorted((r.doc_id, r.n_tokens, r.base_score) for r in rows)
    assert np.allclose(np.array(found, float), np.array(expected, float), atol=1e-6)
    assert all(r.train_tokens == total and r.score < 0 for r in rows)
    assert language_model.score_held_out_fold(empty).count() == 0


def test_language_model_learns_contexts_from_every_document(spark):
    # Only documents of the upper half of id hashes, none of the lower, have the two words in turn.
    docs = spark.range(8000).withColumn("upper", F.pmod(F.xxhash64("id"), F.lit(1_000_000)) >= 500_000)
    chance = [F.when(F.rand(i) < 0.5, F.lit("left")).otherwise(F.lit("right")) for i in range(16)]
    turns = F.when(F.col("upper"), F.lit("left right " * 8)).otherwise(F.concat_ws(" ", *chance))
    docs = docs.select(F.col("id").alias("doc_id"), turns.alias("text"), "upper")
    scores = language_model.score_documents(docs, F.lit(True)).join(docs, "doc_id").where("upper")
    assert scores.agg(F.avg((F.col("score") - F.col("base_score")) / F.col("n_tokens"))).first()[0] > 0.2


def test_languages_by_held_out_texts(docs, empty):
    kinds = {"aa": ["stone", "river", "cloud"], "bb": ["größe", "straße", "über"]}
    data = [(t, k) for k, w in kinds.items() for t in made_up_texts(80, 6, w)]
    model = language_id.fit(*map(list, zip(*data[::2], strict=True)), steps=60, rows=32)
    shares = model.pooled([t.encode() for t, _ in data[1::2]])
    assert np.mean([model.languages[i] == k for i, (_, k) in zip(shares.argmax(axis=1), data[1::2], strict=True)]) > 0.97
    rows = {r.doc_id: r for r in language_id.identify_languages(docs).collect()}
    assert rows[0].lang_pred == rows[1].lang_pred == rows[10].lang_pred == "und" and rows[4].lang_pred == "en"
    assert language_id.identify_languages(empty).count() == 0


def plain_simhash(text, shingle=3):
    """The fingerprint bit by bit, as an unsigned number."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w]
    parts = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(p.encode(), seed=42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def reached(values, radius):
    """For each value, the lowest place of its group, by comparing all pairs again and again."""
    lowest = list(range(len(values)))
    while True:
        before = lowest
        lowest = [min(m for m, w in zip(before, values, strict=True) if (v ^ w).bit_count() <= radius) for v in values]
        if lowest == before:
            return lowest


def test_simhash_groups_by_brute_force(spark, texts, empty):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    values = [plain_simhash(t) for t in texts]
    lowest = reached(values, 2)
    rows = sorted(simhash_dedup.simhash_components(docs).collect())
    assert [(r.doc_id, r.fingerprint, r.component_id) for r in rows] == [(i, f"{v:016x}", m) for i, (v, m) in enumerate(zip(values, lowest, strict=True))]
    kept = simhash_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(lowest)
    assert simhash_dedup.simhash_components(empty).count() == 0
    assert simhash_dedup.drop_near_duplicates(empty).count() == 0


def test_repeated_ids_keep_a_row_each(docs):
    assert simhash_dedup.simhash_components(docs).count() == docs.count()


@pytest.mark.parametrize("radius, crowd", [(1, 64), (2, 64), (2, 1), (3, 64), (3, 5), (4, 1)])
def test_bucket_links_connect_what_all_pairs_do(spark, radius, crowd):
    """Small and crowded buckets both give the groups of a comparison of all pairs."""
    draw = random.Random(radius)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(12):
            values.add(value)
            value ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, radius + 2)))
    values = sorted(values)
    place = {simhash_dedup.signed(v): i for i, v in enumerate(values)}
    frame = spark.createDataFrame([(v,) for v in place], "fingerprint long")
    links = [(place[r.a], place[r.b]) for r in simhash_dedup.links_within(frame, radius, crowd).distinct().collect()]
    groups = local_groups(len(values), np.array([a for a, _ in links], int), np.array([b for _, b in links], int))
    assert groups.tolist() == reached(values, radius)


def test_crowded_bucket_is_dealt_over_salts(spark):
    crowd = spark.range(5000).select((F.col("id") * 2).alias("fingerprint"))
    met = simhash_dedup.bucket_meetings(crowd, 2)
    keys = [p for p in met._jdf.queryExecution().executedPlan().toString().split("\n") if "hashpartitioning(mask" in p and "salt" in p]
    assert len(keys) >= 2
    assert met.groupBy("mask", "key").agg(F.count("*").alias("found"), F.max("n").alias("n")).where("found <> n").count() == 0


def test_covering_tables_miss_no_close_pair(spark):
    draw = random.Random(3)
    for radius in (1, 2, 3):
        masks = simhash_dedup.covering_masks(radius)
        for _ in range(300):
            flips = sum(1 << b for b in draw.sample(range(64), radius))
            assert any(not flips & m for m in masks)
