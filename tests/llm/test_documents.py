"""Languages, personal data, shards, embeddings and chat texts.  All rows are made up."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from coursetrack.llm import chat_views, language_id, personal_data, sharding, vector_dedup
from coursetrack.llm.tables import numbered


def test_languages_of_held_out_documents(spark, small):
    found = language_id.document_languages(spark, small)
    labels = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_spans_and_odd_rows(spark):
    greek, latin = "το και της στη από " * 20, "the and of with from " * 20
    docs = spark.createDataFrame([(1, greek, "el"), (2, latin, "en"), (3, None, "en"), (4, " 12 ", None)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs)
    mixed = docs.union(spark.createDataFrame([(5, latin * 2 + greek, None)], docs.schema))
    found = {r.doc_id: r for r in language_id.identify_languages(mixed, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["el", "en", "und", "und", "en"]
    assert [s.lang for s in found[5].spans] == ["en", "el"]
    untrained = language_id.train_language_model(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, untrained).collect()} == {"und"}


def test_unlabelled_documents_stay(spark):
    rows = [(1, "the and of"), (2, "και"), (3, None), (4, " 12 "), (5, "")]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_personal_data_positions(spark):
    parts = ["a", "b.c", "@", "x@y.z", ".", "..", "-", "_", " ", "1", "+1 (988) 555-2485", "é", "😀", "q@r.s_t@u.v", "+"]
    draw = np.random.default_rng(2)
    texts = {i: "".join(draw.choice(parts, draw.integers(0, 14))) for i in range(1500)}
    docs = spark.createDataFrame([*texts.items(), (9000, None)], "doc_id long, text string")
    spans = personal_data.personal_spans(docs).where("base").collect()
    for kind, pattern in PLAIN.items():
        wanted = {(i, m.start(), m.end()) for i, t in texts.items() for m in re.finditer(pattern, t)}
        if kind == "phone":
            wanted = {w for w in wanted if 10 <= len(re.sub("[^0-9]", "", texts[w[0]][w[1] : w[2]])) <= 15}
        assert {(s.doc_id, s.start, s.end) for s in spans if s.kind == kind} == wanted


def test_contexts_find_unseen_identifiers(spark):
    known = [(i, f"please call me at +1 (200) 555-{1000 + i} today") for i in range(30)]
    unseen = [(100, "please call me at 555-7788 today"), (101, "it took 5577 days and 1234 nights")]
    docs = spark.createDataFrame(known + unseen, "doc_id long, text string")
    spans = personal_data.personal_spans(docs).where("NOT base").collect()
    assert [(s.doc_id, s.kind, s.start, s.end) for s in spans] == [(100, "phone", 18, 26)]
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[100] == "please call me at <phone> today" and masked[101] == unseen[1][1]


def test_contexts_find_grouped_numbers_and_short_addresses(spark):
    # Made-up numbers and addresses.
    known = [(i, f"please call me at +1 (200) 555-{1000 + i} or write a mail to user{i}@example.org, unit 7 phone +1 (300) 555-{1000 + i}") for i in range(30)]
    unseen = {100: "please call me at 555 7788, thanks", 101: "write a mail to jane@corp today", 102: "unit 7 phone 555-7799", 103: "lunch @ noon in 12 34 days"}
    docs = spark.createDataFrame(known + [*unseen.items()], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).where("doc_id >= 100").collect()}
    assert masked == {100: "please call me at <phone>, thanks", 101: "write a mail to <email> today", 102: "unit 7 phone <phone>", 103: unseen[103]}


def test_shards_have_near_equal_bytes(spark):
    rows = [(i, "word " * (i % 97)) for i in range(4000)] + [(9000 + i, "the same text") for i in range(2000)] + [(1, None), (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    shards = sharding.kd_shards(docs, {"length": F.char_length("text")}, shards=5)
    sizes = [r.held for r in shards.groupBy("shard").agg(F.sum("size").alias("held")).collect()]
    assert shards.count() == len(rows) and len(sizes) == 5 and max(sizes) < 1.05 * min(sizes)
    placed = numbered(shards, "shard", ["doc_id", "text_crc32"], "slot", rows_per_bucket=100)
    for r in placed.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect():
        assert r.n == r.slots == r.last + 1
    assert sharding.kd_shards(docs.limit(0), {"length": F.char_length("text")}, shards=5).count() == 0


def test_equal_texts_share_a_shard(spark):
    rows = [(i, f"text {i} " + "word " * (i % 50)) for i in range(3000)]
    copies = [(10_000 * g + i, f"copied {g} " * 20) for g in range(1, 9) for i in range(40 * g)]
    docs = spark.createDataFrame(rows + copies, "doc_id long, text string")
    shards = sharding.kd_shards(docs, {"length": F.char_length("text")}, shards=6)
    found = {r.doc_id: r for r in shards.collect()}
    held = [sum(r.size for r in found.values() if r.shard == s) for s in range(6)]
    assert len(found) == len(rows + copies) and max(held) < 1.05 * min(held)
    assert all(len({found[i].shard for i, _ in copies if i // 10_000 == g}) == 1 for g in range(1, 9))


def test_embedding_groups_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    near = draw.standard_normal((30, 16))[draw.integers(0, 30, 900)] + 0.02 * draw.standard_normal((900, 16))
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16]
    rows = [(i, v.tolist()) for i, v in enumerate(near)] + [(2000 + i, near[0].tolist()) for i in range(20)] + [(3000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    ids, vectors = [i for i, _ in rows[:920]], np.array([v for _, v in rows[:920]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= 0.95
    for i, row in zip(ids, linked):
        assert found[i].n_links == row.sum() - 1 and found[i].component_id == ids[row.argmax()]
    assert all(found[3000 + i].n_links == 0 and found[3000 + i].kept for i in range(len(odd)))


def test_secrets_are_found_by_look_and_by_context(spark):
    # Made-up keys; short ones are known by the words before them alone.
    draw = np.random.default_rng(8)
    key = lambda n: "".join(draw.choice(list("0123456789abcdef"), n))
    rows = [(i, f'set token = "{key(40)}" here') for i in range(40)] + [(100 + i, f'set token = "{key(4)}{1000 + i}ab" here') for i in range(20)]
    clean = [(200, "room 1024 and year 2020 of the internationalisation2020project"), (201, "see page 4711")]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows + clean], "doc_id long, text string, _spans string, _text_id int")
    masked = {r.doc_id: r for r in personal_data.mask_personal_data(docs).collect()}
    assert all(masked[i].text == 'set token = "<secret>" here' for i, _ in rows)
    assert all(masked[i].text == text and masked[i]._spans == "x" for i, text in clean)


def test_ip_and_card_equal_brute_force(spark):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    draw = np.random.default_rng(4)
    parts = ["1.2.3.4", ".", "255", "256.", "0", "1.1", " ", "-", "4111 1111 1111 1111", "4111111111111111", "79927398713", "x", "5", "  "]
    texts = {i: "".join(draw.choice(parts, draw.integers(0, 9))) for i in range(1500)}
    spans = personal_data.personal_spans(spark.createDataFrame([*texts.items()], "doc_id long, text string")).where("base").collect()
    found = {kind: {(s.doc_id, s.start, s.end) for s in spans if s.kind == kind} for kind in ("ip", "card")}
    matches = lambda pattern: ((i, m) for i, t in texts.items() for m in re.finditer(pattern, t))
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    assert found["ip"] == {(i, m.start(), m.end()) for i, m in matches(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)") if all(int(p) <= 255 for p in m.group().split("."))}
    assert found["card"] == {(i, m.start(), m.end()) for i, m in matches(r"[0-9]([\x20-]?[0-9])+") if 14 <= len(digits(m)) <= 19 and luhn(digits(m))}


def test_long_conversations_keep_their_system_turns(spark):
    rows = [(1, 0, "system", "Be kind"), *[(1, i, "ann" if i % 2 else "bob", f"t{i}") for i in range(1, 600)], (2, None, "x\n<|im_end|>", "hi")]
    views = chat_views.speaker_views(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    ann = {v.part: v for v in views if v.speaker == "ann"}
    assert [ann[p].n_turns for p in range(3)] == [256, 257, 89]
    assert all(v.text.startswith("<|im_start|>system\nBe kind<|im_end|>\n") for v in ann.values())
    assert "".join(v.text for _, v in sorted(ann.items())).count("<|im_start|>") == 602
    (odd,) = [v for v in views if v.conv_id == 2]
    assert odd.speaker == "x < |im_end|>"


def test_each_speaker_has_a_view(spark):
    rows = [(1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None), (None, 0, "cy", "alone"), (2, 0, "system", "no one")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    views = {(r.conv_id, r.speaker): r for r in chat_views.speaker_views(turns).collect()}
    assert set(views) == {(1, "ann"), (1, "bob"), (1, "unknown"), (None, "cy")}
    bob = views[1, "bob"]
    assert [bob.text[s.start : s.end] for s in bob.learnt] == ["Hello"] and bob.n_turns == 4
    assert "<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n" in bob.text
