"""Corpus operators against brute force, round trips and held-out accuracy.

All texts and vectors are made up for these tests.
"""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pricetrail.llm import personal_data, pieces, quality, sketches
from pricetrail.llm.components import connected_components
from pricetrail.llm.embedding_duplicates import embedding_duplicates
from pricetrail.llm.fingerprints import Fingerprint, PrefixHashes, compare_texts, likeness
from pricetrail.llm.near_duplicates import near_duplicates, without_near_duplicates
from pricetrail.llm.packing import cut_lengths, pack_documents
from pricetrail.llm.shingles import shingle_set, similar
from pricetrail.llm.storage import open_folder
from pricetrail.llm.suffix_tree import corpus_counts, fit_tree, score_texts
from pricetrail.llm.token_files import TokenFileReader, read_token_files, write_token_files
from pricetrail.llm.token_totals import TokenTotals
from pricetrail.session import fresh_dir

ODD = ["", None, " ", "\n\n", "a", "Word word, WORD.", "two  spaces\tand\r\nlines ", "é ß 名前 😀 ▁x",
       "<|endoftext|> is plain text", "x" * 3000, "the cat sat on the mat. " * 400]
DOCUMENTS = "doc_id long, text string, lang string, source string, ids string, score string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, t, None, "s", "ids", "score") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


def expected_ids(name, texts, end):
    model = Tokenizer.from_file(tokenizer(name))
    model.encode_special_tokens = True
    return [model.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_token_files_give_back_all_ids_in_order(spark):
    folder = fresh_dir(spark, "tokens")
    write_token_files(table(spark, ODD), folder, tokenizer("word_bpe_49k.json"), "words", end_id=2)
    rows = sorted(read_token_files(spark, folder).collect())
    want = expected_ids("word_bpe_49k.json", ODD, 2)
    assert [as_ids(r.ids) for r in rows] == want
    assert [r.start for r in rows] == [sum(map(len, want[:i])) for i in range(len(want))]


def test_token_file_finds_one_document_and_notices_damage(spark):
    folder = fresh_dir(spark, "tokens")
    name = write_token_files(table(spark, ODD).coalesce(1), folder, tokenizer("word_bpe_49k.json"), "words").first().file
    files, root = open_folder(folder)
    with files.open_input_file(f"{root}/{name}") as stream:
        reader = TokenFileReader(stream)
        k = int(reader.doc_ids[-1])
        assert as_ids(reader.find(k)[0]) == expected_ids("word_bpe_49k.json", [ODD[k]], 2)[0][:-1]
        reader._checks = reader._checks ^ 1
        with pytest.raises(ValueError):
            reader.ids_at(0)


def test_packing_covers_every_id_once_without_gaps(spark):
    rows = pack_documents(table(spark, ODD * 5), tokenizer("byte_bpe_50k.json"), "spaces", 0, capacity=64).collect()
    want = expected_ids("byte_bpe_50k.json", ODD * 5, 0)
    for doc_id, ids in enumerate(want):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert sum((as_ids(r.ids) for r in own), []) == ids
    for sequence in {r.sequence_id for r in rows}:
        own = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sum(r.length for r in own) <= 64
    assert all(sum(cut_lengths(n, 1024)) == n for n in range(5000))


def near_copies():
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in rng.integers(0, 10_000, 120)]
    texts = [None, "", "a b", "A  b", "one"]
    for _ in range(60):
        copy = list(base)
        for k in rng.integers(0, 120, rng.integers(0, 6)):
            copy[k] = f"n{rng.integers(1_000_000)}"
        texts.append(" ".join(copy))
    return texts + texts[5:9] + [" ".join(f"z{i}" for i in rng.integers(0, 10**6, 50)) for _ in range(20)]


def test_near_duplicates_match_all_pairs(spark):
    texts = near_copies()
    sets = [shingle_set(t or "", 4) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                if group[i] != group[j] and similar(sets[i], sets[j], 80):
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    rows = sorted(near_duplicates(table(spark, texts), size=4).collect())
    assert [(r.n_shingles, r.component_id) for r in rows] == [(len(s), g) for s, g in zip(sets, group)]
    kept = without_near_duplicates(table(spark, texts), size=4)
    assert kept.columns == table(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [50, 60, 80])
def test_sets_at_the_threshold_share_a_band(percent):
    rng = np.random.default_rng(percent)
    for _ in range(200):
        both, one, other = np.split(rng.integers(0, 1 << 63, 200, dtype=np.uint64), [2 * percent, 100 + percent])
        keys = [sketches.band_keys(sketches.samples(np.concatenate([both, own])), *sketches.bands_for(percent))
                for own in (one, other)]
        assert (keys[0] == keys[1]).any()
    assert sketches.bands_for(80) == (24, 4)
    with pytest.raises(ValueError):
        sketches.bands_for(1)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(7, 7), (500, 400)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(101)} | {400: 400, 500: 400}


def test_quality_learns_from_texts_alone(spark):
    good = [f"A calm line about thing {i} and its {i * 7} parts, told plainly." for i in range(150)]
    bad = [f"BUY!! NOW!! {i}!! $$$ ### WIN!! WIN!! WIN!! {i * 3}%%%" for i in range(150)]
    docs = table(spark, good + bad + ["", None])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels.where("doc_id % 3 <> 0"))
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, model).collect()}
    held_out = [i for i in range(300) if i % 3 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i < 150) for i in held_out]) > 0.97
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    kept = quality.of_good_quality(docs, model)
    assert kept.schema == docs.schema and kept.count() < 170
    assert quality.fit_quality(docs, labels.where("false")).score("any") == 0.5


def test_factorisation_sum_equals_all_pairs():
    rng = np.random.default_rng(1)
    model = quality.FactorisationMachine(0.2, rng.normal(size=50), rng.normal(size=(50, 4)))
    numbers, values = np.arange(0, 50, 7), rng.random(8)
    pairs = sum(model.vectors[a] @ model.vectors[b] * x * y
                for i, (a, x) in enumerate(zip(numbers, values)) for b, y in zip(numbers[:i], values[:i]))
    margin = model.margins(numbers, values, np.zeros(1, dtype=int))[0][0]
    assert margin == pytest.approx(0.2 + model.weights[numbers] @ values + pairs)


def test_strict_spans_and_redaction(spark):
    # Invented addresses and numbers.
    texts = {"mail a.b@c.example, or a@b.c_x@d.e": "email:5:18,email:23:28,email:28:34",
             "😀 1.2.3.4.5.6.7.8 and 999.1.1.1": "ip:2:9,ip:10:17",
             "4111 1111-1111 1111 or 4111 1111 1111 1112": "card:0:19",
             "+1 (724) 555-0100. +12": "phone:0:17", "": "", None: ""}
    spans = personal_data.strict_spans(F.coalesce("text", F.lit("")))
    rows = table(spark, list(texts)).select("text", personal_data.as_text(spans).alias("found")).collect()
    assert {r.text: r.found for r in rows} == texts
    masked = personal_data.without_personal_data(table(spark, ["call +1 (724) 555-0100 now", None]), personal_data.SpanModel())
    assert masked.columns == table(spark, []).columns
    assert {r.text for r in masked.collect()} == {"call <phone> now", None}


def test_numbers_side_by_side_are_found_one_by_one(spark):
    # Invented numbers; the first three cards pass the Luhn check, the others do not.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222221", "4111111111111112"]
    texts = [f"paid with {cards[i % 5]} on day {i}, call +1 ({200 + i}) 555-0{100 + i} or see 2024-01-{10 + i % 20} 1{i % 10}:30"
             for i in range(400)]
    model = personal_data.fit_spans(table(spark, texts))
    pairs = {f"cards {cards[0]} {cards[1]} here": "cards <card> <card> here",
             f"call +1 (724) 555-0100 {cards[2]} now": "call <phone> <card> now",
             "made 2024-01-15 10:30 in time": "made 2024-01-15 10:30 in time"}
    masked = personal_data.without_personal_data(table(spark, list(pairs)), model).collect()
    assert {r.text for r in masked} == set(pairs.values())


def test_spans_are_learnt_from_every_document(spark):
    # Made-up numbers stand only in the 500 documents that come last by the hash of their id.
    last = spark.range(20_500).orderBy(F.xxhash64("id").desc()).limit(500).withColumn("text", F.expr(
        "concat('call +1 (', 200 + id % 700, ') 555-0', 100 + id % 900, ' or see 2024-01-', 10 + id % 20, ' 10:30')"))
    docs = spark.range(20_500).join(last, "id", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("text", F.lit("no numbers")).alias("text"))
    model = personal_data.fit_spans(docs)
    assert model.trees and personal_data.KINDS.index("phone") in model.thresholds


def test_embedding_links_match_double_precision(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(8, 24))
    rows = [(i, (base[i % 8] + rng.normal(size=24) * (i % 5) * 0.12).tolist(), i % 2) for i in range(200)]
    rows += [(200 + i, rows[3][1], 1) for i in range(5)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [1.0]]
    rows += [(300 + i, v, 0) for i, v in enumerate(odd)] + [(400, rows[0][1], None)]
    found = {r.vec_id: r for r in embedding_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(found) == len(rows)
    for label in (0, 1):
        own = [r for r in rows if r[2] == label and r[0] < 300]
        unit = np.array([r[1] for r in own])
        unit /= np.linalg.norm(unit, axis=1)[:, None]
        links = unit @ unit.T >= 0.93
        ids = np.array([r[0] for r in own])
        least = ids.copy()
        for _ in own:
            least = np.where(links, least, 1 << 40).min(axis=1)
        assert [(found[i].n_links, found[i].component_id) for i in ids] == list(zip(links.sum(axis=1) - 1, least))
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(300, 306), 400])


def test_fingerprints(spark):
    text = "some words of a text that is long enough " * 20
    other = text[:333] + "#" + text[334:]
    a, b = PrefixHashes(text), PrefixHashes(other)
    assert a.common_extension(0, b, 0) == 333 and a.common_extension(334, b, 334) == len(text) - 334
    assert a.common_extension(41, b, 0) == 333
    rows = table(spark, [text, "", None]).withColumn("other", F.lit(text))
    found = {r.doc_id: r for r in compare_texts(rows, ["other"]).collect()}
    assert found[0].near_other == 1 and found[0].fingerprint == found[0].other_fingerprint
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_other == 0
    assert [found[i].same_start_other for i in range(3)] == [len(text), 0, 0]


def test_stored_fingerprints_give_the_likeness_wherever_the_shared_text_lies(spark):
    text = " ".join(f"word{i * i % 977}" for i in range(500))
    edited = [text[:9] + "#" + text[9:], text[2000:] + text[:2000], text[:1000] + "##" + text[1100:], "x" * 4000,
              text[:len(text) * 2 // 3] + " ".join(f"other{i * 7 % 991}" for i in range(170)), text * 2]
    found = {r.doc_id: r for r in
             compare_texts(table(spark, edited).withColumn("other", F.lit(text)), ["other"]).collect()}
    for i, expected in enumerate([1, 1, 1 - 100 / len(text), 0, 2 / 3, 1 / 2]):
        row = found[i]
        assert row.near_other == pytest.approx(expected, abs=0.1)
        assert row.near_other == likeness(*map(Fingerprint.read, (row.fingerprint, row.other_fingerprint)))


def test_repetitive_texts_have_short_fingerprints():
    for text in ("a" * 100_000, "ab" * 50_000, "one line again\n" * 9_000):
        assert len(str(Fingerprint.of(text))) < 2_500
        assert likeness(Fingerprint.of(text), Fingerprint.of(text)) == 1


def library_pieces(model, text):
    """The library's ids; it reads U+2581 as a space, so that goes in as another character without a piece."""
    ids = " ".join(map(str, model.encode(text.replace("▁", "\U0010ffff"))))
    as_bytes = lambda c: " ".join(str(model.piece_to_id(f"<0x{b:02X}>")) for b in c.encode())
    return [int(i) for i in ids.replace(as_bytes("\U0010ffff"), as_bytes("▁")).split()]


@pytest.mark.parametrize("chunk", [50, pieces.CHUNK])
def test_pieces_are_those_of_the_library_in_chunks_too(spark, chunk):
    path = tokenizer("piece_bpe_32k.model")
    texts = [*ODD, "no" * 300, "a  b   c " * 30, "and that is whatever they understand", "名前東京都の人" * 40,
             "thewordsofthistexthavenospacesbetweenthem" * 9]
    encoded = pieces.encode_pieces(table(spark, texts), path, chunk=chunk)
    assert (encoded.where("part > 0").count() > 0) == (chunk == 50)
    decoded = {r.doc_id: r for r in pieces.decode_pieces(encoded, path).collect()}
    model = SentencePieceProcessor(model_file=path)
    for i, text in enumerate(texts):
        assert decoded[i].text == (text or "")
        assert as_ids(decoded[i].ids) == library_pieces(model, text or "")


def test_pieces_of_words_solved_together_are_those_of_each_alone():
    encoder = pieces.PieceEncoder(tokenizer("piece_bpe_32k.model"))
    words = ["▁tokens", "▁a", "▁▁▁", "x\ny\tz", "▁internationalisation", "12345", "▁été", "aaaaaaaaaaaaaaaaaaaaaaaa"]
    encoder.learn(words)
    assert encoder._solved.keys() == set(words)
    assert all(encoder._solved[w] == encoder._best(w) for w in words)


def test_token_totals_ignore_repeats_and_follow_revisions(spark):
    totals = TokenTotals(spark, fresh_dir(spark, "totals"))
    rows = lambda *r: spark.createDataFrame(r, "source string, lang string, tokenizer string, n_tokens long, change int")
    totals.commit("first", rows(("a", "en", "v1", 10, 1), ("a", "en", "v1", 5, 1), (None, None, "v1", None, 1)))
    for _ in range(2):
        totals.commit("second", rows(("a", "en", "v1", 10, -1), ("a", "en", "v1", 12, 1), ("b", "en", "v1", 3, 1)))
    totals.commit("third", rows(("b", "en", "v1", 3, -1)))
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "v1", 2, 17), (None, None, "v1", 1, 0)}


def test_language_model_prefers_text_like_its_training(spark):
    texts = ["the cat sat on the mat and the dog sat too"] * 300 + ["zq xv jk wq pz", "", None]
    docs = table(spark, texts)
    counts = corpus_counts(docs.where("doc_id < 290")).cache()
    rows = {r.doc_id: r for r in score_texts(docs, counts, fit_tree(counts)).collect()}
    assert rows[0].n_tokens == 12 and rows[0].n_known == 12 and rows[300].n_known == 1
    assert rows[0].train_tokens == 290 * 12
    n, v = 290 * 12, 9
    known = [870, 290, 580, 290, 870, 290, 290, 870, 290, 580, 290, 290]
    assert rows[0].base_score == pytest.approx(sum(np.log10((c + 1) / (n + v + 1)) for c in known))
    assert rows[295].score / 12 > rows[300].score / 6 and rows[301].n_tokens == rows[302].n_tokens == 1


def test_span_trees_learn_from_a_format_that_is_one_row_of_many(spark):
    plain = [F.lit(0.0).alias(name) for name in personal_data._FEATURES[1:]]
    odd_one = F.col("id") == 12_345
    formats = spark.range(40_000).select(
        odd_one.cast("double").alias("length"), *plain, F.lit(2).alias("kind"),
        odd_one.cast("double").alias("label"), F.when(odd_one, 40_000.0).otherwise(1.0).alias("n"))
    model = personal_data._fit_trees(formats)
    score = lambda length: model.score([F.lit(length), *[F.lit(0.0)] * len(plain), F.lit(2.0)])
    row = spark.range(1).select(score(1.0).alias("strict"), score(0.0).alias("other")).first()
    assert row.strict > 0 > row.other
