"""Best-fit packing: every id once, no gaps, few sequences. Texts are made up."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricetrail.llm import tokenization
from pricetrail.llm.best_fit import SequencePlan, pack_best_fit
from tests.llm.test_corpus import ODD, as_ids, expected_ids, table, tokenizer


def laid_out(counts, capacity):
    """The plan's sequences, each with its pieces as (offset, length)."""
    plan = SequencePlan(counts, capacity)
    find, found = plan.places(), defaultdict(list)
    for length, n in counts.items():
        if n:
            sequence, offset = find(np.full(n, length), np.arange(n))
            for s, at in zip(sequence.tolist(), offset.tolist()):
                found[s].append((at, length))
    return plan, found


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30)))
def test_plans_fill_sequences_without_gaps(counts):
    plan, found = laid_out(counts, 40)
    assert sorted(found) == list(range(plan.sequences))
    for pieces in found.values():
        end = 0
        for at, length in sorted(pieces):
            assert at == end
            end = at + length
        assert end <= 40


def fewest_for_large(lengths, capacity):
    """Two at most fit, so the longest open sequences and the rest joins them from the shortest."""
    left, n = sorted(lengths), 0
    while left:
        longest = left.pop()
        if left and left[0] + longest <= capacity:
            left.pop(0)
        n += 1
    return n


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(14, 40), st.integers(0, 9)))
def test_large_pieces_take_the_fewest_sequences(counts):
    plan = SequencePlan(counts, 40)
    assert plan.sequences == fewest_for_large([k for k, n in counts.items() for _ in range(n)], 40)


def test_small_pieces_fill_the_gaps():
    counts = {1500: 1000, 700: 900, 300: 2000, 40: 9000, 5: 20000, 2048: 7}
    plan, _ = laid_out(counts, 2048)
    assert plan.sequences <= sum(k * n for k, n in counts.items()) / 2048 * 1.01 + 1


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_documents_hold_every_id_once(spark, capacity):
    texts = ODD * 4
    rows = pack_best_fit(table(spark, texts), tokenizer("word_bpe_49k.json"), "words", 0, capacity).collect()
    for doc_id, ids in enumerate(expected_ids("word_bpe_49k.json", texts, 0)):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [(r.piece, r.start) for r in own] == list(enumerate(range(0, len(ids), capacity)))
        assert sum((as_ids(r.ids) for r in own), []) == ids
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= capacity
    assert pack_best_fit(table(spark, ODD).limit(0), tokenizer("word_bpe_49k.json"), "words", 0).count() == 0


LINES = ["one\ntwo\nthree", "a\n\nb", "a\n\n\nb c", "a \nb", "a\n b", "\na", "a\n", "a\t\nb", "a\r\nb", "a\n\t\tb", "a b c",
         "it's\n'tis don't!!", "word.*** (so) ...", "tail... \"quoted,\" x--y", "\x1c a\x1fb c", " a b\n", "ÉÑ ß!?\nÖl.",
         "H\u0331 J\u030c. E\u0301A THE The. ÉCOLE, École İI ΑΣ"]


@pytest.mark.parametrize("name,cut", [("word_bpe_49k.json", "words"), ("byte_bpe_50k.json", "spaces")])
def test_encoder_equals_the_tokenizer_when_its_cache_is_full(monkeypatch, name, cut):
    monkeypatch.setattr(tokenization, "CACHED_STRETCHES", 5)
    texts = (LINES + ODD) * 2
    encoder = tokenization.TextEncoder(tokenizer(name), cut)
    assert [as_ids(next(encoder.encode([t]))) for t in texts] == [ids[:-1] for ids in expected_ids(name, texts, 0)]


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB é\n\t .,'s1*"), max_size=12))
def test_encoder_equals_the_tokenizer_on_any_white_space(text):
    for name, cut in (("word_bpe_49k.json", "words"), ("byte_bpe_50k.json", "spaces")):
        encoder = tokenization.text_encoder(tokenizer(name), cut)
        want = encoder._tokenizer.encode(text, add_special_tokens=False).ids
        assert as_ids(next(encoder.encode([text]))) == want, text


@pytest.mark.parametrize("name, cut", [("word_bpe_49k.json", "words"), ("byte_bpe_50k.json", "spaces")])
def test_encoder_holds_few_stretches_however_many_a_text_has(monkeypatch, name, cut):
    monkeypatch.setattr(tokenization, "CACHED_STRETCHES", 200)
    encoder = tokenization.TextEncoder(tokenizer(name), cut)
    letters = "abcdefghij"
    words = ["".join(letters[int(d)] for d in str(i)) for i in range(5_000)]
    assert len(list(encoder.encode([" ".join(words), ", ".join(words)]))) == 2
    assert max(len(held) for held in vars(encoder).values() if isinstance(held, dict)) <= 200
