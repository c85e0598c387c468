"""Test token ids against the uncached tokenizer, and bin packing against exhaustive search."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailspark.llm import queries, tokens
from retailspark.llm.bin_plan import BinPlan
from retailspark.llm.packing import (
    assemble_sequences,
    pack_pieces,
    tokenize_into_pieces,
)
from retailspark.llm.tokens import WordCachingTokenizer
from retailspark.llm.vocabularies import BPE_TOKENIZER_FILE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_tables,
)
from tests.support import spark_to_pandas

CAPACITY = 30
small_instances = st.lists(st.integers(1, CAPACITY) | st.integers(7, 14), max_size=10)


@cache
def plain_tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(BPE_TOKENIZER_FILE)))


def plain_ids(text):
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def get_bin_contents(plan):
    bins = defaultdict(list)
    for placement in plan.placements:
        for item_index in range(placement.n_items):
            bin_items = bins[placement.first_bin + item_index // placement.per_bin]
            assert (
                sum(bin_items)
                == placement.first_offset
                + item_index % placement.per_bin * placement.length
            )
            bin_items.append(placement.length)
    return [bins[bin_id] for bin_id in range(plan.n_bins)]


@cache
def fewest_bins(lengths, loads=()):
    if not lengths:
        return len(loads)
    feasible_bins = [
        bin_id for bin_id, load in enumerate(loads) if load + lengths[0] <= CAPACITY
    ]
    candidates = [
        [*loads[:bin_id], loads[bin_id] + lengths[0], *loads[bin_id + 1 :]]
        for bin_id in feasible_bins
    ]
    return min(
        fewest_bins(lengths[1:], tuple(sorted(candidate)))
        for candidate in [*candidates, [*loads, lengths[0]]]
    )


def best_fit_loads(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(deadline=None, max_examples=500)
@given(small_instances)
def test_fixed_bins_belong_to_an_optimal_packing(lengths):
    plan = BinPlan(Counter(lengths), CAPACITY)
    remaining_lengths = sorted(
        (
            length
            for bin_items in get_bin_contents(plan)[plan.n_fixed_bins :]
            for length in bin_items
        ),
        reverse=True,
    )
    assert plan.n_fixed_bins + fewest_bins(tuple(remaining_lengths)) == fewest_bins(
        tuple(sorted(lengths, reverse=True))
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(3, 5), max_size=200))
def test_remaining_bins_match_best_fit_decreasing(lengths):
    plan = BinPlan(Counter(lengths), CAPACITY)
    bins = get_bin_contents(plan)
    remaining_bins = bins[plan.n_fixed_bins :]
    assert sorted(sum(bins, [])) == sorted(lengths) and all(
        0 < sum(bin_items) <= CAPACITY for bin_items in bins
    )
    assert sorted(map(sum, remaining_bins)) == best_fit_loads(sum(remaining_bins, []))


def test_reduction_fixes_bins_of_up_to_three_items():
    plan = BinPlan(Counter([29, 22, 8, 14, 9, 7, 6, 6, 6, 6]), CAPACITY)
    assert get_bin_contents(plan)[: plan.n_fixed_bins] == [[29], [22, 8], [14, 9, 7]]


def test_plan_size_does_not_grow_with_item_count():
    histogram = {length: 10**9 + length**2 % 997 * 10**6 for length in range(1, 2049)}
    plan = BinPlan(histogram, 2048)
    assert len(plan.placements) < 10 * 2048 and sum(
        placement.n_items for placement in plan.placements
    ) == sum(histogram.values())


def test_word_caching_matches_uncached_tokenizer(spark):
    tokenizer = WordCachingTokenizer(
        spark.sparkContext, resolve_tokenizer_path(BPE_TOKENIZER_FILE)
    )
    fragments = st.sampled_from(
        [
            " ",
            " ",
            "\n",
            "\t",
            " ",
            " ",
            "\x1c",
            "a",
            "é",
            "'s",
            "7",
            "<|endoftext|>",
            "🍮",
        ]
    )

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(st.none() | st.lists(fragments).map("".join) | st.text(), min_size=1)
    )
    def assert_ids_match(texts):
        encoded = tokenizer.encode(pa.array(texts, pa.string()))
        assert [list(encoded.row(index)) for index in range(len(texts))] == list(
            map(plain_ids, texts)
        )

    assert_ids_match()
    with pytest.raises(ValueError, match="byte-level"):
        WordCachingTokenizer(
            spark.sparkContext, resolve_tokenizer_path("word_bpe_49k.json")
        )


def test_cached_words_are_not_reencoded_next_to_accents_or_newlines(spark, monkeypatch):
    tokenizer = WordCachingTokenizer(
        spark.sparkContext, resolve_tokenizer_path(BPE_TOKENIZER_FILE)
    )
    cache_misses = []
    tokenizer.encode(pa.array(["Un thé vert café noir.\nUn"]))
    original_ids_of = tokenizer._ids_of
    text = "Un café vert.\nUn thé noir"
    monkeypatch.setattr(
        tokenizer,
        "_ids_of",
        lambda words: cache_misses.extend(words) or original_ids_of(words),
    )
    assert (
        list(tokenizer.encode(pa.array([text])).values) == plain_ids(text)
        and cache_misses == []
    )


def test_cache_collisions_and_eviction_preserve_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 2)
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_IDS", 10_000)
    tokenizer = WordCachingTokenizer(
        spark.sparkContext, resolve_tokenizer_path(BPE_TOKENIZER_FILE)
    )
    similar_words = [
        f"{'a' * length}{suffix}"
        for length in range(35)
        for suffix in ("", "b", "\0", "é", ".\n")
    ]
    text = " ".join(
        similar_words + [f"a{chr(codepoint)}b" for codepoint in range(0x500)]
    )
    for _ in range(5):
        assert list(tokenizer.encode(pa.array([text])).values) == plain_ids(text)


def test_query_packs_every_token_once_without_gaps(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 2047,
        " a" * 2048,
        generate_text(50_000),
        *[generate_text(11 * seed, seed) for seed in range(80)] * 2,
    ]
    actual = spark_to_pandas(
        queries.packed_documents(
            spark, write_tables(tmp_path, documents=make_documents_df(spark, texts))
        )
    )
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*plain_ids(text), 0], "<u4")
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                [doc_id, piece, start, end - start, zlib.crc32(ids[start:end])]
            )
    assert (
        sorted(
            actual[["doc_id", "piece", "start", "length", "ids_crc32"]]
            .to_numpy()
            .tolist()
        )
        == expected
    )
    sorted_pieces = actual.sort_values("offset")
    ends = sorted_pieces.groupby("sequence_id").length.cumsum()
    assert (
        list(ends - sorted_pieces.length) == list(sorted_pieces.offset)
        and ends.max() <= 2048
    )
    assert actual.sequence_id.nunique() <= 1.03 * actual.length.sum() / 2048


def test_duplicate_document_rows_are_packed_once(spark):
    documents_df = make_documents_df(
        spark,
        [generate_text(40), generate_text(40), "short", "no id"],
        ids=[1, 1, 2, None],
    )
    pieces_df = tokenize_into_pieces(
        documents_df,
        resolve_tokenizer_path(BPE_TOKENIZER_FILE),
        CAPACITY,
        end_id=50256,
        with_ids=True,
    )
    sequences = assemble_sequences(
        pack_pieces(pieces_df, CAPACITY), pieces_df
    ).collect()
    packed_ids = [token for row in sequences for token in row.ids]
    assert sorted(packed_ids) == sorted(
        plain_ids(generate_text(40)) + plain_ids("short") + [50256] * 2
    )
    assert max(len(row.ids) for row in sequences) == CAPACITY


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                make_documents_df(spark, []), resolve_tokenizer_path(BPE_TOKENIZER_FILE)
            )
        ).collect()
        == []
    )
