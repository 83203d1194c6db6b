"""Tests that spaced-seed matching finds the same overlaps as a brute-force window comparison."""

import random
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import documents, generate_text, words
from tillroll.llm import decontamination
from tillroll.llm.decontamination import (
    OverlapRule,
    decontaminate,
    find_overlaps,
    flag_contamination,
)


def benchmark(spark, *items):
    return documents(spark, items, "item_id bigint, text string")


def changed(passage, positions):
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(passage)
    )


def test_tolerates_at_most_two_substitutions(spark):
    passage = words("item", 13)
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (n, f"{generate_text(n, 5)} {changed(passage, positions)}")
        for n, positions in enumerate(cases)
    ]
    flags_df = flag_contamination(
        documents(spark, rows), benchmark(spark, (7, " ".join(passage)))
    )
    expected = [
        (True, 13, [7]) if len(positions) <= 2 else (False, 0, [])
        for positions in cases
    ]
    assert [row[1:] for row in sorted(flags_df.collect())] == expected


@pytest.mark.parametrize(
    "filter_bits", [21, 1], ids=["roomy filter", "saturated filter"]
)
def test_overlaps_match_brute_force(spark, as_if_large, filter_bits):
    rng = random.Random(1)
    items = {length: words(length, length) for length in (3, 7, 10, 13, 30)}
    texts = []
    for seed in range(40):
        passages = [
            items[n][rng.choice([0, 0, 2]) :] for n in rng.sample(sorted(items), 2)
        ]
        edited = [
            changed(passage, rng.sample(range(30), rng.randrange(7)))
            for passage in passages
        ]
        texts.append(
            f"{edited[0].upper()},\n{generate_text(seed, seed % 4)} ({edited[1]})"
        )
    expected = []
    for doc_id, text in enumerate(texts):
        matches = {
            n: brute_force.find_overlap_positions(text, " ".join(item))
            for n, item in items.items()
        }
        if overlap_positions := set().union(*matches.values()):
            expected.append(
                (doc_id, [n for n in matches if matches[n]], len(overlap_positions))
            )
    benchmark_df = benchmark(spark, *[(n, " ".join(item)) for n, item in items.items()])
    overlaps_df = find_overlaps(
        documents(spark, enumerate(texts)), benchmark_df, filter_bits=filter_bits
    )
    assert 10 < len(expected) < len(texts)
    assert_same_rows(overlaps_df.drop("text_hash").collect(), expected)


def test_common_phrase_does_not_produce_a_candidate_per_item(spark):
    rule = OverlapRule(window=8, substitutions=1, masks=("1111",))
    phrase = generate_text("stock", 5)
    items = [(n, f"{phrase} {generate_text(n, 1 + n % 3 * 2)}") for n in range(60)]
    texts = [
        f"{phrase} {generate_text('other', 9)}",
        items[3][1],
        changed(items[5][1].split(), [5]),
    ]
    with patch.object(
        decontamination, "_verify", wraps=decontamination._verify
    ) as verify_spy:
        overlaps_df = find_overlaps(
            documents(spark, enumerate(texts)), benchmark(spark, *items), rule
        )
    assert sorted(overlaps_df.drop("text_hash").collect()) == [
        (1, [3], 6),
        (2, [5], 10),
    ]
    assert verify_spy.call_args.args[0].count() < len(items)


def test_finds_overlaps_across_block_boundaries(spark):
    passage = words("item", 13)
    boundary = decontamination.BLOCK_WORDS
    texts = [
        f"{generate_text('lead', prefix_length)} {changed(passage, positions)}"
        for prefix_length in range(boundary - 13, boundary + 1)
        for positions in combinations(range(13), 2)
    ]
    benchmark_df = benchmark(spark, (7, " ".join(passage)))
    overlaps_df = find_overlaps(documents(spark, enumerate(texts)), benchmark_df)
    assert overlaps_df.groupBy("n_overlap_words").count().collect() == [
        (13, len(texts))
    ]


def test_finds_overlap_in_long_text_without_whole_stage_codegen(spark, configure):
    configure({"spark.sql.codegen.wholeStage": "false"})
    docs = documents(
        spark, [(1, f"{generate_text('long', 200_000)} {generate_text('item', 20)}")]
    )
    assert find_overlaps(
        docs, benchmark(spark, (7, generate_text("item", 20)))
    ).first().item_ids == [7]


def test_text_without_spaces_is_compared_by_character(spark):
    item = "".join(map(chr, range(0x4E00, 0x4E14)))
    docs = documents(spark, [(1, f"あ{item[:5]}ん{item[6:]}")])
    assert (
        flag_contamination(docs, benchmark(spark, (1, item))).first().n_overlap_words
        == 20
    )


def test_edge_case_rows_are_flagged_independently(spark, odd_documents, odd_rows):
    suffix = " ".join(words("long", 40_000)[-13:])
    benchmark_df = benchmark(
        spark,
        (None, generate_text("same id")),
        (1, None),
        (2, ""),
        (3, suffix),
        (4, suffix),
    )
    leaks = {generate_text("same id"): (True, 60, []), suffix: (True, 13, [3])}

    def get_expected_flags(text):
        return next(
            (leaks[leak] for leak in leaks if leak in (text or "")), (False, 0, [])
        )

    expected = [(doc_id, *get_expected_flags(text)) for doc_id, text in odd_rows]
    assert_same_rows(
        flag_contamination(odd_documents, benchmark_df).collect(), expected
    )
    clean_rows = [
        row for row in odd_documents.collect() if not get_expected_flags(row.text)[0]
    ]
    assert_same_rows(decontaminate(odd_documents, benchmark_df).collect(), clean_rows)


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        decontaminate(
            documents(spark, [(1, generate_text(1))]), benchmark(spark)
        ).count()
        == 1
    )


@pytest.mark.parametrize("masks", [(), ("111111",), ("1" * 14,)])
def test_rejects_masks_that_could_miss_an_overlap(masks):
    with pytest.raises(ValueError, match="masks"):
        OverlapRule(masks=masks)
