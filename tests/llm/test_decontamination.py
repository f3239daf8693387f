import re
from itertools import combinations
from random import Random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    generate_words,
    read_rows,
    replace_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tillwake.llm.decontamination import (
    OverlapRule,
    contamination_report,
    drop_contaminated,
    find_overlaps,
)
from tillwake.llm.queries import benchmark_contamination

OVERLAP_RULE = OverlapRule()
BENCHMARK_ITEM = generate_words("item", 40)


def benchmark(spark, rows):
    return create_df(spark, rows, "item_id long, text string")


def brute_force_overlaps(doc_words, item_words):
    min_matches = min(OVERLAP_RULE.agreeing, len(item_words))
    for offset in range(-len(item_words), len(doc_words)):
        matches = [
            i
            for i, w in enumerate(item_words, offset)
            if 0 <= i < len(doc_words) and doc_words[i] == w
        ]
        windows = [
            (a, b)
            for a, b in zip(matches, matches[min_matches - 1 :])
            if b - a < OVERLAP_RULE.window
        ]
        if windows and len(item_words) >= OVERLAP_RULE.min_item_words:
            first, last = windows[0][0], windows[-1][1]
            yield first, last, set(range(first, last)) <= set(matches)


def test_masks_cover_all_allowed_substitution_patterns():
    masks = [
        {i for i, bit in enumerate(mask) if bit == "1"} for mask in OVERLAP_RULE.masks
    ]
    shifted_masks = [
        {i + offset for i in mask}
        for mask in masks
        for offset in range(OVERLAP_RULE.window - max(mask))
    ]
    for mismatches in combinations(
        range(OVERLAP_RULE.window), OVERLAP_RULE.window - OVERLAP_RULE.agreeing
    ):
        assert any(mask.isdisjoint(mismatches) for mask in shifted_masks)


def test_overlaps_match_brute_force(spark):
    rng = Random(1)
    items = [
        generate_words(f"item{size}", size) for size in (5, 8, 12, 13, 14, 30, 60, 1300)
    ]
    docs = []
    for seed in range(120):
        item = rng.choice(items)
        passage = item[rng.choice((0, 0, 3)) : len(item) - rng.choice((0, 0, 2))]
        substitution_rate = rng.choice((0, 0.1, 0.25, 0.4))
        passage = replace_words(
            passage,
            [i for i in range(len(passage)) if rng.random() < substitution_rate],
        )
        docs.append(
            generate_words(seed, rng.choice((0, 30))) + passage * rng.choice((1, 1, 2))
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, words in enumerate(docs)
        for item_id, item in enumerate(items)
        if len(set(words) & set(item)) >= 5
        for overlap in brute_force_overlaps(words, item)
    ]
    assert 40 < len({doc_id for doc_id, *_ in expected}) < 100
    actual_df = find_overlaps(
        documents(spark, enumerate(map(text_of, docs))),
        benchmark(spark, enumerate(map(text_of, items))),
    )
    assert_same_rows(actual_df, expected)


def test_handles_edge_case_rows_and_obfuscated_passages(spark):
    uppercase_text = "ÉCOLE,\n" + "; ".join(BENCHMARK_ITEM[:12]).upper()
    long_text = text_of(
        generate_words("long", 300_000), replace_words(BENCHMARK_ITEM, range(3, 40, 4))
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, uppercase_text),
        (21, long_text),
        (22, text_of(BENCHMARK_ITEM[:12])),
    ]
    rows += [
        (23, text_of(BENCHMARK_ITEM)),
        (23, text_of(BENCHMARK_ITEM)),
        (None, text_of(BENCHMARK_ITEM)),
    ]
    items = [
        (9, f"école {text_of(BENCHMARK_ITEM)}"),
        (7, f"école {text_of(BENCHMARK_ITEM)}"),
        (None, None),
        (1, "one"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    items = with_conflicting_columns(benchmark(spark, items))

    report_df = contamination_report(docs, find_overlaps(docs, items))
    clean_rows = [
        (doc_id, False, 0, None, None, None, None)
        for doc_id in (*range(len(EDGE_CASE_TEXTS)), 22)
    ]
    full_matches = [(doc_id, True, 1, 7, 0, 39, True) for doc_id in (23, 23, None)]
    partial_matches = [
        (20, True, 1, 7, 0, 12, True),
        (21, True, 1, 7, 300_000, 300_038, False),
    ]
    assert_same_rows(report_df, clean_rows + full_matches + partial_matches)
    assert_same_rows(
        drop_contaminated(docs, items), docs.filter("doc_id < 20 OR doc_id = 22")
    )


def test_handles_empty_tables(spark):
    docs = documents(spark, [(1, text_of(BENCHMARK_ITEM))])
    assert drop_contaminated(docs, benchmark(spark, [])).count() == 1
    assert find_overlaps(
        documents(spark, []), benchmark(spark, [(1, text_of(BENCHMARK_ITEM))])
    ).isEmpty()


def test_corpus_report_flags_documents_with_13_gram_overlap(spark, corpus):
    def extract_ngrams(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in read_rows(corpus, "benchmark", "text"))
    )
    docs = read_rows(corpus, "documents", "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in docs
    ]
    assert any(flagged for _, flagged in expected)
    report_df = benchmark_contamination(spark, str(corpus))
    assert_same_rows(report_df.select("doc_id", "contaminated"), expected)
