from random import Random

import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    run_statement,
    text_of,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows
from tillwake.llm.license_templates import TEMPLATES, Template
from tillwake.llm.licenses import scan_licenses
from tillwake.llm.queries import license_labels

(MIT,) = [t.text for t in TEMPLATES if t.label == "mit" and t.key_phrases]


def scan_texts(spark, texts):
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [row.matches for row in rows]


def assert_base_matches_sql(actual_df, docs):
    expected = run_statement("base_license_phrases", documents=docs)
    assert_same_rows(actual_df.select(*expected.column_names), expected)
    for row in actual_df.collect():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (0 < row.score <= 1) if row.labels else row.score == 0


def test_base_phrases_match_sql_on_corpus(spark, corpus):
    actual_df = license_labels(spark, str(corpus))
    assert_base_matches_sql(actual_df, pq.read_table(corpus / "documents.parquet"))
    assert not actual_df.filter("labels != base_labels").isEmpty()


def test_base_phrases_match_sql_on_edge_case_and_fuzzed_texts(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "general\npublic",
        *"cc by CC-BY all rights_reserved ALL license licensé é".split(),
    ]
    texts = [text_of(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc",
        "by",
        "cc by " * 2000,
        text_of(generate_words(1, 300_000), ["cc.by"]),
    ]
    docs = documents(spark, enumerate(texts))
    actual_df = license_labels(
        spark, write_corpus(tmp_path, documents=with_conflicting_columns(docs))
    )
    assert_base_matches_sql(actual_df, docs.toArrow())


def test_each_template_matches_its_own_text(spark):
    texts = [f"/* intro\n * {template.text.upper()} */" for template in TEMPLATES]
    for template_index, matches in enumerate(scan_texts(spark, texts)):
        assert [
            match.score for match in matches if match.template == template_index
        ] == [1.0]


def test_matching_tolerates_edits_but_requires_key_phrases(spark):
    words = MIT.split()
    edited, truncated, negated, shuffled = scan_texts(
        spark,
        [
            MIT.replace("any person", "any natural or legal person").replace(
                "files", "pages"
            ),
            MIT.removeprefix("Permission "),
            MIT.replace("free of charge", "for a charge"),
            text_of(Random(1).sample(words, len(words))),
        ],
    )
    for (match,) in (edited, truncated):
        assert match.label == "mit"
        assert 0.8 < match.score < 1
    assert negated == shuffled == []


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    scanned_df = scan_licenses(
        documents(spark, [(1, "a MIT license")] * 2 + [(None, None)])
    )
    actual_df = scanned_df.selectExpr(
        "doc_id", "n_words", "get(matches, 0).label", "get(matches, 0).word"
    )
    assert_same_rows(actual_df, [(1, 3, "mit", 1)] * 2 + [(None, 0, None, None)])
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_rejects_template_missing_its_key_phrases(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(
            documents(spark, []), [Template("own", "do as you like", ("as you wish",))]
        )
