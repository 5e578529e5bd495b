"""Tests for license notice matching, validated against a brute-force edit distance search."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tallyworth.llm import queries
from tallyworth.llm.licenses import NOTICES, Notice, NoticeMatcher, scan_licenses
from tests.llm.samples import run_reference_sql, documents, prose
from tests.rows import collect_multiset, make_multiset

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("notice", NOTICES, ids=lambda notice: notice.phrase)
def test_seed_filter_finds_all_matches_within_max_edits(notice):
    rng = random.Random(notice.phrase)
    matcher = NoticeMatcher([notice])
    for _ in range(25):
        # Generate a synthetic corrupted notice by applying random character edits.
        chars = list(notice.phrase)
        for _ in range(rng.randint(0, notice.max_edits + 1)):
            i = rng.randrange(len(chars))
            chars[i : i + rng.randint(0, 1)] = rng.choice(["", "x", "é", " "])
        prefix = rng.choice(["", "a", "the"])
        suffix = rng.choice(["", "v"])
        tokens = f"{prefix} {''.join(chars)} {suffix}".split()
        spans = (
            " ".join(tokens[start:end])
            for start, end in combinations(range(len(tokens) + 1), 2)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        actual_distances = [edits for *_, edits, _ in matcher.scan(" ".join(tokens))[1]]
        assert actual_distances == [min_distance] * (min_distance <= notice.max_edits)


def test_match_offsets_refer_to_original_text():
    text = "𝄞 née: (GNU  Generel\nPublic-Licence), or MIT_License."
    n_words, matches = NoticeMatcher(NOTICES).scan(text)
    assert n_words == 9
    assert [
        (word_index, text[start:end], edits)
        for word_index, start, end, _, _, edits, _ in matches
    ] == [
        (2, "GNU  Generel\nPublic-Licence", 2),
        (7, "MIT_License", 0),
    ]


def test_exact_matches_may_overlap_and_must_be_whole_words():
    matcher = NoticeMatcher([Notice("echo", "No, no")])
    assert [
        word_index
        for word_index, *_ in matcher.scan("no no no nono no\xa0no piano no")[1]
    ] == [0, 1]
    with pytest.raises(ValueError):
        NoticeMatcher([Notice("too short", "ab", 2)])


def test_license_findings_handles_edge_cases(spark, tmp_path):
    long_text = f"cc by {prose(200_000, 1)} Apache License"
    texts = [
        None,
        "",
        "CC-BY-SA",
        "CC-BY-SA",
        "MIT Licence",
        "permit license",
        long_text,
    ]
    docs_df = documents(
        spark, texts, [None, 1, 2, 2, 3, 4, 5], notices=texts, _found=texts, base=texts
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    findings_df = queries.license_findings(spark, str(tmp_path))
    assert collect_multiset(
        findings_df, *BASE_COLUMNS, "labels", "score"
    ) == make_multiset(
        (None, 0, 0, None, None, "", "", 0),
        (1, 0, 0, None, None, "", "", 0),
        *[(2, 3, 1, 0, 0, "cc-by", "cc-by,cc-by-sa", 1)] * 2,
        (3, 2, 0, None, None, "", "mit", 1 - 1 / 11),
        (4, 2, 0, None, None, "", "", 0),
        (5, 200_004, 2, 0, 200_002, "apache,cc-by", "apache,cc-by", 1),
    )
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_exact_mentions_match_reference_sql_on_sample_documents(
    spark, larger_sample_dir
):
    findings_df = queries.license_findings(spark, larger_sample_dir)
    assert collect_multiset(findings_df, *BASE_COLUMNS) == run_reference_sql(
        "license_mentions", larger_sample_dir
    )
