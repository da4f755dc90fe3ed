"""Test corpus jobs on sample data against reference SQL, held-out labels or brute-force search."""

from __future__ import annotations

import hashlib
import re

import pytest

from tests.support import multiset, connect_duckdb, rows
from tidemill.llm import jobs, sql


@pytest.fixture
def corpus(recordings) -> str:
    return str(recordings / "sf0.01")


@pytest.fixture
def ask(spark, corpus):
    """Return a helper that runs a job, then queries its output (``found``) and the corpus."""

    def run_and_query(job, statement: str) -> list[tuple]:
        with connect_duckdb(corpus) as conn:
            conn.register("found", job(spark, corpus).toArrow())
            return conn.sql(statement).fetchall()

    return run_and_query


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES),
        (jobs.repeat_removal, sql.REPEAT_REMOVAL),
        (jobs.archived_pages, sql.ARCHIVED_PAGES),
    ],
    ids=["classes", "repeats", "archives"],
)
def test_job_output_matches_reference_sql(spark, corpus, job, statement):
    result_df = job(spark, corpus)
    expected = connect_duckdb(corpus).sql(statement)
    assert result_df.columns == expected.columns
    assert rows(result_df) == multiset(*expected.fetchall())


def test_toxicity_predictions_are_accurate_on_held_out_labels(ask):
    rates_sql = (
        "SELECT avg(predicted) FROM found JOIN labels USING (doc_id) WHERE held_out"
    )
    (false_positive_rate,), (recall,) = ask(
        jobs.toxicity_scores, f"{rates_sql} GROUP BY toxic ORDER BY toxic"
    )
    assert false_positive_rate <= 0.01 and recall >= 0.85


def test_language_predictions_are_accurate_on_held_out_documents(ask):
    accuracy_sql = (
        "SELECT avg((lang = lang_pred)::INT) FROM found JOIN documents USING (doc_id)"
    )
    assert (
        ask(jobs.language_predictions, f"{accuracy_sql} WHERE held_out")[0][0] >= 0.99
    )


def test_low_quality_documents_have_higher_perplexity(ask):
    medians_sql = "SELECT median(perplexity) FROM found JOIN labels USING (doc_id) GROUP BY quality"
    (low_quality_median,), (high_quality_median,) = ask(
        jobs.fluency_scores, f"{medians_sql} ORDER BY quality"
    )
    assert low_quality_median > 2 * high_quality_median


def test_contamination_flags_match_substring_search(ask):
    flags_sql = """
        SELECT DISTINCT contaminated,
            EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text)))
        FROM found FULL JOIN documents d USING (doc_id)
    """
    assert set(ask(jobs.benchmark_leaks, flags_sql)) == {(True, True), (False, False)}


def test_secret_report_counts_and_hashes_spans_of_known_patterns(ask):
    findings = ask(jobs.secret_findings, "FROM found")
    assert any(spans for *_, spans in findings)
    for _, *counts, digest, spans in findings:
        known_spans = [
            span for span in spans.split(",") if re.fullmatch(r"[a-z]+:\d+:\d+", span)
        ]
        kinds = [span.partition(":")[0] for span in known_spans]
        assert counts == [kinds.count(kind) for kind in ("assign", "access", "hex")]
        assert digest == hashlib.sha256(",".join(known_spans).encode()).hexdigest()
