"""Tests that job output matches the job's reference SQL definition."""

from __future__ import annotations

from pathlib import Path

import pytest

import textpulse
from tests.comparing import assert_matches_sql
from textpulse.definitions import load_job_sql
from textpulse.learning import lexicon
from textpulse.plans.backlog import publishing, reuse
from textpulse.plans.enrichment import enrich, languages
from textpulse.plans.maintenance import audit, linking, rescoring
from textpulse.plans.models import answers
from textpulse.plans.networks import cooccurrence, entity_graph
from textpulse.plans.reports import communities, curation
from textpulse.plans.reports import entities as entity_reports

JOBS_WITH_SKEWED_JOINS = [
    lexicon.spread_term_polarity,
    publishing.republish_lost_messages,
    reuse.reuse_results_of_equal_texts,
    languages.detect_language,
    audit.validate_results,
    linking.relink_entities,
    rescoring.rescore_edited_posts,
    answers.model_failure_rejects,
    answers.upsert_model_results,
    cooccurrence.entity_cooccurrence,
    cooccurrence.similar_communities,
    entity_graph.entity_identity_groups,
    communities.author_sentiment_profile,
    curation.missing_alias_candidates,
    entity_reports.entity_leaderboard,
    entity_reports.community_entity_stance,
]


@pytest.mark.parametrize("job", JOBS_WITH_SKEWED_JOINS, ids=lambda job: job.__name__)
def test_large_table_plans_match_reference_sql(spark, odd_dir, as_if_large, job):
    assert_matches_sql(job(spark, odd_dir), load_job_sql(job.__name__), odd_dir)
