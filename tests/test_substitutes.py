"""Test that skill profile similarity is exact and requires little shuffling."""

from itertools import combinations

import pytest

from hirelake.learning import substitutes
from hirelake.plans.models import build_staging
from hirelake.session import configured
from hirelake.sources.scratch import materialize
from tests.support import assert_rows, create_df, get_physical_plan, make_posting

WEIGHTS = {
    f"s{skill}": {f"c{n}": (skill + n) / 64 for n in range(skill, 2 * skill)}
    for skill in range(1, 9)
}
PAIRS = list(combinations(WEIGHTS, 2))[::2]


@pytest.fixture
def compare(spark):
    rows = [
        (skill, *entry)
        for skill, weights in WEIGHTS.items()
        for entry in weights.items()
    ]
    profiles_df = materialize(
        create_df(spark, "skill string, context string, weight double", rows)
    )
    pairs_df = materialize(create_df(spark, "skill string, other string", PAIRS))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda: substitutes._with_similarity(pairs_df, profiles_df)


@pytest.mark.parametrize("broadcast", [0, len(PAIRS)])
def test_similarity_sums_over_all_shared_contexts(compare, monkeypatch, broadcast):
    monkeypatch.setattr(substitutes, "MAX_BROADCAST_PAIRS", broadcast)
    expected = [
        (
            a,
            b,
            round(
                sum(WEIGHTS[a][context] * WEIGHTS[b][context] for context in shared), 9
            ),
        )
        for a, b in PAIRS
        if (shared := WEIGHTS[a].keys() & WEIGHTS[b].keys())
    ]
    assert_rows(compare(), expected)


def test_profiles_are_not_shuffled_per_pair(compare, monkeypatch):
    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    plans = []
    monkeypatch.setattr(substitutes, "materialize", materialize_spy)
    materialize_spy(compare())
    lines = "\n".join(plans).splitlines()
    context_shuffles = [
        line for line in lines if "hashpartitioning" in line and "context#" in line
    ]
    assert context_shuffles and not any("other#" in line for line in context_shuffles)


def test_pairs_that_cannot_reach_min_score_are_pruned(spark, monkeypatch):
    def similarity_spy(pairs_df, profiles_df):
        pair_counts.append(pairs_df.count())
        return original_with_similarity(pairs_df, profiles_df)

    pair_counts = []
    original_with_similarity = substitutes._with_similarity
    monkeypatch.setattr(substitutes, "_with_similarity", similarity_spy)
    jobs = [("Web Developer", "HTML, CSS, React"), ("Web Developer", "HTML, CSS, Vue")]
    jobs += [("Report Analyst", "SQL, Tableau"), ("Report Analyst", "SQL, Looker")]
    rows = [
        make_posting(n, title=title, skills=skills)
        for n, (title, skills) in enumerate(jobs * 10)
    ]
    staging_df = build_staging(create_df(spark, "raw_jobs", rows))
    all_pairs = substitutes.find_substitutes(staging_df, min_score=-100).collect()
    expected = [row for row in all_pairs if row.score >= 0.1]
    assert_rows(substitutes.find_substitutes(staging_df, min_score=0.1), expected)
    assert len(expected) == 4 and min(row.score for row in all_pairs) < 0
    assert pair_counts[1] < pair_counts[0]
