"""Tests for queries with no SQL equivalent, validated against exact results or held-out data."""

from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from statistics import mean, median

import numpy as np
import pytest

from hirelake.analytics import demand
from hirelake.analytics import queries as analytics
from hirelake.learning import queries as learning
from hirelake.learning.pay import estimate_pay
from hirelake.learning.segments import segment_postings
from hirelake.learning.substitutes import find_substitutes
from hirelake.operators.graphs import ConvergenceError
from hirelake.plans.models import build_staging
from hirelake.plans.queries import stg_jobs
from tests.brute_force import modularity, pagerank
from tests.support import (
    assert_rows,
    make_card,
    create_df,
    parametrize_input_tables,
    make_posting,
    fetch_sql_rows,
    write_tables,
)


@pytest.fixture
def skills_of(folder) -> dict[int, set[str]]:
    skills_by_job = defaultdict(set)
    for job_id, skill in fetch_sql_rows(folder, "job_skill_links"):
        skills_by_job[job_id].add(skill)
    return dict(skills_by_job)


def build_indicator_matrix(skill_sets) -> np.ndarray:
    vocabulary = sorted(set().union(*skill_sets))
    return np.array(
        [[skill in skills for skill in vocabulary] for skills in skill_sets], float
    )


@parametrize_input_tables("generated", "awkward")
def test_reach_approximates_exact_distinct_counts(spark, folder):
    distinct_values = defaultdict(lambda: (set(), set()))
    columns = "strftime(run_ts, '%Y-%m'), job_hash, company, skills"
    for month, key, company, skills in fetch_sql_rows(folder, "keyed_cards", columns):
        tokens = [] if (skills or "N/A").strip(" ") == "N/A" else skills.split(",")
        for skill in {token.strip(" ") for token in tokens} - {""}:
            for period in (month, "all"):
                distinct_values[skill, period][0].add(key)
                distinct_values[skill, period][1].update({company} - {None, "N/A"})
    actual = {
        row[:2]: row[2:]
        for row in analytics.approx_skill_reach(spark, folder).collect()
    }
    assert actual.keys() == distinct_values.keys()
    for key, estimates in actual.items():
        assert estimates == pytest.approx(
            tuple(map(len, distinct_values[key])), rel=0.05, abs=1
        )


def test_stored_sketches_support_any_month_range(spark, store):
    def store_sketches(*cards):
        return demand.store_reach_sketches(
            create_df(spark, "scraped_jobs", cards), store
        )

    store_sketches(
        make_card(0, 1, "a", skills="Go"), make_card(30, 1, "replaced", skills="Go")
    )
    sketches_df = store_sketches(
        make_card(30, 1, "a", company="", skills="Go"),
        make_card(60, 1, "", skills="Go"),
    )
    assert_rows(
        demand.estimate_reach(sketches_df.filter("month < '2025-03-01'")),
        [("Go", 1, 2)],
    )
    assert_rows(demand.estimate_reach(sketches_df), [("Go", 2, 2)])


@parametrize_input_tables("generated", "awkward")
def test_similar_jobs_approximate_exact_top_five(spark, folder, skills_of):
    matrix = build_indicator_matrix(skills_of.values())
    overlap = matrix @ matrix.T
    sizes = matrix.sum(axis=1)
    jaccard = overlap / (sizes[:, None] + sizes - overlap) - np.eye(len(sizes))
    exact = dict(zip(skills_of, np.sort(jaccard)[:, -5:].sum(axis=1), strict=True))
    actual = dict.fromkeys(skills_of, 0.0)
    for row in analytics.similar_jobs_by_skills(spark, folder).collect():
        actual[row.job_id] += row.similarity
    assert all(actual[job_id] <= exact[job_id] + 1e-9 for job_id in exact)
    assert sum(actual[job_id] >= 0.9 * exact[job_id] for job_id in exact) >= 0.98 * len(
        exact
    )


@parametrize_input_tables("generated", "awkward")
def test_centrality_matches_reference_pagerank(spark, folder, skills_of):
    weights = Counter(
        pair
        for skills in skills_of.values()
        for pair in combinations(sorted(skills), 2)
    )
    rows = analytics.skill_centrality(spark, folder).collect()
    expected = pagerank([(*pair, weight) for pair, weight in weights.items()])
    assert {row.skill_name: row.centrality for row in rows} == pytest.approx(
        expected, rel=1e-7
    )
    assert dict(row[:2] for row in rows) == Counter(
        skill for pair in weights for skill in pair
    )


@parametrize_input_tables("generated", "patterned")
def test_communities_meet_modularity_threshold(spark, folder):
    edges = fetch_sql_rows(folder, "skill_pairs", "skill_a, skill_b, job_count")
    rows = analytics.skill_communities(spark, folder).collect()
    communities = dict(row[:2] for row in rows)
    assert modularity(edges, communities) >= 0.4
    assert all(
        communities[label] == label <= skill for skill, label in communities.items()
    )
    assert sum(row.link_weight for row in rows) == 2 * sum(edge[2] for edge in edges)


@parametrize_input_tables("generated", "patterned")
def test_salary_predictions_outperform_median_baseline(spark, folder):
    rows = learning.predict_missing_salary(spark, folder).collect()
    train_median = median(row.known_usd for row in rows if row.data_split == "train")
    test_rows = [row for row in rows if row.data_split == "test"]
    mae = mean(abs(row.predicted_usd - row.known_usd) for row in test_rows)
    assert mae <= 0.75 * mean(abs(train_median - row.known_usd) for row in test_rows)
    assert all(0 < row.predicted_usd < 10_001 for row in rows)


@parametrize_input_tables("generated", "patterned")
def test_segments_explain_skill_variance(spark, folder, skills_of):
    counts = Counter(skill for skills in skills_of.values() for skill in skills)
    frequent_skills = {
        job_id: frozenset(s for s in skills if counts[s] >= 5)
        for job_id, skills in skills_of.items()
    }
    rows = learning.job_segments(spark, folder).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(job_id, len(s)) for job_id, s in frequent_skills.items() if s],
    )
    skill_sets = [frequent_skills[row.job_id] for row in rows]
    segments = np.array([row.segment for row in rows])
    assert len(set(zip(skill_sets, segments, strict=True))) == len(set(skill_sets))

    def compute_sse(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    matrix = build_indicator_matrix(skill_sets)
    assert set(segments) <= set(range(12))
    assert sum(
        compute_sse(matrix[segments == n]) for n in set(segments)
    ) <= 0.82 * compute_sse(matrix)


@parametrize_input_tables("generated", "patterned")
def test_forecast_outperforms_mean_baseline(spark, folder):
    weekly_demand = fetch_sql_rows(
        folder, "weekly_skill_demand", "skill_name, week_start, job_count"
    )
    counts = Counter({(skill, week): count for skill, week, count in weekly_demand})
    weeks = sorted({week for _, week in counts})
    train_weeks, test_weeks = weeks[:-2], weeks[-2:]
    skills = {skill for skill, week in counts if week in train_weeks}
    rows = learning.forecast_skill_demand(spark, folder).collect()
    assert_rows(
        [row[:3] for row in rows],
        [(s, w, counts[s, w]) for s in skills for w in test_weeks],
    )
    train_means = {
        skill: mean(counts[skill, week] for week in train_weeks) for skill in skills
    }
    total_error = sum(abs(row.forecast_jobs - row.actual_jobs) for row in rows)
    assert total_error < sum(
        abs(train_means[row.skill_name] - row.actual_jobs) for row in rows
    )


def test_substitutes_include_alternatives_but_not_cooccurring_skills(spark):
    roles = [
        ("Web Developer", "HTML, CSS", ["React", "Vue"]),
        ("Cloud Engineer", "Docker, Linux", ["AWS", "Azure"]),
        ("Report Analyst", "SQL, Excel", ["Tableau", "Looker"]),
    ]
    jobs = [
        (title, f"{core_skills}, {skill}")
        for title, core_skills, alternatives in roles
        for skill in alternatives
    ]
    rows = [
        make_posting(n, title=title, skills=skills)
        for n, (title, skills) in enumerate(jobs * 10)
    ]
    substitutes_df = find_substitutes(build_staging(create_df(spark, "raw_jobs", rows)))
    expected_pairs = [
        tuple(alternatives[::step]) for *_, alternatives in roles for step in (1, -1)
    ]
    assert_rows(substitutes_df.select("skill_name", "substitute"), expected_pairs)


def test_finds_substitutes_in_generated_data(spark, tables_dir):
    # At the smaller scale factor, MySQL and PostgreSQL would co-occur only twice by chance.
    folder = str(Path(tables_dir).with_name("sf0.1"))
    pairs = {
        (row[0], row[2]) for row in learning.skill_substitutes(spark, folder).collect()
    }
    assert {
        ("MySQL", "PostgreSQL"),
        ("ReactJS", "VueJS"),
        ("ReactJS", "Angular"),
    } <= pairs
    assert not pairs & {("AWS", "C++"), ("Flutter", "Spring"), ("MySQL", "ReactJS")}


def test_role_classifier_supports_high_cardinality_labels(spark, tmp_path):
    postings = [make_posting(n, title=f"Expert in trade{n // 5}") for n in range(3000)]
    labels = [(n, f"Role {n // 5}") for n in range(3000)]
    folder = write_tables(tmp_path, raw_jobs=postings, role_labels=labels)
    assert_rows(
        learning.learn_job_role(spark, folder).select("job_id", "predicted_role"),
        labels,
    )


@pytest.mark.parametrize("fit", [estimate_pay, segment_postings])
@parametrize_input_tables("generated")
def test_fit_raises_when_not_converged(spark, folder, fit):
    with pytest.raises(ConvergenceError):
        fit(stg_jobs(spark, folder), max_steps=2)


def test_models_score_all_postings_with_single_training_example(spark, tmp_path):
    postings = [
        make_posting(1, salary="500 USD", skills="Go"),
        make_posting(5, title=None, company=None),
    ]
    postings += [
        make_posting(10 * n, salary="9000 USD", skills="Zig") for n in range(1, 6)
    ]
    labels = [(1, "Learned"), (10, "Held out")]
    folder = write_tables(tmp_path, raw_jobs=postings, role_labels=labels)

    def collect_predictions(query):
        return [row[-1] for row in query(spark, folder).collect()]

    assert collect_predictions(learning.predict_missing_salary) == pytest.approx(
        [500] * 7
    )
    assert collect_predictions(learning.learn_job_role) == ["Learned"] * 7
    assert collect_predictions(learning.suggest_missing_skills) == ["Go"] * 6
    assert collect_predictions(learning.job_segments) == [0] * 5


def test_one_segment_per_skill_set_when_fewer_sets_than_segments(spark, tmp_path):
    postings = [make_posting(n, skills=["Go", "C", "Go, C"][n % 3]) for n in range(15)]
    rows = learning.job_segments(
        spark, write_tables(tmp_path, raw_jobs=postings)
    ).collect()
    assert Counter(row.segment for row in rows) == {0: 5, 1: 5, 2: 5}
