"""Named analytics queries. Each takes a SparkSession and a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.analytics import (
    companies,
    deliveries,
    demand,
    history,
    reposts,
    salaries,
    skills,
    titles,
)
from hirelake.plans import models
from hirelake.plans.queries import int_jobs_categorized, stg_jobs
from hirelake.plans.trial import create_scratch_store
from hirelake.sources.tables import read_table


def classify_level(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each distinct title by seniority level using the built-in rules."""
    return titles.summarize_title_classes(stg_jobs(spark, sf_dir), "job_level")


def classify_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each distinct title by role using the built-in rules."""
    return titles.summarize_title_classes(stg_jobs(spark, sf_dir), "job_role")


def classify_by_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label every posting for each taxonomy in the rule table.

    Applies the matching rule with the lowest priority value, breaking ties by lowest id. The label
    and rule are null if no rule matches.
    """
    rules = read_table(spark, sf_dir, "title_rules")
    return titles.label_postings(read_table(spark, sf_dir, "raw_jobs"), rules)


def rule_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each rule in the rule table is applied, shadowed or never matched.

    ``status`` is ``active``, ``shadowed`` (it matches, but another rule always takes precedence)
    or ``unused``.
    """
    rules = read_table(spark, sf_dir, "title_rules")
    return titles.summarize_rule_usage(read_table(spark, sf_dir, "raw_jobs"), rules)


def unclassified_title_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 100 most frequent words in titles that fall back to the default role.

    A word whose ``other_jobs`` is close to its ``all_jobs`` is a good candidate for a new rule.
    """
    return titles.find_top_unclassified_words(int_jobs_categorized(spark, sf_dir))


def role_rule_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a confusion matrix of the built-in role rules against manually reviewed labels.

    ``label_share`` is the row's share of all postings with that ``reviewed_role``.
    """
    labels = read_table(spark, sf_dir, "role_labels")
    return titles.build_role_confusion_matrix(
        int_jobs_categorized(spark, sf_dir), labels
    )


def parse_salary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct salary string with its parsed bounds and parse outcome."""
    return salaries.summarize_salary_texts(stg_jobs(spark, sf_dir))


def salary_parse_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how often the staging salary parser produces each outcome.

    ``outcome`` is ``no_number``, ``overflow``, ``fused`` (separate numbers parsed as one),
    ``max_only``, ``min_only``, ``inverted`` or ``range``.
    """
    return salaries.audit_salary_parsing(stg_jobs(spark, sf_dir))


def salary_mart_usd_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the salary mart from USD salaries only, so other currencies do not distort it."""
    return models.salary_mart(
        models.build_categorized(stg_jobs(spark, sf_dir).filter("is_usd"))
    )


def normalize_salary_usd(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each posting's salary, including units and currency, into USD bounds.

    Handles any dash, ``k``, ``triệu`` and "up to", and converts at 25,000 VND per USD. Text
    without a currency yields no bounds.
    """
    return salaries.convert_salaries_to_usd(read_table(spark, sf_dir, "raw_jobs"))


def salary_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return postings whose parsed salary is an outlier for their role and level.

    An outlier has a minimum salary more than 1.5 * IQR below Q1 or above Q3.
    """
    return salaries.find_salary_outliers(int_jobs_categorized(spark, sf_dir))


def salary_by_skill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the median salary bounds per skill, using USD postings only."""
    return salaries.compute_medians_by_skill(stg_jobs(spark, sf_dir))


def skill_pay_premium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each skill's pay premium over other postings of the same role and level.

    A ``pay_ratio`` of 1.1 is a 10% premium. To compare monthly pay, only minimums from 100 to
    10,000 USD are used; other values are annual figures or errors. Skills with fewer than five
    qualifying salaries are excluded.
    """
    return salaries.compute_skill_premiums(stg_jobs(spark, sf_dir))


def like_for_like_pay_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a monthly index of advertised pay, holding the role and level mix constant.

    ``pay_index`` is 100 in the first month. ``median_usd`` is the unadjusted median.
    """
    return salaries.compute_pay_index(read_table(spark, sf_dir, "scraped_jobs"))


def salary_disclosure_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of postings that disclose a salary, by role and level, with subtotals.

    Shows the salary mart's limited coverage. Rolled-up columns contain ``(total)``.
    """
    return salaries.compute_disclosure_rates(int_jobs_categorized(spark, sf_dir))


def approx_salary_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate USD salary percentiles per role and level, which are robust to misparsed values."""
    return salaries.compute_salary_percentiles(
        models.build_categorized(stg_jobs(spark, sf_dir).filter("is_usd"))
    )


def top_skills_by_role(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most in-demand skills for each role."""
    return skills.rank_skills_by_role(stg_jobs(spark, sf_dir))


def fold_skill_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a skills mart grouped by normalized skill name.

    Case, spaces, dots and hyphens are ignored; the most frequent spelling is the ``display_name``.
    """
    return skills.build_normalized_skills_mart(stg_jobs(spark, sf_dir))


def skill_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return co-occurring skill pairs and their lift.

    A pair must appear in at least five postings. A ``lift`` of 1 indicates independence.
    """
    return skills.find_skill_pairs(stg_jobs(spark, sf_dir))


def skill_bundles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find technology stacks as frequent itemsets of two to four skills.

    An itemset must appear in at least five postings and in 0.5% of those that list any skill.
    """
    return skills.find_frequent_skill_sets(stg_jobs(spark, sf_dir))


def skill_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each skill's centrality in the skill co-occurrence graph.

    ``centrality`` is PageRank with edges weighted by shared postings; the scores sum to 1.
    """
    return skills.centrality(stg_jobs(spark, sf_dir))


def skill_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect communities of skills that mostly co-occur with one another.

    Uses the ``skill_pairs`` graph. Each community is labelled with its alphabetically first skill.
    """
    return skills.detect_skill_communities(stg_jobs(spark, sf_dir))


def similar_jobs_by_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each posting's five nearest neighbours by skill set.

    ``similarity`` is the exact Jaccard similarity of the two skill sets. The search is
    approximate, so it may occasionally miss a slightly more similar posting.
    """
    return skills.find_similar_postings(stg_jobs(spark, sf_dir))


def company_hiring_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each company's posting volume, top role, distinct skills and salary disclosure."""
    return companies.build_hiring_profiles(stg_jobs(spark, sf_dir))


def fold_company_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count postings per company, merging names that differ in case, whitespace or legal form."""
    return companies.merge_company_names(stg_jobs(spark, sf_dir))


def approx_dominant_companies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return companies that account for at least 1% of the scraped cards with a known company."""
    return companies.find_dominant_companies(read_table(spark, sf_dir, "scraped_jobs"))


def reworded_posting_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pairs of postings from the same company with near-duplicate titles.

    Such reposts get a new business key. Title tokens must have a Jaccard similarity of 0.8 or more.
    """
    return reposts.find_near_duplicate_pairs(stg_jobs(spark, sf_dir))


def posting_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate reposts transitively so that each vacancy is counted once."""
    return reposts.cluster_reposts(stg_jobs(spark, sf_dir))


def posting_lifecycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's first and last seen times, observation counts and open status.

    A posting is open if it was seen within a week of the latest run.
    """
    return history.build_posting_lifecycles(read_table(spark, sf_dir, "scraped_jobs"))


def posting_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each posting's salary and skills.

    Each version is valid until the next one starts; the current version has a null ``valid_to``.
    """
    versions = history.build_posting_versions(read_table(spark, sf_dir, "scraped_jobs"))
    return create_scratch_store(spark).publish(history.POSTING_VERSIONS_TABLE, versions)


def listing_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each posting's continuous listing periods, which show reposts and time on market.

    A gap of more than a week starts a new period.
    """
    return history.build_listing_periods(read_table(spark, sf_dir, "scraped_jobs"))


def daily_open_postings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the postings that opened, ended and were active on each date.

    Counts the periods from ``listing_spells``; dates without a run are included.
    """
    return history.count_daily_active_postings(listing_spells(spark, sf_dir))


def posting_cohort_survival(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort of new postings still listed in later weeks."""
    return history.compute_cohort_survival(read_table(spark, sf_dir, "scraped_jobs"))


def time_on_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how long each role's postings stay listed, treating open ones as right-censored.

    ``observed_jobs`` counts postings known to have lasted at least ``days_listed`` days, and
    ``closed_jobs`` those that closed at that age. ``listed_share`` is the estimated survival rate.
    """
    return history.time_on_market(read_table(spark, sf_dir, "scraped_jobs"))


def salary_mart_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a point-in-time snapshot of the salary mart for each month end."""
    return history.build_monthly_salary_mart(read_table(spark, sf_dir, "scraped_jobs"))


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each run's delay and how many postings an arrival-order merge would revert.

    An observation is stale if the same posting had already arrived from a later run.
    """
    return deliveries.summarize_late_arrivals(read_table(spark, sf_dir, "scraped_jobs"))


def crawl_volume_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return daily posting counts, flagging missed crawls and unusually low volume.

    ``status`` is ``missed``, ``low`` (under half the median of the preceding week) or ``ok``.
    """
    return deliveries.detect_volume_anomalies(read_table(spark, sf_dir, "scraped_jobs"))


def open_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count and share of each skill's postings that are still open."""
    return demand.compute_open_demand(read_table(spark, sf_dir, "scraped_jobs"))


def weekly_skill_demand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weekly demand per skill, as a count and as a share of that week's postings.

    Weeks start on Monday, and postings are deduplicated within each week.
    """
    return demand.compute_weekly_demand(read_table(spark, sf_dir, "scraped_jobs"))


def rising_skills(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 skills with the largest increase in postings over the last four weeks.

    ``gain`` is the increase over the preceding four weeks.
    """
    return demand.find_trending_skills(read_table(spark, sf_dir, "scraped_jobs"))


def approx_skill_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and total distinct postings and companies per skill from stored sketches."""
    cards = read_table(spark, sf_dir, "scraped_jobs")
    return demand.estimate_reach_by_period(
        demand.store_reach_sketches(cards, create_scratch_store(spark))
    )
