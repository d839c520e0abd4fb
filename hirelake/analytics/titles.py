"""Title classification and evaluation for built-in and user-defined rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.titles import ROLES, title_words
from hirelake.operators.ranking import top_n
from hirelake.operators.rules import match_rules
from hirelake.plans.models import with_classes
from hirelake.sources.tables import ensure_parallelism


def summarize_title_classes(staging: DataFrame, class_column: str) -> DataFrame:
    """Return each distinct title with its ``job_role`` or ``job_level`` and posting count."""
    title_counts = staging.groupBy("title").agg(F.count("*").alias("job_count"))
    return with_classes(title_counts).select("title", class_column, "job_count")


def find_top_unclassified_words(categories: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most frequent words in titles matching no role rule, as candidates for new rules."""
    word_counts = (
        categories.select("job_role", F.explode(title_words("title")).alias("word"))
        .groupBy("word")
        .agg(
            F.count_if(F.col("job_role") == ROLES.default).alias("other_jobs"),
            F.count("*").alias("all_jobs"),
        )
    )
    return top_n(
        word_counts.filter("other_jobs > 0"),
        limit,
        [F.desc("other_jobs"), "word"],
        "word_rank",
    )


def build_role_confusion_matrix(categories: DataFrame, labels: DataFrame) -> DataFrame:
    """Build a confusion matrix of manually reviewed roles against rule-assigned roles."""
    pair_counts = (
        labels.join(categories.select("job_id", "job_role"), "job_id")
        .groupBy("reviewed_role", "job_role")
        .agg(F.count("*").alias("job_count"))
    )
    label_total = F.sum("job_count").over(Window.partitionBy("reviewed_role"))
    return pair_counts.withColumns(
        {
            "label_share": F.col("job_count") / label_total,
            "agrees": F.col("reviewed_role") == F.col("job_role"),
        }
    )


def label_postings(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each posting's label and first matching rule per taxonomy; both null if none matches."""
    first_match = F.get("matches", 0)
    return _match_title_rules(postings, rules).select(
        F.col("id").alias("job_id"),
        "taxonomy",
        first_match.label.alias("label"),
        first_match.rule_id.alias("rule_id"),
    )


def summarize_rule_usage(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the postings each rule matches and labels, and mark it active, shadowed or unused."""
    usage = (
        _match_title_rules(postings, rules)
        .select(F.posexplode("matches.rule_id").alias("place", "rule_id"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("matched_jobs"),
            F.count_if(F.col("place") == 0).alias("decided_jobs"),
        )
    )
    status = (
        F.when(F.col("matched_jobs") == 0, "unused")
        .when(F.col("decided_jobs") == 0, "shadowed")
        .otherwise("active")
    )
    return (
        rules.select("rule_id", "taxonomy", "label")
        .join(usage, "rule_id", "left")
        .fillna(0, ["matched_jobs", "decided_jobs"])
        .withColumn("status", status)
    )


def _match_title_rules(postings: DataFrame, rules: DataFrame) -> DataFrame:
    return match_rules(
        ensure_parallelism(postings.select("id", "job_title")), rules, "job_title"
    )
