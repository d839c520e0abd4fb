"""Feature extraction and train/test splitting for postings.

Terms are hashed into fixed-size vectors, so no vocabulary is built and model size is independent
of the number of training postings.
"""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.skills import skill_list, spelling_key
from hirelake.functions.titles import tokenize_title

HOLDOUT_MODULUS = 5


def data_split(has_label: Column, unlabelled_split: str) -> Column:
    """Assign labelled postings to ``train`` or ``test`` by ``job_id``, others to ``unlabelled_split``."""
    is_held_out = F.col("job_id") % HOLDOUT_MODULUS == 0
    return (
        F.when(~has_label, unlabelled_split)
        .when(is_held_out, "test")
        .otherwise("train")
    )


def title_terms(title: Column | str) -> Column:
    """Return the distinct unigrams and bigrams in a title."""

    def add_bigrams(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        bigrams = F.zip_with(
            tokens, next_tokens, lambda first, second: F.concat_ws(" ", first, second)
        )
        return F.array_union(tokens, bigrams)

    # Bind the tokens to a lambda argument so the title is tokenized once, not at every reference.
    return F.transform(F.array(tokenize_title(title)), add_bigrams)[0]


def skill_terms(skills: Column | str) -> Column:
    """Return normalized skills, prefixed with ``skill:`` to distinguish them from title terms."""
    return F.transform(
        skill_list(skills), lambda tag: F.concat(F.lit("skill:"), spelling_key(tag))
    )


def company_terms(company: Column | str) -> Column:
    """Return the lowercase company name as a single prefixed term."""
    return F.array(F.concat_ws(":", F.lit("company:"), F.lower(company)))


def with_features(df: DataFrame, terms: Column, num_features: int) -> DataFrame:
    """Add ``features``, a sparse binary vector of hashed terms."""
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(df.withColumn("terms", terms)).drop("terms")
