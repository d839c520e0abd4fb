"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the table directory holding the classifiers' labelled training data. All stages but
the last are filters that return rows unchanged, with all columns regardless of their names.

Text is never truncated, and null text is treated as empty. The filter stages drop rows with a null
id and deduplicate by id before filtering, keeping the row whose text sorts last. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.exact_dedup import group_exact_duplicates
from hirelake.llm.inputs import deduplicate_documents, read_corpus_table, exclude_ids
from hirelake.llm.jaccard import group_near_duplicates
from hirelake.sources.scratch import materialize

# Fraction of tokens to sample, so that the mix can reach its target weights without upsampling.
MIX_TOKEN_SHARE = 0.6


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above the toxicity threshold. Blank documents are kept."""
    scores = queries.compute_toxicity_scores(docs, sf_dir)
    return _exclude_rejected(
        docs, scores.filter(F.col("score") >= queries.TOXICITY_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences and keeping the lowest id."""
    return _exclude_rejected(docs, group_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Blank documents are never clustered."""
    return _exclude_rejected(
        docs, group_near_duplicates(docs).filter("doc_id != component_id")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample documents to the target domain weights, without replacement."""
    mix = queries.compute_domain_mix(docs, sf_dir, MIX_TOKEN_SHARE, max_rate=1.0)
    return _exclude_rejected(docs, mix.filter("copies = 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row into token chunks and assign each a position in a training sequence."""
    return queries.tokenize_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return exclude_ids(
        deduplicate_documents(docs), materialize(rejected.select("doc_id"))
    )
