"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm.cutting import pack_with_splitting
from hirelake.llm.domains import predict_domain_posteriors, fit_domains
from hirelake.llm.exact_dedup import group_exact_duplicates
from hirelake.llm.inputs import read_corpus_table
from hirelake.llm.jaccard import group_near_duplicates
from hirelake.llm.mixing import sample_copy_counts, fit_rates
from hirelake.llm.neighbours import find_nearest_neighbours
from hirelake.llm.repeats import remove_repeats
from hirelake.llm.templates import extract_main_text
from hirelake.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from hirelake.llm.toxicity import fit_toxicity, score_toxicity
from hirelake.llm.url_filter import filter_urls, create_rule_table
from hirelake.llm.warc import read_records, write_archive
from hirelake.sources.scratch import scratch_location

TOXICITY_THRESHOLD = 0.5
SEQUENCE_LENGTH = 1024
TOKENIZER_FILENAME = "byte_bpe_50k.json"

# Target token shares: one per language for high-quality text, and one for all low-quality text.
LOW_QUALITY = "low quality"
MIX_WEIGHTS = {"en": 0.46, "de": 0.18, "fr": 0.18, "es": 0.13, LOW_QUALITY: 0.05}

URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def domain_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling rate and copy count in a corpus-sized ``MIX_WEIGHTS`` mix."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return compute_domain_mix(docs, sf_dir, token_share=1.0, max_rate=4.0)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip pages through a WARC archive that stores duplicate payloads as revisit records."""
    location = scratch_location(spark, "archive")
    index = write_archive(read_corpus_table(spark, sf_dir, "pages"), location)
    return read_records(index, location).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return group_exact_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of each vector whose id is divisible by 20.

    ``sample_recall`` is the recall measured against brute force on a sample of those queries.
    """
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    result = find_nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)
    return result.neighbours.withColumn("sample_recall", F.lit(result.recall))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out from training."""
    return compute_toxicity_scores(
        read_corpus_table(spark, sf_dir, "documents"), sf_dir
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES``. URLs that match no rule are allowed."""
    return filter_urls(
        read_corpus_table(spark, sf_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a near-duplicate group (5-word shingles, Jaccard similarity >= 0.75)."""
    return group_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100 bytes or more and summarize the result per document."""
    return remove_repeats(read_corpus_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of ``SEQUENCE_LENGTH`` tokens."""
    return tokenize_and_pack(read_corpus_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text, removing site template boilerplate."""
    texts = extract_main_text(read_corpus_table(spark, sf_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_blocks"
    )


def compute_toxicity_scores(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score ``docs`` with a model trained on the labels in ``sf_dir``, excluding held-out ones."""
    spark = docs.sparkSession
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return score_toxicity(
        docs, fit_toxicity(read_corpus_table(spark, sf_dir, "documents"), labels)
    )


def compute_domain_mix(
    docs: DataFrame, sf_dir: str, token_share: float, max_rate: float
) -> DataFrame:
    """Compute sampling rates and copy counts with a model trained on the labels in ``sf_dir``.

    Domains missing from ``MIX_WEIGHTS`` get zero weight. If all are missing, weights are uniform.
    """
    spark = docs.sparkSession
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    quality_labels = read_corpus_table(spark, sf_dir, "labels").select(
        "doc_id", "quality"
    )
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    labels = quality_labels.join(
        training_docs.select("doc_id", "lang"), "doc_id"
    ).withColumn("domain", domain)
    model = fit_domains(training_docs, labels)
    weights = [MIX_WEIGHTS.get(name, 0) for name in model.domains]
    weights = weights if any(weights) else [1] * len(weights)
    sampling_rates = fit_rates(
        predict_domain_posteriors(docs, model), weights, token_share, max_rate
    )
    domain_names = F.lit(list(model.domains)).cast("array<string>")
    return sample_copy_counts(sampling_rates).withColumn(
        "posteriors", F.map_from_arrays(domain_names, "posteriors")
    )


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), SEQUENCE_LENGTH
    )
    return pack_with_splitting(pieces, SEQUENCE_LENGTH, slim=_with_checksums)


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0
