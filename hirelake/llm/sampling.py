"""Size-limited samples of labelled documents for training the classifiers."""

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.inputs import select_document_texts
from hirelake.sources.scratch import materialize


@dataclass(frozen=True)
class LabelledSample:
    """Sampled full texts, their labels, and the document count per label before sampling."""

    texts: pa.Array
    labels: list
    population: Counter


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
) -> LabelledSample:
    """Sample up to ``max_documents`` documents totalling at most ``max_bytes`` of text.

    The classes in ``labels[label_col]`` are balanced as far as their sizes allow. Sampling is
    deterministic, based on a hash of the ids. Null labels and labels without a matching document
    are ignored. If a document has conflicting labels, the greatest is used.
    """
    texts = select_document_texts(docs)
    doc_labels = labels.groupBy("doc_id").agg(F.max(label_col).alias("label")).dropna()
    doc_sizes = texts.selectExpr("doc_id", "octet_length(text) AS n_bytes")
    labelled = materialize(doc_sizes.join(doc_labels, "doc_id"))
    class_counts = labelled.groupBy("label").count()
    population = Counter(dict(class_counts.take(max_documents + 1)))
    if len(population) > max_documents:
        raise ValueError(
            f"{label_col} has more classes than the sample may have documents"
        )
    sort_key = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)).cast("double") * F.col(
        "count"
    )
    candidates = labelled.join(F.broadcast(class_counts), "label").orderBy(
        sort_key, "doc_id"
    )
    label_by_id, remaining_bytes = {}, max_bytes
    for row in candidates.take(max_documents):
        if row.n_bytes <= remaining_bytes:
            label_by_id[row.doc_id], remaining_bytes = (
                row.label,
                remaining_bytes - row.n_bytes,
            )
    sample = texts.filter(
        f"doc_id IN ({', '.join(map(str, label_by_id)) or 'NULL'})"
    ).toArrow()
    sample = sample.sort_by("doc_id")
    sampled_labels = [label_by_id[doc_id] for doc_id in sample["doc_id"].to_pylist()]
    return LabelledSample(sample["text"].combine_chunks(), sampled_labels, population)
