"""Bounded stratified sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit, pmod, xxhash64

from tradeassay.scaling.ranking import latest
from tradeassay.scaling.skew import attach
from tradeassay.scaling.staging import materialize, written

_SAMPLING_RANGE = 2**52


def stratified_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a materialised sample of at most ``max_rows`` documents, with an equal quota per label.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are dropped. Ids are sampled
    by hash before any text is read, so the corpus is scanned once and never shuffled, and the
    sample is independent of partitioning. The result is deduplicated on (``doc_id``, ``label``).
    If ``docs`` also has a ``label`` column, it becomes part of the join key.

    Adds ``label``, ``draw`` (a random sort key that interleaves labels evenly) and ``weight`` (the
    number of labelled rows the document represents).
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = materialize(valid_labels.groupBy("label").count())
    quota = max_rows / max(label_counts.rows, 1)
    sample_key = (
        pmod(xxhash64("doc_id"), lit(_SAMPLING_RANGE)) / _SAMPLING_RANGE * col("count")
    )
    weight = greatest(col("count") / quota, lit(1.0))
    sampled_labels = (
        attach(valid_labels, label_counts, ["label"], "inner")
        .select("doc_id", "label", sample_key.alias("draw"), weight.alias("weight"))
        .filter(col("draw") < quota)
        .distinct()
        .orderBy("draw", "label")
        .limit(max_rows)
    )
    join_keys = [name for name in valid_labels.columns if name in docs.columns]
    sampled_docs = docs.join(broadcast(sampled_labels), join_keys)
    return written(latest(sampled_docs, valid_labels.columns, docs.columns))
