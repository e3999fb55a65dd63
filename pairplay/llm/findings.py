"""Join scan findings back to their source documents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from pairplay.skew import broadcast_if_small
from pairplay.sources.scratch import stage


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents, packed into a ``doc`` struct, to findings that are unique per ``doc_id`` and ``text_hash``.

    The join key includes the text's ``xxhash64``, so rows with null or duplicate ids match only their own findings.
    """
    findings = stage(findings)
    join_keys = [col("doc_id").alias("own_id"), xxhash64("text").alias("own_hash")]
    join_condition = expr("own_id <=> doc_id AND own_hash = text_hash")
    keyed_docs = docs.select(struct("*").alias("doc"), *join_keys)
    return keyed_docs.join(
        broadcast_if_small(findings, findings.count()), join_condition, how
    )
