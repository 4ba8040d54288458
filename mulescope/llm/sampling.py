"""Deterministic, bounded samples for model fitting, independent of row order and partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mulescope.plans.literals import create_small_table

# Guards against using an id column as the label by mistake. Can be overridden per call.
MAX_LABELS = 4_096


def sample_bottom_k(df: DataFrame, key_col: str, k: int, seed: int = 0) -> DataFrame:
    """Return a uniform sample of at most ``k`` rows: those with the smallest key hashes.

    Only hashes below a threshold are sorted, so little more than ``k`` rows reach a single task,
    regardless of the partition count. With distinct keys, the probability that too few rows pass
    the threshold is about one in a billion.
    """
    fraction = (k + 7 * k**0.5 + 20) / max(df.count(), 1)
    key_hash = F.xxhash64(F.lit(seed), key_col)
    return (
        df.filter(key_hash < (fraction - 0.5) * 2.0**64)
        .orderBy(key_hash, key_col)
        .limit(k)
    )


def sample_per_label(
    docs: DataFrame, rows_per_label: int, max_labels: int
) -> tuple[DataFrame, dict[str, int]]:
    """Downsample each label to about ``rows_per_label`` rows; also return the full label counts.

    Expects ``doc_id``, ``label`` and ``text`` columns. Rows with a null label are dropped. Raises
    ``ValueError`` above ``max_labels`` distinct labels, since model size grows with their number.
    """
    labelled = docs.filter(F.col("label").isNotNull())
    counts = dict(sorted(labelled.groupBy("label").count().take(max_labels + 1)))
    if len(counts) > max_labels:
        raise ValueError(
            f"there are over {max_labels} labels; raise max_labels if that is meant"
        )
    label_sizes = create_small_table(
        docs.sparkSession, counts.items(), "label string, size long"
    )
    is_sampled = F.pmod(F.xxhash64("doc_id", "label"), F.col("size")) < rows_per_label
    sample = labelled.join(F.broadcast(label_sizes), "label").filter(is_sampled)
    return sample.select("label", "text"), counts
