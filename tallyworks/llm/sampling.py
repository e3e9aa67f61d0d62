"""Size-limited stratified sampling of labelled texts for classifier training."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, create_map, lit, octet_length

from tallyworks.llm.rows import uniform


@dataclass(frozen=True)
class ClassSize:
    rows: int
    text_bytes: int
    lowest_draw: float

    def share(self, most_rows: int, most_bytes: int) -> float:
        """Return a sampling fraction that selects at least one text, even if all texts in the class are identical."""
        return max(
            min(most_rows / self.rows, most_bytes / max(self.text_bytes, 1)),
            self.lowest_draw,
        )


def sampling_columns(text_col: Column | str) -> list[Column]:
    """Return a text's ``size`` in bytes and a pseudo-random ``draw`` that is the same for duplicate texts."""
    return [octet_length(text_col).alias("size"), uniform(text_col).alias("draw")]


def compute_class_sizes(
    labelled_df: DataFrame, most_labels: int
) -> dict[str | int, ClassSize]:
    """Compute size statistics per class. The input must have ``label`` and the ``sampling_columns``."""
    aggregations = count("*"), F.sum("size"), F.min("draw")
    class_stats = (
        labelled_df.groupBy("label")
        .agg(*aggregations)
        .orderBy("label")
        .take(most_labels + 1)
    )
    if len(class_stats) > most_labels:
        raise ValueError(f"there are more than {most_labels} different labels")
    return {label: ClassSize(*stats) for label, *stats in class_stats}


def sample_per_label(
    labelled_df: DataFrame,
    class_sizes: Mapping[str | int, ClassSize],
    most_rows: int,
    most_bytes: int,
) -> DataFrame:
    """Deterministically sample distinct rows. The input must have ``label`` and the ``sampling_columns``.

    Each label gets at most ``most_rows`` untruncated texts, totalling at most ``most_bytes`` excluding the last.
    ``class_sizes`` is used to prefilter the input, so little more than the sample is shuffled.
    """
    fractions = {
        label: size.share(most_rows, most_bytes) for label, size in class_sizes.items()
    }
    fraction = create_map(
        *[lit(value) for entry in fractions.items() for value in entry]
    )[col("label")]
    sampled_df = labelled_df.filter(col("draw") <= fraction).distinct()
    preceding_window = (
        Window.partitionBy("label")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bytes_before = coalesce(F.sum("size").over(preceding_window), lit(0))
    within_limits = (count("*").over(preceding_window) < most_rows) & (
        bytes_before < most_bytes
    )
    return sampled_df.withColumn("fits", within_limits).filter("fits").drop("fits")
