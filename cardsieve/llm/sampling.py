"""Size-bounded sampling of labelled texts for classifier training.

Sampling runs on *sampling keys*, narrow rows holding a label and a text's hash and size, so that
only the selected texts are ever shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, log2, octet_length, xxhash64

from cardsieve.llm.corpus import sanitised_text
from cardsieve.workspace import checkpoint, materialise_as_parquet

# Fixed overhead added to each text's size, which bounds the sample's row count.
_ROW_BYTES = 128
_BANDS_PER_HALVING = 256


def build_sampling_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns``, the text hash (``draw``) and ``size`` for each non-empty document."""
    size = octet_length(sanitised_text()).cast("bigint") + _ROW_BYTES
    keys = docs.select(
        *columns, xxhash64(sanitised_text()).alias("draw"), size.alias("size")
    )
    return keys.filter(col("size") > _ROW_BYTES)


def sample_texts(
    docs: DataFrame, sampling_keys: DataFrame, bytes_per_label: int
) -> DataFrame:
    """Sample up to ``bytes_per_label`` of whole texts per label as ``label``, ``draw``, ``text``.

    For each label, distinct texts are selected in hash order while they fit the byte budget, so
    the sample is independent of ids and partitioning, and duplicate texts count once. A text
    larger than the entire budget is skipped.
    """
    # Hash bands get narrower towards zero, so the cutoff is precise even for tiny sample fractions.
    band = floor(log2(F.abs(col("draw").cast("double")) + 1) * _BANDS_PER_HALVING)
    eligible = sampling_keys.filter(
        col("label").isNotNull() & (col("size") <= bytes_per_label)
    )
    banded = materialise_as_parquet(
        eligible.select("label", "draw", "size").distinct().withColumn("band", band),
        "tickets",
    )
    cumulative_size = F.sum(F.sum("size")).over(
        Window.partitionBy("label").orderBy("band")
    )
    cutoff_bands = (
        banded.groupBy("label", "band")
        .agg(cumulative_size.alias("filled"))
        .filter(col("filled") <= bytes_per_label)
        .groupBy("label")
        .agg(F.max("band").alias("last_band"))
    )
    sampled_keys = banded.join(broadcast(cutoff_bands), "label").filter(
        "band <= last_band"
    )
    texts = docs.select(
        xxhash64(sanitised_text()).alias("draw"), sanitised_text().alias("text")
    )
    sample = texts.join(
        broadcast(sampled_keys.select("label", "draw")), "draw"
    ).distinct()
    return checkpoint(
        sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
