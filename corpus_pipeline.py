"""Filter, deduplicate and decontaminate raw documents, then encode them as SentencePiece ids.

Each stage takes the session, the previous stage's output and the data folder. All but the last
preserve the input columns, regardless of their names. Every stage processes texts of any length
without truncation, treats null text as empty, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm.decontamination import drop_contaminated
from cardsieve.llm.exact_dedup import drop_exact_duplicates
from cardsieve.llm.jobs import held_out, read_table
from cardsieve.llm.language import fit_language_model, keep_identified
from cardsieve.llm.pieces import encode_n_best
from cardsieve.llm.simhash import drop_near_duplicates
from cardsieve.workspace import materialise_as_parquet


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus's labelled languages.

    Texts with no letters are dropped. Rows with a null ``lang`` are excluded from training but
    still classified. Identical rows are either all kept or all dropped.
    """
    return keep_identified(docs, fit_language_model(docs.filter(~held_out())))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id.

    Null ids rank last, empty texts count as duplicates of each other, and identical rows are
    reduced to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster.

    Null ids rank last, and ties are broken by text hash. Texts with no words form one cluster.
    Identical rows are either all kept or all dropped.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote an item from the benchmark table in ``sf_dir``.

    Empty texts are kept, and benchmark items with no words match nothing. Rows with null or
    duplicate ids are each checked on their own text.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document into its n-best segmentations, verified by round-trip decoding.

    An empty text yields one segmentation with no ids, and duplicate rows are each encoded. The
    only other input column passed through is ``doc_id``, even when null.
    """
    return encode_n_best(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
