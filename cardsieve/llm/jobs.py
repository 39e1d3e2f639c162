"""Predefined jobs that each apply one operator, with its default settings, to a whole table.

The data directory contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, octet_length

from cardsieve.llm.chat import rotate_perspectives
from cardsieve.llm.decontamination import find_contamination
from cardsieve.llm.exact_dedup import mark_exact_duplicates
from cardsieve.llm.language import fit_language_model, identify_language
from cardsieve.llm.line_dedup import remove_repeated_units
from cardsieve.llm.pieces import encode_n_best
from cardsieve.llm.sharding import assign_shards
from cardsieve.llm.simhash import mark_near_duplicates
from cardsieve.llm.token_files import read_token_files, write_token_files
from cardsieve.llm.toxicity import fit_toxicity_model, score_toxicity
from cardsieve.sources.tables import table_path
from cardsieve.workspace import resolve_output_table

END_OF_DOCUMENT = 2
SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Flag the third of the document ids that is held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_language_model(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def tokenized_corpus(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents as token files, and read back each one's offset, length and checksum."""
    path = resolve_output_table(spark, out_dir, "token_files").path
    write_token_files(read_table(spark, data_dir, "documents"), path, END_OF_DOCUMENT)
    tokenized = read_token_files(spark, path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id and the size of every document's exact-duplicate group."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four best SentencePiece encodings of every document, each verified by decoding."""
    return encode_n_best(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's hexadecimal SimHash fingerprint and near-duplicate group."""
    marked = mark_near_duplicates(read_table(spark, data_dir, "documents"))
    return marked.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on the training split's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", "predicted", "log_ratio"
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to 40 shards with equal row counts, stratified by source.

    ``size`` and ``text_crc32`` let readers validate a shard's records. The balancing strategy
    (``law``) is 'rows', which reassigns all rows when a shard is added, so ``grown_shard`` is null.
    """
    sharded = assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    text = coalesce(col("text").cast("string"), lit(""))
    return sharded.select(
        "doc_id",
        (octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and sentences from every document, and report their spans."""
    cleaned = remove_repeated_units(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_spans", "removed_chars")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents that contain benchmark items, and list the matched items and spans."""
    docs = read_table(spark, data_dir, "documents")
    flagged = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "matches")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation as one training example per participant, with loss masks."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        toxicity_scores,
        exact_duplicates,
        near_duplicates,
        deduplicated_lines,
        benchmark_contamination,
        piece_segmentations,
        tokenized_corpus,
        stratified_shards,
        chat_perspectives,
    )
}
