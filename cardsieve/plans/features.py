"""Feature engineering and training data jobs: clean, profile, impute, scale, split and resample."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from cardsieve.functions.features import (
    OUTLIER_FENCE,
    QUARTILES,
    engineered,
    outlier_score,
)
from cardsieve.functions.numbers import clean_columns, is_finite, count_missing
from cardsieve.operators import balancing, profiling
from cardsieve.operators.balancing import NEIGHBOURS, ClassCounts
from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.neighbours import (
    NeighbourSearch,
    approximate_neighbours,
    nearest_neighbours,
)
from cardsieve.operators.preprocessing import Preprocessor
from cardsieve.operators.quantiles import compute_exact_quantiles, approx_quantiles
from cardsieve.operators.splitting import (
    TRAIN_TEST_FRACTIONS,
    TRAIN_VALID_TEST_FRACTIONS,
    stratified_split,
)
from cardsieve.plans import inputs
from cardsieve.schema import (
    COMPONENTS,
    ENGINEERED_FEATURES,
    PREDICTOR_COLUMNS,
    to_column_names,
)
from cardsieve.sources.messages import parse_valid_events
from cardsieve.sources.tables import TableSet, read_table, write_table
from cardsieve.workspace import checkpoint, resolve_output_folder, resolve_output_table

SELECTED_FEATURES = 10

_PREDICTORS = ", ".join(f"{column} double" for column in PREDICTOR_COLUMNS)


def engineer_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate raw transactions and derive their amount and calendar features.

    The output table also includes the transaction ID, event time, components and label.
    """
    raw_df = read_table(spark, data_dir, "raw_txns")
    q1, q3 = compute_exact_quantiles(
        _get_deduplicated_amounts(raw_df), "amount", QUARTILES
    )
    numeric_columns = clean_columns(
        [*to_column_names(COMPONENTS), "amount", "is_fraud"]
    )
    features_df = (
        raw_df.dropDuplicates(["raw_id"])
        .select("raw_id", "transaction_id", "event_time", *numeric_columns)
        .withColumns(engineered(q1, q3))
    )
    output_df = write_table(
        features_df, resolve_output_table(spark, out_dir, "engineered")
    )
    return output_df.select("raw_id", "amount", *to_column_names(ENGINEERED_FEATURES))


def amount_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amount outlier scores using single-pass approximate quartiles."""
    amounts_df = _get_deduplicated_amounts(read_table(spark, data_dir, "raw_txns"))
    q1, q3 = amounts_df.select(approx_quantiles("amount", QUARTILES)).first()[0] or (
        None,
        None,
    )
    score = outlier_score("amount", q1, q3)
    return amounts_df.select(
        "*",
        lit(q1).cast("double").alias("q1"),
        lit(q3).cast("double").alias("q3"),
        score.alias("outlier_score"),
        (score > OUTLIER_FENCE).alias("is_outlier"),
    )


def clean_training_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the predictors and label, with missing values normalised to null.

    Unlabelled rows are routed to a separate table.
    """
    schema = f"row_id bigint, {_PREDICTORS}, is_fraud int"
    tables = TableSet(
        resolve_output_folder(spark, out_dir, "training"),
        {"training": schema, "unlabelled": schema},
    )
    destination_expr = "IF(is_fraud IS NULL, 'unlabelled', 'training') AS destination"
    tables.fill(inputs.history(spark, data_dir).selectExpr("*", destination_expr))
    return tables.read("training").drop("run_id", "batch_id")


def feature_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, NaN and infinite values per predictor in the history before cleaning."""
    return profiling.profile_missing_values(read_table(spark, data_dir, "txn_history"))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median of each predictor over the labelled history."""
    preprocessor = Preprocessor.fit(inputs.read_labelled_history(spark, data_dir))
    return preprocessor.to_frame(spark).select(
        "feature_name", "value_count", "median_value"
    )


def feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate predictor medians over all live events in one pass, as updated imputation values."""
    return profiling.compute_approx_medians(inputs.events(spark, data_dir))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing predictors in all history rows using medians from the labelled rows."""
    preprocessor = Preprocessor.fit(inputs.read_labelled_history(spark, data_dir))
    df = read_table(spark, data_dir, "txn_history").select("row_id", *PREDICTOR_COLUMNS)
    return preprocessor.apply(
        df.withColumn("filled_count", count_missing(array(*PREDICTOR_COLUMNS)))
    )


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scaler statistics: mean and population standard deviation after median imputation."""
    preprocessor = Preprocessor.fit(
        inputs.read_labelled_history(spark, data_dir), standardise=True
    )
    return preprocessor.to_frame(spark).selectExpr(
        "feature_name",
        "row_count",
        "mean_value",
        "std_value",
        "IF(std_value = 0, 1D, std_value) AS scale_value",
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardise the labelled history for the logistic model."""
    labelled_df = inputs.read_labelled_history(spark, data_dir)
    return Preprocessor.fit(labelled_df, standardise=True).apply(labelled_df)


def preprocess_new_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a preprocessor on the history, then reload it to impute and scale all events."""
    preprocessor = Preprocessor.fit(
        inputs.read_labelled_history(spark, data_dir), standardise=True
    )
    stats_df = write_table(
        preprocessor.to_frame(spark).coalesce(1),
        resolve_output_table(spark, out_dir, "statistics"),
    )
    events_df = parse_valid_events(
        read_table(spark, data_dir, "txn_messages"), clean=False
    )
    return Preprocessor.from_frame(stats_df).apply(
        events_df.select("msg_id", *PREDICTOR_COLUMNS)
    )


def split_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled history 70/30 into train and test, stratified by label."""
    split_df = stratified_split(
        inputs.read_labelled_history(spark, data_dir), TRAIN_TEST_FRACTIONS
    )
    return split_df.select("row_id", "is_fraud", "split")


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled history 64/16/20 into train, validation and test, stratified by label."""
    split_df = stratified_split(
        inputs.read_labelled_history(spark, data_dir), TRAIN_VALID_TEST_FRACTIONS
    )
    return split_df.select("row_id", "is_fraud", "split")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count, balanced weight and boosting weight for each class in the history."""
    counts = ClassCounts.of(inputs.read_labelled_history(spark, data_dir))
    rows = zip((0, 1), counts, counts.balanced_weights(), counts.boost_weights())
    return create_local_frame(
        spark,
        rows,
        "is_fraud int, row_count bigint, balanced_weight double, boost_weight double",
    ).filter("row_count > 0")


def minority_neighbours(
    spark: SparkSession, data_dir: str, search: NeighbourSearch = nearest_neighbours
) -> DataFrame:
    """Find each minority row's five nearest minority-class neighbours after median imputation."""
    imputed_df, counts = _load_imputed_history(spark, data_dir)
    points_df = checkpoint(
        balancing.get_minority_points(imputed_df, PREDICTOR_COLUMNS, counts)
    )
    return search(points_df, NEIGHBOURS).withColumnRenamed("id", "row_id")


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each minority row's five approximate nearest minority-class neighbours.

    Use this when the class is too large for an exact search.
    """
    return minority_neighbours(spark, data_dir, approximate_neighbours)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic minority rows with SMOTE to balance the imputed, labelled history."""
    imputed_df, counts = _load_imputed_history(spark, data_dir)
    return balancing.synthesise_minority_rows(imputed_df, PREDICTOR_COLUMNS, counts)


def prepare_training_set(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split, impute, standardise and oversample, then write model-ready train and test tables.

    The preprocessing statistics are also saved. Both the statistics and the synthetic rows are
    derived from the training split only.
    """
    output_folder = resolve_output_folder(spark, out_dir, "prepared")
    split_df = stratified_split(
        inputs.read_labelled_history(spark, data_dir), TRAIN_TEST_FRACTIONS
    )
    train_df = split_df.filter("split = 'train'")
    test_df = split_df.filter("split = 'test'")
    preprocessor = Preprocessor.fit(train_df, standardise=True)
    write_table(preprocessor.to_frame(spark).coalesce(1), output_folder / "statistics")

    balanced_df = balancing.oversample(
        preprocessor.apply(train_df), PREDICTOR_COLUMNS, ClassCounts.of(train_df)
    )
    columns = ["row_id", "origin", "is_fraud", "split", *PREDICTOR_COLUMNS]
    train_output_df = balanced_df.selectExpr("*", "'train' AS split").select(*columns)
    test_output_df = (
        preprocessor.apply(test_df)
        .selectExpr("*", "'given' AS origin")
        .select(*columns)
    )
    return write_table(train_output_df, output_folder / "train").union(
        write_table(test_output_df, output_folder / "test")
    )


def feature_rank(
    spark: SparkSession, data_dir: str, keep: int = SELECTED_FEATURES
) -> DataFrame:
    """Rank predictors by correlation with the fraud label and mark the top ``keep`` as selected."""
    ranked_df = profiling.rank_by_correlation(
        inputs.read_labelled_history(spark, data_dir)
    )
    return ranked_df.withColumn("selected", col("feature_rank") <= keep)


def _get_deduplicated_amounts(raw_df: DataFrame) -> DataFrame:
    """Return finite amounts, deduplicating redelivered transactions."""
    return checkpoint(
        raw_df.filter(is_finite("amount")).select("raw_id", "amount").distinct()
    )


def _load_imputed_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, ClassCounts]:
    labelled_df = inputs.read_labelled_history(spark, data_dir)
    return Preprocessor.fit(labelled_df).apply(labelled_df), ClassCounts.of(labelled_df)
