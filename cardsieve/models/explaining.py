"""Per-row score explanations for analysts, based on feature ablation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, row_number, when

from cardsieve.models.scoring import Model, with_scores
from cardsieve.schema import to_column_names

NUM_REASONS = 3


def get_top_reasons(
    df: DataFrame, model: Model, key: str, top_n: int = NUM_REASONS
) -> DataFrame:
    """Return, for each row, the ``top_n`` features whose ablation gives the lowest score.

    Each feature is set to null in turn, so that the model imputes it. The result has the input's
    non-feature columns plus ``reason_rank`` (1-based), ``feature_name``, ``feature_value`` and the
    ablated score ``prob_without``. Ties at nine decimal places are broken by the model's feature
    order. ``key`` must be unique; only each row's top reasons are shuffled.
    """
    columns = to_column_names(model.feature_names)
    slot = col("slot")
    exploded_df = df.select(
        "*", posexplode(array(*columns)).alias("slot", "feature_value")
    )
    ablated_df = exploded_df.withColumns(
        {c: when(slot != i, col(c)) for i, c in enumerate(columns)}
    )
    rank_window = Window.partitionBy(key).orderBy(F.round("prob_without", 9), slot)
    ranked_df = with_scores(ablated_df, prob_without=model).select(
        *df.drop(*columns).columns,
        row_number().over(rank_window).alias("reason_rank"),
        lit(list(model.feature_names))[slot].alias("feature_name"),
        "feature_value",
        "prob_without",
    )
    return ranked_df.filter(col("reason_rank") <= top_n)
