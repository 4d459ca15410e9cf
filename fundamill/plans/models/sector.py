"""Predict a company's sector from its name and financials."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundamill.functions.columns import evaluate_once, null_if_zero, safe_divide
from fundamill.functions.text import tokenize_company_name, null_if_empty, strip
from fundamill.operators.skew import salted_join
from fundamill.plans.tables import read_financials
from fundamill.sources.folders import materialize
from fundamill.sources.store import Store

# Securities whose id is a multiple of this are held out for evaluation.
HOLD_OUT_EVERY = 5
# Additive smoothing: the pseudocount for every token in every sector.
_SMOOTHING = 0.2


def _business_features() -> dict[str, tuple[Column, float]]:
    """Return the financial ratios that distinguish business types, each with its bin width."""
    sales = F.col("sales")
    assets = F.col("total_assets")
    return {
        "margin": (safe_divide(F.col("operating_profit"), sales), 0.08),
        "asset_intensity": (F.log(safe_divide(assets, sales)), 0.3),
        "debt": (safe_divide(F.col("borrowings"), assets), 0.15),
        "credit_given": (F.log("debtor_days"), 0.4),
        "reports_roe": (null_if_zero(F.col("roe")).isNotNull().cast("int"), 1),
    }


def _build_examples(securities: DataFrame, financials: DataFrame) -> DataFrame:
    """Build each security's `split`, `label` and `tokens` (name tokens and binned ratios)."""
    bin_tokens = [
        F.concat(F.lit(f"{name}:"), F.floor(F.median(value) / width))
        for name, (value, width) in _business_features().items()
    ]
    binned = financials.groupBy("stock_id").agg(
        F.array_compact(F.array(*bin_tokens)).alias("bands")
    )
    label = null_if_empty(strip(F.col("sector")))
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("stock_id") % HOLD_OUT_EVERY == 0, "holdout")
        .otherwise("train")
    )
    token_arrays = F.array(
        tokenize_company_name(F.col("name")),
        F.coalesce("bands", F.lit(["figures:none"])),
    )
    return securities.join(binned, "stock_id", "left").select(
        "stock_id",
        split.alias("split"),
        label.alias("label"),
        F.flatten(F.array_compact(token_arrays)).alias("tokens"),
    )


def _naive_bayes(examples: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compute each security's `scores`: the `log_odds` of every sector, in descending order.

    Token counts are joined as a DataFrame, so the vocabulary size is unbounded. Only the list of
    sectors is sent to every task.
    """
    label_tokens = train_df.select("label", F.explode("tokens").alias("token"))
    weight = F.struct("label", F.log1p(F.col("count") / _SMOOTHING))
    by_token = label_tokens.groupBy("token", "label").count().groupBy("token")
    weights = materialize(
        by_token.agg(F.map_from_entries(F.collect_list(weight)).alias("gains"))
    )
    unseen_log_prob = -F.log(
        F.sum(F.size("tokens")) / _SMOOTHING + max(weights.count(), 1)
    )
    sectors = train_df.groupBy("label").agg(
        F.count("*").alias("size"), unseen_log_prob.alias("unseen")
    )

    def score_sector(sector: Column) -> Column:
        label = sector["label"]
        initial = F.log(sector["size"]) + F.size("gains") * sector["unseen"]
        total = F.aggregate(
            "gains", initial, lambda acc, x: acc + F.zeroifnull(x[label])
        )
        return F.struct(F.round(total, 9).alias("log_odds"), label.alias("label"))

    all_sectors = sectors.agg(F.collect_list(F.struct("*"))).scalar()
    example_tokens = examples.withColumn("token", F.explode_outer("tokens")).drop(
        "tokens"
    )
    return (
        salted_join(example_tokens, weights, ["token"], ["stock_id"], "left")
        .groupBy("stock_id", "split", "label")
        .agg(F.collect_list("gains").alias("gains"))
        .withColumn("sectors", evaluate_once(all_sectors))
        .withColumn(
            "scores", F.sort_array(F.transform("sectors", score_sector), asc=False)
        )
    )


def predict_missing_sector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a naive Bayes classifier on names and financials and predict each security's sector.

    Reports the holdout accuracy in `sector_model_quality`, alongside a majority-class baseline.
    Predictions are null if there is no training data.
    """
    store = Store(spark, data_dir, output_dir)
    examples = materialize(
        _build_examples(store.read("stock_base"), read_financials(store))
    )
    train_df = examples.filter(F.col("split") == "train")
    if train_df.isEmpty():
        default_cols = {
            "predicted_sector": F.lit(None).cast("string"),
            "confidence": F.lit(0.0),
        }
        return examples.drop("tokens").withColumns(default_cols)

    best = F.col("scores")[0]
    normalizer = F.aggregate(
        "scores.log_odds", F.lit(0.0), lambda acc, x: acc + F.exp(x - best["log_odds"])
    )
    prediction_cols = {"predicted_sector": best["label"], "confidence": 1 / normalizer}
    scored = _naive_bayes(examples, train_df).withColumns(prediction_cols)
    predictions = materialize(
        scored.select("stock_id", "split", "label", *prediction_cols)
    )
    majority_label = train_df.agg(F.mode("label", deterministic=True)).first()[0]
    label = F.col("label")
    metrics = predictions.filter(F.col("split") == "holdout").agg(
        F.count("*").alias("n_holdout"),
        F.avg((label == F.col("predicted_sector")).cast("int")).alias("accuracy"),
        F.avg((label == majority_label).cast("int")).alias("baseline_accuracy"),
    )
    store.report("sector_model_quality", **metrics.first().asDict())
    return predictions
