"""Impute missing home values and cluster tracts into market segments.

The models use exact medians and order-independent means, so results are deterministic
regardless of how the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeground.functions.ids import digit_sum, parent_id
from homeground.functions.numbers import deterministic_mean
from homeground.operators.clustering import k_means
from homeground.operators.joins import (
    join_aggregated,
    join_unique_lookup,
    with_group_aggregates,
)
from homeground.operators.quantiles import exact_medians
from homeground.plans.home_values import (
    GROWTH,
    VALUE,
    deduplicate_crosswalk,
    tract_medians,
    valued,
    with_tract,
)
from homeground.plans.study import Study
from homeground.plans.survey import TOP_HOME_VALUE
from homeground.session import checkpoint, run_concurrently
from homeground.sinks.output import Output
from homeground.sources.tables import read_table

HOLDOUT_MODULUS = 5
MARKET_SEGMENTS = 8
# Clip log residuals to this magnitude when fitting offsets, to limit the influence of outliers.
ERROR_CLIP = 0.5
# Pseudo-counts: the number of labels at which an area's own data has the same weight as its prior.
PLACE_PRIOR_WEIGHT, BLOCK_PRIOR_WEIGHT = 5, 1


def _split(id_column: str, label_column: str) -> Column:
    """Assign rows to `train` or `test` deterministically by id, or to `unlabelled` if the label is null."""
    is_holdout = digit_sum(id_column) % HOLDOUT_MODULUS == 0
    return (
        F.when(F.isnull(label_column), "unlabelled")
        .when(is_holdout, "test")
        .otherwise("train")
    )


def _log_train_label(label_column: str) -> Column:
    """Return the log label for training rows and null otherwise, so test labels cannot leak into models."""
    return F.when(F.col("split") == "train", F.log(label_column))


def _shrinkage_estimate(
    prior: Column, mean: Column, count: Column, prior_weight: float
) -> Column:
    """Shrink the mean of `count` observations towards the prior, or return the prior if there are none."""
    return prior + F.coalesce(
        (mean - prior) * count / (count + prior_weight), F.lit(0.0)
    )


def evaluate_holdout(
    predictions: DataFrame, prediction_column: str, label_column: str
) -> DataFrame:
    """Return the row count and mean absolute log error of the test split."""
    abs_log_error = F.abs(F.log(F.col(prediction_column) / F.col(label_column)))
    return predictions.filter("split = 'test'").agg(
        F.count("*").alias("test_rows"),
        F.avg(abs_log_error).alias("mean_abs_log_error"),
    )


def predict_from_survey(places: DataFrame) -> DataFrame:
    """Add `split` and `predicted_avm` to places with a `survey_value` and a nullable `avm_2023`.

    In log space, the estimate is the survey value plus a global offset, a price band offset (which
    also corrects for survey top-coding) and a state offset. Offsets are fitted sequentially, each
    on the residuals of the previous step.
    """
    price_band = F.when(F.col("survey_value") > TOP_HOME_VALUE, -1).otherwise(
        F.floor(F.log2("survey_value"))
    )
    df = checkpoint(
        places.withColumn("split", _split("place_2020_id", "avm_2023")).withColumns(
            {
                "target": _log_train_label("avm_2023"),
                "band": price_band,
                "state_code": parent_id("place_2020_id", "state"),
            }
        )
    )
    residuals = df.select(
        F.lit(0).alias("nation"), (F.col("target") - F.log("survey_value")).alias("gap")
    )
    global_median = exact_medians(residuals, ["nation"], {"gap": "gap"}).first()
    df = df.withColumn(
        "estimate", F.log("survey_value") + F.lit(global_median and global_median.gap)
    )
    clipped_residual = F.expr(
        f"signum(target - estimate) * least(abs(target - estimate), {ERROR_CLIP})"
    )
    offset = _shrinkage_estimate(
        F.lit(0.0),
        deterministic_mean(clipped_residual),
        F.count("target"),
        PLACE_PRIOR_WEIGHT,
    )
    for group_key in ("band", "state_code"):
        df = with_group_aggregates(df, [group_key], offset.alias("offset"))
        df = df.withColumn("estimate", F.col("estimate") + F.col("offset")).drop(
            "offset"
        )
    return df.select(*places.columns, "split", F.exp("estimate").alias("predicted_avm"))


def impute_from_surroundings(blocks: DataFrame) -> DataFrame:
    """Add `split` and `predicted_value` to blocks with a `place_2020_id` and a nullable `known_value`.

    Each block is imputed from the median log value of its (tract, place) group. Groups with few labels
    shrink towards their tract and place, which in turn shrink towards the county, state and nation.
    """
    keys = ["tract_2020_id", "place_2020_id"]
    df = with_tract(blocks.fillna("", "place_2020_id")).withColumn(
        "split", _split("block_2020", "known_value")
    )
    df = checkpoint(df.withColumn("target", _log_train_label("known_value")))
    group_medians = checkpoint(
        exact_medians(df, keys, {"median": "target"}, F.count("target").alias("labels"))
    )
    group_medians = group_medians.withColumns(
        {level: parent_id("tract_2020_id", level) for level in ("state", "county")}
    )

    joined = group_medians
    for area_key in ("state", "county", *keys):
        area_stats = F.struct(
            deterministic_mean("median").alias("mean"), F.count("median").alias("parts")
        )
        joined = join_aggregated(
            joined,
            group_medians.groupBy(area_key).agg(area_stats.alias(f"of_{area_key}")),
            [area_key],
        )

    def shrink_area_mean(area_key: str, prior: Column) -> Column:
        return _shrinkage_estimate(
            prior,
            F.col(f"of_{area_key}.mean"),
            F.col(f"of_{area_key}.parts"),
            BLOCK_PRIOR_WEIGHT,
        )

    national_mean = F.lit(
        group_medians.agg(deterministic_mean("median")).first()[0]
    ).cast("double")
    estimates = (
        joined.withColumn(
            "prior",
            shrink_area_mean("county", shrink_area_mean("state", national_mean)),
        )
        .withColumn(
            "prior",
            sum(shrink_area_mean(area_key, F.col("prior")) for area_key in keys)
            / len(keys),
        )
        .select(
            *keys,
            _shrinkage_estimate(
                F.col("prior"), F.col("median"), F.col("labels"), BLOCK_PRIOR_WEIGHT
            ).alias("estimate"),
        )
    )
    predicted_value = F.exp("estimate").alias("predicted_value")
    return join_unique_lookup(df, estimates, keys).select(
        "block_2020", "known_value", "split", predicted_value
    )


def segment_tracts(tracts: DataFrame, num_segments: int = MARKET_SEGMENTS) -> DataFrame:
    """Assign each tract a `segment` using k-means on the z-scores of log value and appreciation."""
    features = ["value_score", "growth_score"]
    df = checkpoint(
        tracts.select("tract_2020_id", F.log("avm_2023"), GROWTH)
        .toDF("tract_2020_id", *features)
        .dropna()
    )
    feature_stats = df.agg(
        *(F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features)
    ).first()
    z_scores = {
        feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    }
    return k_means(df.withColumns(z_scores), features, num_segments, "segment")


def predict_place_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict valuation model (AVM) values from survey values, to cover places that have none.

    Returns one row per place with a positive survey value. A fifth of the labelled places is held out. Writes
    `predicted_place_values` and `place_prediction_error`.
    """
    study = Study.of(spark, data_dir)
    output = Output.at(spark, output_dir)
    labels, survey_values = run_concurrently(
        spark, lambda: study.place_values, lambda: study.survey_values
    )
    places = (
        survey_values.toDF("place_2020_id", "survey_value")
        .filter("survey_value > 0")
        .join(
            labels.filter("avm_2023 > 0").select("place_2020_id", "avm_2023"),
            "place_2020_id",
            "left",
        )
    )
    predictions = output.table("predicted_place_values", predict_from_survey(places))
    output.publish(
        "place_prediction_error",
        evaluate_holdout(predictions, "predicted_avm", "avm_2023"),
    )
    return predictions


def impute_block_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing block home values from surrounding blocks with known values.

    Returns one row per crosswalk block. A fifth of the labelled blocks is held out. Writes
    `imputed_block_values` and `block_imputation_error`.
    """
    output = Output.at(spark, output_dir)
    positive_values = valued(read_table(spark, data_dir, "block_values")).filter(
        F.col(VALUE) > 0
    )
    labels = exact_medians(positive_values, ["block_2020"], {"known_value": VALUE})
    crosswalk = deduplicate_crosswalk(read_table(spark, data_dir, "block_crosswalk"))
    blocks = crosswalk.select("block_2020", "place_2020_id").join(
        labels.hint("merge"), "block_2020", "left"
    )
    imputed = output.table("imputed_block_values", impute_from_surroundings(blocks))
    output.publish(
        "block_imputation_error",
        evaluate_holdout(imputed, "predicted_value", "known_value"),
    )
    return imputed


def tract_market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster tracts into eight housing market segments by price level and appreciation.

    Segments are numbered by ascending price. Writes their sizes and mean scores as `market_segments`.
    """
    tracts = segment_tracts(tract_medians(read_table(spark, data_dir, "block_values")))
    segment_profiles = tracts.groupBy("segment").agg(
        F.count("*").alias("tracts"),
        F.avg("value_score").alias("value_score"),
        F.avg("growth_score").alias("growth_score"),
    )
    Output.at(spark, output_dir).publish("market_segments", segment_profiles)
    return tracts


JOBS = (predict_place_values, impute_block_values, tract_market_segments)
