"""Model jobs: person-level risk models, model-based area rates and shrinkage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskatlas.functions.classes import normalize_class
from riskatlas.functions.codes import nan_to_null, normalize_code
from riskatlas.operators import estimates, models, survey
from riskatlas.plans.children import built_estimates, load_clean
from riskatlas.sources import tables
from riskatlas.sources.workspace import cut_lineage, job_dir
from riskatlas.sources.writers import write_table


def train_work_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the work-risk model on surveyed children, save it, and score every clean record."""
    clean = cut_lineage(load_clean(spark, base_dir))
    model = models.fit_work_risk(clean)
    model.write().overwrite().save(f"{job_dir(spark, 'work_risk_model')}/model")
    scored = models.score_records(model, clean).select("record_id", "prob")
    return write_table(scored, spark, "work_risk_scores")


def model_area_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area prevalence as the mean modelled probability, with spread, interval and class.

    The work-risk model scores every clean record; its probabilities take
    the place of the delivered scores in the area-estimate rules.
    """
    clean = cut_lineage(load_clean(spark, base_dir))
    model = models.fit_work_risk(clean)
    scored = models.score_records(model, clean).withColumn("score", F.col("prob")).select(
        "area_code", "region_id", "sex", "score")
    built = cut_lineage(estimates.build_area_estimates(scored))
    return estimates.finish_estimates(built)


def fit_area_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the mixed logistic model with area effects and predict every child's probability.

    Writes the area effects; returns record_id, area_code, the area effect
    and the predicted probability.
    """
    clean = cut_lineage(load_clean(spark, base_dir))
    features, glm, effects, sigma2 = models.fit_mixed_logistic(clean)
    write_table(effects.withColumn("sigma2", F.lit(sigma2)), spark, "area_effects")
    pred = models.predict_mixed(features, glm, effects, clean)
    return pred.select("record_id", "area_code", F.col("u").alias("area_effect"), "prob")


def shrunk_rates(clean: DataFrame, delivered_estimates: DataFrame) -> DataFrame:
    """Fay-Herriot shrinkage of direct survey rates toward a regression on area covariates.

    Covariates: a constant and the delivered model rate of the area (its
    mean over delivered rows).  Sampling variances use the pooled survey
    rate, p(1-p)/n, so areas with 0 or all working still get a variance.
    Areas without surveyed children get the regression (synthetic) value.
    """
    direct = estimates.direct_survey_estimates(clean)
    delivered = delivered_estimates.groupBy(
        normalize_code("area_code").alias("area_code")).agg(
        F.avg(nan_to_null("rate")).alias("delivered_rate"))
    pooled = direct.select(F.sum("n_working") / F.sum("n_obs").cast("double")).scalar()
    areas = cut_lineage(delivered.where(F.col("delivered_rate").isNotNull()).join(
        direct, "area_code", "full_outer").select(
        "area_code", "region_id", F.coalesce("n_obs", F.lit(0)).alias("n_obs"),
        "direct_rate", "delivered_rate", F.lit(1.0).alias("const"),
        (pooled * (F.lit(1.0) - pooled) / F.col("n_obs").cast("double")).alias("psi")))
    fit_rows = areas.where(F.col("direct_rate").isNotNull() & F.col("delivered_rate").isNotNull())
    xcols = ["const", "delivered_rate"]
    a, beta = models.fay_herriot(fit_rows, "direct_rate", "psi", xcols)
    synthetic = sum((F.col(c) * F.lit(float(b)) for c, b in zip(xcols, beta)), F.lit(0.0))
    gamma = F.when(F.col("direct_rate").isNotNull(),
                   F.lit(a) / (F.lit(a) + F.col("psi"))).otherwise(F.lit(0.0))
    out = areas.withColumns({"synthetic": synthetic, "gamma": gamma})
    eblup = F.when(F.col("direct_rate").isNull(), F.col("synthetic")).otherwise(
        F.col("gamma") * F.col("direct_rate") + (F.lit(1.0) - F.col("gamma")) * F.col("synthetic"))
    return out.select(
        "area_code", "region_id", "n_obs", "direct_rate", F.col("psi").alias("direct_var"),
        "delivered_rate", "synthetic", "gamma", eblup.alias("shrunk_rate"),
        (F.col("gamma") * F.col("psi")).alias("mse_leading"),
        F.lit(a).alias("model_var"))


def shrink_area_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fay-Herriot shrinkage of direct survey rates (see ``shrunk_rates``)."""
    clean = cut_lineage(load_clean(spark, base_dir))
    return shrunk_rates(clean, tables.area_estimates(spark, base_dir))


def calibrate_survey_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weights with which the surveyed children represent each region's population."""
    return survey.calibrate_survey_weights(cut_lineage(load_clean(spark, base_dir).where(
        "source = 'survey'")), tables.population_profile(spark, base_dir))


def risk_factor_odds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds ratios of child labour for household and child attributes."""
    return survey.risk_factor_odds(load_clean(spark, base_dir))


def area_rate_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every area's prevalence from each source side by side, to choose what to report.

    One row per area code found in the delivered estimates or in the child
    records: the delivered rate (mean over delivered rows) and class, the
    rate and class built from child records, the direct survey rate with
    its sample size, and the shrunk rate; ``spread`` is the largest minus
    the smallest of the available rates, and ``class_agrees`` whether the
    delivered and built classes are the same.
    """
    clean = cut_lineage(load_clean(spark, base_dir))
    delivered_raw = tables.area_estimates(spark, base_dir)
    delivered = delivered_raw.groupBy(normalize_code("area_code").alias("area_code")).agg(
        F.count(F.lit(1)).alias("delivered_rows"),
        F.avg(nan_to_null("rate")).alias("delivered_rate"),
        F.max_by(normalize_class("risk_class"), nan_to_null("rate")).alias("delivered_class"))
    built = built_estimates(clean).select(
        "area_code", F.col("region_id").alias("built_region"),
        F.col("rate").alias("built_rate"), F.col("risk_class").alias("built_class"),
        F.col("n").alias("built_n"))
    shrunk = shrunk_rates(clean, delivered_raw).select(
        "area_code", F.col("region_id").alias("survey_region"), "direct_rate", "n_obs",
        "shrunk_rate")
    both = delivered.join(built, "area_code", "full_outer").join(shrunk, "area_code", "left")
    rates = [F.col(c) for c in ("delivered_rate", "built_rate", "direct_rate", "shrunk_rate")]
    return both.select(
        "area_code", F.coalesce("built_region", "survey_region").alias("region_id"),
        F.coalesce("delivered_rows", F.lit(0)).cast("long").alias("delivered_rows"),
        "delivered_rate", "delivered_class", "built_n", "built_rate", "built_class",
        F.coalesce("n_obs", F.lit(0)).cast("long").alias("n_obs"), "direct_rate", "shrunk_rate",
        (F.greatest(*rates) - F.least(*rates)).alias("spread"),
        F.coalesce(F.col("delivered_class") == F.col("built_class"), F.lit(False))
        .alias("class_agrees"))
