"""Forecast of the hours that remain until a registered case is dispatched to a pathologist."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histolog.config import DEFAULT, Config
from histolog.functions.timefn import MICROS_PER_HOUR, epoch_micros, hour_bucket, micros_between
from histolog.plans.dispatch import case_assignment
from histolog.plans.rows import accessioning_finish
from histolog.session import materialize

#: A forecast is made so many hours after the registration.
AFTER_HOURS = 48


def moment() -> Column:
    return F.timestamp_add("HOUR", F.lit(AFTER_HOURS), F.col("registered_at"))


def open_cases(events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """``requisitionid``, ``registered_at`` and ``hours`` until dispatch (null without one) of cases not yet dispatched at their forecast."""
    registered = accessioning_finish(events, cfg).where("requisitionid is not null").groupBy("requisitionid").agg(F.min("happened_at").alias("registered_at"))
    dispatched = case_assignment(events, cfg).groupBy("requisitionid").agg(F.min("happened_at").alias("_dispatched"))
    cases = registered.where("registered_at is not null").join(dispatched, "requisitionid", "left")
    cases = cases.withColumn("hours", micros_between(moment(), "_dispatched") / F.lit(float(MICROS_PER_HOUR)))
    return cases.where("hours is null or hours > 0").select("requisitionid", "registered_at", "hours")


def first_of_last(cases: DataFrame, share: int) -> dict | None:
    """The case that begins the last n div ``share`` of n cases by registration, then id; none if that is no case.

    Cases are counted by hour first, so that only those of one hour have to be numbered.
    """
    hours = cases.groupBy(hour_bucket("registered_at", 1).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    place = hours.select("hour", "n", F.sum("n").over(Window.orderBy("hour")).alias("upto"), F.sum("n").over(Window.partitionBy()).alias("all"))
    place = place.withColumn("nth", F.expr(f"all - all div {share} + 1 - (upto - n)")).where("nth between 1 and n").first()
    if place is None:
        return None
    same = cases.where(hour_bucket("registered_at", 1) == place["hour"])
    return same.orderBy("registered_at", "requisitionid").offset(place["nth"] - 1).limit(1).first().asDict()


def progress(cases: DataFrame, events: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """``cases`` with what their own rows up to the forecast say: tokens per step, and how long nothing has happened."""
    steps = {
        "processed": [cfg.processing_category],
        "embedded": list(cfg.embedding_categories),
        "coordinated": [cfg.coordination_category],
        "sectioned": [cfg.sectioning_category],
        "stained": [cfg.staining_category],
        "scanned": [cfg.scanning_category],
        "decalcified": [cfg.decalcination_category],
    }
    known = events.join(cases.select("requisitionid", moment().alias("_moment")), "requisitionid").where("happened_at <= _moment")
    # Each token is first reduced to the steps it reached, so that no case needs a set or sketch of its tokens.
    reached = [F.max(F.when(F.col("eventcategory").isin(codes) & F.col("tokenid").isNotNull(), 1).otherwise(0)).alias(c) for c, codes in steps.items()]
    tokens = known.groupBy("requisitionid", "tokenid").agg(*reached, F.count(F.lit(1)).alias("rows"), F.min("_moment").alias("_moment"), F.max("happened_at").alias("_last"))
    idle = (epoch_micros(F.min("_moment")) - epoch_micros(F.max("_last"))) / F.lit(float(MICROS_PER_HOUR))
    seen = tokens.groupBy("requisitionid").agg(*[F.sum(c).cast("double").alias(c) for c in [*steps, "rows"]], idle.alias("idle"))
    share = lambda done, of: (F.col(done) / F.greatest(F.col(of), F.lit(1.0))).alias(f"{done}_share")
    seen = seen.select("*", share("sectioned", "embedded"), share("stained", "sectioned"), share("scanned", "stained"), share("embedded", "processed"))
    calendar = [F.dayofweek(moment()).cast("double").alias("weekday"), F.hour(moment()).cast("double").alias("hour")]
    return cases.select("*", *calendar).join(seen, "requisitionid", "left").fillna(0.0, [c for c in seen.columns if c != "requisitionid"])


def train(events: DataFrame, before, cfg: Config = DEFAULT) -> tuple[PipelineModel | None, float]:
    """A model from the audit rows timed before ``before``, and the median of the hours it learnt from.

    Cases so recent that a usual dispatch would not be known yet are left out, as only the fast
    ones among them would count.  Without any case there is no model and the median is 0.
    """
    past = events.where(F.col("happened_at") < F.lit(before))
    cases = materialize(progress(open_cases(past, cfg), past, cfg), "forecast_cases")
    median, late = cases.agg(F.percentile_approx("hours", [0.5, 0.99], 10_000)).first()[0] or (None, None)
    if median is None:
        return None, 0.0
    whole = cases.where(F.timestamp_add("SECOND", F.lit(int(3600 * late)), moment()) < F.lit(before)).where("hours is not null")
    columns = [c for c in cases.columns if c not in ("requisitionid", "registered_at", "hours")]
    if whole.isEmpty():
        return None, median
    vectors = VectorAssembler(inputCols=columns, outputCol="features")
    forest = RandomForestRegressor(labelCol="hours", numTrees=40, maxDepth=7, minInstancesPerNode=8, seed=1)
    return PipelineModel([vectors, forest.fit(vectors.transform(whole))]), median


def remaining_time_forecast(events: DataFrame, folder: str, share: int = 5, cfg: Config = DEFAULT) -> DataFrame:
    """Forecasts for the last fifth of the cases, by a model that knows nothing from after the first of them.

    The model is stored in ``folder``/model for later forecasts.  ``folder``/report has its mean absolute
    error on the held-out cases beside that of always forecasting the median.  Returns
    ``requisitionid``, ``registered_at``, ``actual_hours`` (null without a dispatch) and ``predicted_hours``.
    """
    cases = materialize(open_cases(events, cfg), "open_cases")
    first = first_of_last(cases, share)
    columns = ["requisitionid", "registered_at", F.col("hours").alias("actual_hours")]
    if first is None:
        return cases.limit(0).select(*columns, F.lit(0.0).alias("predicted_hours"))
    from_first = F.struct("registered_at", "requisitionid") >= F.struct(F.lit(first["registered_at"]).cast("timestamp_ntz"), F.lit(first["requisitionid"]).cast("long"))
    model, median = train(events, first["registered_at"], cfg)
    held = cases.where(from_first)
    if model is None:
        out = held.select(*columns, F.lit(median).alias("predicted_hours"))
    else:
        model.write().save(f"{folder}/model")
        out = model.transform(progress(held, events, cfg)).select(*columns, F.greatest("prediction", F.lit(0.0)).alias("predicted_hours"))
    out.write.parquet(f"{folder}/forecasts")
    out = events.sparkSession.read.parquet(f"{folder}/forecasts")
    error = lambda forecast: F.avg(F.abs(F.col("actual_hours") - forecast))
    out.agg(error(F.col("predicted_hours")).alias("model_error"), error(F.lit(median)).alias("median_error")).write.json(f"{folder}/report")
    return out
