"""Next-day forecast of hourly views per category, using linear regression on a 24-hour lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens import storage
from shoplens.functions.events import all_not_null, is_view
from shoplens.functions.times import DAY, HOUR, period_end

_EPSILON = 1e-9


def train(events: DataFrame, folder: str) -> DataFrame:
    """Fit a model per category, save the ``coefficients`` to a new ``folder`` and forecast the next 24 hours.

    Hours without views count as zero. Returns no rows if there are fewer than 25 hours of data to fit on.
    """
    hourly_views, first, last = _count_hourly_views(events)
    coefficients = storage.store(
        _fit_least_squares(hourly_views, first, last), f"{folder}/coefficients"
    )
    return _forecast(hourly_views, coefficients, last)


def score(events: DataFrame, folder: str) -> DataFrame:
    """Forecast the 24 hours following new events with the coefficients saved by :func:`train`."""
    hourly_views, _, last = _count_hourly_views(events)
    return _forecast(
        hourly_views, events.sparkSession.read.parquet(f"{folder}/coefficients"), last
    )


def _count_hourly_views(events: DataFrame) -> tuple[DataFrame, int, int]:
    hourly_views = storage.materialize(
        events.where(is_view() & all_not_null("category_id", "epoch_s"))
        .groupBy("category_id", period_end(HOUR).alias("window_end"))
        .agg(F.count("*").alias("views"))
    )
    first, last = hourly_views.agg(F.min("window_end"), F.max("window_end")).first()
    return hourly_views, first or 0, last or 0


def _lag_one_day(hourly_views: DataFrame) -> DataFrame:
    return hourly_views.withColumn(
        "window_end", F.col("window_end") + DAY
    ).withColumnRenamed("views", "earlier")


def _fit_least_squares(hourly_views: DataFrame, first: int, last: int) -> DataFrame:
    """Fit an intercept and slope per category by ordinary least squares.

    Empty hours add nothing to the sums, so no gap filling is needed. Decimals keep the sums exact.
    """
    num_hours = (last - first - DAY) // HOUR + 1
    in_range = F.col("window_end").between(first + DAY, last)
    x, y = (
        F.coalesce(F.when(in_range, F.col(name)), F.lit(0)).cast("decimal(15,0)")
        for name in ("earlier", "views")
    )
    sum_x, sum_y = F.sum(x), F.sum(y)
    denominator = (num_hours * F.sum(x * x) - sum_x * sum_x).cast("double")
    slope = F.coalesce(
        F.try_divide(
            (num_hours * F.sum(x * y) - sum_x * sum_y).cast("double"), denominator
        ),
        F.lit(0.0),
    )
    intercept = F.try_divide(
        sum_y.cast("double") - slope * sum_x.cast("double"), F.lit(num_hours)
    )
    pairs = hourly_views.join(
        _lag_one_day(hourly_views), ["category_id", "window_end"], "full"
    )
    return (
        pairs.groupBy("category_id")
        .agg(intercept.alias("intercept"), slope.alias("slope"))
        .where(F.lit(num_hours > 0))
    )


def _forecast(hourly_views: DataFrame, coefficients: DataFrame, last: int) -> DataFrame:
    forecast_hours = F.sequence(
        F.lit(last + HOUR).cast("long"), F.lit(last + DAY), F.lit(HOUR)
    )
    lagged_views = _lag_one_day(hourly_views.where(F.col("window_end") > last - DAY))
    prediction = F.col("intercept") + F.col("slope") * F.coalesce("earlier", F.lit(0))
    return (
        coefficients.withColumn("window_end", F.explode(forecast_hours))
        .join(lagged_views, ["category_id", "window_end"], "left")
        .select(
            "category_id",
            "window_end",
            F.when(prediction < _EPSILON, 0.0).otherwise(prediction).alias("forecast"),
        )
    )
