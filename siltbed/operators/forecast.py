"""Forecast hourly counts using daily and weekly seasonality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltbed.functions.times import floor_div


def forecast_hours(
    counts: DataFrame, series_col: str, train_hours: range, target_df: DataFrame
) -> DataFrame:
    """Add a ``predicted`` column for each series and ``hour`` in ``target_df``.

    ``counts`` holds ``n`` per series and ``hour`` (hours since the Unix epoch); missing hours count
    as 0. The model is fitted on ``train_hours`` only. The prediction is the series' mean for that
    hour of the day, multiplied by a day-of-week factor.
    """
    history = counts.where(f"hour >= {train_hours.start} AND hour < {train_hours.stop}")
    hourly_profile = history.groupBy(
        series_col, F.expr("pmod(hour, 24) AS _hour_of_day")
    ).agg(F.sum("n").alias("_sum"))
    mean = f"try_divide(_sum, {_count_with_remainder('_hour_of_day', 24, train_hours)})"
    factor = f"get(_factors, INT(pmod({floor_div('hour', 24)}, 7)))"
    return (
        target_df.selectExpr("*", "pmod(hour, 24) AS _hour_of_day")
        .join(hourly_profile, [series_col, "_hour_of_day"], "left")
        .join(_weekday_factors(history, series_col, train_hours), series_col, "left")
        .selectExpr(
            *target_df.columns,
            f"coalesce({mean}, 0) * coalesce({factor}, 1) AS predicted",
        )
    )


def _weekday_factors(
    history: DataFrame, series_col: str, train_hours: range
) -> DataFrame:
    """Compute seven day-of-week factors per series, shrunk towards 1 when seasonality is weak.

    Shrinkage compares the between-weekday and within-weekday variance of full-day totals. A short
    history, a sparse series or a single outlier day gives no evidence of seasonality and leaves
    the mean unadjusted.
    """
    days = range(-(-train_hours.start // 24), train_hours.stop // 24)
    n_obs = [max(1, len(days[(weekday - days.start) % 7 :: 7])) for weekday in range(7)]
    stats_df = (
        history.groupBy(series_col, F.expr(f"{floor_div('hour', 24)} AS day"))
        .agg(F.expr("DOUBLE(sum(n)) AS n"))
        .where(f"day >= {days.start} AND day < {days.stop} AND {len(days)} >= 14")
        .groupBy(series_col)
        .agg(
            F.expr(f"try_divide(sum(n), {len(days)}) AS mean"),
            F.expr("sum(n * n) AS squares"),
            *(
                F.expr(f"sum(IF(pmod(day, 7) = {w}, n, 0)) / {n_obs[w]} AS m{w}")
                for w in range(7)
            ),
        )
    )
    model_sum_sq = " + ".join(f"{n_obs[w]} * m{w} * m{w}" for w in range(7))
    between_var = f"({model_sum_sq} - {len(days)} * mean * mean) / 6"
    within_var = f"(squares - ({model_sum_sq})) / {max(1, len(days) - 7)}"
    weight = f"IF({between_var} > 0, least(1, greatest(0, 1 - 2 * ({within_var}) / ({between_var}))), 0)"
    factors = ", ".join(f"1 + trust * (try_divide(m{w}, mean) - 1)" for w in range(7))
    return stats_df.selectExpr("*", f"{weight} AS trust").selectExpr(
        series_col, f"array({factors}) AS _factors"
    )


def _count_with_remainder(remainder: str, period: int, numbers: range) -> str:
    """Return a SQL expression counting the ``numbers`` equal to ``remainder`` modulo ``period``."""
    up_to_last = floor_div(f"{numbers.stop - 1} - {remainder}", period)
    before_first = floor_div(f"{numbers.start - 1} - {remainder}", period)
    return f"({up_to_last} - {before_first})"
