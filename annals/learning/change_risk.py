"""Predict the probability that each active user's tracked values change within a month.

Training data comes from the history itself. The last run of each past month is a cutoff: features
come from the user's versions up to that date, and the label from the following month's runs.
Examples are aggregated by binned features, so the cost of each regression iteration doesn't grow
with the number of users.
"""

from datetime import date
from itertools import pairwise

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    when,
)

from annals.functions.dates import date_array, is_open
from annals.functions.rows import all_not_null, null_safe_equals
from annals.operators.dedupe import top_row_per_key
from annals.operators.timeline import version_window, with_previous_version
from annals.profiles import COUNTERS, PROFILES
from annals.workspace import materialize

# Point-in-time features: each uses only the user's data available as of ``cut_off``.
_FEATURES = {
    "activity": "log1p(greatest(review_count, 0))",
    "change_odds": "ln((changes + 1) / (greatest({known_for} - changes, 0) + 4))",
    "idle_time": "log1p({idle_for})",
    "account_age": "log1p({member_for})",
    "has_null_counter": "double(has_null_counter)",
}
_MONTHS_SINCE = {
    "known_for": "first_start",
    "idle_for": "last_change",
    "member_for": "coalesce(member_since, first_start)",
}
_FEATURE_BIN_WIDTH = 0.125


def predict_change_probabilities(history_df: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``change_probability`` for each user with an open version."""
    versions_df = materialize(_with_history_stats(history_df), "track_records")
    run_dates = sorted(
        row.eff_dt for row in versions_df.select("eff_dt").distinct().collect()
    )
    log_odds = _fit_log_odds(aggregate_training_examples(versions_df, run_dates))

    # Users whose open rows are all invalid have no history statistics and get neutral features.
    active_users_df = history_df.filter(is_open() & all_not_null(["user_id"])).select(
        "user_id"
    )
    scoring_df = versions_df.filter(is_open()).unionByName(
        active_users_df, allowMissingColumns=True
    )
    return (
        top_row_per_key(scoring_df, ["user_id"], ["eff_dt"])
        .withColumn("cut_off", lit(max(run_dates, default=None)).cast("date"))
        .select("user_id", *_feature_columns())
        .fillna(0.0)
        .select("user_id", (1 / (1 + exp(-log_odds))).alias("change_probability"))
    )


def aggregate_training_examples(
    versions_df: DataFrame, run_dates: list[date]
) -> DataFrame:
    """Compute the count (``examples``) and change rate (``changed``) per feature combination.

    A month yields no examples if the next month has no run. Users who leave during that next
    month are also excluded.
    """
    last_run_by_month = {
        12 * run_date.year + run_date.month: run_date for run_date in run_dates
    }
    label_periods = [
        (start, end)
        for (month, start), (next_month, end) in pairwise(last_run_by_month.items())
        if next_month == month + 1
    ]
    horizons = map_from_arrays(
        date_array(start for start, _ in label_periods),
        date_array(end for _, end in label_periods),
    )
    return (
        versions_df.select("*", explode(horizons).alias("cut_off", "horizon"))
        .filter("cut_off BETWEEN eff_dt AND least(exp_dt, date_sub(next_start, 1))")
        .filter("exp_dt >= horizon OR next_start <= horizon")
        .groupBy(*_feature_columns())
        .agg(
            expr("count_if(next_change <= horizon) / count(*) AS changed"),
            count("*").alias("examples"),
        )
    )


def _with_history_stats(history_df: DataFrame) -> DataFrame:
    """Return each version with cumulative user statistics and the dates used to derive labels."""
    user_window = version_window(PROFILES.keys)
    cumulative_window = user_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    changed_on = col("_changed_on")
    return (
        with_previous_version(history_df, PROFILES, [*PROFILES.tracked, "member_since"])
        .withColumn(
            "_changed_on",
            when(~null_safe_equals("before", PROFILES.tracked), col("eff_dt")),
        )
        .select(
            "user_id",
            "eff_dt",
            "exp_dt",
            "review_count",
            "member_since",
            (~all_not_null(COUNTERS)).alias("has_null_counter"),
            F.min("eff_dt").over(cumulative_window).alias("first_start"),
            F.max(changed_on).over(cumulative_window).alias("last_change"),
            (count(changed_on).over(cumulative_window) - 1).alias("changes"),
            lead("eff_dt").over(user_window).alias("next_start"),
            lead(changed_on).over(user_window).alias("next_change"),
        )
    )


def _feature_columns() -> list[Column]:
    months_since_sql = {
        name: f"greatest(datediff(cut_off, {date_sql}), 0) / 30.44D"
        for name, date_sql in _MONTHS_SINCE.items()
    }
    return [
        expr(
            f"rint({sql.format(**months_since_sql)} / {_FEATURE_BIN_WIDTH}D) * {_FEATURE_BIN_WIDTH}D AS {name}"
        )
        for name, sql in _FEATURES.items()
    ]


def _fit_log_odds(examples_df: DataFrame) -> Column:
    """Fit a logistic regression and return the log odds of a change as a column expression."""
    # Add one pseudo-example per label so the model can be fit even with too little history.
    prior_df = examples_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        *(f"0D AS {name}" for name in _FEATURES),
        "double(id) AS changed",
        "1L AS examples",
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    training_df = assembler.transform(
        materialize(examples_df.unionByName(prior_df), "training_cells")
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        labelCol="changed",
        weightCol="examples",
        regParam=1e-3,
        tol=1e-5,
    )
    model = regression.fit(training_df)

    # Round off floating-point noise, which depends on task completion order.
    weights = zip(_FEATURES, model.coefficients.toArray().round(4).tolist())
    return sum(
        (col(name) * weight for name, weight in weights), lit(round(model.intercept, 4))
    )
