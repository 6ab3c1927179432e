"""Hypothesis tests from sufficient statistics.

Each test aggregates the rows to per-group counts and moments in one pass and derives its statistic
from those; raw samples are never collected. Unless stated otherwise, a test returns one row with
``n``, ``statistic``, ``df1``, ``df2``, ``p_value`` and ``reject_h0``. All columns except ``n`` are
null when the test is undefined for the data.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName, as_column, all_not_null
from parcelpace.functions.distributions import (
    chi_square_upper_p,
    correlation_p,
    f_upper_p,
    t_two_sided_p,
)
from parcelpace.functions.numbers import ratio, sum_or_zero
from parcelpace.operators.grouping import (
    attach_scalar_columns,
    summarize,
    summarize_each,
)

ALPHA = 0.05

# Minimum absolute correlation for each strength label.
CORRELATION_STRENGTHS = {"strong": 0.7, "moderate": 0.4, "weak": 0.1, "none": 0.0}


def two_sample_aggregates(value: str, flag: str) -> dict[str, Column]:
    """Return the t-test aggregate expressions for the unflagged and flagged samples."""
    return {
        "unflagged": _moments(F.when(~F.col(flag), F.col(value))),
        "flagged": _moments(F.when(F.col(flag), F.col(value))),
    }


def student_t_test(
    rows: DataFrame, value: str, flag: str, alpha: float = ALPHA
) -> DataFrame:
    """Run a two-sided, pooled-variance t-test on the unflagged mean minus the flagged mean."""
    return student_t_test_from_stats(
        summarize(rows, **two_sample_aggregates(value, flag)), alpha
    )


def student_t_test_from_stats(stats_df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run ``student_t_test`` on precomputed ``two_sample_aggregates``, keeping other columns."""
    a, b = F.col("unflagged"), F.col("flagged")
    dof = a.n + b.n - 2
    se_squared = ratio(a.squares + b.squares, dof) * ratio(
        a.n + b.n, a.n.cast("double") * b.n
    )
    t = ratio(a.mean - b.mean, F.sqrt(se_squared))
    passthrough_cols = tuple(stats_df.drop("unflagged", "flagged").columns)
    result_df = _build_test_result(stats_df, a.n + b.n, t, dof, keep=passthrough_cols)
    return _with_significance(result_df, t_two_sided_p("statistic", "df1"), alpha)


def welch_t_test(
    rows: DataFrame, value: str, flag: str, alpha: float = ALPHA
) -> DataFrame:
    """Run Welch's t-test: like ``student_t_test``, but without assuming equal variances."""
    a, b = F.col("unflagged"), F.col("flagged")
    se_sq_a, se_sq_b = (
        ratio(ratio(sample.squares, sample.n - 1), sample.n) for sample in (a, b)
    )
    t = ratio(a.mean - b.mean, F.sqrt(se_sq_a + se_sq_b))
    dof = ratio(
        (se_sq_a + se_sq_b) ** 2,
        ratio(se_sq_a**2, a.n - 1) + ratio(se_sq_b**2, b.n - 1),
    )
    result_df = _build_test_result(
        summarize(rows, **two_sample_aggregates(value, flag)), a.n + b.n, t, dof
    )
    return _with_significance(result_df, t_two_sided_p("statistic", "df1"), alpha)


def contingency_table(rows: DataFrame, key: str, flag: str) -> DataFrame:
    """Compute ``observed`` and ``expected`` counts by ``key`` and a boolean ``flag``.

    Values that never occur are omitted; a missing combination of values that do occur counts as 0.
    """
    counts_df = _count_flags_by_key(rows, [key], flag).filter(all_not_null(key))
    totals_df = summarize(counts_df, all=F.sum("n"), all_flagged=F.sum("flagged"))
    is_set = F.col(flag)
    observed = F.when(is_set, F.col("flagged")).otherwise(F.col("n") - F.col("flagged"))
    marginal = F.when(is_set, F.col("all_flagged")).otherwise(
        F.col("all") - F.col("all_flagged")
    )
    return (
        attach_scalar_columns(counts_df, totals_df)
        .withColumn(flag, F.explode(F.lit([False, True])))
        .filter(marginal > 0)
        .select(
            key,
            flag,
            observed.alias("observed"),
            (F.col("n").cast("double") * marginal / F.col("all")).alias("expected"),
        )
    )


def chi_square_tests(
    rows: DataFrame,
    keys: Sequence[str],
    flag: str,
    min_rows: int = 1,
    yates: bool = True,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run Pearson's chi-square test of independence between a boolean ``flag`` and each key.

    Returns one row per key, starting with ``key`` and ``group_count``. Keys may have any
    cardinality; groups with fewer than ``min_rows`` rows are ignored. Yates' correction applies
    only to 2x2 tables.
    """
    n, flagged = F.col("n"), F.col("flagged")

    def build_aggs(key: str) -> dict[str, Column]:
        is_eligible = all_not_null(key) & (n >= min_rows)
        return {
            "key": F.lit(key),
            "group_count": F.count_if(is_eligible),
            "n": sum_or_zero(F.when(is_eligible, n)),
            "flagged": F.sum(F.when(is_eligible, flagged)),
            "squares": F.sum(F.when(is_eligible, flagged / n * flagged)),
            "one_group": F.max(F.when(is_eligible, F.struct(n, flagged))),
        }

    stats_df = summarize_each(
        _count_flags_by_key(rows, keys, flag), [build_aggs(key) for key in keys]
    )
    rate = ratio(flagged, n)
    dof = F.col("group_count") - 1
    group = F.col("one_group")
    # In a 2x2 table, |observed - expected| is the same for all four cells.
    deviation = F.greatest(
        F.abs(group.flagged - group.n * rate) - (0.5 if yates else 0), F.lit(0.0)
    )
    binary_term = deviation**2 * (
        ratio(F.lit(1), group.n) + ratio(F.lit(1), n - group.n)
    )
    general_term = F.greatest(F.col("squares") - flagged * rate, F.lit(0.0))
    statistic = ratio(
        F.when(dof == 1, binary_term).when(dof > 1, general_term), rate * (1 - rate)
    )
    result_df = _build_test_result(
        stats_df, n, statistic, dof, keep=("key", "group_count")
    )
    return _with_significance(result_df, chi_square_upper_p("statistic", "df1"), alpha)


def one_way_anova(
    rows: DataFrame, value: str, key: str, top_k: int, alpha: float = ALPHA
) -> DataFrame:
    """Run an F-test for equal means of ``value`` across the ``top_k`` most frequent keys."""
    global_window = Window.partitionBy()
    n, mean = F.col("n"), F.col("mean")
    grand_mean = F.sum(n * mean).over(global_window) / F.sum(n).over(global_window)
    stats_df = summarize(
        _compute_top_group_moments(rows, value, key, top_k).withColumn(
            "grand_mean", grand_mean
        ),
        groups=F.count(F.lit(1)),
        n=sum_or_zero(n),
        between=F.sum(n * (mean - F.col("grand_mean")) ** 2),
        within=F.sum("squares"),
    )
    df1 = F.col("groups") - 1
    df2 = n - F.col("groups")
    result_df = _build_test_result(
        stats_df, n, ratio(ratio("between", df1), ratio("within", df2)), df1, df2
    )
    return _with_significance(result_df, f_upper_p("statistic", "df1", "df2"), alpha)


def pairwise_means(
    rows: DataFrame, value: str, key: str, top_k: int, alpha: float = ALPHA
) -> DataFrame:
    """Run post-hoc comparisons for ``one_way_anova``, one row per pair of up to ``top_k`` groups.

    ``q_statistic`` is the Tukey-Kramer statistic. ``p_bonferroni`` is the two-sided t-test p-value
    for the same difference times the number of pairs, which is slightly more conservative than
    Tukey's test.
    """
    global_window = Window.partitionBy()
    following_window = global_window.orderBy(key).rowsBetween(
        1, Window.unboundedFollowing
    )
    group_stats = F.struct(F.col(key).alias("key"), "n", "mean")
    group_count = F.count(F.lit(1)).over(global_window)
    dof = F.sum("n").over(global_window) - group_count
    pairs_df = (
        _compute_top_group_moments(rows, value, key, top_k)
        .select(
            group_stats.alias("a"),
            F.collect_list(group_stats).over(following_window).alias("partners"),
            (group_count * (group_count - 1) / 2).alias("comparisons"),
            dof.alias("dof"),
            ratio(F.sum("squares").over(global_window), dof).alias("mean_square"),
        )
        .withColumn("b", F.explode("partners"))
    )
    a, b = F.col("a"), F.col("b")
    q = ratio(
        F.abs(a.mean - b.mean), F.sqrt(F.col("mean_square") / 2 * (1 / a.n + 1 / b.n))
    )
    adjusted_p = t_two_sided_p(q / 2**0.5, "dof") * F.col("comparisons")
    return pairs_df.select(
        a.key.alias("key_a"),
        b.key.alias("key_b"),
        a.n.alias("n_a"),
        b.n.alias("n_b"),
        (a.mean - b.mean).alias("mean_difference"),
        q.alias("q_statistic"),
        F.when(adjusted_p > 1, 1.0).otherwise(adjusted_p).alias("p_bonferroni"),
    ).withColumn("significant", F.col("p_bonferroni") < alpha)


def pearson_tests(
    rows: DataFrame, pairs: Mapping[str, tuple[str, str]], alpha: float = ALPHA
) -> DataFrame:
    """Run a Pearson correlation test for each named pair of columns.

    Returns ``n``, ``r``, ``r_squared``, ``p_value``, ``significant`` and ``strength`` per
    ``pair_name``. Only rows where both values are non-null are used. With fewer than three such
    rows, or a constant variable, only ``n`` is populated.
    """

    def build_aggs(name: str) -> dict[str, Column]:
        x, y = (
            F.when(all_not_null(*pairs[name]), F.col(column)) for column in pairs[name]
        )
        return {
            "pair_name": F.lit(name),
            "n": F.count(x),
            "both_vary": (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)),
            "quotient": ratio(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y))),
        }

    stats_df = summarize_each(rows, [build_aggs(name) for name in pairs])
    raw_r, r = F.col("quotient"), F.col("r")
    # Floating-point error can put a perfect correlation's magnitude slightly above or below 1.
    corrected_r = F.when(F.abs(raw_r) > 1 - 1e-14, F.signum(raw_r)).otherwise(raw_r)
    is_defined = (F.col("n") >= 3) & F.col("both_vary")
    strength = F.coalesce(
        *(
            F.when(F.abs(r) >= threshold, name)
            for name, threshold in CORRELATION_STRENGTHS.items()
        )
    )
    return (
        stats_df.select("pair_name", "n", F.when(is_defined, corrected_r).alias("r"))
        .withColumns({"r_squared": r * r, "p_value": correlation_p(r, "n")})
        .withColumns({"significant": F.col("p_value") < alpha, "strength": strength})
    )


def _moments(value: ColumnOrName) -> Column:
    """Return a struct of the count, mean and sum of squared deviations of the non-null values."""
    # Merging partial aggregates can give constant values a tiny non-zero variance.
    variance = F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))
    return F.struct(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        (variance * F.count(value)).alias("squares"),
    )


def _compute_top_group_moments(
    rows: DataFrame, value: str, key: str, k: int
) -> DataFrame:
    """Compute moments for the ``k`` most frequent keys, ranked before null values are dropped."""
    groups_df = summarize(
        rows, [key], volume=F.count(F.lit(1)), moments=_moments(value)
    )
    top_groups_df = groups_df.orderBy(F.desc("volume"), key).limit(k)
    return top_groups_df.select(key, "moments.*").filter(F.col("n") > 0)


def _count_flags_by_key(rows: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Compute ``n`` and ``flagged`` counts per value of each key, leaving the other keys null."""
    grouped = rows.filter(all_not_null(flag)).groupingSets(
        [[key] for key in keys], *keys
    )
    return grouped.agg(F.count(F.lit(1)).alias("n"), F.count_if(flag).alias("flagged"))


def _build_test_result(
    stats_df: DataFrame,
    n: ColumnOrName,
    statistic: Column,
    df1: Column,
    df2: Column | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    is_defined = statistic.isNotNull()
    return stats_df.select(
        *keep,
        as_column(n).alias("n"),
        statistic.alias("statistic"),
        F.when(is_defined, df1).cast("double").alias("df1"),
        F.when(is_defined, df2).cast("double").alias("df2"),
    )


def _with_significance(df: DataFrame, p_value: Column, alpha: float) -> DataFrame:
    return df.withColumn("p_value", p_value).withColumn(
        "reject_h0", F.col("p_value") < alpha
    )
