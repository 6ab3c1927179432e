"""Column expressions that compute p-values from test statistics.

They call Apache Commons Math, which ships with Spark, through the SQL function ``try_reflect``.
This keeps each test in a single lazy query plan. A null statistic yields a null p-value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName, as_column, all_not_null

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96

_SPECIAL_FUNCTIONS = "org.apache.commons.math3.special"


def t_two_sided_p(t: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the two-sided p-value for a Student's t-statistic."""
    return f_upper_p(as_column(t) ** 2, F.lit(1), dof)


def f_upper_p(
    f: ColumnOrName, between_dof: ColumnOrName, within_dof: ColumnOrName
) -> Column:
    """Return the upper-tail p-value for an F-statistic."""
    dof1 = as_column(between_dof)
    dof2 = as_column(within_dof)
    unexplained_ratio = F.try_divide(dof2, dof2 + dof1 * as_column(f))
    return _call_special_function(
        "Beta", "regularizedBeta", unexplained_ratio, dof2 / 2, dof1 / 2
    )


def chi_square_upper_p(chi_square: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the upper-tail p-value for a chi-square statistic."""
    return _call_special_function(
        "Gamma", "regularizedGammaQ", as_column(dof) / 2, as_column(chi_square) / 2
    )


def correlation_p(r: ColumnOrName, n: ColumnOrName) -> Column:
    """Return the two-sided p-value for a Pearson correlation ``r`` over ``n`` pairs."""
    unexplained_ratio = (1 - as_column(r)) * (1 + as_column(r))
    return _call_special_function(
        "Beta", "regularizedBeta", unexplained_ratio, (as_column(n) - 2) / 2, F.lit(0.5)
    )


def _call_special_function(class_name: str, method_name: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = F.try_reflect(
        F.lit(f"{_SPECIAL_FUNCTIONS}.{class_name}"), F.lit(method_name), *double_args
    )
    return F.when(all_not_null(*double_args), result.cast("double"))
