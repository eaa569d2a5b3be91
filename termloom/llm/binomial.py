"""The exact (Clopper-Pearson) upper confidence bound on a rate, as a column expression."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.expressions import bind

_BISECTION_STEPS = 40


def clopper_pearson_upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the rate at which observing at most ``events`` in ``trials`` has probability ``alpha``.

    The true rate exceeds the bound with probability at most ``alpha``, which must be below 0.5.
    The bound is found by bisection and rounded up. It is 1 if ``events`` equals ``trials``.
    """

    def bisect(log_binom_coeff: Column) -> Column:
        def tighten_bound(bound: Column, step: Column) -> Column:
            candidate = bound - (1 - events / trials) * F.pow(0.5, step)
            is_upper_bound = (
                _binomial_cdf(events, trials, candidate, log_binom_coeff) <= alpha
            )
            return F.when(is_upper_bound, candidate).otherwise(bound)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), F.lit(1.0), tighten_bound
        )

    log_binom_coeff = (
        _log_factorial(trials)
        - _log_factorial(events)
        - _log_factorial(trials - events)
    )
    return F.when(events < trials, bind(log_binom_coeff, bisect)).otherwise(1.0)


def _binomial_cdf(
    events: Column, trials: Column, rate: Column, log_binom_coeff: Column
) -> Column:
    """Evaluate the binomial CDF at ``events``, for a rate above ``events / trials``."""
    pmf = F.exp(
        log_binom_coeff + events * F.log(rate) + (trials - events) * F.log1p(-rate)
    )
    # Terms for counts below this cutoff are negligible at double precision.
    min_count = F.greatest(events - F.ceil(10 * F.sqrt(events)) - 50, F.lit(0))

    def add_term(acc: Column, count: Column) -> Column:
        return 1 + acc * count * (1 - rate) / ((trials - count + 1) * rate)

    return pmf * F.aggregate(F.sequence(min_count, events), F.lit(0.0), add_term)


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    stirling = x * F.log(x) - x + F.log(2 * math.pi * x) / 2 + series
    return F.when(n <= 20, F.log(F.factorial(n.cast("int")))).otherwise(stirling)
