"""Numeric parsing for dirty strings, and arithmetic that returns null instead of failing."""

from seedsift.functions.sql import double, text

# A decimal number with optional sign, fraction and exponent, in ASCII digits.
NUMBER = "[-+]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][-+]?[0-9]+)?"

# Machine epsilon for doubles, used as the lower bound for probabilities and variances.
EPSILON = 2.0**-52


def finite_or_null(value: str) -> str:
    """Return ``value``, or null if it is NaN or infinite.

    The modulo leaves finite numbers unchanged and turns infinities into NaN, so ``value`` is
    referenced and evaluated only once.
    """
    return f"nanvl(({value}) % double('inf'), NULL)"


def first_number(cell: str) -> str:
    """Extract the first number from a string: 0.76 for '0.76 cm', null for '?' or on overflow."""
    return finite_or_null(f"try_cast(regexp_substr({cell}, {text(NUMBER)}) AS double)")


def full_match(cell: str, pattern: str) -> str:
    """Check whether all of ``cell`` matches; unlike ``$``, this allows no trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{cell} RLIKE {text(anchored)}"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return the quotient, or null on division by zero or overflow."""
    return finite_or_null(f"try_divide({dividend}, {divisor})")


def overflow_safe_aggregate(agg_func: str, value: str) -> str:
    """Compute a mean or standard deviation, rescaling if intermediate sums overflow."""
    rescaled = f"{agg_func}({value} * {double(2.0**-600)}) * {double(2.0**600)}"
    return f"coalesce({finite_or_null(f'{agg_func}({value})')}, {rescaled})"


def share(part: str, total: str) -> str:
    """Return ``part / total``, treating 0/0 as 0."""
    return f"coalesce(try_divide({part}, {total}), 0D)"


def interpolate(low: str, high: str, fraction: str) -> str:
    """Linearly interpolate from ``low`` to ``high`` by ``fraction``; exact if they are equal."""
    return (
        f"IF({low} = {high}, {low}, {low} * (1 - ({fraction})) + {high} * ({fraction}))"
    )


def sorted_median(values: str) -> str:
    """Return the median of a sorted array without nulls, or null if it is empty."""
    lower = f"get({values}, int((size({values}) - 1) DIV 2))"
    upper = f"get({values}, int(size({values}) DIV 2))"
    return interpolate(lower, upper, "0.5D")


def argmax(values: str) -> str:
    """Return the zero-based index of an array's largest element, taking the first on ties."""
    return f"int(array_position({values}, array_max({values})) - 1)"


def percent_text(fraction: str) -> str:
    """Format a fraction as a percentage with two decimal places, such as '91.30%'."""
    return f"concat(format_number({fraction} * 100, '0.00'), '%')"
