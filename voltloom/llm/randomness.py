"""Statistical tests of whether a string was drawn at random from the alphabet of its encoding."""

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

_BASE62 = digits + ascii_uppercase + ascii_lowercase

# Alphabets used to encode keys, smallest first. The last is a superset of all the others.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": _BASE62,
    "base64": _BASE62 + "+/",
    "base64url": _BASE62 + "-_",
    "mixed": _BASE62 + "+/-_",
}

_RANKS = {
    name: {char: i for i, char in enumerate(chars)} for name, chars in ENCODINGS.items()
}


def infer_encoding(token: str) -> str:
    """Return the encoding with the smallest alphabet that covers the token's characters.

    All-letter and all-digit tokens are treated as base62. Otherwise long words would be
    misclassified as base36, and long numbers as hex.
    """
    if token.isalpha() or token.isdigit():
        return "base62"
    token_chars = set(token)
    return next(name for name, ranks in _RANKS.items() if token_chars <= ranks.keys())


def run_randomness_tests(token: str, encoding: str) -> dict[str, float]:
    """Return each test's p-value under the null hypothesis that the token is uniformly random."""
    alphabet = ENCODINGS[encoding]
    ranks = [_RANKS[encoding][char] for char in token]
    return {
        "uniformity": _uniformity_test(ranks, len(alphabet)),
        "class_balance": _class_balance_test(token, alphabet),
        "runs": _runs_test(ranks, len(alphabet)),
        "serial_correlation": _serial_correlation_test(ranks, len(alphabet)),
    }


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the tests' p-values with Simes' method. A value near 0 indicates non-randomness."""
    p_values = sorted(run_randomness_tests(token, encoding).values())
    return min(p * len(p_values) / rank for rank, p in enumerate(p_values, 1))


def _uniformity_test(ranks: Sequence[int], alphabet_size: int) -> float:
    """Run a chi-squared test on symbol frequencies.

    Keys are too short for the asymptotic distribution, so this uses one matched to the statistic's
    exact first three moments.
    """
    n, dof = len(ranks), alphabet_size - 1
    statistic = (
        alphabet_size / n * sum(count * count for count in Counter(ranks).values()) - n
    )
    variance = 2 * dof * (n - 1) / n
    third_moment = 4 * dof * (n - 1) * (2 * n + alphabet_size - 6) / n**2
    matched_dof = 8 * variance**3 / third_moment**2
    scaled_statistic = matched_dof + (statistic - dof) * math.sqrt(
        2 * matched_dof / variance
    )
    return _chi_squared_tail(scaled_statistic, matched_dof)


def _class_balance_test(token: str, alphabet: str) -> float:
    """Run a chi-squared test on the counts of uppercase, lowercase and other characters.

    This has more statistical power on words than the per-symbol test.
    """

    def count_classes(text: str) -> tuple[int, int, int]:
        n_upper = sum(map(str.isupper, text))
        n_lower = sum(map(str.islower, text))
        return n_upper, n_lower, len(text) - n_upper - n_lower

    expected = [size * len(token) / len(alphabet) for size in count_classes(alphabet)]
    terms = [
        (obs - exp) ** 2 / exp
        for obs, exp in zip(count_classes(token), expected)
        if exp
    ]
    return _chi_squared_tail(sum(terms), len(terms) - 1)


def _runs_test(ranks: Sequence[int], alphabet_size: int) -> float:
    """Test runs of symbols from the lower and upper halves of the alphabet.

    In a random string, adjacent symbols come from different halves 50% of the time.
    """
    n_pairs = len(ranks) - 1
    transitions = sum(
        a != b for a, b in pairwise(2 * rank < alphabet_size for rank in ranks)
    )
    return _two_sided_tail(
        max(abs(2 * transitions - n_pairs) - 1, 0) / math.sqrt(n_pairs)
    )


def _serial_correlation_test(ranks: Sequence[int], alphabet_size: int) -> float:
    """Test the lag-1 autocorrelation of the symbol ranks."""
    centered = [rank - (alphabet_size - 1) / 2 for rank in ranks]
    variance = (alphabet_size * alphabet_size - 1) / 12
    total = math.sumprod(centered[:-1], centered[1:])
    return _two_sided_tail(total / variance / math.sqrt(len(ranks) - 1))


def _chi_squared_tail(statistic: float, dof: float) -> float:
    """Return the upper-tail probability using the Wilson-Hilferty normal approximation."""
    variance = 2 / (9 * dof)
    z_score = (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    return math.erfc(z_score / math.sqrt(2)) / 2


def _two_sided_tail(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))
