"""Validation of Russian taxpayer numbers (INN) and bank account numbers.

Each validator returns the first reason code that applies to a row: ``missing`` if any input is
null, then the failures in the order its docstring lists them, otherwise ``ok``. Inputs are not
trimmed and only ASCII digits are accepted.
"""

from collections.abc import Iterable
from itertools import cycle, islice

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, length, lit, substring, when

from chronomart.functions.ordering import any_null

OK = "ok"
MISSING = "missing"

# Check-digit weights. A tax ID check digit preceded by n digits uses the last n tax weights;
# the account weights repeat over the bank prefix and the account number.
TAX_WEIGHTS = (3, 7, 2, 4, 10, 3, 5, 9, 4, 6, 8)
ACCOUNT_WEIGHTS = (7, 1, 3)

# Identifier formats. A domestic bank code (BIC) starts with the country code 04.
TAX_ID_FORMAT = "[0-9]{10}|[0-9]{12}"
ACCOUNT_FORMAT = "[0-9]{20}"
BIC_FORMAT = "04[0-9]{7}"


def validate_tax_id(inn: Column) -> Column:
    """Return ``format`` unless 10 or 12 digits, or ``checksum`` if a check digit is wrong."""

    def check_digit_ok(position: int) -> Column:
        weights = TAX_WEIGHTS[1 - position :]
        return _weighted_sum(inn, weights) % 11 % 10 == _digit_at(inn, position)

    checksum_ok = when(length(inn) == 10, check_digit_ok(10)).otherwise(
        check_digit_ok(11) & check_digit_ok(12)
    )
    return _first_failure_reason(
        [inn], format=_matches(inn, TAX_ID_FORMAT), checksum=checksum_ok
    )


def validate_account_checksum(
    account: Column, bic: Column, is_correspondent: Column
) -> Column:
    """Return ``account_format``, ``bic_format``, or ``checksum`` if account and BIC don't match."""
    settlement_centre = concat(lit("0"), substring(bic, 5, 2))
    prefix = when(is_correspondent, settlement_centre).otherwise(substring(bic, 7, 3))
    total = _weighted_sum(prefix, ACCOUNT_WEIGHTS)
    total += _weighted_sum(account, islice(cycle(ACCOUNT_WEIGHTS), 20))
    return _first_failure_reason(
        [account, bic, is_correspondent],
        account_format=_matches(account, ACCOUNT_FORMAT),
        bic_format=_matches(bic, BIC_FORMAT),
        checksum=total % 10 == 0,
    )


def validate_balance_account(account: Column, code: Column) -> Column:
    """Return ``account_format``, ``code_format``, or ``mismatch`` if digits 1-5 aren't ``code``."""
    return _validate_embedded_code(account, code, position=1, digits=5)


def validate_account_currency(account: Column, code: Column) -> Column:
    """Return ``account_format``, ``code_format``, or ``mismatch`` if digits 6-8 aren't ``code``."""
    return _validate_embedded_code(account, code, position=6, digits=3)


def is_valid(reason: Column) -> Column:
    """Return true for ``ok``, null for ``missing`` and false for any failure."""
    return when(reason != MISSING, reason == OK)


def is_failure(reason: Column) -> Column:
    return ~reason.isin(OK, MISSING)


def _validate_embedded_code(
    account: Column, code: Column, position: int, digits: int
) -> Column:
    return _first_failure_reason(
        [account, code],
        account_format=_matches(account, ACCOUNT_FORMAT),
        code_format=_matches(code, f"[0-9]{{{digits}}}"),
        mismatch=substring(account, position, digits) == code,
    )


def _first_failure_reason(inputs: list[Column], **checks: Column) -> Column:
    reason = when(any_null(*inputs), MISSING)
    for failure_reason, passed in checks.items():
        reason = reason.when(~passed, failure_reason)
    return reason.otherwise(OK)


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _digit_at(text: Column, position: int) -> Column:
    return F.ascii(substring(text, position, 1)) - ord("0")


def _weighted_sum(text: Column, weights: Iterable[int]) -> Column:
    return sum(
        weight * _digit_at(text, pos) for pos, weight in enumerate(weights, start=1)
    )
