"""Jobs for auditing tax IDs and bank account numbers and looking up account holders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chronomart.operators import audits
from chronomart.plans import accounts
from chronomart.queries.common import open_warehouse
from chronomart.sources.tables import read_table

VALIDATION_COLUMNS = ("is_valid", "reason")


def audit_tax_ids(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate the check digits of every tax ID, with a reason for each failure."""
    audit = _run(spark, folder, target, audits.audit_tax_ids)
    return audit.rows.select("account_num", "inn", *VALIDATION_COLUMNS)


def audit_account_checksum(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate every account number's checksum against its bank code."""
    audit = _run(spark, folder, target, audits.audit_account_checksum)
    return audit.rows.select("account_num", "bic", "is_corr", *VALIDATION_COLUMNS)


def audit_balance_account(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Return accounts whose number does not start with their balance-account code."""
    return (
        _run(spark, folder, target, audits.audit_balance_account)
        .rejected()
        .drop("is_valid")
    )


def audit_account_currency(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Validate that every account number contains the account's currency code."""
    audit = _run(spark, folder, target, audits.audit_account_currency)
    return audit.rows.select("account_num", "cur_cd", *VALIDATION_COLUMNS)


def account_audit_by_bank(spark: SparkSession, folder: str) -> DataFrame:
    """Run all four identifier audits together and count the failures per bank."""
    return accounts.failures_by_bank(read_table(spark, folder, "bank_accounts"))


def account_holder_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each account's holder as of its opening date."""
    return accounts.holders_at_opening(
        read_table(spark, folder, "bank_accounts"),
        read_table(spark, folder, "counterparty_hist"),
    )


def _run(
    spark: SparkSession,
    folder: str,
    target: str | None,
    audit_fn: Callable[[DataFrame], audits.Audit],
) -> audits.Audit:
    result = audit_fn(read_table(spark, folder, "bank_accounts"))
    return accounts.publish_audit(
        open_warehouse(spark, target), audit_fn.__name__, result
    )
