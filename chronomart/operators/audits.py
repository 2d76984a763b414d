"""Identifier audits that add a validation result and a reason to every row of a table."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from chronomart.functions import identifiers


@dataclass(frozen=True)
class Audit:
    """A table with ``is_valid`` and ``reason`` added; both are documented in ``identifiers``."""

    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame, reason: Column) -> "Audit":
        is_valid = identifiers.is_valid(col("reason")).alias("is_valid")
        return cls(
            df.withColumn("reason", reason).select(*df.columns, is_valid, "reason")
        )

    def rejected(self) -> DataFrame:
        """Return the rows that failed validation. A missing input does not count as a failure."""
        return self.rows.filter(identifiers.is_failure(col("reason")))

    def counts(self) -> dict[str, int]:
        """Return the row count per reason. There are few reasons, so collecting them is safe."""
        return dict(self.rows.groupBy("reason").count().collect())


def audit_tax_ids(df: DataFrame, inn: str = "inn") -> Audit:
    """Validate the format and check digits of taxpayer IDs."""
    return Audit.of(df, identifiers.validate_tax_id(col(inn)))


def audit_account_checksum(
    df: DataFrame,
    account: str = "account_num",
    bic: str = "bic",
    is_corr: str = "is_corr",
) -> Audit:
    """Validate the checksums of ordinary or correspondent accounts against their bank code."""
    reason = identifiers.validate_account_checksum(col(account), col(bic), col(is_corr))
    return Audit.of(df, reason)


def audit_balance_account(
    df: DataFrame, account: str = "account_num", code: str = "balance_account_cd"
) -> Audit:
    """Check that account numbers start with their balance-account code."""
    return Audit.of(df, identifiers.validate_balance_account(col(account), col(code)))


def audit_account_currency(
    df: DataFrame, account: str = "account_num", code: str = "cur_cd"
) -> Audit:
    """Check that account numbers contain their currency code."""
    return Audit.of(df, identifiers.validate_account_currency(col(account), col(code)))
