"""Bank account jobs: persist audits, aggregate failures per bank and look up account holders."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, struct

from chronomart.functions import identifiers
from chronomart.operators.audits import Audit
from chronomart.operators.lookups import flatten_history, lookup_version
from chronomart.sources.store import Store
from chronomart.spec import HALF_OPEN

log = logging.getLogger(__name__)

_REJECTED_PARTITION = 1


def publish_audit(store: Store, table_name: str, audit: Audit) -> Audit:
    """Write an audit partitioned by pass/fail, log its counts and return the stored audit."""
    with store.transaction() as transaction:
        transaction.replace(
            table_name, audit.rows, partition=identifiers.is_failure(col("reason"))
        )
    stored_audit = Audit(transaction.read(table_name))
    log.info("%s: rows by reason: %s", table_name, stored_audit.counts())
    return stored_audit


def rejected_rows(store: Store, table_name: str) -> DataFrame:
    """Read the rejected rows of a stored audit, scanning only their partition."""
    return store.snapshot().read(table_name, [_REJECTED_PARTITION])


def failures_by_bank(accounts: DataFrame) -> DataFrame:
    """Count the accounts per bank code that fail each of the four audits, and that fail any."""
    account = col("account_num")
    reasons = {
        "tax": identifiers.validate_tax_id(col("inn")),
        "balance": identifiers.validate_balance_account(
            account, col("balance_account_cd")
        ),
        "currency": identifiers.validate_account_currency(account, col("cur_cd")),
        "checksum": identifiers.validate_account_checksum(
            account, col("bic"), col("is_corr")
        ),
    }
    failure_flags = {
        f"{check}_failed": identifiers.is_failure(reason)
        for check, reason in reasons.items()
    }
    # Referencing each audit twice in one projection makes codegen compile it as a separate method.
    # A single method containing all of them would be too large for the JVM to optimise.
    failure_flags["any_failed"] = greatest(*failure_flags.values())
    by_bank = accounts.withColumns(failure_flags).groupBy("bic")
    failure_counts = [count_if(name).alias(name) for name in failure_flags]
    return by_bank.agg(count("*").alias("row_count"), *failure_counts)


def holders_at_opening(accounts: DataFrame, counterparties: DataFrame) -> DataFrame:
    """Look up each account's holder as of its opening date.

    ``match_count`` is the number of versions valid on that date: 0 indicates a gap in the history
    and more than 1 an overlap, in which case the version with the latest start is used.
    """
    version = struct(HALF_OPEN.start, "version_id", "counterparty_name")
    periods_df = flatten_history(
        counterparties, ["counterparty_id"], version, HALF_OPEN
    )
    openings_df = accounts.select("account_num", "counterparty_id", "opened_date")
    return lookup_version(
        openings_df, periods_df, ["counterparty_id"], "opened_date", HALF_OPEN
    ).select(
        *openings_df.columns,
        coalesce("matches", lit(0)).alias("match_count"),
        "best.version_id",
        "best.counterparty_name",
    )
