"""Tests for tax ID and account audits. All tax, account and bank numbers are synthetic."""

import pytest

from chronomart.operators import audits
from chronomart.plans.accounts import publish_audit, rejected_rows
from tests.support import assert_rows, table

ACCOUNT = "40702810300000000001"
CORRESPONDENT_ACCOUNT = "30101810900000000123"
BANK_CODE = "044525123"

TAX_ID_CASES = {
    "ok": [("1234567894",), ("123456789047",), ("5000000000",), ("0000000000",)],
    "checksum": [("1234567895",), ("123456789057",), ("123456789048",)],
    "format": [
        ("",),
        ("12345678901",),
        ("12345678X4",),
        ("1234567894\n",),
        ("１234567894",),
    ],
    "missing": [(None,)],
}
CHECKSUM_CASES = {
    "ok": [(ACCOUNT, BANK_CODE, False), (CORRESPONDENT_ACCOUNT, BANK_CODE, True)],
    "checksum": [(CORRESPONDENT_ACCOUNT, BANK_CODE, False)],
    "bic_format": [(ACCOUNT, "054525123", False)],
    "account_format": [(" " + ACCOUNT, "bad", False)],
    "missing": [
        (None, BANK_CODE, True),
        ("bad", None, True),
        (ACCOUNT, BANK_CODE, None),
    ],
}
BALANCE_CODE_CASES = {
    "ok": [(ACCOUNT, "40702")],
    "mismatch": [(ACCOUNT, "40703")],
    "code_format": [(ACCOUNT, "4070"), (ACCOUNT, "")],
    "account_format": [("40702", "40702")],
    "missing": [("bad", None)],
}
CURRENCY_CASES = {
    "ok": [(ACCOUNT, "810")],
    "mismatch": [(ACCOUNT, "840")],
    "code_format": [(ACCOUNT, "RUB")],
    "missing": [(None, "810")],
}


def flatten_cases(cases):
    return [row for rows in cases.values() for row in rows]


@pytest.mark.parametrize(
    ("audit", "schema", "cases"),
    [
        (audits.audit_tax_ids, "inn string", TAX_ID_CASES),
        (
            audits.audit_account_checksum,
            "account string, bic string, corr boolean",
            CHECKSUM_CASES,
        ),
        (
            audits.audit_balance_account,
            "account string, code string",
            BALANCE_CODE_CASES,
        ),
        (audits.audit_account_currency, "account string, code string", CURRENCY_CASES),
    ],
)
def test_audit_reports_validity_and_reason(spark, audit, schema, cases):
    df = table(spark, schema, flatten_cases(cases))
    result = audit(df, *df.columns)
    validity_by_reason = {"ok": True, "missing": None}
    expected = [
        (*row, validity_by_reason.get(reason, False), reason)
        for reason in cases
        for row in cases[reason]
    ]
    assert_rows(result.rows, expected)
    assert_rows(result.rejected(), [row for row in expected if row[-2] is False])
    assert result.counts() == {reason: len(rows) for reason, rows in cases.items()}


def test_published_audit_exposes_rejected_rows(spark, warehouse):
    audit = audits.audit_tax_ids(
        table(spark, "inn string", flatten_cases(TAX_ID_CASES))
    )
    assert_rows(publish_audit(warehouse, "tax_ids", audit).rows, audit.rows)
    assert_rows(rejected_rows(warehouse, "tax_ids"), audit.rejected())
