"""Quality checks and reconciliations equal their reference SQL, and find planted faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from loanbook.operators import quality as Q
from loanbook.operators.sql import reference_sql
from loanbook.plans import checks as P
from loanbook.sources import schemas as S
from loanbook.sources.book import LoanBook
from tests.sqlcheck import assert_same, duck

CHECKS = ["check_columns", "check_unique_keys", "check_foreign_keys", "check_code_values",
          "reconcile_penalty_ledger", "reconcile_repayment_ledger"]


@pytest.mark.parametrize("name", CHECKS)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_check_matches_reference(spark, request, which, name):
    path = request.getfixturevalue(which)
    assert_same(getattr(P, name)(spark, path), duck(path), reference_sql(name))


def test_planted_faults_are_found(spark):
    # Made-up borrowers for the test: a NULL name, an over-long card, two NULL cards,
    # a card repeated up to case and trailing spaces, and a repeated key.
    borrowers = spark.createDataFrame([
        (1, None, None, "A1", None, None, None),
        (2, "Bình", None, "x" * 21, None, None, None),
        (3, "Chi", None, None, None, None, None),
        (4, "Dung", None, None, None, None, None),
        (5, "Em", None, "a1 ", None, None, None),
        (5, "Em", None, "B5", None, None, None),
    ], S.BORROWERS)
    loans = spark.createDataFrame([
        (10, 1, "personal", Decimal("100.00"), Decimal("5.00"), dt.date(2024, 1, 1),
         dt.date(2025, 1, 1), "Closed "),
        (11, 99, "Car", Decimal("100.00"), Decimal("5.00"), dt.date(2024, 1, 1),
         dt.date(2025, 1, 1), None),
    ], S.LOAN_ACCOUNTS)
    book = LoanBook.from_frames(spark, borrowers=borrowers, loans=loans)
    cols = {tuple(r) for r in Q.check_columns(book).collect()}
    assert ("borrowers", 1, "full_name", "not_null") in cols
    assert ("borrowers", 2, "id_card", "max_length") in cols
    keys = {(r[0], r[1], r[2]): r[3] for r in Q.check_unique_keys(book).collect()}
    assert keys[("borrowers", "customer_id", "5")] == 2
    assert keys[("borrowers", "id_card", None)] == 2
    assert keys[("borrowers", "id_card", "a1")] == 2
    fks = {tuple(r) for r in Q.check_foreign_keys(book).collect()}
    assert fks == {("loan_accounts.customer_id", 11, 99)}
    codes = {(r[0], r[1], r[2]): r[3] for r in Q.check_code_values(book).collect()}
    assert codes == {("loan_accounts", "loan_type", "car"): 1, ("loan_accounts", "status", None): 1}
