"""Every job that has a DuckDB statement returns the same rows as the statement."""

import pytest

from adflow.plans import auctions, event_jobs, inventory_jobs, report_jobs, state_jobs, telemetry_jobs
from adflow.plans.oracles import LISTINGS, statement, statements
from tests.helpers import assert_same_rows

MODULES = [auctions, event_jobs, inventory_jobs, report_jobs, state_jobs, telemetry_jobs]


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", sorted(statements()))
def test_job_matches_statement(spark, sf01, name):
    assert_same_rows(_job(name)(spark, sf01), statements()[name], sf01)


@pytest.mark.parametrize("name", ["auction_decisions", "late_event_labels", "impression_window_counts", "win_history"])
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    assert_same_rows(_job(name)(spark, odd), statements()[name], odd)


@pytest.mark.parametrize("name", LISTINGS)
def test_listing_matches_statement(spark, sf001, name):
    assert_same_rows(_job(name)(spark, sf001), statement(name), sf001)
