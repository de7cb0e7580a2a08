"""Job outcomes and quality check reporting."""

import logging
from collections.abc import Iterable, Mapping
from enum import Enum

from closebook.plans.warehouse import Warehouse
from closebook.quality.suites import ERROR, PASS, Check, count_violations

log = logging.getLogger(__name__)


class Outcome(Enum):
    """The final status of a job. Each value is the exit code reported to the scheduler."""

    SUCCESS = 0
    FAILED = 1
    SKIPPED = 99

    @classmethod
    def of_all(cls, outcomes: Iterable["Outcome"]) -> "Outcome":
        """Return FAILED if any outcome failed, SKIPPED if all were skipped, otherwise SUCCESS."""
        distinct_outcomes = set(outcomes)
        if cls.FAILED in distinct_outcomes:
            return cls.FAILED
        return cls.SKIPPED if distinct_outcomes == {cls.SKIPPED} else cls.SUCCESS

    @classmethod
    def of_findings(cls, findings: Mapping[str, str]) -> "Outcome":
        """Return FAILED if any check reported an error. Warnings alone do not fail the job."""
        return cls.FAILED if ERROR in findings.values() else cls.SUCCESS


def run_checks(warehouse: Warehouse, layer: str, checks: Iterable[Check]) -> Outcome:
    """Run all checks, write the `<layer>_checks` report, and return the outcome."""
    return Outcome.of_findings(report_findings(warehouse, layer, checks))


def report_findings(
    warehouse: Warehouse, layer: str, checks: Iterable[Check]
) -> dict[str, str]:
    """Like `run_checks`, but return the severity of each check that found violations."""
    report = warehouse.report(f"{layer}_checks")
    report.replace(count_violations(checks).coalesce(1))
    findings = [row for row in report.read().collect() if row.status != PASS]
    for finding in findings:
        level = logging.ERROR if finding.status == ERROR else logging.WARNING
        log.log(
            level,
            "%s on %s: %d found",
            finding.check_name,
            finding.model,
            finding.violations,
        )
    return {finding.check_name: finding.status for finding in findings}
