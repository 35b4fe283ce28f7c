"""Validate a folder of raw tables from the command line.

``python -m ledgerlake.validate FOLDER REPORT`` runs all validation suites,
writes their verdicts to the JSON file REPORT and exits with 2 if any check
failed, else with 0, so that a scheduler can act on it.
"""

from __future__ import annotations

import sys

from .plans import jobs
from .session import build_session


def main(arguments: list[str]) -> int:
    folder, report = arguments
    found = jobs.validate(build_session(), folder, report)
    for verdict in found:
        print(f"{verdict['suite']}: {verdict['failed_checks']} of {verdict['total_checks']} checks failed", *verdict["failed_names"], sep="\n  ")
    return 0 if all(v["passed"] for v in found) else 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
