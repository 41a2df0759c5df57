"""Export reports to keyed serving tables via TSV files."""

from collections.abc import Sequence
from datetime import UTC, datetime

from tillhouse.days import DayRange, RunDays
from tillhouse.plans.warehouse import REPORT_SCHEMAS, REPORT_KEYS, Warehouse
from tillhouse.session import map_concurrently
from tillhouse.sources.targets import Target
from tillhouse.sources.tsv import TsvFiles


def export_reports(
    warehouse: Warehouse,
    target: Target,
    days: RunDays = None,
    names: Sequence[str] = tuple(REPORT_KEYS),
) -> list[TsvFiles]:
    """Write the named reports for the run days to TSV files and upsert them into ``target``.

    Existing keys are updated, new keys are inserted and nothing is deleted, so the export is
    idempotent. Returns the files, which are retained as an audit trail.
    """
    days, run_timestamp = DayRange.of(days), f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

    def export_report(name: str) -> TsvFiles:
        files = TsvFiles(
            warehouse.root / "export" / name / run_timestamp, REPORT_SCHEMAS[name]
        )
        files.write(warehouse.reports[name].read(days))
        target.upsert(name, files.read(), REPORT_KEYS[name])
        return files

    return map_concurrently(warehouse.spark, export_report, names)
