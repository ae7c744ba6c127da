"""Result reporting for export and load jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from crmflow.sinks.tables import publish
from crmflow.sources.extracts import Extracts

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobReport:
    """A job's ``result``, read back from ``path``, and the number of records processed.

    For exports, ``path`` is the current output directory, if any. Exports also set ``preview``,
    jobs that read paginated extracts set ``incomplete_extracts``, and loads set ``staged``.
    """

    path: str | None
    result: DataFrame
    record_count: int
    preview: Sequence[dict] = ()
    incomplete_extracts: DataFrame | None = None
    staged: DataFrame | None = None

    @property
    def column_count(self) -> int:
        """The number of columns written."""
        return len(self.result.columns)

    def logged(self) -> Self:
        """Log the counts and the preview, and return the report."""
        logger.info(
            "%s: %d records, %d columns",
            self.path,
            self.record_count,
            self.column_count,
        )
        for row in self.preview:
            logger.info("  %s", row)
        return self


def report_incomplete_extracts(extracts: Extracts, path: str | None) -> DataFrame:
    """Warn about incomplete extracts and write them with resume cursors to ``path``, if given."""
    incomplete = extracts.incomplete().drop("complete")
    if path:
        incomplete = publish(incomplete, path)
    if count := incomplete.count():
        logger.warning(
            "%d extracts are incomplete; see %s", count, path or "check_page_chains"
        )
    return incomplete
