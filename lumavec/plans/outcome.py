"""Result type for jobs that write valid rows and quarantine invalid ones."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteResult:
    """The output table and its quarantine table, both read back from storage."""

    written: DataFrame
    quarantined: DataFrame

    def report(self) -> dict[str, int]:
        """Log and return how many rows were read, written and quarantined."""
        num_written = self.written.count()
        num_quarantined = self.quarantined.count()
        logger.info(
            "read %d rows: %d written, %d quarantined",
            num_written + num_quarantined,
            num_written,
            num_quarantined,
        )
        return {
            "read": num_written + num_quarantined,
            "written": num_written,
            "quarantined": num_quarantined,
        }
