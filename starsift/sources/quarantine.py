"""Parsing results for raw input: typed rows, and malformed lines to quarantine for inspection."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift import storage
from starsift.sources.files import overwrite_table


class Screened(NamedTuple):
    """Raw input split into valid, typed rows and unmodified rejected lines."""

    accepted: DataFrame
    rejected: DataFrame

    def quarantine(self, path: str) -> DataFrame:
        """Write the rejected lines to ``path`` and return the accepted rows."""
        overwrite_table(self.rejected, path)
        return self.accepted

    def store(self, output_dir: str) -> "Screened":
        """Write ``table`` and ``quarantine`` under ``output_dir`` and read both back."""
        return Screened(
            overwrite_table(self.accepted, storage.join(output_dir, "table")),
            overwrite_table(self.rejected, storage.join(output_dir, "quarantine")),
        )

    def line_report(self) -> DataFrame:
        """Return each line with a ``well_formed`` flag and its typed fields (null if malformed)."""
        fields = [name for name in self.accepted.columns if name != "line_no"]
        valid_df = self.accepted.select(
            "line_no", F.lit(True).alias("well_formed"), *fields
        )
        malformed_df = self.rejected.select(
            "line_no", F.lit(False).alias("well_formed")
        )
        return valid_df.unionByName(malformed_df, allowMissingColumns=True)
