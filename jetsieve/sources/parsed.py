"""Result type for readers that validate their input."""

from typing import NamedTuple

from pyspark.sql import DataFrame


class ParseResult(NamedTuple):
    """Valid, typed ``rows`` and the raw ``rejected`` input, preserved for a quarantine table."""

    rows: DataFrame
    rejected: DataFrame

    def quarantine(self, output_dir: str) -> DataFrame:
        """Write the rejected input to ``<output_dir>/quarantine`` and return the valid rows."""
        self.rejected.write.parquet(f"{output_dir}/quarantine")
        return self.rows
