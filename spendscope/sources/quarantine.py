"""Store valid records in ``zone=accepted`` and invalid ones, with their rejection reason, in ``zone=quarantine``.

Both zones are written in one pass and committed together, so every record is in exactly one of them.
Each is a regular Parquet folder that can be read independently.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.schemas import OK
from spendscope.sources import files

ZONE_COLUMN = "zone"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def with_zone(records: DataFrame) -> DataFrame:
    """Add the ``zone`` column based on each record's ``status``."""
    return records.withColumn(
        ZONE_COLUMN, F.when(F.col("status") == OK, ACCEPTED).otherwise(QUARANTINE)
    )


def write_validated(records: DataFrame, path: str) -> DataFrame:
    """Overwrite both zones and read them back."""
    zoned_records = with_zone(records)
    files.get_overwrite_writer(zoned_records, path).option(
        "partitionOverwriteMode", "static"
    ).partitionBy(ZONE_COLUMN).parquet(path)
    return records.sparkSession.read.schema(zoned_records.schema).parquet(path)


def filter_accepted(records: DataFrame) -> DataFrame:
    """Return the accepted records of a validated table. Partition pruning skips the quarantine files."""
    return records.filter(F.col(ZONE_COLUMN) == ACCEPTED).drop(ZONE_COLUMN, "status")


def filter_quarantined(records: DataFrame) -> DataFrame:
    """Return the quarantined records of a validated table, with the rejection reason in ``status``."""
    return records.filter(F.col(ZONE_COLUMN) == QUARANTINE).drop(ZONE_COLUMN)
