"""Write reports as plain text files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywatch.schemas import SERIES_KEY
from tallywatch.sources.versions import new_version


def write_text_report(series_lines: DataFrame, table: str) -> None:
    """Publish each series' ``lines`` as text.

    Read in file name order, the output is sorted by activity, scenario and line number.
    """
    numbered_lines = series_lines.select(
        *SERIES_KEY, F.posexplode("lines").alias("line_no", "line")
    )
    with new_version(series_lines.sparkSession, table) as version_dir:
        numbered_lines.orderBy(*SERIES_KEY, "line_no").select("line").write.text(
            version_dir
        )
