"""Summary metrics that a job reports alongside its output."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.folders import Folder

logger = logging.getLogger(__name__)

REPORT_FILE = "report.json"


def row_counts(**tables: DataFrame) -> dict[str, int]:
    """Count the rows of each named table in a single aggregation."""
    labeled_dfs = [df.select(F.lit(name).alias("name")) for name, df in tables.items()]
    counts = reduce(DataFrame.union, labeled_dfs).groupBy("name").count()
    return dict.fromkeys(tables, 0) | dict(counts.collect())


def write_report(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, float | None]
) -> None:
    """Log the metrics and write them to `report.json` in `output_dir`."""
    report_json = json.dumps(metrics)
    logger.info("%s: %s", output_dir, report_json)
    Folder(spark, output_dir).create_text(REPORT_FILE, report_json)
