"""Run one corpus job over a directory of input tables, and save its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from marketlake.llm.extraction import page_texts
from marketlake.llm.jaccard import near_duplicate_components
from marketlake.llm.language_model import language_model_scores
from marketlake.llm.mixing import source_mixture
from marketlake.llm.neighbours import cosine_neighbours
from marketlake.llm.packing import sequence_packing
from marketlake.llm.quality import quality_scores
from marketlake.llm.repeats import suffix_dedup
from marketlake.llm.top_k import inner_product_top_k
from marketlake.llm.url_filter import url_verdicts
from marketlake.session import build_session

JOBS = (
    url_verdicts,
    page_texts,
    quality_scores,
    language_model_scores,
    near_duplicate_components,
    suffix_dedup,
    source_mixture,
    sequence_packing,
    inner_product_top_k,
    cosine_neighbours,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="marketlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        subparser.add_argument(
            "--save", required=True, help="a new folder for the result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.data).write.parquet(args.save)


if __name__ == "__main__":
    main()
