"""Run one corpus operator on a folder of Parquet tables, and store its result or show the first rows."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.runtime import build_session

COMMANDS = {
    "toxicity": queries.toxicity_scores,
    "quality": queries.quality_scores,
    "near-duplicates": queries.simhash_components,
    "language-model": queries.language_model_scores,
    "licenses": queries.license_findings,
    "benchmark-overlap": queries.benchmark_overlap,
    "urls": queries.url_verdicts,
    "pack": queries.packed_pieces,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    parser.add_argument("command", choices=list(COMMANDS))
    parser.add_argument(
        "--data",
        required=True,
        help="folder with documents.parquet and the other tables",
    )
    parser.add_argument("--output", help="new Parquet folder for the result")
    args = parser.parse_args(argv)
    result = COMMANDS[args.command](
        SparkSession.getActiveSession() or build_session(), args.data
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


if __name__ == "__main__":
    main()
