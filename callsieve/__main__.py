"""CLI entry point for the batch job: ``python -m callsieve --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from callsieve.plans.batch import run_batch
from callsieve.plans.report import render_report
from callsieve.plans.validation import validate_outputs
from callsieve.session import get_spark_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the batch job and print its data quality report."""
    parser = argparse.ArgumentParser(
        "callsieve", description="Clean CSV batches of call records and report on them."
    )
    parser.add_argument(
        "--input", required=True, help="a landing folder, or one file of any extension"
    )
    parser.add_argument(
        "--output",
        default="outputs",
        help="the folder for the tables, CSV copies and report",
    )
    parser.add_argument(
        "--single-csv-file", action="store_true", help="make each CSV copy one file"
    )
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--dry-run", action="store_true", help="print the report and publish nothing"
    )
    mode.add_argument(
        "--validate", action="store_true", help="check the written tables afterwards"
    )
    args = parser.parse_args(argv)

    spark = get_spark_session()
    result = run_batch(
        spark,
        args.input,
        args.output,
        write=not args.dry_run,
        single_csv_file=args.single_csv_file,
    )
    if args.validate:
        validate_outputs(spark, args.output)
    print(render_report(result.report), end="")


if __name__ == "__main__":
    main()
