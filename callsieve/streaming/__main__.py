"""CLI entry point for the streaming job: ``python -m callsieve.streaming --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from callsieve.plans.summaries import CustomerSessions, CustomerTotals, HourlyTraffic
from callsieve.session import get_spark_session
from callsieve.sources.files import join_path
from callsieve.streaming.records import RecordStream
from callsieve.streaming.runner import Pace

# Each summary is stored under its name in the output directory.
SUMMARIES = {
    "customer_totals": CustomerTotals,
    "hourly_traffic": HourlyTraffic,
    "customer_sessions": CustomerSessions,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Ingest the batches that have arrived since the last run, and keep polling if ``--interval`` is set."""
    parser = argparse.ArgumentParser(
        "callsieve.streaming",
        description="Keep the call detail and its summaries current while CSV batches arrive.",
    )
    parser.add_argument("--input", required=True, help="the landing folder")
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the tables and the stream's progress",
    )
    parser.add_argument(
        "--summaries", nargs="*", choices=SUMMARIES, default=["customer_totals"]
    )
    parser.add_argument(
        "--interval",
        help="such as '15 minutes'; without it the job ends when it has caught up",
    )
    args = parser.parse_args(argv)

    spark = get_spark_session()
    summaries = (
        SUMMARIES[name](spark, join_path(args.output, name)) for name in args.summaries
    )
    stream = RecordStream(spark, args.output, *summaries)
    stream.start_on_landing(args.input, Pace(args.interval)).awaitTermination()


if __name__ == "__main__":
    main()
