"""The command line: run the streaming service, or one job over stored data."""

import inspect
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from txgate.jobs import JOBS, JOBS_BY_CATEGORY
from txgate.plans.compaction import MESSAGES_PER_FILE, TopicArchive, compact_archive
from txgate.plans.routing import ingest_json_folder
from txgate.session import start_session
from txgate.sources.reports import PrintedReport, ReportTable
from txgate.sources.topics import EARLIEST, LATEST
from txgate.sources.workspace import write_table
from txgate.streaming import live
from txgate.streaming.accounting import LateMessageSink
from txgate.streaming.job import RECOVERY_FIELDS, JobSettings
from txgate.streaming.policies import LosslessPolicy, Policy, WatermarkPolicy
from txgate.transactions import ALLOWED_DELAY

POLICIES: dict[str, Callable[[timedelta], Policy]] = {
    "standard": WatermarkPolicy,
    "reject-repeats": lambda delay: WatermarkPolicy(delay, reject_repeats=True),
    "guard-future": lambda delay: WatermarkPolicy(delay, max_lead=delay),
    "lossless": LosslessPolicy,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    options.command(options)


def list_jobs(options: Namespace) -> None:
    """List the jobs that `run` accepts."""
    for category, jobs in JOBS_BY_CATEGORY.items():
        print(category)
        for job in jobs:
            print(f"  {job.__name__:34}{inspect.getdoc(job).splitlines()[0]}")


def run_job(options: Namespace) -> None:
    """Run one job over a folder of stored tables."""
    job = JOBS[options.job]
    spark = start_session(f"txgate {options.job}")
    writes_tables = "output" in inspect.signature(job).parameters
    result_df = job(
        spark, options.data, **({"output": options.output} if writes_tables else {})
    )
    if options.output:
        write_table(result_df, options.output, "result")
    else:
        result_df.show(truncate=40)


def ingest(options: Namespace) -> None:
    """Validate and route date-partitioned JSON Lines files, and write counts per date."""
    counts_df = ingest_json_folder(
        start_session("txgate ingest"), options.folder, options.output
    )
    write_table(counts_df, options.output, "tally")


def compact(options: Namespace) -> None:
    """Compact the small files in a topic archive, and write counts per date."""
    archive = TopicArchive(start_session("txgate compact"), options.archive)
    write_table(
        compact_archive(archive, options.messages_per_file), options.output, "tally"
    )


def serve(options: Namespace) -> None:
    """Run the streaming job until it is stopped."""
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("txgate").setLevel(logging.INFO)
    spark = start_session("txgate")
    stop_condition = live.caught_up if options.until_caught_up else None
    live.serve(spark, build_service_settings(spark, options), stop_condition)


def build_service_settings(spark: SparkSession, options: Namespace) -> JobSettings:
    """Build the streaming job settings from the `serve` options."""
    topics = live.Topics(
        options.input_topic, options.valid_topic, options.dead_letter_topic
    )
    report_cls = PrintedReport if options.print_report else ReportTable
    return live.broker_settings(
        spark,
        options.checkpoint,
        options.brokers,
        topics,
        dict(options.kafka),
        report=report_cls(
            spark, options.report or live.report_path(options.checkpoint)
        ),
        policy=POLICIES[options.policy](options.delay),
        dead_letter_members=RECOVERY_FIELDS if options.policy == "lossless" else (),
        late=LateMessageSink(spark, options.keep_late) if options.keep_late else None,
        window=options.window,
        report_interval=options.report_every,
        start_at=options.start_at,
        **(
            live.folder_topics(spark, options.folders, topics)
            if options.folders
            else {}
        ),
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txgate", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=ArgumentDefaultsHelpFormatter
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", list_jobs)

    add_arg = add_command("run", run_job).add_argument
    add_arg("job", choices=JOBS, metavar="job", help="a name from `list`")
    add_arg("data", help="folder that holds the tables")
    add_arg(
        "--output",
        help="folder for the table `result` and any others; without it, a preview",
    )

    add_arg = add_command("ingest", ingest).add_argument
    add_arg("folder", help="folder with one subfolder ingest_date=YYYY-MM-DD per day")
    add_arg("output", help="folder for the tables `routed` and `tally`")

    add_arg = add_command("compact", compact).add_argument
    add_arg("archive", help="folder with one subfolder per topic")
    add_arg("output", help="another folder, for the table `tally`")
    add_arg(
        "--messages-per-file",
        type=int,
        default=MESSAGES_PER_FILE,
        help="size of merged files",
    )

    _add_service_options(add_command("serve", serve))
    return parser


def _add_service_options(parser: ArgumentParser) -> None:
    def seconds(text: str) -> timedelta:
        return timedelta(seconds=float(text))

    def setting(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    add_arg = parser.add_argument
    topics = live.STANDARD_TOPICS
    add_arg("checkpoint", help="shared folder for progress and state")
    add_arg("--brokers", default=live.BROKERS, help="bootstrap servers")
    add_arg(
        "--kafka",
        type=setting,
        action="append",
        default=[],
        help="connector option NAME=VALUE",
    )
    add_arg(
        "--folders",
        help="folder with one subfolder per topic, to use instead of a broker",
    )
    add_arg("--input-topic", default=topics.source, help="topic to read")
    add_arg("--valid-topic", default=topics.valid, help="topic for valid transactions")
    add_arg(
        "--dead-letter-topic",
        default=topics.dead_letters,
        help="topic for rejected ones",
    )
    add_arg(
        "--start-at",
        choices=(LATEST, EARLIEST),
        default=LATEST,
        help="for a new checkpoint",
    )
    add_arg(
        "--policy",
        choices=POLICIES,
        default="standard",
        help="for late and repeated messages",
    )
    add_arg(
        "--delay",
        type=seconds,
        default=ALLOWED_DELAY,
        help="seconds of lateness to allow",
    )
    add_arg("--keep-late", help="folder for the messages that the watermark drops")
    add_arg(
        "--window",
        type=seconds,
        default=JobSettings.window,
        help="seconds per report window",
    )
    add_arg(
        "--report-every",
        type=seconds,
        default=JobSettings.report_interval,
        help="in seconds",
    )
    add_arg(
        "--report", help="folder for the report; without it, CHECKPOINT/report-table"
    )
    add_arg(
        "--print-report", action="store_true", help="also print each report in full"
    )
    add_arg(
        "--until-caught-up",
        action="store_true",
        help="stop once all input so far is done",
    )
