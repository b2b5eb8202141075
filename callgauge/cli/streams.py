"""CLI commands for streaming jobs. Each job's settings are exposed as command options."""

import inspect
import re
from argparse import (
    SUPPRESS,
    ArgumentParser,
    ArgumentTypeError,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Callable
from dataclasses import MISSING, fields
from datetime import timedelta

from pyspark.sql import SparkSession

from callgauge.functions.clock import DAY, HOUR, MILLISECOND, MINUTE, SECOND
from callgauge.operators.rates import DEFAULT_RULE, RateRule
from callgauge.schemas import API_TOPICS, CALL_HISTORY_SCHEMA, ENRICHED_TOPIC, ROLES
from callgauge.sources.lanes import LaneLog
from callgauge.sources.logs import FileLog, KafkaLog
from callgauge.sources.user_files import read_user_files
from callgauge.streaming.alerts import (
    BaselineAlertJob,
    RateAlertJob,
    WallClockAlertJob,
    WindowCountJob,
)
from callgauge.streaming.cooldown import CooldownJob
from callgauge.streaming.dedup import ArchiveJob, FrameDedupJob
from callgauge.streaming.early_alerts import EarlyAlertJob
from callgauge.streaming.end_to_end import LoadEnrichAlertJob, MonitorJob
from callgauge.streaming.enrich import EnrichJob
from callgauge.streaming.fallbacks import VersionFallbackJob
from callgauge.streaming.health import LaneHealthJob, SilentPartitionJob
from callgauge.streaming.heavy_hitters import HeavyHitterJob
from callgauge.streaming.job import Job, Log
from callgauge.streaming.late_data import LateDataJob
from callgauge.streaming.limiter import RateLimiterJob
from callgauge.streaming.sessions import SessionJob
from callgauge.streaming.tail import TailJob
from callgauge.streaming.usage import RouteUsageJob, TopResourceJob
from callgauge.streaming.user_totals import UserTotalsJob

JOBS: dict[str, type[Job]] = {
    "enrich": EnrichJob,
    "alerts": RateAlertJob,
    "tail": TailJob,
    "monitor": MonitorJob,
    "run-all": LoadEnrichAlertJob,
    "window-counts": WindowCountJob,
    "early-alerts": EarlyAlertJob,
    "wall-clock-alerts": WallClockAlertJob,
    "baseline-alerts": BaselineAlertJob,
    "cooldown": CooldownJob,
    "rate-limiter": RateLimiterJob,
    "late-data": LateDataJob,
    "archive-messages": ArchiveJob,
    "dedup-frames": FrameDedupJob,
    "lane-health": LaneHealthJob,
    "silent-partitions": SilentPartitionJob,
    "version-fallbacks": VersionFallbackJob,
    "heavy-hitters": HeavyHitterJob,
    "top-resources": TopResourceJob,
    "route-usage": RouteUsageJob,
    "user-totals": UserTotalsJob,
    "sessions": SessionJob,
}

_DURATION_UNITS = {"ms": MILLISECOND, "s": SECOND, "m": MINUTE, "h": HOUR, "d": DAY}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``5m`` or ``2d``."""
    match = re.fullmatch(r"(\d+)([a-z]+)", text)
    if not match or match[2] not in _DURATION_UNITS:
        raise ArgumentTypeError(
            f"expected a number followed by one of {', '.join(_DURATION_UNITS)}"
        )
    return int(match[1]) * _DURATION_UNITS[match[2]]


def _parse_lateness(text: str) -> timedelta | None:
    return None if text == "any" else duration(text)


def _build_kafka_log(
    uri: str, topics: tuple[str, ...] = (ENRICHED_TOPIC,), **options
) -> KafkaLog:
    servers, _, uri_topics = uri.removeprefix("kafka://").partition("/")
    return KafkaLog(
        servers, tuple(uri_topics.split(",")) if uri_topics else topics, **options
    )


_JOB_OPTIONS = {
    "store": {"help": "folder of the user store"},
    "history": {"help": "typed calls in Parquet"},
    "user_lines": {
        "nargs": "+",
        "metavar": "FILE",
        "help": "user CSV files to load first",
    },
    "topics": {"nargs": "+", "help": "topics of the API versions"},
    "publish_to": {
        "type": _build_kafka_log,
        "help": "also publish to kafka://SERVERS[/TOPIC]",
    },
    "frame_clock": {
        "action": BooleanOptionalAction,
        "help": "go by the frames' own times",
    },
    "log_calls": {"action": "store_true", "help": "print each decoded call"},
    "call_log": {"help": "folder for a line on each decoded call"},
    "fail_on_invalid": {
        "action": "store_true",
        "help": "stop at a frame that cannot be decoded",
    },
    "on_invalid": {
        "choices": ("quarantine", "skip", "fail"),
        "help": "fate of invalid messages",
    },
    "console": {
        "action": "store_true",
        "help": "print the lines instead of storing them",
    },
    "roles": {
        "nargs": "+",
        "choices": ROLES,
        "help": "count only messages of these roles",
    },
    "keep_unknown": {"action": "store_true", "help": "keep calls that have no user"},
    "with_names": {"action": "store_true", "help": "add the user's name"},
    "lateness": {
        "type": _parse_lateness,
        "help": "how long to wait for late records, or 'any'",
    },
    "witnesses": {
        "type": int,
        "help": "users who must reach a time for windows to close",
    },
    "allowed_lateness": {
        "type": duration,
        "help": "how long a window outlasts its end",
    },
    "slide": {
        "type": duration,
        "help": "time between the starts of overlapping windows",
    },
    "pause": {
        "type": duration,
        "help": "how long to hold back a user's further alerts",
    },
    "gap": {
        "type": duration,
        "help": "the longest pause that does not count as a break",
    },
    "within": {
        "type": duration,
        "help": "how soon the call on the old API must follow",
    },
    "period": {"type": duration, "help": "length of the reported periods"},
    "slice_length": {
        "type": duration,
        "help": "time covered by one partition of the output",
    },
    "invalid_percent": {
        "type": int,
        "help": "share of bad frames above which to flag a period",
    },
    "one_in": {
        "type": int,
        "help": "list items with more than one in this many frames",
    },
    "places": {"type": int, "help": "length of the board"},
    "buckets": {
        "type": int,
        "help": "parts of the table that can be rewritten on their own",
    },
    "offsets_per_range": {
        "type": int,
        "help": "offsets covered by one partition of the archive",
    },
}


def add_stream_commands(add_parser: Callable[..., ArgumentParser]) -> None:
    for name, job_cls in JOBS.items():
        summary = inspect.getdoc(job_cls).partition("\n")[0].replace("``", "")
        parser = add_parser(name, help=summary, description=summary)
        parser.set_defaults(run=_run_job)
        _add_common_options(parser)
        for field in fields(job_cls):
            if field.name == "rule":
                _add_rule_options(parser)
            elif field.name in _JOB_OPTIONS:
                flag = f"--{field.name.replace('_', '-')}"
                required = field.default is MISSING
                options = _JOB_OPTIONS[field.name]
                parser.add_argument(
                    flag, required=required, default=SUPPRESS, **options
                )


def _add_common_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--source",
        required=True,
        help="a Parquet path, lanes:FOLDER or kafka://SERVERS[/TOPICS]",
    )
    add("--output", required=True, help="folder for the job's tables")
    add(
        "--checkpoint",
        help="folder for the job's progress; by default OUTPUT/_checkpoint",
    )
    add(
        "--mode",
        choices=("follow", "catch-up", "finish"),
        default="follow",
        help="keep running, stop when up to date, or also close all windows for good",
    )
    add("--every", type=duration, help="time between micro-batches")
    add(
        "--batch-limit",
        type=int,
        help="the most files or Kafka records per micro-batch",
    )
    add(
        "--start-at",
        choices=("earliest", "latest"),
        default="earliest",
        help="for Kafka",
    )


def _add_rule_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--window",
        type=duration,
        default=DEFAULT_RULE.window,
        help="window length (30s)",
    )
    add(
        "--threshold",
        type=int,
        default=DEFAULT_RULE.threshold,
        help="calls allowed in it (5)",
    )


def build_job(spark: SparkSession, args: Namespace) -> Job:
    job_cls = JOBS[args.command]
    kwargs = {name: value for name, value in vars(args).items() if name in _JOB_OPTIONS}
    if "window" in args:
        kwargs["rule"] = RateRule(args.window, args.threshold)
    if "history" in args:
        kwargs["history"] = spark.read.schema(CALL_HISTORY_SCHEMA).parquet(args.history)
    if "user_lines" in args:
        kwargs["user_lines"] = read_user_files(spark, *args.user_lines)
    checkpoint = args.checkpoint or f"{args.output}/_checkpoint"
    source = _build_source(args, job_cls)
    return job_cls(
        spark=spark, source=source, output=args.output, checkpoint=checkpoint, **kwargs
    )


def _build_source(args: Namespace, job_cls: type[Job]) -> Log:
    if job_cls.reads == "call_history" and args.source.startswith(
        ("kafka://", "lanes:")
    ):
        raise ValueError(
            f"{args.command} reads typed calls, which come as Parquet files"
        )
    if args.source.startswith("kafka://"):
        raw_topics = tuple(getattr(args, "topics", API_TOPICS))
        topics = raw_topics if job_cls.reads == "api_frames" else (ENRICHED_TOPIC,)
        options = {"batch_limit": args.batch_limit, "starting_offsets": args.start_at}
        return _build_kafka_log(args.source, topics, **options)
    if args.source.startswith("lanes:"):
        if job_cls.reads == "api_frames":
            raise ValueError(
                f"{args.command} reads frames, and the lanes hold messages"
            )
        return LaneLog(args.source.removeprefix("lanes:"))
    return FileLog(args.source, args.batch_limit)


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job = build_job(spark, args)
    if args.mode == "finish":
        job.finish()
    elif args.mode == "catch-up":
        job.catch_up()
    else:
        job.follow(args.every)
