"""Command-line interface with one subcommand per job. Each prints a summary of its result."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import shlex
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from skillsift.analysis.activity import WINDOW_DAYS, SessionActivity, AnalysisWindow
from skillsift.functions.instants import timestamp_literal
from skillsift.library.catalog import skill_catalog
from skillsift.operators.staging import stage
from skillsift.plans import (
    advising,
    compaction,
    draining,
    filing,
    importing,
    line_archive,
    lookup,
    merging,
    nightly,
    reporting,
    restoring,
    upkeep,
)
from skillsift.plans.importing import KeepPolicy
from skillsift.proposals.issues import DEFAULT_STYLE, IssueStyle
from skillsift.proposals.language_model import command_model
from skillsift.queries.registry import all_queries
from skillsift.session import build_session
from skillsift.sources.session_store import (
    open_session_tables,
    partition_session_tables,
    session_store,
)
from skillsift.sources.store import Snapshot
from skillsift.sources.tables import read_session_tables, read_table
from skillsift.sources.transcript_source import BYTES_PER_BATCH
from skillsift.sources.trees import open_logs, open_skill_files, read_reply_files
from skillsift.streaming.intake import watch_log_tree

Arguments = argparse.Namespace

_OPTIONS: dict[str, dict[str, Any]] = {
    "--logs": {"help": "a tree <machine>/*.jsonl, or a folder with the two log tables"},
    "--store": {"help": "the folder of the session store"},
    "--archive": {"help": "the folder that the command archive writes"},
    "--machine": {"help": "only the files of this machine"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "only the files received from then on",
    },
    "--library": {
        "help": "the skill library's tree, or a folder with the table skill_files"
    },
    "--tables": {"help": "a folder of input tables"},
    "--output": {"help": "where to write"},
    "--superseded": {"help": "where archived files go whose name is needed again"},
    "--make-up": {
        "action": "store_true",
        "help": "after a failed run, analyse in any case",
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "an ISO-8601 time, in UTC if it has no zone",
    },
    "--days": {"type": int, "default": WINDOW_DAYS, "help": "how far to look back"},
    "--retention-days": {
        "type": int,
        "default": upkeep.RETENTION.days,
        "help": "how long to keep",
    },
    "--keep": {
        "type": KeepPolicy,
        "choices": list(KeepPolicy),
        "default": KeepPolicy.FIRST_BY_NAME,
    },
    "--every": {
        "help": "keep running and look for files at this interval, such as '5 minutes'"
    },
    "--batch-bytes": {
        "type": int,
        "default": BYTES_PER_BATCH,
        "help": "the limit of a batch",
    },
    "--small-bytes": {
        "type": int,
        "default": compaction.FileSizeLimits.small,
        "help": "the size below which files are merged",
    },
    "--largest-bytes": {
        "type": int,
        "default": compaction.FileSizeLimits.largest,
        "help": "the largest size of a merged file",
    },
    "--ids": {
        "help": "a text file, or a folder of them, with one session id on each line"
    },
    "--replies": {
        "help": "a reply file or a folder of them, instead of the table model_replies"
    },
    "--model-command": {
        "type": shlex.split,
        "help": "a program that answers a prompt on its input",
    },
    "--repo": {"help": "the repository that --replies or --model-command propose for"},
    "--pull-requests": {
        "action": "store_true",
        "help": "route their skill drafts to pull requests",
    },
    "--title-prefix": {
        "default": DEFAULT_STYLE.title_prefix,
        "help": "the start of issue titles",
    },
    "--label": {"default": DEFAULT_STYLE.label, "help": "the label of filed issues"},
    "--name": {
        "choices": sorted(all_queries()),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
}


def _run_adopt(spark: SparkSession, args: Arguments) -> None:
    """Create a store partitioned by session start date from four existing session tables."""
    print(
        partition_session_tables(
            read_session_tables(spark, args.tables), args.store
        ).root
    )


def _run_import(spark: SparkSession, args: Arguments) -> None:
    """Import pending transcripts and print the number of new sessions."""
    print(importing.import_logs(spark, args.logs, args.store, args.keep, args.as_of))


def _run_drain(spark: SparkSession, args: Arguments) -> None:
    """Import transcripts from a log directory and move processed files to its archive folders."""
    result = draining.drain_log_tree(
        spark, args.logs, args.store, args.superseded, args.keep
    )
    print(json.dumps(result._asdict()))


def _run_archive(spark: SparkSession, args: Arguments) -> None:
    """Archive transcripts and rotate out expired ones; print byte counts and unused segments."""
    logs = open_logs(spark, args.logs)
    retention = timedelta(args.retention_days)
    stats = line_archive.archive_and_rotate(
        logs, args.output, _resolve_as_of(args), retention
    )
    print(json.dumps(stats._asdict()))
    print("\n".join(line_archive.archive_store(spark, args.output).unused_segments()))


def _run_restore(spark: SparkSession, args: Arguments) -> int:
    """Restore archived transcripts to a directory tree; show failures and exit non-zero if any."""
    results = restoring.restore_tree(
        _load_archive_snapshot(spark, args), args.output, _build_file_filter(args)
    )
    return _report_file_status(results, col("status") == restoring.RESTORED, "restored")


def _run_reimport(spark: SparkSession, args: Arguments) -> None:
    """Import transcripts directly from the archive and print the number of sessions written."""
    logs = restoring.open_archive(
        _load_archive_snapshot(spark, args), _build_file_filter(args)
    )
    print(importing.import_open_logs(logs, args.store, args.keep))


def _run_audit(spark: SparkSession, args: Arguments) -> int:
    """Verify archived lines against their digests; show failing files and exit non-zero if any."""
    results = stage(restoring.audit_archive(_load_archive_snapshot(spark, args)))
    return _report_file_status(results, col("is_sound"), "sound")


def _run_watch(spark: SparkSession, args: Arguments) -> None:
    """Stream transcripts from a log directory into the store."""
    watch_log_tree(
        spark, args.logs, args.store, args.every, args.batch_bytes
    ).awaitTermination()


def _run_report(spark: SparkSession, args: Arguments) -> None:
    """Write the analysis report."""
    reporting.write_report(
        spark, args.store, args.library, _resolve_as_of(args), args.output, args.days
    )
    print(args.output)


def _run_propose(spark: SparkSession, args: Arguments) -> None:
    """Write rule-based proposals as a directory of replies and print the count."""
    checkouts = (
        read_table(spark, args.tables, "project_checkouts") if args.tables else None
    )
    print(
        advising.propose_by_rules(
            *_load_activity_and_catalog(spark, args), args.output, checkouts
        ).count()
    )


def _run_draft(spark: SparkSession, args: Arguments) -> None:
    """Write new skill drafts, routed using the project_checkouts table, and print the count."""
    checkouts = read_table(spark, args.tables, "project_checkouts")
    drafts = advising.propose_new_skills(
        *_load_activity_and_catalog(spark, args), checkouts, args.output
    )
    print(drafts.count())


def _run_discover(spark: SparkSession, args: Arguments) -> None:
    """Cluster work semantically, draft a skill for each uncovered cluster, and print the count."""
    checkouts = read_table(spark, args.tables, "project_checkouts")
    clusters = advising.propose_by_meaning(
        *_load_activity_and_catalog(spark, args), checkouts, args.output
    )
    print(clusters.where("proposed").count())


def _requests(spark: SparkSession, args: Arguments) -> None:
    """Write language model requests and print the count."""
    print(
        advising.write_requests(
            *_load_activity_and_catalog(spark, args), args.output
        ).count()
    )


def _run_file(spark: SparkSession, args: Arguments) -> None:
    """Convert replies to issue rows, skipping titles already open in the tracker_items table."""
    counts = filing.file_proposals(
        *_load_replies_and_tracker_items(spark, args),
        args.output,
        _build_issue_style(args),
    )
    print(json.dumps(counts._asdict()))


def _run_merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the drafts that are routed to pull requests into versioned copies of the library."""
    library = open_skill_files(spark, args.library)
    print(
        merging.merge_proposals(
            *_load_replies_and_tracker_items(spark, args),
            library,
            args.output,
            _build_issue_style(args),
        )
    )


def _run_nightly(spark: SparkSession, args: Arguments) -> None:
    """Import transcripts and, if there is new data, run the analysis and file proposals."""
    folders = nightly.NightlyFolders(
        args.logs, args.library, args.tables, args.store, args.output
    )
    advisor = None
    if args.model_command:
        advisor = advising.Advisor(
            command_model(args.model_command), args.repo, args.pull_requests
        )
    result = nightly.run_nightly(
        spark,
        _resolve_as_of(args),
        folders,
        _build_issue_style(args),
        advisor,
        args.make_up,
    )
    print(json.dumps(asdict(result), default=datetime.isoformat))


def _run_check(spark: SparkSession, args: Arguments) -> int:
    """Validate keys and referential integrity; write violations and exit non-zero if any."""
    report = upkeep.check_store(
        open_session_tables(spark, args.store), args.output
    ).toPandas()
    print(report.to_string(index=False))
    return int(report["violations"].any())


def _run_expire(spark: SparkSession, args: Arguments) -> None:
    """Drop expired sessions and orphaned rows from the store."""
    upkeep.expire_sessions(
        spark, args.store, _resolve_as_of(args), timedelta(args.retention_days)
    ).show()


def _run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the store's small files; print file counts and unused segments."""
    size_limits = compaction.FileSizeLimits(args.small_bytes, args.largest_bytes)
    print(
        json.dumps(compaction.compact_store(spark, args.store, size_limits)._asdict())
    )
    print("\n".join(session_store(spark, args.store).unused_segments()))


def _run_lookup(spark: SparkSession, args: Arguments) -> None:
    """Fetch stored sessions by ID; show the first rows, or write all of them as Parquet."""
    session_ids = spark.read.text(args.ids).toDF("session_id")
    _show_or_write(lookup.look_up_sessions(args.store, session_ids), args)


def _run_sync_links(spark: SparkSession, args: Arguments) -> None:
    """Plan skill links for all machines from project_checkouts and installed_skills."""
    _, counts = upkeep.sync_links(
        read_table(spark, args.tables, "project_checkouts"),
        read_table(spark, args.tables, "installed_skills"),
        skill_catalog(open_skill_files(spark, args.library)),
        args.output,
    )
    print(json.dumps(counts))


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a registered query; show the first rows, or write all of them as Parquet."""
    query = all_queries()[args.name]
    if args.as_of and "as_of" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} takes no --as-of")
    _show_or_write(
        query(spark, args.tables, **({"as_of": args.as_of} if args.as_of else {})), args
    )


_FILING_OPTIONS = "--replies --repo --pull-requests --title-prefix --label"

# Maps each subcommand to (handler, required options, optional options).
_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Arguments], int | None], str, str]
] = {
    "adopt": (_run_adopt, "--tables --store", ""),
    "import": (_run_import, "--logs --store", "--keep --as-of"),
    "drain": (_run_drain, "--logs --store --superseded", "--keep"),
    "archive": (_run_archive, "--logs --output", "--as-of --retention-days"),
    "restore": (_run_restore, "--archive --output", "--machine --since"),
    "reimport": (_run_reimport, "--archive --store", "--machine --since --keep"),
    "audit": (_run_audit, "--archive", ""),
    "watch": (_run_watch, "--logs --store", "--every --batch-bytes"),
    "report": (_run_report, "--store --library --output", "--as-of --days"),
    "propose": (_run_propose, "--store --library --output", "--as-of --days --tables"),
    "draft": (_run_draft, "--store --library --tables --output", "--as-of --days"),
    "discover": (
        _run_discover,
        "--store --library --tables --output",
        "--as-of --days",
    ),
    "requests": (_requests, "--store --library --output", "--as-of --days"),
    "file": (_run_file, "--tables --output", _FILING_OPTIONS),
    "merge": (_run_merge, "--tables --library --output", _FILING_OPTIONS),
    "nightly": (
        _run_nightly,
        "--logs --library --tables --store --output",
        "--as-of --make-up --model-command --repo --pull-requests --title-prefix --label",
    ),
    "check": (_run_check, "--store --output", ""),
    "expire": (_run_expire, "--store", "--as-of --retention-days"),
    "compact": (_run_compact, "--store", "--small-bytes --largest-bytes"),
    "lookup": (_run_lookup, "--store --ids", "--output"),
    "sync-links": (_run_sync_links, "--tables --library --output", ""),
    "query": (_run_query, "--name --tables", "--as-of --output"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit code."""
    parser = argparse.ArgumentParser(prog="skillsift")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required.split():
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    arg_values = vars(args)
    if (arg_values.get("replies") or arg_values.get("model_command")) and not args.repo:
        parser.error("--replies and --model-command need --repo")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("skillsift").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"skillsift {args.command}"
    )
    return args.run(spark, args) or 0


def _show_or_write(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _report_file_status(
    files: DataFrame, is_success: Column, success_label: str
) -> int:
    total, failed = files.agg(count("*"), count_if(~is_success)).first()
    print(f"{total - failed} of {total} files are {success_label}.")
    if failed:
        files.where(~is_success).show(truncate=60)
    return int(failed > 0)


def _load_archive_snapshot(spark: SparkSession, args: Arguments) -> Snapshot:
    snapshot = line_archive.archive_store(spark, args.archive).snapshot()
    if not snapshot.version:
        raise SystemExit(f"{args.archive} holds no archive")
    return snapshot


def _build_file_filter(args: Arguments) -> Column:
    predicate = lit(True)
    if args.machine is not None:
        predicate &= col("machine") == args.machine
    if args.since is not None:
        predicate &= col("received_at") >= timestamp_literal(args.since)
    return predicate


def _resolve_as_of(args: Arguments) -> datetime:
    return args.as_of or datetime.now(UTC)


def _build_issue_style(args: Arguments) -> IssueStyle:
    return IssueStyle(args.title_prefix, args.label)


def _load_activity_and_catalog(
    spark: SparkSession, args: Arguments
) -> tuple[SessionActivity, DataFrame]:
    """Load recent session activity and the skill catalog."""
    activity = SessionActivity.open(
        spark, args.store, AnalysisWindow(_resolve_as_of(args), args.days)
    )
    return activity, skill_catalog(open_skill_files(spark, args.library))


def _load_replies_and_tracker_items(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    """Load the replies to process and the issue tracker items."""
    if args.replies:
        replies = read_reply_files(spark, args.replies, args.repo, args.pull_requests)
    else:
        replies = read_table(spark, args.tables, "model_replies")
    return replies, read_table(spark, args.tables, "tracker_items")
