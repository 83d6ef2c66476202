"""Nightly job: import logs and, if there are new sessions, run the analysis and file proposals."""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from skillsift.analysis.activity import SessionActivity, AnalysisWindow
from skillsift.functions.instants import as_utc, timestamp_literal
from skillsift.library.catalog import skill_catalog
from skillsift.plans.advising import Advisor, query_advisor
from skillsift.plans.filing import file_proposals
from skillsift.plans.importing import import_logs
from skillsift.plans.reporting import COUNT_COLUMNS, read_report, write_report
from skillsift.proposals.issues import DEFAULT_STYLE, IssueStyle
from skillsift.session import scratch_scope
from skillsift.sources.filesystem import FileSystem
from skillsift.sources.schemas import INPUT_SCHEMAS
from skillsift.sources.tables import empty_dataframe, read_table, table_path
from skillsift.sources.trees import open_skill_files

log = logging.getLogger(__name__)

RUN_LOG_SCHEMA = (
    "run_no bigint, as_of timestamp, new_sessions bigint, status string, total_sessions bigint, "
    "unique_projects bigint, unique_machines bigint, candidate_count bigint, unused_count bigint, "
    "issues_created bigint, report_path string, error string, began_at timestamp"
)


@dataclass(frozen=True)
class NightlyFolders:
    """Input and output paths for a nightly run.

    `inbox` contains the `tracker_items` table and, if replies are pending, `model_replies`. The
    `reports`, `filing` and `runs` folders are written under `output`.
    """

    logs: str
    skill_library: str
    inbox: str
    store: str
    output: str


@dataclass
class RunOutcome:
    """Result and metrics of a run. `status` is 'analysed', 'skipped' or 'failed'."""

    run_no: int
    as_of: datetime
    status: str = "failed"
    new_sessions: int | None = None
    total_sessions: int | None = None
    unique_projects: int | None = None
    unique_machines: int | None = None
    candidate_count: int | None = None
    unused_count: int | None = None
    issues_created: int | None = None
    report_path: str | None = None
    error: str | None = None
    began_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def run_nightly(
    spark: SparkSession,
    as_of: datetime,
    folders: NightlyFolders,
    style: IssueStyle = DEFAULT_STYLE,
    advisor: Advisor | None = None,
    make_up_for_failure: bool = False,
) -> RunOutcome:
    """Run the pipeline on data received before `as_of`. The run is logged even if a stage raises.

    Proposals are filed from pending inbox replies, plus new replies from `advisor` if provided.
    Analysis and filing are skipped when there are no new sessions, unless `make_up_for_failure`
    is set and the previous run failed.
    """
    fs = FileSystem(spark, folders.output)
    runs_dir = f"{folders.output}/runs"
    run_files = fs.names_in(runs_dir)
    last_run = (
        json.loads(fs.read_text(f"{runs_dir}/{run_files[-1]}")) if run_files else {}
    )
    outcome = RunOutcome(run_no=last_run.get("run_no", 0) + 1, as_of=as_utc(as_of))
    try:
        outcome.new_sessions = import_logs(
            spark, folders.logs, folders.store, as_of=as_of
        )
        if outcome.new_sessions or (
            make_up_for_failure and last_run.get("status") == "failed"
        ):
            _run_analysis(spark, folders, outcome)
            outcome.issues_created = _file_proposals(
                spark, outcome, folders, style, advisor
            )
            outcome.status = "analysed"
        else:
            outcome.status = "skipped"
    except Exception as error:
        outcome.error = f"{type(error).__name__}: {error}"
        raise
    finally:
        record = json.dumps(asdict(outcome), default=datetime.isoformat)
        fs.create_text(f"{runs_dir}/{outcome.run_no:06d}.json", record)
        log.info("Nightly run: %s", record)
    return outcome


def read_run_log(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the run log under `output_folder`, with one row per run."""
    return spark.read.schema(RUN_LOG_SCHEMA).json(f"{output_folder}/runs")


def _run_analysis(
    spark: SparkSession, folders: NightlyFolders, outcome: RunOutcome
) -> None:
    path = (
        f"{folders.output}/reports/{outcome.as_of:%Y-%m-%d}-{uuid.uuid4().hex[:8]}.json"
    )
    write_report(spark, folders.store, folders.skill_library, outcome.as_of, path)
    metrics = read_report(spark, path).select(
        *COUNT_COLUMNS,
        array_size("patterns.new_skill_candidates").alias("candidate_count"),
        array_size("patterns.unused_skills").alias("unused_count"),
    )
    vars(outcome).update(metrics.first().asDict(), report_path=path)


def _file_proposals(
    spark: SparkSession,
    run: RunOutcome,
    folders: NightlyFolders,
    style: IssueStyle,
    advisor: Advisor | None,
) -> int:
    pending_replies = empty_dataframe(spark, INPUT_SCHEMAS["model_replies"])
    if FileSystem(spark, folders.inbox).exists(
        table_path(folders.inbox, "model_replies")
    ):
        pending_replies = read_table(spark, folders.inbox, "model_replies")
    replies = pending_replies.where(col("replied_at") < timestamp_literal(run.as_of))
    tracker_items = read_table(spark, folders.inbox, "tracker_items")
    with scratch_scope(spark):
        if advisor is not None:
            activity = SessionActivity.open(
                spark, folders.store, AnalysisWindow(run.as_of)
            )
            catalog = skill_catalog(open_skill_files(spark, folders.skill_library))
            replies = replies.unionByName(
                query_advisor(advisor, activity, catalog, run.report_path)
            )
        return file_proposals(
            replies, tracker_items, f"{folders.output}/filing", style
        ).created
