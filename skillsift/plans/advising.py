"""Jobs that generate proposals, using rules or a language model.

If there are too few recent sessions, they generate no proposals and send no model requests.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.analysis.overview import MIN_SUFFICIENT_SESSIONS
from skillsift.functions.instants import timestamp_literal
from skillsift.functions.json_values import json_object, with_json_value
from skillsift.learning.meaning import OpeningRequests
from skillsift.library import instructions
from skillsift.operators.staging import stage, stage_with_count, stage_with_metrics
from skillsift.plans.reporting import write_analysis
from skillsift.proposals import by_meaning, requests
from skillsift.proposals.drafting import draft_skills
from skillsift.proposals.language_model import LanguageModel, query_model
from skillsift.proposals.replies import (
    PROPOSAL_KEYS,
    parse_replies,
    read_proposals,
    valid_proposals,
)
from skillsift.proposals.requests import REQUEST_KEY, REQUEST_SCHEMA
from skillsift.proposals.rules import PROPOSAL_SCHEMA, derive_proposals, new_skills
from skillsift.session import run_in_parallel, scratch_path, scratch_scope
from skillsift.sources.filesystem import FileSystem
from skillsift.sources.store import TableStore
from skillsift.sources.tables import empty_dataframe, table_path, write_table

log = logging.getLogger(__name__)

PROPOSALS_PER_DOCUMENT = 200


@dataclass(frozen=True)
class Advisor:
    """A language model, the target repository for its proposals, and whether to file them as PRs."""

    model: LanguageModel
    repo_url: str = ""
    auto_mode: bool = False


def propose_by_rules(
    activity: SessionActivity,
    catalog: DataFrame,
    output_folder: str,
    checkouts: DataFrame | None = None,
) -> DataFrame:
    """Write proposals of all five types to a folder of `{summary, proposals}` replies.

    Returns the proposals. Without `checkouts`, every new skill gets global scope.
    """
    spark = catalog.sparkSession
    if checkouts is None:
        checkouts = empty_dataframe(
            spark, "machine string, project string, namespaces array<string>"
        )
    has_enough_sessions, summary = _check_session_coverage(activity)
    proposals = empty_dataframe(spark, PROPOSAL_SCHEMA)
    if has_enough_sessions:
        proposals = derive_proposals(activity, catalog, checkouts)
    return _write_replies(proposals, summary, output_folder)


def propose_new_skills(
    activity: SessionActivity,
    catalog: DataFrame,
    checkouts: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Write skill drafts as replies to the `proposals` folder and return the drafts.

    Groups excluded as stock replies are written to the `stock_replies` table.
    """
    has_enough_sessions, summary = _check_session_coverage(activity)
    is_stock_reply = col("is_stock_reply")
    groups = draft_skills(activity, catalog, checkouts).where(lit(has_enough_sessions))
    groups, metrics = stage_with_metrics(groups, stock=count_if(is_stock_reply))
    stock_replies = groups.where(is_stock_reply).select(
        "group_id", "group_sessions", "typical_request"
    )
    write_table(stock_replies, table_path(output_folder, "stock_replies"))
    log.info("Left out %d groups of stock replies", metrics["stock"])
    _write_replies(
        new_skills(groups.where(~is_stock_reply)), summary, f"{output_folder}/proposals"
    )
    return groups.where(~is_stock_reply)


def propose_by_meaning(
    activity: SessionActivity,
    catalog: DataFrame,
    checkouts: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Write replies to the `proposals` folder, with a draft for each cluster no skill covers.

    Returns all session clusters, including those without a proposal.
    """
    has_enough_sessions, summary = _check_session_coverage(activity)
    members = by_meaning.cluster_sessions(OpeningRequests(activity))
    drafts = stage(
        by_meaning.draft_cluster_skills(
            members.where(lit(has_enough_sessions)), catalog, checkouts
        )
    )
    _write_replies(
        by_meaning.build_cluster_proposals(drafts),
        summary,
        f"{output_folder}/proposals",
    )
    return by_meaning.summarize_clusters(members, drafts)


def write_requests(
    activity: SessionActivity, catalog: DataFrame, output_root: str
) -> DataFrame:
    """Build and store the period's model requests if not already stored, and return them."""
    schemas = {"requests": f"as_of timestamp, days int, {REQUEST_SCHEMA}"}
    store = TableStore(catalog.sparkSession, output_root, schemas)
    period_cols = {
        "as_of": timestamp_literal(activity.period.as_of),
        "days": lit(activity.period.days),
    }
    matches_period = (col("as_of") == period_cols["as_of"]) & (
        col("days") == period_cols["days"]
    )
    txn = store.begin()
    if txn.read("requests").where(matches_period).isEmpty():
        with scratch_scope(store.spark):
            written = txn.append(
                "requests",
                build_model_requests(activity, catalog).withColumns(period_cols),
            )
        if written.row_count:
            txn.commit(job="requests", requests=written.row_count)
    return store.read("requests").where(matches_period).drop(*period_cols)


def build_model_requests(
    activity: SessionActivity, catalog: DataFrame, report_path: str | None = None
) -> DataFrame:
    """Build the overview, project and skill requests.

    The analysis report is read from `report_path` if given, and generated otherwise.
    """
    spark = catalog.sparkSession
    if not _check_session_coverage(activity)[0]:
        return empty_dataframe(spark, REQUEST_SCHEMA)

    def build_overview() -> DataFrame:
        path = report_path or scratch_path(spark, "analysis")
        if report_path is None:
            write_analysis(activity, catalog, path)
        return requests.build_overview_request(spark.read.text(path, wholetext=True))

    builders: dict[str, Callable[[], DataFrame]] = {
        "overview": build_overview,
        "project": partial(requests.project_requests, activity),
        "skill": partial(requests.skill_requests, activity, catalog),
    }
    return reduce(DataFrame.union, run_in_parallel(spark, builders).values())


def query_advisor(
    advisor: Advisor,
    activity: SessionActivity,
    catalog: DataFrame,
    report_path: str | None = None,
) -> DataFrame:
    """Send all requests to the advisor's model and return rows in the `model_replies` schema."""
    model_requests = build_model_requests(activity, catalog, report_path)
    return _fetch_replies(advisor, model_requests, activity).drop(*REQUEST_KEY)


def review_instructions(
    activity: SessionActivity, catalog: DataFrame, model: LanguageModel | None = None
) -> DataFrame:
    """Find vague, repeated and missing steps in long-running skills.

    If `model` is given, its suggestions are added as 'model_advice' findings.
    """
    skills = instructions.select_skills_for_review(activity, catalog)
    findings = instructions.find_unclear_steps(skills).union(
        instructions.find_missing_steps(skills, activity)
    )
    if model is None:
        return findings
    matches_skill = col("skill_name") == col("subject")
    model_requests = requests.skill_requests(activity, catalog).join(
        skills, matches_skill, "left_semi"
    )
    replies = _fetch_replies(Advisor(model), model_requests, activity)
    proposals = valid_proposals(parse_replies(replies))
    advice = proposals.join(replies.select("reply_id", "subject"), "reply_id").join(
        skills, matches_skill
    )
    text = concat_ws(": ", "title", "description")
    return findings.union(
        instructions.build_findings(advice, "model_advice", text, col("evidence"))
    )


def _check_session_coverage(activity: SessionActivity) -> tuple[bool, str]:
    """Return whether there are enough recent sessions, along with a summary message."""
    session_count = activity.sessions.count()
    coverage = f"{session_count} sessions of {activity.period.label}"
    if session_count >= MIN_SUFFICIENT_SESSIONS:
        return True, f"Derived from {coverage}."
    log.warning("Too little data to propose anything: %s.", coverage)
    return False, f"Too little data to propose anything: {coverage}."


def _write_replies(proposals: DataFrame, summary: str, folder: str) -> DataFrame:
    """Write JSON replies from the executors, one per file of about `PROPOSALS_PER_DOCUMENT` items."""
    proposal_json = json_object(
        *(col(name).alias(key) for name, key in PROPOSAL_KEYS.items())
    )
    proposals, count = stage_with_count(proposals.withColumn("item", proposal_json))
    parsed = read_proposals(
        with_json_value(proposals.select("item"), "item", "proposal")
    )
    if invalid := parsed.where(col("problem").isNotNull()).take(1):
        raise ValueError(f"The filing job would reject this proposal: {invalid[0]}")

    json_prefix = f'{{"summary": {json.dumps(summary)}, "proposals": ['
    if count:
        shard = pmod(xxhash64("item"), lit(math.ceil(count / PROPOSALS_PER_DOCUMENT)))
        items = array_join(sort_array(collect_list("item")), ",")
        document = concat(lit(json_prefix), items, lit("]}")).alias("document")
        documents = proposals.groupBy(shard).agg(document).select("document")
        documents.write.option("maxRecordsPerFile", 1).text(folder)
    else:
        FileSystem(proposals.sparkSession, folder).create_text(
            f"{folder}/empty.json", json_prefix + "]}"
        )
    return proposals.drop("item")


def _fetch_replies(
    advisor: Advisor, model_requests: DataFrame, activity: SessionActivity
) -> DataFrame:
    """Query the model. Reply ids derive from the period and request, so filing is idempotent."""
    as_of = timestamp_literal(activity.period.as_of)
    prompt = concat_ws("\n\n", "instructions", "input").alias("prompt")
    return query_model(
        model_requests.select(*REQUEST_KEY, prompt), advisor.model
    ).withColumns(
        {
            "reply_id": xxhash64(as_of, *REQUEST_KEY),
            "repo_url": lit(advisor.repo_url),
            "auto_mode": lit(advisor.auto_mode).cast("string"),
            "replied_at": as_of,
        }
    )
