"""Queries on the skill library and its installations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from skillsift.analysis.skill_use import find_deprecation_candidates
from skillsift.library import installs
from skillsift.library.catalog import resolve_names
from skillsift.library.front_matter import check_front_matter
from skillsift.plans import upkeep
from skillsift.proposals.replies import valid_proposals
from skillsift.queries import inputs
from skillsift.queries.inputs import DEFAULT_AS_OF
from skillsift.sources.tables import read_table


def skill_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skill definitions found in the library's files."""
    return inputs.load_catalog(spark, data_dir).drop("modified_at")


def catalog_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every skill name and alias to its definition file."""
    return resolve_names(inputs.load_catalog(spark, data_dir))


def skill_front_matter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the front matter of library skills and proposed drafts for a name and description."""
    skills = inputs.load_catalog(spark, data_dir).select(
        lit("library").alias("origin"), col("file_path").alias("source_id"), "content"
    )
    drafts = (
        valid_proposals(inputs.load_parsed_replies(spark, data_dir))
        .where(col("suggested_content") != "")
        .select(
            lit("proposal"),
            concat_ws(":", "reply_id", "proposal_no"),
            "suggested_content",
        )
    )
    return check_front_matter(skills.union(drafts))


def effective_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills available in each checkout."""
    checkouts = read_table(spark, data_dir, "project_checkouts")
    return installs.effective_skills(checkouts, inputs.load_catalog(spark, data_dir))


def registration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each installed skill is in the library, and list skills with no installs."""
    installed = read_table(spark, data_dir, "installed_skills")
    return installs.registration_status(installed, inputs.load_catalog(spark, data_dir))


def checkout_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each checkout's synced skills, unregistered skills and latest activity."""
    installed = read_table(spark, data_dir, "installed_skills")
    return installs.checkout_status(
        read_table(spark, data_dir, "project_checkouts"),
        installs.classify_links(installed, inputs.load_catalog(spark, data_dir)),
        read_table(spark, data_dir, "log_files"),
        read_table(spark, data_dir, "agent_sessions"),
    )


def sync_skill_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the links to create, keep, repair or remove across all machines.

    Also writes the post-sync listing.
    """
    actions, _ = upkeep.sync_links(
        read_table(spark, data_dir, "project_checkouts"),
        read_table(spark, data_dir, "installed_skills"),
        inputs.load_catalog(spark, data_dir),
        inputs.resolve_output_folder(spark, output),
    )
    return actions


def unregistered_skills_in_use(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Find skills that are in use but missing from the library."""
    return installs.find_unregistered_skills_in_use(
        inputs.activity(spark, data_dir, as_of),
        inputs.load_catalog(spark, data_dir),
        read_table(spark, data_dir, "installed_skills"),
    )


def namespace_adoption(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare the namespaces declared by checkouts with those they actually use."""
    return installs.namespace_adoption(
        inputs.activity(spark, data_dir, as_of),
        inputs.load_catalog(spark, data_dir),
        read_table(spark, data_dir, "project_checkouts"),
    )


def retirement_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count the links and machines that would be affected by deleting each unused skill."""
    catalog = inputs.load_catalog(spark, data_dir)
    return installs.retirement_impact(
        find_deprecation_candidates(inputs.activity(spark, data_dir, as_of), catalog),
        installs.classify_links(
            read_table(spark, data_dir, "installed_skills"), catalog
        ),
    )
