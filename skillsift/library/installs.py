"""Reconcile the desired and installed skills of each checkout.

An install location is a (machine, project) pair; a null project is the machine-wide skill folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_union,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    instr,
    left,
    length,
    lit,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from skillsift.analysis.activity import SessionActivity
from skillsift.library.catalog import (
    DEFINITION_FILE,
    MANAGEMENT_SKILL,
    explode_skill_aliases,
)
from skillsift.operators.ranking import first_per_group
from skillsift.operators.staging import stage

# A link points into the library if its target contains this marker, followed by the skill's folder.
LIBRARY_MARKER = "/skill-library/"

CHECKOUT_KEY = ["machine", "project"]
SYNC_ACTIONS = ("create", "keep", "relink", "remove", "conflict")

# Sentinel for global skills in a list of namespaces. Real namespace names can't contain a slash.
_GLOBAL_SOURCE = "/"


def effective_skills(checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each checkout's skills: the global ones plus those in its declared namespaces."""
    return _resolve_checkout_skills(
        checkouts.select(*CHECKOUT_KEY, _source_namespaces(with_global=True)), catalog
    )


def classify_links(installed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each installed skill as 'registered', 'dangling' or 'unregistered'."""
    linked_file = concat(_linked_folder(), lit(DEFINITION_FILE))
    status = (
        when(col("file_path").isNotNull(), "registered")
        .when(col("linked_file").isNotNull(), "dangling")
        .otherwise("unregistered")
    )
    return (
        installed.withColumn("linked_file", linked_file)
        .join(catalog, col("linked_file") == col("file_path"), "left")
        .select(
            *CHECKOUT_KEY, "skill_name", "file_path", "scope", status.alias("status")
        )
    )


def registration_status(installed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the output of `classify_links` plus a 'not_installed' row for each unlinked skill."""
    links = classify_links(installed, catalog)
    unlinked = catalog.join(
        links.select("file_path").distinct(), "file_path", "left_anti"
    ).select(
        col("full_name").alias("skill_name"),
        "file_path",
        "scope",
        lit("not_installed").alias("status"),
    )
    return links.unionByName(unlinked, allowMissingColumns=True)


def plan_sync(
    checkouts: DataFrame, installed: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the `action`, `wanted_folder` and current `link_target` per location and skill name.

    The action is 'create', 'keep', 'relink', 'remove' or, if a desired name is taken by something
    other than a library link, 'conflict'. It is null for entries the library doesn't manage.
    """
    machines = checkouts.select("machine").union(installed.select("machine")).distinct()
    locations = checkouts.select(
        *CHECKOUT_KEY, _source_namespaces(with_global=False)
    ).union(machines.select("machine", lit(None), array(lit(_GLOBAL_SOURCE))))
    linkable_skills = catalog.where(
        col("file_path").rlike(f"(?s)/.*{DEFINITION_FILE}\\z")
    )
    folder = left("file_path", length("file_path") - len(DEFINITION_FILE))
    desired_state = _resolve_checkout_skills(locations, linkable_skills).select(
        _install_key(), folder.alias("wanted_folder")
    )
    current_state = installed.select(
        _install_key(), "link_target", lit(True).alias("is_installed")
    )

    wanted_folder = col("wanted_folder")
    linked_folder = col("linked_folder")
    action = (
        when(wanted_folder.isNull(), when(linked_folder.isNotNull(), "remove"))
        .when(col("is_installed").isNull(), "create")
        .when(linked_folder.isNull(), "conflict")
        .when(linked_folder == wanted_folder, "keep")
        .otherwise("relink")
    )
    return (
        desired_state.join(current_state, "slot", "full")
        .withColumn("linked_folder", _linked_folder())
        .select("slot.*", action.alias("action"), "wanted_folder", "link_target")
    )


def simulate_sync(plan: DataFrame, library_home: str) -> DataFrame:
    """Return the skills that would be installed after applying a plan from `plan_sync`.

    New links point into the library under `library_home`; relinked ones keep their library root.
    """
    action = col("action")
    home = coalesce(
        substring_index("link_target", LIBRARY_MARKER, 1), lit(library_home)
    )
    new_target = concat(home, lit(LIBRARY_MARKER), "wanted_folder")
    target = when(action.isin("create", "relink"), new_target).otherwise(
        col("link_target")
    )
    return plan.where(~action.eqNullSafe("remove")).select(
        *CHECKOUT_KEY, "skill_name", target.alias("link_target")
    )


def checkout_status(
    checkouts: DataFrame, links: DataFrame, log_files: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each checkout's link counts by status, and its latest session and machine log times.

    `links` is the output of `classify_links`.
    """

    def count_by_status(df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        statuses = ("registered", "unregistered", "dangling")
        return df.groupBy(*keys).agg(
            *(
                count_if(col("status") == name).alias(f"{prefix}_{name}")
                for name in statuses
            )
        )

    is_machine_wide = col("project").isNull()
    last_logs = log_files.groupBy("machine").agg(
        F.max("received_at").alias("last_log_at")
    )
    last_sessions = sessions.groupBy(*CHECKOUT_KEY).agg(
        F.max("started_at").alias("last_session_at")
    )
    shared_counts = count_by_status(links.where(is_machine_wide), ["machine"], "shared")
    return (
        checkouts.join(
            count_by_status(links.where(~is_machine_wide), CHECKOUT_KEY, "own"),
            CHECKOUT_KEY,
            "left",
        )
        .join(last_sessions, CHECKOUT_KEY, "left")
        .join(
            stage(shared_counts.join(last_logs, "machine", "full")), "machine", "left"
        )
        .fillna(0)
        .select(
            *CHECKOUT_KEY,
            col("shared_registered").alias("global_skills"),
            col("own_registered").alias("project_skills"),
            (col("shared_unregistered") + col("own_unregistered")).alias(
                "unregistered_skills"
            ),
            (col("shared_dangling") + col("own_dangling")).alias("dangling_links"),
            "last_log_at",
            "last_session_at",
        )
    )


def find_unregistered_skills_in_use(
    activity: SessionActivity, catalog: DataFrame, installed: DataFrame
) -> DataFrame:
    """Return recently invoked skills missing from the catalog, with usage and install counts."""
    unregistered_usage = (
        activity.skill_uses.where(col("skill_name") != MANAGEMENT_SKILL)
        .join(explode_skill_aliases(catalog), "skill_name", "left_anti")
        .groupBy("skill_name")
        .agg(
            count("*").alias("session_count"),
            F.sum("invocation_count").alias("total_invocations"),
            count_distinct("machine").alias("machine_count"),
            F.max("started_at").alias("last_used_at"),
        )
    )
    install_counts = installed.groupBy("skill_name").agg(
        count_distinct("machine").alias("installed_machines")
    )
    return unregistered_usage.join(install_counts, "skill_name", "left").fillna(
        {"installed_machines": 0}
    )


def namespace_adoption(
    activity: SessionActivity, catalog: DataFrame, checkouts: DataFrame
) -> DataFrame:
    """Count the checkouts that declare each namespace, use it, or do both."""
    namespaced_skills = catalog.where(col("namespace").isNotNull())
    declared_namespaces = checkouts.select(
        *CHECKOUT_KEY,
        explode(array_compact("namespaces")).alias("namespace"),
        lit(False).alias("use"),
    )
    used_namespaces = (
        activity.skill_uses.join(
            namespaced_skills, col("skill_name") == col("full_name")
        )
        .select(*CHECKOUT_KEY, "namespace", lit(True))
        .distinct()
        .join(checkouts.select(*CHECKOUT_KEY), CHECKOUT_KEY)
    )
    is_used = col("used")
    is_declared = col("declared")
    adoption = (
        declared_namespaces.union(used_namespaces)
        .groupBy(*CHECKOUT_KEY, "namespace")
        .agg(bool_or("use").alias("used"), bool_or(~col("use")).alias("declared"))
        .groupBy("namespace")
        .agg(
            count_if(is_declared & is_used).alias("declared_and_used"),
            count_if(~is_used).alias("declared_only"),
            count_if(~is_declared).alias("used_only"),
        )
    )
    skill_counts = namespaced_skills.groupBy("namespace").agg(
        count("*").alias("skill_count")
    )
    return skill_counts.join(adoption, "namespace", "full").fillna(0)


def retirement_impact(candidates: DataFrame, links: DataFrame) -> DataFrame:
    """Count the links and machines that reference each deprecation candidate.

    `links` is the output of `classify_links`.
    """
    links_by_file = links.where(col("file_path").isNotNull()).groupBy("file_path")
    impact = links_by_file.agg(
        count("*").alias("link_count"), count_distinct("machine").alias("machine_count")
    )
    return (
        candidates.select("file_path", "full_name", "verdict")
        .join(impact, "file_path", "left")
        .fillna(0)
    )


def _source_namespaces(with_global: bool) -> Column:
    """Return the sorted, distinct namespaces that provide a checkout's skills."""
    declared_namespaces = coalesce(array_compact("namespaces"), array())
    set_op = array_union if with_global else array_except
    return sort_array(set_op(declared_namespaces, array(lit(_GLOBAL_SOURCE)))).alias(
        "sources"
    )


def _resolve_checkout_skills(locations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Select one skill per full name from each location's `sources`, keeping the smallest path.

    Deduplication runs once per distinct list of sources, so the large result is never shuffled.
    """
    available_skills = catalog.select(
        coalesce("namespace", lit(_GLOBAL_SOURCE)).alias("source"),
        col("full_name").alias("skill_name"),
        "scope",
        "namespace",
        "file_path",
    )
    exploded_sources = (
        locations.select("sources").distinct().withColumn("source", explode("sources"))
    )
    resolved_skills = first_per_group(
        exploded_sources.join(available_skills, "source"),
        ["sources", "skill_name"],
        ["file_path"],
    )
    return locations.join(resolved_skills, "sources").drop("sources", "source")


def _linked_folder() -> Column:
    """Return the library folder that `link_target` points to, or null for non-library targets."""
    marker_pos = instr("link_target", LIBRARY_MARKER)
    return when(marker_pos > 0, substr("link_target", marker_pos + len(LIBRARY_MARKER)))


def _install_key() -> Column:
    """Build a join key from location and skill name, as a struct so null projects compare equal."""
    return struct(*CHECKOUT_KEY, "skill_name").alias("slot")
