"""Reports on linked accounts, which one caller could use to evade the rate limit."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    substr,
    trim,
)

from callgauge.functions.text import ascii_lower
from callgauge.operators.distances import find_nearest_sources
from callgauge.operators.graph import find_connected_components
from callgauge.operators.lookup import Lookup
from callgauge.operators.overlap import find_overlaps
from callgauge.operators.rates import DEFAULT_RULE, RateRule, count_calls_per_window
from callgauge.operators.user_rows import parse_valid_user_rows
from callgauge.operators.users import get_valid_users
from callgauge.operators.verdicts import get_latest_verdicts
from callgauge.sources.datasets import read_table
from callgauge.sources.scratch import materialize

# Node ID prefixes that distinguish accounts from email addresses in the bipartite graph.
_ACCOUNT, _ADDRESS = "u:", "e:"


def get_user_emails(store: DataFrame, lines: DataFrame, calls: DataFrame) -> DataFrame:
    """Return distinct ``user_id``, normalised ``email`` pairs from the store, files and calls."""
    call_emails = calls.select("user_id", "user_email").distinct()
    sources = get_valid_users(store), parse_valid_user_rows(lines), call_emails
    email = ascii_lower(trim("user_email")).alias("email")
    email_dfs = (
        source.filter(col("user_email").contains("@")).select("user_id", email)
        for source in sources
    )
    return materialize(reduce(DataFrame.union, email_dfs).distinct(), "email-uses")


def find_shared_emails(user_emails: DataFrame) -> DataFrame:
    """Keep rows whose email is shared by several accounts; add the lowest ID as ``first_user``."""
    shared_emails = (
        user_emails.groupBy("email")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
    )
    return Lookup(shared_emails, "email").attach(user_emails, "inner")


def group_linked_accounts(user_emails: DataFrame) -> DataFrame:
    """Group accounts into connected components linked by shared email addresses."""
    # Linking each account to an email's first user gives the same components as linking all pairs.
    edges = (
        find_shared_emails(user_emails).select("user_id", "first_user").toDF("a", "b")
    )
    return find_connected_components(edges).withColumnRenamed("node", "user_id")


def aggregate_group_traffic(
    calls: DataFrame, groups: DataFrame, rule: RateRule = DEFAULT_RULE
) -> DataFrame:
    """Aggregate calls and alerts per group of linked accounts, treating each as a single caller.

    ``hidden_alerts`` counts the windows in which the group exceeded the limit but no member did.
    """
    group_exceeds_limit = rule.exceeded_by("calls")
    return (
        count_calls_per_window(calls, rule)
        .join(groups, "user_id")
        .groupBy("group_id", "group_size", "window_start")
        .agg(
            F.sum("request_count").alias("calls"),
            bool_or(rule.exceeded_by()).alias("seen"),
        )
        .groupBy("group_id", "group_size")
        .agg(
            F.sum("calls").alias("call_count"),
            F.max("calls").alias("peak_count"),
            count_if(group_exceeds_limit).alias("alert_count"),
            count_if(group_exceeds_limit & ~col("seen")).alias("hidden_alerts"),
        )
    )


def compute_distances_to_abusers(
    user_emails: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return confirmed abusers and linked accounts, with the hop count to the nearest abuser."""
    # One hop is two edges: account -> email address -> account.
    account_node = concat(lit(_ACCOUNT), "user_id")
    email_node = concat(lit(_ADDRESS), "email")
    edges = find_shared_emails(user_emails).select(
        account_node.alias("a"), email_node.alias("b")
    )
    abusers = get_latest_verdicts(reviews).filter("abusive")
    id_start = lit(len(_ACCOUNT) + 1)
    return (
        find_nearest_sources(edges, abusers.select(account_node.alias("node")))
        .filter(col("node").startswith(_ACCOUNT))
        .select(
            substr("node", id_start).alias("user_id"),
            (col("distance") / 2).cast("int").alias("distance"),
            substr("source", id_start).alias("source_id"),
        )
    )


def find_flooding_groups(
    calls: DataFrame, rule: RateRule = DEFAULT_RULE, min_targets: int = 2
) -> DataFrame:
    """Find groups of accounts that repeatedly flooded the same path in the same window."""
    floods = (
        calls.groupBy("user_id", "api_path", rule.window_start("called_at"))
        .agg(count_distinct("call_id").alias("request_count"))
        .filter(rule.exceeded_by())
        .select("user_id", struct("api_path", "window_start"))
        .toDF("member", "item")
    )
    overlaps = find_overlaps(materialize(floods, "floods"), min_targets)
    groups = find_connected_components(overlaps.edges).withColumnRenamed(
        "node", "user_id"
    )
    return groups.join(
        overlaps.partners.withColumnRenamed("member", "user_id"), "user_id"
    )


def _read_user_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = "user_store", "user_file_lines", "call_history"
    return get_user_emails(*(read_table(spark, data_dir, table) for table in tables))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts linked by shared emails in the store, the user files or the archive."""
    return group_linked_accounts(_read_user_emails(spark, data_dir))


def linked_group_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the alerts that each group of linked accounts would have raised as a single caller."""
    calls = read_table(spark, data_dir, "call_history")
    return aggregate_group_traffic(calls, linked_accounts(spark, data_dir))


def abuse_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accounts linked to confirmed abusers through shared emails, for moderator review."""
    reviews = read_table(spark, data_dir, "abuse_reviews")
    return compute_distances_to_abusers(_read_user_emails(spark, data_dir), reviews)


def coordinated_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of accounts that flooded the same path in the same window at least twice."""
    return find_flooding_groups(read_table(spark, data_dir, "call_history"))
