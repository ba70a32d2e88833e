"""User accounts that probably belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthmart.operators.components import connected_groups
from hearthmart.sources.tables import SourceTables


def linked_accounts(users: DataFrame) -> DataFrame:
    """Users that share a tax id, phone or e-mail with others, directly or through a chain, with their group's size.

    Only the digits of tax ids and phones count; e-mails are compared without case and outer white
    space. Missing and empty values link nobody.
    """
    digits = {kind: F.regexp_replace(kind, "[^0-9]", "") for kind in ("tax_id", "phone")}
    values = digits | {"email": F.lower(F.regexp_replace("email", r"^\s+|\s+$", ""))}
    each = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), v.alias("text")) for kind, v in values.items())))
    known = users.select("user_id", each.alias("value")).where("value.text <> ''")
    common = known.groupBy("value").agg(F.min("user_id").alias("a"), F.max("user_id").alias("b")).where("a < b")
    groups = connected_groups(known.join(common.select("value"), "value", "left_semi"), "user_id", "value")
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "group").select("user_id", F.col("group").alias("group_id"), "accounts")


def linked_accounts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked accounts among all users of the sources in ``source_dir``."""
    return linked_accounts(SourceTables(spark, source_dir).app_users)
