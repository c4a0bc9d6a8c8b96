"""Keep one mailing list per contact group: which addresses to add and which to remove."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncweave.operators.capture import primary_emails
from syncweave.operators.matching import live_people

NEW_DOMAIN = "example.org"


def _address(c: str):
    text = F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))
    return F.when(text != "", text).alias("address")


def lists_of_groups(recipients: DataFrame, group_members: DataFrame) -> DataFrame:
    """(group_id, domain, list): the lists that exist belong to groups 1, 2, ... in the order of domain
    and name; every other group gets a new list of its own.  Lists and groups without members are
    left out.  The lists, one row each, are numbered in one task.
    """
    order = Window.orderBy("domain", "list_name")
    known = recipients.select("domain", "list_name").distinct().select(
        F.row_number().over(order).cast("long").alias("group_id"), "domain", F.col("list_name").alias("list")
    )
    named = group_members.select("group_id").distinct().join(known, "group_id", "left")
    new = F.concat(F.lit("group-"), F.col("group_id").cast("string"))
    return named.select("group_id", F.coalesce("domain", F.lit(NEW_DOMAIN)).alias("domain"), F.coalesce("list", new).alias("list"))


def list_changes(
    contacts: DataFrame, emails: DataFrame, group_members: DataFrame, recipients: DataFrame, lists: DataFrame
) -> DataFrame:
    """(group_id, domain, list, address, op): 'add' for members' primary emails that a list lacks, 'remove' for what else is on it.

    ``recipients`` is (domain, list_name, recipient).  Addresses are trimmed, in lower case, and
    count once per list.  Only live Individuals count as members.
    """
    people = live_people(contacts).select("contact_id")
    primary = primary_emails(emails).join(people, "contact_id", "left_semi").select("contact_id", _address("email")).where("address IS NOT NULL")
    wanted = group_members.select("group_id", "contact_id").distinct().join(primary, "contact_id").join(lists, "group_id")
    wanted = wanted.select("group_id", "domain", "list", "address", F.lit(1).alias("side"))
    on_list = recipients.select("domain", F.col("list_name").alias("list"), _address("recipient")).where("address IS NOT NULL")
    on_list = on_list.join(lists, ["domain", "list"]).select("group_id", "domain", "list", "address", F.lit(2).alias("side"))
    sides = wanted.unionByName(on_list).groupBy("group_id", "domain", "list", "address").agg(F.min("side").alias("low"), F.max("side").alias("high"))
    return sides.where("low = high").select("group_id", "domain", "list", "address", F.when(F.col("low") == 1, "add").otherwise("remove").alias("op"))


def next_recipients(recipients: DataFrame, changes: DataFrame) -> DataFrame:
    """The recipients of every list after the changes; changed lists hold trimmed addresses in lower case."""
    kept = recipients.select("domain", "list_name", _address("recipient")).where("address IS NOT NULL").distinct()
    named = changes.select("domain", F.col("list").alias("list_name"), "address", "op")
    kept = kept.join(named.where("op = 'remove'"), ["domain", "list_name", "address"], "left_anti")
    return kept.unionByName(named.where("op = 'add'").drop("op")).withColumnRenamed("address", "recipient")
