"""Customer identity resolution: ids linked through shared e-mail addresses, transitively.

Ids and normalised e-mails form a bipartite graph, written once. Every e-mail
links each of its ids to the smallest of them, so an e-mail shared by many ids
costs one edge per id, and the connected components of those edges are the
persons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petledger.functions.casts import typed_column
from petledger.functions.text import normal_form
from petledger.operators.components import connected_components
from petledger.plans.jobs import raw_feed
from petledger.session import Scratch


def linked_ids(pairs: DataFrame) -> DataFrame:
    """(node, component): ids that share an e-mail with another, and the smallest id reachable.

    ``pairs`` are distinct (customer_id, email) rows read from files, so that a
    join partition holding one very common e-mail can be split.
    """
    scratch = Scratch(pairs.sparkSession)
    first = scratch.write(
        pairs.groupBy("email").agg(F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("ids")).filter("ids > 1"),
        "email-first-ids",
    )
    people = connected_components(pairs.join(first, "email"), "customer_id", "first_id")
    scratch.drop(first)
    return people


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id: its person (the smallest id linked to it) and the person's id count."""
    scratch = Scratch(spark)
    seen = raw_feed(spark, folder).select(
        typed_column("sale_customer_id").alias("customer_id"),
        normal_form(F.col("customer_email")).alias("email"),
    )
    pairs = scratch.write(seen.filter("customer_id is not null").distinct(), "customer-emails")
    people = linked_ids(pairs.filter("email <> ''"))
    ids = pairs.select("customer_id").distinct()
    persons = scratch.write(
        ids.join(people, ids["customer_id"] == people["node"], "left").select(
            "customer_id", F.coalesce("component", "customer_id").alias("person_id")
        ),
        "persons",
    )
    sizes = scratch.write(persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids_in_person")), "person-sizes")
    scratch.drop(pairs)
    return persons.join(sizes, "person_id").select("customer_id", "person_id", "ids_in_person")
