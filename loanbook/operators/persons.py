"""Borrowers who are registered under more than one customer number.

Two records belong to one person when their id cards are equal, or their names
and birth dates; such matches carry over from record to record. A record is
linked only to the lowest customer number with the same card or name, so a card
shared by many records gives one link each, not one per pair.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loanbook.functions.codes import code, open_flag
from loanbook.operators.components import connected_components
from loanbook.sources.book import LoanBook


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names in composed Unicode form and lower case, words parted by one space; blank ones NULL.

    Python does this because Spark has no function for Unicode normal forms.
    """
    return names.map(lambda name: " ".join(unicodedata.normalize("NFC", name).lower().split()) or None,
                     na_action="ignore")


def same_person(borrowers: DataFrame) -> DataFrame:
    """``customer_id, person_id``: the lowest customer number of each borrower's person."""
    card, name = code("id_card"), plain_name("full_name")
    keys = [(borrowers.where(F.trim("id_card") != ""), [card.alias("card")]),
            (borrowers.where(F.col("dob").isNotNull()).withColumn("name", name).where(F.col("name").isNotNull()),
             [F.col("name"), F.col("dob")])]
    links = []
    for rows, key in keys:
        held = rows.select("customer_id", F.struct(*key).alias("key"))
        first = held.groupBy("key").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n"))
        links.append(held.join(first.where("n > 1"), "key").select(
            F.col("customer_id").alias("a"), F.col("first").alias("b")))
    labels = connected_components(links[0].unionByName(links[1]))
    return borrowers.select("customer_id").join(
        labels.withColumnRenamed("node", "customer_id"), "customer_id", "left") \
        .select("customer_id", F.coalesce("label", "customer_id").alias("person_id"))


def single_borrower_exposure(book: LoanBook) -> DataFrame:
    """Per borrower: the person, how many records the person has, and their open principal in all."""
    persons = same_person(book.borrowers)
    owed = book.loans.where(open_flag("status")).groupBy("customer_id").agg(F.sum("loan_amount").alias("owed"))
    totals = persons.join(owed, "customer_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("owed"), F.lit(0)).cast("decimal(38,2)").alias("open_principal"))
    return persons.join(totals, "person_id").select("customer_id", "person_id", "customers", "open_principal")
