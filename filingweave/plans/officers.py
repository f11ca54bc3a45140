"""Officers' announced terms of office: turnover, dated graph edges and personal details.

A term may be announced again, for example once its end is known. Of the records that
agree in company, name, title and start, the latest announcement counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingweave.functions.identity import scoped_id
from filingweave.operators.dedupe import dedupe

OFFICE_RELATIONS = ("person_chairmanof_company", "person_executiveof_company", "person_managerof_company")


def latest_terms(records: DataFrame) -> DataFrame:
    """One row per term, as last announced."""
    columns = records.select("record_id", "gpdm", "name", "title", "startdate", "enddate", "announced_at")
    return dedupe(columns, ["gpdm", "name", "title", "startdate"],
                  [F.col("announced_at").desc(), F.col("record_id").desc()])


def officer_turnover(records: DataFrame, first: int = 2005, last: int = 2020) -> DataFrame:
    """People in office at each year's end per company, and how many joined and left since the year before.

    Each term becomes the year ends that it covers, and each of these counts for its own
    year and, as the state a year earlier, for the next; so no year is joined with another.
    """
    ends_on_last_day = (F.month("enddate") == 12) & (F.dayofmonth("enddate") == 31)
    start = F.greatest(F.year("startdate"), F.lit(first - 1))
    end = F.least(F.coalesce(F.year("enddate") - F.when(ends_on_last_day, 0).otherwise(1), F.lit(last)), F.lit(last))
    years = latest_terms(records).filter(F.col("startdate").isNotNull() & (start <= end)).select(
        "gpdm", "name", F.explode(F.sequence(start, end)).alias("served"))
    states = years.select("gpdm", "name", F.inline(F.array(
        F.struct(F.col("served").alias("year"), F.lit(True).alias("now")),
        F.struct((F.col("served") + 1).alias("year"), F.lit(False).alias("now")))))
    people = states.filter(F.col("year").between(first, last)).groupBy("gpdm", "year", "name").agg(
        F.bool_or("now").alias("now"), F.bool_or(~F.col("now")).alias("before"))
    return people.groupBy("gpdm", "year").agg(
        F.count_if("now").alias("serving"), F.count_if(F.col("now") & ~F.col("before")).alias("joined"),
        F.count_if(~F.col("now")).alias("departed"))


def dated_officer_edges(edges: DataFrame, records: DataFrame) -> DataFrame:
    """Stored officer edges with the first start and last end of their terms.

    The end stays open while any of the terms does. An edge without announced terms
    keeps its own dates.
    """
    terms = latest_terms(records).groupBy(scoped_id(F.col("gpdm"), F.col("name")).alias("startnode"), "title").agg(
        F.min("startdate").cast("string").alias("_start"),
        F.when(F.every(F.col("enddate").isNotNull()), F.max("enddate")).cast("string").alias("_end"),
        F.lit(True).alias("_announced"))
    officers = edges.filter(F.col("relation").isin(*OFFICE_RELATIONS)).select(
        "uid", "relation", "startnode", "endnode", "title", "startdate", "enddate").dropDuplicates(["uid"])

    def dated(announced: str, own: str) -> Column:
        return F.when(F.col("_announced"), F.col(announced)).otherwise(F.col(own)).alias(own)

    return officers.join(terms, ["startnode", "title"], "left").select(
        "uid", "relation", "startnode", "endnode", "title", dated("_start", "startdate"), dated("_end", "enddate"))


def person_profiles(people: DataFrame, records: DataFrame, on: dt.date = dt.date(2020, 12, 31)) -> DataFrame:
    """Person nodes with the latest known sex and resume, and the age on a given day.

    Each detail comes from the latest record that has it.
    """
    def latest(name: str) -> Column:
        order = F.when(F.col(name).isNotNull(), F.struct("announced_at", "record_id"))
        return F.max_by(name, order).alias(name)

    known = records.groupBy(scoped_id(F.col("gpdm"), F.col("name")).alias("uid")).agg(
        latest("sex"), latest("birthdate"), latest("resume"))
    # Compared as month and day, a birthday on 29 February falls on 1 March in other years.
    still_to_come = F.date_format("birthdate", "MMdd") > F.lit(f"{on:%m%d}")
    age = F.lit(on.year) - F.year("birthdate") - still_to_come.cast("int")
    return people.select("uid", "name").join(known, "uid", "left").select(
        "uid", "name", "sex", F.when(F.col("birthdate") <= F.lit(on), age).cast("string").alias("age"), "resume")
