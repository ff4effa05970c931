"""Customers as people: what the sources know about each person, for linking other lists to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.plans.layers import Layers

_UNKNOWN = "n/a"


def people(layers: Layers) -> DataFrame:
    """``cst_id``, names, birthdate, gender and country of every customer with both names.

    Of several birthdates or countries under one customer number the smallest counts;
    values that the sources don't know are NULL.
    """
    births = layers.silver("erp_cust_az12").groupBy(F.col("cid").alias("cst_key")).agg(F.min("bdate").alias("birthdate"))
    places = layers.silver("erp_loc_a101").groupBy(F.col("cid").alias("cst_key")).agg(F.min("cntry").alias("country"))
    named = layers.silver("crm_cust_info").where("cst_firstname <> '' AND cst_lastname <> ''")
    known = lambda c: F.when(F.col(c) != _UNKNOWN, F.col(c))
    return named.join(births, "cst_key", "left").join(places, "cst_key", "left").select(
        "cst_id", F.col("cst_firstname").alias("first_name"), F.col("cst_lastname").alias("last_name"),
        "birthdate", known("cst_gndr").alias("gender"), known("country").alias("country"),
    )
