"""Sketch estimates and models against exact brute-force answers and their accuracy targets."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from chatpulse.operators import sketches as K
from chatpulse.plans.cleaning import clean_events_of


def test_heavy_users_small_counter_budget_still_bounded(spark, sf001):
    silver = clean_events_of(spark, sf001).where(F.col("user_id").isNotNull())
    n = silver.count()
    exact = {r["user_id"]: r["count"] for r in silver.groupBy("user_id").count().collect()}
    k = 50
    got = {r["user_id"]: r["approx_events"] for r in K.approx_heavy_users(silver.repartition(7), k=k).collect()}
    for user, est in got.items():
        assert exact[user] - n / (k + 1) <= est <= exact[user]
