"""Markov removal-effect attribution against a chain solved by hand.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from eventlens.operators import journeys


def test_removal_effects_match_the_hand_solved_chain(spark):
    t = dt.datetime(2024, 1, 1, 8, 0)
    hour = dt.timedelta(hours=1)
    rows = [  # browser, session, start, channel, purchased
        ("u1", "u1.1", t, "A", 0), ("u1", "u1.2", t + hour, "B", 1),
        ("u2", "u2.1", t, "A", 1),
        ("u3", "u3.1", t, "B", 0),
        ("u4", "u4.1", t, "A", 0), ("u4", "u4.2", t + 2 * hour, "A", 0),
    ]
    sessions = spark.createDataFrame(
        rows, "user_pseudo_id string, session_key string, session_start_ts timestamp, "
              "acquisition_channel string, has_purchase int")
    out = {r.acquisition_channel: r for r in
           journeys.markov_channel_attribution(sessions).collect()}
    # From start: A 3/4, B 1/4; A: A, B, conversion, null 1/4 each; B: conversion, null 1/2 each.
    # Conversion from start is 1/2; without A it is 1/8, without B 1/4.
    assert set(out) == {"A", "B"}
    assert out["A"].removal_effect == pytest.approx(3 / 4)
    assert out["B"].removal_effect == pytest.approx(1 / 2)
    assert out["A"].attributed_conversions == pytest.approx(2 * 0.75 / 1.25)
    assert out["B"].attributed_conversions == pytest.approx(2 * 0.5 / 1.25)
    assert out["A"].journeys_touching == 3
    assert out["B"].journeys_touching == 2
