"""Social events: typed envelopes, dedup, owner notifications and inboxes."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pandas as pd

import oracle
from helpers import at
from verdictflow.operators import social as SO

U = "0a0b0c0d-0000-4000-8000-{:012x}".format


def test_suggestions_match_brute_force(spark):
    draw = random.Random(5)
    pairs = {(f"{draw.randrange(40):02}", f"{int(40 * draw.random() ** 3):02}") for _ in range(400)}
    follows, followers = defaultdict(set), Counter()
    for a, b in pairs:
        if a != b:
            follows[a].add(b)
            followers[b] += 1
    want = set()
    for user, chosen in follows.items():
        common = Counter(c for f in chosen for c in follows.get(f, ()) if c != user and c not in chosen)
        best = sorted(common, key=lambda c: (-common[c], -followers[c], c))[:10]
        want |= {(user, i, c, common[c], followers[c]) for i, c in enumerate(best, 1)}
    found = SO.follow_suggestions(spark.createDataFrame(sorted(pairs), "follower_id string, followee_id string"))
    assert {tuple(r) for r in found.collect()} == want
