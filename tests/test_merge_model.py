"""The per-cell merge against a plain-Python model of the store's rules.

Random small change sets (ties, explicit nulls, deletes, expiring writes,
base rows) are merged by Spark and by the model below, which applies the
rules record by record without any of the aggregation tricks.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from keyedframe.operators.writes import change_set, merge_cells

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 1, 1, tzinfo=UTC)
AS_OF = T0 + dt.timedelta(seconds=100)
COLUMNS = ("a", "b")


def model(base, changes, presence):
    """Expected table: {key: (a, b)} for the present keys."""
    keys = {k for k, *_ in base} | {c["k"] for c in changes}
    base_rows = {k: (a, b) for k, a, b in base}
    out = {}
    for k in keys:
        mine = [c for c in changes if c["k"] == k]
        deletes = [c["w"] for c in mine if c["d"]]
        last_delete = max(deletes) if deletes else None
        row = []
        for i, col in enumerate(COLUMNS):
            writes = [c for c in mine if not c["d"] and c["set"][i]]
            if writes:
                # Highest version; on a tie a null wins, then the greater value.
                win = max(writes, key=lambda c: (c["w"], c[col] is None, c[col] or ""))
                if last_delete is not None and win["w"] <= last_delete:
                    row.append(None)
                elif win["exp"] is not None and AS_OF >= win["exp"]:
                    row.append(None)
                else:
                    row.append(win[col])
            elif k in base_rows and last_delete is None:
                row.append(base_rows[k][i])
            else:
                row.append(None)
        upserts = [c for c in mine if not c["d"]]
        if presence == "any":
            floor = last_delete if last_delete is not None else float("-inf")
            live = [c for c in upserts if c["w"] > floor and (c["exp"] is None or AS_OF < c["exp"])]
            present = (k in base_rows and last_delete is None) or bool(live)
        else:
            latest = max(upserts, key=lambda c: c["w"]) if upserts else None
            present = k in base_rows or (latest is not None and (latest["exp"] is None or AS_OF < latest["exp"]))
        if present:
            out[k] = tuple(row)
    return out


def random_case(seed, deletes=True):
    rng = random.Random(seed)
    base = [(f"k{i}", rng.choice(["x", "y", None]), rng.choice(["p", None])) for i in range(rng.randint(0, 4))]
    changes = []
    for n in range(rng.randint(1, 25)):
        changes.append(
            {
                "k": f"k{rng.randint(0, 5)}",
                "a": rng.choice(["m", "n", "z", None]),
                "b": rng.choice(["q", None]),
                # Distinct versions per record in the "latest" mode keep "latest change" well defined.
                "w": rng.randint(0, 6) if deletes else n,
                "d": deletes and rng.random() < 0.15,
                "exp": rng.choice([None, None, T0 + dt.timedelta(seconds=rng.choice([50, 100, 150]))]),
                "set": (rng.random() < 0.7, rng.random() < 0.5),
            }
        )
    return base, changes


def spark_merge(spark, base, changes, presence):
    base_df = spark.createDataFrame(base, "k string, a string, b string")
    rows = [(c["k"], c["a"], c["b"], c["w"], c["d"], c["exp"], c["set"][0], c["set"][1]) for c in changes]
    ch = spark.createDataFrame(rows, "k string, a string, b string, w long, d boolean, exp timestamp, sa boolean, sb boolean")
    cs = change_set(
        ch, ["k"], list(COLUMNS), version=F.col("w"), delete=F.col("d"), expires=F.col("exp"),
        supplied={"a": F.col("sa"), "b": F.col("sb")},
    )
    as_of = F.lit(AS_OF).cast("timestamp")
    return {r.k: (r.a, r.b) for r in merge_cells(base_df, cs, as_of=as_of, presence=presence).collect()}


@pytest.mark.parametrize("seed", range(30))
def test_merge_matches_the_model(spark, seed):
    base, changes = random_case(seed)
    assert spark_merge(spark, base, changes, "any") == model(base, changes, "any")


@pytest.mark.parametrize("seed", range(12))
def test_latest_presence_matches_the_model(spark, seed):
    base, changes = random_case(100 + seed, deletes=False)
    assert spark_merge(spark, base, changes, "latest") == model(base, changes, "latest")
