"""Test the generic operators against brute-force results on small random inputs."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.asof import asof_join
from quayside.operators.batching import ascending_batches
from quayside.operators.fuzzy import candidate_pairs, find_fuzzy_matches
from quayside.operators.ordered import (
    max_fold,
    latest,
    ordered_groups,
    total,
    with_rank,
)
from quayside.operators.quantiles import exact_quantiles
from quayside.operators.skew import lookup_join, split_hot_groups
from tests.support import values

pytestmark = pytest.mark.usefixtures("tiny_tasks")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with two hot keys (one null) and many low-frequency keys."""
    rng = random.Random(0)
    keys = ["hot"] * 200 + [None] * 60 + [f"k{n % 20}" for n in range(100)]
    rng.shuffle(keys)
    rows = [
        (key, n, rng.choice([None, None, -1, 2, 7, n % 9]))
        for n, key in enumerate(keys)
    ]
    return spark.createDataFrame(rows, "key string, n int, x int")


def test_split_hot_groups_keeps_groups_intact(skewed):
    regular_df, hot_df = split_hot_groups(skewed, ["key"])
    assert dict(values(hot_df.groupBy("key").count())) == {"hot": 200, None: 60}
    assert regular_df.count() == 100
    assert split_hot_groups(regular_df, ["key"])[1] is None


@pytest.mark.parametrize(
    ("keys", "most_hot_groups"), [(["key"], 2), (["key"], 1), ([], 1)]
)
def test_sliced_running_aggregates_match_window_functions(
    skewed, monkeypatch, keys, most_hot_groups
):
    monkeypatch.setattr("quayside.operators.skew._MAX_HOT_GROUPS", most_hot_groups)
    x = F.col("x")
    groups = ordered_groups(skewed, keys, [F.desc("n")])
    actual_df = groups.preceding(a=total(x), b=max_fold(x), c=latest(x)).rows()
    window = Window.partitionBy(*keys).orderBy(F.desc("n")).rowsBetween(-(10**6), -1)
    expected_df = skewed.withColumns(
        {
            "a": F.coalesce(F.sum(x).over(window), F.lit(0)),
            "b": F.max(x).over(window),
            "c": F.last(x, ignorenulls=True).over(window),
        }
    )
    assert values(actual_df.orderBy("n")) == values(expected_df.orderBy("n"))
    assert max(values(groups.sliced.groupBy("_slice").count(), "count")) < 50


def test_ties_share_rank_across_slices(skewed):
    df = skewed.fillna(0)
    expected_rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("x")))
    ranked_df = with_rank(
        df.withColumn("expected", expected_rank), ["key"], "x", "n", "rank"
    )
    assert (
        values(ranked_df.select((F.col("rank") == F.col("expected")).alias("same")))
        == [True] * 360
    )


def test_quantiles_are_exact(skewed):
    result_df = exact_quantiles(
        skewed, ["key"], "x", low=Fraction(1, 4), middle=Fraction(1, 2)
    )
    expected = set()
    for key, numbers in values(
        skewed.groupBy("key").agg(F.collect_list("x").alias("xs"))
    ):
        if numbers:
            quantiles = (
                sorted(numbers)[math.ceil(len(numbers) * p) - 1] for p in (0.25, 0.5)
            )
            expected.add((key, len(numbers), *quantiles))
    assert set(values(result_df)) == expected


def test_asof_join_matches_latest_state_at_or_before_event(spark, skewed):
    states = [
        ("hot", 2, "a"),
        ("hot", 7, None),
        ("hot", None, "b"),
        (None, 0, "c"),
        ("k1", 0, "d"),
    ]
    joined_df = asof_join(
        skewed,
        spark.createDataFrame(states, "key string, since int, state string"),
        keys=["key"],
        event_time="x",
        state_time="since",
        event_id="n",
    )
    rows = values(joined_df)
    assert len(rows) == 360
    for key, _, event_time, *match in rows:
        prior_states = [
            (since, state)
            for state_key, since, state in states
            if None not in (key, event_time, since)
            and state_key == key
            and since <= event_time
        ]
        assert tuple(match) == (prior_states[-1] if prior_states else (None, None))


def test_lookup_join_matches_null_keys(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert values(joined_df.where("key IS NULL"), "count") == [60] * 60


def test_batches_are_consecutive_and_complete(skewed):
    batches = [
        sorted(values(batch_df, "n")) for batch_df in ascending_batches(skewed, "n", 3)
    ]
    assert all(batches)
    assert sum(batches, []) == list(range(360))


def test_fuzzy_matching_finds_all_pairs_at_any_string_length(spark):
    rng = random.Random(0)

    def apply_random_edits(word):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(word) + 1)
            inserted = rng.choice(["", "", "a", "😀"])
            word = word[:position] + inserted + word[position + rng.randrange(2) :]
        return word

    lengths = [0, 1, 2, 3, 9, 46, 47, 48, 49, 50, 51, 90, 700]
    entries = {"".join(rng.choices("abé", k=length)) for length in lengths * 2}
    probes = {
        apply_random_edits(word)
        for word, _ in itertools.product(sorted(entries), range(25))
    }
    probes_df = spark.createDataFrame([(word,) for word in probes], "probe string")
    entries_df = spark.createDataFrame([(word,) for word in entries], "entry string")
    all_pairs_df = spark.createDataFrame(
        list(itertools.product(probes, entries)), ["probe", "entry"]
    )
    expected_df = all_pairs_df.withColumn("d", F.levenshtein("probe", "entry")).where(
        "d <= 2"
    )
    assert sorted(values(find_fuzzy_matches(probes_df, entries_df))) == sorted(
        values(expected_df)
    )


def test_long_names_with_common_prefix_produce_few_candidate_pairs(spark):
    rng = random.Random(1)
    prefix = "the amalgamated wholesale provisions and cold storage company "
    suffixes = ["".join(rng.choices("abcdefghijklmnop", k=8)) for _ in range(2000)]
    entries_df = spark.createDataFrame(
        [(prefix + suffix,) for suffix in suffixes], "entry string"
    )
    misspelled_rows = [
        (prefix[i % 2 :] + suffix[:-1] + "z",)
        for i, suffix in enumerate(suffixes[:200])
    ]
    probes_df = spark.createDataFrame(misspelled_rows, "probe string")
    assert candidate_pairs(probes_df, entries_df).distinct().count() < 2 * len(
        misspelled_rows
    )
    all_pairs_df = probes_df.join(entries_df).withColumn(
        "d", F.levenshtein("probe", "entry", 2)
    )
    assert sorted(values(find_fuzzy_matches(probes_df, entries_df))) == sorted(
        values(all_pairs_df.where("d >= 0"))
    )
