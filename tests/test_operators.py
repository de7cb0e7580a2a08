from collections import Counter
from random import Random
from types import SimpleNamespace

import pytest

from closebook.operators.as_of import as_of_join
from closebook.operators.consensus import (
    deduplicate_consistent_rows,
    check_key_consistency,
    get_rejected_rows,
)
from closebook.operators.frames import get_shuffle_partitions
from closebook.operators.loads import filter_latest_load_per_path
from closebook.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from closebook.operators.merge import merge_rows
from closebook.operators.parallel import run_concurrently
from closebook.operators.ranking import with_descending_rank
from closebook.operators.scratch import new_scratch_path, get_scratch_dir
from closebook.operators.skew import Salting
from tests.builders import day, make_df, night
from tests.comparison import assert_same_rows, sort_rows, collect_rows


@pytest.fixture(params=["broadcast", "shuffled"])
def either_session(request, spark, spark_without_broadcasts):
    return spark if request.param == "broadcast" else spark_without_broadcasts


def skewed_rows(spark):
    """Return 600 rows, a third with key 0 and a third with a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(0, 600, numPartitions=6).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(either_session, how):
    skewed_df = skewed_rows(either_session)
    lookup_rows = [(0, "a"), (0, "b"), (4, "c"), (None, "d")]
    lookup_df = make_df(either_session, "key bigint, name string", lookup_rows)
    joined_df = Lookup(lookup_df, ["key"]).join(skewed_df, how)
    assert_same_rows(
        joined_df, skewed_df.join(lookup_df, "key", how).select(*joined_df.columns)
    )


def test_lookup_rejects_join_key_type_mismatch_even_for_small_table(spark):
    with pytest.raises(TypeError, match="key"):
        Lookup(make_df(spark, "key int", [(0,)]), ["key"]).join(skewed_rows(spark))


def test_string_length_counts_toward_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, "10000")

    def make_lookup(string_length: int) -> Lookup:
        return Lookup(
            session.range(10).selectExpr("id", f"repeat('x', {string_length}) t"),
            ["id"],
        )

    assert make_lookup(10).is_broadcast
    assert not make_lookup(2000).is_broadcast


def test_salting_distributes_hot_keys_with_limited_replication(
    spark_without_broadcasts,
):
    skewed_df = skewed_rows(spark_without_broadcasts)
    salting = Salting(skewed_df, ["key"])
    group_sizes = Counter(
        collect_rows(salting.scatter(skewed_df, "salt"), "key", "salt")
    )
    assert max(group_sizes.values()) <= skewed_df.count() / get_shuffle_partitions(
        skewed_df
    )

    keys_df = skewed_df.select("key").distinct()
    replicated_keys = collect_rows(salting.replicate(keys_df, "salt"))
    assert set(group_sizes) <= set(replicated_keys)
    assert len(replicated_keys) <= 1.05 * keys_df.count()


def test_deduplicates_identical_rows_and_rejects_conflicting_or_null_keys(spark):
    df = make_df(
        spark,
        "key string, price double, currency string",
        [
            *[("copied", None, "RUB")] * 3,
            ("crossed", 1.0, None),
            ("crossed", None, "RUB"),
            ("single", 2.0, None),
            (None, 3.0, "RUB"),
        ],
    )
    value_cols = ["price", "currency"]
    deduplicated_df = deduplicate_consistent_rows(df, ["key"], value_cols)
    assert collect_rows(deduplicated_df) == [
        ("copied", None, "RUB"),
        ("single", 2.0, None),
    ]
    rejected_df = get_rejected_rows(
        df, check_key_consistency(df, ["key"], value_cols), ["key"]
    )
    assert collect_rows(rejected_df, "key", "reason") == [
        (None, "null_key"),
        *[("crossed", "conflicting_key")] * 2,
    ]


def test_latest_load_fully_replaces_earlier_load(spark):
    loads_df = make_df(
        spark,
        "path string, extracted_at timestamp, item string",
        [("a", night(1), "dropped"), ("a", night(2), "new"), ("b", night(1), "only")],
    )
    assert collect_rows(filter_latest_load_per_path(loads_df, ["path"]), "item") == [
        ("new",),
        ("only",),
    ]


def test_as_of_join_matches_brute_force_search(either_session):
    rng = Random(1)
    right_rows = {
        (rng.choice(["a", "b", None]), day(rng.randrange(5, 25))) for _ in range(20)
    }
    left_rows = [
        (i, rng.choice(["a", "a", "b", "c", None]), rng.choice([day(i % 30), None]))
        for i in range(200)
    ]

    def find_latest_date(key, as_of_date):
        if key is None or as_of_date is None:
            return None
        return max(
            (
                dt
                for right_key, dt in right_rows
                if right_key == key and dt <= as_of_date
            ),
            default=None,
        )

    joined_df = as_of_join(
        make_df(either_session, "number int, key string, asked date", left_rows),
        make_df(either_session, "key string, found date", right_rows),
        ["key"],
        "asked",
        "found",
    )
    assert collect_rows(joined_df, "number", "found") == [
        (i, find_latest_date(key, dt)) for i, key, dt in left_rows
    ]


def test_descending_rank_counts_greater_values_within_group(spark):
    rng = Random(2)
    values = [0.0, -0.0, -3.5, 1e-300, 1e300, *(1000 + step / 7 for step in range(60))]
    rows = [(rng.choice("aab"), rng.choice(values)) for _ in range(300)]
    expected = [
        (group, 1 + sum(g == group and other > value for g, other in rows), value)
        for group, value in rows
    ]
    ranked_df = with_descending_rank(
        make_df(spark, "g string, v double", rows), ["g"], "v", "rank"
    )
    assert collect_rows(ranked_df, "g", "rank", "v") == sort_rows(expected)


def test_merge_upserts_without_deleting(spark):
    schema = "key string, age int, value string"
    target_df = make_df(
        spark, schema, [("a", 1, "old"), ("b", 1, "old"), ("c", 5, "old")]
    )
    source_df = make_df(
        spark, schema, [("b", 1, None), ("c", 4, "new"), ("d", 1, "new")]
    )
    columns = ("key", "value", "merge_action")
    common_rows = [
        ("a", "old", "kept"),
        ("b", None, "updated"),
        ("d", "new", "inserted"),
    ]
    assert set(collect_rows(merge_rows(target_df, source_df, ["key"]), *columns)) == {
        *common_rows,
        ("c", "new", "updated"),
    }
    assert set(
        collect_rows(merge_rows(target_df, source_df, ["key"], newer="age"), *columns)
    ) == {
        *common_rows,
        ("c", "old", "kept"),
    }


def test_failed_step_does_not_stop_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
    with pytest.raises(ExceptionGroup):
        run_concurrently(spark, lambda: 1 / 0, lambda: int("x"))


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "anything")


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
