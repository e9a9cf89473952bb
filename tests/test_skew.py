"""Test the skew-resistant operators against naive reference implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.support import (
    row_multiset,
    executed_plan,
    fact,
    make_fact_df,
    make_df,
    june,
    line,
    make_raw_df,
    rewritten,
    collect_stage_metrics,
    list_partition_files,
    collect_tuples,
)
from tillbook.analytics.orders import find_frequent_product_pairs
from tillbook.audits.prices import compute_trimmed_price_ranges
from tillbook.operators.cleaning import clean_sales, select_loadable_lines
from tillbook.operators.components import connected_components
from tillbook.operators.joins import join_back
from tillbook.operators.ranking import (
    exact_percentiles,
    most_frequent,
    with_running_totals,
    top_per_group,
)
from tillbook.plans import corrections
from tillbook.schemas import LONG, RESENT_LINES, SALE_COLUMNS, TEXT, build_schema
from tillbook.session import overridden
from tillbook.sources.scratch import create_local_dataframe

SMALL_PARTITION_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
}


@pytest.fixture(autouse=True)
def as_if_the_data_were_large(spark):
    with overridden(spark, SMALL_PARTITION_CONF):
        yield


@pytest.fixture
def scores(spark):
    rng = random.Random(5)
    rows = [
        (
            rng.choice(["hot"] * 4 + ["cold", None]),
            rng.choice([7, rng.randrange(-50, 50)]),
            n,
        )
        for n in range(3000)
    ]
    return rows, create_local_dataframe(
        spark, rows, build_schema(team=TEXT, score=LONG, id=LONG)
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_totals_accumulate_across_range_partitions(scores, within):
    rows, df = scores
    result = with_running_totals(
        df, [F.desc("score"), "id"], {"points": F.col("score")}, within
    )
    groups = defaultdict(list)
    for team, score, row_id in sorted(rows, key=lambda row: (-row[1], row[2])):
        groups[team if within else None].append((row_id, score))
    expected = Counter()
    for group in groups.values():
        row_ids, points = zip(*group)
        expected.update(
            (row_id, running_total, sum(points))
            for row_id, running_total in zip(row_ids, accumulate(points))
        )
    assert row_multiset(result, "id", "points_so_far", "points_total") == expected
    assert "SinglePartition" not in executed_plan(result)


def test_percentiles_modes_and_top_rows(scores):
    rows, df = scores
    scores_by_team = {
        team: sorted(row[1] for row in rows if row[0] == team)
        for team in ("hot", "cold", None)
    }
    assert row_multiset(
        exact_percentiles(df, "score", [1, 50, 100], ["team"])
    ) == Counter(
        (
            team,
            *[
                team_scores[(len(team_scores) * percent - 1) // 100]
                for percent in (1, 50, 100)
            ],
        )
        for team, team_scores in scores_by_team.items()
    )
    assert dict(collect_tuples(most_frequent(df, "score", ["team"]))) == dict.fromkeys(
        scores_by_team, 7
    )
    lowest = top_per_group(df, ["score"], ["team"], 2)
    assert row_multiset(lowest, "team", "score") == Counter(
        (team, score) for team in scores_by_team for score in scores_by_team[team][:2]
    )
    assert re.search("WindowGroupLimit.*Partial", executed_plan(lowest))


def test_join_back_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 12).selectExpr(
        "if(id % 3 > 0, id, null) AS key", "md5(string(id)) AS load"
    )
    joined = join_back(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in executed_plan(joined)
    assert row_multiset(joined, "count") == {(1,): 40_000, (20_000,): 20_000}


def test_skewed_partition_is_written_by_multiple_tasks(spark, warehouse):
    order_date = F.when(F.col("id") % 3 == 0, june(1)).otherwise(june(2))
    df = spark.range(0, 30_000, 1, 6).withColumns(
        {"order_id": F.col("id").cast("string"), "order_date": order_date}
    )
    warehouse.facts.write(df)
    assert rewritten({}, warehouse.facts.path) == {"2026-06-01", "2026-06-02"}
    assert (
        sum(
            name.endswith(".parquet")
            for name in list_partition_files(warehouse.facts.path)["2026-06-01"]
        )
        > 1
    )


@pytest.fixture
def apply_in_small_tasks(spark, warehouse, monkeypatch):
    """Return a helper that applies lines as re-sent files, at 100 lines per task.

    The helper verifies the resulting facts and returns the record count of each large shuffle.
    """

    def apply(rows):
        resent = make_df(
            spark,
            [{**row, "delivered_at": datetime(2026, 6, 9)} for row in rows],
            RESENT_LINES,
        )
        stages = collect_stage_metrics(
            spark,
            lambda: corrections.apply_deliveries(
                warehouse, make_raw_df(spark, []), resent
            ),
        )
        assert row_multiset(warehouse.facts.read(), *SALE_COLUMNS) == row_multiset(
            select_loadable_lines(clean_sales(resent)), *SALE_COLUMNS
        )
        return [
            stage.shuffleWriteRecords()
            for stage in stages
            if stage.shuffleWriteRecords() > 400
        ]

    monkeypatch.setattr(corrections, "task_bytes", lambda _: 25_600, raising=False)
    return apply


def test_corrections_shuffle_once_and_split_skewed_partition(
    warehouse, apply_in_small_tasks
):
    rows = [line(1, unit_price=str(i)) for i in range(500)] + [
        line(2),
        line(2, order_id="o2"),
    ]
    assert apply_in_small_tasks(rows) == [502]
    assert [len(warehouse.facts.read([june(day)]).inputFiles()) for day in (1, 2)] == [
        5,
        1,
    ]


@pytest.mark.parametrize("other_copies", [1, 1000])
def test_heavily_duplicated_corrections_are_deduplicated_before_shuffle(
    apply_in_small_tasks, other_copies
):
    assert (
        apply_in_small_tasks(
            [line(1, order_id=None)] * 1000 + [line(1)] + [line(2)] * other_copies
        )
        == []
    )


def test_differently_formatted_duplicate_corrections_are_colocated(
    warehouse, apply_in_small_tasks
):
    format_variants = [("10", "0", None), ("10.00", "-0.0", "N/A"), ("1e1", "-0", "")]
    rows = [
        line(
            1,
            order_id=f"o{i}" if i else None,
            unit_price=price,
            discount=discount,
            region=region,
        )
        for price, discount, region in format_variants
        for i in range(150)
    ]
    rows += [
        line(2, region=None),
        line(2, region="Unknown"),
        line(2, discount="x"),
        line(2, discount="y"),
    ]
    apply_in_small_tasks([*rows, line(1, ds=june(2)), line(3, unit_price=None)])
    assert row_multiset(warehouse.facts.read(), "order_date") == {
        (june(1),): 150,
        (june(2),): 4,
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(6)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, 1000 + spoke) for spoke in range(500)],
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    components = connected_components(
        create_local_dataframe(spark, edges, build_schema(a=LONG, b=LONG))
    )
    assert row_multiset(components) == Counter(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("products_per_block", [3, 200])
def test_product_pairs_with_oversized_orders(spark, products_per_block):
    rng = random.Random(7)
    products = [f"p{i}" for i in range(60)]
    orders = [products, products[:25], products[10:35]] + [
        rng.sample(products, rng.randint(1, 5)) for _ in range(150)
    ]
    orders += [["x", "y"], ["x", "y"], ["x", "z"]]
    rows = [
        fact(order_id=f"o{i}", product=name)
        for i, order in enumerate(orders)
        for name in order * 2
    ]
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    pairs = find_frequent_product_pairs(make_fact_df(spark, rows), products_per_block)
    assert row_multiset(pairs, "product_a", "product_b", "together") == Counter(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )


def reference_trim_outliers(cents):
    remaining, passes = list(cents), 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((price - mean) ** 2 for price in remaining) / len(remaining)
        inliers = [price for price in remaining if (price - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(remaining),
                len(cents) - len(remaining),
                passes,
                Decimal(min(remaining)) / 100,
                Decimal(max(remaining)) / 100,
            )
        remaining, passes = inliers, passes + 1


def test_price_trimming_is_exact_over_many_passes(spark):
    rng = random.Random(8)
    prices = {
        "exactly three deviations": [9_999_999_989] * 9 + [9_999_999_999],
        "just over three": [9_999_999_989] * 10 + [9_999_999_999],
        "one per pass": [100] * 30 + [100 + 10**power for power in range(2, 8)],
        "heavy tail": [int(100 * rng.paretovariate(1.5)) for _ in range(60)],
        "single": [1],
    }
    rows = [
        fact(product=name, unit_price=Decimal(price) / 100)
        for name, cents in prices.items()
        for price in cents
    ]
    ranges = compute_trimmed_price_ranges(make_fact_df(spark, rows)).drop("mean_price")
    assert row_multiset(ranges) == Counter(
        (name, *reference_trim_outliers(cents)) for name, cents in prices.items()
    )
