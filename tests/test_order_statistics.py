"""Check running totals, quintiles, outlier trimming and connected components against brute-force Python references."""

import math
import random
from collections import defaultdict
from itertools import accumulate

import pytest

from callsieve.operators.components import connected_components
from callsieve.operators.quantiles import histogram, quintiles
from callsieve.operators.running import running_totals
from callsieve.operators.trimming import trim_outliers
from callsieve.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(params=["one_slice", "many_slices"])
def any_slicing(request):
    if request.param == "many_slices":
        request.getfixturevalue("as_on_a_cluster")


def make_histogram(spark, groups: dict):
    rows = [(key, value) for key, values in groups.items() for value in values]
    return histogram(
        create_local_dataframe(spark, rows, "key string, value double"), ["key"]
    )


@pytest.mark.usefixtures("any_slicing")
def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(1)
    sizes = {None: 300, "a": 1, "b": 900, "c": 40}
    groups = {
        key: [rng.randrange(-5, 50) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [
        (key, position, amount)
        for key, amounts in groups.items()
        for position, amount in enumerate(amounts)
    ]
    rng.shuffle(rows)
    totals_df = running_totals(
        create_local_dataframe(spark, rows, "key string, place int, n int"),
        ["key"],
        ["place"],
        ["n"],
    )
    assert_same_rows(
        collect_rows(totals_df),
        [
            (key, position, amounts[position], running_total, sum(amounts))
            for key, amounts in groups.items()
            for position, running_total in enumerate(accumulate(amounts))
        ],
    )


def reference_quintiles(values: list) -> tuple:
    sorted_values = sorted(
        value for value in values if value is not None and not math.isnan(value)
    )
    if not sorted_values:
        return (0, None, None, None, None, 0, 0, 0)
    cut_points = [
        sorted_values[math.ceil(k * len(sorted_values) / 5) - 1] for k in (1, 2, 3, 4)
    ]
    lower_count = sum(value < cut_points[0] for value in sorted_values)
    upper_count = sum(
        not value <= cut_points[3] for value in values if value is not None
    )
    return (
        len(sorted_values),
        *cut_points,
        lower_count,
        upper_count,
        lower_count + upper_count,
    )


@pytest.mark.usefixtures("any_slicing")
def test_quintiles_match_nearest_rank_reference(spark):
    rng = random.Random(2)
    groups = {
        f"size {size}": [float(rng.randrange(12)) for _ in range(size)]
        for size in range(1, 32)
    } | {
        None: [1 + rng.random() * 1e-9 for _ in range(5_000)],
        "one value mostly": [7.0] * 3_000 + [rng.gauss(7, 1) for _ in range(2_000)],
        "extremes": [
            -math.inf,
            -0.0,
            0.0,
            math.inf,
            math.inf,
            math.nan,
            math.nan,
            None,
        ],
        "only NaN": [math.nan, None],
        "only null": [None],
    }
    expected = [(key, *reference_quintiles(values)) for key, values in groups.items()]
    assert_same_rows(
        collect_rows(quintiles(make_histogram(spark, groups), ["key"])), expected
    )


def reference_outlier_trim(values: list[float]) -> tuple:
    remaining, iterations = sorted(values), 0
    while True:
        p20 = remaining[math.ceil(len(remaining) / 5) - 1]
        p80 = remaining[math.ceil(4 * len(remaining) / 5) - 1]
        lower, upper = p20 - 3 * (p80 - p20), p80 + 3 * (p80 - p20)
        inliers = [value for value in remaining if lower <= value <= upper]
        if len(inliers) == len(remaining):
            return len(values), len(remaining), lower, upper, iterations
        remaining, iterations = inliers, iterations + 1


def test_trimming_iterates_until_every_group_converges(spark):
    rng = random.Random(3)
    groups = {
        None: [rng.lognormvariate(0, 2) * rng.choice([1, 1, -1]) for _ in range(2_000)],
        "geometric": [3.0**n for n in range(25)],
        "constant": [5.0] * 20 + [5.5],
        "single": [1.0],
        "overflowing": [-1.5e308, -1.4e308, 0.0, 1.4e308, 1.5e308],
    }
    expected = [
        (key, *reference_outlier_trim(values)) for key, values in groups.items()
    ]
    assert max(row[-1] for row in expected) > 5
    assert_same_rows(
        collect_rows(trim_outliers(make_histogram(spark, groups), ["key"])), expected
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    shuffled = rng.sample(range(1_000, 1_200), 200)
    edges = [(n, n + 1) for n in range(300)] + list(
        zip(shuffled, shuffled[1:], strict=False)
    )
    edges += [(2_500, n) for n in range(2_000, 2_100)] + [
        (3_000, 3_000),
        (4_001, 4_000),
        (4_000, 4_001),
    ]
    edges += [
        (rng.randrange(5_000, 5_300), rng.randrange(5_000, 5_300)) for _ in range(150)
    ]

    component_by_node = defaultdict(set)
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst] | {src, dst}
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_rows(
            connected_components(
                create_local_dataframe(spark, edges, "one int, other int")
            )
        ),
        expected,
    )
