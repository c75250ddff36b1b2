"""Test that root cause analysis stays exact, with bounded task size, as clients and causes scale."""

import itertools
import re

import pytest

from pingtally.models.root_causes import _build_cells, find_root_causes
from pingtally.operators.sequences import DEFAULT_HEAVY_KEY_ROWS, HEAVY_KEY_ROWS
from pingtally.sinks.scratch import checkpointed
from tests.support.results import rows
from tests.support.tables import make_migration_ping


@pytest.fixture
def rise(spark):
    """A synthetic fxa failure spike on January 21, following a one-day baseline."""
    return spark.sql(
        """SELECT 'fxa' AS component, TIMESTAMP '2020-01-21 00:00:00Z' AS first_hour,
                  TIMESTAMP '2020-01-21 23:00:00Z' AS last_hour,
                  TIMESTAMP '2020-01-20 00:00:00Z' AS usual_from, 1 AS climb"""
    )


@pytest.mark.parametrize("count", [20_000_000, 60_000_000])
def test_client_shuffle_partitions_scale_with_ping_count(
    spark, make_source, rise, configure, capsys, count
):
    configure(HEAVY_KEY_ROWS, str(DEFAULT_HEAVY_KEY_ROWS))
    source = make_source(migration_stable=[make_migration_ping("a", "01-21", fxa=True)])
    pings_df = source.pings("migration").crossJoin(spark.range(count))
    _build_cells(pings_df, source.reasons, rise).explain()
    plan = capsys.readouterr().out
    num_partitions = max(spark.sparkContext.defaultParallelism, count // 100_000)
    assert re.findall(r"Exchange hashpartitioning\(client_id#\d+, (\d+)\)", plan) == [
        str(num_partitions)
    ]


@pytest.mark.parametrize("heavy_rows", [1, 40, DEFAULT_HEAVY_KEY_ROWS])
def test_counts_client_once_per_cell_regardless_of_skew(
    make_source, rise, configure, heavy_rows
):
    configure(HEAVY_KEY_ROWS, str(heavy_rows))
    failure_kwargs = dict(fxa=True, failure_codes={"fxa": 2})
    pings = [
        make_migration_ping("clone", f"01-21 {n % 24:02}:00", **failure_kwargs)
        for n in range(100)
    ]
    pings += [
        make_migration_ping(client, "01-21", **failure_kwargs)
        for client in ("a", "a", "", None)
    ] * 2
    pings += [
        make_migration_ping(c, day, fxa=False)
        for c in ("a", "clone")
        for day in ("01-20", "01-21")
    ]
    pings += [make_migration_ping("a", "01-21", build=None, fxa=True)]
    source = make_source(migration_stable=pings)
    cells_df = _build_cells(source.pings("migration"), source.reasons, rise)
    assert rows(
        cells_df, "in_rise", "failed", "app_build", "failure_reason", "attempts"
    ) == [
        (False, False, "100", "(not given)", 2),
        (True, False, "100", "(not given)", 2),
        (True, True, "(not given)", "(not given)", 1),
        (True, True, "100", "DAMAGED", 3),
    ]


def test_plans_do_not_grow_with_each_cause(
    make_source, rise, few_partitions, capsys, monkeypatch
):
    """Iterations must not add joins to the final plan or square Spark's size estimates."""
    pings = []
    for day, model, client_index in itertools.product(
        ("01-20", "01-21"), range(20), range(50)
    ):
        is_affected = day == "01-21" and model < 4
        code = 1 if client_index < 10 else 11 + model if is_affected else None
        failure_kwargs = dict(fxa=bool(code), failure_codes={"fxa": code})
        pings.append(
            make_migration_ping(
                f"{model}-{client_index}", day, device=str(model), **failure_kwargs
            )
        )
    source = make_source(migration_stable=pings)

    def explain_and_checkpoint(df):
        df.explain("cost")
        return checkpointed(df)

    monkeypatch.setattr(
        "pingtally.models.root_causes.checkpointed", explain_and_checkpoint
    )
    causes_df = find_root_causes(source.pings("migration"), source.reasons, rise)
    exponents = re.findall(r"sizeInBytes=[\d.]+E\+(\d+)", capsys.readouterr().out)
    assert max(map(int, exponents), default=0) < 50
    causes_df.explain()
    assert capsys.readouterr().out.count("Join") == 1
    assert rows(causes_df, "rank", "leading_reasons") == [
        (n, [str(15 - n)]) for n in (1, 2, 3, 4)
    ]
