"""Estimate the probability that retries eventually succeed, even if the failure code changes.

Each component is an absorbing Markov chain with failure codes as states and observed retries as
transitions. It ends when an attempt passes or the client stops retrying; only passing is a success.
Clients can send any number as a code, so the state space is unbounded and is solved with joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingtally.models.linear_systems import solve_fixed_point
from pingtally.sinks.scratch import stored, working_tables


def compute_success_probabilities(
    transitions: DataFrame, tolerance: float = 1e-10, max_passes: int = 200
) -> DataFrame:
    """Return ``failed_attempts`` and ``chance`` per component and code in ``failure_transitions``.

    Raises ``NotConverged`` if the residual still exceeds ``tolerance`` after ``max_passes``.
    """
    with working_tables(transitions.sparkSession) as materialize:
        transitions = materialize(
            transitions.withColumn("unknown", F.struct("component", "failure_code"))
        )
        next_state = F.struct("component", F.col("next_code").alias("failure_code"))
        failed_again = F.col("next_result") == "failed"
        # Exclude self-loops, which only delay absorption.
        exits_state = ~failed_again | (next_state != F.col("unknown"))
        count_conditions = {
            "failed_attempts": F.lit(True),
            "leaving": exits_state,
            "passing": F.col("next_result") == "passed",
        }
        states = transitions.groupBy("unknown").agg(
            *(
                F.sum(F.col("transitions") * cond.cast("int")).alias(name)
                for name, cond in count_conditions.items()
            )
        )
        pass_probability = F.zeroifnull(F.try_divide("passing", "leaving"))
        constants = materialize(
            states.select("unknown", pass_probability.alias("constant"))
        )
        transition_probability = F.col("transitions") / F.col("leaving")
        terms = materialize(
            transitions.filter(failed_again & exits_state)
            .join(states, "unknown")
            .select(
                "unknown",
                next_state.alias("other"),
                transition_probability.alias("factor"),
            )
        )
        constants, terms = _collapse_linear_chains(constants, terms, materialize)
        solution = solve_fixed_point(
            constants, terms, materialize, tolerance, max_passes
        )
        return stored(
            states.join(solution, "unknown")
            .withColumn("chance", F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)))
            .select("unknown.*", "failed_attempts", "chance")
        )


def _collapse_linear_chains(
    constants: DataFrame,
    terms: DataFrame,
    materialize: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent system with single-successor states substituted out.

    A device that fails with a new code every time creates a long chain of such states, costing the
    solver one pass per state. Pointer jumping halves the chain on each pass without adding terms.
    When a pass makes no progress, only cycles remain, and those are left to the solver.
    """
    n_collapsible = None
    while True:
        single_successor_states = (
            terms.groupBy("unknown")
            .agg(
                F.count("*").alias("ways"),
                F.first(F.struct("other", "factor")).alias("way"),
            )
            .filter(F.col("ways") == 1)
            .join(constants, "unknown")
            .select(F.col("unknown").alias("other"), "way", "constant")
        )
        joined_terms = materialize(terms.join(single_successor_states, "other", "left"))
        prev_n_collapsible = n_collapsible
        n_collapsible = joined_terms.filter(F.isnotnull("way")).count()
        if n_collapsible in (0, prev_n_collapsible):
            return constants, terms
        constant_deltas = joined_terms.select(
            "unknown", F.col("factor") * F.col("constant")
        )
        constants = materialize(
            constants.union(constant_deltas)
            .groupBy("unknown")
            .agg(F.sum("constant").alias("constant"))
        )
        terms = joined_terms.select(
            "unknown",
            F.coalesce("way.other", "other").alias("other"),
            (F.col("factor") * F.coalesce("way.factor", F.lit(1.0))).alias("factor"),
        )
