"""Commute and activity rewards on Spark.

The package turns HR records, declared sports and an activity feed into employee
rewards: a commute bonus for plausible active commutes and wellness days for
regular sport. Every operator is a lazy DataFrame function; only the jobs in
``commute_rewards.plans`` and ``commute_rewards.streaming`` write anything.
"""

from commute_rewards.policy import Policy, DEFAULT_POLICY

__all__ = ["Policy", "DEFAULT_POLICY"]
