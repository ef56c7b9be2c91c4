"""Column expressions shared by the reports (all JVM-side built-ins)."""

from cpuledger.functions.keys import norm
from cpuledger.functions.numbers import round_half_away
from cpuledger.functions.periods import bound, check_period, in_period, parse_bound

__all__ = ["bound", "check_period", "in_period", "norm", "parse_bound", "round_half_away"]
