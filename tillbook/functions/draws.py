"""Deterministic pseudorandom SQL expressions.

`rand(seed)` depends on partitioning. These expressions hash a seed, a label and a row number, so results are
reproducible across clusters and task retries. They are SQL strings because a generator needs dozens of them,
and building them from Column objects takes longer than generating a small table.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

_MANTISSA_BITS = 53


def string_array_sql(values: Iterable[str]) -> str:
    """Build a SQL array literal from plain strings."""
    return f"array({', '.join(map(repr, values))})"


@dataclass(frozen=True)
class RowRandomGenerator:
    """Builds SQL for random values keyed by `row_no`. Different labels are independent; ranges are inclusive."""

    seed: int
    row_no: str

    def fraction(self, label: str, low: float = 0.0, high: float = 1.0) -> str:
        bits = f"shiftrightunsigned(xxhash64('{self.seed}/{label}', bigint({self.row_no})), {64 - _MANTISSA_BITS})"
        return f"({bits} * {(high - low) / 2**_MANTISSA_BITS!r}D + {low!r}D)"

    def integer(self, label: str, low: int, high: int | str) -> str:
        return f"(floor({self.fraction(label)} * ({high} - {low} + 1)) + {low})"

    def chance(self, label: str, probability: float) -> str:
        return f"({self.fraction(label)} < {probability!r}D)"

    def day(self, label: str, start_date: date | str, max_offset_days: int) -> str:
        start_sql = (
            f"DATE '{start_date}'" if isinstance(start_date, date) else start_date
        )
        return f"date_add({start_sql}, int({self.integer(label, 0, max_offset_days)}))"

    def choice(self, label: str, options: Sequence[str]) -> str:
        return f"get({string_array_sql(options)}, int({self.integer(label, 0, len(options) - 1)}))"

    def weighted(self, label: str, probabilities: Mapping[str, float]) -> str:
        *options, last_option = probabilities
        bounds = accumulate(probabilities.values())
        cases = " ".join(
            f"WHEN {self.chance(label, bound)} THEN {option!r}"
            for option, bound in zip(options, bounds)
        )
        return f"CASE {cases} ELSE {last_option!r} END"
