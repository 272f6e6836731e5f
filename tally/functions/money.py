"""Exact money arithmetic and the balance rule.

Every balance is a sum of signed movements: income adds its amount, expense
subtracts it and a transfer moves nothing (it has no destination account).
Each movement is rounded half away from zero to the rule's scale before it is
summed. Everything stays in DECIMAL; nothing passes through floating point.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

Effect = Callable[[Column, Column], Column]

SUM_TYPE = T.DecimalType(22, 2)
DIFF_TYPE = T.DecimalType(23, 2)


def default_effect(type_col: Column, amount_col: Column, on_unknown: str = "fail") -> Column:
    """+amount for income, -amount for expense, 0 for transfer.

    `on_unknown` decides what any other type does: "fail" raises inside the
    job, "zero" counts it as no movement.
    """
    other = (F.raise_error(F.concat(F.lit("unknown transaction type: "),
                                    F.coalesce(type_col, F.lit("NULL"))))
             if on_unknown == "fail" else F.lit(0))
    return (F.when(type_col == "income", amount_col)
            .when(type_col == "expense", -amount_col)
            .when(type_col == "transfer", F.lit(0))
            .otherwise(other))


@dataclass(frozen=True)
class BalanceRule:
    """How a (type, amount) pair moves a balance, and the rounding scale.

    `effect` replaces the default income/expense/transfer rule when given.
    `on_unknown` applies to the default rule only.
    """

    scale: int = 2
    effect: Effect | None = None
    on_unknown: str = "fail"

    def lenient(self) -> "BalanceRule":
        """The same rule counting unknown types as no movement."""
        return BalanceRule(self.scale, self.effect, "zero")

    def delta(self, type_col: Column | str = "type", amount_col: Column | str = "amount") -> Column:
        t = F.col(type_col) if isinstance(type_col, str) else type_col
        a = F.col(amount_col) if isinstance(amount_col, str) else amount_col
        raw = self.effect(t, a) if self.effect is not None else default_effect(t, a, self.on_unknown)
        return F.round(raw, self.scale)

    def round_sum(self, total: Column) -> Column:
        """Round a sum of deltas to the rule's scale (a no-op at scale 2)."""
        return F.round(total, self.scale)


DEFAULT_RULE = BalanceRule()


def rounded_ratio(total: Column, count: Column, scale: int = 2) -> Column:
    """`total / count` rounded half away from zero to `scale` places, exactly.

    Works in integer units of 10**-scale with a remainder test, so there is no
    intermediate rounding (`round(avg(x), 2)` rounds twice and can be off by a
    cent). `total` must be a decimal with at most `scale` places.

    The quotient below is only used for its integer part; the remainder test
    corrects it, so rounding inside the division cannot leak into the result.
    """
    units = (total * F.lit(10 ** scale)).cast(T.DecimalType(38, 0))
    n = count.cast(T.DecimalType(38, 0))
    whole = F.when(units >= 0, F.floor(units / n)).otherwise(F.ceil(units / n)).cast(T.DecimalType(38, 0))
    rem = units - whole * n
    bump = F.when(F.abs(rem) * 2 >= n, F.when(units >= 0, F.lit(1)).otherwise(F.lit(-1))).otherwise(F.lit(0))
    return ((whole + bump) / F.lit(10 ** scale)).cast(T.DecimalType(38, scale))
