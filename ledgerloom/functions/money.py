"""SQL expressions for exact decimal arithmetic on money. Amounts are never converted to floating point."""

from decimal import Decimal

from ledgerloom.schema import MONEY

type Number = int | float | str | Decimal

TOTAL_TYPE = "decimal(22,2)"
GRAND_TOTAL_TYPE = "decimal(38,2)"

# A transaction's effect on its account's ledger balance; cheques have no effect.
SIGNED_AMOUNT = (
    "CASE txn_type WHEN 'CD' THEN txn_amount WHEN 'CW' THEN -txn_amount ELSE 0 END"
)

# Totals by transaction type; each is 0 for a group with no transactions of that type.
SUM_DEPOSITS = "coalesce(sum(txn_amount) FILTER (WHERE txn_type = 'CD'), 0)"
SUM_WITHDRAWALS = "coalesce(sum(txn_amount) FILTER (WHERE txn_type = 'CW'), 0)"
SUM_CHEQUES = "coalesce(sum(txn_amount) FILTER (WHERE txn_type = 'COD'), 0)"


def decimal_literal(number: Number) -> str:
    """Return a decimal literal, so a threshold such as 1.1 is compared without floating-point error."""
    return f"{Decimal(str(number)):f}BD"


def cast_total(amount: str) -> str:
    """Cast `amount` to the decimal type used for reported totals."""
    return f"CAST({amount} AS {TOTAL_TYPE})"


def cast_balance(amount: str) -> str:
    """Cast `amount` to the stored balance type. Overflow fails the job even when ANSI mode is off."""
    overflow_error = (
        f"raise_error(concat('Balance ', {amount}, ' does not fit {MONEY}'))"
    )
    return f"if({amount} IS NULL, NULL, coalesce(try_cast({amount} AS {MONEY}), {overflow_error}))"


def to_cents(amount: str) -> str:
    """Convert `amount` to integer cents."""
    return f"CAST(({amount}) * 100 AS bigint)"


def mean(total: str, count: str, precision: int = 16) -> str:
    """Return `total / count` to six decimal places, rounding half away from zero; null for an empty group."""
    return f"CAST(try_divide({cast_total(total)}, {count}) AS decimal({precision},6))"


def is_above_mean(amount: str, total: str, count: str, factor: Number = 1) -> str:
    """Return a predicate testing whether `amount` is strictly above `factor` times the mean `total / count`.

    Both sides are multiplied by the count to avoid rounding. False for an empty group.
    """
    return f"{amount} * {count} > {decimal_literal(factor)} * {total}"
