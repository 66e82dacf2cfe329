"""Compact column encodings that reduce shuffle and scratch storage size."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftleft,
    shiftright,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
)

from callsieve.functions.reuse import built_once

_MICROS_PER_SECOND = 1_000_000


class Packing(NamedTuple):
    """A lossless column encoding, defined by the expressions that pack and restore each column."""

    packed: dict[str, Column]
    restored: dict[str, Column]

    def carry(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Pack the columns, apply ``transform`` to the packed DataFrame, then restore them."""
        return (
            transform(df.withColumns(self.packed)).withColumns(self.restored)
            if self.packed
            else transform(df)
        )


NO_PACKING = Packing({}, {})


@built_once
def span_packing(start: str, end: str, seconds: str | None = None) -> Packing:
    """Delta-encode two timestamps as the start and the end's residual relative to start plus ``seconds``.

    Microsecond values compress poorly, whereas the residual is zero for most rows. Any of the three
    columns may be null or inconsistent with the others.
    """
    duration = shiftleft(coalesce(seconds, lit(0)), 1) if seconds else lit(0)
    # Use XOR because subtraction could overflow on a very large duration.
    residual = (
        _encode_timestamp(end) - coalesce(_encode_timestamp(start), lit(0))
    ).bitwiseXOR(duration)
    encoded_end = col(end).bitwiseXOR(duration) + coalesce(start, lit(0))
    return Packing(
        {start: _encode_timestamp(start), end: residual},
        {start: _decode_timestamp(col(start)), end: _decode_timestamp(encoded_end)},
    )


def _encode_timestamp(column: str) -> Column:
    """Encode a timestamp as an integer whose low bit flags the unit: 0 for whole seconds, 1 for microseconds."""
    micros = unix_micros(column)
    is_whole_second = micros % _MICROS_PER_SECOND == 0
    return when(is_whole_second, unix_seconds(column) * 2).otherwise(micros * 2 + 1)


def _decode_timestamp(encoded: Column) -> Column:
    micros_per_unit = when(encoded.bitwiseAND(1) == 0, _MICROS_PER_SECOND).otherwise(1)
    return timestamp_micros(shiftright(encoded, 1) * micros_per_unit)
