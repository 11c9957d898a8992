"""An invertible Bloom lookup table (IBLT) of 64-bit digests, implemented as Spark expressions.

Each digest maps to one cell in each of three subtables. A cell stores the count of its digests,
their XOR, and the XOR of their checksums. Subtracting two tables cancels their shared digests.
A cell with one remaining digest is pure: peeling recovers that digest and may make others pure.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SUBTABLES = 3
SUBTABLE_BITS = 4
CELLS = SUBTABLES << SUBTABLE_BITS
# Differences of up to this many digests can be decoded with high probability.
CAPACITY = CELLS // 3
_PEELING_PASSES = 12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``. Spark would otherwise evaluate it per use in a lambda."""
    return F.transform(F.array(value), body)[0]


def _checksum(digest: Column) -> Column:
    return F.hash(digest)


def _cell(count: Column, digests: Column, checksums: Column) -> Column:
    return F.struct(
        count.alias("count"), digests.alias("digests"), checksums.alias("checksums")
    )


def _empty_cell() -> Column:
    return _cell(F.lit(0), F.lit(0).cast("bigint"), F.lit(0))


def _insert(cell: Column, digest: Column) -> Column:
    checksums = cell["checksums"].bitwiseXOR(_checksum(digest))
    return _cell(cell["count"] + 1, cell["digests"].bitwiseXOR(digest), checksums)


def build_sketch(digests: Column) -> Column:
    """Build an IBLT from an array of distinct digests. A digest's low bits pick its three cells."""
    width = 1 << SUBTABLE_BITS
    shifts = range(0, SUBTABLES * SUBTABLE_BITS, SUBTABLE_BITS)
    specs_sql = ", ".join(
        f"named_struct('mask', {width - 1 << shift}L, 'bits', {cell << shift}L)"
        for shift in shifts
        for cell in range(width)
    )

    def build_cell(values: Column, spec: Column) -> Column:
        matching = F.filter(
            values, lambda digest: digest.bitwiseAND(spec["mask"]) == spec["bits"]
        )
        return F.aggregate(matching, _empty_cell(), _insert)

    specs = F.expr(f"array({specs_sql})")
    return let(
        digests,
        lambda values: F.transform(specs, lambda spec: build_cell(values, spec)),
    )


def subtract(table: Column, other: Column, times: int = 1) -> Column:
    """Return the IBLT of the symmetric difference; digests only in ``other`` count negatively."""
    return F.zip_with(
        table,
        other,
        lambda a, b: _cell(
            a["count"] - times * b["count"],
            a["digests"].bitwiseXOR(b["digests"]),
            a["checksums"].bitwiseXOR(b["checksums"]),
        ),
    )


def size(table: Column) -> Column:
    """Return the number of digests in a table."""
    subtable = F.slice(table, 1, 1 << SUBTABLE_BITS)
    return F.aggregate(subtable, F.lit(0), lambda total, cell: total + cell["count"])


def peel(difference: Column) -> Column:
    """Decode a table difference into ``removed`` and ``added`` digests and a ``complete`` flag."""

    def make_state(
        cells: Column, removed: Column, added: Column, stuck: bool = False
    ) -> Column:
        fields = {
            "cells": cells,
            "removed": removed,
            "added": added,
            "stuck": F.lit(stuck),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def find_pure_digests(cells: Column, count: int) -> Column:
        def is_pure(cell: Column) -> Column:
            return (cell["count"] == count) & (
                cell["checksums"] == _checksum(cell["digests"])
            )

        return F.array_distinct(F.filter(cells, is_pure)["digests"])

    def peel_digests(acc: Column, pure: Column) -> Column:
        cells = subtract(
            subtract(acc["cells"], build_sketch(pure[0])),
            build_sketch(pure[1]),
            times=-1,
        )
        peeled = make_state(
            cells, F.concat(acc["removed"], pure[0]), F.concat(acc["added"], pure[1])
        )
        stuck = make_state(acc["cells"], acc["removed"], acc["added"], stuck=True)
        return F.when(F.size(F.flatten(pure)) > 0, peeled).otherwise(stuck)

    def run_pass(acc: Column, _: Column) -> Column:
        digests = F.array(
            find_pure_digests(acc["cells"], 1), find_pure_digests(acc["cells"], -1)
        )
        return F.when(acc["stuck"], acc).otherwise(
            let(digests, lambda pure: peel_digests(acc, pure))
        )

    def finish(acc: Column) -> Column:
        complete = F.forall(acc["cells"], lambda cell: cell == _empty_cell()).alias(
            "complete"
        )
        return F.struct(
            acc["removed"].alias("removed"), acc["added"].alias("added"), complete
        )

    empty_array = F.array().cast("array<bigint>")
    passes = F.sequence(F.lit(1), F.lit(_PEELING_PASSES))
    return F.aggregate(
        passes, make_state(difference, empty_array, empty_array), run_pass, finish
    )


def serialize_table(table: Column) -> Column:
    """Serialize cells as comma-separated ``count:digests:checksums``, leaving empty cells blank."""

    def format_cell(cell: Column) -> Column:
        formatted = F.concat_ws(":", cell["count"], cell["digests"], cell["checksums"])
        return F.when(cell["count"] == 0, "").otherwise(formatted)

    return F.array_join(F.transform(table, format_cell), ",")


def deserialize_table(text: Column) -> Column:
    """Parse a table from the output of ``serialize_table``."""

    def parse_cell(cell: Column) -> Column:
        field_types = enumerate(("int", "bigint", "int"))
        fields = (F.split(cell, ":")[i].cast(dtype) for i, dtype in field_types)
        return F.when(cell == "", _empty_cell()).otherwise(_cell(*fields))

    return F.transform(F.split(text, ","), parse_cell)
