"""Fingerprints for paragraph-level diffs between text versions, using invertible Bloom lookup tables (IBLTs).

Each paragraph digest is inserted into one cell in each of three subtables. Subtracting the tables of two versions
cancels their common digests. The rest are recovered by peeling: a pure cell (one with a single digest) yields its
digest, and removing that digest from its other cells exposes more pure cells until the table is empty. If peeling
stalls, the difference exceeds the table's capacity and a larger table is tried (Goodrich and Mitzenmacher,
"Invertible Bloom lookup tables", 2011).

A paragraph is a line with surrounding whitespace trimmed. Blank lines, paragraph order and duplicate paragraphs are
ignored. All operations are per-row Spark expressions, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from areastat.llm.columns import index_range, let
from areastat.llm.frames import with_struct_fields

DEFAULT_NUM_CELLS = 96

_NUM_SUBTABLES = 3
_GROWTH_FACTOR = 4
_MAX_TABLE_CELLS = 1 << 40
# A table with spare capacity peels in a few rounds; beyond this limit, retry with a larger table.
_PEELING_ROUNDS = 24
_CELL_FIELDS = ("cell", "count", "digests", "checks")


def fingerprint(text: Column, num_cells: int = DEFAULT_NUM_CELLS) -> Column:
    """Serialise a text's IBLT as a bounded-length string: ``cells/paragraphs/`` followed by the non-empty cells.

    Equal texts have equal fingerprints. Null, empty and blank texts all produce the zero-paragraph fingerprint.
    """

    def serialise(digests: Column) -> Column:
        serialised_cells = F.transform(
            _build_table(digests, F.lit(num_cells)),
            lambda c: F.concat_ws(":", *(c[f] for f in _CELL_FIELDS)),
        )
        return F.concat_ws(
            "/", F.lit(num_cells), F.size(digests), F.array_join(serialised_cells, ",")
        )

    return let(paragraph_digests(text), serialise)


def compare_fingerprints(old: Column, new: Column) -> Column:
    """Return the diff of two stored fingerprints as a struct of the columns that :func:`compare_versions` adds.

    The result is null if either fingerprint is null, their table sizes differ, or the diff exceeds their capacity.
    """

    def compare(parts: Column) -> Column:
        old_parts, new_parts = parts[0], parts[1]
        peeled = _peel_table(
            _subtract_tables(
                _deserialise_table(old_parts[2]), _deserialise_table(new_parts[2])
            ),
            old_parts[0].cast("long"),
        )
        return F.when(
            old_parts[0] == new_parts[0],
            let(
                peeled, lambda diff: _build_diff_report(diff, old_parts[1].cast("int"))
            ),
        )

    return let(F.array(F.split(old, "/"), F.split(new, "/")), compare)


def compare_versions(
    versions: DataFrame, old_col: str, new_col: str, num_cells: int = DEFAULT_NUM_CELLS
) -> DataFrame:
    """Add the paragraph diff between ``old_col`` and ``new_col``, starting with tables of ``num_cells`` cells.

    ``removed`` and ``added`` are sorted paragraph digests, ``likeness`` is the Jaccard similarity of the paragraph
    sets, and ``cells`` is the table size at which peeling succeeded. Null texts are treated as empty, and two texts
    with no paragraphs have similarity 1. Texts are never truncated, and every row is compared independently,
    including duplicates. Other columns are preserved unless they share a name with an output column.
    """
    sizes = [num_cells]
    while sizes[-1] < _MAX_TABLE_CELLS:
        sizes.append(sizes[-1] * _GROWTH_FACTOR)

    def compare(digests: Column) -> Column:
        def try_table_size(diff: Column, size: Column) -> Column:
            return F.coalesce(
                diff,
                _peel_table(
                    _subtract_tables(
                        _build_table(digests[0], size), _build_table(digests[1], size)
                    ),
                    size,
                ),
            )

        null_diff = F.lit(None).cast(
            "struct<changes: array<struct<digest: long, sign: long>>, cells: long>"
        )
        candidate_sizes = F.lit(sizes).cast("array<long>")
        return F.aggregate(
            candidate_sizes,
            null_diff,
            try_table_size,
            lambda diff: _build_diff_report(diff, F.size(digests[0])),
        )

    return with_struct_fields(
        versions,
        let(
            F.array(
                paragraph_digests(F.col(old_col)), paragraph_digests(F.col(new_col))
            ),
            compare,
        ),
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs."""
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.trim(line, F.lit(" \t\v\f\r")),
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda paragraph: F.xxhash64(paragraph))
    )


# Tables are sparse, sorted arrays of non-empty cells, so cost scales with paragraph count rather than table size.


def _build_table(digests: Column, num_cells: Column) -> Column:
    return _sum_by_cell(
        F.flatten(
            F.transform(
                digests, lambda digest: _build_cell_entries(digest, F.lit(1), num_cells)
            )
        )
    )


def _subtract_tables(old: Column, new: Column) -> Column:
    negated = F.transform(
        new, lambda c: _cell(c["cell"], -c["count"], c["digests"], c["checks"])
    )
    return _sum_by_cell(F.concat(old, negated))


def _peel_table(table: Column, num_cells: Column) -> Column:
    """Decode a table into ``changes`` (signed digests) and ``cells`` (its size), or null if peeling does not finish."""

    def make_state(remaining: Column, changes: Column, is_active: Column) -> Column:
        return F.struct(
            remaining.alias("left"), changes.alias("changes"), is_active.alias("going")
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_cells = F.filter(
            state["left"],
            lambda c: (F.abs(c["count"]) == 1)
            & (c["checks"] == _checksum(c["digests"])),
        )
        recovered = F.transform(
            pure_cells,
            lambda c: F.struct(c["digests"].alias("digest"), c["count"].alias("sign")),
        )

        def remove_digests(changes: Column) -> Column:
            inverse = F.flatten(
                F.transform(
                    changes,
                    lambda change: _build_cell_entries(
                        change["digest"], -change["sign"], num_cells
                    ),
                )
            )
            remaining = _sum_by_cell(F.concat(state["left"], inverse))
            stopped_state = make_state(state["left"], state["changes"], F.lit(False))
            return F.when(F.size(changes) == 0, stopped_state).otherwise(
                make_state(remaining, F.concat(state["changes"], changes), F.lit(True))
            )

        return F.when(
            state["going"], let(_deduplicate_structs(recovered), remove_digests)
        ).otherwise(state)

    def finish(state: Column) -> Column:
        return F.when(
            F.size(state["left"]) == 0,
            F.struct(state["changes"].alias("changes"), num_cells.alias("cells")),
        )

    initial_state = make_state(
        table, F.array().cast("array<struct<digest: long, sign: long>>"), F.lit(True)
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS)), initial_state, peel_once, finish
    )


def _build_diff_report(diff: Column, old_paragraph_count: Column) -> Column:
    def get_digests(sign: int) -> Column:
        return F.sort_array(
            F.filter(diff["changes"], lambda change: change["sign"] == sign)["digest"]
        )

    removed, added = get_digests(1), get_digests(-1)
    similarity = F.coalesce(
        F.try_divide(
            old_paragraph_count - F.size(removed), old_paragraph_count + F.size(added)
        ),
        F.lit(1.0),
    )
    fields = (
        removed.alias("removed"),
        added.alias("added"),
        similarity.alias("likeness"),
        diff["cells"].alias("cells"),
    )
    return F.when(diff.isNotNull(), F.struct(*fields))


def _cell(*values: Column) -> Column:
    return F.struct(
        *(
            value.cast("long").alias(name)
            for name, value in zip(_CELL_FIELDS, values, strict=True)
        )
    )


def _checksum(digest: Column) -> Column:
    """Return a secondary hash that distinguishes a pure cell from one whose signed counts happen to sum to one."""
    return F.xxhash64(digest)


def _build_cell_entries(digest: Column, sign: Column, num_cells: Column) -> Column:
    subtable_size = F.ceil(num_cells / _NUM_SUBTABLES)
    cell_indices = (
        subtable * subtable_size
        + F.pmod(F.xxhash64(digest, F.lit(subtable)), subtable_size)
        for subtable in range(_NUM_SUBTABLES)
    )
    return F.array(
        *(_cell(index, sign, digest, _checksum(digest)) for index in cell_indices)
    )


def _sum_by_cell(entries: Column) -> Column:
    """Sort and aggregate entries by cell, dropping cells that cancel to zero."""

    def add(a: Column, b: Column) -> Column:
        xor_sums = (a[name].bitwiseXOR(b[name]) for name in ("digests", "checks"))
        return _cell(b["cell"], a["count"] + b["count"], *xor_sums)

    def aggregate_by_cell(sorted_entries: Column) -> Column:
        def sum_groups(starts: Column) -> Column:
            def sum_group(start: Column, group_index: Column) -> Column:
                stop = F.coalesce(
                    F.get(starts, group_index + 1), F.size(sorted_entries)
                )
                group_sum = F.aggregate(
                    F.sequence(start + 1, stop - 1),
                    sorted_entries[start],
                    lambda acc, i: add(acc, sorted_entries[i]),
                )
                return F.when(stop == start + 1, sorted_entries[start]).otherwise(
                    group_sum
                )

            return F.transform(starts, sum_group)

        def is_group_start(index: Column) -> Column:
            return ~sorted_entries[index]["cell"].eqNullSafe(
                F.get(sorted_entries, index - 1)["cell"]
            )

        return let(
            F.filter(index_range(F.size(sorted_entries)), is_group_start), sum_groups
        )

    sums = let(F.sort_array(entries), aggregate_by_cell)
    return F.filter(
        sums, lambda c: (c["digests"] != 0) | (c["checks"] != 0) | (c["count"] != 0)
    )


def _deduplicate_structs(structs: Column) -> Column:
    """Deduplicate an array of structs by sorting, since ``array_distinct`` takes quadratic time on structs."""
    return let(
        F.sort_array(structs),
        lambda items: F.filter(items, lambda x, i: ~x.eqNullSafe(F.get(items, i - 1))),
    )


def _deserialise_table(serialised: Column) -> Column:
    cells = F.transform(
        F.array_remove(F.split(serialised, ","), ""), lambda cell: F.split(cell, ":")
    )
    return F.transform(
        cells,
        lambda values: _cell(*(values[index] for index in range(len(_CELL_FIELDS)))),
    )
