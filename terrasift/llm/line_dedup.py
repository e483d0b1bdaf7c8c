"""Remove duplicate runs of lines across a corpus, using a suffix array built over line hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from terrasift.llm.documents import (
    bind,
    document_id,
    document_key,
    join_derived_columns,
    unique_column_name,
    text_or_empty,
)
from terrasift.llm.scratch import materialise
from terrasift.llm.suffix_array import (
    find_lcp_intervals,
    choose_slice_width,
    build_suffix_array,
)

MIN_LINES = 2
# Boilerplate lines are often short, so by default a single repeated line of any length counts as a run.
MIN_CHARS = 1


def find_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    spare_own_repeats: bool = False,
) -> DataFrame:
    """Find the later occurrences of repeated runs of lines, excluding those nested inside another.

    Returns ``doc``, the run's ``pos`` and ``length`` among the document's non-blank lines, its occurrence count
    as ``n_copies``, and its earliest occurrence as ``first``. Lines are shuffled as 128-bit hashes, never as text.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    non_blank_lines = F.filter(
        transform(_split_lines(), _trim_line), lambda line: line != ""
    )
    lines = materialise(
        docs.select(document_key().alias("doc"), "text")
        .select("doc", posexplode(non_blank_lines).alias("pos", "line"))
        .select(
            "doc",
            "pos",
            unhex(md5("line")).alias("symbol"),
            length("line").alias("weight"),
        )
    )
    depths = array_distinct(
        array(lit(min_lines), when(col("weight") >= min_chars, 1).otherwise(min_lines))
    )
    occurrences = find_lcp_intervals(
        build_suffix_array(lines).withColumn("depth", explode(depths)),
        choose_slice_width(lines.count()),
    )

    is_duplicate = (
        col("doc") != col("first.doc")
        if spare_own_repeats
        else struct("doc", "pos") != col("first")
    )
    run_end = col("pos") + col("length")
    preceding_window = (
        Window.partitionBy("doc")
        .orderBy("pos", desc("length"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        occurrences.where(is_duplicate)
        .withColumn("covered", coalesce(F.max(run_end).over(preceding_window), lit(0)))
        .where(run_end > col("covered"))
        .drop("covered")
    )


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    spare_own_repeats: bool = False,
) -> DataFrame:
    """Remove from ``text`` every run of lines that also starts earlier in the same document or in an earlier one.

    A run is at least ``min_lines`` lines, or a single line of at least ``min_chars`` characters. By default any line
    qualifies, so only the first occurrence of each is kept; raise ``min_chars`` to let short lines such as headings
    repeat. Comparison ignores leading and trailing ASCII whitespace and skips blank lines, which are removed only
    when they fall inside a removed run. With ``spare_own_repeats``, the earliest document containing a run keeps
    all its occurrences of that run (e.g. a song's chorus).

    Adds ``n_lines_removed`` and ``removed_runs``. Each run has its zero-based ``first_line`` and ``last_line`` in the
    original text, its ``n_copies`` in the corpus and the ``source_doc_id`` of its earliest occurrence. Null texts and
    texts without duplicates are unchanged. If every line is removed, the row is kept with an empty text.
    """
    runs_by_doc = _group_runs_by_document(
        find_repeated_runs(docs, min_lines, min_chars, spare_own_repeats)
    )
    docs_with_runs = join_derived_columns(
        docs, runs_by_doc, lambda row: {"removed_runs": _to_line_numbers(row["runs"])}
    )
    removed_runs = col("removed_runs")
    return docs_with_runs.withColumns(
        {
            "text": _remove_line_ranges(removed_runs),
            "n_lines_removed": _count_covered_lines(removed_runs),
        }
    )


def strip_repeated_lines(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_chars: int = MIN_CHARS,
    spare_own_repeats: bool = False,
) -> DataFrame:
    """Like ``remove_repeated_lines``, but keep the input schema and drop rows whose lines are all removed."""
    runs_col = unique_column_name(docs, "_runs")
    runs_by_doc = _group_runs_by_document(
        find_repeated_runs(docs, min_lines, min_chars, spare_own_repeats)
    )
    docs_with_runs = join_derived_columns(
        docs, runs_by_doc, lambda row: {runs_col: _to_line_numbers(row["runs"])}
    )
    stripped = docs_with_runs.withColumn("text", _remove_line_ranges(col(runs_col)))
    return stripped.where((size(runs_col) == 0) | col("text").rlike(r"\S")).drop(
        runs_col
    )


def _group_runs_by_document(repeated_runs: DataFrame) -> DataFrame:
    source_doc_id = document_id(col("first.doc")).alias("source_doc_id")
    runs = sort_array(collect_list(struct("pos", "length", "n_copies", source_doc_id)))
    return materialise(repeated_runs.groupBy("doc").agg(runs.alias("runs")))


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\v\f\r"))


def _to_line_numbers(runs: Column) -> Column:
    """Convert positions among the non-blank lines to line numbers in the original text."""
    non_blank_indices = array_compact(
        transform(_split_lines(), lambda line, i: when(_trim_line(line) != "", i))
    )

    def to_line_ranges(line_numbers: Column) -> Column:
        return transform(
            runs,
            lambda run: struct(
                line_numbers[run["pos"]].alias("first_line"),
                line_numbers[run["pos"] + run["length"] - 1].alias("last_line"),
                run["n_copies"].alias("n_copies"),
                run["source_doc_id"].alias("source_doc_id"),
            ),
        )

    return when(runs.isNotNull(), bind(non_blank_indices, to_line_ranges)).otherwise(
        array()
    )


def _remove_line_ranges(ranges: Column) -> Column:
    """Return ``text`` without the given line ranges. Ranges may overlap, but starts and ends must both be ascending."""
    starts = concat(
        array(lit(0)), transform(ranges, lambda span: span["last_line"] + 1)
    )

    def slice_between_ranges(lines: Column) -> Column:
        ends = concat(ranges["first_line"], array(size(lines)))
        return zip_with(
            starts,
            ends,
            lambda start, end: F.slice(lines, start + 1, greatest(end - start, lit(0))),
        )

    return when(
        size(ranges) > 0,
        array_join(flatten(bind(_split_lines(), slice_between_ranges)), "\n"),
    ).otherwise(col("text"))


def _count_covered_lines(ranges: Column) -> Column:
    new_line_counts = transform(
        ranges,
        lambda span, i: span["last_line"]
        - greatest(span["first_line"] - 1, get(ranges, i - 1)["last_line"]),
    )
    return aggregate(new_line_counts, lit(0), lambda total, n: total + n)
