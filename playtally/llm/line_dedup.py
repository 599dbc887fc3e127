"""Remove duplicate line sequences, such as menus, footers and copied paragraphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtally.llm.rows import left_join_results, document_key, document_sort_key
from playtally.operators.joins import join_dimensions
from playtally.storage.scratch import materialize

WHITESPACE_CHARS = " \t\r\v\f"


def deduplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Keep only the first occurrence of every ``window`` consecutive lines in the corpus.

    Lines are split on line feeds and trimmed before comparison. Blank lines do not count towards a
    window, but are removed with any window that spans them. Windows overlap and are matched against
    the original input, so all lines of a duplicate are removed. The first occurrence has the lowest
    ``doc_id`` (nulls last), then the lowest line number. Different texts with the same id are
    ordered by hash; duplicate rows are treated as one document and get the same result.

    Returns every input row, with the remaining lines in ``text``, ``removed_lines`` as merged,
    zero-based, half-open ranges, ``n_lines`` and ``n_removed_lines``. Null text stays null and has
    zero lines. Text with too few lines to fill a window is unchanged.
    """
    windows = materialize(_hash_line_windows(docs, window))
    position = F.struct("order", "key", "start")
    first_occurrences = materialize(
        windows.groupBy("digest")
        .agg(F.min(position).alias("original"), F.count("*").alias("occurrences"))
        .where("occurrences > 1")
        .drop("occurrences")
    )
    duplicate_spans = materialize(
        join_dimensions(windows, {"digest": first_occurrences}, "inner")
        .where(position != F.col("original"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("windows"))
        .select("key", _merge_spans(F.col("windows")).alias("removed_lines"))
    )
    lines = F.col("text")
    removed = F.col("removed_lines")
    zero = F.lit(0).cast("bigint")
    return (
        left_join_results(docs, document_key(), duplicate_spans)
        .withColumns(
            {"text": F.split("text", "\n"), "removed_lines": F.nvl(removed, F.array())}
        )
        .withColumns(
            {
                "text": F.array_join(_get_lines_outside_spans(lines, removed), "\n"),
                "n_lines": F.coalesce(F.array_size(lines), zero),
                "n_removed_lines": F.aggregate(
                    removed, zero, lambda acc, s: acc + s.end - s.start
                ),
            }
        )
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return one row per window: a 128-bit ``digest`` of its text, its document and line range."""

    def to_numbered_line(line: Column, index: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(WHITESPACE_CHARS)).alias("line"), index.alias("number")
        )

    non_blank = F.filter(
        F.transform(F.split("text", "\n"), to_numbered_line), lambda x: x.line != ""
    )
    window_lines = [F.get("lines", F.col("at") + offset) for offset in range(window)]
    return (
        docs.select(document_sort_key(), document_key(), non_blank)
        .toDF("order", "key", "lines")
        .withColumn("at", F.explode(F.sequence(F.lit(0), F.array_size("lines"))))
        .where(F.col("at") + window <= F.array_size("lines"))
        .select(
            F.unhex(F.md5(F.concat_ws("\n", *(x.line for x in window_lines)))).alias(
                "digest"
            ),
            "order",
            "key",
            window_lines[0].number.alias("start"),
            (window_lines[-1].number + 1).alias("end"),
        )
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. They must be sorted, and none may contain another."""
    opening = F.filter(
        spans, lambda s, i: (i == 0) | (s.start > F.get(spans, i - 1).end)
    )
    closing = F.filter(
        spans, lambda s, i: F.nvl(F.get(spans, i + 1).start > s.end, F.lit(True))
    )
    return F.zip_with(
        opening,
        closing,
        lambda a, b: F.struct(a.start.alias("start"), b.end.alias("end")),
    )


def _get_lines_outside_spans(lines: Column, spans: Column) -> Column:
    """Return the lines not covered by any span."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.array_size(lines))
    return F.flatten(
        F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, b - a))
    )
