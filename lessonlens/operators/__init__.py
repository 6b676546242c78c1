"""Reusable DataFrame operators built from Spark's native relational algebra."""

from lessonlens.operators.categories import frequency_index
from lessonlens.operators.grouping import (
    collect_by,
    count_by,
    distinct_rows,
    pivot_stats,
    pivot_sum,
    row_count,
    sum_by,
    total,
)
from lessonlens.operators.joins import inner_join, join_group_size
from lessonlens.operators.ranking import first_row, preview, sort_desc, top_k, top_k_per_group
from lessonlens.operators.stats import (
    correlation_matrix,
    describe_columns,
    least_squares_line,
    target_correlations,
)
from lessonlens.operators.tokens import (
    common_words,
    digit_free_tokens,
    match_stopwords,
    remove_stopwords,
    tokenize,
    words,
)
from lessonlens.operators.udfs import filter_rows, register_expression, register_scalar

__all__ = [
    "collect_by",
    "common_words",
    "correlation_matrix",
    "count_by",
    "describe_columns",
    "digit_free_tokens",
    "distinct_rows",
    "filter_rows",
    "first_row",
    "frequency_index",
    "inner_join",
    "join_group_size",
    "least_squares_line",
    "match_stopwords",
    "pivot_stats",
    "pivot_sum",
    "preview",
    "register_expression",
    "register_scalar",
    "remove_stopwords",
    "row_count",
    "sort_desc",
    "sum_by",
    "target_correlations",
    "tokenize",
    "top_k",
    "top_k_per_group",
    "total",
    "words",
]
