"""Column expressions over word arrays that run in time linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), body)[0]


def sliding_reduce(
    values: Column, width: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of ``width`` elements, in about log2(width) passes.

    The two subwindows passed to ``combine`` may overlap, which is safe for a minimum or a hash.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = _combine_at_offset(values, step, combine)
        covered += step
    return values


def _combine_at_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    def combine_slices(array: Column) -> Column:
        count = F.greatest(F.size(array) - offset, F.lit(0))
        left = F.slice(array, 1, count)
        right = F.slice(array, offset + 1, count)
        return F.zip_with(left, right, lambda x, y: combine(x, y))

    return let(values, combine_slices)


def word_ngrams(words: Column, width: int) -> Column:
    """Return space-joined n-grams of ``width`` words. Shorter inputs produce a single n-gram."""

    def build_ngrams(array: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(array) - width, F.lit(0)))
        return F.transform(
            starts,
            lambda start: F.concat_ws(
                " ", *(F.get(array, start + i) for i in range(width))
            ),
        )

    return let(words, build_ngrams)
