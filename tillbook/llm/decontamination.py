"""Finding benchmark passages in training documents by winnowing (Schleimer et al., 2003).

Of the k-grams in every few consecutive words, the one with the smallest hash is a fingerprint.
That choice depends on those words alone, so a document that holds a benchmark window holds its
fingerprint too, at the same offset. Fingerprints are joined, each hit is extended to the whole
window, and the words are compared. Nothing is missed, and a hash collision reports nothing false.
Everything here is a built-in expression.
"""

import string
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.common.arrays import let, word_ngrams, sliding_reduce
from tillbook.llm.common.cluster import Scratch, broadcast_if_small, keep
from tillbook.llm.common.inputs import prepare_document_texts, deduplicate_by_key
from tillbook.operators.joins import lookup

# Runs of ASCII letters, digits, and anything beyond ASCII.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# A mark is a k-gram's hash with its position in the low bits, so one minimum gives both.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _words(text: Column) -> Column:
    """The words, with A-Z in lower case. Only words with a capital pay for the translation."""

    def lowered(word: Column) -> Column:
        translated = F.translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return F.when(F.lower(word) == word, word).otherwise(translated)

    return F.transform(F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0), lowered)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _winnow(hashes: Column, span: int, gram: int) -> Column:
    """For every ``span`` consecutive words, the mark of their smallest, then leftmost, k-gram."""
    gram = min(gram, span)
    marks = F.transform(
        sliding_reduce(hashes, gram, F.xxhash64),
        lambda value, position: value.bitwiseAND(~_POSITION_MASK).bitwiseOR(position),
    )
    return sliding_reduce(marks, span - gram + 1, F.least)


def _choose_winnow_spans(lengths: Collection[int], window: int) -> list[int]:
    """The spans to winnow for, longest first. Short items of similar lengths share one."""
    spans: list[int] = []
    for length in sorted(lengths):
        if not spans or length == window or length > 2 * spans[-1]:
            spans.append(length)
    return spans[::-1] or [window]


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("string"), _words(F.col("text")).alias("words")
    )
    return (
        items.filter(F.size("words") > 0)
        .select(
            "item_id", F.explode(word_ngrams(F.col("words"), window)).alias("phrase")
        )
        .distinct()
        .withColumn("length", F.size(F.split("phrase", " ")))
    )


def _fingerprint_benchmark(
    windows: DataFrame, spans: list[int], gram: int
) -> DataFrame:
    """Each fingerprint with the ``places`` it has in windows: a few offsets and lengths."""
    hashes = _hash_words(F.split("phrase", " "))
    choices = [
        F.when(F.col("length") >= span, _winnow(hashes, span, gram)[0])
        for span in spans
    ]
    mark = F.col("mark")
    place = F.struct(mark.bitwiseAND(_POSITION_MASK).alias("offset"), "length")
    return (
        windows.select("length", F.coalesce(*choices).alias("mark"))
        .groupBy(F.shiftright(mark, _POSITION_BITS).alias("fingerprint"))
        .agg(F.collect_set(place).alias("places"))
    )


def _find_candidate_spans(
    texts: DataFrame, fingerprints: DataFrame, spans: list[int], gram: int
) -> DataFrame:
    """Every document with its ``n_words`` and the ``stretches`` that its hits extend to."""

    def summary(hashes: Column) -> Column:
        marks = F.array_distinct(
            F.concat(*(_winnow(hashes, span, gram) for span in spans))
        )
        return F.struct(
            F.size(hashes).cast("long").alias("n_words"), marks.alias("marks")
        )

    def stretch(place: Column) -> Column:
        start = (F.col("mark").bitwiseAND(_POSITION_MASK) - place["offset"]).cast("int")
        return F.struct(start.alias("start"), (start + place["length"]).alias("end"))

    def fits(found: Column) -> Column:
        return (found["start"] >= 0) & (found["end"] <= F.col("n_words"))

    summaries = F.transform(F.array(_hash_words(_words(F.col("text")))), summary)
    marks = (
        texts.select("doc_id", F.inline(summaries))
        .select(
            "doc_id", "n_words", F.posexplode_outer("marks").alias("number", "mark")
        )
        .withColumn("fingerprint", F.shiftright("mark", _POSITION_BITS))
    )
    # A document's first mark stays even without a hit, to carry its number of words.
    hits = lookup(marks, fingerprints, ["fingerprint"]).filter(
        F.isnotnull("places") | (F.zeroifnull("number") == 0)
    )
    stretches = F.collect_list(F.filter(F.transform("places", stretch), fits))
    return hits.groupBy("doc_id", "n_words").agg(
        F.array_distinct(F.flatten(stretches)).alias("stretches")
    )


def _verify_candidates(
    texts: DataFrame, suspects: DataFrame, windows: DataFrame
) -> DataFrame:
    """The suspect stretches whose words are those of a window."""

    def spelt_out(words: Column) -> Column:
        def with_phrase(stretch: Column) -> Column:
            positions = F.sequence(stretch["start"], stretch["end"] - 1)
            phrase = F.array_join(
                F.transform(positions, lambda position: words[position]), " "
            )
            return stretch.withField("phrase", phrase)

        return F.transform("stretches", with_phrase)

    with_hits = broadcast_if_small(suspects.filter(F.size("stretches") > 0))
    stretches = texts.join(with_hits, "doc_id").select(
        "doc_id", F.inline_outer(let(_words(F.col("text")), spelt_out))
    )
    return lookup(
        stretches, windows.select("phrase").distinct(), ["phrase"], "left_semi"
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    in_order = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        occurrences.withColumn("after_gap", F.col("start") > reached)
        .withColumn("span", F.count_if("after_gap").over(in_order))
        .groupBy("doc_id", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(
            F.sum(F.col("end") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
        )
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """For every document, the words that lie inside a window of a ``benchmark`` item.

    A window is ``window`` consecutive words of an item's ``text``, or all of a shorter one. Words
    are compared with A-Z in lower case. ``gram`` trades fingerprints against false hits and never
    changes the result: ``doc_id``, ``n_words``, ``n_hit``, the merged word ranges ``spans``, and
    the ``item_ids`` as sorted text.

    Null texts have no words. An item without an id marks words but is not listed, and a repeated
    id is listed once. Documents without an id are left out; of rows that share one, the greatest
    text counts. An empty benchmark hits nothing. Other columns are unused.
    """
    texts = prepare_document_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.materialize(
            _build_benchmark_windows(benchmark, window), "windows"
        )
        lengths = [
            length for (length,) in windows.select("length").distinct().collect()
        ]
        spans = _choose_winnow_spans(lengths, window)
        fingerprints = scratch.materialize(
            _fingerprint_benchmark(windows, spans, gram), "prints"
        )
        suspects = scratch.materialize(
            _find_candidate_spans(texts, fingerprints, spans, gram), "suspects"
        )
        found = scratch.materialize(
            _verify_candidates(texts, suspects, windows), "occurrences"
        )
        items = (
            lookup(
                found.select("doc_id", "phrase").distinct(),
                windows,
                ["phrase"],
                "inner",
            )
            .groupBy("doc_id")
            .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        )
        report = suspects.join(
            _merge_spans(found).join(items, "doc_id"), "doc_id", "left"
        ).select(
            "doc_id",
            "n_words",
            F.zeroifnull("n_hit").alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        return keep(report, "contamination")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """The documents in which :func:`find_contamination` hits no word, with all their columns."""
    docs = deduplicate_by_key(docs)
    hit = (
        find_contamination(docs, benchmark, window).filter("n_hit > 0").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(hit), docs["doc_id"] == hit["doc_id"], "left_anti"
    )
