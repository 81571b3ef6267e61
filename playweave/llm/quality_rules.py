"""Quality rules whose thresholds adapt to each language and source. Built-in functions only.

Two base rules reject what is too short or mostly repetition. The other documents are sketched,
signal by signal, per language and source, and one is rejected if a signal lies far outside the
quartiles of its group. A fixed percentile would cut into every group; these fences leave a clean
group whole, and let a source of code have more symbols than a source of prose.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from playweave.llm import quantile_sketch
from playweave.llm.batches import unique_column_name
from playweave.llm.corpus import text_hash, text_or_empty
from playweave.operators.joins import lookup_join
from playweave.workspace import materialize

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_GROUP_COLUMNS = ["lang", "source"]
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two counts, and the sides on which an outlier is a fault.

    `least_spread` stands in for a smaller distance between the quartiles. Most documents have no
    repeated line at all, which must not make a single one an outlier.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    rejects_low: bool = False
    rejects_high: bool = True

    def value(self) -> Column:
        """The ratio, or 0 if there is nothing to divide by."""
        return col(self.numerator) / greatest(self.denominator, lit(1))


@dataclass(frozen=True)
class QualityRules:
    """The base rules, and how fences are drawn.

    A fence lies `reach` interquartile ranges beyond its quartile. A group with fewer than
    `min_group_size` documents takes the fences of its language, or else of the whole corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    reach: float = 3.0
    min_group_size: int = 100
    signals: tuple[QualitySignal, ...] = (
        QualitySignal("word_length", "word_chars", "n_words", 0.5, rejects_low=True),
        QualitySignal("symbols", "n_symbols", "n_words", 0.04),
        QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
        QualitySignal("repeated_words", "n_repeat_words", "n_words", 0.15),
        QualitySignal("capitals", "n_capitals", "n_letters", 0.1),
        QualitySignal(
            "letters",
            "n_letters",
            "word_chars",
            0.08,
            rejects_low=True,
            rejects_high=False,
        ),
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Judge every row of `doc_id`, `text`, `lang` and `source`.

    Returns the columns of `measure_texts`, then `base_failed`, `kept`, and the names of the
    signals outside their fences as `outliers`. A value on a fence is inside. A null or empty text
    has no words and fails the base rules. A null language or source is a group like any other.
    Repeated rows each count and each get a row.
    """
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    measured = materialize(compute_text_stats(documents)).withColumn(
        "base_failed", (col("n_words") < rules.min_words) | too_repetitive
    )
    sketches = materialize(sketch_signals(measured.filter("NOT base_failed"), rules))
    fenced = lookup_join(
        measured,
        materialize(compute_outlier_bounds(sketches, rules)),
        _GROUP_COLUMNS,
        "left",
    )

    def name_if_outside(signal: QualitySignal) -> Column:
        fence = col("fences")[signal.name]
        value = signal.value()
        return when((value < fence["low"]) | (value > fence["high"]), signal.name)

    outliers = array_compact(array(*map(name_if_outside, rules.signals)))
    kept = ~col("base_failed") & (size(outliers) == 0)
    return fenced.withColumns({"kept": kept, "outliers": outliers}).drop("fences")


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that `judge_quality` keeps, with all their columns.

    Rows that share an id, or lack one, are told apart by their content.
    """
    key = unique_column_name(documents, "key")
    identity = struct("doc_id", *_GROUP_COLUMNS, text_hash())
    rejected = evaluate_quality(documents, rules).filter("NOT kept")
    rejected_keys = rejected.select(
        struct("doc_id", *_GROUP_COLUMNS, "text_hash").alias(key)
    ).distinct()
    keyed = documents.withColumn(key, identity)
    return keyed.join(materialize(rejected_keys), key, "left_anti").drop(key)


def compute_text_stats(documents: DataFrame) -> DataFrame:
    """Each row's `doc_id`, `lang`, `source` and `text_hash`, with the counts that signals use.

    Words are separated by ASCII white space. `n_lines` counts the lines that have a word,
    `n_dup_lines` those equal to an earlier one, and `n_repeat_words` the words inside any
    three-word window that occurs more than once.
    """
    split = documents.select(
        "doc_id",
        *_GROUP_COLUMNS,
        text_hash(),
        regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
        ).alias("lines"),
    )
    parsed = (
        _with_repeated_trigrams(split)
        .withColumn("characters", array_join("words", ""))
        .withColumn("non_letters", regexp_replace("characters", r"[\p{L}\p{M}]+", ""))
    )
    covered = flatten(transform("repeated", lambda at: array(at, at + 1, at + 2)))
    counts = {
        "n_words": size("words"),
        "word_chars": length("characters"),
        "n_symbols": regexp_count("non_letters", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": size(array_distinct(covered)),
        "n_lines": size("lines"),
        "n_letters": length("characters") - length("non_letters"),
        "n_capitals": regexp_count("characters", lit(r"\p{Lu}")),
    }
    return parsed.select(
        "doc_id",
        *_GROUP_COLUMNS,
        "text_hash",
        *(n.cast("long").alias(name) for name, n in counts.items()),
    )


def sketch_signals(
    measured: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """A quantile sketch per language, source and `signal`. Those of two crawls may be unioned."""
    values = measured.select(
        *_GROUP_COLUMNS, *(each.value().alias(each.name) for each in rules.signals)
    )
    stacked = values.unpivot(_GROUP_COLUMNS, None, "signal", "value")
    return quantile_sketch.sketch(stacked, [*_GROUP_COLUMNS, "signal"])


def compute_outlier_bounds(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Per language and source, `fences`: each signal's `low` and `high`, null for an open side."""
    large_enough = when(col("n") >= rules.min_group_size, col("fences"))
    own = _compute_bounds_by_group(sketches, _GROUP_COLUMNS, rules).select(
        *_GROUP_COLUMNS, large_enough.alias("own")
    )
    language = _compute_bounds_by_group(sketches, ["lang"], rules).select(
        "lang", large_enough.alias("language")
    )
    corpus = _compute_bounds_by_group(sketches, [], rules).select("fences").scalar()
    return lookup_join(own, language, "lang").select(
        *_GROUP_COLUMNS, coalesce("own", "language", corpus).alias("fences")
    )


def _compute_bounds_by_group(
    sketches: DataFrame, group: list[str], rules: QualityRules
) -> DataFrame:
    lower, upper = col("lower"), col("upper")

    def fence(signal: QualitySignal) -> Column:
        margin = rules.reach * greatest(upper - lower, lit(signal.least_spread))
        is_own = col("signal") == signal.name
        return struct(
            F.max(when(is_own & signal.rejects_low, lower - margin)).alias("low"),
            F.max(when(is_own & signal.rejects_high, upper + margin)).alias("high"),
        ).alias(signal.name)

    quartiles = quantile_sketch.estimate_quantiles(
        sketches, [*group, "signal"], lower=0.25, upper=0.75
    )
    return quartiles.groupBy(*group).agg(
        F.max("n").alias("n"), struct(*map(fence, rules.signals)).alias("fences")
    )


def _with_repeated_trigrams(split: DataFrame) -> DataFrame:
    """Add `repeated`: where the three-word windows of `words` start that occur more than once.

    Sorting longs, each a window's hash above its position, finds the few suspects cheaply. Only
    those are then sorted and compared as text.
    """

    def window(at: Column) -> list[Column]:
        return [get("words", at + step) for step in range(3)]

    def hashed(_: Column, at: Column) -> Column:
        return shiftleft(xxhash64(*window(at)), 32) + at

    def spelt(key: Column) -> Column:
        at = key.bitwiseAND(2**31 - 1).cast("int")
        return struct(concat_ws(" ", *window(at)).alias("text"), at.alias("at"))

    def with_equal_neighbor(ordered: str, part) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: (part(entry) == part(get(ordered, i - 1)))
            | (part(entry) == part(get(ordered, i + 1))),
        )

    first_words = F.slice("words", 1, greatest(size("words") - 2, lit(0)))
    suspects = with_equal_neighbor("keys", lambda key: shiftright(key, 32))
    return (
        split.withColumn("keys", sort_array(transform(first_words, hashed)))
        .withColumn("suspects", sort_array(transform(suspects, spelt)))
        .withColumn(
            "repeated",
            with_equal_neighbor("suspects", lambda entry: entry["text"])["at"],
        )
    )
