import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from playweave.llm import quantile_sketch
from playweave.llm.jobs import quality_verdicts
from playweave.llm.quality_rules import (
    BASE_COUNTS,
    drop_low_quality,
    evaluate_quality,
    compute_text_stats,
)
from tests.llm.texts import EDGE_CASE_ROWS, make_prose, split_on_whitespace
from tests.support import get_executed_plan


def brute_force_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_counts_match_brute_force(make_documents):
    rng, fragments = Random(1), [*"ab#🙂", "a b ", " ", " ", "\n", "\r\n", "\xa0"]
    half_repeated = f"{make_prose(7, 25)} {make_prose(8, 50)} {make_prose(7, 25)}"
    texts = ["".join(rng.choices(fragments, k=n)) for n in range(300)]
    rows = EDGE_CASE_ROWS + list(
        enumerate([*texts, half_repeated, make_prose(9, 49), make_prose(9, 50)], 1000)
    )
    quality_df = evaluate_quality(make_documents(rows))
    actual = quality_df.select("doc_id", *BASE_COUNTS, "base_failed", "kept").collect()
    assert Counter(row[:-1] for row in actual) == Counter(
        (doc_id, *brute_force_counts(text)) for doc_id, text in rows
    )
    assert not any(row.kept and row.base_failed for row in actual)


def test_outlier_bounds_are_per_group_with_fallback_for_small_groups(make_documents):
    def make_symbol_heavy_text(seed):
        return make_prose(seed, 60).replace(" ", "* ", 30)

    inliers = [(i, make_prose(i, 60), "en", "news") for i in range(500)]
    inliers += [(i, make_symbol_heavy_text(i), "en", "code") for i in range(500, 600)]
    inliers += [
        (i, make_symbol_heavy_text(i), None, f"site{i % 9}") for i in range(600, 700)
    ]
    inliers += [(i, make_prose(i, 60, "de"), "de", None) for i in range(700, 900)]
    inliers += [(None, make_prose(0, 60), "rare", "news")] * 2
    outliers = [
        (0, "en", "news"),
        (901, "en", "tiny"),
        (902, "de", None),
        (None, "rare", "news"),
    ]
    documents = make_documents(
        inliers + [(i, make_symbol_heavy_text(0), *group) for i, *group in outliers]
    )
    filtered_df = drop_low_quality(documents)
    assert filtered_df.columns == documents.columns
    assert Counter(row[:4] for row in filtered_df.collect()) == Counter(inliers)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "too short")]], ids=["empty", "all failing"]
)
def test_returns_empty_when_no_rows_pass_base_rules(make_documents, rows):
    assert drop_low_quality(make_documents(rows)).isEmpty()


def test_filter_results_match_quality_labels(spark, sample_dir, sample_labels):
    results = quality_verdicts(spark, sample_dir).toPandas().set_index("doc_id")
    labelled = results.join(sample_labels, how="inner").query("n_words >= 50")
    assert labelled.query("quality == 1").kept.mean() > 0.99
    assert not labelled.query("quality == 0").kept.any()


def test_text_stats_plan_has_no_udf_or_shuffle_and_tokenizes_once(spark, sample_dir):
    plan = get_executed_plan(
        compute_text_stats(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all(coalesce(text") == 1


def test_merged_sketches_approximate_global_quantiles(spark):
    values = np.random.default_rng(1).lognormal(size=2001)
    df = spark.createDataFrame(enumerate(values.tolist()), "id BIGINT, value DOUBLE")
    sketches = quantile_sketch.sketch(df.withColumn("part", col("id") % 7), ["part"])
    n, *estimates = quantile_sketch.estimate_quantiles(
        sketches, [], low=0.1, middle=0.5, high=0.99
    ).first()
    exact = np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf")
    assert (
        n == len(values)
        and all(exact <= estimates)
        and all(estimates <= 1.02 * exact + 0.0002)
    )
